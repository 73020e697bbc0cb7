"""Masking of personal data in the user dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mobile numbers: 11 ASCII digits whose first three are one of these prefixes:
# 130-139, 140, 141, 144-149, 150-153, 155-159, 162, 165-167, 170-178, 180-189, 190-193, 195-199.
MOBILE_PATTERN = r"^1(3[0-9]|4[014-9]|5[0-35-9]|6[25-7]|7[0-8]|8[0-9]|9[0-35-9])[0-9]{8}\z"

# E-mail: one or more letters, digits, '_' or '-', then '@', then two or more such labels joined by dots.
EMAIL_PATTERN = r"^[A-Za-z0-9_-]+@[A-Za-z0-9_-]+(\.[A-Za-z0-9_-]+)+\z"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def mask_name(name) -> Column:
    """First character followed by '*'; null stays null."""
    name = _c(name)
    return F.concat(F.substring(name, 1, 1), F.lit("*"))


def mask_phone(phone) -> Column:
    """Valid mobile number -> its first three digits and '*'; anything else -> null."""
    phone = _c(phone)
    return F.when(phone.rlike(MOBILE_PATTERN), F.concat(F.substring(phone, 1, 3), F.lit("*")))


def mask_email(email) -> Column:
    """Valid address -> '*@' and its domain; anything else -> null."""
    email = _c(email)
    return F.when(email.rlike(EMAIL_PATTERN), F.concat(F.lit("*@"), F.substring_index(email, "@", -1)))
