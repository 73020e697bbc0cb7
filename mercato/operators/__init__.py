"""Reusable DataFrame operators: de-duplication, trailing windows, ranking, sequences."""
