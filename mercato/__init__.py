"""mercato: an e-commerce data warehouse built as Spark DataFrame jobs.

Raw shop tables (orders, payments, carts, favourites, coupons, users and a JSON
click log) become dimensions, cleaned facts, daily / trailing / lifetime
summaries and business reports, each for one as-of day.
"""

__version__ = "0.1.0"
