"""Product master data on Spark.

Turns tiered catalog feeds (one market and month each) into one clean row per
product: filtering and deduplicating rows, filling categories and trade codes,
normalising units, inferring pack sizes from titles, deriving descriptions, keywords
and media links, translating eClass codes, and publishing versions by market, month
and currency with quality reports and a reproducible price audit.
"""

__version__ = "0.1.0"
