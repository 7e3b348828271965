"""Trade-master cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productmaster.sources.tables import clean_null_tokens

HEADER_ITEM = "Item Number"


def is_header_line(trade: DataFrame):
    """True for a header line repeated inside the data."""
    return F.coalesce(F.col("item_number") == HEADER_ITEM, F.lit(False))


def clean_trade(raw: DataFrame) -> DataFrame:
    """Trade rows without repeated header lines, null tokens turned into nulls in the
    three code columns. Codes keep leading zeros, blanks and case."""
    return clean_null_tokens(raw.where(~is_header_line(raw)), ["item_number", "commodity", "eccn"])


def header_lines(raw: DataFrame) -> DataFrame:
    """The quarantined header lines with their ``row_ord``."""
    return raw.where(is_header_line(raw))
