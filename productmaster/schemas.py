"""Declared input schemas and shared column names.

Every reader enforces these schemas: a missing column fails the job, and every
column is cast to its declared type so that downstream operators never see an
inferred type (codes such as UNSPSC or eClass must stay text, never doubles).
"""

from __future__ import annotations

from pyspark.sql import types as T

# A feed is one market and one delivery month; almost every operator works per feed.
FEED = ("market", "feed_month")

# Text that upstream spreadsheet exports write for "missing". A cell that equals one of
# these exactly (case and surrounding blanks included) is read as null.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("row_ord", T.LongType(), False),
        T.StructField("market", T.StringType(), False),
        T.StructField("feed_month", T.DateType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("partnum", T.StringType()),
        T.StructField("ptitle", T.StringType()),
        T.StructField("qtyamount", T.IntegerType()),
        T.StructField("volumeprice", T.DoubleType()),
        T.StructField("curr", T.StringType()),
        T.StructField("units", T.StringType()),
        T.StructField("level2", T.StringType()),
        T.StructField("level3", T.StringType()),
        T.StructField("level4", T.StringType()),
        T.StructField("unspsccode", T.StringType()),
        T.StructField("eclass", T.StringType()),
        T.StructField("productimage", T.StringType()),
        T.StructField("pagelink", T.StringType()),
        T.StructField("productweight", T.DoubleType()),
        T.StructField("keywords", T.StringType()),
    ]
)

# The fifteen raw columns profiled for missing values, in feed-file order.
PROFILED_COLUMNS = (
    "partnum",
    "ptitle",
    "qtyamount",
    "volumeprice",
    "curr",
    "units",
    "level2",
    "level3",
    "level4",
    "unspsccode",
    "eclass",
    "productimage",
    "pagelink",
    "productweight",
    "keywords",
)

TRADE_SCHEMA = T.StructType(
    [
        T.StructField("row_ord", T.LongType(), False),
        T.StructField("item_number", T.StringType()),
        T.StructField("commodity", T.StringType()),
        T.StructField("eccn", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# The trade department's sheets as they were sent, one row per line.
DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("delivery_id", T.LongType(), False),
        T.StructField("delivered_at", T.TimestampType(), False),
        T.StructField("cells", T.ArrayType(T.StringType()), False),
    ]
)

SHOP_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.StringType(), False),
        T.StructField("market", T.StringType(), False),
        T.StructField("observed_at", T.TimestampType(), False),
        T.StructField("observed_price", T.DoubleType()),
        T.StructField("currency", T.StringType()),
    ]
)

# eClass 5.1 key followed by the six later versions it translates into.
ECLASS_TARGETS = ("eclass6_0", "eclass6_2", "eclass7_0", "eclass7_1", "eclass10_0_1", "eclass10_1")
CROSSWALK_SCHEMA = T.StructType(
    [T.StructField("eclass5_1", T.StringType(), False)]
    + [T.StructField(c, T.StringType()) for c in ECLASS_TARGETS]
)

DIALECT_SCHEMA = T.StructType(
    [
        T.StructField("dialect", T.StringType(), False),
        T.StructField("unit", T.StringType(), False),
        T.StructField("customer_unit", T.StringType(), False),
    ]
)

TABLE_SCHEMAS = {
    "catalog_feed": CATALOG_SCHEMA,
    "trade_master": TRADE_SCHEMA,
    "trade_deliveries": DELIVERY_SCHEMA,
    "shop_prices": SHOP_SCHEMA,
    "eclass_crosswalk": CROSSWALK_SCHEMA,
    "unit_dialects": DIALECT_SCHEMA,
}


def string_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
