"""Quantity prices per version, beside the master, which keeps the single-unit price only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from productmaster import functions as PF
from productmaster.operators.modes import null_safe_join
from productmaster.operators.sizing import broadcast_if_small
from productmaster.plans.products import KEY
from productmaster.plans.publish import BROADCAST_FEEDS
from productmaster.plans.quality import resolve_currency
from productmaster.schemas import FEED
from productmaster.sources.storage import checkpointed, fresh_folder, overwrite_partitions
from productmaster.sources.tables import Tables, clean_null_tokens


def volume_prices(catalog: DataFrame) -> DataFrame:
    """(feed, item_id, from_qty, to_qty, price): each product's prices by quantity, without gaps.

    Of a product's rows for one quantity the first counts, rows priced exactly 0 do not.
    Products without a single-unit price are left out, as they are from the master. A hot
    product's rows are reduced to one per quantity before they are shuffled.
    """
    rows = clean_null_tokens(catalog.select(*FEED, "row_ord", "partnum", "qtyamount", "volumeprice"), ["partnum"])
    priced = rows.where((F.col("qtyamount") >= 1) & ~F.col("volumeprice").eqNullSafe(0))
    first = F.min(F.struct("row_ord", "volumeprice")).alias("first")
    tiers = priced.groupBy(*FEED, F.col("partnum").alias("item_id"), F.col("qtyamount").alias("from_qty")).agg(first)
    by_quantity = Window.partitionBy(*KEY).orderBy("from_qty")
    placed = tiers.withColumns(
        {
            "to_qty": (F.lead("from_qty").over(by_quantity) - 1).cast("int"),
            "price": PF.round_price(F.col("first.volumeprice")),
            "least": F.min("from_qty").over(Window.partitionBy(*KEY)),
        }
    )
    return placed.where("least = 1").select(*KEY, "from_qty", "to_qty", "price")


def volume_price_lists(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write every version's quantity prices below ``path``, replacing only those lists, and return them.

    Without a path the lists go to a new folder.
    """
    catalog = Tables(spark, root).raw_catalog()
    currency = broadcast_if_small(checkpointed(resolve_currency(catalog)), BROADCAST_FEEDS)
    lists = null_safe_join(volume_prices(catalog), currency, list(FEED))
    path = path or fresh_folder(spark, "volume_prices")
    overwrite_partitions(lists.repartitionByRange(*FEED, "item_id", "from_qty"), path, list(FEED))
    written = lists.select(*FEED).distinct()
    stored = spark.read.schema(lists.schema).parquet(path)
    return stored.join(written, list(FEED), "left_semi").select(*KEY, "from_qty", "to_qty", "price", "currency")
