"""Product lists per customer profile, with order units named as each customer requires."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from productmaster import functions as PF
from productmaster.operators.units import with_unit_names
from productmaster.plans.master import master_from_tables, select_master
from productmaster.plans.products import conform_export
from productmaster.plans.quality import resolve_currency
from productmaster.schemas import FEED
from productmaster.sources.storage import fresh_folder, in_folder_order, overwrite_partitions, stored
from productmaster.sources.tables import Tables

LIST = ["dialect", *FEED]
#: Sheet lines that one task writes, about; they are sorted by list in its memory.
LINES_PER_TASK = 200_000


def dealt_for_sheets(products: DataFrame, dialects: DataFrame) -> DataFrame:
    """``products`` as contiguous ranges of (feed, item), each small enough to be repeated for every dialect."""
    lines = products.count() * dialects.select("dialect").distinct().count()
    return products.repartitionByRange(max(1, -(-lines // LINES_PER_TASK)), *FEED, "item_id")


def write_product_lists(master: DataFrame, dialects: DataFrame, path: str) -> DataFrame:
    """Write one CSV list per dialect and feed below ``path``; returns each list's counts.

    A list has the 62 labelled columns and blanks for nulls; its files are gzipped. Only the
    lists written are replaced. Products are moved once, before they are repeated by dialect.
    """
    master = stored(master)

    def named(products: DataFrame) -> DataFrame:
        return with_unit_names(products, dialects).withColumn("customer_unit", F.coalesce("unit_name", "order_unit"))

    lines = in_folder_order(named(dealt_for_sheets(master, dialects)), LIST)
    overwrite_partitions(conform_export(lines, lead=LIST), path, LIST, fmt="csv")
    return named(master).groupBy(*LIST).agg(
        F.count("*").alias("products"),
        F.count_if(F.col("customer_unit") != F.col("order_unit")).alias("renamed"),
        F.count_if(F.col("order_unit").isNull()).alias("without_unit"),
    )


def customer_product_lists(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write every customer profile's product list of each version and account for each list.

    Without a path the lists go to a new folder.
    """
    tables = Tables(spark, root)
    master = select_master(master_from_tables(tables))
    lists = write_product_lists(master, tables.unit_dialects(), path or fresh_folder(spark, "customer_lists"))
    label = PF.version_tag(F.col("feed_month"), F.col("currency")).alias("version_label")
    return lists.join(resolve_currency(tables.raw_catalog()), list(FEED)).select(
        *LIST, label, "products", "renamed", "without_unit"
    )
