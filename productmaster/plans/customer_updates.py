"""Update files per customer profile: what changed since the previous version of a market.

A customer who applies the files of a market in month order, starting from nothing, holds
the full list of the latest month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from productmaster.operators.sizing import broadcast_if_small
from productmaster.operators.units import with_unit_names
from productmaster.plans.customer_lists import LIST, dealt_for_sheets
from productmaster.plans.master import master_from_tables, select_master
from productmaster.plans.products import EXPORT_LAYOUT, conform_export
from productmaster.plans.publish import BROADCAST_FEEDS
from productmaster.schemas import FEED
from productmaster.sources.storage import checkpointed, fresh_folder, in_folder_order, stored
from productmaster.sources.tables import Tables
from productmaster.sources.versions import FeedVersions

#: What a sheet's columns are filled from. A customer's unit name follows from the order unit.
LISTED = [c for c in dict.fromkeys(source for _, source in EXPORT_LAYOUT) if not c.startswith("'") and c not in ("item_id", "customer_unit")]


def update_files(spark: SparkSession, path: str) -> FeedVersions:
    """The update files below ``path``: CSV sheets with the kind of change before the 62 labelled columns."""
    texts = ["change", *[label for label, _ in EXPORT_LAYOUT], "dialect", "market"]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in texts]).add("feed_month", T.DateType())
    return FeedVersions(spark, path, schema, LIST, LIST, "csv")


def previous_months(master: DataFrame) -> DataFrame:
    """(feed, prev_month, next_month): each version's neighbours among its market's versions."""
    in_market = Window.partitionBy("market").orderBy("feed_month")
    months = {"prev_month": F.lag("feed_month").over(in_market), "next_month": F.lead("feed_month").over(in_market)}
    return master.select(*FEED).distinct().withColumns(months)


def product_changes(master: DataFrame, feeds: DataFrame) -> DataFrame:
    """(feed, item_id, change, product): each product as added, changed, removed or unchanged.

    ``product`` holds what the sheets list of added and changed products. Blank and null
    text are equal, as both are written as blanks. Rows are shuffled once, by product.
    """
    texts = {f.name for f in master.schema if isinstance(f.dataType, T.StringType)}
    listed = F.struct(*[(F.nullif(F.col(c), F.lit("")) if c in texts else F.col(c)).alias(c) for c in LISTED])
    rows = master.select(*FEED, "item_id", listed.alias("product")).join(broadcast_if_small(feeds, BROADCAST_FEEDS), list(FEED))
    versions = Window.partitionBy("market", "item_id").orderBy("feed_month")
    before, after = F.lag("feed_month").over(versions), F.lead("feed_month").over(versions)
    seen = rows.withColumns({"before": before, "after": after, "earlier": F.lag("product").over(versions)})
    known = F.col("before") == F.col("prev_month")
    change = F.when(known & F.col("product").eqNullSafe(F.col("earlier")), "unchanged").when(known, "changed").otherwise("added")
    stays = F.col("next_month").isNull() | F.col("after").eqNullSafe(F.col("next_month"))
    here = F.struct("feed_month", change.alias("change"), F.when(change != "unchanged", F.col("product")).alias("product"))
    gone = F.struct(F.col("next_month").alias("feed_month"), F.lit("removed").alias("change"), F.lit(None).cast(rows.schema["product"].dataType).alias("product"))
    return seen.select("market", "item_id", F.inline(F.when(stays, F.array(here)).otherwise(F.array(here, gone))))


def write_update_lists(master: DataFrame, dialects: DataFrame, path: str) -> DataFrame:
    """Write one update file per dialect and feed below ``path``; returns each file's counts.

    Added and changed products are written in full, removed ones with their part number
    only. New files replace earlier ones of the same dialect and feed, also where nothing
    has changed. Versions are compared once for all dialects, and changes are moved once,
    before they are repeated by dialect.
    """
    master = stored(master)
    feeds = checkpointed(previous_months(master))
    # Unchanged products are kept without their content.
    changes = stored(product_changes(master, feeds))
    kinds = [F.count_if(F.col("change") == kind).alias(kind) for kind in ("added", "changed", "removed", "unchanged")]
    counts = changes.groupBy(*FEED).agg(*kinds).join(feeds.select(*FEED, "prev_month"), list(FEED))
    profiles = dialects.agg(F.collect_set("dialect").alias("dialects"))
    counts = checkpointed(counts.join(F.broadcast(profiles)).select(F.explode("dialects").alias("dialect"), "*").drop("dialects"))
    written = changes.where("change != 'unchanged'").select(*FEED, "item_id", "change", "product.*")
    named = with_unit_names(dealt_for_sheets(written, dialects), dialects).withColumn("customer_unit", F.coalesce("unit_name", "order_unit"))
    sheets = conform_export(in_folder_order(named, LIST), lead=[*LIST, "change"])
    in_full = F.col("change") != "removed"
    blank = [c if c == "SUPPLIER_AID" else F.when(in_full, F.col(f"`{c}`")).alias(c) for c, _ in EXPORT_LAYOUT]
    files = update_files(master.sparkSession, path)
    files.write(sheets.select("change", *blank, *LIST), counts, counts.select(*LIST, (F.col("added") + F.col("changed") + F.col("removed")).alias("rows")))
    return counts.select(*LIST, "prev_month", "added", "changed", "removed", "unchanged")


def customer_update_lists(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write what changed since the previous version for every customer profile, and count it.

    Without a path the files go to a new folder.
    """
    tables = Tables(spark, root)
    return write_update_lists(select_master(master_from_tables(tables)), tables.unit_dialects(), path or fresh_folder(spark, "customer_updates"))
