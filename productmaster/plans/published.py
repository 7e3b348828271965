"""Audit of the versions as they were published, not as they would be built today.

A version is published when its month is over. Rows that arrive later, a corrected trade
code or a damaged file make it stale: the stored rows are compared with today's master and
with the shop's prices, and only stale versions are published again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from productmaster import functions as PF
from productmaster.plans.audit import reconcile
from productmaster.plans.master import MASTER_COLUMNS, CatalogInputs, master_frame, master_schema
from productmaster.plans.products import KEY
from productmaster.schemas import FEED
from productmaster.sources.storage import checkpointed, fresh_folder, stored
from productmaster.sources.tables import Tables
from productmaster.sources.versions import FeedVersions


def master_of(tables: Tables, catalog: DataFrame) -> DataFrame:
    """The master built from the given catalog rows and the whole of the other tables, laid out by feed."""
    inputs = CatalogInputs.from_raw(catalog, deduplicated=tables.catalog_deduplicated)
    wide = master_frame(inputs, tables.raw_trade(), tables.crosswalk(), tables.unit_dialects(), by_feed=True)
    return wide.select(*MASTER_COLUMNS)


def received_in_time(catalog: DataFrame) -> DataFrame:
    """Catalog rows that arrived before the month after their feed's began."""
    return catalog.where(F.unix_micros("received_at") < PF.start_of_next_month_micros(F.col("feed_month")))


def master_versions(spark: SparkSession, path: str) -> FeedVersions:
    return FeedVersions(spark, path, master_schema(), FEED, FEED)


def compare_versions(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Per feed: products stored, missing, surplus and changed against the current master.

    Rows are compared by the MD5 sum of their values, so only keys and sums are shuffled.
    """
    # Adding 0 turns a price of -0.0 into the 0.0 that it equals.
    values = [F.col(c) + F.lit(0.0) if c == "price" else F.col(c) for c in MASTER_COLUMNS if c not in KEY]
    named = F.struct(*[v.alias(f"v{n}") for n, v in enumerate(values)])
    sides = [df.select(*KEY, F.unhex(F.md5(F.to_json(named))).alias(name)) for name, df in (("stored", stored), ("current", current))]
    products = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy(*KEY).agg(
        *[F.first(name, ignorenulls=True).alias(name) for name in ("stored", "current")]
    )
    old, new = F.col("stored"), F.col("current")
    return products.groupBy(*FEED).agg(
        F.count_if(old.isNotNull()).alias("published"),
        F.count_if(old.isNull()).alias("missing"),
        F.count_if(new.isNull()).alias("surplus"),
        F.count_if(old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)).alias("changed"),
    )


def audit_and_republish(tables: Tables, path: str) -> DataFrame:
    """Audit the versions stored at ``path`` and publish the stale ones again.

    Returns one row per feed of the catalog, as found before republishing.
    """
    catalog = tables.raw_catalog()
    current = stored(master_of(tables, catalog))
    versions = master_versions(tables.spark, path)
    published = versions.read()
    mismatches = reconcile(published, tables.shop_prices()).where(F.col("status") == "mismatch")
    counts = ["published", "missing", "surplus", "changed", "price_mismatches"]
    found = (
        catalog.select(*FEED).distinct()
        .join(compare_versions(published, current), list(FEED), "left")
        .join(mismatches.groupBy(*FEED).agg(F.count("*").alias("price_mismatches")), list(FEED), "left")
        .select(*FEED, *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
        .withColumn("stale", F.col("missing") + F.col("surplus") + F.col("changed") > 0)
    )
    # Kept before the stored versions change.
    found = checkpointed(found)
    stale = found.where("stale").select(*FEED)
    if not stale.isEmpty():
        versions.write(current.join(F.broadcast(stale), list(FEED), "left_semi"), stale)
    return found


def published_version_audit(spark: SparkSession, root: str) -> DataFrame:
    """Publish every version from the rows that arrived in time, then audit and renew it."""
    tables = Tables(spark, root)
    path = fresh_folder(spark, "published")
    in_time = received_in_time(tables.raw_catalog())
    master_versions(spark, path).write(master_of(tables, in_time), in_time.select(*FEED).distinct())
    return audit_and_republish(tables, path)
