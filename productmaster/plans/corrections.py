"""Corrections of published prices, as the price audit demands them.

Where the shop shows another price than the published version, the version is published
again with the shop's price. Prices are never converted, so an observation in another
currency than the feed's corrects nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from productmaster.plans.audit import reconcile
from productmaster.plans.products import KEY
from productmaster.plans.publish import VERSION_KEYS, PublishRun
from productmaster.plans.reports import observed_months
from productmaster.sources.storage import checkpointed, fresh_folder
from productmaster.sources.tables import Tables


def observations_used(shop: DataFrame) -> DataFrame:
    """Per item, market and month the observation the audit compares with, and its currency.

    It is the latest one; at equal times the greater price, then the greater currency counts.
    """
    best = F.max(F.struct("observed_at", F.col("observed_price").isNotNull(), "observed_price", "currency")).alias("best")
    return observed_months(shop).groupBy("item_id", "market", F.col("obs_month").alias("feed_month")).agg(best).select(
        "item_id", "market", "feed_month", "best.observed_at", F.col("best.currency").alias("shown_currency")
    )


def price_corrections(published: DataFrame, shop: DataFrame) -> DataFrame:
    """Published products whose shop price differs and is above 0 in the version's own currency."""
    month = F.make_date("year", "month", F.lit(1))
    stored = published.select("market", month.alias("feed_month"), "item_id", "price", "currency")
    wrong = reconcile(stored, shop).where((F.col("status") == "mismatch") & (F.col("observed_price") > 0))
    return wrong.join(observations_used(shop), list(KEY)).where(F.col("shown_currency") == F.col("currency")).select(
        *KEY, F.col("price").alias("old_price"), F.col("observed_price").alias("new_price"), "currency", "observed_at"
    )


def with_new_prices(published: DataFrame, new: DataFrame) -> DataFrame:
    """``published`` with ``new_price`` as the price where ``new`` has one, laid out by version.

    The ranges that the rows are written by also bring them together with their prices, so
    they are moved once.
    """
    key = [*VERSION_KEYS, "item_id"]
    rows = published.select(*key, F.struct(*[c for c in published.columns if c not in key]).alias("row"))
    both = rows.unionByName(new.select(*key, "new_price"), allowMissingColumns=True).repartitionByRange(*key)
    products = both.groupBy(*key).agg(F.max("row").alias("row"), F.max("new_price").alias("new_price"))
    priced = products.select(*key, "row.*", "new_price").withColumn("price", F.coalesce("new_price", "price"))
    return priced.select(*published.columns)


def correct_published_prices(run: PublishRun) -> DataFrame:
    """Publish the versions with wrong prices again, corrected, and return one row per corrected product."""
    published = run.published()
    corrections = checkpointed(price_corrections(published, run.tables.shop_prices()))
    new = corrections.select(
        "market", F.year("feed_month").alias("year"), F.month("feed_month").alias("month"), "currency", "item_id", "new_price"
    )
    versions = new.select(*VERSION_KEYS).distinct()
    if not corrections.isEmpty():
        run.publish(with_new_prices(run.master.read(feeds=versions), new), versions, "CORRECTED")
    return corrections


def publish_price_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Publish every feed, then correct the prices that the shop shows otherwise."""
    run = PublishRun(Tables(spark, root), fresh_folder(spark, "publish"))
    run.run()
    return correct_published_prices(run)
