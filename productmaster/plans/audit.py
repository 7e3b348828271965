"""The price audit: a reproducible sample of published prices compared with the shop.

Sampling is an exact per-feed top-k by MD5 key. Instead of ranking a whole feed in one
task, it first counts products per 16-bit hash-prefix bucket (a small aggregate) and
finds each feed's cut-off bucket. Buckets before it belong to the sample as a whole, so
rows are ranked within their bucket only, about ``n / 65536`` at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from productmaster import functions as PF
from productmaster.operators.modes import null_safe_join
from productmaster.plans.master import master_rows
from productmaster.plans.products import KEY
from productmaster.plans.reports import observed_months
from productmaster.profiles import CORRECTED, Profile
from productmaster.schemas import FEED
from productmaster.sources.storage import checkpointed, fresh_folder
from productmaster.sources.tables import Tables

BUCKET_HEX_DIGITS = 4


def hashed_top_k(df: DataFrame, by: list[str], k: DataFrame, hash_col: str, tie_col: str) -> DataFrame:
    """Rows with the ``k`` smallest (``hash_col``, ``tie_col``) per group ``by``.

    ``k`` holds one row per group with an integer column ``k``. ``hash_col`` must be a
    uniformly distributed hex string so that buckets of its prefix are balanced.
    """
    bucketed = df.withColumn("_bucket", F.substring(hash_col, 1, BUCKET_HEX_DIGITS))
    sizes = bucketed.groupBy(*by, "_bucket").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).join(k, list(by), "inner")
    # The cut-off is the last bucket that k reaches into; it gives what the buckets before it leave open.
    last = F.max(F.struct("_bucket", (F.col("k") - F.col("_before")).alias("open")))
    cutoff = before.where(F.col("_before") < F.col("k")).groupBy(*by).agg(last.alias("_last"))
    cand = bucketed.join(cutoff, list(by), "inner").where(F.col("_bucket") <= F.col("_last._bucket"))
    rank = F.row_number().over(Window.partitionBy(*by, "_bucket").orderBy(hash_col, tie_col))
    kept = (F.col("_bucket") < F.col("_last._bucket")) | (F.col("_rank") <= F.col("_last.open"))
    return cand.withColumn("_rank", rank).where(kept).drop("_bucket", "_last", "_rank")


def draw_audit_sample(master: DataFrame, one_in: int = 1000, seed: int = 0, profile: Profile = CORRECTED) -> DataFrame:
    """``floor(n / one_in)`` products per feed without replacement, with their shop links."""
    keyed = master.select(*KEY, "price", *(["row_ord"] if "row_ord" in master.columns else [])).withColumn(
        "_h", PF.sample_key(F.col("item_id"), seed)
    )
    k = master.groupBy(*FEED).agg(F.floor(F.count("*") / F.lit(one_in)).cast("long").alias("k"))
    sample = hashed_top_k(keyed, list(FEED), k, "_h", "item_id")
    return sample.withColumn("product_url", PF.product_url(F.col("item_id"), profile.link_template)).drop("_h")


def audit_sample(spark, root: str, one_in: int = 1000, seed: int = 0) -> DataFrame:
    """Reproducible one-in-``one_in`` price sample per feed with each item's shop link."""
    return draw_audit_sample(master_rows(spark, root), one_in, seed).select(*KEY, "price", "product_url")


def latest_observations(shop: DataFrame) -> DataFrame:
    """Per item, market and UTC month: the latest observation (the greater price on equal
    times, a null price lowest)."""
    obs = observed_months(shop)
    best = obs.groupBy("item_id", "market", "obs_month").agg(
        F.max(
            F.struct("observed_at", F.col("observed_price").isNotNull().alias("_has"), "observed_price")
        ).alias("_b")
    )
    return best.select("item_id", "market", "obs_month", F.col("_b.observed_price").alias("observed_price"))


def price_status(tolerance: float) -> Column:
    """How a published price compares with the observed one; 'missing' where either is unknown."""
    return (
        F.when(F.col("price").isNull() | F.col("observed_price").isNull(), F.lit("missing"))
        .when(F.abs(F.col("observed_price") - F.col("price")) <= F.lit(tolerance + 1e-9), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )


def reconcile(master: DataFrame, shop: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Each master row with the shop's price of that market and month and a status."""
    obs = latest_observations(shop).select(
        F.col("item_id").alias("_item"), F.col("market").alias("_market"), F.col("obs_month").alias("_month"),
        "observed_price",
    )
    cond = (master["item_id"] == obs["_item"]) & (master["market"] == obs["_market"]) & (master["feed_month"] == obs["_month"])
    joined = master.join(obs, cond, "left")
    return joined.withColumn("status", price_status(tolerance)).drop("_item", "_market", "_month")


def price_reconciliation(spark, root: str, tolerance: float = 0.01) -> DataFrame:
    """Each published single-unit price against the shop's price in the same market and month."""
    tables = Tables(spark, root)
    master = master_rows(spark, root).select(*KEY, "price")
    return reconcile(master, tables.shop_prices(), tolerance).select(*KEY, "price", "observed_price", "status")


def last_known_prices(master: DataFrame, shop: DataFrame) -> DataFrame:
    """Each master row with the last price that the shop showed by the end of its feed's month.

    Prices of earlier months count where the month itself has none; ``days_old`` tells how
    many whole days before the month's end the price was seen. Versions and observations are
    put in one order per product, where each month has one of either at most, so no range
    of times is joined.
    """
    priced = observed_months(shop.where(F.col("item_id").isNotNull() & F.col("observed_price").isNotNull()))
    last = F.max(F.struct("observed_at", "observed_price")).alias("seen")
    seen = priced.groupBy("market", "item_id", F.col("obs_month").alias("feed_month")).agg(last)
    versions = master.select(*KEY, "price", F.lit(True).alias("published"))
    both = versions.unionByName(seen.withColumn("published", F.lit(False)), allowMissingColumns=True)
    so_far = Window.partitionBy("market", "item_id").orderBy("feed_month", "published").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = both.withColumn("seen", F.last("seen", ignorenulls=True).over(so_far)).where("published")
    age = PF.start_of_next_month_micros(F.col("feed_month")) - F.unix_micros("seen.observed_at")
    return known.select(*KEY, "price", "seen.observed_price", F.floor(age / F.lit(86_400_000_000)).cast("int").alias("days_old"))


def price_reconciliation_as_published(spark, root: str, tolerance: float = 0.01) -> DataFrame:
    """Each published single-unit price against the last price the shop had shown by then."""
    known = last_known_prices(master_rows(spark, root), Tables(spark, root).shop_prices())
    return known.select(*KEY, "price", "observed_price", "days_old", price_status(tolerance).alias("status"))


def published_prices(published: DataFrame, base: DataFrame) -> DataFrame:
    """The prices of published versions as stored, with each product's place in its feed."""
    month = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.lit(1))
    stored = published.withColumn("feed_month", month).select(*KEY, "price")
    return null_safe_join(stored, base.select(*KEY, "row_ord"), list(KEY))


def audit_verdicts(master: DataFrame, shop: DataFrame, one_in: int = 1000, seed: int = 0, tolerance: float = 0.01) -> tuple[DataFrame, DataFrame]:
    """(verdict per feed, sampled items with status and shop link)."""
    # One narrow row per product, materialised once: the sample, the per-feed counts
    # and the list of audited versions all read it instead of rebuilding the master.
    keyed = checkpointed(master.select(*KEY, "price", "row_ord"))
    sample = draw_audit_sample(keyed, one_in, seed)
    checked = checkpointed(reconcile(sample, shop, tolerance))
    bad = F.col("status") != "match"
    stats = checked.groupBy(*FEED).agg(
        F.count("*").alias("sampled"),
        F.count_if(F.col("status") == "match").alias("matched"),
        F.count_if(F.col("status") == "mismatch").alias("mismatched"),
        F.count_if(F.col("status") == "missing").alias("missing"),
        F.min_by("item_id", F.when(bad, F.col("row_ord"))).alias("first_failing_item"),
    )
    feeds = keyed.select(*FEED).distinct()
    out = feeds.join(stats, list(FEED), "left").fillna(0, ["sampled", "matched", "mismatched", "missing"])
    out = out.withColumn("passed", (F.col("mismatched") == 0) & (F.col("missing") == 0))
    verdict = out.select(*FEED, "sampled", "matched", "mismatched", "missing", "passed", "first_failing_item")
    return verdict, checked.select(*KEY, "price", "observed_price", "status", "product_url")


def run_price_audit(master: DataFrame, shop: DataFrame, out: str, one_in: int = 1000, seed: int = 0,
                    tolerance: float = 0.01) -> DataFrame:
    """Audit every version: append one verdict row per version to ``out``/verdicts and
    keep the sampled items with their status and shop link in ``out``/sampled.

    Rows of both tables carry the run's id, time and seed; only this run's verdicts are
    returned."""
    verdict, checked = audit_verdicts(master, shop, one_in, seed, tolerance)
    run_id = uuid.uuid4().hex
    stamp = {"run_id": F.lit(run_id), "run_at": F.lit(dt.datetime.now(dt.timezone.utc)), "seed": F.lit(seed)}
    checked.withColumns(stamp).write.mode("append").parquet(f"{out}/sampled")
    verdict.withColumns(stamp).write.mode("append").parquet(f"{out}/verdicts")
    return master.sparkSession.read.parquet(f"{out}/verdicts").where(F.col("run_id") == run_id).select(
        *FEED, "sampled", "matched", "mismatched", "missing", "passed", "first_failing_item"
    )


def price_audit_run(spark, root: str, one_in: int = 1000, seed: int = 0, tolerance: float = 0.01) -> DataFrame:
    """Seeded price audit of every published version with a pass or fail verdict."""
    tables = Tables(spark, root)
    master = master_rows(spark, root)
    return run_price_audit(master, tables.shop_prices(), fresh_folder(spark, "price_audit"), one_in, seed, tolerance)
