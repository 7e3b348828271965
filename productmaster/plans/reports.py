"""Reports over the product master: history, coverage, translation and completeness.

Per-product windows are partitioned by (market, item_id) and see at most one row per
month; per-feed results come from aggregates. No report windows over a whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from productmaster import functions as PF
from productmaster.operators.base import clean_catalog
from productmaster.operators.modes import null_safe_join
from productmaster.plans.master import CatalogInputs, master_from_tables, master_rows
from productmaster.plans.products import KEY, _translated
from productmaster.plans.quality import resolve_currency
from productmaster.schemas import ECLASS_TARGETS, FEED
from productmaster.sources.tables import Tables


def _master(spark, root: str) -> DataFrame:
    return master_from_tables(Tables(spark, root))


def _rows(spark, root: str, **parts) -> DataFrame:
    return master_rows(spark, root, **parts)


def previous_feed_months(feeds: DataFrame) -> DataFrame:
    """For each (market, feed_month), the latest earlier feed month of that market."""
    w = Window.partitionBy("market").orderBy("feed_month")
    return feeds.select(*FEED).distinct().withColumn("prev_month", F.lag("feed_month").over(w))


def feeds_of(spark, root: str) -> DataFrame:
    return Tables(spark, root).raw_catalog().select(*FEED).distinct()


def observed_months(shop: DataFrame) -> DataFrame:
    """Shop observations with the UTC calendar month they fall in."""
    return shop.withColumn("obs_month", PF.utc_month(F.col("observed_at")))


def shop_price_coverage(spark, root: str) -> DataFrame:
    """Per feed, the share of published products observed on the shop that month."""
    master = _rows(spark, root).select(*KEY)
    seen = observed_months(Tables(spark, root).shop_prices()).select(
        F.col("item_id").alias("_item"), F.col("market").alias("_market"), F.col("obs_month").alias("_month")
    ).distinct().withColumn("_seen", F.lit(True))
    cond = (master["item_id"] == seen["_item"]) & (master["market"] == seen["_market"]) & (master["feed_month"] == seen["_month"])
    joined = master.join(seen, cond, "left")
    agg = joined.groupBy(*FEED).agg(F.count("*").alias("products"), F.count_if(F.col("_seen").isNotNull()).alias("observed"))
    return agg.withColumn("share", F.col("observed") / F.col("products"))


def observed_currency_mismatch(spark, root: str) -> DataFrame:
    """Shop observations shown in another currency than their market's feed of that month."""
    tables = Tables(spark, root)
    feeds = resolve_currency(tables.raw_catalog()).withColumnRenamed("currency", "feed_currency")
    shop = observed_months(tables.shop_prices().where(F.col("currency").isNotNull()).dropDuplicates())
    joined = shop.join(
        feeds, (shop["market"] == feeds["market"]) & (shop["obs_month"] == feeds["feed_month"]), "inner"
    ).drop(feeds["market"])
    return joined.where(F.col("currency") != F.col("feed_currency")).select(
        "item_id", "market", "observed_at", "currency", "feed_currency"
    )


def _by_product(order: str = "feed_month") -> Window:
    return Window.partitionBy("market", "item_id").orderBy(order)


def price_history_scd(spark, root: str) -> DataFrame:
    """Each product's single-unit price history per market as validity intervals."""
    m = _rows(spark, root).select("market", "item_id", "feed_month", "price")
    w = _by_product()
    prev = F.lag("price").over(w)
    first = F.row_number().over(w) == 1
    m = m.withColumn("_new_run", (first | ~F.col("price").eqNullSafe(prev)).cast("int"))
    m = m.withColumn("_run", F.sum("_new_run").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    m = m.withColumn("_latest", F.max("feed_month").over(Window.partitionBy("market", "item_id")))
    runs = m.groupBy("market", "item_id", "_run").agg(
        F.min("feed_month").alias("valid_from"),
        F.max("feed_month").alias("valid_to"),
        F.first("price").alias("price"),
        F.count("*").cast("int").alias("months"),
        F.max(F.col("feed_month") == F.col("_latest")).alias("is_current"),
    )
    return runs.select("market", "item_id", "valid_from", "valid_to", "price", "months", "is_current")


def product_lifecycle(spark, root: str) -> DataFrame:
    """Each product's life per market: first and last month, presence, gaps and prices."""
    m = _rows(spark, root)
    agg = m.groupBy("market", "item_id").agg(
        F.min("feed_month").alias("first_month"),
        F.max("feed_month").alias("last_month"),
        F.count_distinct("feed_month").cast("int").alias("months_present"),
        F.min_by("price", "feed_month").alias("first_price"),
        F.max_by("price", "feed_month").alias("last_price"),
    )
    span = F.months_between("last_month", "first_month").cast("int") + 1
    return agg.select(
        "market",
        "item_id",
        "first_month",
        "last_month",
        "months_present",
        (span - F.col("months_present")).cast("int").alias("gap_months"),
        "first_price",
        "last_price",
    )


def price_change_report(spark, root: str) -> DataFrame:
    """Every single-unit price change of a product between its consecutive months."""
    m = _rows(spark, root).select("market", "item_id", "feed_month", "price")
    w = _by_product()
    m = m.withColumn("prev_month", F.lag("feed_month").over(w)).withColumn("prev_price", F.lag("price").over(w))
    changed = m.where(F.col("prev_month").isNotNull() & ~F.col("price").eqNullSafe(F.col("prev_price")))
    ratio = F.when(F.col("prev_price") != 0, F.col("price") / F.col("prev_price") - 1)
    return changed.select("market", "item_id", "feed_month", "prev_month", "prev_price", "price", ratio.alias("change_ratio"))


# Master columns compared between consecutive months, in report order.
DIFF_COLUMNS = ("price", "order_unit", "content_unit", "pack_qty", "short_desc", "eccn", "commodity", "eclass5_1")


def version_diff(spark, root: str) -> DataFrame:
    """Products added, removed or changed against the market's previous month."""
    m = _rows(spark, root, trade_codes=True, titles=True).select(*KEY, *DIFF_COLUMNS)
    months = previous_feed_months(feeds_of(spark, root)).where(F.col("prev_month").isNotNull())
    cur = m.join(months, list(FEED), "inner")
    prev = m.select(
        "market",
        F.col("feed_month").alias("prev_month"),
        "item_id",
        *[F.col(c).alias(f"_p_{c}") for c in DIFF_COLUMNS],
    ).join(months, ["market", "prev_month"], "inner")
    joined = null_safe_join(
        cur.withColumn("_in_cur", F.lit(True)),
        prev.withColumn("_in_prev", F.lit(True)).withColumnRenamed("prev_month", "_prev_month2"),
        ["market", "feed_month", "item_id"],
        "full",
    )
    diffs = [F.when(~F.col(c).eqNullSafe(F.col(f"_p_{c}")), F.lit(c)) for c in DIFF_COLUMNS]
    change = (
        F.when(F.col("_in_prev").isNull(), F.lit("added"))
        .when(F.col("_in_cur").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    out = joined.select(
        "market",
        "feed_month",
        F.coalesce("prev_month", "_prev_month2").alias("prev_month"),
        "item_id",
        change.alias("change"),
        F.when(change == "changed", F.array_compact(F.array(*diffs))).otherwise(F.array().cast("array<string>")).alias(
            "changed_columns"
        ),
    )
    return out.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def group_id_drift(spark, root: str) -> DataFrame:
    """Categories whose group id changes from one month to the next in a market."""
    groups = CatalogInputs.from_raw(Tables(spark, root).raw_catalog()).groups.select(*FEED, "level2", "group_id")
    months = previous_feed_months(groups).where(F.col("prev_month").isNotNull())
    cur = groups.join(months, list(FEED), "inner")
    prev = groups.select(
        "market", F.col("feed_month").alias("prev_month"), "level2", F.col("group_id").alias("prev_group_id")
    )
    joined = null_safe_join(cur, prev, ["market", "prev_month", "level2"], "inner")
    return joined.where(F.col("group_id") != F.col("prev_group_id")).select(
        *FEED, "level2", "prev_month", "prev_group_id", "group_id"
    )


# Target versions of the eClass translation, with their report names.
ECLASS_VERSION_NAMES = ("6.0", "6.2", "7.0", "7.1", "10.0.1", "10.1")


def eclass_version_changes(spark, root: str) -> DataFrame:
    """Per feed and target version: products whose code stays, changes, retires or is unmapped."""
    t = _translated(spark, root)
    pairs = ", ".join(f"'{name}', `{col}`" for name, col in zip(ECLASS_VERSION_NAMES, ECLASS_TARGETS))
    long = t.select(*FEED, "eclass5_1", "mapped", F.expr(f"stack({len(ECLASS_TARGETS)}, {pairs}) as (version, target)"))
    mapped = F.col("mapped")
    return long.groupBy(*FEED, "version").agg(
        F.count_if(mapped & (F.col("target") == F.col("eclass5_1"))).alias("same"),
        F.count_if(mapped & F.col("target").isNotNull() & ~F.col("target").eqNullSafe(F.col("eclass5_1"))).alias("changed"),
        F.count_if(mapped & F.col("target").isNull()).alias("retired"),
        F.count_if(~mapped).alias("unmapped"),
    )


def unmapped_eclass_codes(spark, root: str) -> DataFrame:
    """eClass 5.1 codes in use that the crosswalk cannot translate."""
    t = _translated(spark, root).where(F.col("eclass5_1").isNotNull() & ~F.col("mapped"))
    return t.groupBy("eclass5_1").agg(
        F.count("*").alias("products"),
        F.count_distinct("item_id").alias("items"),
        F.count_distinct(*FEED).cast("int").alias("feeds"),
    )


def export_control_review_queue(spark, root: str) -> DataFrame:
    """Products whose export-control or commodity code was guessed or is missing."""
    m = _rows(spark, root, trade_codes=True)
    reason = (
        F.when(F.col("eccn").isNull(), F.lit("eccn_missing"))
        .when(F.col("eccn_imputed"), F.lit("eccn_imputed"))
        .when(F.col("commodity").isNull(), F.lit("commodity_missing"))
        .when(F.col("commodity_imputed"), F.lit("commodity_imputed"))
    )
    return m.select(*KEY, "group_id", "eccn", "eccn_imputed", "commodity", "commodity_imputed", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def category_summary(spark, root: str) -> DataFrame:
    """Per feed, category and subcategory: product counts and price range."""
    m = _rows(spark, root, categories=True)
    priced = F.col("price") > 0
    p = F.when(priced, F.col("price"))
    return m.groupBy(*FEED, "level2", "level3").agg(
        F.count("*").alias("products"),
        F.count_if(F.coalesce(priced, F.lit(False))).alias("priced"),
        F.min(p).alias("min_price"),
        F.max(p).alias("max_price"),
        F.avg(p).alias("avg_price"),
    )


def market_coverage(spark, root: str) -> DataFrame:
    """For each month and product, the markets listing it."""
    m = _rows(spark, root)
    return m.groupBy("feed_month", "item_id").agg(F.sort_array(F.collect_set("market")).alias("markets")).withColumn(
        "market_count", F.size("markets").cast("int")
    )


# Exported master columns whose fill rate is reported.
COMPLETENESS_COLUMNS = (
    "price",
    "order_unit",
    "content_unit",
    "pack_qty",
    "short_desc",
    "group_id",
    "keyword",
    "unspsc",
    "image_small",
    "image_large_url",
    "page_url",
    "eccn",
    "commodity",
    "eclass5_1",
    "eclass6_0",
    "eclass10_1",
)


def master_completeness(spark, root: str) -> DataFrame:
    """Per feed and exported column: the share of products with a value."""
    m = _master(spark, root)
    types = dict(m.dtypes)

    def has_value(c: str):
        col = F.col(c)
        return col.isNotNull() & (col != "") if types[c] == "string" else col.isNotNull()

    agg = m.groupBy(*FEED).agg(F.count("*").alias("products"), *[F.count_if(has_value(c)).alias(c) for c in COMPLETENESS_COLUMNS])
    pairs = ", ".join(f"'{c}', `{c}`" for c in COMPLETENESS_COLUMNS)
    long = agg.select(*FEED, "products", F.expr(f"stack({len(COMPLETENESS_COLUMNS)}, {pairs}) as (column_name, filled)"))
    return long.select(*FEED, "column_name", F.col("filled").cast("bigint"), "products", (F.col("filled") / F.col("products")).alias("share"))


def approx_products_per_feed(spark, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products per feed (HyperLogLog++, relative error ``rsd``)."""
    clean = clean_catalog(Tables(spark, root).raw_catalog())
    return clean.groupBy(*FEED).agg(F.approx_count_distinct("partnum", rsd).cast("double").alias("approx_products"))


def approx_price_quantiles(spark, root: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th-percentile price per feed and category.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a skewed
    category is summarised map-side; its rank error is at most n / ``accuracy``.
    """
    m = _rows(spark, root).where(F.col("price") > 0)
    agg = m.groupBy(*FEED, "level2").agg(
        F.count("*").alias("products"), F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_q")
    )
    return agg.select(*FEED, "level2", "products", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_top_level3(spark, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most common filled subcategories over all master rows.

    The counts are exact (a partial aggregate on a low-cardinality key is cheaper than a
    sketch here) and therefore inside any error bound; the top-k is planned as a
    bounded sort (``TakeOrderedAndProject``).
    """
    m = _rows(spark, root, categories=True).where(F.col("level3").isNotNull())
    top = m.groupBy("level3").agg(F.count("*").cast("double").alias("approx_products")).orderBy(
        F.desc("approx_products"), "level3"
    ).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("approx_products"), "level3")).cast("int"))
