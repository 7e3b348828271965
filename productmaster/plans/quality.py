"""Feed-level data-quality reports on the raw and cleaned catalog.

All of them are aggregates: the raw rows are read once, reduced map-side and only
small per-feed (or per-key) tables are shuffled.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from productmaster import functions as PF
from productmaster.functions.dates import MICROS_PER_DAY
from productmaster.operators.base import base_candidates, clean_catalog, distinct_projection, keep_first
from productmaster.operators.trade import clean_trade
from productmaster.plans.master import with_media
from productmaster.plans.products import KEY, _products
from productmaster.profiles import CORRECTED, Profile
from productmaster.schemas import ECLASS_TARGETS, FEED, PROFILED_COLUMNS
from productmaster.sources.tables import Tables

# Currency names that decide a feed's code, by priority, and the code used otherwise.
CURRENCY_PRIORITY = (("Dollar", "USD"), ("Euro", "EUR"), ("GBPound", "GBP"))
DEFAULT_CURRENCY = "SEK"


def resolve_currency(raw: DataFrame, priority=CURRENCY_PRIORITY, default: str = DEFAULT_CURRENCY) -> DataFrame:
    """One currency code per feed from the currency names of all its stored rows.

    Matching is exact (case-sensitive, untrimmed); prices are never converted.
    """
    flags = [F.bool_or(F.coalesce(F.col("curr") == name, F.lit(False))).alias(f"_has_{i}") for i, (name, _) in enumerate(priority)]
    agg = raw.groupBy(*FEED).agg(*flags)
    code = None
    for i, (_, iso) in enumerate(priority):
        code = F.when(F.col(f"_has_{i}"), F.lit(iso)) if code is None else code.when(F.col(f"_has_{i}"), F.lit(iso))
    return agg.select(*FEED, code.otherwise(F.lit(default)).alias("currency"))


def feed_currency(spark, root: str) -> DataFrame:
    """The single currency code of each feed, by fixed priority of the names it contains."""
    return resolve_currency(Tables(spark, root).raw_catalog())


def feed_currency_mix(spark, root: str) -> DataFrame:
    """Currency names per feed with row counts and shares, exposing mixed feeds."""
    clean = clean_catalog(Tables(spark, root).raw_catalog())
    counts = distinct_projection(clean, ["curr"]).groupBy(*FEED, "curr").agg(F.count("*").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(*FEED))
    return counts.withColumn("share", F.col("rows") / total)


def null_profile_of(clean: DataFrame, columns=PROFILED_COLUMNS, deduplicated: bool = False) -> DataFrame:
    """Missing values per feed and column over distinct rows, before any filter."""

    def is_missing(c: str):
        col = F.col(c)
        if dict(clean.dtypes)[c] in ("double", "float"):
            return col.isNull() | F.isnan(col)
        return col.isNull()

    # One bit per column, so that the shuffle that drops repeats moves a single number.
    bits = functools.reduce(Column.bitwiseOR, [F.when(is_missing(c), F.lit(1 << n)).otherwise(F.lit(0)).cast("long") for n, c in enumerate(columns)])
    flags = distinct_projection(clean, [bits.alias("_missing")], deduplicated)
    missing = {c: F.count_if(F.col("_missing").bitwiseAND(F.lit(1 << n)) != 0) for n, c in enumerate(columns)}
    agg = flags.groupBy(*FEED).agg(F.count("*").alias("rows"), *[count.alias(c) for c, count in missing.items()])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.select(
        *FEED, F.expr(f"stack({len(columns)}, {stacked}) as (column_name, null_count)"), "rows"
    ).select(*FEED, "column_name", F.col("null_count").cast("bigint"), "rows")


def null_profile(spark, root: str) -> DataFrame:
    """Missing values in every raw catalog column per feed, before cleaning filters rows."""
    return null_profile_of(clean_catalog(Tables(spark, root).raw_catalog()))


def labels_of(currency: DataFrame) -> DataFrame:
    """Period label and version tag per feed from its month and currency code."""
    d = F.col("feed_month")
    return currency.select(
        *FEED,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        "currency",
        PF.period_label(d).alias("period"),
        PF.version_tag(d, F.col("currency")).alias("version_tag"),
    )


def version_labels(spark, root: str) -> DataFrame:
    """Each feed's period label and version tag."""
    return labels_of(feed_currency(spark, root))


def cleaning_funnel(spark, root: str) -> DataFrame:
    """Per feed, where every raw row goes: copies, zero prices, other tiers, repeated
    single-unit rows and kept products."""
    raw = Tables(spark, root).raw_catalog()
    clean = clean_catalog(raw)
    stored = raw.groupBy(*FEED).agg(F.count("*").alias("stored_rows"))
    rows = distinct_projection(clean, ["partnum", "qtyamount", "volumeprice"])
    zero = F.col("volumeprice").eqNullSafe(0)
    other = ~zero & ~F.coalesce(F.col("qtyamount") == 1, F.lit(False))
    counts = rows.groupBy(*FEED).agg(
        F.count("*").alias("distinct_rows"),
        F.count_if(zero).alias("zero_price"),
        F.count_if(other).alias("other_tier"),
    )
    products = base_candidates(rows).groupBy(*FEED, "partnum").agg(F.lit(1).alias("_p")).groupBy(*FEED).agg(
        F.count("*").alias("products")
    )
    out = stored.join(counts, list(FEED), "left").join(products, list(FEED), "left").fillna(0, ["products"])
    out = out.withColumn(
        "repeated_base", F.col("distinct_rows") - F.col("zero_price") - F.col("other_tier") - F.col("products")
    )
    return out.select(
        *FEED, "stored_rows", "distinct_rows", "zero_price", "other_tier", "repeated_base", "products"
    )


def late_feed_rows(spark, root: str) -> DataFrame:
    """Per feed, rows received after the feed month ended and how late they were."""
    clean = clean_catalog(Tables(spark, root).raw_catalog())
    rows = distinct_projection(clean, ["received_at"])
    month_end = PF.start_of_next_month_micros(F.col("feed_month"))
    late = F.unix_micros("received_at") >= month_end
    days = F.floor((F.unix_micros("received_at") - month_end) / F.lit(MICROS_PER_DAY))
    return rows.groupBy(*FEED).agg(
        F.count("*").alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, days)).cast("int").alias("max_days_late"),
        F.max("received_at").alias("last_received_at"),
    )


def title_markup_report(spark, root: str) -> DataFrame:
    """Per feed, base-row titles with markup, entities, irregular white space or over 80 characters."""
    _, products = _products(spark, root, cols=['ptitle'])
    t = F.col("ptitle")
    markup = t.contains("<sup") | t.contains("</sup>")
    entity = t.rlike(r"&[A-Za-z]+;")
    irregular = t.rlike(r"(?U)^\s|\s$|\s\s") | t.contains("\u00a0")
    over = F.char_length(PF.clean_title(t)) > 80

    def flag(c):
        return F.count_if(F.coalesce(c, F.lit(False)))

    return products.groupBy(*FEED).agg(
        F.count("*").alias("products"),
        F.count_if(t.isNull()).alias("null_titles"),
        flag(markup).alias("with_markup"),
        flag(entity).alias("with_entities"),
        flag(irregular).alias("irregular_space"),
        flag(over).alias("over_80"),
    )


def near_duplicate_keys(spark, root: str) -> DataFrame:
    """Part numbers that differ only in case or surrounding blanks."""
    clean = clean_catalog(Tables(spark, root).raw_catalog())
    rows = distinct_projection(clean.where(F.col("partnum").isNotNull()), ["partnum"])
    per_raw = rows.groupBy("partnum").agg(F.count("*").alias("n"))
    norm = per_raw.withColumn("norm_key", F.upper(F.regexp_replace(F.col("partnum"), r"(?U)^\s+|\s+$", "")))
    grouped = norm.groupBy("norm_key").agg(
        F.sort_array(F.collect_list("partnum")).alias("variants"), F.sum("n").alias("rows")
    )
    return grouped.where(F.size("variants") >= 2)


def tier_price_anomalies(spark, root: str) -> DataFrame:
    """Adjacent price tiers of a product where the larger quantity costs more."""
    clean = clean_catalog(Tables(spark, root).raw_catalog())
    priced = clean.where(F.col("qtyamount").isNotNull() & (F.col("volumeprice") > 0))
    tiers = keep_first(priced, [*FEED, "partnum", "qtyamount"], "row_ord", ["volumeprice"])
    w = Window.partitionBy(*FEED, "partnum").orderBy("qtyamount")
    nxt = tiers.select(
        *FEED,
        "partnum",
        F.col("qtyamount").alias("q_low"),
        F.col("volumeprice").alias("price_low"),
        F.lead("qtyamount").over(w).alias("q_high"),
        F.lead("volumeprice").over(w).alias("price_high"),
    )
    return nxt.where(F.col("q_high").isNotNull() & (F.col("price_high") > F.col("price_low")))


def base_tier_conflicts(spark, root: str) -> DataFrame:
    """Products whose feed repeats the single-unit tier with different prices."""
    clean = clean_catalog(Tables(spark, root).raw_catalog())
    cand = base_candidates(distinct_projection(clean, ["partnum", "qtyamount", "volumeprice"]))
    per_price = cand.groupBy(*FEED, "partnum", "volumeprice").agg(
        F.count("*").alias("_n"), F.min("row_ord").alias("_first")
    )
    agg = per_price.groupBy(*FEED, "partnum").agg(
        F.sum("_n").cast("int").alias("rows"),
        F.count("*").cast("int").alias("distinct_prices"),
        F.min_by("volumeprice", "_first").alias("kept_price"),
        F.min("volumeprice").alias("min_price"),
        F.max("volumeprice").alias("max_price"),
    )
    return agg.where((F.col("rows") >= 2) & (F.col("distinct_prices") >= 2))


def unspsc_conflicts(spark, root: str) -> DataFrame:
    """Subcategories whose products carry more than one UNSPSC code in a feed."""
    _, products = _products(spark, root, cols=['level3', 'unspsccode'])
    coded = products.where(F.col("level3").isNotNull() & F.col("unspsccode").isNotNull())
    counts = coded.groupBy(*FEED, "level3", "unspsccode").agg(F.count("*").alias("n"))
    summary = counts.groupBy(*FEED, "level3").agg(
        F.count("*").cast("int").alias("codes"),
        F.sum("n").alias("coded"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("unspsccode").alias("code"))).alias("_top"),
    )
    return summary.where(F.col("codes") >= 2).select(
        *FEED, "level3", "codes", F.col("_top.code").alias("top_code"), (-F.col("_top.neg") / F.col("coded")).alias("top_share")
    )


def image_link_exceptions(spark, root: str, profile: Profile = CORRECTED) -> DataFrame:
    """Products whose image link is missing, foreign or left unchanged by the rewrite."""
    _, products = _products(spark, root, cols=['productimage', 'pagelink'])
    media = with_media(products, profile)
    img = F.col("productimage")
    reason = (
        F.when(img.isNull(), F.lit("missing"))
        .when(~img.startswith(profile.small_image_prefix), F.lit("foreign_prefix"))
        .when(F.col("image_large_url") == img, F.lit("not_rewritten"))
    )
    return media.select(*KEY, "productimage", reason.alias("reason")).where(F.col("reason").isNotNull())


def validate_crosswalk_of(cw: DataFrame) -> DataFrame:
    """Problems of a crosswalk: repeated keys, a loaded header line, codes that are not
    eight ASCII digits."""

    def code_ok(c: str):
        return F.col(c).rlike(r"^[0-9]{8}\z")

    header = F.coalesce(F.col("eclass5_1") == "ECLASS5_1", F.lit(False))
    bad = ~code_ok("eclass5_1")
    for c in ECLASS_TARGETS:
        bad = bad | (F.col(c).isNotNull() & ~code_ok(c))
    per_key = cw.groupBy("eclass5_1").agg(
        F.count("*").alias("n"),
        F.count_if(header).alias("header_rows"),
        F.count_if(~header & F.coalesce(bad, F.lit(True))).alias("bad_rows"),
    )
    problems = F.array(
        F.when(F.col("n") >= 2, F.struct(F.lit("duplicate_key").alias("problem"), F.col("n").alias("rows"))),
        F.when(F.col("header_rows") > 0, F.struct(F.lit("header_row").alias("problem"), F.col("header_rows").alias("rows"))),
        F.when(F.col("bad_rows") > 0, F.struct(F.lit("bad_code").alias("problem"), F.col("bad_rows").alias("rows"))),
    )
    return per_key.select("eclass5_1", F.inline(F.array_compact(problems))).select(
        "eclass5_1", "problem", F.col("rows").cast("int")
    )


def validate_crosswalk(spark, root: str) -> DataFrame:
    """Check the eClass crosswalk before use."""
    return validate_crosswalk_of(Tables(spark, root).crosswalk())


def trade_master_conflicts(spark, root: str) -> DataFrame:
    """Items whose trade-master rows disagree, with the codes the master uses."""
    trade = clean_trade(Tables(spark, root).raw_trade()).where(F.col("item_number").isNotNull())
    agg = trade.groupBy("item_number").agg(
        F.count("*").cast("int").alias("rows"),
        F.count_distinct(F.struct("eccn", "commodity")).alias("_pairs"),
        F.count_distinct("eccn").cast("int").alias("eccn_values"),
        F.count_distinct("commodity").cast("int").alias("commodity_values"),
        F.min(F.struct("row_ord", "eccn", "commodity")).alias("_first"),
    )
    return agg.where((F.col("rows") >= 2) & (F.col("_pairs") >= 2)).select(
        "item_number",
        "rows",
        "eccn_values",
        "commodity_values",
        F.col("_first.eccn").alias("kept_eccn"),
        F.col("_first.commodity").alias("kept_commodity"),
    )


def orphan_trade_items(spark, root: str) -> DataFrame:
    """Trade-master items that match no product of any catalog feed."""
    tables = Tables(spark, root)
    trade = clean_trade(tables.raw_trade()).where(F.col("item_number").isNotNull())
    items = trade.groupBy("item_number").agg(F.count("*").cast("int").alias("rows"), F.max("updated_at").alias("last_updated"))
    parts = (
        clean_catalog(tables.raw_catalog())
        .where(F.col("partnum").isNotNull())
        .select(F.col("partnum").alias("item_number"))
        .distinct()
    )
    return items.join(parts, "item_number", "left_anti")
