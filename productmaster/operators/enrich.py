"""Enrichment: catalog group ids, category gap filling, trade codes and eClass translation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from productmaster.functions.dates import start_of_next_month_micros
from productmaster.operators.base import distinct_projection, keep_first
from productmaster.operators.modes import null_safe_join, pick_mode
from productmaster.operators.sizing import broadcast_if_small
from productmaster.schemas import ECLASS_TARGETS, FEED


def category_votes(clean: DataFrame, deduplicated: bool = False) -> DataFrame:
    """The feed's category profile: one row per feed, level2, level3 and UNSPSC code
    with ``votes`` (distinct rows, every tier) and ``first_row_ord``.

    It is the single source of group ids and category modes. Dropping repeats works
    on the narrow projection, and the count is combined map-side, so the hot product
    adds one counter per map task rather than shipping its rows.
    """
    return distinct_projection(clean, ["level2", "level3", "unspsccode"], deduplicated).groupBy(
        *FEED, "level2", "level3", "unspsccode"
    ).agg(F.count("*").alias("votes"), F.min("row_ord").alias("first_row_ord"))


def catalog_group_ids(votes: DataFrame, start: int = 201) -> DataFrame:
    """Number each feed's level2 values from ``start`` by first appearance in the feed.

    Uses every row whatever its tier or price, so a category whose rows are filtered
    out later still takes an id. Null is one value. The window runs over the small
    per-feed category table, never over catalog rows.
    """
    first = votes.groupBy(*FEED, "level2").agg(F.min("first_row_ord").alias("first_row_ord"))
    w = Window.partitionBy(*FEED).orderBy("first_row_ord")
    return first.withColumn("group_id", (F.row_number().over(w) + (start - 1)).cast("int"))


def attach_group_ids(products: DataFrame, groups: DataFrame) -> DataFrame:
    """Look up ``group_id`` by feed and level2, null matching null."""
    return null_safe_join(products, groups.select(*FEED, "level2", "group_id"), [*FEED, "level2"])


def category_modes(votes: DataFrame) -> dict[str, DataFrame]:
    """Mode tables for gap filling, all computed from the small vote table.

    * ``by_l2``: per feed and level2 (null level2 a group) its level3 mode, next to the feed's modes
    * ``l3_feed``: level3 mode per feed
    * ``u_by_l3``: UNSPSC mode per feed and *filled* level3 (each row filled by the level3 rule)
    * ``u_feed``: UNSPSC mode per feed
    """
    l3_by_l2 = pick_mode(votes, [*FEED, "level2"], "level3", "votes", "l3_group_mode")
    l3_feed = pick_mode(votes, list(FEED), "level3", "votes", "l3_feed_mode")
    u_feed = pick_mode(votes, list(FEED), "unspsccode", "votes", "u_feed_mode")
    by_l2 = null_safe_join(votes.select(*FEED, "level2").distinct(), l3_by_l2, [*FEED, "level2"])
    by_l2 = null_safe_join(null_safe_join(by_l2, l3_feed, list(FEED)), u_feed, list(FEED))
    filled = null_safe_join(votes, by_l2, [*FEED, "level2"])
    filled = filled.withColumn("filled_level3", F.coalesce("level3", "l3_group_mode", "l3_feed_mode"))
    u_by_l3 = pick_mode(filled, [*FEED, "filled_level3"], "unspsccode", "votes", "u_group_mode")
    return {"by_l2": by_l2, "l3_feed": l3_feed, "u_by_l3": u_by_l3, "u_feed": u_feed}


def fill_categories(products: DataFrame, modes: dict[str, DataFrame]) -> DataFrame:
    """Corrected gap fill of level3 and unspsccode; adds ``level3_filled``, ``unspsc``
    and the two ``*_imputed`` flags. Non-null values never change."""
    out = null_safe_join(products, modes["by_l2"], [*FEED, "level2"])
    out = out.withColumn("level3_filled", F.coalesce("level3", "l3_group_mode", "l3_feed_mode"))
    out = out.withColumn("level3_imputed", F.col("level3").isNull() & F.col("level3_filled").isNotNull())
    u = modes["u_by_l3"].withColumnRenamed("filled_level3", "level3_filled")
    out = null_safe_join(out, u, [*FEED, "level3_filled"])
    out = out.withColumn("unspsc", F.coalesce("unspsccode", "u_group_mode", "u_feed_mode"))
    out = out.withColumn("unspsc_imputed", F.col("unspsccode").isNull() & F.col("unspsc").isNotNull())
    return out.drop("l3_group_mode", "l3_feed_mode", "u_group_mode", "u_feed_mode")


def fill_categories_as_written(products: DataFrame, modes: dict[str, DataFrame]) -> DataFrame:
    """Gap fill as the original workflow does it: feed-wide modes only, and a null
    level2 erases level3, whose null then erases the UNSPSC code."""
    out = null_safe_join(null_safe_join(products, modes["l3_feed"], list(FEED)), modes["u_feed"], list(FEED))
    l3 = F.when(F.col("level2").isNull(), F.lit(None)).otherwise(F.coalesce("level3", "l3_feed_mode"))
    out = out.withColumn("level3_filled", l3)
    u = F.when(F.col("level3_filled").isNull(), F.lit(None)).otherwise(F.coalesce("unspsccode", "u_feed_mode"))
    return out.withColumn("unspsc", u).drop("l3_feed_mode", "u_feed_mode")


def first_trade_rows(trade: DataFrame) -> DataFrame:
    """One trade row per item number (null included): the one with the smallest row_ord."""
    return keep_first(trade, ["item_number"], "row_ord", ["commodity", "eccn", "updated_at"])


def attach_trade_codes(products: DataFrame, trade: DataFrame, key: str = "partnum") -> DataFrame:
    """Attach ``eccn``, ``commodity`` and ``matched`` from the first trade row of the item.

    The trade table grows with the catalog, so this is a shuffle join on the item key;
    AQE turns it into a broadcast at run time only when the measured side is small.
    """
    t = first_trade_rows(trade).select(
        F.col("item_number").alias("_item"), "eccn", "commodity", F.lit(True).alias("matched")
    )
    out = products.join(t, products[key].eqNullSafe(t["_item"]), "left").drop("_item")
    return out.withColumn("matched", F.coalesce("matched", F.lit(False)))


def valid_at_publication(feed_month: Column) -> Column:
    """Whether a code period (valid_from, valid_to) holds when the month after the feed's begins."""
    published_at = start_of_next_month_micros(feed_month)
    return (F.unix_micros("valid_from") < published_at) & (F.col("valid_to").isNull() | (F.unix_micros("valid_to") >= published_at))


def attach_valid_codes(products: DataFrame, periods: DataFrame, key: str = "partnum") -> DataFrame:
    """Attach ``eccn``, ``commodity`` and ``matched`` as they were valid at each feed's publication.

    An item's periods do not overlap, so a product meets one of them at most.
    """
    p = periods.select(F.col("item_number").alias("_item"), "valid_from", "valid_to", "eccn", "commodity", F.lit(True).alias("matched"))
    out = products.join(p, (products[key] == p["_item"]) & valid_at_publication(products["feed_month"]), "left")
    return out.withColumn("matched", F.coalesce("matched", F.lit(False))).drop("_item", "valid_from", "valid_to")


def impute_trade_codes(products: DataFrame, by: str = "group_id", codes: tuple[str, ...] = ("eccn", "commodity"),
                       few_groups: bool = False) -> DataFrame:
    """Fill null codes with the mode of the feed's products in the same group (each
    product votes once; null group a group). A group without any known code stays
    null. Adds ``<code>_imputed`` flags.

    Both codes are voted in one aggregate over a (kind, value) unpivot, and the mode
    table (one row per feed and group) is joined back once, without a shuffle of the
    products where the caller knows that there are ``few_groups``.
    """
    votes = products.select(
        *FEED, by, F.inline(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in codes]))
    )
    modes = pick_mode(votes, [*FEED, by, "kind"], "value", None, "mode")
    wide = modes.groupBy(*FEED, by).agg(*[F.max(F.when(F.col("kind") == c, F.col("mode"))).alias(f"_{c}_mode") for c in codes])
    out = null_safe_join(products, F.broadcast(wide) if few_groups else wide, [*FEED, by])
    for c in codes:
        out = out.withColumn(f"{c}_imputed", F.col(c).isNull() & F.col(f"_{c}_mode").isNotNull())
        out = out.withColumn(c, F.coalesce(c, f"_{c}_mode")).drop(f"_{c}_mode")
    return out


def valid_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """Crosswalk rows whose key occurs exactly once; repeated keys are unusable."""
    counts = crosswalk.groupBy("eclass5_1").agg(F.count("*").alias("_n"), *[F.first(c).alias(c) for c in ECLASS_TARGETS])
    return counts.where(F.col("_n") == 1).drop("_n")


def translate_eclass(products: DataFrame, crosswalk: DataFrame, code: str = "eclass", max_rows: int = 1_000_000) -> DataFrame:
    """Translate the 5.1 code into the six later versions; adds ``mapped``.

    Matching is exact and a null code matches nothing. The crosswalk is bounded by the
    eClass standard, so it is broadcast after a size check.
    """
    cw = valid_crosswalk(crosswalk).withColumnRenamed("eclass5_1", "_key").withColumn("mapped", F.lit(True))
    cw = broadcast_if_small(cw, max_rows)
    out = products.join(cw, products[code] == cw["_key"], "left").drop("_key")
    return out.withColumn("mapped", F.coalesce("mapped", F.lit(False)))
