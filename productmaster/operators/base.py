"""Row selection by feed order: first rows per key, base tiers and exact dedup.

Why aggregates and not windows: one configurable product can hold a tenth (or more)
of a feed's rows. A ``row_number()`` window would send all of that product's rows to
one task; ``min(struct(row_ord, ...))`` is an aggregate that Spark combines map-side,
so each map task ships at most one row per key before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from productmaster.schemas import FEED
from productmaster.sources.tables import clean_null_tokens


def clean_catalog(raw: DataFrame) -> DataFrame:
    """Catalog rows with null tokens turned into nulls (repeats still present)."""
    return clean_null_tokens(raw)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows kept once."""
    return df.dropDuplicates()


def distinct_rows_by_feed(df: DataFrame) -> DataFrame:
    """Exact repeated rows kept once, laid out as contiguous ranges of (feed, row_ord).

    Re-sent copies share their feed and ``row_ord``, so one range shuffle both brings
    copies together for the dedup and gives each task rows of one or a few feeds; a
    write partitioned by feed then makes files in proportion to the data instead of
    tasks times feeds.
    """
    return df.repartitionByRange(*FEED, "row_ord").dropDuplicates()


def distinct_projection(df: DataFrame, cols: Sequence[str | Column], deduplicated: bool = False) -> DataFrame:
    """Project ``cols`` next to the feed and ``row_ord``, with exact repeats counted once.

    Re-sent copies are equal in every column and share their ``row_ord``, so dropping
    repeats of the narrow projection (which keeps ``row_ord``) is the same as dropping
    repeated rows first, while shuffling only the projected columns. Rows that are
    ``deduplicated`` already, as those of the bronze table, are not shuffled at all.
    """
    rows = df.select(*FEED, "row_ord", *cols)
    return rows if deduplicated else rows.dropDuplicates()


def keep_first(df: DataFrame, keys: Sequence[str], order: str = "row_ord", cols: Sequence[str] | None = None) -> DataFrame:
    """The whole first row per key by ``order``; null keys form one group.

    Planned as a partial + final aggregate, so a hot key is reduced on the map side.
    """
    keep = [c for c in (cols if cols is not None else df.columns) if c not in keys and c != order]
    picked = df.groupBy(*keys).agg(F.min(F.struct(F.col(order), *[F.col(c) for c in keep])).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in (order, *keep)])


def base_candidates(clean: DataFrame, tier: int = 1) -> DataFrame:
    """Rows of the single-unit tier whose price is not exactly 0 (null and negative stay)."""
    return clean.where((F.col("qtyamount") == tier) & ~F.col("volumeprice").eqNullSafe(0))


def base_rows(clean: DataFrame, tier: int = 1, cols: Sequence[str] | None = None) -> DataFrame:
    """Each product's base row per feed: its first candidate row by ``row_ord``.

    ``partnum`` is compared exactly; a null part number is one product.
    """
    return keep_first(base_candidates(clean, tier), [*FEED, "partnum"], "row_ord", cols)


def base_rows_with(looked_up: DataFrame, clean: DataFrame, tier: int, cols: Sequence[str]) -> DataFrame:
    """``base_rows`` next to the further columns of ``looked_up``, which has one row for each.

    The narrow rows join in the aggregate's own shuffle, so the wide ones move no second time.
    """
    key = [*FEED, "partnum"]
    more = [c for c in looked_up.columns if c not in key]
    rows = base_candidates(clean, tier).select(*key, F.struct("row_ord", *cols).alias("_first"))
    both = rows.unionByName(looked_up.select(*key, F.struct(*more).alias("_more")), allowMissingColumns=True)
    picked = both.groupBy(*key).agg(F.min("_first").alias("_first"), F.max("_more").alias("_more"))
    return picked.select(*key, "_first.*", "_more.*")


def base_rows_by_feed(looked_up: DataFrame, clean: DataFrame, tier: int, cols: Sequence[str]) -> DataFrame:
    """``base_rows_with`` laid out as contiguous ranges of (feed, item), still in one shuffle.

    ``looked_up`` also names each base row's ``row_ord``. So nothing is reduced before rows
    move, which would sort wide rows, and those of a hot product spread over many ranges.
    """
    key = [*FEED, "partnum", "row_ord"]
    more = [c for c in looked_up.columns if c not in key]
    rows = base_candidates(clean, tier).select(*key, F.struct(*cols).alias("_first"))
    both = rows.unionByName(looked_up.select(*key, F.struct(*more).alias("_more")), allowMissingColumns=True)
    picked = both.repartitionByRange(*key).groupBy(*key).agg(F.min("_first").alias("_first"), F.max("_more").alias("_more"))
    return picked.where(F.col("_more").isNotNull()).select(*key, "_first.*", "_more.*")


def first_rows(clean: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Each product's first row per feed by ``row_ord``, whatever its tier or price."""
    return keep_first(clean, [*FEED, "partnum"], "row_ord", cols)
