"""Most-frequent-value (mode) helpers over pre-aggregated vote tables.

Votes are counted with a partial aggregate first, so a skewed category only adds to
a counter on the map side; the mode is then picked from the small count table.
Ties go to the smallest value in binary order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_mode(votes: DataFrame, by: Sequence[str], value: str, weight: str | None = None, alias: str | None = None) -> DataFrame:
    """Per group ``by``: the non-null ``value`` with the largest total ``weight``.

    ``weight`` defaults to one vote per row. Groups without a non-null value give no row.
    """
    w = F.col(weight) if weight else F.lit(1)
    # Nulls are skipped inside the aggregate (min ignores null) rather than filtered
    # before it: a filter would be pushed down to the scan and make otherwise equal
    # branches differ, defeating the reuse of their shared shuffle.
    counted = votes.groupBy(*by, value).agg(F.sum(w).alias("_votes"))
    candidate = F.when(F.col(value).isNotNull(), F.struct((-F.col("_votes")).alias("n"), F.col(value).alias("v")))
    best = counted.groupBy(*by).agg(F.min(candidate).alias("_m"))
    return best.where(F.col("_m").isNotNull()).select(*by, F.col("_m.v").alias(alias or f"{value}_mode"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` with null matching null, keeping the left key columns."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond: Column | None = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    out = left.join(r, cond, how)
    if how in ("full", "outer", "full_outer", "fullouter", "right", "right_outer"):
        out = out.withColumns({k: F.coalesce(left[k], r[f"_r_{k}"]) for k in keys})
    return out.drop(*[f"_r_{k}" for k in keys])
