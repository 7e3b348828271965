"""Size-checked broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows.

    Used for dimension tables whose size is bounded by a standard or a configuration
    (crosswalks, unit dialects). Beyond the bound the plan falls back to a shuffle
    join, which AQE may still convert when the runtime size allows.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
