"""Price rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_price(col: Column, scale: int = 2) -> Column:
    """Round a binary double half to even after scaling, as NumPy does.

    ``rint(x * 100) / 100`` works on the binary value, so 1.015 (stored just below
    1.015) gives 1.01; Spark's ``round`` and ``bround`` would give 1.02.
    """
    factor = float(10**scale)
    return F.rint(col * F.lit(factor)) / F.lit(factor)
