"""Order-unit normalisation and customer unit dialects."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from productmaster.profiles import DEFAULT_UNIT_CODES


def normalize_unit(col: Column, codes: Iterable[tuple[str, str]] = DEFAULT_UNIT_CODES) -> Column:
    """Upper-case the unit name, then map whole values such as EACH to their code.

    Other values pass unchanged (blanks kept, so ' Each' gives ' EACH'); null stays null.
    """
    upper = F.upper(col)
    out = None
    for name, code in codes:
        out = (F.when(upper == name, F.lit(code)) if out is None else out.when(upper == name, F.lit(code)))
    return upper if out is None else out.otherwise(upper)
