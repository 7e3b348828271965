"""Scalar text rules, all built from JVM-side Spark expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from productmaster.schemas import NULL_TOKENS

# Any run of Unicode white space, the no-break space included.
WHITESPACE_RUN = r"(?U)\s+"


def null_if_token(col: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null when the value equals one of the missing-value tokens exactly."""
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def replace_fragments(col: Column, fragments: Iterable[str], value: str = " ") -> Column:
    """Replace every literal occurrence of each fragment, in order."""
    out = col
    for frag in fragments:
        out = F.replace(out, F.lit(frag), F.lit(value))
    return out


def tidy_whitespace(col: Column) -> Column:
    """Collapse white-space runs to one space and drop leading and trailing spaces."""
    return F.trim(F.regexp_replace(col, WHITESPACE_RUN, " "))


def truncate_text(col: Column, n: int) -> Column:
    """First ``n`` code points, cut regardless of word boundaries."""
    return F.substring(col, 1, n)


def join_skipping_nulls(cols: Iterable[Column], sep: str = ", ") -> Column:
    """Join values with ``sep``; nulls are skipped and all-null gives empty text."""
    return F.concat_ws(sep, *cols)


def join_printing_nulls(cols: Iterable[Column], sep: str = ", ", null_text: str = "nan") -> Column:
    """Join values with ``sep``, printing a null as ``null_text``."""
    return F.concat_ws(sep, *[F.coalesce(c, F.lit(null_text)) for c in cols])


def decode_amp(col: Column) -> Column:
    """Turn every ``&amp;`` entity into ``&``."""
    return F.replace(col, F.lit("&amp;"), F.lit("&"))


def strip_prefix(col: Column, prefix: str) -> Column:
    """Remove a leading literal prefix; values without it pass unchanged."""
    return F.when(col.startswith(prefix), F.substring(col, len(prefix) + 1, 1 << 30)).otherwise(col)
