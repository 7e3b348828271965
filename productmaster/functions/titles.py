"""Pack size, content unit and description rules applied to product titles.

All rules are regular-expression searches evaluated by Spark's JVM regex engine, so
the whole classification runs inside one generated projection. ``(?U)`` makes ``\\s``
match every Unicode white space, the no-break space included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from productmaster.functions.text import replace_fragments, tidy_whitespace, truncate_text
from productmaster.profiles import (
    AS_WRITTEN_PACK_UNIT_PATTERN,
    AS_WRITTEN_PAIR_UNIT_PATTERN,
    AS_WRITTEN_QUANTITY_RULES,
    MARKUP_FRAGMENTS,
    NUMBER_PACK_PATTERN,
    PACK_OF_PATTERN,
    PAIR_PATTERN,
)

_CI = "(?iU)"
_CS = "(?U)"


def _found(title: Column, pattern: str) -> Column:
    """True when the pattern matches somewhere; false (not null) for a null title."""
    return F.coalesce(title.rlike(pattern), F.lit(False))


def pack_quantity(title: Column) -> Column:
    """Items per pack: the number after 'pack of', else before 'pack', else 1.

    The leftmost match of each pattern counts. A number beyond the int range gives 1.
    """
    of_match = _found(title, _CI + PACK_OF_PATTERN)
    num_match = _found(title, _CI + NUMBER_PACK_PATTERN)
    digits = (
        F.when(of_match, F.regexp_extract(title, _CI + PACK_OF_PATTERN, 1))
        .when(num_match, F.regexp_extract(title, _CI + NUMBER_PACK_PATTERN, 1))
    )
    return F.coalesce(digits.try_cast("int"), F.lit(1))


def content_unit(title: Column, order_unit: Column) -> Column:
    """'PR' for pair wording, else 'PK' when a pack quantity is stated, else the order unit."""
    pack = _found(title, _CI + PACK_OF_PATTERN) | _found(title, _CI + NUMBER_PACK_PATTERN)
    return F.when(_found(title, _CI + PAIR_PATTERN), F.lit("PR")).when(pack, F.lit("PK")).otherwise(order_unit)


def pack_quantity_as_written(title: Column) -> Column:
    """Quantity from the original ordered rules: the last matching rule wins, default 1."""
    out = F.lit(1)
    for qty, pattern in AS_WRITTEN_QUANTITY_RULES:
        out = F.when(_found(title, _CS + pattern), F.lit(qty)).otherwise(out)
    return out


def content_unit_as_written(title: Column, order_unit: Column) -> Column:
    """Content unit from the original two patterns: PK, then PR overriding it."""
    return (
        F.when(_found(title, _CS + AS_WRITTEN_PAIR_UNIT_PATTERN), F.lit("PR"))
        .when(_found(title, _CS + AS_WRITTEN_PACK_UNIT_PATTERN), F.lit("PK"))
        .otherwise(order_unit)
    )


def clean_title(title: Column) -> Column:
    """Title with markup fragments replaced by spaces and white space tidied."""
    return tidy_whitespace(replace_fragments(title, MARKUP_FRAGMENTS, " "))


def descriptions(title: Column, short_len: int = 80, as_written: bool = False) -> tuple[Column, Column]:
    """(short, long) descriptions. As written, the raw title is used for both."""
    text = title if as_written else clean_title(title)
    return truncate_text(text, short_len), text
