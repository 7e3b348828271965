"""Version labels, audit links and reproducible sampling keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_abbrev(d: Column) -> Column:
    """Upper-case three-letter English month name, e.g. 'MAR'."""
    names = F.array(*[F.lit(m) for m in ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")])
    return F.element_at(names, F.month(d))


def period_label(d: Column) -> Column:
    """'MON YYYY', e.g. 'MAR 2026'."""
    return F.format_string("%s %04d", month_abbrev(d), F.year(d))


def version_tag(d: Column, currency: Column) -> Column:
    """'YYYYCUR-MON', e.g. '2026EUR-MAR'."""
    return F.format_string("%04d%s-%s", F.year(d), currency, month_abbrev(d))


def product_url(item_id: Column, template: str) -> Column:
    """Shop link with the item id inserted unescaped into ``{item_id}``."""
    head, _, tail = template.partition("{item_id}")
    return F.concat(F.lit(head), item_id, F.lit(tail))


def sample_key(item_id: Column, seed: int) -> Column:
    """Lower-case hex MD5 of '<seed>:<item_id>' (a null id as empty text)."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(item_id, F.lit(""))))
