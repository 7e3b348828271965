"""Helpers that compare a Spark result with an independent DuckDB statement."""

from __future__ import annotations

import math
from collections import Counter
from importlib import resources

import duckdb

TABLES = ("catalog_feed", "trade_master", "shop_prices", "eclass_crosswalk", "unit_dialects", "trade_deliveries")


def oracle_sql(name: str) -> str:
    return resources.files("productmaster.plans").joinpath("sql", f"{name}.sql").read_text()


def duck_rows(sf_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 3)) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff(spark_rows, duck_rows_) -> tuple[Counter, Counter]:
    """Rows only on one side. Floats are compared with a small tolerance, since sums
    depend on the order in which partitions are combined."""
    a = sorted((tuple(_norm(v) if not isinstance(v, float) else v for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) if not isinstance(v, float) else v for v in r) for r in duck_rows_), key=_sort_key)
    if len(a) == len(b) and all(len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)) for x, y in zip(a, b)):
        return Counter(), Counter()
    exact_a, exact_b = normalise(spark_rows), normalise(duck_rows_)
    return exact_a - exact_b, exact_b - exact_a
