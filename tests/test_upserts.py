"""Current-state tables give the same result whatever the merge order."""

import datetime as dt

from pyspark.sql import functions as F

from productmaster.plans.upserts import (
    current_master_table,
    current_master_view,
    merge_current_master,
    master_state_rows,
    merge_trade_codes,
    trade_codes_view,
    trade_state_rows,
    upsert_current_master,
)
from productmaster.schemas import TRADE_SCHEMA


def _master(spark):
    rows = [
        ("DE", dt.date(2026, 1, 1), "A", 1.0, "C62", "EAR99", "1"),
        ("DE", dt.date(2026, 3, 1), "A", 2.0, "C62", "EAR99", "1"),
        ("DE", dt.date(2026, 2, 1), "B", 5.0, "MTR", None, "2"),
        ("DE", dt.date(2026, 3, 1), None, 7.0, "C62", None, None),
    ]
    return spark.createDataFrame(rows, "market string, feed_month date, item_id string, price double, order_unit string, eccn string, eclass5_1 string")


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_current_master_any_order(spark, tmp_path):
    m = _master(spark)
    all_at_once = current_master_view(merge_current_master(master_state_rows(m)))
    table = current_master_table(spark, str(tmp_path / "cm"))
    months = [dt.date(2026, 3, 1), dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 3, 1)]
    for month in months:
        got = upsert_current_master(table, m.where(F.col("feed_month") == month))
    assert _sorted(got) == _sorted(all_at_once)
    a = {r["item_id"]: r for r in got.collect()}
    assert a["A"]["last_month"] == dt.date(2026, 3, 1) and a["A"]["price"] == 2.0 and a["A"]["months_seen"] == 2


def test_trade_codes_latest_wins(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [
        (1, "X", "01", "EAR99", t0),
        (2, "X", "02", "6A005", dt.datetime(2026, 2, 1)),
        (3, "X", "03", "3A999", None),
        (4, "Y", "04", "EAR99", None),
        (5, "Y", "05", "5A992", None),
    ]
    trade = spark.createDataFrame(rows, TRADE_SCHEMA)
    once = trade_codes_view(merge_trade_codes(trade_state_rows(trade)))
    split = merge_trade_codes(merge_trade_codes(trade_state_rows(trade.where("row_ord > 2"))).unionByName(trade_state_rows(trade)))
    twice = trade_codes_view(split)
    assert _sorted(once) == _sorted(twice)
    got = {r["item_number"]: r for r in once.collect()}
    assert got["X"]["eccn"] == "6A005" and got["X"]["versions"] == 3
    assert got["Y"]["row_ord"] == 4 and got["Y"]["versions"] == 2
