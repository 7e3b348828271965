"""Trade sheets as delivered become validity periods of each item's codes."""

import datetime as dt

from productmaster.plans.trade_history import code_periods, codes_by_delivery, corrected_codes, merge_deliveries, sheet_rows
from productmaster.schemas import DELIVERY_SCHEMA

JAN, FEB, MAR = (dt.datetime(2026, month, 10) for month in (1, 2, 3))
LINES = [
    (1, 1, JAN, ["Trade item list"]),
    (2, 1, JAN, ["Item Number", "Description", "Commodity", "ECCN "]),
    (3, 1, JAN, ["A", "Lens", "0090", "EAR99"]),
    (4, 1, JAN, ["A", "Lens", "0091", "EAR99"]),
    (5, 1, JAN, ["B", "Post", "0070"]),
    (6, 1, JAN, ["Item Number", "Description", "Commodity", "ECCN "]),
    (7, 1, JAN, ["NA", "Nothing", "0070", "EAR99"]),
    (8, 2, FEB, ["ECCN ", "Commodity", "Item Number"]),
    (9, 2, FEB, ["6A004", "0090", "A"]),
    (10, 3, MAR, ["ECCN ", "Commodity", "Item Number"]),
    (11, 3, MAR, ["EAR99", "0090", "A"]),
    (12, 3, MAR, ["n/a", "0070", "B"]),
    (13, 4, MAR, ["no header", "in this sheet"]),
]
PERIODS = [
    ("A", JAN, FEB, "0090", "EAR99"),
    ("A", FEB, MAR, "0090", "6A004"),
    ("A", MAR, None, "0090", "EAR99"),
    ("B", JAN, None, "0070", None),
]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_periods_from_sheets_with_banner_and_moved_columns(spark):
    rows, quarantined = sheet_rows(spark.createDataFrame(LINES, DELIVERY_SCHEMA))
    assert rows_of(code_periods(codes_by_delivery(rows))) == sorted(PERIODS, key=str)
    assert {(r["line_id"], r["reason"]) for r in quarantined.collect()} == {(7, "no item"), (13, "no header")}


def test_deliveries_merge_in_any_order_and_twice(spark, tmp_path):
    lines = spark.createDataFrame(LINES, DELIVERY_SCHEMA)
    for delivery in (3, 1, 2, 1):
        merged = merge_deliveries(lines.where(f"delivery_id = {delivery}"), str(tmp_path))
    assert rows_of(merged) == sorted(PERIODS, key=str)


def test_codes_changed_after_publication(spark):
    periods = spark.createDataFrame(PERIODS[:2] + PERIODS[3:], "item_number string, valid_from timestamp, valid_to timestamp, commodity string, eccn string")
    feeds = [("DE", dt.date(2026, month, 1), item) for month in (1, 2) for item in ("A", "B", "a", None)]
    products = spark.createDataFrame([*feeds, ("DE", dt.date(2025, 12, 1), "A")], "market string, feed_month date, item_id string")
    # The second period of A is its last one here.
    assert rows_of(corrected_codes(products, periods)) == [("DE", dt.date(2026, 1, 1), "A", "EAR99", "6A004", "0090", "0090", FEB)]
