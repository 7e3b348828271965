"""Small catalog deliveries built inside the tests, written as Parquet folders."""

from __future__ import annotations

import datetime as dt
import uuid

from productmaster.schemas import CATALOG_SCHEMA, CROSSWALK_SCHEMA, DIALECT_SCHEMA, SHOP_SCHEMA, TRADE_SCHEMA

MONTH = dt.date(2026, 3, 1)
ARRIVED = dt.datetime(2026, 3, 2, 8, 0, 0)


def catalog_row(row_ord, partnum, qty, price, level2=None, level3=None, unspsc=None, title="Post", units="Each",
                market="DE", month=MONTH, curr="Euro", eclass="27069290", image=None, page=None, received=ARRIVED):
    return (row_ord, market, month, received, partnum, title, qty, price, curr, units, level2, level3, None, unspsc,
            eclass, image, page, 1.0, None)


def trade_row(row_ord, item, eccn, commodity="09001000", updated=None):
    return (row_ord, item, commodity, eccn, updated)


def write_delivery(spark, base: str, catalog, trade=(), crosswalk=(), dialects=(), shop=()) -> str:
    """Write one delivery folder holding the five input tables; returns its path."""
    root = f"{base}/delivery-{uuid.uuid4().hex[:8]}"
    for name, rows, schema in (
        ("catalog_feed", catalog, CATALOG_SCHEMA),
        ("trade_master", trade, TRADE_SCHEMA),
        ("eclass_crosswalk", crosswalk, CROSSWALK_SCHEMA),
        ("unit_dialects", dialects or [("standard", "C62", "PCE")], DIALECT_SCHEMA),
        ("shop_prices", shop, SHOP_SCHEMA),
    ):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def eight_row_example():
    """The worked example: repeated base tiers, a zero price, a null price, a null
    category and an unpriced half-cent price."""
    catalog = [
        catalog_row(0, "A", 10, 9.0, "Sale", "Kits", "111"),
        catalog_row(1, "A", 1, 10.125, "Optics", "Lens", "111"),
        catalog_row(2, "A", 1, 11.0, "Optics", "Lens", "111"),
        catalog_row(3, "B", 1, 0.0, "Cables", "Patch", "222"),
        catalog_row(4, "C", 1, 1.015, "Optics", None, None),
        catalog_row(5, "D", 1, None, "Optics", "Mirror", "333"),
        catalog_row(6, "E", 1, 5.0, None, "Lens", "222"),
        catalog_row(7, "F", 1, 7.0, "Mounts", "Post", None),
    ]
    trade = [
        trade_row(0, "A", "EAR99"),
        trade_row(1, "A", "3A999"),
        trade_row(2, "C", "6A005"),
        trade_row(3, "E", "EAR99"),
        trade_row(4, "F", "EAR99"),
    ]
    return catalog, trade
