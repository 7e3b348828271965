"""Reports on a small made-up history: price runs, changes, diffs and the audit."""

import datetime as dt

import pytest

from productmaster.plans import audit, products, quality, reports
from tests.fixtures import catalog_row, write_delivery

JAN, FEB, MAR, APR = (dt.date(2026, m, 1) for m in (1, 2, 3, 4))


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    rows = []
    o = 0
    for month, price in ((JAN, 1.0), (FEB, 1.0), (APR, 2.0)):
        rows.append(catalog_row(o, "A", 1, price, "Optics", "Lens", month=month, received=dt.datetime(month.year, month.month, 3)))
        o += 1
    rows.append(catalog_row(o, "B", 1, 4.0, "Optics", "Lens", month=JAN, received=dt.datetime(2026, 1, 3)))
    rows.append(catalog_row(o + 1, "C", 1, 5.0, "Optics", "Lens", month=FEB, received=dt.datetime(2026, 2, 3)))
    shop = [
        ("A", "DE", dt.datetime(2026, 4, 10), 2.0, "EUR"),
        ("A", "DE", dt.datetime(2026, 4, 11), 2.5, "USD"),
        ("B", "DE", dt.datetime(2026, 1, 10), None, "EUR"),
    ]
    return write_delivery(spark, str(tmp_path_factory.mktemp("hist")), rows, shop=shop)


def test_price_history_runs(spark, delivery):
    got = sorted(tuple(r) for r in reports.price_history_scd(spark, delivery).where("item_id = 'A'").collect())
    assert got == [("DE", "A", JAN, FEB, 1.0, 2, False), ("DE", "A", APR, APR, 2.0, 1, True)]


def test_lifecycle_and_changes(spark, delivery):
    life = {r["item_id"]: r for r in reports.product_lifecycle(spark, delivery).collect()}
    assert life["A"]["gap_months"] == 1 and life["A"]["months_present"] == 3 and life["A"]["last_price"] == 2.0
    changes = reports.price_change_report(spark, delivery).collect()
    assert [(r["item_id"], r["prev_month"], r["feed_month"], r["change_ratio"]) for r in changes] == [("A", FEB, APR, 1.0)]


def test_version_diff(spark, delivery):
    got = sorted((r["feed_month"], r["item_id"], r["change"], tuple(r["changed_columns"])) for r in reports.version_diff(spark, delivery).collect())
    assert got == [
        (FEB, "B", "removed", ()),
        (FEB, "C", "added", ()),
        (APR, "A", "changed", ("price",)),
        (APR, "C", "removed", ()),
    ]


def test_reconciliation_takes_latest_observation(spark, delivery):
    got = {(r["item_id"], r["feed_month"]): (r["observed_price"], r["status"]) for r in audit.price_reconciliation(spark, delivery).collect()}
    assert got[("A", APR)] == (2.5, "mismatch")
    assert got[("B", JAN)] == (None, "missing")
    assert got[("A", JAN)] == (None, "missing")


def test_audit_verdict_reports_first_failure(spark, delivery, tmp_path):
    from productmaster.plans.audit import run_price_audit
    from productmaster.plans.master import master_from_tables
    from productmaster.sources.tables import Tables

    tables = Tables(spark, delivery)
    got = {(r["feed_month"]): r for r in run_price_audit(master_from_tables(tables), tables.shop_prices(), str(tmp_path / "a"), one_in=1).collect()}
    assert got[APR]["sampled"] == 1 and got[APR]["mismatched"] == 1 and not got[APR]["passed"]
    assert got[APR]["first_failing_item"] == "A"
    assert got[JAN]["sampled"] == 2 and got[JAN]["missing"] == 2 and got[JAN]["first_failing_item"] == "A"


def test_image_links_that_cannot_be_rewritten(spark, tmp_path):
    small = "http://img.partshop.test/images/small/"
    links = {"A": None, "B": f"{small}b-sm.jpg", "C": "http://elsewhere.test/small/c-sm.jpg", "D": small.upper()}
    rows = [catalog_row(n, item, 1, 1.0, image=link) for n, (item, link) in enumerate(links.items())]
    got = {r["item_id"]: (r["productimage"], r["reason"]) for r in quality.image_link_exceptions(spark, write_delivery(spark, str(tmp_path), rows)).collect()}
    assert got == {"A": (None, "missing"), "C": (links["C"], "foreign_prefix"), "D": (links["D"], "foreign_prefix")}


def test_titles_on_which_the_pack_rules_disagree(spark, tmp_path):
    titles = ["Post", None, "Screws, Pack of 50 pieces", "Screws, Pack of 50"]
    rows = [catalog_row(n, f"P{n}", 1, 1.0, title=title) for n, title in enumerate(titles)]
    got = {
        r["item_id"]: (r["pack_qty_as_written"], r["pack_qty"], r["content_unit_as_written"], r["content_unit"], r["differs"])
        for r in products.pack_rule_disagreements(spark, write_delivery(spark, str(tmp_path), rows)).collect()
    }
    assert got == {"P2": (5, 50, "PK", "PK", ["pack_qty"]), "P3": (5, 50, "C62", "PK", ["pack_qty", "content_unit"])}
