"""Published versions are audited as stored; customers' lists follow their unit names."""

import datetime as dt

from productmaster.plans.audit import published_prices, run_price_audit
from productmaster.plans.customer_lists import customer_product_lists
from productmaster.plans.master import build_master, master_rows
from productmaster.plans.publish import PublishRun
from productmaster.plans.published import audit_and_republish, master_of, master_versions, received_in_time
from productmaster.schemas import FEED
from productmaster.sources.tables import Tables
from tests.fixtures import MONTH, catalog_row, write_delivery

LATE = dt.datetime(2026, 4, 2)
APRIL, MAY = dt.date(2026, 4, 1), dt.date(2026, 5, 1)


def test_late_rows_make_a_version_stale_until_it_is_republished(spark, tmp_path):
    rows = [
        catalog_row(0, "A", 1, 2.0, "Optics"),
        catalog_row(1, "B", 1, 3.0, "Optics", received=LATE),
        catalog_row(2, "C", 1, 4.0, "Optics", month=APRIL, received=LATE),
        catalog_row(3, "D", 1, 4.0, "Optics", month=MAY, received=dt.datetime(2026, 6, 1)),
    ]
    shop = [("A", "DE", dt.datetime(2026, 3, 9), 9.0, "EUR")]
    root, path = write_delivery(spark, str(tmp_path), rows, shop=shop), str(tmp_path / "published")
    tables = Tables(spark, root)
    in_time = received_in_time(tables.raw_catalog())
    master_versions(spark, path).write(master_of(tables, in_time), in_time.select(*FEED).distinct())
    found = {r["feed_month"]: tuple(r)[2:] for r in audit_and_republish(tables, path).collect()}
    assert found == {MONTH: (1, 1, 0, 0, 1, True), APRIL: (1, 0, 0, 0, 0, False), MAY: (0, 1, 0, 0, 0, True)}
    current = build_master(spark, root)
    stored = master_versions(spark, path).read().select(*current.columns)
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, current.collect()), key=str)
    again = audit_and_republish(tables, path)
    assert again.where("stale").count() == 0 and again.count() == 3


def test_damaged_version_is_found_and_emptied(spark, tmp_path):
    full = Tables(spark, write_delivery(spark, str(tmp_path), [catalog_row(0, "A", 1, 2.0, "Optics")]))
    unpriced = Tables(spark, write_delivery(spark, str(tmp_path), [catalog_row(0, "A", 1, 0.0, "Optics")]))
    path = str(tmp_path / "published")
    master_versions(spark, path).write(master_of(full, full.raw_catalog()), full.raw_catalog().select(*FEED))
    assert [tuple(r)[2:] for r in audit_and_republish(unpriced, path).collect()] == [(1, 0, 1, 0, 0, True)]
    assert [tuple(r)[2:] for r in audit_and_republish(unpriced, path).collect()] == [(0, 0, 0, 0, 0, False)]


def test_price_audit_reads_the_published_price(spark, tmp_path):
    shop = [("A", "DE", dt.datetime(2026, 3, 9), 2.0, "EUR")]
    old = write_delivery(spark, str(tmp_path), [catalog_row(0, "A", 1, 5.0, "Optics")], shop=shop)
    new = write_delivery(spark, str(tmp_path), [catalog_row(0, "A", 1, 2.0, "Optics")], shop=shop)
    run = PublishRun(Tables(spark, old), str(tmp_path / "out"))
    run.run()
    prices = published_prices(run.published(), master_rows(spark, new))
    verdict = run_price_audit(prices, Tables(spark, new).shop_prices(), str(tmp_path / "audit"), one_in=1).first()
    assert (verdict["mismatched"], verdict["first_failing_item"]) == (1, "A")


def test_lists_name_units_as_each_customer_does(spark, tmp_path):
    rows = [catalog_row(0, "A", 1, 2.0, "Optics"), catalog_row(1, "B", 1, 3.0, "Optics", units=None)]
    dialects = [("standard", "MTR", "MTR"), ("plant", "C62", "ST")]
    root, out = write_delivery(spark, str(tmp_path), rows, dialects=dialects), str(tmp_path / "lists")
    for _ in range(2):
        counts = {r["dialect"]: tuple(r)[1:] for r in customer_product_lists(spark, root, out).collect()}
    label, without = counts["plant"][2], counts["plant"][5]
    assert counts == {"plant": ("DE", MONTH, label, 2, 2 - without, without), "standard": ("DE", MONTH, label, 2, 0, without)}
    lists = spark.read.option("header", True).csv(out)
    assert len(lists.columns) == 62 + len(["dialect", *FEED])
    names = {(r["dialect"], r["SUPPLIER_AID"]): r["Mengeneinheit"] for r in lists.collect()}
    assert len(names) == 4 and names["plant", "A"] == "ST" and names["standard", "A"] == "C62"
