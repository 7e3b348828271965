"""Quantity prices cover every quantity once; wrong published prices are corrected once."""

import datetime as dt

from productmaster.plans.corrections import correct_published_prices
from productmaster.plans.publish import PublishRun
from productmaster.plans.volume_prices import volume_price_lists
from productmaster.sources.tables import Tables
from tests.fixtures import MONTH, catalog_row, write_delivery

APRIL = dt.date(2026, 4, 1)


def test_quantity_prices(spark, tmp_path):
    rows = [
        catalog_row(0, "A", 10, 8.0), catalog_row(1, "A", 1, 0.0), catalog_row(2, "A", 1, 10.125), catalog_row(3, "A", 10, 7.0),
        catalog_row(4, "A", 50, -1.0), catalog_row(5, "A", 0, 3.0), catalog_row(6, "B", 5, 3.0), catalog_row(7, None, 1, None), catalog_row(8, "NA", 2, 1.0),
    ]
    path = str(tmp_path / "lists")
    volume_price_lists(spark, write_delivery(spark, str(tmp_path), [catalog_row(0, "Z", 1, 1.0, month=APRIL)]), path)
    got = volume_price_lists(spark, write_delivery(spark, str(tmp_path), rows), path)
    assert sorted((tuple(r)[2:] for r in got.collect()), key=str) == sorted(
        [("A", 1, 9, 10.12, "EUR"), ("A", 10, 49, 8.0, "EUR"), ("A", 50, None, -1.0, "EUR"), (None, 1, 1, None, "EUR"), (None, 2, None, 1.0, "EUR")], key=str
    )
    assert spark.read.parquet(path).where("item_id = 'Z'").count() == 1


def test_prices_are_corrected_once_and_other_versions_stay(spark, tmp_path):
    rows = [catalog_row(n, item, 1, 2.0, "Optics") for n, item in enumerate("ABCDE")] + [catalog_row(9, "A", 1, 2.0, "Optics", month=APRIL), catalog_row(8, None, 1, 2.0)]
    early, late = dt.datetime(2026, 3, 9), dt.datetime(2026, 3, 20)
    shop = [
        ("A", "DE", early, 9.0, "EUR"), ("A", "DE", late, 3.0, "EUR"), ("A", "DE", late, 3.0, None), ("B", "DE", late, 3.0, "USD"), ("C", "DE", late, 0.0, "EUR"),
        ("D", "DE", late, 2.01, "EUR"), ("E", "DE", late, 4.0, None), ("A", "DE", dt.datetime(2026, 4, 2), 2.0, "EUR"),
    ]
    run = PublishRun(Tables(spark, write_delivery(spark, str(tmp_path), rows, shop=shop)), str(tmp_path / "out"))
    run.run()
    before = {r["location"] for r in run.master.versions().collect()}
    assert [tuple(r) for r in correct_published_prices(run).collect()] == [("DE", MONTH, "A", 2.0, 3.0, "EUR", late)]
    prices = {(r["month"], r["item_id"]): r["price"] for r in run.published().collect()}
    assert prices == {(3, i): 3.0 if i == "A" else 2.0 for i in ("A", "B", "C", "D", "E", None)} | {(4, "A"): 2.0}
    assert len(before & {r["location"] for r in run.master.versions().collect()}) == 1
    assert sorted(r["action"] for r in run.run_log().collect()) == ["CORRECTED", "CREATED", "CREATED"]
    assert correct_published_prices(run).count() == 0 and run.run_log().count() == 3
