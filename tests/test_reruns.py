"""Second runs over corrected or resent inputs leave exactly the new state behind."""

import datetime as dt

from pyspark.sql import functions as F

from productmaster.operators.base import distinct_projection
from productmaster.operators.units import attach_customer_unit, with_unit_names
from productmaster.plans.audit import run_price_audit
from productmaster.plans.publish import PublishRun, archive_feeds, read_archive
from productmaster.plans.quality import resolve_currency
from productmaster.plans.upserts import current_master_table, upsert_current_master
from productmaster.sources.tables import Tables
from tests.fixtures import catalog_row, write_delivery

APRIL = dt.date(2026, 4, 1)


def publish(spark, folder, rows, out):
    run = PublishRun(Tables(spark, write_delivery(spark, str(folder), rows)), out)
    return {(r["market"], r["month"]): (r["currency"], r["product_count"]) for r in run.run().collect()}, run


def test_resent_feed_replaces_its_version_in_another_currency(spark, tmp_path):
    out = str(tmp_path / "out")
    first = [catalog_row(0, "A", 1, 2.0, "Optics"), catalog_row(1, "B", 1, 3.0, "Optics"), catalog_row(2, "C", 1, 3.0, "Optics", month=APRIL)]
    publish(spark, tmp_path / "a", first, out)
    again, run = publish(spark, tmp_path / "b", [catalog_row(0, "A", 1, 2.5, "Optics", curr="Dollar")], out)
    assert again == {("DE", 3): ("USD", 1)}
    left = sorted((r["month"], r["currency"], r["item_id"]) for r in run.published().collect())
    assert left == [(3, "USD", "A"), (4, "EUR", "C")]
    kept = sorted((r["month"], r["currency"], r["partnum"]) for r in read_archive(spark, f"{out}/archive").collect())
    assert kept == left
    sheets = run.export.read()
    assert sorted((r["month"], r["currency"]) for r in sheets.select("month", "currency").collect()) == [(3, "USD"), (4, "EUR")]


def test_feed_without_products_is_emptied(spark, tmp_path):
    out = str(tmp_path / "out")
    nothing, _ = publish(spark, tmp_path / "z", [catalog_row(0, "A", 1, 0.0, "Optics")], str(tmp_path / "only"))
    assert nothing == {("DE", 3): ("EUR", 0)}
    publish(spark, tmp_path / "a", [catalog_row(0, "A", 1, 2.0, "Optics")], out)
    again, run = publish(spark, tmp_path / "b", [catalog_row(0, "A", 1, 0.0, "Optics")], out)
    assert again == {("DE", 3): ("EUR", 0)} and run.published().count() == 0


def test_second_audit_returns_its_own_verdicts(spark, tmp_path):
    master = spark.createDataFrame([("DE", APRIL, "A", 2.0, 1)], "market string, feed_month date, item_id string, price double, row_ord long")
    shop = spark.createDataFrame([], "item_id string, market string, observed_at timestamp, observed_price double, currency string")
    for _ in range(2):
        assert run_price_audit(master, shop, str(tmp_path), one_in=1).count() == 1
    assert spark.read.parquet(f"{tmp_path}/verdicts").select("run_id").distinct().count() == 2


def test_corrected_month_replaces_its_price(spark, tmp_path):
    schema = "market string, feed_month date, item_id string, price double, order_unit string, eccn string, eclass5_1 string"
    table = current_master_table(spark, str(tmp_path / "current"))
    for price in (9.0, 5.0):
        rows = upsert_current_master(table, spark.createDataFrame([("DE", APRIL, "A", price, "C62", None, None)], schema)).collect()
    assert [r["price"] for r in rows] == [5.0]


def test_large_dialect_tables_name_units(spark):
    dialects = spark.range(12000).select(F.lit("big").alias("dialect"), F.format_string("U%d", "id").alias("unit"), F.format_string("N%d", "id").alias("customer_unit"))
    products = spark.createDataFrame([(1, "U11999"), (2, "C62"), (3, None)], "id int, order_unit string")
    got = {r["id"]: r["customer_unit"] for r in attach_customer_unit(products, dialects, "big").collect()}
    assert got == {1: "N11999", 2: "C62", 3: None}
    assert {r["id"]: r["unit_name"] for r in with_unit_names(products, dialects).collect()} == {1: "N11999", 2: None, 3: None}


def test_deduplicated_rows_are_not_shuffled(spark):
    rows = spark.createDataFrame([("DE", APRIL, 1, "x")], "market string, feed_month date, row_ord long, level2 string")
    plan = distinct_projection(rows, ["level2"], deduplicated=True)._jdf.queryExecution().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan
