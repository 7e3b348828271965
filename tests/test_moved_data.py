"""Jobs move and store wide rows no more often than their results need."""

import datetime as dt
import re

from productmaster.schemas import CATALOG_SCHEMA
from productmaster.sources.tables import Tables
from tests.fixtures import MONTH, catalog_row, write_delivery


def shuffles(df):
    """The shuffles in the plan of ``df``, as lines."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if " Exchange " in line]


def some_products(*months):
    return [catalog_row(10 * n + k, item, 1, 2.0, "Optics", month=m) for n, m in enumerate(months) for k, item in enumerate("ABC")]


def test_looked_up_columns_join_in_the_shuffle_of_base_rows(spark):
    from productmaster.operators.base import base_rows_with

    rows = spark.createDataFrame(some_products(MONTH) + [catalog_row(90, None, 1, 2.0), catalog_row(91, "A", 1, 9.0)], CATALOG_SCHEMA)
    codes = spark.createDataFrame([("DE", MONTH, i, f"code {i}") for i in ("A", "B", "C", None)], "market string, feed_month date, partnum string, eccn string")
    got = base_rows_with(codes, rows, 1, ["volumeprice", "ptitle"])
    assert len(shuffles(got)) == 1
    assert {r["partnum"]: (r["volumeprice"], r["eccn"]) for r in got.collect()} == {i: (2.0, f"code {i}") for i in ("A", "B", "C", None)}


def test_published_sheets_are_packed(spark, tmp_path):
    from productmaster.plans.publish import PublishRun

    run = PublishRun(Tables(spark, write_delivery(spark, str(tmp_path), some_products(MONTH))), str(tmp_path / "out"))
    run.run()
    assert list((tmp_path / "out/export").rglob("*.csv.gz")) and not list((tmp_path / "out/export").rglob("*.csv"))
    assert {r["SUPPLIER_AID"] for r in run.export.read().collect()} == set("ABC")


def test_lists_are_packed_and_products_dealt_once(spark, tmp_path):
    from productmaster.plans.customer_lists import customer_product_lists

    dialects = [(name, "C62", "PCE") for name in ("standard", "plant")]
    root = write_delivery(spark, str(tmp_path), some_products(MONTH), dialects=dialects)
    assert {r["products"] for r in customer_product_lists(spark, root, str(tmp_path / "lists")).collect()} == {3}
    assert list((tmp_path / "lists").rglob("*.csv.gz")) and not list((tmp_path / "lists").rglob("*.csv"))


def test_update_files_are_packed(spark, tmp_path):
    from productmaster.plans.customer_updates import customer_update_lists

    root = write_delivery(spark, str(tmp_path), some_products(MONTH), dialects=[("standard", "C62", "PCE")])
    assert [r["added"] for r in customer_update_lists(spark, root, str(tmp_path / "updates")).collect()] == [3]
    assert list((tmp_path / "updates").rglob("*.csv.gz")) and not list((tmp_path / "updates").rglob("*.csv"))


def test_new_prices_meet_published_rows_in_one_shuffle(spark):
    from productmaster.plans.corrections import with_new_prices

    key = "market string, year int, month int, currency string, item_id string"
    published = spark.createDataFrame([("DE", 2026, 3, "EUR", i, 2.0, None) for i in ("A", "B", None)], f"{key}, price double, unspsc string")
    new = spark.createDataFrame([("DE", 2026, 3, "EUR", "A", 3.0)], f"{key}, new_price double")
    got = with_new_prices(published, new)
    assert len(shuffles(got)) == 1 and got.columns == published.columns
    assert {r["item_id"]: r["price"] for r in got.collect()} == {"A": 3.0, "B": 2.0, None: 2.0}


def test_delivered_rows_are_kept_without_a_shuffle(spark, tmp_path, monkeypatch):
    from productmaster.plans import delivered

    written = []
    keep = delivered.overwrite_partitions
    monkeypatch.setattr(delivered, "overwrite_partitions", lambda df, *a: written.append(df) or keep(df, *a))
    rows = spark.createDataFrame(some_products(MONTH), CATALOG_SCHEMA).drop("row_ord").coalesce(1)
    rows.write.options(header=True).csv(str(tmp_path / "files"))
    assert delivered.ingest_delivered_catalog(spark, str(tmp_path / "files"), str(tmp_path / "bronze")).count() == 3
    assert not [line for line in shuffles(written[0]) if "rangepartitioning" in line]


def test_versions_are_compared_by_sums(spark):
    from productmaster.plans.master import master_schema
    from productmaster.plans.published import compare_versions

    def products(**prices):
        empty = dict.fromkeys(master_schema().names)
        return spark.createDataFrame([tuple((empty | {"market": "DE", "feed_month": MONTH, "item_id": i, "price": p}).values()) for i, p in prices.items()], master_schema())

    found = compare_versions(products(A=1.0, B=0.0, C=None, D=2.0, E=float("nan")), products(A=1.5, B=-0.0, C=None, E=float("nan"), F=1.0))
    assert not [line for line in shuffles(found) if "long_desc" in line]
    assert [tuple(r)[2:] for r in found.collect()] == [(5, 1, 1, 1)]


def test_base_rows_are_laid_out_by_feed_in_their_only_shuffle(spark):
    from productmaster.operators.base import base_rows_by_feed

    rows = some_products(MONTH) + [catalog_row(90, None, 1, 2.0), catalog_row(91, "A", 1, 9.0), catalog_row(92, "B", 5, 1.0)]
    codes = spark.createDataFrame([("DE", MONTH, i, n, f"code {i}") for i, n in (("A", 0), ("B", 1), ("C", 2), (None, 90))], "market string, feed_month date, partnum string, row_ord long, eccn string")
    got = base_rows_by_feed(codes, spark.createDataFrame(rows + rows, CATALOG_SCHEMA), 1, ["volumeprice", "ptitle"])
    assert ["rangepartitioning" in line for line in shuffles(got)] == [True]
    assert sorted((r["partnum"], r["volumeprice"], r["eccn"]) for r in got.collect() if r["partnum"]) == [(i, 2.0, f"code {i}") for i in "ABC"]
    assert got.count() == 4


def test_many_codes_in_few_categories_keep_lookups_small(spark, monkeypatch):
    from productmaster.plans import master

    monkeypatch.setattr(master, "BROADCAST_CATEGORIES", 2)
    rows = [catalog_row(n, f"P{n}", 1, 2.0, "Optics", "Lens", str(n)) for n in range(9)]
    assert master.CatalogInputs.from_raw(spark.createDataFrame(rows, CATALOG_SCHEMA)).shared().few_categories


def test_archived_rows_are_written_as_they_come(spark, tmp_path, monkeypatch):
    from productmaster.plans import publish

    key, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    write = publish.FeedVersions.write
    monkeypatch.setattr(publish.FeedVersions, "write", lambda *a: seen.append(int(spark.conf.get(key))) or write(*a))
    before = spark.conf.get(key)
    publish.archive_raw_feed(spark, write_delivery(spark, str(tmp_path), some_products(MONTH)))
    assert seen and min(seen) > 0 and spark.conf.get(key) == before
