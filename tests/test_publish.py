"""Publishing: versions, idempotent reruns, run log and stop/restart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from productmaster.plans.publish import PublishRun, StopRequested, read_archive
from productmaster.sources.tables import Tables
from tests.fixtures import catalog_row, eight_row_example, trade_row, write_delivery


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    catalog, trade = eight_row_example()
    catalog = catalog + [catalog_row(20, "G", 1, 3.0, "Optics", "Lens", "111", market="US", curr="Dollar")]
    return write_delivery(spark, str(tmp_path_factory.mktemp("pub")), catalog, trade + [trade_row(9, "G", "EAR99")])


def test_versions_and_log(spark, delivery, tmp_path):
    run = PublishRun(Tables(spark, delivery), str(tmp_path / "out"), dt.date(2026, 4, 2))
    versions = {r["market"]: r.asDict() for r in run.run().collect()}
    assert versions["DE"]["version_label"] == "2026EUR-MAR" and versions["DE"]["product_count"] == 5
    assert versions["US"]["version_label"] == "2026USD-MAR" and versions["US"]["product_count"] == 1
    log = run.run_log().collect()
    assert {r["action"] for r in log} == {"CREATED"} and len(log) == 2
    assert all(r["location"].endswith("currency=EUR") or r["location"].endswith("currency=USD") for r in log)
    run.run()
    assert run.run_log().count() == 4
    assert run.published().count() == 6


def test_rerun_after_stop_equals_single_run(spark, delivery, tmp_path):
    tables = Tables(spark, delivery)
    once = PublishRun(tables, str(tmp_path / "once"))
    once.run()

    def stop(step):
        if step == "master":
            raise StopRequested(step)

    out = str(tmp_path / "twice")
    with pytest.raises(StopRequested):
        PublishRun(tables, out, on_step=stop).run()
    again = PublishRun(tables, out)
    again.run()
    cols = ["market", "year", "month", "currency", "item_id", "price"]
    assert sorted(map(tuple, again.published().select(*cols).collect()), key=str) == sorted(
        map(tuple, once.published().select(*cols).collect()), key=str
    )
    assert again.run_log().count() == 2


def test_rerun_leaves_other_versions(spark, delivery, tmp_path, tmp_path_factory):
    out = str(tmp_path / "shared")
    PublishRun(Tables(spark, delivery), out).run()
    other = write_delivery(
        spark, str(tmp_path_factory.mktemp("other")), [catalog_row(0, "Z", 1, 2.0, "Optics", month=dt.date(2026, 4, 1))]
    )
    PublishRun(Tables(spark, other), out).run()
    published = spark.read.parquet(f"{out}/master")
    assert published.where(F.col("month") == 3).count() == 6
    assert published.where(F.col("month") == 4).count() == 1


def test_master_from_bronze_equals_master_from_delivery(spark, data_dir, tmp_path):
    from productmaster.plans.master import master_from_tables, select_master
    from productmaster.plans.publish import ingest_catalog

    root = str(data_dir / "odd")
    bronze = str(tmp_path / "bronze")
    ingest_catalog(Tables(spark, root).raw_catalog(), bronze)
    direct = select_master(master_from_tables(Tables(spark, root)))
    via_bronze = select_master(master_from_tables(Tables(spark, root, bronze_catalog=bronze)))
    assert direct.exceptAll(via_bronze).count() == 0 and via_bronze.exceptAll(direct).count() == 0


def test_archive_keeps_every_stored_row_with_its_currency(spark, data_dir):
    from productmaster.plans.publish import archive_raw_feed
    from productmaster.plans.quality import feed_currency

    root = str(data_dir / "odd")
    archived = archive_raw_feed(spark, root)
    raw = Tables(spark, root).raw_catalog()
    cols = [c for c in raw.columns]
    assert archived.select(*cols).exceptAll(raw).count() == 0 and raw.exceptAll(archived.select(*cols)).count() == 0
    tags = archived.select("market", "feed_month", "currency").distinct()
    assert tags.exceptAll(feed_currency(spark, root)).count() == 0


class BreakingCatalog(Tables):
    """A catalog whose reading fails at one of its rows, after others were written."""

    def source_catalog(self):
        broken = F.when(F.col("partnum") == "F", F.raise_error(F.lit("connection lost"))).otherwise(F.col("keywords"))
        return super().source_catalog().withColumn("keywords", broken)


def test_rerun_after_a_failure_inside_a_write(spark, delivery, tmp_path):
    out = str(tmp_path / "out")

    def state():
        return sorted(map(tuple, read_archive(spark, f"{out}/archive").collect()), key=str)

    run = PublishRun(Tables(spark, delivery), out)
    run.run()
    complete = state()
    with pytest.raises(Exception, match="connection lost"):
        PublishRun(BreakingCatalog(spark, delivery), out).run()
    assert state() == complete and run.run_log().count() == 2
    run.run()
    assert state() == complete and run.published().count() == 6 and run.run_log().count() == 4


def test_only_listed_versions_are_opened_and_earlier_ones_stay_readable(spark, tmp_path):
    out = str(tmp_path / "out")
    april = dt.date(2026, 4, 1)
    runs = []
    for n, (rows, curr) in enumerate([([("A", 2.0), ("B", 3.0)], "Euro"), ([("A", 2.5)], "Dollar"), ([("A", 0.0)], "Euro")]):
        catalog = [catalog_row(i, item, 1, price, "Optics", curr=curr) for i, (item, price) in enumerate(rows)]
        if not n:
            catalog.append(catalog_row(9, "C", 1, 1.0, "Optics", month=april))
        run = PublishRun(Tables(spark, write_delivery(spark, str(tmp_path), catalog)), out)
        run.run()
        runs.append(run.master.versions().agg(F.max("run")).first()[0])

    def rows(as_of):
        return sorted((r["month"], r["currency"], r["item_id"], r["price"]) for r in run.master.read(as_of).collect())

    assert rows(runs[0]) == [(3, "EUR", "A", 2.0), (3, "EUR", "B", 3.0), (4, "EUR", "C", 1.0)]
    assert rows(runs[1]) == [(3, "USD", "A", 2.5), (4, "EUR", "C", 1.0)]
    assert rows(None) == rows(runs[2]) == [(4, "EUR", "C", 1.0)]
    assert all("month=4" in path for path in run.published().inputFiles()) and len(run.published().inputFiles()) == 1
    assert spark.read.parquet(f"{out}/master").where("min_qty IS NULL").count() == 0


@pytest.mark.parametrize("last", ["archive", "null_profile", "master", "export"])
def test_a_named_run_goes_on_after_its_last_step(spark, delivery, tmp_path, last):
    steps = []

    def stop(step):
        steps.append(step)
        if step == last:
            raise StopRequested(step)

    tables, out = Tables(spark, delivery), str(tmp_path / "out")
    with pytest.raises(StopRequested):
        PublishRun(tables, out, on_step=stop, name="March").run()
    again = PublishRun(tables, out, on_step=steps.append, name="March")
    assert sorted((r["market"], r["product_count"]) for r in again.run().collect()) == [("DE", 5), ("US", 1)]
    assert steps == ["archive", "null_profile", "master", "export", "run_log"]
    assert again.published().count() == again.export.read().count() == 6 and again.run_log().count() == 2
    if last == "export":
        again.run()
        assert len(steps) == 10 and again.published().count() == 6 and again.run_log().count() == 4
