"""Readers and writers: CSV input, schema enforcement and the customer's CSV sheet."""

import csv
import glob

import pytest
from pyspark.sql import functions as F

from productmaster.plans.master import master_from_tables
from productmaster.plans.publish import write_customer_export
from productmaster.plans.quality import resolve_currency
from productmaster.schemas import CATALOG_SCHEMA
from productmaster.sources.tables import Tables, read_catalog
from productmaster.sources.versions import NothingPublished
from tests.fixtures import eight_row_example, write_delivery


def test_csv_catalog_reads_under_declared_types(spark, tmp_path):
    catalog, _ = eight_row_example()
    df = spark.createDataFrame(catalog, CATALOG_SCHEMA)
    df.write.option("header", True).csv(str(tmp_path / "feed"))
    back = read_catalog(spark, str(tmp_path / "feed"), "csv")
    assert back.schema == CATALOG_SCHEMA or [f.dataType for f in back.schema] == [f.dataType for f in CATALOG_SCHEMA]
    assert sorted(back.select("row_ord", "volumeprice").collect()) == sorted(df.select("row_ord", "volumeprice").collect())
    assert back.where(F.col("eclass") == "27069290").count() == 8


def test_customer_sheet_has_62_labelled_columns_and_blank_nulls(spark, tmp_path):
    catalog, trade = eight_row_example()
    tables = Tables(spark, write_delivery(spark, str(tmp_path), catalog, trade))
    currency = resolve_currency(tables.raw_catalog())
    master = master_from_tables(tables).join(currency, ["market", "feed_month"]).withColumns(
        {"year": F.year("feed_month"), "month": F.month("feed_month")}
    )
    out = str(tmp_path / "sheet")
    write_customer_export(master, out)
    files = glob.glob(f"{out}/market=DE/year=2026/month=3/currency=EUR/*.csv")
    rows = [r for f in files for r in csv.reader(open(f, encoding="utf-8"))]
    header = rows[0]
    assert len(header) == 62 and header[0] == "UNSPSCCODE" and header[-1] == "FVALUEe10.1"
    data = [dict(zip(header, r)) for r in rows if r != header]
    d = next(r for r in data if r["SUPPLIER_AID"] == "D")
    assert d["PREIS"] == "" and d["MIME_PURPOSE1"] == "normal"


def test_command_line_master_and_audit(spark, data_dir, tmp_path):
    from productmaster.__main__ import main

    root = str(data_dir / "sf0.001")
    main(["master", "--input", root, "--output", str(tmp_path / "master")])
    written = spark.read.parquet(str(tmp_path / "master"))
    assert written.count() > 0 and {"market", "feed_month", "item_id", "price"} <= set(written.columns)
    with pytest.raises(NothingPublished):
        main(["audit", "--input", root, "--output", str(tmp_path / "audit"), "--one-in", "50"])
    main(["publish", "--input", root, "--output", str(tmp_path / "audit")])
    main(["audit", "--input", root, "--output", str(tmp_path / "audit"), "--one-in", "50"])
    verdicts = spark.read.parquet(str(tmp_path / "audit" / "verdicts"))
    assert verdicts.count() == written.select("market", "feed_month").distinct().count()
