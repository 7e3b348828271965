"""Plan checks: scans read only the columns a step needs and filters reach the scan."""

import re

import pytest

from productmaster.plans import products


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.001")


def _catalog_scans(spark, df):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = []
    for line in plan.splitlines():
        if "FileScan" in line and "catalog_feed" in line:
            schema = re.search(r"ReadSchema: struct<(.*?)>", line)
            pushed = re.search(r"PushedFilters: \[(.*?)\]", line)
            scans.append((set(f.split(":")[0] for f in schema.group(1).split(",")), pushed.group(1) if pushed else ""))
    return scans


def test_base_tier_products_reads_no_text_it_does_not_use(spark, root):
    scans = _catalog_scans(spark, products.base_tier_products(spark, root))
    base = [cols for cols, pushed in scans if "EqualTo(qtyamount,1)" in pushed]
    assert base and all("ptitle" not in cols and "keywords" not in cols and "productimage" not in cols for cols in base)


def test_media_links_reads_links_but_not_titles(spark, root):
    scans = _catalog_scans(spark, products.media_links(spark, root))
    base = [cols for cols, pushed in scans if "EqualTo(qtyamount,1)" in pushed]
    assert base and all({"productimage", "pagelink"} <= cols and "ptitle" not in cols for cols in base)
