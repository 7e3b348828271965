"""Properties of the master on the test tables."""

import pytest
from pyspark.sql import functions as F

from productmaster.operators.base import base_rows, clean_catalog
from productmaster.plans.master import build_master, master_from_tables
from productmaster.plans.products import base_tier_products, category_gap_fill
from productmaster.plans.quality import cleaning_funnel
from productmaster.sources.tables import Tables


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.001")


def test_one_row_per_feed_and_product(spark, root):
    m = build_master(spark, root)
    assert m.count() == m.select("market", "feed_month", "item_id").distinct().count()


def test_lookups_keep_row_count(spark, root):
    assert build_master(spark, root).count() == base_tier_products(spark, root).count()


def test_funnel_law(spark, root):
    f = cleaning_funnel(spark, root)
    bad = f.where(F.col("distinct_rows") != F.col("zero_price") + F.col("other_tier") + F.col("repeated_base") + F.col("products"))
    assert bad.count() == 0
    per_feed = build_master(spark, root).groupBy("market", "feed_month").count()
    joined = f.join(per_feed, ["market", "feed_month"], "left").fillna(0, ["count"])
    assert joined.where(F.col("products") != F.col("count")).count() == 0


def test_gap_fill_never_changes_a_value(spark, root):
    filled = category_gap_fill(spark, root)
    base = base_rows(clean_catalog(Tables(spark, root).raw_catalog())).select(
        "market", "feed_month", F.col("partnum").alias("item_id"), F.col("level3").alias("stored")
    )
    j = filled.join(base, ["market", "feed_month"]).where(filled["item_id"].eqNullSafe(base["item_id"]))
    assert j.where(F.col("stored").isNotNull() & (F.col("stored") != F.col("level3"))).count() == 0
    assert j.where(F.col("level3_imputed") != (F.col("stored").isNull() & F.col("level3").isNotNull())).count() == 0


def test_master_independent_of_partitioning(spark, root):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = build_master(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = build_master(spark, root).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_missing_declared_column_fails(spark, tmp_path):
    from productmaster.sources.tables import SchemaError, read_catalog

    spark.createDataFrame([(1, "DE")], "row_ord long, market string").write.parquet(str(tmp_path / "c.parquet"))
    with pytest.raises(SchemaError):
        read_catalog(spark, str(tmp_path / "c.parquet"))


def test_master_plan_has_no_python_and_no_feed_wide_window(spark, root):
    plan = master_from_tables(Tables(spark, root))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The only window of the master numbers categories on the small per-feed table.
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("first_row_ord" in line for line in windows)
