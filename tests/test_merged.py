"""Merged tables store deliveries as parts and read as if merged all at once."""

import random

from pyspark.sql import functions as F

from productmaster.sources.merged import MergedTable


def largest(rows):
    return rows.groupBy("key").agg(F.max("value").alias("value"))


def test_parts_stay_few_and_merging_again_changes_nothing(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path / "t"), largest)
    assert table.read() is None
    draw, wanted, deliveries = random.Random(5), {}, []
    for size in (40, 3, 1, 2, 0, 20):
        deliveries.append([(draw.choice([None, *range(60)]), draw.randrange(100)) for _ in range(size)])
    for rows in [*deliveries, deliveries[1]]:
        table.merge(spark.createDataFrame(rows, "key int, value int"))
        for key, value in rows:
            wanted[key] = max(value, wanted.get(key, value))
        assert {r["key"]: r["value"] for r in table.read().collect()} == wanted
        sizes = [p.rows for p in table.parts()]
        assert all(size > sum(sizes[:n]) for n, size in enumerate(sizes[1:], 1))


def test_small_delivery_leaves_the_large_part_alone(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path / "t"), largest)
    table.merge(spark.range(1000).selectExpr("cast(id as int) key", "1 value"))
    large = table.parts()[0]
    table.merge(spark.createDataFrame([(1, 5)], "key int, value int"))
    assert table.parts()[-1] == large and [p.rows for p in table.parts()] == [1, 1000]
    assert table.read().agg(F.sum("value")).first()[0] == 1004


def test_an_unfinished_merge_is_never_seen(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path / "t"), largest)
    table.merge(spark.createDataFrame([(1, 1)], "key int, value int"))
    # Stored, but the merge stopped before it was listed.
    table._write(table.parts()[0].part + 1, 0, spark.createDataFrame([(1, 9)], "key int, value int"))
    assert table.read().first()["value"] == 1
    table.merge(spark.createDataFrame([(2, 2)], "key int, value int"))
    assert {r["key"]: r["value"] for r in table.read().collect()} == {1: 1, 2: 2}
