"""Customer unit dialects: what each customer profile calls a normalised order unit.

Names are joined on dialect and unit. A small dialect table is broadcast after a row
count; a larger one is joined like any other table, with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from productmaster.operators.sizing import broadcast_if_small

BROADCAST_NAMES = 100_000


def dialect_table(dialects: DataFrame) -> DataFrame:
    """One row per dialect and unit (repeats of a pair are copies; the smallest name wins)."""
    return dialects.groupBy("dialect", "unit").agg(F.min("customer_unit").alias("unit_name"))


def with_unit_names(products: DataFrame, dialects: DataFrame) -> DataFrame:
    """Each product once per dialect, with ``dialect`` and ``unit_name``, null where it has none."""
    names = dialect_table(dialects)
    # A single row: the names of all customer profiles.
    profiles = names.agg(F.lit(1).alias("_all"), F.collect_set("dialect").alias("_dialects"))
    listed = products.withColumn("_all", F.lit(1)).join(F.broadcast(profiles), "_all")
    listed = listed.withColumn("dialect", F.explode("_dialects")).drop("_all", "_dialects")
    named = broadcast_if_small(names.withColumnRenamed("unit", "order_unit"), BROADCAST_NAMES)
    return listed.join(named, ["dialect", "order_unit"], "left")


def attach_customer_unit(products: DataFrame, dialects: DataFrame, dialect: str) -> DataFrame:
    """``customer_unit`` of one dialect: its name for the exact order unit, else the order unit."""
    names = dialect_table(dialects.where(F.col("dialect") == dialect)).select(F.col("unit").alias("order_unit"), "unit_name")
    named = products.join(broadcast_if_small(names, BROADCAST_NAMES), "order_unit", "left")
    return named.withColumn("customer_unit", F.coalesce("unit_name", "order_unit")).drop("unit_name")


def customer_unit_as_written(order_unit: Column) -> Column:
    """The original mapping: C62 is called PCE, other units keep their code."""
    return F.when(order_unit == "C62", F.lit("PCE")).otherwise(order_unit)
