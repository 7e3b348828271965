"""Persistent current-state tables maintained by merging deliveries.

Rows are combined by functions that do not depend on order and may meet a row twice (max,
min, set union), so merging deliveries one at a time in any order, all at once, or twice
gives the same table. A merge writes the delivered rows only (see ``sources.merged``).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from productmaster.operators.trade import clean_trade
from productmaster.plans.master import master_rows
from productmaster.sources.merged import MergedTable
from productmaster.sources.storage import fresh_folder
from productmaster.sources.tables import Tables

# Columns carried from the latest month of a product.
CURRENT_COLUMNS = ("price", "order_unit", "eccn", "eclass5_1")


def master_state_rows(master: DataFrame) -> DataFrame:
    """Master rows in the stored shape of the current-master table.

    ``merged_at`` lets a corrected month replace the values merged from it before.
    """
    return master.select(
        "market",
        "item_id",
        F.col("feed_month").alias("last_month"),
        F.lit(time.time_ns()).alias("merged_at"),
        F.col("feed_month").alias("first_month"),
        F.array("feed_month").alias("months"),
        *CURRENT_COLUMNS,
    )


def merge_current_master(rows: DataFrame) -> DataFrame:
    """One row per (market, item_id): the latest month's values and all months seen."""
    merged = rows.groupBy("market", "item_id").agg(
        F.max(F.struct("last_month", "merged_at", *CURRENT_COLUMNS)).alias("_last"),
        F.min("first_month").alias("first_month"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("months")))).alias("months"),
    )
    return merged.select(
        "market", "item_id", F.col("_last.last_month").alias("last_month"), F.col("_last.merged_at").alias("merged_at"), "first_month", "months",
        *[F.col(f"_last.{c}").alias(c) for c in CURRENT_COLUMNS],
    )


def current_master_table(spark: SparkSession, path: str) -> MergedTable:
    return MergedTable(spark, path, merge_current_master)


def upsert_current_master(table: MergedTable, master: DataFrame) -> DataFrame:
    table.merge(master_state_rows(master))
    return current_master_view(table.read())


def current_master_view(state: DataFrame) -> DataFrame:
    return state.select(
        "market", "item_id", "last_month", "first_month", F.size("months").cast("int").alias("months_seen"), *CURRENT_COLUMNS
    )


def current_master_upsert(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Merge every month's master into the current-master table at ``path`` and return it.

    Without a path a new table is started.
    """
    table = current_master_table(spark, path or fresh_folder(spark, "current_master"))
    return upsert_current_master(table, master_rows(spark, root, trade_codes=True))


def trade_state_rows(trade: DataFrame) -> DataFrame:
    """Cleaned trade rows in the stored shape of the trade-code table: one row per line."""
    return trade.where(F.col("item_number").isNotNull()).select("item_number", "row_ord", "updated_at", "commodity", "eccn")


def merge_trade_codes(rows: DataFrame) -> DataFrame:
    """Each item's lines, every one kept once in its latest form."""
    latest = F.max(F.struct("updated_at", "commodity", "eccn")).alias("line")
    return rows.groupBy("item_number", "row_ord").agg(latest).select("item_number", "row_ord", "line.*")


def trade_codes_view(state: DataFrame) -> DataFrame:
    """Each item's codes by its latest update; a null time is older than any, then the first line wins."""
    best = F.max(F.struct("updated_at", (-F.col("row_ord")).alias("before"), "commodity", "eccn")).alias("best")
    return state.groupBy("item_number").agg(best, F.count("*").cast("int").alias("versions")).select(
        "item_number", "best.commodity", "best.eccn", "best.updated_at", (-F.col("best.before")).alias("row_ord"), "versions"
    )


def upsert_trade_codes(table: MergedTable, trade_clean: DataFrame) -> DataFrame:
    table.merge(trade_state_rows(trade_clean))
    return trade_codes_view(table.read())


def trade_codes_upsert(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Merge the trade-master delivery into the trade-code table at ``path`` and return it.

    Without a path a new table is started.
    """
    table = MergedTable(spark, path or fresh_folder(spark, "trade_codes"), merge_trade_codes)
    return upsert_trade_codes(table, clean_trade(Tables(spark, root).raw_trade()))
