"""Export-control and commodity codes over time, from the trade department's sheets.

A sheet arrives line by line: a banner, a header whose columns move from sheet to sheet,
and new or revised items only. Each item's codes are kept per delivery in a persistent
table, so sheets can be merged in any order, or twice, with the same result. The periods
in which codes were valid are derived from it on reading.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from productmaster.functions.text import null_if_token
from productmaster.operators.enrich import valid_at_publication
from productmaster.operators.sizing import broadcast_if_small
from productmaster.operators.trade import HEADER_ITEM
from productmaster.plans.products import KEY, base_tier_products
from productmaster.schemas import NULL_TOKENS
from productmaster.sources.merged import MergedTable
from productmaster.sources.storage import fresh_folder, overwrite_partitions
from productmaster.sources.tables import Tables

# Header labels as the sheets carry them, the blank after ECCN included.
LABELS = {"item_number": HEADER_ITEM, "commodity": "Commodity", "eccn": "ECCN "}
BROADCAST_HEADERS = 100_000


def sheet_headers(lines: DataFrame) -> DataFrame:
    """Per delivery the first line that holds every label, with the columns' positions."""
    at = {name: F.array_position("cells", label).cast("int") for name, label in LABELS.items()}
    complete = reduce(lambda a, b: a & b, [position > 0 for position in at.values()])
    first = F.min(F.struct("line_id", *[position.alias(name) for name, position in at.items()]))
    return lines.where(complete).groupBy("delivery_id").agg(first.alias("header"))


def sheet_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(item rows, quarantined lines) of the delivered sheets.

    Banners and repeated headers are dropped. Quarantined are data lines without an item
    and all lines of deliveries without a header, each with its ``reason``.
    """
    headers = broadcast_if_small(sheet_headers(lines), BROADCAST_HEADERS)
    placed = lines.join(headers, "delivery_id", "left").where(
        F.col("header").isNull() | (F.col("line_id") > F.col("header.line_id"))
    )
    cells = {name: null_if_token(F.get("cells", F.col(f"header.{name}") - 1), NULL_TOKENS) for name in LABELS}
    rows = placed.withColumns(cells).where(~F.col("item_number").eqNullSafe(HEADER_ITEM))
    reason = F.when(F.col("header").isNull(), "no header").otherwise("no item")
    return (
        rows.where(F.col("item_number").isNotNull()).select("line_id", "delivered_at", *LABELS),
        rows.where(F.col("item_number").isNull()).select(*lines.columns, reason.alias("reason")),
    )


def codes_by_delivery(rows: DataFrame) -> DataFrame:
    """One row per item and delivery time: the line that comes first."""
    first = rows.groupBy("item_number", "delivered_at").agg(F.min(F.struct("line_id", "commodity", "eccn")).alias("first"))
    return first.select("item_number", "delivered_at", "first.*")


def code_periods(delivered: DataFrame) -> DataFrame:
    """Validity periods of each item's codes; the last one is open.

    An item has one row per delivery at most, so its window stays small.
    """
    by_time = Window.partitionBy("item_number").orderBy("delivered_at")
    codes = F.struct("commodity", "eccn")
    starts = delivered.withColumn("_before", F.lag(codes).over(by_time)).where(~codes.eqNullSafe(F.col("_before")))
    return starts.select(
        "item_number",
        F.col("delivered_at").alias("valid_from"),
        F.lead("delivered_at").over(by_time).alias("valid_to"),
        "commodity",
        "eccn",
    )


def merge_deliveries(lines: DataFrame, path: str) -> DataFrame:
    """Merge sheets into the code history at ``path``; returns all periods.

    Quarantined lines are kept in ``path``/quarantine, by delivery.
    """
    rows, quarantined = sheet_rows(lines)
    overwrite_partitions(quarantined, f"{path}/quarantine", ["delivery_id"])
    history = MergedTable(lines.sparkSession, f"{path}/codes", codes_by_delivery)
    history.merge(rows)
    return code_periods(history.read())


def trade_delivery_history(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Merge the delivered trade sheets into the code history at ``path`` and return its periods.

    Without a path a new history is started.
    """
    return merge_deliveries(Tables(spark, root).trade_deliveries(), path or fresh_folder(spark, "trade_history"))


def corrected_codes(products: DataFrame, periods: DataFrame) -> DataFrame:
    """Published products whose codes at publication differ from the latest ones.

    A feed is published when the month after its own begins.
    """
    latest = Window.partitionBy("item_number").orderBy(F.desc("valid_from"))
    known = periods.withColumns({f"current_{c}": F.first(c).over(latest) for c in ("eccn", "commodity")})
    same = F.col("eccn").eqNullSafe(F.col("current_eccn")) & F.col("commodity").eqNullSafe(F.col("current_commodity"))
    return products.join(known, F.col("item_id") == F.col("item_number")).where(valid_at_publication(F.col("feed_month")) & ~same).select(
        *KEY,
        F.col("eccn").alias("published_eccn"),
        "current_eccn",
        F.col("commodity").alias("published_commodity"),
        "current_commodity",
        F.col("valid_to").alias("changed_at"),
    )


def export_code_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Products published with a trade code that a later delivery changed, to tell customers."""
    rows, _ = sheet_rows(Tables(spark, root).trade_deliveries())
    return corrected_codes(base_tier_products(spark, root).select(*KEY), code_periods(codes_by_delivery(rows)))
