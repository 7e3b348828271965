"""Files as they were delivered: rows numbered by their place, and sheets read line by line.

Delivered files carry no order column, yet the order of their rows decides which row of a
product counts. A row's place is its file, by name, and its position there. Files are
numbered in a table of one row per file, so no row is sorted or moved for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from productmaster.operators.sizing import broadcast_if_small
from productmaster.schemas import DELIVERY_SCHEMA

#: Quoted values may hold quotes, doubled, and line breaks; all files must share their header.
CSV_OPTIONS = {"multiLine": True, "escape": '"', "header": True, "enforceSchema": False}
#: Bits of a row's number that hold its position within the file; the file's number stands above them.
POSITION_BITS = 33
BROADCAST_FILES = 1_000_000
#: Cells of a sheet line at most; a wider one fails the job.
MOST_CELLS = 60


def file_numbers(spark: SparkSession, path: str) -> DataFrame:
    """(_file, _number) of every file below ``path`` in the order of their names; no content is read."""
    files = spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_path").alias("_file"))
    # One row per file meets here, never their rows.
    return files.withColumn("_number", F.row_number().over(Window.orderBy("_file")).cast("long"))


def with_row_numbers(scan: DataFrame, path: str, fmt: str, column: str = "row_ord") -> DataFrame:
    """``scan``, which must read ``path`` directly, with ``column`` growing by file and position.

    Parquet knows each row's position. A CSV file that may hold line breaks within values is
    read by one task from start to end, so the task's own count follows its lines.
    """
    position = F.col("_metadata.row_index") if fmt == "parquet" else F.monotonically_increasing_id().bitwiseAND(F.lit(2**POSITION_BITS - 1))
    placed = scan.select("*", F.col("_metadata.file_path").alias("_file"), position.alias("_position"))
    files = broadcast_if_small(file_numbers(scan.sparkSession, path), BROADCAST_FILES)
    number = F.shiftleft("_number", POSITION_BITS).bitwiseOR(F.col("_position"))
    return placed.join(files, "_file").withColumn(column, number).drop("_file", "_number", "_position")


def read_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Lines of delivered CSV sheets as lists of cells, banners and headers included.

    Every file is a delivery of its own, numbered by its name. It arrived when its folder
    ``delivered_at=...`` says or, without such a folder, when the file was last changed.
    Missing cells are null, and all others stay text as it stands, leading zeros included.
    """
    cells = [f"c{n}" for n in range(MOST_CELLS + 1)]
    reader = spark.read.options(**CSV_OPTIONS | {"header": False, "enforceSchema": True})
    dated = "delivered_at" in spark.read.format("binaryFile").load(path).columns
    scan = reader.schema(", ".join(f"{c} string" for c in [*cells, *(["delivered_at"] if dated else [])])).csv(path)
    arrived = F.col("delivered_at") if dated else F.col("_metadata.file_modification_time")
    lines = with_row_numbers(scan.select("*", arrived.cast("timestamp").alias("_arrived"), F.col("_metadata")), path, "csv", "line_id")
    too_wide = F.raise_error(F.lit(f"a sheet line has more than {MOST_CELLS} cells"))
    filled = F.coalesce(F.greatest(*[F.when(F.col(c).isNotNull(), n) for n, c in enumerate(cells, 1)]), F.lit(0))
    values = F.when(F.col(cells[-1]).isNotNull(), too_wide.cast("array<string>")).otherwise(F.slice(F.array(*cells), F.lit(1), filled))
    return lines.select(
        "line_id", F.shiftright("line_id", POSITION_BITS).alias("delivery_id"), F.col("_arrived").alias("delivered_at"), values.alias("cells")
    ).select(*DELIVERY_SCHEMA.names)
