"""Where jobs write, and the writers they share.

Published tables, snapshots and work tables live under a shared folder: the session
setting ``spark.productmaster.output.dir`` when given, else a fresh folder inside the
cluster's ``spark.checkpoint.dir``. Nothing is written to a machine-local path.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT_DIR_KEY = "spark.productmaster.output.dir"

#: Sheets for customers: blanks for nulls, values with their surrounding white space, quotes doubled as spreadsheets expect.
SHEET_READ = {"header": True, "multiLine": True, "escape": '"'}
SHEET_WRITE = {"header": True, "nullValue": "", "emptyValue": "", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Sheets that are kept in great number are gzipped: their fixed labels make up most of the text.
PACKED_SHEET_WRITE = SHEET_WRITE | {"compression": "gzip"}
#: Options of the writers by format.
WRITE = {"csv": PACKED_SHEET_WRITE, "parquet": {"compression": "zstd"}}


class NoSharedFolder(RuntimeError):
    """Neither an output folder nor a checkpoint folder is configured."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder from the session configuration.

    Only a single-machine session (``local`` master) without the setting gets a fresh
    folder of its own, since there every task runs on this machine.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d and spark.sparkContext.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="productmaster-checkpoints-")
        spark.sparkContext.setCheckpointDir(d)
    if not d:
        raise NoSharedFolder("configure spark.checkpoint.dir (a folder every executor can reach)")
    return d.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """The folder that holds published tables, from the session configuration."""
    d = spark.conf.get(OUTPUT_DIR_KEY, None)
    return d.rstrip("/") if d else f"{checkpoint_dir(spark)}/productmaster"


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the output root for one run of a job."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet", options: dict | None = None) -> None:
    """Write ``df`` replacing exactly the partitions it contains; others stay untouched.

    ``options`` are the writer's, by default those of ``WRITE``.

    Files are staged and moved into place at job commit, so a stopped or failed job
    leaves the previous partitions as they were, and retried tasks never duplicate rows.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .options(**(options or WRITE[fmt]))
        .save(path)
    )


@contextlib.contextmanager
def open_folders(spark: SparkSession, most: int = 100) -> Iterator[None]:
    """Partitioned writes within it keep the files of up to ``most`` folders open in each task.

    Rows are then written as they come. Otherwise a task sorts them by folder first, and wide
    rows that exceed its memory are spilled to disk. A task that meets more folders sorts the rest.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, most)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def in_folder_order(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` sorted within its tasks by the folders it will be written to; ``keys`` are never null.

    A partitioned write sorts its rows unless they come in this order. Sorting before columns
    are derived takes less memory.
    """
    texts = {f.name for f in df.schema if isinstance(f.dataType, T.StringType)}
    # The writer trusts the order of text columns only where they cannot be null.
    never_null = df.withColumns({c: F.coalesce(c, F.lit("")) for c in keys if c in texts})
    return never_null.sortWithinPartitions(*keys)


def append_rows(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append ``df`` to an append-only table."""
    df.write.mode("append").format(fmt).save(path)


def stored(df: DataFrame) -> DataFrame:
    """``df`` kept as a table in a new shared folder, for rows too many for a checkpoint.

    Checkpoints hold whole rows uncompressed; a table takes a fraction of that and is read
    by column.
    """
    path = fresh_folder(df.sparkSession, "kept")
    df.write.options(**WRITE["parquet"]).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder, its lineage cut.

    Reliable checkpoints survive the loss of the executors that computed them.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint(eager=True)
