"""Monthly publishing: ingest, raw archive, null profile, versioned master and run log.

Each run writes its versions to new folders and lists them in a log once they are
complete (see ``sources.versions``). Readers open what the log names, so a stopped run can
simply be started again: the published table ends up exactly as after one uninterrupted
run. Started again under its name, a run goes on after the last step it had completed.
Neither publishing nor reading opens the versions of earlier runs.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from productmaster import functions as PF
from productmaster.operators.base import clean_catalog, distinct_rows_by_feed
from productmaster.operators.sizing import broadcast_if_small
from productmaster.operators.trade import clean_trade, header_lines
from productmaster.plans.master import MASTER_COLUMNS, CatalogInputs, master_frame, master_schema
from productmaster.plans.products import EXPORT_LAYOUT, conform_export
from productmaster.plans.quality import null_profile_of, resolve_currency
from productmaster.profiles import CORRECTED, Profile
from productmaster.schemas import CATALOG_SCHEMA, FEED, TRADE_SCHEMA
from productmaster.sources.storage import SHEET_WRITE, append_rows, checkpointed, fresh_folder, open_folders, overwrite_partitions
from productmaster.sources.tables import Tables, enforce_schema
from productmaster.sources.versions import FeedVersions

VERSION_KEYS = ["market", "year", "month", "currency"]
BROADCAST_FEEDS = 1_000_000
PROGRESS = "name string, at long, step string, run long"
RUN_LOG_COLUMNS = ["run_date", "action", "version_label", "market", "location"]


def _with_version(df: DataFrame, currency: DataFrame) -> DataFrame:
    """``df`` with its version's columns; ``currency`` has one row per feed and is cheap to count."""
    return df.join(broadcast_if_small(currency, BROADCAST_FEEDS), list(FEED), "inner").withColumns(
        {"year": F.year("feed_month"), "month": F.month("feed_month")}
    )


def ingest_catalog(raw: DataFrame, bronze_path: str) -> DataFrame:
    """Write the bronze catalog: declared schema, null tokens as nulls, re-sent copies
    dropped, partitioned by market and feed_month. Returns the stored table."""
    overwrite_partitions(distinct_rows_by_feed(clean_catalog(raw)), bronze_path, list(FEED))
    return enforce_schema(raw.sparkSession.read.parquet(bronze_path), CATALOG_SCHEMA)


def ingest_catalog_feed(spark: SparkSession, root: str) -> DataFrame:
    """Bronze catalog rows of every feed under ``root``."""
    return ingest_catalog(Tables(spark, root).raw_catalog(), fresh_folder(spark, "bronze_catalog"))


def ingest_trade(raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write the cleaned trade master and quarantine repeated header lines with their
    row_ord. Returns the cleaned table."""
    spark = raw.sparkSession
    header_lines(raw).write.parquet(quarantine_path)
    clean_trade(raw).write.parquet(clean_path)
    return enforce_schema(spark.read.parquet(clean_path), TRADE_SCHEMA)


def ingest_trade_master(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned trade-master rows under ``root``."""
    base = fresh_folder(spark, "trade_master")
    return ingest_trade(Tables(spark, root).raw_trade(), f"{base}/clean", f"{base}/quarantine")


def _versions_of(currency: DataFrame) -> DataFrame:
    return currency.select("market", F.year("feed_month").alias("year"), F.month("feed_month").alias("month"), "currency")


ARCHIVE_COLUMNS = [
    "row_ord", "market", "feed_month", "currency", "year", "month", "partnum", "ptitle", "qtyamount",
    "volumeprice", "curr", "units", "level2", "level3", "level4", "unspsccode", "eclass", "productimage",
    "pagelink", "productweight", "keywords", "received_at",
]


def feed_versions(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> FeedVersions:
    """Versions by market, year, month and currency; a feed resent in another currency replaces its old one."""
    return FeedVersions(spark, path, schema, VERSION_KEYS, VERSION_KEYS[:3], fmt)


def archive_versions(spark: SparkSession, path: str) -> FeedVersions:
    types = {f.name: f.dataType for f in CATALOG_SCHEMA} | {"currency": T.StringType(), "year": T.IntegerType(), "month": T.IntegerType()}
    return feed_versions(spark, path, T.StructType([T.StructField(c, types[c]) for c in ARCHIVE_COLUMNS]))


def archive_feeds(raw: DataFrame, currency: DataFrame, path: str) -> None:
    """Snapshot the stored feed rows, unchanged, by market, year, month and currency."""
    with open_folders(raw.sparkSession):
        archive_versions(raw.sparkSession, path).write(_with_version(raw, currency), _versions_of(currency))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The latest snapshot of every feed."""
    return archive_versions(spark, path).read()


def archive_raw_feed(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot of each raw feed tagged with its resolved currency."""
    raw = Tables(spark, root).raw_catalog()
    path = fresh_folder(spark, "archive")
    archive_feeds(raw, checkpointed(resolve_currency(raw)), path)
    return read_archive(spark, path)


class PublishRun:
    """One publish run of every feed found in the inputs, written below ``out``.

    ``on_step`` is called with the name of each completed step ('archive',
    'null_profile', 'master', 'export', 'run_log'), e.g. for progress reporting.

    A run with a ``name`` notes its completed steps. If it stops, another of that name, which
    must have the same inputs, does only the steps that are left; once complete, the name is
    free for a new run.
    """

    def __init__(self, tables: Tables, out: str, run_date: dt.date | None = None, profile: Profile = CORRECTED,
                 on_step: Callable[[str], None] | None = None, name: str | None = None):
        self.tables = tables
        self.out = out.rstrip("/")
        self.run_date = run_date or dt.date.today()
        self.profile = profile
        self.on_step = on_step or (lambda step: None)
        self.name = name
        spark = tables.spark
        versions = ["year int", "month int", "currency string"]
        self.master = feed_versions(spark, f"{self.out}/master", master_schema(*versions, without=("feed_month",)))
        labels = [T.StructField(label, T.StringType()) for label, _ in EXPORT_LAYOUT]
        self.export = feed_versions(spark, f"{self.out}/export", T.StructType([*labels, *(self.master.schema[c] for c in VERSION_KEYS)]), "csv")

    @property
    def log_path(self) -> str:
        return f"{self.out}/run_log"

    @property
    def progress_path(self) -> str:
        return f"{self.out}/progress"

    def _completed(self) -> dict[str, int | None]:
        """The steps that the stopped run of this name had completed, with the run number of the versions written."""
        if self.name is None:
            return {}
        try:
            notes = self.tables.spark.read.schema(PROGRESS).parquet(self.progress_path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        # A few rows per run of this name.
        steps: dict[str, int | None] = {}
        for note in notes.where(F.col("name") == self.name).orderBy("at").collect():
            steps = {} if note["step"] == "run_log" else steps | {note["step"]: note["run"]}
        return steps

    def _complete(self, step: str, run: int | None = None) -> None:
        if self.name is not None:
            append_rows(self.tables.spark.createDataFrame([(self.name, time.time_ns(), step, run)], PROGRESS).coalesce(1), self.progress_path)
        self.on_step(step)

    def run(self) -> DataFrame:
        done = self._completed()
        if "master" in done:
            published = self._deliver(self.master.written(done["master"]), done["master"], "CREATED", "export" in done)
        else:
            published = self._derive(done)
        return published.select(*VERSION_KEYS, "version_label", F.col("rows").alias("product_count"))

    def _derive(self, done: dict[str, int | None]) -> DataFrame:
        source = self.tables.source_catalog()
        # One small row per feed, read by every step below.
        currency = checkpointed(resolve_currency(source))
        if "archive" not in done:
            archive_feeds(source, currency, f"{self.out}/archive")
            self._complete("archive")
        dedup = self.tables.catalog_deduplicated
        inputs = CatalogInputs.from_raw(self.tables.raw_catalog(), self.profile, dedup)
        if "null_profile" not in done:
            overwrite_partitions(null_profile_of(inputs.clean, deduplicated=dedup), f"{self.out}/null_profile", list(FEED))
            self._complete("null_profile")
        wide = master_frame(inputs, self.tables.raw_trade(), self.tables.crosswalk(), self.tables.unit_dialects(), self.profile, by_feed=True)
        return self.publish(_with_version(wide.select(*MASTER_COLUMNS), currency), _versions_of(currency), "CREATED")

    def publish(self, master: DataFrame, versions: DataFrame, action: str) -> DataFrame:
        """Write ``master`` rows as new versions, with the customer's sheet of each, and log them.

        The rows should be laid out by version, as each task writes a file for each it meets.
        Returns the versions written, each with its label, rows and location.
        """
        with open_folders(self.tables.spark):
            written = self.master.write(master.drop("feed_month"), versions)
        # All versions of a write share its number.
        run = written.agg(F.max("run")).first()[0]
        self._complete("master", run)
        return self._deliver(written, run, action)

    def _deliver(self, written: DataFrame, run: int | None, action: str, exported: bool = False) -> DataFrame:
        """Write the customer's sheets of the versions ``written`` by ``run``, unless ``exported``, and log them."""
        if not exported:
            with open_folders(self.tables.spark):
                self.export.write(conform_export(self.master.read(run, written), lead=VERSION_KEYS), written, written)
            self._complete("export")
        month = F.make_date("year", "month", F.lit(1))
        written = written.withColumn("version_label", PF.version_tag(month, F.col("currency")))
        log = written.select(F.lit(self.run_date).alias("run_date"), F.lit(action).alias("action"), "version_label", "market", "location")
        append_rows(log, self.log_path)
        self._complete("run_log")
        return written

    def published(self) -> DataFrame:
        """The master rows of all current versions."""
        return self.master.read()

    def run_log(self) -> DataFrame:
        return self.tables.spark.read.parquet(self.log_path).select(*RUN_LOG_COLUMNS)


def publish_master_version(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """Publish every feed's master as a version; returns one row per version."""
    run = PublishRun(Tables(spark, root), fresh_folder(spark, "publish"), run_date)
    return run.run()


def feed_version_log(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """Publish every feed and return the whole append-only run log."""
    run = PublishRun(Tables(spark, root), fresh_folder(spark, "publish"), run_date)
    run.run()
    return run.run_log()


class StopRequested(RuntimeError):
    """Raised by a progress hook to stop a run part-way."""


def republish_after_stop(spark: SparkSession, root: str, stop_after: str = "master") -> DataFrame:
    """Publish, stop part-way (after step ``stop_after``), start the run again with the same
    inputs, and return the published master table's content."""
    out = fresh_folder(spark, "publish")
    tables = Tables(spark, root)

    def stop(step: str) -> None:
        if step == stop_after:
            raise StopRequested(step)

    try:
        PublishRun(tables, out, on_step=stop, name="monthly").run()
    except StopRequested:
        pass
    run = PublishRun(tables, out, name="monthly")
    run.run()
    return run.published().select(
        "market", F.col("year").cast("int"), F.col("month").cast("int"), "currency", "item_id", "price"
    )


def write_customer_export(versioned: DataFrame, path: str) -> None:
    """Write the customer's 62-column sheet per version as CSV with a header row.

    ``versioned`` holds master rows with market, year, month and currency. Nulls are
    written as empty cells. The labels keep their spaces and brackets, which is why the
    sheet is text (CSV) rather than Parquet. A rerun replaces only its versions.
    """
    overwrite_partitions(conform_export(versioned, lead=VERSION_KEYS), path, VERSION_KEYS, "csv", SHEET_WRITE)
