"""The product master from files as delivered: catalog files and trade sheets.

The catalog files are read once and kept as a bronze table with each row's place in its
feed; the sheets are merged into the code history. Products get the codes that were valid
when their version was published, at the end of the feed's month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from productmaster.plans.master import CatalogInputs, master_frame, select_master
from productmaster.plans.trade_history import merge_deliveries
from productmaster.profiles import CORRECTED, Profile
from productmaster.schemas import FEED
from productmaster.sources.delivered import read_sheets
from productmaster.sources.storage import overwrite_partitions
from productmaster.sources.tables import clean_null_tokens, read_catalog


def ingest_delivered_catalog(spark: SparkSession, files: str, bronze: str) -> DataFrame:
    """Keep the catalog files' rows with their places; equal lines stay separate rows.

    A file holds rows of one or a few feeds, so they are written where they are read.
    """
    rows = clean_null_tokens(read_catalog(spark, files, "csv"))
    overwrite_partitions(rows, bronze, list(FEED))
    return read_catalog(spark, bronze)


def master_from_files(
    spark: SparkSession, catalog_files: str, trade_sheets: str, crosswalk: DataFrame, dialects: DataFrame, out: str, profile: Profile = CORRECTED
) -> DataFrame:
    """Build the master of every feed in the files, write it below ``out`` and return it.

    ``out`` also holds the bronze catalog and the trade code history, which later sheets are
    merged into. Only the feeds found in the files are replaced.
    """
    catalog = ingest_delivered_catalog(spark, catalog_files, f"{out}/bronze_catalog")
    periods = merge_deliveries(read_sheets(spark, trade_sheets), f"{out}/trade_history")
    inputs = CatalogInputs.from_raw(catalog, profile, deduplicated=True)
    master = select_master(master_frame(inputs, None, crosswalk, dialects, profile, periods, by_feed=True))
    overwrite_partitions(master, f"{out}/master", list(FEED))
    return select_master(spark.read.schema(master.schema).parquet(f"{out}/master"))
