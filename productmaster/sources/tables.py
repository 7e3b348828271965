"""Readers for the input tables, with schema enforcement and null-token cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from productmaster.functions.text import null_if_token
from productmaster.schemas import (
    CATALOG_SCHEMA,
    CROSSWALK_SCHEMA,
    DELIVERY_SCHEMA,
    DIALECT_SCHEMA,
    NULL_TOKENS,
    SHOP_SCHEMA,
    TRADE_SCHEMA,
    string_columns,
)
from productmaster.sources.delivered import CSV_OPTIONS, read_sheets, with_row_numbers


class SchemaError(ValueError):
    """An input lacks a declared column."""


def enforce_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns, cast to their declared types, failing on a missing one."""
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise SchemaError(f"missing declared columns: {missing}")
    return df.select(*[F.col(f"`{present[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", **options) -> DataFrame:
    """Read one table in ``fmt`` and enforce ``schema``.

    Parquet and ORC are read with their own footers, so a missing column is detected
    instead of silently filled with nulls; CSV binds the header names.
    """
    return enforce_schema(_scan(spark, path, fmt, options), schema)


def _scan(spark: SparkSession, path: str, fmt: str, options: dict) -> DataFrame:
    return spark.read.format(fmt).options(**(CSV_OPTIONS if fmt == "csv" else {}) | options).load(path)


def clean_null_tokens(df: DataFrame, columns: list[str] | None = None, tokens=NULL_TOKENS) -> DataFrame:
    """Turn exact null tokens into nulls in the given (default: all string) columns."""
    cols = columns if columns is not None else string_columns(df.schema)
    return df.withColumns({c: null_if_token(F.col(c), tokens) for c in cols})


def read_catalog(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Raw catalog feed rows under the declared schema, exactly as stored.

    Files without ``row_ord`` get it from the place of each row: its file, by name, and its line.
    """
    scan = _scan(spark, path, fmt, options)
    if "row_ord" not in map(str.lower, scan.columns):
        scan = with_row_numbers(scan, path, fmt)
    return enforce_schema(scan, CATALOG_SCHEMA)


def read_trade_master(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Raw trade-master rows under the declared schema, exactly as stored."""
    return read_table(spark, path, TRADE_SCHEMA, fmt, **options)


def read_shop_prices(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    return read_table(spark, path, SHOP_SCHEMA, fmt, **options)


def read_crosswalk(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    return read_table(spark, path, CROSSWALK_SCHEMA, fmt, **options)


def read_unit_dialects(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    return read_table(spark, path, DIALECT_SCHEMA, fmt, **options)


class Tables:
    """The input tables of one delivery folder, read lazily under declared schemas.

    ``root`` holds one ``<name>.parquet`` per table. Each accessor returns a fresh
    lazy DataFrame; nothing is cached or collected. ``bronze_catalog`` points the
    catalog at an ingested bronze table instead; its rows are already free of re-sent
    copies, so jobs skip the shuffle that drops them.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", bronze_catalog: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.bronze_catalog = bronze_catalog

    @property
    def catalog_deduplicated(self) -> bool:
        return self.bronze_catalog is not None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def source_catalog(self) -> DataFrame:
        """The delivered catalog file as stored, whatever ``bronze_catalog`` says."""
        return read_catalog(self.spark, self.path("catalog_feed"), self.fmt)

    def raw_catalog(self) -> DataFrame:
        if self.bronze_catalog is not None:
            return read_catalog(self.spark, self.bronze_catalog, "parquet")
        return read_catalog(self.spark, self.path("catalog_feed"), self.fmt)

    def raw_trade(self) -> DataFrame:
        return read_trade_master(self.spark, self.path("trade_master"), self.fmt)

    def trade_deliveries(self) -> DataFrame:
        """The trade department's sheets line by line; CSV sheets lie in one folder, each a file."""
        if self.fmt == "csv":
            return read_sheets(self.spark, self.path("trade_deliveries"))
        return read_table(self.spark, self.path("trade_deliveries"), DELIVERY_SCHEMA, self.fmt)

    def shop_prices(self) -> DataFrame:
        return read_shop_prices(self.spark, self.path("shop_prices"), self.fmt)

    def crosswalk(self) -> DataFrame:
        return read_crosswalk(self.spark, self.path("eclass_crosswalk"), self.fmt)

    def unit_dialects(self) -> DataFrame:
        return read_unit_dialects(self.spark, self.path("unit_dialects"), self.fmt)
