"""Readers for the strike tables stored as Parquet under one folder.

A folder holds ``strike_store``, ``strike_ledger`` (one row per event id),
``strike_feed``, ``feed_files`` and ``state_shapes``, each as ``<name>.parquet`` (a file or a folder of files).
Reads select columns by name, so Catalyst prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import FEED_FILES_SCHEMA, FEED_SCHEMA, RAW_FIELDS, SHAPES_SCHEMA, STORE_COLUMNS, STORE_SCHEMA
from ..session import spread


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_typed(spark: SparkSession, base: str, name: str, schema) -> DataFrame:
    """Read a table with its declared schema (no footer sampling on the driver)."""
    return spark.read.schema(schema).parquet(table_path(base, name))


def read_store(spark: SparkSession, base: str) -> DataFrame:
    """The stored strike table with its nine stored columns."""
    return read_typed(spark, base, "strike_store", STORE_SCHEMA).select(*STORE_COLUMNS)


def read_ledger(spark: SparkSession, base: str) -> DataFrame:
    """The stored strike table of a store without reloads: one row per event id."""
    return read_typed(spark, base, "strike_ledger", STORE_SCHEMA).select(*STORE_COLUMNS)


def read_feed(spark: SparkSession, base: str) -> DataFrame:
    """Raw feed lines: file, line number, arrival time and seven text fields."""
    feed = read_typed(spark, base, "strike_feed", FEED_SCHEMA)
    return spread(feed).select("source_file", "line_no", "received_at", *RAW_FIELDS)


def read_feed_files(spark: SparkSession, base: str) -> DataFrame:
    """Whole received CSV files, one row per file."""
    return spread(read_typed(spark, base, "feed_files", FEED_FILES_SCHEMA)).select("file_name", "received_at", "body")


def read_shapes(spark: SparkSession, base: str) -> DataFrame:
    """The state boundary table with WKT shapes."""
    return read_typed(spark, base, "state_shapes", SHAPES_SCHEMA).select(
        "state_id", "state_name", "state_code", "region", "boundary_wkt"
    )
