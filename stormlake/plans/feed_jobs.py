"""Feed validation and ingest-outcome reports over the tables in one folder.

These read the landed feed (and the stored ids) and write nothing.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession

from ..operators import outcomes as oc
from ..operators import validate as vd
from ..sources.feed_csv import csv_scan, refused_files
from ..sources.tables import read_feed, read_feed_files, read_store

log = logging.getLogger(__name__)

# Load time stamped on conformed rows when the caller gives none.
DEFAULT_LOADED_AT = _dt.datetime(2027, 7, 1, tzinfo=_dt.timezone.utc)


def run_validate_feed_rows(spark: SparkSession, base: str) -> DataFrame:
    """Ordered rejection reasons of every feed line (null when valid)."""
    return vd.validate_feed_rows(read_feed(spark, base))


def run_parse_numeric_fields(spark: SparkSession, base: str) -> DataFrame:
    """Id, coordinates and radiance of every feed line as numbers."""
    return vd.parse_numeric_fields(read_feed(spark, base))


def run_check_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Per-axis box messages of feed lines whose coordinates parse."""
    return vd.check_bounds(read_feed(spark, base))


def run_check_radiance(spark: SparkSession, base: str) -> DataFrame:
    """Radiance status and stored value of every feed line."""
    return vd.check_radiance(read_feed(spark, base))


def run_normalize_flash_type(spark: SparkSession, base: str) -> DataFrame:
    """Normalised flash type of every feed line and whether it is known."""
    return vd.normalize_flash_type(read_feed(spark, base))


def run_check_quality_flag(spark: SparkSession, base: str) -> DataFrame:
    """Trimmed quality-flag text of every feed line, whether it is valid, and its value."""
    return vd.check_quality_flag(read_feed(spark, base))


def run_parse_timestamp(spark: SparkSession, base: str) -> DataFrame:
    """Event time of every feed line as a UTC instant."""
    return vd.parse_timestamp(read_feed(spark, base))


def run_split_valid_rejected(spark: SparkSession, base: str) -> DataFrame:
    """Every feed line on exactly one side: valid with typed values, or rejected with reasons."""
    return vd.split_valid_rejected(read_feed(spark, base))


def run_conform_to_schema(spark: SparkSession, base: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Valid feed lines in the stored strike schema."""
    return vd.conform_to_schema(read_feed(spark, base), loaded_at)


def run_reject_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rejected feed lines per reason."""
    return vd.reject_reason_counts(read_feed(spark, base))


def run_csv_scan(spark: SparkSession, base: str) -> DataFrame:
    """Raw text rows of every received CSV file that has all required columns; the others are logged."""
    files = read_feed_files(spark, base)
    for row in refused_files(files).toLocalIterator():
        log.warning("refused %s: no column %s", row.file_name, ", ".join(row.missing))
    return csv_scan(files).drop("received_at")


def run_existing_ids(spark: SparkSession, base: str) -> DataFrame:
    """Ids of valid feed lines that are already stored."""
    return oc.existing_ids(read_feed(spark, base), read_store(spark, base))


def run_feed_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Ingest outcome of every feed line occurrence."""
    return oc.feed_outcomes(oc.line_outcomes(read_feed(spark, base), read_store(spark, base)))


def run_dedup_new_events(spark: SparkSession, base: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """One conformed row per new event id: the earliest valid arrival of an id not yet stored."""
    lines = oc.line_outcomes(read_feed(spark, base), read_store(spark, base))
    return oc.new_strikes(lines, loaded_at)


def run_ingest_stats(spark: SparkSession, base: str) -> DataFrame:
    """Counters of an ingest of the whole feed: total, inserted, duplicates, rejected."""
    return oc.ingest_stats(oc.line_outcomes(read_feed(spark, base), read_store(spark, base)))


def run_ingest_running_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per-file outcome counts in arrival order with running totals."""
    return oc.ingest_running_totals(oc.line_outcomes(read_feed(spark, base), read_store(spark, base)))


def run_repeated_feed_ids(spark: SparkSession, base: str) -> DataFrame:
    """Ids on two or more valid feed lines, with versions and stored flag."""
    return oc.repeated_feed_ids(read_feed(spark, base), read_store(spark, base))
