"""Jobs that write: partitioned and clustered copies, rejects, ingest, assignment and refresh.

Each job works in a fresh folder under the session's shared work folder
(``spark.checkpoint.dir``), treats the input folder as read-only, and returns
what it wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators import aggregates as agg
from ..operators import spatial as sp
from ..operators.outcomes import line_outcomes, new_strikes
from ..operators.place_time import strikes_near, write_by_place_and_time
from ..operators.strikes import filter_intensity, master_view, pruned_time_range
from ..schema import DAILY_COLUMNS, RAW_FIELDS, STORE_COLUMNS
from ..session import configure, cut_lineage, run_dir
from ..sources.store import (
    append_year_partitioned,
    clustered_write,
    read_rejects,
    read_year_partitioned,
    write_rejects,
    write_year_partitioned,
)
from ..sources.tables import read_feed, read_feed_files, read_shapes, read_store, table_path
from . import assignment
from .feed_jobs import DEFAULT_LOADED_AT
from .ingest import ingest_feed, ingest_files, rejected_lines
from .warehouse import Warehouse, daily_storage

log = logging.getLogger(__name__)


def _warehouse(spark: SparkSession, job: str) -> Warehouse:
    configure(spark)
    return Warehouse(spark, run_dir(spark, job))


def _loaded(spark: SparkSession, base: str, job: str) -> Warehouse:
    """A warehouse on top of the stored strike table, which is neither copied nor changed."""
    wh = _warehouse(spark, job)
    wh.adopt_strikes(table_path(base, "strike_store"))
    return wh


def run_year_partition_write(spark: SparkSession, base: str) -> DataFrame:
    """Write the stored table with one folder per UTC year and read it back with strike_year."""
    configure(spark)
    path = run_dir(spark, "year-partitioned")
    write_year_partitioned(read_store(spark, base), path)
    return read_year_partitioned(spark, path, STORE_COLUMNS + ["strike_year"])


def run_pruned_time_scan(spark: SparkSession, base: str, start="2023-01-01", end="2023-12-31") -> DataFrame:
    """Stored strikes in a UTC time range, reading only the year folders the range overlaps."""
    configure(spark)
    path = run_dir(spark, "year-partitioned")
    write_year_partitioned(read_store(spark, base), path)
    return pruned_time_range(read_year_partitioned(spark, path), start, end).select(*STORE_COLUMNS)


def run_clustered_write(spark: SparkSession, base: str, sort_columns=("timestamp", "state_id")) -> DataFrame:
    """Rewrite the stored table range-partitioned and sorted on its filter columns; read it back."""
    configure(spark)
    path = run_dir(spark, "clustered")
    clustered_write(read_store(spark, base), path, sort_columns)
    return spark.read.parquet(path).select(*STORE_COLUMNS)


def run_filter_place_time(spark: SparkSession, base: str, longitude=78.25, latitude=20.5, radius=2.0, start="2024-01-01", end="2024-12-31") -> DataFrame:
    """Store the strikes along a curve through place and time, and read those near a place in a UTC time range from there."""
    configure(spark)
    path = run_dir(spark, "place-time")
    write_by_place_and_time(read_store(spark, base), path)
    return strikes_near(spark.read.parquet(path), longitude, latitude, radius, start, end).select(*STORE_COLUMNS, "distance")


def run_high_intensity_extract(spark: SparkSession, base: str) -> DataFrame:
    """Write the High-intensity strikes ordered by time; read the extract back."""
    configure(spark)
    path = run_dir(spark, "high-intensity")
    clustered_write(filter_intensity(read_store(spark, base), "High"), path, ("timestamp",))
    return spark.read.parquet(path).select(*STORE_COLUMNS)


def run_reject_sink(spark: SparkSession, base: str) -> DataFrame:
    """Write rejected feed lines as CSV; read them back (no rows when nothing was rejected)."""
    configure(spark)
    path = run_dir(spark, "rejects")
    if not write_rejects(rejected_lines(read_feed(spark, base)), path):
        return spark.createDataFrame([], read_rejects_schema())
    return read_rejects(spark, path)


def read_rejects_schema() -> StructType:
    return StructType([StructField(c, StringType()) for c in RAW_FIELDS + ["_errors"]])


def run_append_strikes(spark: SparkSession, base: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Append the feed's new strikes (null state) to the strike table, without touching stored rows; read it back."""
    wh = _loaded(spark, base, "append")
    path = wh.append_path()
    store = wh.strikes()
    outcomes = cut_lineage(line_outcomes(read_feed(spark, base), store))
    rows = new_strikes(outcomes, loaded_at).select(
        *[F.lit(None).cast("bigint").alias(c) if c == "state_id" else F.col(c) for c in STORE_COLUMNS]
    )
    append_year_partitioned(rows, path)
    return wh.strikes()


def run_feed_ingest(spark: SparkSession, base: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Ingest the landed feed on top of the strike table; return the appended rows."""
    wh = _loaded(spark, base, "feed-ingest")
    result = ingest_feed(
        read_feed(spark, base), wh.ids(), wh.append_path(), f"{wh.root}/rejects", loaded_at
    )
    for row in result.stats.collect():
        log.info("ingest: %s", row.asDict())
    return result.appended


def run_feed_ingest_rerun(spark: SparkSession, base: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Counters of a second full ingest run after a complete first run."""
    wh = _loaded(spark, base, "feed-rerun")
    wh.index_ids()
    feed = read_feed(spark, base)
    ingest_feed(feed, wh.ids(), wh.append_path(), f"{wh.root}/rejects-1", loaded_at)
    second = ingest_feed(feed, wh.ids(), wh.append_path(), f"{wh.root}/rejects-2", loaded_at)
    return second.stats


def run_file_ingest(spark: SparkSession, base: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Ingest whole received CSV files in arrival order; one report row per file."""
    wh = _loaded(spark, base, "file-ingest")
    report, _ = ingest_files(
        read_feed_files(spark, base), wh.ids(), wh.append_path(), f"{wh.root}/rejects", loaded_at
    )
    for row in report.toLocalIterator():
        log.info("file ingest: %s", row.asDict())
    return report


def _states_index(spark: SparkSession, base: str):
    return sp.SpatialIndex.build(sp.boundary_load(read_shapes(spark, base)))


def _assign_and_refresh(spark: SparkSession, base: str, job: str, transform) -> DataFrame:
    wh = _warehouse(spark, job)
    wh.adopt_strikes(table_path(base, "strike_store"))
    new = transform(wh.strikes().select(*STORE_COLUMNS))  # materialised if costly: the write reads it twice, first to find its time ranges
    wh.write_strikes(new)
    result = wh.refresh_views(read_shapes(spark, base))
    for row in result.status.collect():
        log.info("refresh: %s", row.asDict())
    return wh.strikes().select(*STORE_COLUMNS)


def run_backfill_states(spark: SparkSession, base: str) -> DataFrame:
    """Give unassigned strikes their containing state; write the new version and refresh."""
    index = _states_index(spark, base)
    return _assign_and_refresh(spark, base, "backfill", lambda s: cut_lineage(assignment.backfill_states(s, index)))


def run_reassign_states(spark: SparkSession, base: str) -> DataFrame:
    """Reassign every strike to its containing state (else keep); write and refresh."""
    index = _states_index(spark, base)
    return _assign_and_refresh(spark, base, "reassign", lambda s: cut_lineage(assignment.reassign_states(s, index)))


def run_reset_states(spark: SparkSession, base: str) -> DataFrame:
    """Clear every strike's state; write the new version and refresh."""
    return _assign_and_refresh(spark, base, "reset", assignment.reset_states)


def run_state_assignment_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Load boundaries, assign all strikes in two passes, write the new version, refresh."""
    index = _states_index(spark, base)
    return _assign_and_refresh(spark, base, "assignment", lambda s: cut_lineage(assignment.assign_all_two_pass(s, index)))


def run_refresh_views(spark: SparkSession, base: str) -> DataFrame:
    """Recompute master and daily; publish both only when their keys are unique."""
    wh = _warehouse(spark, "refresh")
    wh.adopt_strikes(table_path(base, "strike_store"))
    return wh.refresh_views(read_shapes(spark, base)).status


def run_master_view(spark: SparkSession, base: str) -> DataFrame:
    """Write the enriched master table as a new version; read it back."""
    wh = _warehouse(spark, "master")
    path = wh.tables.write("master", master_view(read_store(spark, base), read_shapes(spark, base)))
    return spark.read.parquet(path)


def run_daily_summary(spark: SparkSession, base: str, zone: str = "UTC") -> DataFrame:
    """Write the daily per-state summary as a new version; read it back."""
    wh = _warehouse(spark, "daily")
    partials = agg.daily_partials(read_store(spark, base), read_shapes(spark, base), zone)
    path = wh.tables.write("daily", daily_storage(partials), partition_by="strike_month")
    return spark.read.parquet(path).select(*DAILY_COLUMNS)


def run_feed_to_dashboard(spark: SparkSession, base: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Ingest, assign states to unassigned strikes, refresh; return the daily table."""
    wh = _loaded(spark, base, "dashboard")
    shapes = read_shapes(spark, base)
    ingest_feed(read_feed(spark, base), wh.ids(), wh.append_path(), f"{wh.root}/rejects", loaded_at)
    index = _states_index(spark, base)
    wh.write_strikes(assignment.assign_unassigned_two_pass(wh.strikes().select(*STORE_COLUMNS), index))
    result = wh.refresh_views(shapes)
    if result.published:
        return wh.daily()
    return spark.read.parquet(result.daily_path).select(*DAILY_COLUMNS)


def run_incremental_daily_summary(spark: SparkSession, base: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Merge one ingest run's new strikes into the daily table, rewriting only touched months."""
    wh = _loaded(spark, base, "incremental")
    shapes = read_shapes(spark, base)
    partials = agg.daily_partials(wh.strikes().select(*STORE_COLUMNS), shapes)
    wh.tables.publish({"daily": wh.tables.write("daily", daily_storage(partials), partition_by="strike_month")})
    result = ingest_feed(read_feed(spark, base), wh.ids(), wh.append_path(), f"{wh.root}/rejects", loaded_at)
    return wh.merge_daily(result.appended.select(*STORE_COLUMNS), shapes)



# Reference SQL (DuckDB) for what the writing jobs above read back.

YEAR_PARTITION_WRITE_SQL = """
SELECT event_id, latitude, longitude, "timestamp", radiance, flash_type, quality_flag, state_id, created_at,
       year(timezone('UTC', "timestamp"))::INTEGER AS strike_year
FROM strike_store
"""

PRUNED_TIME_SCAN_SQL = """
SELECT event_id, latitude, longitude, "timestamp", radiance, flash_type, quality_flag, state_id, created_at
FROM strike_store
WHERE "timestamp" BETWEEN TIMESTAMPTZ '2023-01-01 00:00:00+00' AND TIMESTAMPTZ '2023-12-31 00:00:00+00'
"""

CLUSTERED_WRITE_SQL = """
SELECT event_id, latitude, longitude, "timestamp", radiance, flash_type, quality_flag, state_id, created_at
FROM strike_store
"""

FILTER_PLACE_TIME_SQL = """
SELECT event_id, latitude, longitude, "timestamp", radiance, flash_type, quality_flag, state_id, created_at,
       sqrt(((longitude - 78.25) * (longitude - 78.25) + (latitude - 20.5) * (latitude - 20.5))::DOUBLE) AS distance
FROM strike_store
WHERE (longitude - 78.25) * (longitude - 78.25) + (latitude - 20.5) * (latitude - 20.5) <= 4
  AND "timestamp" BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-12-31 00:00:00+00'
"""

HIGH_INTENSITY_EXTRACT_SQL = """
SELECT event_id, latitude, longitude, "timestamp", radiance, flash_type, quality_flag, state_id, created_at
FROM strike_store WHERE radiance IS NULL OR radiance >= 150
"""

RESET_STATES_SQL = """
SELECT event_id, latitude, longitude, "timestamp", radiance, flash_type, quality_flag,
       CAST(NULL AS BIGINT) AS state_id, created_at
FROM strike_store
"""

MASTER_VIEW_SQL = """
SELECT t.event_id, t.latitude, t.longitude, t."timestamp", t.radiance, t.flash_type, t.quality_flag,
       t.state_id, t.created_at,
       CASE WHEN t.radiance < 50 THEN 'Low' WHEN t.radiance < 150 THEN 'Medium' ELSE 'High' END AS intensity_category,
       (t.longitude * 1000000)::BIGINT AS geom_x, (t.latitude * 1000000)::BIGINT AS geom_y,
       coalesce(s.state_name, 'Ocean/Unknown') AS state_name, s.region
FROM strike_store t LEFT JOIN state_shapes s ON t.state_id = s.state_id
"""

REFRESH_VIEWS_SQL = """
WITH daily AS (
  SELECT CAST(timezone('UTC', t."timestamp") AS DATE) AS strike_date,
         coalesce(s.state_name, 'Ocean/Unknown') AS state_name, s.region
  FROM strike_store t LEFT JOIN state_shapes s ON t.state_id = s.state_id
  GROUP BY 1, s.state_name, 3
),
m AS (SELECT count(*)::BIGINT AS n FROM (SELECT event_id FROM strike_store GROUP BY 1 HAVING count(*) > 1)),
d AS (SELECT count(*)::BIGINT AS n FROM (SELECT strike_date, state_name FROM daily GROUP BY 1, 2 HAVING count(*) > 1)),
ok AS (SELECT (SELECT n FROM m) = 0 AND (SELECT n FROM d) = 0 AS ok)
SELECT 'master' AS view, CASE WHEN ok THEN 'refreshed' ELSE 'failed' END AS status,
       CASE WHEN ok THEN (SELECT count(*) FROM strike_store)::BIGINT END AS rows,
       (SELECT n FROM m) AS repeated_keys
FROM ok
UNION ALL
SELECT 'daily', CASE WHEN ok THEN 'refreshed' ELSE 'failed' END,
       CASE WHEN ok THEN (SELECT count(*) FROM daily)::BIGINT END,
       (SELECT n FROM d)
FROM ok
"""
