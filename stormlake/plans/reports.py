"""Dashboard and audit reports over the stored tables in one folder.

Each ``run_*`` function takes a session and the folder holding the tables
(``strike_store.parquet``, ``state_shapes.parquet``, ...) and returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparse import bound_literal, parse_day
from ..operators import aggregates as agg
from ..operators import audits, strikes
from ..operators.density import ground_flash_density
from ..operators.storms import storm_episodes
from ..operators.synthetic import seasonal_timestamps, synthetic_strikes
from ..sources.tables import read_ledger, read_shapes, read_store


def run_time_range_stats(spark: SparkSession, base: str, start="2023-01-01", end="2023-12-31") -> DataFrame:
    """Count, mean and peak radiance of stored strikes in a UTC time range."""
    return agg.time_range_stats(read_store(spark, base), start, end)


def run_assigned_range_stats(spark: SparkSession, base: str, start="2022-01-01", end="2022-06-30") -> DataFrame:
    """Count and mean radiance of strikes with a state in a UTC time range."""
    return agg.assigned_range_stats(read_store(spark, base), start, end)


def run_high_intensity_stats(spark: SparkSession, base: str, start="2021-01-01", end="2025-12-31") -> DataFrame:
    """Count and mean radiance of High-intensity strikes in a UTC time range."""
    return agg.high_intensity_stats(read_store(spark, base), start, end)


def run_state_stats(spark: SparkSession, base: str, start="2023-01-01", end="2023-12-31") -> DataFrame:
    """Per state name: strikes and mean radiance in a UTC time range."""
    return agg.state_stats(read_store(spark, base), read_shapes(spark, base), start, end)


def run_state_ranking(spark: SparkSession, base: str, start="2023-01-01", end="2023-12-31") -> DataFrame:
    """State names ranked by strike count in a UTC time range."""
    return agg.state_ranking(read_store(spark, base), read_shapes(spark, base), start, end)


def run_filter_time_range(spark: SparkSession, base: str, start="2023-01-01", end="2023-12-31") -> DataFrame:
    """Stored strikes in a closed UTC time range."""
    return strikes.filter_time_range(read_store(spark, base), start, end)


def run_filter_assigned(spark: SparkSession, base: str, assigned: bool = True) -> DataFrame:
    """Stored strikes that have a state (or, with assigned=False, none)."""
    return strikes.filter_assigned(read_store(spark, base), assigned)


def run_filter_intensity(spark: SparkSession, base: str, level: str = "High") -> DataFrame:
    """Stored strikes of one intensity class."""
    return strikes.filter_intensity(read_store(spark, base), level)


def run_filter_flash_type(spark: SparkSession, base: str, types=("CG",)) -> DataFrame:
    """Stored strikes of chosen flash types."""
    return strikes.filter_flash_type(read_store(spark, base), types)


def run_filter_state_time(
    spark: SparkSession, base: str, state_id: int = 29, start="2024-07-01", end="2024-07-31"
) -> DataFrame:
    """Stored strikes of one state between two UTC times."""
    return strikes.filter_state_time(read_store(spark, base), state_id, start, end)


def run_filter_near_point(
    spark: SparkSession, base: str, x0: float = 78.25, y0: float = 20.5, radius: float = 0.5
) -> DataFrame:
    """Stored strikes within a planar distance of a place, with the distance."""
    return strikes.filter_near_point(read_store(spark, base), x0, y0, radius)


def run_classify_intensity(spark: SparkSession, base: str) -> DataFrame:
    """Intensity class of every stored strike."""
    return strikes.classify_intensity(read_store(spark, base))


def run_make_point(spark: SparkSession, base: str) -> DataFrame:
    """Micro-degree point and extended WKT of every stored strike."""
    return strikes.make_point(read_store(spark, base))


def run_enrich_state(spark: SparkSession, base: str) -> DataFrame:
    """State name and region of every stored strike."""
    return strikes.enrich_state(read_store(spark, base), read_shapes(spark, base))


def run_map_points(spark: SparkSession, base: str, start="2024-01-01", end="2024-12-31", names=None) -> DataFrame:
    """Points behind the dashboard map for a time range and chosen state names."""
    return strikes.map_points(read_store(spark, base), read_shapes(spark, base), start, end, names)


def run_class_counts(spark: SparkSession, base: str) -> DataFrame:
    """Intensity and flash-type counts per UTC year and region."""
    return agg.class_counts(read_store(spark, base), read_shapes(spark, base))


def run_daily_summary_slice(
    spark: SparkSession, base: str, first="2024-07-01", last="2024-07-31", names=None
) -> DataFrame:
    """Daily summary rows for chosen names and a date range, computed from the stored tables."""
    end = parse_day(last) + datetime.timedelta(days=1)
    strikes = read_store(spark, base).where((F.col("timestamp") >= bound_literal(parse_day(first))) & (F.col("timestamp") < bound_literal(end)))
    daily = agg.daily_summary(strikes, read_shapes(spark, base))
    return agg.daily_summary_slice(daily, first, last, names)


def run_partition_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stored strikes per UTC-year partition label."""
    return agg.partition_row_counts(read_store(spark, base))


def run_batch_range_audit(spark: SparkSession, base: str, batch_size: int = 10_000) -> DataFrame:
    """Latitude range per batch of consecutive ids, flagged when it leaves the box."""
    return agg.batch_range_audit(read_store(spark, base), batch_size)


def run_constraint_audit(spark: SparkSession, base: str) -> DataFrame:
    """Violations of the stored table's not-null and domain rules."""
    return audits.constraint_audit(read_store(spark, base))


def run_orphan_state_audit(spark: SparkSession, base: str) -> DataFrame:
    """Stored state ids that name no state."""
    return audits.orphan_state_audit(read_store(spark, base), read_shapes(spark, base))


def run_unique_key_audit(spark: SparkSession, base: str) -> DataFrame:
    """Repeated keys of the state dimension, the master table and the daily table."""
    store, shapes = read_store(spark, base), read_shapes(spark, base)
    master = strikes.master_view(store, shapes)
    daily = agg.daily_summary(store, shapes)
    return audits.unique_key_audit(shapes, master, daily)


def run_ground_flash_density(spark: SparkSession, base: str) -> DataFrame:
    """Mean yearly cloud-to-ground flashes per square kilometre and grid cell."""
    return ground_flash_density(read_ledger(spark, base))


def run_storm_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Storms of strikes at most 0.1 degrees and 30 minutes apart from the next."""
    return storm_episodes(read_ledger(spark, base))


def run_seasonal_timestamps(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """A repeatable monsoon-weighted synthetic UTC time for every stored event id."""
    return seasonal_timestamps(read_store(spark, base), seed)


def run_synthetic_strikes(spark: SparkSession, base: str, factor: int = 1, seed: int = 42) -> DataFrame:
    """A load-test strike table ``factor`` times the size of the store.

    Ids continue the stored sequence (from the largest stored id plus one),
    so the new rows can be appended without colliding. The ids come from a
    distributed range with one partition per million rows or per core,
    whichever gives more; only the store's row count and largest id reach
    the driver.
    """
    store = read_store(spark, base)
    top, rows = store.agg(F.max("event_id"), F.count(F.lit(1))).first()
    start = (top or 0) + 1
    n = rows * factor
    parts = max(spark.sparkContext.defaultParallelism, -(-n // 1_000_000))
    ids = spark.range(start, start + n, numPartitions=parts).withColumnRenamed("id", "event_id")
    return synthetic_strikes(ids, seed)


# Reference SQL (DuckDB, tables registered as views under their names) for
# the reports above, with their default parameters. Times are compared as UTC
# instants; means are the exact sum over the count of non-null radiance.

_STORE_COLS = (
    "event_id, latitude, longitude, \"timestamp\", radiance, flash_type, quality_flag, state_id, created_at"
)


def _utc(day: str) -> str:
    return f"TIMESTAMPTZ '{day} 00:00:00+00'"


TIME_RANGE_STATS_SQL = f"""
SELECT count(*)::BIGINT AS strikes,
       sum(radiance)::DOUBLE / nullif(count(radiance), 0) AS avg_radiance,
       max(radiance) AS max_radiance
FROM strike_store
WHERE "timestamp" BETWEEN {_utc('2023-01-01')} AND {_utc('2023-12-31')}
"""

ASSIGNED_RANGE_STATS_SQL = f"""
SELECT count(*)::BIGINT AS strikes,
       sum(radiance)::DOUBLE / nullif(count(radiance), 0) AS avg_radiance
FROM strike_store
WHERE "timestamp" BETWEEN {_utc('2022-01-01')} AND {_utc('2022-06-30')} AND state_id IS NOT NULL
"""

HIGH_INTENSITY_STATS_SQL = f"""
SELECT count(*)::BIGINT AS strikes,
       sum(radiance)::DOUBLE / nullif(count(radiance), 0) AS avg_radiance
FROM strike_store
WHERE "timestamp" BETWEEN {_utc('2021-01-01')} AND {_utc('2025-12-31')}
  AND (radiance IS NULL OR radiance >= 150)
"""

STATE_STATS_SQL = f"""
SELECT coalesce(s.state_name, 'Ocean/Unknown') AS state_name,
       count(*)::BIGINT AS strikes,
       sum(t.radiance)::DOUBLE / nullif(count(t.radiance), 0) AS avg_radiance
FROM strike_store t LEFT JOIN state_shapes s ON t.state_id = s.state_id
WHERE t."timestamp" BETWEEN {_utc('2023-01-01')} AND {_utc('2023-12-31')}
GROUP BY 1
"""

STATE_RANKING_SQL = f"""
SELECT state_name, strikes, avg_radiance,
       (rank() OVER (ORDER BY strikes DESC))::INTEGER AS rank
FROM ({STATE_STATS_SQL})
"""

FILTER_TIME_RANGE_SQL = f"""
SELECT {_STORE_COLS} FROM strike_store
WHERE "timestamp" BETWEEN {_utc('2023-01-01')} AND {_utc('2023-12-31')}
"""

FILTER_ASSIGNED_SQL = f"SELECT {_STORE_COLS} FROM strike_store WHERE state_id IS NOT NULL"

FILTER_INTENSITY_SQL = f"SELECT {_STORE_COLS} FROM strike_store WHERE radiance IS NULL OR radiance >= 150"

FILTER_FLASH_TYPE_SQL = f"SELECT {_STORE_COLS} FROM strike_store WHERE flash_type IN ('CG')"

FILTER_STATE_TIME_SQL = f"""
SELECT {_STORE_COLS} FROM strike_store
WHERE state_id = 29 AND "timestamp" BETWEEN {_utc('2024-07-01')} AND {_utc('2024-07-31')}
"""

FILTER_NEAR_POINT_SQL = f"""
SELECT {_STORE_COLS},
       sqrt(((longitude - 78.25) * (longitude - 78.25) + (latitude - 20.5) * (latitude - 20.5))::DOUBLE) AS distance
FROM strike_store
WHERE (longitude - 78.25) * (longitude - 78.25) + (latitude - 20.5) * (latitude - 20.5) <= 0.25
"""

CLASSIFY_INTENSITY_SQL = """
SELECT event_id, radiance,
       CASE WHEN radiance < 50 THEN 'Low' WHEN radiance < 150 THEN 'Medium' ELSE 'High' END AS intensity_category
FROM strike_store
"""

MAKE_POINT_SQL = """
SELECT event_id,
       (longitude * 1000000)::BIGINT AS geom_x,
       (latitude * 1000000)::BIGINT AS geom_y,
       'SRID=4326;POINT(' || CAST(longitude AS VARCHAR) || ' ' || CAST(latitude AS VARCHAR) || ')' AS ewkt
FROM strike_store
"""

ENRICH_STATE_SQL = """
SELECT t.event_id, t.created_at, t.state_id,
       coalesce(s.state_name, 'Ocean/Unknown') AS state_name, s.region
FROM strike_store t LEFT JOIN state_shapes s ON t.state_id = s.state_id
"""

MAP_POINTS_SQL = f"""
SELECT t.event_id, t.latitude, t.longitude, t."timestamp", t.radiance,
       CASE WHEN t.radiance < 50 THEN 'Low' WHEN t.radiance < 150 THEN 'Medium' ELSE 'High' END AS intensity_category,
       coalesce(s.state_name, 'Ocean/Unknown') AS state_name
FROM strike_store t LEFT JOIN state_shapes s ON t.state_id = s.state_id
WHERE t."timestamp" BETWEEN {_utc('2024-01-01')} AND {_utc('2024-12-31')}
"""

CLASS_COUNTS_SQL = """
SELECT year(timezone('UTC', t."timestamp"))::INTEGER AS strike_year, s.region,
       count(*) FILTER (WHERE t.radiance < 50)::BIGINT AS low_count,
       count(*) FILTER (WHERE t.radiance >= 50 AND t.radiance < 150)::BIGINT AS medium_count,
       count(*) FILTER (WHERE t.radiance IS NULL OR t.radiance >= 150)::BIGINT AS high_count,
       count(*) FILTER (WHERE t.flash_type = 'CG')::BIGINT AS cg_count,
       count(*) FILTER (WHERE t.flash_type = 'IC')::BIGINT AS ic_count,
       count(*) FILTER (WHERE t.flash_type = 'CC')::BIGINT AS cc_count
FROM strike_store t LEFT JOIN state_shapes s ON t.state_id = s.state_id
GROUP BY 1, 2
"""

DAILY_SUMMARY_SQL = """
SELECT strike_date, coalesce(raw_name, 'Ocean/Unknown') AS state_name, region,
       total_strikes, avg_radiance, max_radiance,
       low_count, medium_count, high_count, cg_count, ic_count, cc_count
FROM (
  SELECT CAST(timezone('UTC', t."timestamp") AS DATE) AS strike_date, s.state_name AS raw_name, s.region,
         count(*)::BIGINT AS total_strikes,
         sum(t.radiance)::DOUBLE / nullif(count(t.radiance), 0) AS avg_radiance,
         max(t.radiance) AS max_radiance,
         count(*) FILTER (WHERE t.radiance < 50)::BIGINT AS low_count,
         count(*) FILTER (WHERE t.radiance >= 50 AND t.radiance < 150)::BIGINT AS medium_count,
         count(*) FILTER (WHERE t.radiance IS NULL OR t.radiance >= 150)::BIGINT AS high_count,
         count(*) FILTER (WHERE t.flash_type = 'CG')::BIGINT AS cg_count,
         count(*) FILTER (WHERE t.flash_type = 'IC')::BIGINT AS ic_count,
         count(*) FILTER (WHERE t.flash_type = 'CC')::BIGINT AS cc_count
  FROM strike_store t LEFT JOIN state_shapes s ON t.state_id = s.state_id
  GROUP BY 1, 2, 3
)
"""

DAILY_SUMMARY_SLICE_SQL = f"""
SELECT * FROM ({DAILY_SUMMARY_SQL})
WHERE strike_date BETWEEN DATE '2024-07-01' AND DATE '2024-07-31'
"""

PARTITION_ROW_COUNTS_SQL = """
SELECT CASE WHEN y BETWEEN 2021 AND 2026 THEN CAST(y AS VARCHAR) ELSE 'default' END AS label,
       count(*)::BIGINT AS rows
FROM (SELECT year(timezone('UTC', "timestamp")) AS y FROM strike_store)
GROUP BY 1
"""

BATCH_RANGE_AUDIT_SQL = """
SELECT b AS batch, min_latitude, max_latitude,
       (min_latitude < 6.4999 OR max_latitude > 35.5001) AS flagged
FROM (
  SELECT floor((event_id - (SELECT min(event_id) FROM strike_store)) / 10000)::BIGINT AS b,
         min(latitude) AS min_latitude, max(latitude) AS max_latitude
  FROM strike_store GROUP BY 1
)
"""

CONSTRAINT_AUDIT_SQL = """
SELECT 'event_id_not_null' AS rule, count(*) FILTER (WHERE event_id IS NULL)::BIGINT AS violations FROM strike_store
UNION ALL SELECT 'latitude_not_null', count(*) FILTER (WHERE latitude IS NULL)::BIGINT FROM strike_store
UNION ALL SELECT 'longitude_not_null', count(*) FILTER (WHERE longitude IS NULL)::BIGINT FROM strike_store
UNION ALL SELECT 'timestamp_not_null', count(*) FILTER (WHERE "timestamp" IS NULL)::BIGINT FROM strike_store
UNION ALL SELECT 'flash_type_check', count(*) FILTER (WHERE flash_type NOT IN ('CG', 'IC', 'CC'))::BIGINT FROM strike_store
UNION ALL SELECT 'quality_flag_check', count(*) FILTER (WHERE quality_flag NOT IN (0, 1, 2))::BIGINT FROM strike_store
"""

ORPHAN_STATE_AUDIT_SQL = """
SELECT t.state_id, count(*)::BIGINT AS rows
FROM strike_store t
WHERE t.state_id IS NOT NULL AND t.state_id NOT IN (SELECT state_id FROM state_shapes)
GROUP BY 1
"""

UNIQUE_KEY_AUDIT_SQL = f"""
SELECT 'state_id' AS key_name, CAST(state_id AS VARCHAR) AS key_value, count(*)::BIGINT AS occurrences
FROM state_shapes GROUP BY state_id HAVING count(*) > 1
UNION ALL
SELECT 'event_id', CAST(event_id AS VARCHAR), count(*)::BIGINT FROM strike_store GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'strike_date,state_name', CAST(strike_date AS VARCHAR) || '|' || state_name, count(*)::BIGINT
FROM ({DAILY_SUMMARY_SQL}) GROUP BY strike_date, state_name HAVING count(*) > 1
"""

GROUND_FLASH_DENSITY_SQL = """
WITH cells AS (
  SELECT floor(longitude * 4)::BIGINT AS cell_x, floor(latitude * 4)::BIGINT AS cell_y, count(*)::BIGINT AS cg_strikes
  FROM strike_ledger
  WHERE flash_type = 'CG' AND latitude BETWEEN 6.5 AND 35.5 AND longitude BETWEEN 68.0 AND 97.5
    AND year(timezone('UTC', "timestamp")) BETWEEN 2021 AND 2026
  GROUP BY 1, 2
),
sized AS (
  SELECT *, 6371.0088 * 6371.0088 * radians(0.25) * (sin(radians((cell_y + 1) * 0.25)) - sin(radians(cell_y * 0.25))) AS area_km2
  FROM cells
)
SELECT *, cg_strikes / area_km2 / 6 AS yearly_density FROM sized
"""
