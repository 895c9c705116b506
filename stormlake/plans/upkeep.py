"""Jobs that look after the strike table: repair after reloads, boundary changes, refreshes and their lag.

Each job works on top of a stored table that it neither copies nor changes,
and writes below the session's shared work folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timeparse import utc_date
from ..operators import spatial as sp
from ..operators.aggregates import state_ranking
from ..schema import STORE_COLUMNS
from ..session import configure, cut_lineage, run_dir
from ..sources.tables import read_feed, read_shapes, read_store, table_path
from .assignment import assign_all_two_pass
from .feed_jobs import DEFAULT_LOADED_AT
from .ingest import ingest_feed
from .reports import STATE_RANKING_SQL
from .spatial_jobs import states_and_index
from .warehouse import Warehouse

log = logging.getLogger(__name__)

#: Which of an event's rows counts as loaded first: the least in these columns, nulls last.
LOAD_ORDER = ["created_at", "timestamp", "latitude", "longitude", "radiance", "flash_type", "quality_flag", "state_id"]


def _on_top_of(spark: SparkSession, base: str, table: str, job: str) -> Warehouse:
    configure(spark)
    warehouse = Warehouse(spark, run_dir(spark, job))
    warehouse.adopt_strikes(table_path(base, table))
    return warehouse


def first_loads(strikes: DataFrame) -> DataFrame:
    """The row of each event id that was loaded first, whole.

    A least value per id is found before and after the shuffle, so an id with
    very many rows costs one row per task.
    """
    ranked = F.struct(*[F.struct(F.isnull(c).alias("absent"), F.col(c).alias("value")).alias(c) for c in LOAD_ORDER])
    first = strikes.groupBy("event_id").agg(F.min(ranked).alias("row"))
    return first.select(*["event_id" if c == "event_id" else F.col(f"row.{c}.value").alias(c) for c in STORE_COLUMNS])


def repair_reloads(warehouse: Warehouse, shapes: DataFrame) -> str:
    """Keep each event's first load in a new strike table version, quarantine all other rows, then refresh.

    Returns the path of the quarantine table, which with the kept rows makes
    up the earlier table exactly. It is written first: a stop in between leaves
    the strike table as it was.
    """
    before = warehouse.strikes()
    kept = first_loads(before)
    quarantine = warehouse.tables.write("quarantine", before.exceptAll(kept))
    warehouse.write_strikes(kept)
    warehouse.tables.publish({"quarantine": quarantine})
    for row in warehouse.refresh_views(shapes).status.collect():
        log.info("refresh: %s", row.asDict())
    return quarantine


def boundary_change_impact(strikes: DataFrame, index: sp.SpatialIndex) -> DataFrame:
    """Strikes per stored state and the state that the index's boundaries give them, with their share of the former."""
    assigned = sp.assign_states_two_pass(strikes.select("event_id", "latitude", "longitude", "state_id"), index)
    moves = assigned.groupBy(F.col("state_id").alias("old_state_id"), F.col("state_id_new").alias("new_state_id")).agg(F.count("*").alias("strikes"))
    return moves.withColumn("share_of_old", F.col("strikes") / F.sum("strikes").over(Window.partitionBy("old_state_id")))


def refresh_lag(warehouse: Warehouse) -> DataFrame:
    """Per UTC date, strikes that the published daily table counts, stored strikes, and those the published master lacks."""
    stored = warehouse.strikes().select("event_id", utc_date(F.col("timestamp")).alias("strike_date"))
    master, daily = warehouse.master(), warehouse.daily()
    if master is None or daily is None:
        published = stored.select("strike_date", F.lit(0).alias("published_strikes")).limit(0)
        flagged = stored.withColumn("served", F.lit(None).cast("boolean"))
    else:
        published = daily.groupBy("strike_date").agg(F.sum("total_strikes").alias("published_strikes"))
        flagged = stored.join(master.select("event_id", F.lit(True).alias("served")), "event_id", "left")
    days = flagged.groupBy("strike_date").agg(F.count("*").alias("stored_strikes"), F.count_if(F.isnull("served")).alias("pending_strikes"))
    served = F.coalesce("published_strikes", F.lit(0)).cast("bigint").alias("published_strikes")
    return days.join(published, "strike_date", "left").select("strike_date", served, "stored_strikes", "pending_strikes")


def run_reload_repair(spark: SparkSession, base: str) -> DataFrame:
    """The strike table with each event's first load only, after reruns of its load jobs."""
    warehouse = _on_top_of(spark, base, "strike_store", "reload-repair")
    repair_reloads(warehouse, read_shapes(spark, base))
    return warehouse.strikes()


def run_boundary_change_impact(spark: SparkSession, base: str) -> DataFrame:
    """How many stored strikes would change their state under the boundaries at hand; nothing is written."""
    _, index = states_and_index(spark, base)
    return boundary_change_impact(read_store(spark, base), index)


def run_refresh_views_after_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Assign every strike of a store without reloads to a state, then refresh; the refresh's status."""
    warehouse = _on_top_of(spark, base, "strike_ledger", "assigned-refresh")
    _, index = states_and_index(spark, base)
    warehouse.write_strikes(cut_lineage(assign_all_two_pass(warehouse.strikes(), index)))
    return warehouse.refresh_views(read_shapes(spark, base)).status


def run_refresh_lag_report(spark: SparkSession, base: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """What the published tables lack after an ingest that no refresh followed."""
    warehouse = _on_top_of(spark, base, "strike_ledger", "refresh-lag")
    warehouse.refresh_views(read_shapes(spark, base))
    ingest_feed(read_feed(spark, base), warehouse.ids(), warehouse.append_path(), f"{warehouse.root}/rejects", loaded_at)
    return refresh_lag(warehouse)


def run_published_state_ranking(spark: SparkSession, base: str, start="2023-01-01", end="2023-12-31") -> DataFrame:
    """State names ranked by strikes as the dashboard reads them: from the published master table, without a join."""
    warehouse = _on_top_of(spark, base, "strike_ledger", "published-ranking")
    warehouse.refresh_views(read_shapes(spark, base))
    master = warehouse.master()
    if master is None:
        raise ValueError("no master table is published: the stored event ids repeat")
    return state_ranking(master, None, start, end)


# Reference SQL (DuckDB).

PUBLISHED_STATE_RANKING_SQL = STATE_RANKING_SQL.replace("strike_store", "strike_ledger")

RELOAD_REPAIR_SQL = """
SELECT event_id, latitude, longitude, "timestamp", radiance, flash_type, quality_flag, state_id, created_at
FROM strike_store
QUALIFY row_number() OVER (
  PARTITION BY event_id
  ORDER BY created_at NULLS LAST, "timestamp", latitude, longitude, radiance NULLS LAST,
           flash_type NULLS LAST, quality_flag NULLS LAST, state_id NULLS LAST) = 1
"""
