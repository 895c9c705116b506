"""Jobs that change what was ingested: re-measured strikes, withdrawn deliveries, and percentiles kept up to date."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparse import bound_literal
from ..operators.joins import broadcast_if_small
from ..operators.outcomes import TYPED, validated_lines
from ..operators.percentiles import monthly_percentiles, radiance_days
from ..operators.spatial import SpatialIndex, assign_states_two_pass, boundary_load
from ..schema import STORE_COLUMNS
from ..session import configure, cut_lineage, run_dir
from ..sources.store import write_year_partitioned
from ..sources.tables import read_feed, read_ledger, read_shapes, table_path
from ..sources.year_table import YearTable
from .feed_jobs import DEFAULT_LOADED_AT
from .ingest import IngestResult, ingest_feed
from .warehouse import Warehouse

MEASURED = [name for name in TYPED if name != "event_id"]
ARRIVAL = ["received_at", "source_file", "line_no"]
ORIGIN = ["event_id", *ARRIVAL]


def corrected_strikes(stored: DataFrame, feed: DataFrame, loaded_at) -> DataFrame:
    """Stored strikes with each event's latest valid feed line merged in, and what changed: new, corrected or unchanged.

    ``stored`` has one row per event. A strike that moved loses its state.
    """
    valid = validated_lines(feed).where(F.col("errors").isNull())
    latest = valid.groupBy("event_id").agg(F.max(F.struct(*ARRIVAL, *MEASURED)).alias("line"))
    both = stored.withColumn("known", F.lit(True)).join(latest, "event_id", "full")
    known, seen = F.col("known").isNotNull(), F.col("line").isNotNull()
    same = {name: F.col(name).eqNullSafe(F.col(f"line.{name}")) for name in MEASURED}
    stays = known & (~seen | (same["latitude"] & same["longitude"]))
    return both.select(
        "event_id",
        *[F.when(seen, F.col(f"line.{name}")).otherwise(F.col(name)).alias(name) for name in MEASURED],
        F.when(stays, F.col("state_id")).alias("state_id"),
        F.when(known, F.col("created_at")).otherwise(bound_literal(loaded_at)).alias("created_at"),
        F.when(~known, "new").when(seen & ~reduce(and_, same.values()), "corrected").otherwise("unchanged").alias("change"),
    )


def apply_corrections(warehouse: Warehouse, feed: DataFrame, shapes: DataFrame, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Write the strikes with corrections as a new version, then refresh the derived tables.

    Replaced rows go to the table ``replaced`` first. A stop before the new
    version is published leaves the strikes as they were; the next run then
    lists the same replaced rows once more.
    """
    stored = warehouse.strikes()
    merged = cut_lineage(corrected_strikes(stored, feed, loaded_at))
    changed = merged.where("change = 'corrected'").select("event_id")
    replaced = stored.join(broadcast_if_small(changed), "event_id", "left_semi")
    if not changed.isEmpty():
        YearTable(warehouse.tables, "replaced").append(replaced)
    warehouse.write_strikes(merged)
    warehouse.refresh_views(shapes)
    return merged


def record_origins(warehouse: Warehouse, result: IngestResult) -> None:
    """Note which feed line each strike appended by an ingest came from."""
    origins = result.outcomes.where("inserted = 1").select(*ORIGIN)
    earlier = warehouse.tables.current("origins")
    path = warehouse.tables.write("origins", origins if earlier is None else earlier.union(origins))
    warehouse.tables.publish({"origins": path})


def withdraw_lines(warehouse: Warehouse, lines: DataFrame, since, until, shapes: DataFrame, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Take back the feed lines received from ``since`` to before ``until``, and list the strikes that had come from them.

    ``lines`` are the checked lines of all deliveries still held (as an
    ingest's outcomes). A strike whose line goes is replaced by the earliest
    other valid line of its event, if there is one. Only strikes appended
    since the last full version can have such a line, so only these are
    written again; strikes and origins change together or not at all.
    """
    withdrawn = (F.col("received_at") >= bound_literal(since)) & (F.col("received_at") < bound_literal(until))
    origins = warehouse.tables.current("origins")
    gone = cut_lineage(origins.where(withdrawn))
    ids = gone.select("event_id")
    left = lines.where(F.col("errors").isNull() & ~withdrawn).join(broadcast_if_small(ids), "event_id", "left_semi")
    first = left.groupBy("event_id").agg(F.min(F.struct(*ARRIVAL, *MEASURED)).alias("line"))
    first = cut_lineage(first.select("event_id", "line.*"))
    if not gone.isEmpty():
        anew = first.select("event_id", *MEASURED, F.lit(None).cast("bigint").alias("state_id"), bound_literal(loaded_at).alias("created_at"))
        appended = warehouse.appended().join(broadcast_if_small(ids), "event_id", "left_anti")
        path = warehouse.tables.new_path("appended")
        write_year_partitioned(appended.unionByName(anew.select(*STORE_COLUMNS)), path)
        kept = origins.join(broadcast_if_small(ids), "event_id", "left_anti").select(*ORIGIN).union(first.select(*ORIGIN))
        # The strikes are named again, so that an id table from before isn't used any more.
        warehouse.tables.publish({"strikes": warehouse.tables.current_path("strikes"), "appended": path, "origins": warehouse.tables.write("origins", kept)})
        warehouse.refresh_views(shapes)
    place = lambda kind: [F.col("source_file").alias(f"{kind}_file"), F.col("line_no").alias(f"{kind}_line")]
    return gone.select("event_id", *place("withdrawn")).join(first.select("event_id", *place("replacement")), "event_id", "left")


def _ledger_warehouse(spark: SparkSession, base: str, job: str) -> Warehouse:
    configure(spark)
    warehouse = Warehouse(spark, run_dir(spark, job))
    warehouse.adopt_strikes(table_path(base, "strike_ledger"))
    return warehouse


def _ingest(warehouse: Warehouse, base: str, loaded_at) -> IngestResult:
    return ingest_feed(read_feed(warehouse.spark, base), warehouse.ids(), warehouse.append_path(), f"{warehouse.root}/rejects", loaded_at)


def run_apply_corrections(spark: SparkSession, base: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """All strikes after the feed's re-measured ones were merged in."""
    return apply_corrections(_ledger_warehouse(spark, base, "corrections"), read_feed(spark, base), read_shapes(spark, base), loaded_at)


def run_withdraw_feed_lines(spark: SparkSession, base: str, since="2024-07-14", until="2024-07-21", loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Ingest the feed, then take back one week of deliveries."""
    warehouse = _ledger_warehouse(spark, base, "withdrawal")
    result = _ingest(warehouse, base, loaded_at)
    record_origins(warehouse, result)
    return withdraw_lines(warehouse, result.outcomes, since, until, read_shapes(spark, base), loaded_at)


def run_radiance_percentiles(spark: SparkSession, base: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Summarise stored strikes by day, ingest the feed, add its strikes' summaries, and answer months from all of them."""
    warehouse, shapes = _ledger_warehouse(spark, base, "percentiles"), read_shapes(spark, base)
    path = warehouse.tables.write("radiance-days", radiance_days(read_ledger(spark, base), shapes))
    new = _ingest(warehouse, base, loaded_at).appended.select(*STORE_COLUMNS)
    assigned = assign_states_two_pass(new, SpatialIndex.build(boundary_load(shapes)))
    radiance_days(assigned.withColumn("state_id", F.col("state_id_new")), shapes).write.mode("append").parquet(path)
    return monthly_percentiles(spark.read.parquet(path))
