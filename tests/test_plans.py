"""Physical plan checks: filters reach the scan, joins are hash joins, no Python evaluation."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stormlake.operators.outcomes import known_ids
from stormlake.operators.strikes import filter_time_range, pruned_time_range
from stormlake.plans import feed_jobs, reports, spatial_jobs
from stormlake.plans.warehouse import Warehouse
from stormlake.sources.store import append_year_partitioned, clustered_write, read_year_partitioned, write_year_partitioned
from stormlake.sources.tables import read_ledger, read_shapes, read_store

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_time_range_filter_reaches_scan(spark, sf001):
    plan = plan_text(reports.run_time_range_stats(spark, sf001))
    assert "GreaterThanOrEqual(timestamp,2023-01-01" in plan
    assert "LessThanOrEqual(timestamp,2023-12-31" in plan
    assert "ReadSchema: struct<timestamp:timestamp,radiance:decimal(10,4)>" in plan


def test_year_folders_are_pruned(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="stormlake-plan-"), "strikes")
    write_year_partitioned(read_store(spark, sf001), path)
    table = read_year_partitioned(spark, path)
    pruned = pruned_time_range(table, "2023-01-01", "2023-12-31")
    plan = plan_text(pruned)
    assert "PartitionFilters: [isnotnull(strike_year" in plan
    assert "strike_year" in plan.split("PartitionFilters:")[1].split("\n")[0]
    assert pruned.count() == filter_time_range(table, "2023-01-01", "2023-12-31").count()


def test_point_lookups_are_hash_joins(spark, sf001):
    plan = plan_text(spatial_jobs.run_assign_states_two_pass(spark, sf001))
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan
    for node in PYTHON_NODES + PAIR_NODES:
        assert node not in plan


def test_names_are_joined_after_aggregation(spark, sf001):
    tree = plan_text(reports.run_state_stats(spark, sf001)).split("\n\n")[0].splitlines()
    join = next(i for i, line in enumerate(tree) if "Join" in line)
    first_scan = next(i for i in range(join, len(tree)) if "Scan parquet" in tree[i])
    assert any("HashAggregate" in line for line in tree[join + 1:first_scan])


@pytest.mark.parametrize(
    "job",
    [
        feed_jobs.run_validate_feed_rows,
        feed_jobs.run_ingest_stats,
        feed_jobs.run_csv_scan,
        reports.run_daily_summary_slice,
        reports.run_state_ranking,
        reports.run_map_points,
        reports.run_synthetic_strikes,
        spatial_jobs.run_match_coverage,
        spatial_jobs.run_dwithin_join,
    ],
)
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    for node in PYTHON_NODES + PAIR_NODES:
        assert node not in plan


def test_intensity_filter_reaches_scan(spark, sf001):
    plan = plan_text(reports.run_high_intensity_stats(spark, sf001))
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(radiance,150" in pushed and "IsNull(radiance)" in pushed


def test_ids_are_looked_up_in_their_ranges_without_a_shuffle(spark, tmp_path):
    spark.range(0, 1_000_000, 1, 8).withColumnRenamed("id", "event_id").write.parquet(f"{tmp_path}/stored")
    batch = spark.createDataFrame([(5,), (17,), (900_001,), (2_000_000,)], "event_id long")
    found = known_ids(batch, spark.read.parquet(f"{tmp_path}/stored"))
    assert sorted(row.event_id for row in found.collect()) == [5, 17, 900_001]
    plan = plan_text(found)
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "LessThanOrEqual(event_id,17)" in pushed and "GreaterThanOrEqual(event_id,900001)" in pushed
    tree = plan.split("\n\n")[0].splitlines()
    join = next(i for i, line in enumerate(tree) if "BroadcastHashJoin" in line)
    scan = next(i for i in range(join, len(tree)) if "Scan parquet" in tree[i])
    assert not any("Exchange" in line for line in tree[join + 1:scan])


def test_id_table_follows_appends_and_new_versions(spark, sf001, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    stored = read_ledger(spark, sf001).limit(50)
    warehouse.write_strikes(stored.limit(40))
    warehouse.index_ids()
    append_year_partitioned(stored.withColumn("event_id", F.col("event_id") + 10**9), warehouse.append_path())
    ids = lambda df: {row.event_id for row in df.select("event_id").collect()}
    assert ids(warehouse.ids()) == ids(warehouse.strikes())
    assert warehouse.ids().columns == ["event_id"]
    warehouse.write_strikes(warehouse.strikes())
    assert ids(warehouse.ids()) == ids(warehouse.strikes())


def test_clustered_files_follow_written_bytes_after_joins(spark, sf001, tmp_path):
    strikes, shapes = read_ledger(spark, sf001), read_shapes(spark, sf001)
    joined = strikes
    for name in ("a", "b", "c", "d"):
        joined = joined.join(shapes.select("state_id", F.col("boundary_wkt").alias(name)), "state_id", "left")
    clustered_write(joined.select(*strikes.columns), str(tmp_path / "clustered"))
    assert len(spark.read.parquet(str(tmp_path / "clustered")).inputFiles()) <= 8
