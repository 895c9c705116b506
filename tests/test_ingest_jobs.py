"""Ingest jobs on a small hand-worked feed, stops in the middle of a stream batch, and malformed input.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stormlake.functions.geometry import wkt_to_multipolygon
from stormlake.functions.numbers import py_float_repr
from stormlake.functions.timeparse import parse_day, parse_event_time
from stormlake.operators import outcomes as oc
from stormlake.operators import validate as vd
from stormlake.plans import feed_jobs, spatial_jobs, store_jobs
from stormlake.plans.warehouse import Warehouse, daily_storage
from stormlake.operators.aggregates import daily_partials
from stormlake.schema import FEED_SCHEMA, SHAPES_SCHEMA, STORE_COLUMNS, STORE_SCHEMA
from stormlake.session import configure
from stormlake.sources.store import read_rejects
from stormlake.streaming import feed_stream

EARLY, LATE = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
SHAPES = [{"state_id": 1, "state_name": "North", "region": "N", "boundary_wkt": "POLYGON ((70 10, 80 10, 80 20, 70 20, 70 10))"}]


def _line(file, number, at, event_id, latitude="20.5", flash_type="CG", quality_flag="0"):
    return {"source_file": file, "line_no": number, "received_at": at, "event_id": event_id, "latitude": latitude, "longitude": "75.0",
            "timestamp": "2023-07-01T10:00:00Z", "radiance": "12.5", "flash_type": flash_type, "quality_flag": quality_flag}


FEED = [
    _line("a", 1, EARLY, "1"), _line("a", 2, EARLY, "10"), _line("a", 3, EARLY, "12", latitude="99"),
    _line("b", 1, LATE, "10"), _line("b", 2, LATE, "11", flash_type=" cg "), _line("b", 3, LATE, "13", quality_flag="3"),
]
STORED = {"event_id": 1, "latitude": Decimal("20.5"), "longitude": Decimal("75"), "timestamp": dt.datetime(2023, 7, 1, 10),
          "radiance": Decimal("12.5"), "flash_type": "CG", "quality_flag": 0, "state_id": None, "created_at": EARLY}


def _rows(spark, rows, schema):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("strikes"))
    for name, rows, schema in (("strike_feed", FEED, FEED_SCHEMA), ("strike_store", [STORED], STORE_SCHEMA), ("state_shapes", SHAPES, SHAPES_SCHEMA)):
        _rows(spark, rows, schema).write.parquet(f"{base}/{name}.parquet")
    return base


def test_reports_of_the_feed(spark, folder):
    assert feed_jobs.run_ingest_stats(spark, folder).first().asDict() == {"total": 6, "inserted": 2, "duplicates": 2, "rejected": 2}
    assert [r.event_id for r in feed_jobs.run_existing_ids(spark, folder).collect()] == [1]
    new = {r.event_id: (r.source_file, r.flash_type) for r in feed_jobs.run_dedup_new_events(spark, folder).collect()}
    assert new == {10: ("a", "CG"), 11: ("b", "CG")}
    totals = [(r.source_file, r.seq, r.cum_inserted, r.cum_duplicates, r.cum_rejected) for r in feed_jobs.run_ingest_running_totals(spark, folder).orderBy("seq").collect()]
    assert totals == [("a", 1, 1, 1, 1), ("b", 2, 2, 2, 2)]
    repeated = feed_jobs.run_repeated_feed_ids(spark, folder).collect()
    assert [tuple(r) for r in repeated] == [(10, 2, 1, False)]
    assert sum(r[1] for r in feed_jobs.run_reject_reason_counts(spark, folder).collect()) == 2


def test_append_leaves_stored_files(spark, folder):
    def files():
        top = f"{folder}/strike_store.parquet"
        return sorted((name, os.stat(f"{top}/{name}").st_mtime_ns) for name in os.listdir(top))

    before = files()
    appended = store_jobs.run_append_strikes(spark, folder)
    assert sorted(r.event_id for r in appended.collect()) == [1, 10, 11]
    assert sorted(r.event_id for r in store_jobs.run_feed_ingest(spark, folder).collect()) == [10, 11]
    assert files() == before


def test_second_ingest_adds_nothing(spark, folder):
    assert store_jobs.run_feed_ingest_rerun(spark, folder).first().asDict() == {"total": 6, "inserted": 0, "duplicates": 4, "rejected": 2}


@pytest.mark.parametrize("stop", ["", "write_rejects", "ingest_stats", "append_year_partitioned"])
def test_stopped_batch_is_completed(spark, folder, tmp_path, monkeypatch, stop):
    shapes = _rows(spark, SHAPES, SHAPES_SCHEMA)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.adopt_strikes(f"{folder}/strike_store.parquet")
    partials = daily_partials(warehouse.strikes().select(*STORE_COLUMNS), shapes)
    warehouse.tables.publish({"daily": warehouse.tables.write("daily", daily_storage(partials), partition_by="strike_month")})
    stream = feed_stream.FeedStream(spark, "unused", warehouse, LATE, shapes)
    feed = _rows(spark, FEED, FEED_SCHEMA)
    if stop:
        def fail(*args, **kwargs):
            raise OSError("stopped for the test")

        with monkeypatch.context() as patch:
            patch.setattr(feed_stream, stop, fail)
            with pytest.raises(OSError):
                stream.process_batch(feed, 0)
    stream.process_batch(feed, 0)
    stream.process_batch(feed, 0)
    assert sorted(r.event_id for r in warehouse.strikes().collect()) == [1, 10, 11]
    assert stream.counters().first().inserted == 2
    assert read_rejects(spark, f"{stream.progress}/rejects").count() == 2
    assert warehouse.daily().agg(F.sum("total_strikes")).first()[0] == 3


def test_event_times(spark):
    texts = ["2023-07-01", "2023-07-01\n", "0000-07-01", "0001-07-01"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(F.isnull(parse_event_time(F.col("t")))).collect()
    assert [r[0] for r in got] == [False, True, True, False]
    with pytest.raises(ValueError):
        parse_day("2023-07-01 and more")


def test_small_numbers_print_like_python(spark):
    values = [0.00012345678901234567, 0.000999999999999999, 0.00021, 1234567890.5]
    got = spark.createDataFrame([(v,) for v in values], "v double").select(py_float_repr(F.col("v"))).collect()
    assert [r[0] for r in got] == [repr(v) for v in values]


def test_malformed_shapes_are_null(spark):
    texts = ["POLYGON ((1 1, 2 2, 3))", "POLYGON ((1 1, 2 1, 2 2, 1 1))", "POLYGON", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(wkt_to_multipolygon(F.col("t")).isNull()).collect()
    assert [r[0] for r in got] == [True, False, True, True]


def test_bounds_flash_types_and_flags(spark):
    feed = _rows(spark, FEED, FEED_SCHEMA)
    errors = {(r.source_file, r.line_no): r.errors for r in vd.validate_feed_rows(feed).collect()}
    assert [key for key, found in sorted(errors.items()) if found] == [("a", 3), ("b", 3)]
    assert "99.0" in errors["a", 3]
    assert oc.distinct_lines(feed).count() == 6


@pytest.fixture(scope="module")
def places(spark, tmp_path_factory):
    """Strikes inside state 1 (events 1 and 2), just outside it (3) and far from it (4 and 5), with two received files."""
    base = str(tmp_path_factory.mktemp("places"))
    at = {1: ("15", None), 2: ("15", 9), 3: ("20.04", None), 4: ("30", 9), 5: ("30", None)}
    stored = [STORED | {"event_id": n, "latitude": Decimal(latitude), "state_id": state} for n, (latitude, state) in at.items()]
    for name, rows, schema in (("strike_feed", FEED, FEED_SCHEMA), ("strike_store", stored, STORE_SCHEMA), ("state_shapes", SHAPES, SHAPES_SCHEMA)):
        _rows(spark, rows, schema).write.parquet(f"{base}/{name}.parquet")
    line = "{},{},75,2023-07-01T10:00:00Z,5,CG,0\n"
    body = "event_id,latitude,longitude,timestamp,radiance,flash_type,quality_flag\n" + line.format(1, 15) + line.format(20, 15) + line.format(21, 99)
    files = [("a.csv", EARLY, body), ("b.csv", LATE, "event_id\n7\n"), ("c.csv", LATE, body)]
    spark.createDataFrame(files, "file_name string, received_at timestamp, body string").write.parquet(f"{base}/feed_files.parquet")
    return base


@pytest.mark.parametrize("job, states", [
    (store_jobs.run_backfill_states, [1, 9, None, 9, None]),
    (store_jobs.run_reassign_states, [1, 1, None, 9, None]),
    (store_jobs.run_state_assignment_refresh, [1, 1, 1, None, None]),
])
def test_assigned_states(spark, places, job, states):
    assert [r.state_id for r in job(spark, places).orderBy("event_id").collect()] == states


def test_match_coverage(spark, places):
    assert tuple(spatial_jobs.run_match_coverage(spark, places).first()) == (2, 1, 3, 5, 0.6)


def test_feed_reaches_the_dashboard(spark, places):
    daily = store_jobs.run_feed_to_dashboard(spark, places).collect()
    assert {r.state_name: r.total_strikes for r in daily} == {"North": 2, "Ocean/Unknown": 5}


def test_report_of_received_files(spark, places):
    report = store_jobs.run_file_ingest(spark, places).orderBy("file_name").collect()
    assert [tuple(r) for r in report] == [("a.csv", "loaded", 3, 1, 1, 1), ("b.csv", "missing_columns", None, None, None, None), ("c.csv", "loaded", 3, 0, 2, 1)]


def test_first_run_of_a_batch_looks_ids_up_once(spark, folder, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.adopt_strikes(f"{folder}/strike_store.parquet")
    lookups = []
    find = warehouse.ids
    monkeypatch.setattr(warehouse, "ids", lambda: lookups.append(1) or find())
    feed_stream.FeedStream(spark, "unused", warehouse, LATE).process_batch(_rows(spark, FEED, FEED_SCHEMA), 0)
    assert len(lookups) == 1
    assert sorted(row.event_id for row in warehouse.strikes().collect()) == [1, 10, 11]


def test_jobs_run_long_expressions_compiled(spark):
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    assert configure(spark).conf.get("spark.sql.codegen.hugeMethodLimit") == "8000"
