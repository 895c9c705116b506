"""Archive ingest, merged files, master changes, states at a time, map boxes and jumps against brute force.

All rows are made up for these tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
import statistics
import threading
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from stormlake.operators.jumps import lightning_jumps
from stormlake.operators.map_boxes import MapArea, map_box_counts
from stormlake.operators.strikes import master_view
from stormlake.schema import  STORE_SCHEMA
from stormlake.sources.store import VersionedTables, listed
from stormlake.sources.year_table import YearTable

from .helpers import normalised

DAY = dt.datetime(2024, 7, 1)


def _strikes(n, seed=1):
    draw = random.Random(seed)
    kinds, amounts = ["CG", "IC", "cg", None], [None, Decimal("149.9999"), Decimal("150"), Decimal("3.5")]
    place = lambda low: Decimal(draw.randint(low * 4, low * 4 + 24)) / 4
    return [
        (i, place(10), place(70), dt.datetime(draw.choice([2021, 2022, 2024]), 1, 1) + dt.timedelta(minutes=draw.randint(0, 500_000)), draw.choice(amounts), draw.choice(kinds), 0, draw.choice([1, 2, 7, None]), DAY)
        for i in range(n)
    ]


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "400")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_map_boxes_equal_direct_counts(spark):
    rows = _strikes(400)
    area = MapArea(71, 11, 75, 16)
    found = map_box_counts(spark.createDataFrame(rows, STORE_SCHEMA), area).collect()
    assert len(found) == 10 * 15
    for box in found:
        inside = [row for row in rows if box.west <= row[2] < box.east and box.south <= row[1] < box.north]
        high = sum(row[4] is None or row[4] >= 150 for row in inside)
        assert (box.strikes, box.high_strikes, box.cg_strikes) == (len(inside), high, sum(row[5] == "CG" for row in inside))


def test_jumps_equal_brute_force(spark):
    draw = random.Random(9)
    counts = {(state, n): draw.choice([0, 0, 1, 3, 19, 20, 22, 60]) for state in (1, 2) for n in range(60)}
    rows = [(state, DAY + dt.timedelta(minutes=2 * n, seconds=draw.randint(0, 119))) for (state, n), count in counts.items() for _ in range(count)]
    found = lightning_jumps(spark.createDataFrame([*rows, (None, DAY)], "state_id long, timestamp timestamp")).collect()
    assert len(found) == sum(count > 0 for count in counts.values())
    for row in found:
        n = int((row.interval_start - DAY).total_seconds()) // 120
        growth = lambda at: counts.get((row.state_id, at), 0) - counts.get((row.state_id, at - 1), 0)
        spread = statistics.stdev(growth(at) for at in range(n - 5, n))
        assert (row.strikes, row.growth) == (counts[row.state_id, n], growth(n))
        assert row.spread == pytest.approx(spread)
        assert row.jump == (row.strikes >= 20 and row.growth > 2 * spread + 1e-9)


def test_years_are_merged_side_by_side(spark, tmp_path, monkeypatch):
    table = YearTable(VersionedTables(spark, str(tmp_path)), "strikes")
    rows = _strikes(120)
    for at in (0, 60):
        table.append(spark.createDataFrame(rows[at : at + 60], STORE_SCHEMA))
    years = {row[3].year for row in rows}
    together, new_path = threading.Barrier(len(years), timeout=60), table.tables.new_path
    monkeypatch.setattr(table.tables, "new_path", lambda name: (name == "strikes-merged" and together.wait(), new_path(name))[1])
    table.merge_small_files()
    assert len(years) > 1 and sorted(year for year, _ in table.files()) == sorted(years)


def test_short_lists_need_no_python_worker(spark):
    rows = [(1, "a", None), (2, None, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))]
    schema = StructType([StructField("n", LongType()), StructField("name", StringType()), StructField("at", TimestampType())])
    found = listed(spark, rows, schema)
    assert normalised(found.collect()) == normalised(rows) and listed(spark, [], schema).count() == 0
    assert "ExistingRDD" not in found._jdf.queryExecution().toString()
