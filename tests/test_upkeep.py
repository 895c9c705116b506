"""Repair, boundary changes, refresh lag, folder ingest, alerts and storms against hand-worked rows or brute force.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stormlake.operators import spatial as sp
from stormlake.operators.storms import near_blocks, own_block, storm_episodes
from stormlake.plans import upkeep
from stormlake.plans.warehouse import Warehouse
from stormlake.schema import FEED_SCHEMA, SHAPES_SCHEMA, STORE_SCHEMA
from stormlake.sources.store import VersionedTables
from stormlake.streaming.storm_alerts import StormAlerts

from .helpers import normalised

DAY = dt.datetime(2024, 7, 1)
SHAPES = [(1, "North", None, "N", "POLYGON ((70 10, 80 10, 80 20, 70 20, 70 10))"), (2, "South", None, "S", "POLYGON ((70 8, 80 8, 80 9, 70 9, 70 8))")]
HEADER = "event_id,latitude,longitude,timestamp,radiance,flash_type,quality_flag"


def _strike(event_id, latitude="15", longitude="75", at=DAY, radiance="12.5", state=None, loaded=DAY):
    return event_id, Decimal(latitude), Decimal(longitude), at, radiance and Decimal(radiance), "CG", 0, state, loaded


def _warehouse(spark, path, rows):
    spark.createDataFrame(rows, STORE_SCHEMA).write.parquet(f"{path}/stored")
    warehouse = Warehouse(spark, f"{path}/warehouse")
    warehouse.adopt_strikes(f"{path}/stored")
    return warehouse


@pytest.fixture(scope="module")
def shapes(spark):
    return spark.createDataFrame(SHAPES, SHAPES_SCHEMA)


@pytest.fixture(scope="module")
def index(shapes):
    return sp.SpatialIndex.build(sp.boundary_load(shapes))


def test_repair_keeps_first_loads_and_every_row(spark, shapes, tmp_path):
    later = DAY + dt.timedelta(days=1)
    rows = [_strike(1, radiance=None), _strike(1, radiance="3"), _strike(1, radiance="3"), _strike(1, radiance="1", loaded=later), _strike(2, loaded=later), _strike(3, loaded=None), _strike(3, radiance="99")]
    warehouse = _warehouse(spark, tmp_path, rows)
    removed = spark.read.parquet(upkeep.repair_reloads(warehouse, shapes)).collect()
    kept = warehouse.strikes().collect()
    assert normalised(kept) == normalised([rows[1], rows[4], rows[6]])
    assert normalised(kept + removed) == normalised(rows)
    assert warehouse.master().count() == 3
    assert spark.read.parquet(upkeep.repair_reloads(warehouse, shapes)).count() == 0
    assert normalised(warehouse.strikes().collect()) == normalised(kept)


def test_boundary_change(spark, index):
    rows = [_strike(1, state=2), _strike(2, state=2), _strike(3, latitude="8.5", state=2), _strike(4), _strike(5, latitude="30", state=9)]
    got = upkeep.boundary_change_impact(spark.createDataFrame(rows, STORE_SCHEMA), index).collect()
    assert normalised(got) == normalised([(2, 1, 2, 2 / 3), (2, 2, 1, 1 / 3), (None, 1, 1, 1.0), (9, None, 1, 1.0)])


@pytest.mark.parametrize("reloaded", [False, True])
def test_refresh_lag(spark, shapes, tmp_path, reloaded):
    next_day = DAY + dt.timedelta(days=1)
    warehouse = _warehouse(spark, tmp_path, [_strike(1), _strike(1 if reloaded else 2)])
    assert warehouse.refresh_views(shapes).published is not reloaded
    spark.createDataFrame([_strike(3), _strike(4, at=next_day)], STORE_SCHEMA).write.parquet(warehouse.append_path())
    got = [tuple(r) for r in upkeep.refresh_lag(warehouse).orderBy("strike_date").collect()]
    served = 0 if reloaded else 2
    assert got == [(DAY.date(), served, 3, 3 - served), (next_day.date(), 0, 1, 1)]


@pytest.mark.parametrize("batches, stop", [(1, False), (3, False), (3, True)])
def test_storm_alerts(spark, index, tmp_path, monkeypatch, batches, stop):
    feed, arrivals = [], [DAY + dt.timedelta(days=n // 2) for n in range(9)]
    for n, at in enumerate(arrivals):
        event = str(n if n != 3 else 2)  # one strike is sent twice
        feed.append((f"f{n // 2}", n, at, event, "15", "75", f"2024-07-01T10:{n:02}:00Z", "5", "CG", "0"))
    feed += [("g", n, DAY, str(100 + n), "30", "75", "2024-07-01T10:00:00Z", "5", "CG", "0") for n in range(6)]  # in no state
    feed += [("h", n, DAY, str(200 + n), "8.5", "75", "2024-07-01T10:00:00Z", "5", "CG", "0") for n in range(4)]  # too few
    feed.sort(key=lambda line: line[2])
    alerts = StormAlerts(spark, "unused", str(tmp_path), index)
    cuts = [0, 14, 17, len(feed)] if batches == 3 else [0, len(feed)]
    for n in range(batches):
        batch = spark.createDataFrame(feed[cuts[n] : cuts[n + 1]], FEED_SCHEMA)
        if stop:
            def fail(*args):
                raise OSError("stopped for the test")

            with monkeypatch.context() as patch:
                patch.setattr(VersionedTables, "publish", fail)
                with pytest.raises(OSError):
                    alerts.process_batch(batch, n)
        alerts.process_batch(batch, n)
        alerts.process_batch(batch, n)
    got = [tuple(r) for r in alerts.alerts().collect()]
    assert got == [(1, dt.datetime(2024, 7, 1, 10), 8, arrivals[5])]


def _storms(rows, reach=10**5):
    """Storms by comparing every pair."""
    root = list(range(len(rows)))

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    place = [(int(r[2] * 10**6), int(r[1] * 10**6), r[3]) for r in rows]
    for n, (x, y, t) in enumerate(place):
        for m in range(n):
            u, v, s = place[m]
            if (x - u) ** 2 + (y - v) ** 2 <= reach**2 and abs(t - s) <= dt.timedelta(minutes=30):
                root[find(n)] = find(m)
    groups = defaultdict(list)
    for n, row in enumerate(rows):
        groups[find(n)].append(row)
    mean = lambda group, at: float(sum(r[at] for r in group)) / len(group)
    return [(min(r[0] for r in g), min(r[3] for r in g), max(r[3] for r in g), len(g), max((r[4] for r in g if r[4] is not None), default=None), mean(g, 1), mean(g, 2)) for g in groups.values()]


def test_storms_equal_brute_force(spark):
    draw = random.Random(5)
    rows = [_strike(1, "10", "70"), _strike(2, "10.06", "70.08", DAY + dt.timedelta(minutes=30)), _strike(3, "10.06", "70.180001"), _strike(4, "10", "70", DAY - dt.timedelta(minutes=30, microseconds=1), None)]
    for n in range(1500):
        spread = draw.choice([0.3, 3])
        at = DAY + dt.timedelta(seconds=draw.randrange(4 * 3600))
        rows.append(_strike(10 + n, f"{20 + draw.uniform(0, spread):.6f}", f"{80 + draw.uniform(0, spread):.6f}", at, str(draw.randrange(300))))
    expected = _storms(rows)
    assert len(Counter(storm[3] for storm in expected)) > 3
    assert normalised(storm_episodes(spark.createDataFrame(rows, STORE_SCHEMA)).collect()) == normalised(expected)


def test_storms_of_small_reach(spark):
    draw = random.Random(6)
    rows = [_strike(n, f"{draw.choice([-60, 20, 70]) + draw.uniform(0, 0.04):.6f}", f"{draw.choice([-170, 21.6, 80]) + draw.uniform(0, 0.04):.6f}") for n in range(400)]
    expected = _storms(rows, 4000)
    assert len(expected) > 20
    assert normalised(storm_episodes(spark.createDataFrame(rows, STORE_SCHEMA), degrees=0.004).collect()) == normalised(expected)
    with pytest.raises(ValueError):
        storm_episodes(spark.createDataFrame(rows, STORE_SCHEMA), degrees=0.0001)


def test_no_storms_without_strikes(spark):
    assert storm_episodes(spark.createDataFrame([], STORE_SCHEMA)).count() == 0


def test_cells_meet_all_neighbours_in_few_blocks(spark):
    row, far = 1000, 2
    cells = spark.range(4 * 20 * 20).selectExpr(f"((id div 400 - 2) * {row} + id div 20 % 20 + 100) * {row} + id % 20 + 100 AS a")
    sent = near_blocks(cells, "a", far, row)
    assert sent.count() < 5 * cells.count()
    steps = [(t * row + x) * row + y for t in (0, 1) for x in range(-far, far + 1) for y in range(-far, far + 1)]
    met = sent.join(own_block(cells.toDF("b"), "b", row), "block").where((F.col("b") - F.col("a")).isin(steps))
    places = {r.a for r in cells.collect()}
    assert sorted(map(tuple, met.select("a", "b").collect())) == sorted((a, a + step) for a in places for step in steps if a + step in places)
