"""Cell covers, nearest strikes, radiance percentiles, corrections and withdrawals against brute force.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from stormlake.operators.cell_cover import assign_states_by_cells, lookup_cells, state_cell_cover
from stormlake.operators.nearest import nearest_strikes, strikes_in_cells, write_by_place
from stormlake.operators.percentiles import monthly_percentiles, radiance_days
from stormlake.operators.spatial import SpatialIndex, assign_states_two_pass, boundary_load
from stormlake.plans.corrections import apply_corrections
from stormlake.plans.warehouse import Warehouse
from stormlake.schema import FEED_SCHEMA, SHAPES_SCHEMA, STORE_SCHEMA
from stormlake.sources.tables import read_shapes, read_store

from .helpers import data_root, normalised

DAY = dt.datetime(2024, 7, 1)
SHAPES = [
    (1, "A", "A", "x", "POLYGON((70.3 10.2, 73.1 10.9, 72.6 13.4, 70.5 12.5, 70.3 10.2),(71 11, 72 11, 72 12, 71 12, 71 11))"),
    (2, "B", "B", "x", "MULTIPOLYGON(((74 10, 76 10, 76 12, 74 12, 74 10)),((77.1 10.1, 77.2 10.1, 77.15 10.3, 77.1 10.1)))"),
    (3, "A", "C", "y", "POLYGON((-1.5 -1.5, 1.25 -1.1, 0.3 1.7, -1.5 -1.5))"),
    (4, "D", "D", "y", None),
]


def _meets(edge, west, south, width):
    """Whether a part of the edge lies in the closed cell: its parameters from 0 to 1 are clipped at each side."""
    (x1, y1), (x2, y2) = edge
    first, last = Fraction(0), Fraction(1)
    for start, end, low in ((x1, x2, west), (y1, y2, south)):
        if start == end:
            if not low <= start <= low + width:
                return False
            continue
        ends = sorted([(low - start) / (end - start), (low + width - start) / (end - start)])
        first, last = max(first, ends[0]), min(last, ends[1])
    return first <= last


def _cover(polygons, deepest):
    """Cells of one state, looked at one by one."""
    edges = [pair for polygon in polygons for ring in polygon for pair in zip(ring, ring[1:])]

    def kind(level, x, y):
        width = Fraction(1, 2**level)
        if any(_meets(edge, x * width, y * width, width) for edge in edges):
            return "border"
        cx, cy = (x + Fraction(1, 2)) * width, (y + Fraction(1, 2)) * width
        for polygon in polygons:
            rays = [(x1 + (cy - y1) * (x2 - x1) / (y2 - y1)) > cx for ring in polygon for (x1, y1), (x2, y2) in zip(ring, ring[1:]) if (y1 > cy) != (y2 > cy)]
            if sum(rays) % 2:
                return "inside"
        return None

    found, cells = [], [(x, y) for x in range(-3, 80) for y in range(-3, 15)]
    for level in range(deepest + 1):
        kinds = {cell: kind(level, *cell) for cell in cells}
        found += [(level, *cell, "inside") for cell, what in kinds.items() if what == "inside"]
        border = [cell for cell, what in kinds.items() if what == "border"]
        cells = [(2 * x + i, 2 * y + j) for x, y in border for i in (0, 1) for j in (0, 1)]
    return found + [(deepest, *cell, "border") for cell in border]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "overlapping"])
def test_states_by_cells_equal_states_by_polygons(spark, scale):
    if scale == "overlapping":  # state 2 lies across 1 and 3; 4 has a hole
        square = lambda x, y, side: f"({x} {y}, {x + side} {y}, {x + side} {y + side}, {x} {y + side}, {x} {y})"
        shapes = [(1, square(70, 10, 3)), (2, square(71.03, 11.1, 4)), (3, square(74, 10, 3)), (4, square(80, 10, 3) + ", " + square(81, 11, 1))]
        states = spark.createDataFrame([(n, f"s{n}", None, "r", f"POLYGON ({rings})") for n, rings in shapes], SHAPES_SCHEMA)
        draw = random.Random(8)
        place = lambda low, high: Decimal(f"{draw.choice([draw.uniform(low, high), draw.randint(low * 8, high * 8) / 8]):.6f}")
        strikes = spark.createDataFrame([(n, place(9, 16), place(69, 84), dt.datetime(2024, 1, 1), None, None, 0, None, None) for n in range(4000)], STORE_SCHEMA)
    else:
        strikes, states = read_store(spark, f"{data_root()}/{scale}"), read_shapes(spark, f"{data_root()}/{scale}")
    states = boundary_load(states)
    index = SpatialIndex.build(states)
    cells = lookup_cells(states).cache()
    assert cells.where("clear_id IS NOT NULL").count() > 100
    columns = ["event_id", "geom_x", "geom_y", "state_id_new", "match_pass", "distance"]
    got, expected = assign_states_by_cells(strikes, cells, index), assign_states_two_pass(strikes, index)
    assert got.columns == expected.columns
    assert normalised(got.select(*columns).collect()) == normalised(expected.select(*columns).collect())


def test_cell_cover_equals_brute_force(spark):
    states = boundary_load(spark.createDataFrame(SHAPES, SHAPES_SCHEMA))
    expected = []
    for row in states.where("geom IS NOT NULL").collect():
        polygons = [[[(Fraction(p.x, 10**6), Fraction(p.y, 10**6)) for p in ring] for ring in polygon] for polygon in row.geom]
        expected += [(row.state_id, *cell) for cell in _cover(polygons, 3)]
    assert sorted(map(tuple, state_cell_cover(states, 3).collect())) == sorted(expected)


def _strike(event_id, latitude, longitude, radiance=None, at=DAY, state=None):
    return (event_id, Decimal(latitude), Decimal(longitude), at, radiance, "CG", 0, state, DAY)


@pytest.fixture
def placed(spark, tmp_path):
    draw = random.Random(3)
    places = [(draw.randint(600, 3600), draw.randint(6800, 9800)) for _ in range(150)]
    places += [(2000, 8000)] * 60 + [(2000 + draw.randint(-3, 3), 8000 + draw.randint(-3, 3)) for _ in range(90)]
    rows = [_strike(i, Decimal(y) / 100, Decimal(x) / 100) for i, (y, x) in enumerate(places)]
    write_by_place(spark.createDataFrame(rows, STORE_SCHEMA), str(tmp_path / "placed"))
    return rows, spark.read.parquet(str(tmp_path / "placed"))


@pytest.mark.parametrize("k", [1, 7, 500])
def test_nearest_strikes_equal_brute_force(spark, placed, k):
    rows, stored = placed
    sites = [(Decimal(y), Decimal(x)) for y, x in ((20, 80), ("20.005", 80), (6, 98), (35, 70), (-60, -170), (20, 80))]
    expected = []
    for lat, lon in set(sites):
        ranked = sorted(((row[1] - lat) ** 2 + (row[2] - lon) ** 2, row[0]) for row in rows)[:k]
        expected += [(lat, lon, n, event_id, DAY, float(squared) ** 0.5) for n, (squared, event_id) in enumerate(ranked, 1)]
    found = nearest_strikes(stored, spark.createDataFrame(sites, "site_latitude decimal(9,6), site_longitude decimal(9,6)"), k)
    assert normalised(found.collect()) == normalised(expected)


def test_lookup_by_place_bounds_the_scan(spark, placed, capsys):
    cells = spark.createDataFrame([(65_000, 62_000)], "cell_x long, cell_y long")
    strikes_in_cells(placed[1], cells).explain()
    assert "GreaterThanOrEqual(place," in capsys.readouterr().out


def test_percentiles_of_merged_days_keep_their_error_bound(spark):
    draw = random.Random(5)
    shapes = spark.createDataFrame(SHAPES, SHAPES_SCHEMA)
    values = [Decimal(int(draw.paretovariate(1) * 10_000) % 10**9) / 10_000 for _ in range(30_000)]
    rows = [_strike(i, 10, 70, value, DAY + dt.timedelta(minutes=i % 40_000), draw.choice([1, 3])) for i, value in enumerate(values)]
    rows += [_strike(-1, 10, 70, None, DAY, 9), _strike(-2, 10, 70, None, DAY, 2), _strike(-3, 10, 70, Decimal(4), DAY, 2)]
    strikes = spark.createDataFrame(rows, STORE_SCHEMA)
    parts = [radiance_days(strikes.where(F.pmod("event_id", F.lit(3)) == part), shapes) for part in range(3)]
    found = {row.state_name: row for row in monthly_percentiles(parts[0].union(parts[1]).union(parts[2])).collect()}
    assert set(found) == {"A", "B", "Ocean/Unknown"}
    assert found["Ocean/Unknown"][2:] == (0, None, None) and found["B"][2:] == (1, 4.0, 4.0)
    month = found["A"]
    assert (month.month, month.measured) == (DAY.date(), 30_000)
    for value, below, above in ((month.median_radiance, 0.51, 0.51), (month.p95_radiance, 0.96, 0.06)):
        assert sum(float(v) < value for v in values) <= below * len(values) and sum(float(v) > value for v in values) <= above * len(values)


def _line(line_no, event_id, day, latitude="10.5", radiance="60", source_file="a.csv"):
    return (source_file, line_no, DAY + dt.timedelta(days=day), str(event_id), latitude, "70.5", "2024-07-01T00:00:00Z", radiance, "CG", "0")


@pytest.fixture
def warehouse(spark, tmp_path):
    made = Warehouse(spark, str(tmp_path / "warehouse"))
    stored = [_strike(i, "10.5", "70.5", Decimal(60), state=1) for i in (1, 2, 3, 4)]
    made.write_strikes(spark.createDataFrame(stored, STORE_SCHEMA))
    return made


def test_latest_valid_line_corrects_a_strike(spark, warehouse):
    lines = [
        _line(1, 1, 1), _line(2, 2, 1, radiance="70"), _line(3, 3, 2, latitude="11"), _line(4, 3, 1), _line(5, 5, 1), _line(5, 5, 1),
        _line(6, 1, 9, latitude="north"), _line(7, 2, 1, radiance=""), _line(1, 2, 1, radiance="80", source_file="b.csv"),
    ]
    feed, shapes = spark.createDataFrame(lines, FEED_SCHEMA), spark.createDataFrame(SHAPES, SHAPES_SCHEMA)
    later = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    found = {row.event_id: row for row in apply_corrections(warehouse, feed, shapes, later).collect()}
    assert {i: row.change for i, row in found.items()} == {1: "unchanged", 2: "corrected", 3: "corrected", 4: "unchanged", 5: "new"}
    assert found[2].radiance == 80 and found[2].state_id == 1 and found[3].latitude == 11 and found[3].state_id is None
    assert [found[i].created_at == DAY for i in (1, 2, 3, 4, 5)] == [True] * 4 + [False]
    history = spark.read.parquet(*spark.read.json(warehouse.tables.current_path("replaced")).toPandas()["file"])
    assert sorted((row.event_id, row.radiance, row.state_id) for row in history.collect()) == [(2, 60, 1), (3, 60, 1)]
    assert warehouse.master().count() == 5
    before = normalised(warehouse.strikes().collect())
    again = apply_corrections(warehouse, feed, shapes)
    assert again.where("change != 'unchanged'").isEmpty() and normalised(warehouse.strikes().collect()) == before
