"""Point-in-polygon and proximity joins: hand-worked geometry and a brute-force check."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormlake.operators import spatial as sp
from stormlake.plans.assignment import assign_unassigned_two_pass
from stormlake.schema import STORE_SCHEMA
from stormlake.sources.tables import read_shapes, read_store

from .helpers import data_root

# Made-up shapes for the test: state 1 is the square (0,0)-(10,10) with a hole
# (4,4)-(6,6) and an island (12,0)-(13,1); state 2 is the square (-10,0)-(0,10).
SHAPES = [
    (1, "One", "ON", "North",
     "MULTIPOLYGON (((0 0, 10 0, 10 10, 0 10, 0 0), (4 4, 4 6, 6 6, 6 4, 4 4)), ((12 0, 13 0, 13 1, 12 1, 12 0)))"),
    (2, "Two", None, None, "POLYGON ((-10 0, 0 0, 0 10, -10 10, -10 0))"),
    (3, "Broken", None, None, "POLYGON ((1 1, 2 2"),
]

# (x, y) -> (state_id, pass)
POINTS = [
    ((2, 2), (1, 1)),
    ((2, 4), (1, 1)),
    ((12.5, 0.5), (1, 1)),
    ((-0.01, 5), (2, 1)),
    ((5, 5), (None, None)),
    ((4.03, 5), (1, 2)),
    ((10, 5), (1, 2)),
    ((10, 10), (1, 2)),
    ((0, 5), (1, 2)),
    ((-0.02, 10.01), (2, 2)),
    ((10.05, 5), (1, 2)),
    ((10.06, 5), (None, None)),
    ((10.04, 10.04), (None, None)),
]


@pytest.fixture(scope="module")
def shapes(spark):
    return spark.createDataFrame(
        SHAPES, "state_id bigint, state_name string, state_code string, region string, boundary_wkt string"
    )


@pytest.fixture(scope="module")
def points(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (i + 1, Decimal(f"{y:.6f}"), Decimal(f"{x:.6f}"), t, Decimal("10.0000"), "CG", 0, None, t)
        for i, ((x, y), _) in enumerate(POINTS)
    ]
    return spark.createDataFrame(rows, STORE_SCHEMA)


def test_boundary_load(shapes):
    rows = {r.state_id: r.geom for r in sp.boundary_load(shapes).collect()}
    assert rows[3] is None
    assert len(rows[1]) == 2 and len(rows[1][0]) == 2 and len(rows[2]) == 1
    assert (rows[1][0][1][1].x, rows[1][0][1][1].y) == (4_000_000, 6_000_000)


def test_two_pass_cases(shapes, points):
    states = sp.boundary_load(shapes)
    for grid in (sp.GridSpec(), sp.GridSpec(band=0.37, cell=2.0)):
        index = sp.SpatialIndex.build(states, grid)
        got = {
            r.event_id: (r.state_id_new, r.match_pass)
            for r in sp.assign_states_two_pass(points, index).collect()
        }
        for i, (pt, expected) in enumerate(POINTS):
            assert got[i + 1] == expected, (pt, got[i + 1], grid)


def test_within_and_dwithin(shapes, points):
    states = sp.boundary_load(shapes)
    index = sp.SpatialIndex.build(states)
    within = {(r.event_id, r.state_id) for r in sp.within_join(points, index).collect()}
    assert within == {(1, 1), (2, 1), (3, 1), (4, 2)}
    near = {(r.event_id, r.state_id): r.distance for r in sp.dwithin_join(points, index).collect()}
    assert near[(9, 1)] == 0.0 and near[(9, 2)] == 0.0
    assert abs(near[(11, 1)] - 0.05) < 1e-12
    assert (12, 1) not in near and (13, 1) not in near
    assert abs(near[(4, 1)] - 0.01) < 1e-9 and near[(4, 2)] == 0.0


def test_bbox_join(shapes, points):
    pairs = {(r.event_id, r.state_id) for r in sp.bbox_join(points, sp.boundary_load(shapes)).collect()}
    assert (9, 1) in pairs and (9, 2) in pairs
    assert (5, 1) in pairs and (12, 1) in pairs and (13, 1) not in pairs


def _brute_force(edges, x, y, tol_u=50_000):
    inside, near = None, None
    for sid in np.unique(edges[:, 0]):
        e = edges[edges[:, 0] == sid]
        x1, y1, x2, y2 = e[:, 1], e[:, 2], e[:, 3], e[:, 4]
        c = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        crosses = ((y1 > y) != (y2 > y)) & ((c > 0) == (y2 > y1))
        on = (c == 0) & (x >= np.minimum(x1, x2)) & (x <= np.maximum(x1, x2)) & (y >= np.minimum(y1, y2)) & (y <= np.maximum(y1, y2))
        if crosses.sum() % 2 == 1 and not on.any():
            inside = sid if inside is None else min(inside, sid)
            continue
        dx, dy = (x2 - x1).astype(float), (y2 - y1).astype(float)
        px, py = (x - x1).astype(float), (y - y1).astype(float)
        l2 = dx * dx + dy * dy
        t = np.clip(np.where(l2 > 0, (px * dx + py * dy) / np.where(l2 > 0, l2, 1), 0), 0, 1)
        d2 = ((px - t * dx) ** 2 + (py - t * dy) ** 2).min()
        if d2 <= float(tol_u) ** 2 and (near is None or (d2, sid) < near):
            near = (d2, sid)
    if inside is not None:
        return inside, 1
    return (near[1], 2) if near else (None, None)


def test_assignment_matches_brute_force(spark):
    base = os.path.join(data_root(), "sf0.001")
    states = sp.boundary_load(read_shapes(spark, base))
    edges = np.array(sp.state_edges(states).select("state_id", "x1", "y1", "x2", "y2").collect(), dtype=np.int64)
    index = sp.SpatialIndex.build(states)
    rows = sp.assign_states_two_pass(read_store(spark, base), index).collect()
    assert len(rows) == read_store(spark, base).count()
    for r in rows:
        assert (r.state_id_new, r.match_pass) == _brute_force(edges, r.geom_x, r.geom_y), r


def test_result_does_not_depend_on_grid(spark):
    base = os.path.join(data_root(), "sf0.001")
    states = sp.boundary_load(read_shapes(spark, base))
    store = read_store(spark, base)
    results = []
    for grid in (sp.GridSpec(), sp.GridSpec(band=0.25, cell=0.5)):
        out = sp.assign_states_two_pass(store, sp.SpatialIndex.build(states, grid))
        results.append(sorted(
            (r.event_id, str(r.created_at), r.state_id_new, r.match_pass)
            for r in out.select("event_id", "created_at", "state_id_new", "match_pass").collect()
        ))
    assert results[0] == results[1]


def test_grid_cells_cover_boxes(spark):
    base = os.path.join(data_root(), "sf0.001")
    states = sp.boundary_load(read_shapes(spark, base))
    cells = sp.state_grid_cells(states)
    assert cells.count() == cells.distinct().count()
    boxes = sp.state_boxes(sp.state_edges(states))
    joined = cells.join(boxes, "state_id").where(
        (F.col("cell_x") < F.floor((F.col("xmin") - 50_000) / 1_000_000))
        | (F.col("cell_x") > F.floor((F.col("xmax") + 50_000) / 1_000_000))
    )
    assert joined.count() == 0


def test_found_states_are_computed_once(spark, sf001):
    index = sp.SpatialIndex.build(sp.boundary_load(read_shapes(spark, sf001)))
    found = assign_unassigned_two_pass(read_store(spark, sf001), index)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
