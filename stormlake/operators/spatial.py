"""Point-in-polygon and near-boundary joins of strikes to state shapes.

Spark has no spatial join, so the state shapes are turned into two small
lookup tables, built with ordinary DataFrame operations from the edge list:

* a **band index** for containment: the plane is cut into horizontal bands of
  ``band`` micro-degrees; each band row lists, per state whose box reaches it,
  the edges overlapping the band. A horizontal ray from a point only meets
  edges spanning the point's latitude, and those all overlap its band, so
  the even-odd count over the band's edges is exact;
* a **cell index** for proximity: square cells of ``cell`` micro-degrees;
  each lists, per state, the edges whose box grown by the tolerance touches
  the cell. A point farther than the tolerance from every edge of a state
  finds no list for it.

Strikes look up their band and cell with equi-joins. Both tables are keyed
by the lookup key alone (one row per band or cell, holding all candidate
states), so each strike row matches at most one index row: the result keeps
one output row per input row, repeats included, with no shuffle of the
strikes when the index is broadcast. The index grows with the boundary
detail, not with the strikes; its size is measured before it is broadcast,
and beyond the limit the joins are left to Spark's shuffle joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import (
    MICRO,
    dist2_to_degrees,
    min_dist2,
    strictly_inside,
    wkt_to_multipolygon,
)
from ..functions.intensity import micro
from ..session import cut_lineage, spread

# Default tolerance of the proximity pass, in degrees.
DEFAULT_TOLERANCE = 0.05
# Largest index that is broadcast to every task, and the bytes of one of its edges or boxes.
MAX_BROADCAST_BYTES = 256 << 20
ENTRY_BYTES = 64
#: Keys from here down belong to no band or cell of the lookup tables.
NOWHERE = -(1 << 40)


@dataclass(frozen=True)
class GridSpec:
    """Sizes of the lookup grids, in degrees."""

    band: float = 0.01
    cell: float = 0.1
    tolerance: float = DEFAULT_TOLERANCE

    @property
    def band_u(self) -> int:
        return int(round(self.band * MICRO))

    @property
    def cell_u(self) -> int:
        return int(round(self.cell * MICRO))

    @property
    def tol_u(self) -> int:
        return int(round(self.tolerance * MICRO))


def boundary_load(shapes: DataFrame) -> DataFrame:
    """The state dimension: WKT boundaries as polygons of rings of micro-degree points."""
    return shapes.select(
        "state_id", "state_name", "state_code", "region",
        wkt_to_multipolygon(F.col("boundary_wkt")).alias("geom"),
    )


def state_edges(states: DataFrame) -> DataFrame:
    """One row per polygon edge: (state_id, x1, y1, x2, y2); open rings are closed."""
    rings = states.where(F.col("geom").isNotNull()).select(
        "state_id", F.explode(F.flatten(F.col("geom"))).alias("ring")
    )
    closed = rings.select(
        "state_id",
        F.when(
            F.size("ring") > 0,
            F.when(
                (F.col("ring")[0] == F.element_at("ring", -1)),
                F.col("ring"),
            ).otherwise(F.concat(F.col("ring"), F.array(F.col("ring")[0]))),
        ).alias("ring"),
    ).where(F.size("ring") >= 2)
    pairs = closed.select(
        "state_id",
        F.explode(
            F.arrays_zip(
                F.slice("ring", 1, F.size("ring") - 1).alias("a"),
                F.slice("ring", 2, F.size("ring") - 1).alias("b"),
            )
        ).alias("e")
    )
    return pairs.select(
        "state_id",
        F.col("e.a.x").alias("x1"), F.col("e.a.y").alias("y1"),
        F.col("e.b.x").alias("x2"), F.col("e.b.y").alias("y2"),
    ).where(~((F.col("x1") == F.col("x2")) & (F.col("y1") == F.col("y2"))))


def state_boxes(edges: DataFrame) -> DataFrame:
    """Bounding box of every state over all its rings, in micro-degrees."""
    return edges.groupBy("state_id").agg(
        F.least(F.min("x1"), F.min("x2")).alias("xmin"),
        F.greatest(F.max("x1"), F.max("x2")).alias("xmax"),
        F.least(F.min("y1"), F.min("y2")).alias("ymin"),
        F.greatest(F.max("y1"), F.max("y2")).alias("ymax"),
    )


def _floor_div(v: Column, size: int) -> Column:
    return F.floor(v / F.lit(size)).cast("bigint")


def state_grid_cells(states: DataFrame, cell_deg: float = 1.0, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Grid cells each state's box, grown by the tolerance, touches (edges included)."""
    size = int(round(cell_deg * MICRO))
    tol = int(round(tolerance * MICRO))
    boxes = state_boxes(state_edges(states))
    return boxes.select(
        "state_id",
        F.explode(F.sequence(_floor_div(F.col("xmin") - tol, size), _floor_div(F.col("xmax") + tol, size))).alias("cell_x"),
        F.col("ymin"), F.col("ymax"),
    ).select(
        "state_id", "cell_x",
        F.explode(F.sequence(_floor_div(F.col("ymin") - tol, size), _floor_div(F.col("ymax") + tol, size))).alias("cell_y"),
    )


def _edge_struct() -> Column:
    return F.struct("x1", "y1", "x2", "y2")


def band_index(states: DataFrame, grid: GridSpec = GridSpec()) -> DataFrame:
    """Per band: candidate states with their box and the edges overlapping the band."""
    edges = state_edges(states)
    boxes = state_boxes(edges)
    b = grid.band_u
    per_state = edges.select(
        "state_id", _edge_struct().alias("e"),
        F.explode(
            F.sequence(_floor_div(F.least("y1", "y2"), b), _floor_div(F.greatest("y1", "y2"), b))
        ).alias("band"),
    ).groupBy("band", "state_id").agg(F.collect_list("e").alias("edges"))
    with_box = per_state.join(boxes, "state_id")
    return with_box.groupBy("band").agg(
        F.collect_list(F.struct("state_id", "xmin", "xmax", "ymin", "ymax", "edges")).alias("cands")
    )


def cell_index(states: DataFrame, grid: GridSpec = GridSpec()) -> DataFrame:
    """Per cell: candidate states with the edges within the tolerance of the cell."""
    edges = state_edges(states)
    c, t = grid.cell_u, grid.tol_u
    xs = edges.select(
        "state_id", _edge_struct().alias("e"), "y1", "y2",
        F.explode(
            F.sequence(_floor_div(F.least("x1", "x2") - t, c), _floor_div(F.greatest("x1", "x2") + t, c))
        ).alias("cell_x"),
    )
    cells = xs.select(
        "state_id", "e", "cell_x",
        F.explode(
            F.sequence(_floor_div(F.least("y1", "y2") - t, c), _floor_div(F.greatest("y1", "y2") + t, c))
        ).alias("cell_y"),
    )
    per_state = cells.groupBy("cell_x", "cell_y", "state_id").agg(F.collect_list("e").alias("edges"))
    return per_state.groupBy("cell_x", "cell_y").agg(
        F.collect_list(F.struct("state_id", "edges")).alias("near")
    )


def box_index(states: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Per 1-degree cell: states whose (ungrown) box touches it, with the box."""
    boxes = state_boxes(state_edges(states))
    cells = state_grid_cells(states, cell_deg, 0.0)
    per = cells.join(boxes, "state_id")
    return per.groupBy("cell_x", "cell_y").agg(
        F.collect_list(F.struct("state_id", "xmin", "xmax", "ymin", "ymax")).alias("boxes")
    )


def _maybe_broadcast(index: DataFrame, entries: Column) -> DataFrame:
    """Write a lookup index once, and broadcast it when its rows' entries together are under the limit."""
    index = cut_lineage(index)
    size = (index.agg(F.sum(entries)).first()[0] or 0) * ENTRY_BYTES
    return F.broadcast(index) if size <= MAX_BROADCAST_BYTES else index


@dataclass
class SpatialIndex:
    """Both lookup tables of a state dimension, ready to join against points."""

    bands: DataFrame
    cells: DataFrame
    grid: GridSpec

    @classmethod
    def build(cls, states: DataFrame, grid: GridSpec = GridSpec()) -> "SpatialIndex":
        states = cut_lineage(states)  # read for both tables
        edges = lambda column: F.aggregate(column, F.lit(0), lambda a, c: a + F.size(c["edges"]))
        bands = _maybe_broadcast(band_index(states, grid), edges("cands"))
        return cls(bands, _maybe_broadcast(cell_index(states, grid), edges("near")), grid)


def with_point_columns(strikes: DataFrame) -> DataFrame:
    """Add the micro-degree point (geom_x, geom_y) when it is missing."""
    if "geom_x" in strikes.columns and "geom_y" in strikes.columns:
        return strikes
    return strikes.withColumn("geom_x", micro(F.col("longitude"))).withColumn("geom_y", micro(F.col("latitude")))


def _lookup(points: DataFrame, index: SpatialIndex, need_cells: bool = True, known: Column | None = None) -> DataFrame:
    """Attach the band candidates and (optionally) the cell candidates to every point row.

    Rows that need no candidates, as ``known`` tells, get keys that none have:
    different ones, so that a shuffle join deals them evenly.
    """
    g = index.grid
    key = lambda place, answer: place if known is None else F.when(answer(known).isNull(), place).otherwise(NOWHERE - F.col("geom_x"))
    p = with_point_columns(spread(points)).withColumn("_band", key(_floor_div(F.col("geom_y"), g.band_u), lambda found: found))
    bands = index.bands.withColumnRenamed("band", "_band")
    out = p.join(bands, "_band", "left")
    if need_cells:
        out = out.withColumn("_cx", key(_floor_div(F.col("geom_x"), g.cell_u), lambda found: found["state_id"])).withColumn(
            "_cy", _floor_div(F.col("geom_y"), g.cell_u)
        )
        cells = index.cells.withColumnRenamed("cell_x", "_cx").withColumnRenamed("cell_y", "_cy")
        out = out.join(cells, ["_cx", "_cy"], "left")
    return out


def _inside_ids() -> Column:
    """Ids of the band candidates that strictly contain the row's point."""
    x, y = F.col("geom_x"), F.col("geom_y")
    hits = F.filter(
        F.coalesce(F.col("cands"), F.array()),
        lambda c: (x >= c["xmin"]) & (x <= c["xmax"]) & (y >= c["ymin"]) & (y <= c["ymax"])
        & strictly_inside(c["edges"], x, y),
    )
    return F.transform(hits, lambda c: c["state_id"])


def _near_candidates(tol_u: int) -> Column:
    """(dist2, state_id) of cell candidates within the tolerance, nearest first by array_min."""
    x, y = F.col("geom_x"), F.col("geom_y")
    d = F.transform(
        F.coalesce(F.col("near"), F.array()),
        lambda c: F.struct(min_dist2(c["edges"], x, y).alias("d2"), c["state_id"].alias("state_id")),
    )
    limit = float(tol_u) * float(tol_u)
    return F.filter(d, lambda s: s["d2"] <= F.lit(limit))


def assign_states_two_pass(strikes: DataFrame, index: SpatialIndex, known: str | None = None) -> DataFrame:
    """One state per strike row: containing state (lowest id), else nearest within tolerance.

    Adds ``state_id_new``, ``match_pass`` (1, 2 or null) and ``distance``
    (degrees; 0 for pass 1, null when unmatched). A column ``known`` can hold
    the containing state of some rows, which are then not tested: a struct with
    a state_id that is null for points in no state.
    """
    looked = _lookup(strikes, index, known=None if known is None else F.col(known))
    inside = F.array_min(_inside_ids())
    if known is not None:
        inside = F.when(F.col(known).isNull(), inside).otherwise(F.col(known)["state_id"])
    nearest = F.array_min(_near_candidates(index.grid.tol_u))
    out = looked.withColumn("_in", inside).withColumn(
        "_nn", F.when(F.col("_in").isNull(), nearest)
    )
    out = out.withColumn(
        "state_id_new", F.coalesce(F.col("_in"), F.col("_nn.state_id"))
    ).withColumn(
        "match_pass",
        F.when(F.col("_in").isNotNull(), F.lit(1)).when(F.col("_nn").isNotNull(), F.lit(2)).cast("int"),
    ).withColumn(
        "distance",
        F.when(F.col("_in").isNotNull(), F.lit(0.0)).otherwise(dist2_to_degrees(F.col("_nn.d2"))),
    )
    return out.drop("_band", "cands", "_cx", "_cy", "near", "_in", "_nn")


def containing_state(strikes: DataFrame, index: SpatialIndex) -> DataFrame:
    """Adds ``state_id_new``: the lowest id of a state strictly containing the point, else null."""
    looked = _lookup(strikes, index, need_cells=False)
    return looked.withColumn("state_id_new", F.array_min(_inside_ids())).drop("_band", "cands")


def within_join(strikes: DataFrame, index: SpatialIndex) -> DataFrame:
    """One row per strike row and state strictly containing its point."""
    looked = _lookup(strikes, index, need_cells=False)
    return looked.select(
        "event_id", "created_at", "geom_x", "geom_y",
        F.explode(_inside_ids()).alias("state_id"),
    )


def dwithin_join(strikes: DataFrame, index: SpatialIndex) -> DataFrame:
    """One row per strike row and state within the tolerance, with the distance (0 inside)."""
    looked = _lookup(strikes, index).withColumn("_inside", _inside_ids())
    inside = F.col("_inside")
    near = _near_candidates(index.grid.tol_u)
    pairs = F.concat(
        F.transform(inside, lambda s: F.struct(F.lit(0.0).alias("d2"), s.alias("state_id"))),
        F.filter(near, lambda n: ~F.array_contains(inside, n["state_id"])),
    )
    return looked.select(
        "event_id", "created_at", "geom_x", "geom_y", F.explode(pairs).alias("p")
    ).select(
        "event_id", "created_at", "geom_x", "geom_y",
        F.col("p.state_id").alias("state_id"),
        dist2_to_degrees(F.col("p.d2")).alias("distance"),
    )


def bbox_join(strikes: DataFrame, states: DataFrame) -> DataFrame:
    """One row per strike row and state whose bounding box holds the point, edges included."""
    idx = _maybe_broadcast(box_index(states), F.size("boxes"))
    p = with_point_columns(strikes).withColumn("_cx", _floor_div(F.col("geom_x"), MICRO)).withColumn(
        "_cy", _floor_div(F.col("geom_y"), MICRO)
    )
    cells = idx.withColumnRenamed("cell_x", "_cx").withColumnRenamed("cell_y", "_cy")
    x, y = F.col("geom_x"), F.col("geom_y")
    joined = p.join(cells, ["_cx", "_cy"], "inner")
    hits = F.filter(
        "boxes", lambda b: (x >= b["xmin"]) & (x <= b["xmax"]) & (y >= b["ymin"]) & (y <= b["ymax"])
    )
    return joined.select(
        "event_id", "created_at", "geom_x", "geom_y", F.explode(hits).alias("b")
    ).select("event_id", "created_at", "geom_x", "geom_y", F.col("b.state_id").alias("state_id"))


def match_coverage(assigned: DataFrame) -> DataFrame:
    """Rows matched by each pass, the total matched and its share of all rows."""
    c = assigned.agg(
        F.count_if(F.col("match_pass") == 1).alias("pass1"),
        F.count_if(F.col("match_pass") == 2).alias("pass2"),
        F.count(F.lit(1)).alias("total"),
    )
    return c.select(
        F.col("pass1").cast("bigint"), F.col("pass2").cast("bigint"),
        (F.col("pass1") + F.col("pass2")).cast("bigint").alias("assigned"),
        F.col("total").cast("bigint"),
        F.when(F.col("total") > 0, (F.col("pass1") + F.col("pass2")) / F.col("total")).cast("double").alias("share"),
    )
