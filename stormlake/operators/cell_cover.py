"""States as sets of map cells that are wholly inside or on the border.

A point in an inside cell belongs to the state without any polygon test;
only points in border cells need one. Cells are refined level by level: each
edge is handed down to the quarters of its cells that it meets, so the work
follows the length of the borders, not the area of the states.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import MICRO, cross
from ..session import cut_lineage
from .joins import broadcast_if_small
from .spatial import SpatialIndex, assign_states_two_pass, state_boxes, state_edges, with_point_columns

#: Cells of this level are a 32nd of a degree wide; a cell's centre is a whole number of micro-degrees down to here.
DEEPEST = 5
CELL = ["state_id", "cell_x", "cell_y"]
#: Level of the cells that serve lookups: an eighth of a degree, so that a country has tens of thousands.
LOOKUP_LEVEL = 3


def polygon_edges(states: DataFrame) -> DataFrame:
    """Edges per state and polygon: state_id, part, x1, y1, x2, y2."""
    polygons = states.select("state_id", F.posexplode("geom").alias("part", "polygon"))
    edges = state_edges(polygons.select(F.struct("state_id", "part").alias("state_id"), F.array("polygon").alias("geom")))
    return edges.select("state_id.*", "x1", "y1", "x2", "y2")


def _touched(low: Column, high: Column, width: int) -> Column:
    """Numbers of the closed intervals of ``width`` that share a point with low..high."""
    return F.sequence(F.ceil(low / width).cast("bigint") - 1, F.floor(high / width).cast("bigint"))


def _meets_cell(width: int) -> Column:
    """Whether the edge shares a point with the closed cell: their boxes do, and the corners aren't all on one side of the edge."""
    west, south = F.col("cell_x") * width, F.col("cell_y") * width
    edge = {name: F.col(name) for name in ("x1", "y1", "x2", "y2")}
    sides = [cross(edge, x, y) for x in (west, west + width) for y in (south, south + width)]
    boxes = (
        (F.greatest("x1", "x2") >= west) & (F.least("x1", "x2") <= west + width)
        & (F.greatest("y1", "y2") >= south) & (F.least("y1", "y2") <= south + width)
    )
    return boxes & (F.least(*sides) <= 0) & (F.greatest(*sides) >= 0)


def _quarters(cells: DataFrame) -> DataFrame:
    """Each cell as its four cells of the next level."""
    for name in ("cell_x", "cell_y"):
        cells = cells.withColumn(name, F.explode(F.array(F.col(name) * 2, F.col(name) * 2 + 1)))
    return cells


def _inside(cells: DataFrame, edges: DataFrame, width: int) -> DataFrame:
    """Those cells, none of which meets an edge, whose centre lies in one of the state's polygons.

    A ray runs east from the centre. Edges are looked up by the row of cells
    whose centre line they cross.
    """
    half = width // 2
    low, high = F.least("y1", "y2"), F.greatest("y1", "y2")
    first, last = F.ceil((low - half) / width).cast("bigint"), F.ceil((high - half) / width).cast("bigint") - 1
    rows = edges.where(first <= last).withColumn("cell_y", F.explode(F.sequence(first, last)))
    x, y = F.col("cell_x") * width + half, F.col("cell_y") * width + half
    east = (cross({name: F.col(name) for name in ("x1", "y1", "x2", "y2")}, x, y) > 0) == (F.col("y2") > F.col("y1"))
    crossed = cells.join(rows, ["state_id", "cell_y"]).groupBy(*CELL, "part").agg(F.count_if(east).alias("crossings"))
    return crossed.where("crossings % 2 = 1").select(*CELL).distinct()


def state_cell_cover(states: DataFrame, deepest: int = DEEPEST) -> DataFrame:
    """The largest inside cells of each state, and its border cells of the deepest level.

    ``states`` has state_id and geom as from ``boundary_load``; a state
    without a shape has no cell. Level n cells are 1/2^n degrees wide and
    numbered from the zero meridian and the equator. A cell is on the border
    if it shares a point with an edge, its own sides included.
    """
    if not 0 <= deepest <= DEEPEST:
        raise ValueError(f"deepest must be from 0 to {DEEPEST}")
    edges = cut_lineage(polygon_edges(states))
    found = []
    for level in range(deepest + 1):
        width = MICRO // 2**level
        if level:
            cells, meeting = _quarters(border), _quarters(meeting)
        else:
            boxes, meeting = state_boxes(edges), edges.drop("part").distinct()
            for name, axis in (("cell_x", "x"), ("cell_y", "y")):
                boxes = boxes.withColumn(name, F.explode(_touched(F.col(f"{axis}min"), F.col(f"{axis}max"), width)))
                ends = F.col(f"{axis}1"), F.col(f"{axis}2")
                meeting = meeting.withColumn(name, F.explode(_touched(F.least(*ends), F.greatest(*ends), width)))
            cells = boxes.select(*CELL)
        meeting = cut_lineage(meeting.where(_meets_cell(width)))
        border = meeting.select(*CELL).distinct()
        inside = _inside(cells.join(border, CELL, "left_anti"), edges, width)
        found.append(inside.withColumns({"level": F.lit(level), "kind": F.lit("inside")}))
    found.append(border.withColumns({"level": F.lit(deepest), "kind": F.lit("border")}))
    return reduce(DataFrame.unionByName, found).select("state_id", "level", "cell_x", "cell_y", "kind")


def lookup_cells(states: DataFrame, level: int = LOOKUP_LEVEL) -> DataFrame:
    """Cells of one level that states reach into: cell_x, cell_y and clear_id, the state of all of a cell's points.

    Where states overlap, the lowest id counts. So clear_id is null unless the
    cell lies wholly inside a state and on the border of none with a lower id.
    """
    cover = state_cell_cover(states, level)
    for name in ("cell_x", "cell_y"):
        within = F.expr(f"shiftleft(1L, {level} - level)")
        cover = cover.withColumn(name, F.explode(F.sequence(F.col(name) * within, (F.col(name) + 1) * within - 1)))
    least = lambda kind: F.min(F.when(F.col("kind") == kind, F.col("state_id")))
    cells = cover.groupBy("cell_x", "cell_y").agg(least("inside").alias("_inside"), least("border").alias("_border"))
    clear = F.when(F.col("_border").isNull() | (F.col("_inside") < F.col("_border")), F.col("_inside"))
    return cells.select("cell_x", "cell_y", clear.alias("clear_id"))


def assign_states_by_cells(strikes: DataFrame, cells: DataFrame, index: SpatialIndex, level: int = LOOKUP_LEVEL) -> DataFrame:
    """The result of ``assign_states_two_pass``, with polygon tests only for strikes in cells on a border.

    ``cells`` are the ``lookup_cells`` of the same level. The polygons of one
    state must not overlap each other, as in any valid multipolygon.
    """
    width = MICRO // 2**level
    points = with_point_columns(strikes)
    for name, axis in (("_cell_x", "geom_x"), ("_cell_y", "geom_y")):
        points = points.withColumn(name, F.floor(F.col(axis) / width))
    cells = broadcast_if_small(cells.select(F.col("cell_x").alias("_cell_x"), F.col("cell_y").alias("_cell_y"), "clear_id", F.lit(True).alias("_reached")))
    on_border = F.col("_reached").isNotNull() & F.col("clear_id").isNull()
    points = points.join(cells, ["_cell_x", "_cell_y"], "left").withColumn("_known", F.when(~on_border, F.struct(F.col("clear_id").alias("state_id"))))
    return assign_states_two_pass(points.drop("_cell_x", "_cell_y", "clear_id", "_reached"), index, known="_known").drop("_known")
