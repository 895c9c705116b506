"""Storms: strikes that follow each other closely in space and time, grouped along chains of links.

Strikes fall into cells so small that any two strikes of a cell are linked.
So cells, not strikes, are the nodes of the graph, and a dense storm costs no
pairs of strikes inside a cell. Neighbouring cells are linked in two steps:
first by a few outer strikes of each cell; then, only for neighbours that
are still in different storms, by comparing all their strikes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import MICRO
from ..functions.intensity import micro
from ..session import cut_lineage
from .components import components

#: Coordinates lie within so many degrees on both sides of zero: all values of the stored type do.
MOST_DEGREES = 1000
#: Start of 2100 in microseconds. Cells up to then must have numbers of their own.
LAST = 4_102_444_800_000_000
#: Cells along a block's time, and along its x and y. Cells meet their neighbours by block.
BLOCK_TIMES, BLOCK_SIDE = 2, 8


def _number(at, x, y, row: int):
    """One number for a cell's place in time, x and y, with ``row`` cells along x and y."""
    return (at * row + x) * row + y


def _close(p: Column, q: Column, reach: int, wait: int) -> Column:
    """Whether two strikes are within ``reach`` micro-degrees and ``wait`` microseconds."""
    x, y = p["x"] - q["x"], p["y"] - q["y"]
    return (x * x + y * y <= reach * reach) & (F.abs(p["t"] - q["t"]) <= wait)


def _places(cell: str, row: int) -> tuple[Column, Column, Column]:
    """A numbered cell's place in time, x and y."""
    y = F.pmod(F.col(cell), F.lit(row))
    rest = F.call_function("div", F.col(cell) - y, F.lit(row))
    x = F.pmod(rest, F.lit(row))
    return F.call_function("div", rest - x, F.lit(row)), x, y


def own_block(cells: DataFrame, cell: str, row: int) -> DataFrame:
    """Add ``block``, the block that a cell lies in."""
    at, x, y = _places(cell, row)
    return cells.withColumn("block", _number(F.floor(at / BLOCK_TIMES), F.floor(x / BLOCK_SIDE), F.floor(y / BLOCK_SIDE), row))


def near_blocks(cells: DataFrame, cell: str, far: int, row: int) -> DataFrame:
    """One row for each ``block`` that holds places of the same or the next time up to ``far`` cells away.

    These are a few blocks, where the places themselves are dozens.
    """
    at, x, y = _places(cell, row)
    blocks = lambda value, before, after, size: F.sequence(F.floor((value - before) / size), F.floor((value + after) / size))
    found = cells.withColumns({"_x": x, "_y": y, "_t": F.explode(blocks(at, 0, 1, BLOCK_TIMES))})
    found = found.withColumn("_x", F.explode(blocks(F.col("_x"), far, far, BLOCK_SIDE)))
    found = found.withColumn("_y", F.explode(blocks(F.col("_y"), far, far, BLOCK_SIDE)))
    return found.withColumn("block", _number(F.col("_t"), F.col("_x"), F.col("_y"), row)).drop("_t", "_x", "_y")


def storm_episodes(strikes: DataFrame, degrees: float = 0.1, minutes: int = 30) -> DataFrame:
    """One row per storm: strikes linked by at most ``degrees`` and ``minutes``, directly or through others.

    storm_id is the least event id. Limits are inclusive and compared exactly
    in micro-degrees and microseconds. Every strike belongs to one storm.
    Limits so small that cells can't be numbered in 64 bits are refused; with
    30 minutes, that is below 0.002 degrees.
    """
    reach, wait = round(degrees * MICRO), minutes * 60_000_000
    side = math.isqrt(reach * reach // 2)  # a cell's diagonal is within reach
    far = -(-reach // side)
    row = 2 * MOST_DEGREES * MICRO // side + 2 * far + 2  # neighbours beyond an edge are in no other row
    if _number(LAST // wait, row, row, row) >= 1 << 63:
        raise ValueError(f"{degrees} degrees and {minutes} minutes give too many cells")
    points = strikes.select("event_id", "radiance", "timestamp", micro(F.col("longitude")).alias("x"), micro(F.col("latitude")).alias("y"), F.unix_micros("timestamp").alias("t"))
    step = lambda name: F.floor((F.col(name) + MOST_DEGREES * MICRO) / side)
    points = points.withColumn("cell", _number(F.floor(F.col("t") / wait), step("x"), step("y"), row).cast("bigint")).withColumn("p", F.struct("x", "y", "t"))
    outer = [pick("p", by) for by in ("x", "y", "t") for pick in (F.min_by, F.max_by)]
    cells = cut_lineage(points.groupBy("cell").agg(
        F.array_distinct(F.array(*outer)).alias("outer"),
        F.min("event_id").alias("storm_id"), F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.count("*").alias("strikes"),
        F.max("radiance").alias("max_radiance"), F.sum("y").alias("y"), F.sum("x").alias("x"),
    ))

    steps = [(t, x, y) for t in (0, 1) for x in range(-far, far + 1) for y in range(-far, far + 1) if (t, x, y) > (0, 0, 0)]
    ahead = near_blocks(cells.select(F.col("cell").alias("a"), F.col("outer").alias("of_a")), "a", far, row)
    behind = own_block(cells.select(F.col("cell").alias("b"), F.col("outer").alias("of_b")), "b", row)
    pairs = ahead.join(behind, "block").where((F.col("b") - F.col("a")).isin([_number(*step, row) for step in steps]))
    linked = F.exists("of_a", lambda p: F.exists("of_b", lambda q: _close(p, q, reach, wait)))
    pairs = cut_lineage(pairs.select("a", "b", linked.alias("linked")))
    links = pairs.where("linked").select("a", "b")

    roots = components(links)
    root_of = lambda name: roots.select(F.col("node").alias(name), F.col("root").alias(f"root_{name}"))
    open_pairs = pairs.where("not linked").join(root_of("a"), "a", "left").join(root_of("b"), "b", "left")
    open_pairs = open_pairs.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")
    met = open_pairs.join(points.select(F.col("cell").alias("a"), F.col("p").alias("p")), "a").join(points.select(F.col("cell").alias("b"), F.col("p").alias("q")), "b")
    met = met.where(_close(F.col("p"), F.col("q"), reach, wait)).select("a", "b").distinct()

    # The first links as stars, whose number of links is that of their cells.
    roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(met))
    storms = cells.join(roots, cells["cell"] == roots["node"], "left").groupBy(F.coalesce("root", "cell").alias("root"))
    mean = lambda name: (F.sum(name) / F.sum("strikes") / MICRO).cast("double")
    return storms.agg(
        F.min("storm_id").alias("storm_id"), F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("strikes").alias("strikes"),
        F.max("max_radiance").alias("max_radiance"), mean("y").alias("mean_latitude"), mean("x").alias("mean_longitude"),
    ).drop("root")
