"""The strikes nearest to many sites, however far away.

Strikes are stored along a space-filling curve, so that a place is a short
range of the table. A search starts with cells of hundreds of degrees and
only looks at numbers of strikes: of each site's cells it keeps those that
can hold one of its k nearest strikes, and cuts them into sixteen. Strikes
themselves are read for the last, small cells alone.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geometry import MICRO, dist2_to_degrees
from ..functions.intensity import micro
from ..session import cut_lineage
from ..sources.store import clustered_write
from .joins import broadcast_if_small
from .outcomes import id_ranges

#: Coordinates are counted from here, in degrees, so that all values of the stored type are positive.
ORIGIN = -1000
#: Cell sizes of the search as powers of two of micro-degrees: from the whole plane to a 60th of a degree.
SIZES = [31, 28, 26, 24, 22, 20, 18, 16, 14]
FINEST = SIZES[-1]
SITE = ["site_latitude", "site_longitude"]


def _offset(coordinate: Column) -> Column:
    return micro(coordinate) - ORIGIN * MICRO


def curve(x: Column, y: Column) -> Column:
    """Position on the Z-order curve: the bits of two numbers below 2^31 in turn."""
    def gaps(value: Column) -> Column:
        # Halves, bytes, half bytes and so on move apart until there is a zero after each bit.
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
            value = value.bitwiseOR(F.shiftleft(value, shift)).bitwiseAND(F.lit(mask))
        return value
    return gaps(x).bitwiseOR(F.shiftleft(gaps(y), 1))


def write_by_place(strikes: DataFrame, path: str) -> None:
    """Write strikes clustered by place, with the column ``place`` whose file statistics serve lookups."""
    clustered_write(strikes.withColumn("place", curve(_offset(F.col("longitude")), _offset(F.col("latitude")))), path, ("place", "event_id"))


def _with_cell(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"cell_x": F.shiftright(_offset(F.col("longitude")), FINEST), "cell_y": F.shiftright(_offset(F.col("latitude")), FINEST)})


def _cells_to_search(sites: DataFrame, counts: DataFrame, k: int) -> DataFrame:
    """Each site's finest cells that can hold one of its k nearest strikes, with the squared distance they lie within.

    At each size, the k nearest strikes are no farther than the far corners of
    the nearest cells that hold k strikes together; cells beyond that are left.
    """
    site = Window.partitionBy(*SITE)
    found = sites.select(*SITE, _offset(F.col("site_longitude")).alias("x"), _offset(F.col("site_latitude")).alias("y"))
    found = found.withColumns({"cell_x": F.lit(0).cast("bigint"), "cell_y": F.lit(0).cast("bigint"), "within": F.lit(None).cast("bigint")})
    for larger, size in zip(SIZES, SIZES[1:]):
        up = lambda name, by: F.shiftright(name, by)
        level = counts.groupBy(up("cell_x", size - FINEST).alias("new_x"), up("cell_y", size - FINEST).alias("new_y")).agg(F.sum("strikes").alias("strikes"))
        level = level.withColumns({"cell_x": up("new_x", larger - size), "cell_y": up("new_y", larger - size)})
        found = found.join(broadcast_if_small(level), ["cell_x", "cell_y"])
        near, far = F.lit(0), F.lit(0)
        for axis in ("x", "y"):
            first = F.shiftleft(f"new_{axis}", size)
            before, after = first - F.col(axis), F.col(axis) - (first + (1 << size) - 1)
            beside, across = F.greatest(before, after, F.lit(0)), F.greatest(F.abs(before), F.abs(after))
            near, far = near + beside * beside, far + across * across
        found = found.withColumns({"near": near, "far": far}).where("within IS NULL OR near <= within")
        found = found.withColumn("so_far", F.sum("strikes").over(site.orderBy("far")))
        found = found.withColumn("within", F.min(F.when(F.col("so_far") >= k, F.col("far"))).over(site)).where("within IS NULL OR near <= within")
        found = found.select(*SITE, "x", "y", F.col("new_x").alias("cell_x"), F.col("new_y").alias("cell_y"), "within")
    return found


def strikes_in_cells(stored: DataFrame, cells: DataFrame) -> DataFrame:
    """Strikes of a table written by ``write_by_place`` in the ranges of the curve that hold ``cells`` (cell_x, cell_y)."""
    codes = cells.select(curve(F.col("cell_x"), F.col("cell_y")).alias("event_id")).distinct()
    ranges = [F.col("place").between(low << 2 * FINEST, (high + 1 << 2 * FINEST) - 1) for low, high in id_ranges(codes)]
    return stored.where(reduce(or_, ranges, F.lit(False)))


def nearest_strikes(stored: DataFrame, sites: DataFrame, k: int = 10) -> DataFrame:
    """The k strikes nearest to each site, by planar distance in degrees; equal distances go to the lowest event_id.

    ``stored`` is a table written by ``write_by_place``; ``sites`` has
    site_latitude and site_longitude (decimals of six places), and repeated
    sites count once. With fewer than k strikes each site gets all of them.
    """
    counts = cut_lineage(_with_cell(stored).groupBy("cell_x", "cell_y").agg(F.count("*").alias("strikes")))
    cells = cut_lineage(_cells_to_search(sites.select(*SITE).dropna().distinct(), counts, k))
    strikes = _with_cell(strikes_in_cells(stored, cells)).select("cell_x", "cell_y", "event_id", "timestamp", "longitude", "latitude")
    pairs = strikes.join(broadcast_if_small(cells), ["cell_x", "cell_y"])
    dx, dy = _offset(F.col("longitude")) - F.col("x"), _offset(F.col("latitude")) - F.col("y")
    pairs = pairs.withColumn("squared", dx * dx + dy * dy).where("within IS NULL OR squared <= within")
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy(*SITE).orderBy("squared", "event_id"))).where(F.col("rank") <= k)
    return ranked.select(*SITE, "rank", "event_id", "timestamp", dist2_to_degrees(F.col("squared")).alias("distance"))
