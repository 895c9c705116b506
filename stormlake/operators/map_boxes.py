"""Strike counts for any map box with whole-degree edges, from two-dimensional running sums."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.intensity import intensity_class

COUNTS = ["strikes", "high_strikes", "cg_strikes"]


@dataclass(frozen=True)
class MapArea:
    """The largest box, in whole degrees."""

    west: int = 68
    south: int = 6
    east: int = 98
    north: int = 36


def corner_sums(strikes: DataFrame, area: MapArea = MapArea()) -> DataFrame:
    """For each grid corner (x, y) of the area, the strikes of the area west and south of it.

    Strikes are reduced to one row per cell of a degree first; the rest works
    on the grid, whose size doesn't depend on them.
    """
    spark = strikes.sparkSession
    counted = strikes.where(F.col("longitude").between(area.west, area.east) & F.col("latitude").between(area.south, area.north))
    # A cell counts at its north-east corner, the first that lies beyond it.
    cells = counted.groupBy((F.floor("longitude") + 1).cast("int").alias("x"), (F.floor("latitude") + 1).cast("int").alias("y")).agg(
        F.count("*").alias("strikes"),
        F.count_if(intensity_class(F.col("radiance")) == "High").alias("high_strikes"),
        F.count_if(F.col("flash_type") == "CG").alias("cg_strikes"),
    )
    height = area.north - area.south + 1
    corners = spark.range((area.east - area.west + 1) * height).select(
        (F.col("id") / height).cast("int").alias("x") + area.west, (F.col("id") % height).cast("int").alias("y") + area.south
    ).toDF("x", "y")
    sums = corners.join(cells, ["x", "y"], "left").fillna(0, COUNTS)
    for along, across in (("x", "y"), ("y", "x")):
        so_far = Window.partitionBy(across).orderBy(along)
        sums = sums.select("x", "y", *[F.sum(name).over(so_far).alias(name) for name in COUNTS])
    return sums


def map_box_counts(strikes: DataFrame, area: MapArea = MapArea()) -> DataFrame:
    """Counts of every box with west <= longitude < east and south <= latitude < north; four lookups each."""
    spark, width, height = strikes.sparkSession, area.east - area.west + 1, area.north - area.south + 1
    sides = spark.range(width * width * height * height)
    for name, size, least in (("west", width, area.west), ("east", width, area.west), ("south", height, area.south), ("north", height, area.south)):
        sides = sides.withColumn(name, (F.col("id") % size + least).cast("int")).withColumn("id", F.floor(F.col("id") / size))
    boxes = sides.where((F.col("west") < F.col("east")) & (F.col("south") < F.col("north"))).drop("id")
    sums = corner_sums(strikes, area)
    # The rectangle below the north-east corner, without those west and south of the box; their overlap was taken off twice.
    for n, (x, y) in enumerate((("east", "north"), ("west", "north"), ("east", "south"), ("west", "south"))):
        boxes = boxes.join(sums.toDF(x, y, *[f"{name}_{n}" for name in COUNTS]), [x, y])
    return boxes.select(
        "west", "south", "east", "north",
        *[(F.col(f"{name}_0") - F.col(f"{name}_1") - F.col(f"{name}_2") + F.col(f"{name}_3")).alias(name) for name in COUNTS],
    )
