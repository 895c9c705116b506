"""Ground flash density: the mean yearly number of cloud-to-ground flashes per square kilometre."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.intensity import MICRO, micro
from ..functions.timeparse import bound_literal
from .validate import DEFAULT_BOX, Box

EARTH_RADIUS_KM = 6371.0088


def ground_flash_density(strikes: DataFrame, first_year: int = 2021, last_year: int = 2026, cell_degrees: float = 0.25, box: Box = DEFAULT_BOX) -> DataFrame:
    """Density per grid cell with at least one cloud-to-ground strike in the box and the UTC years given.

    A cell's numbers are its western longitude and southern latitude over the
    cell size; strikes on an edge belong to the cell east or north of it.
    """
    size = round(cell_degrees * MICRO)
    at = F.col("timestamp")
    counted = strikes.where(
        (F.col("flash_type") == "CG") & (at >= bound_literal(f"{first_year}-01-01")) & (at < bound_literal(f"{last_year + 1}-01-01"))
        & F.col("latitude").between(box.lat_min, box.lat_max) & F.col("longitude").between(box.lon_min, box.lon_max)
    )
    cell = lambda degrees: F.floor(micro(F.col(degrees)) / size)
    cells = counted.groupBy(cell("longitude").alias("cell_x"), cell("latitude").alias("cell_y")).agg(F.count("*").alias("cg_strikes"))
    sine = lambda edge: F.sin(F.radians(edge * cell_degrees))
    area = EARTH_RADIUS_KM**2 * math.radians(cell_degrees) * (sine(F.col("cell_y") + 1) - sine(F.col("cell_y")))
    return cells.withColumn("area_km2", area).withColumn("yearly_density", F.col("cg_strikes") / F.col("area_km2") / (last_year - first_year + 1))
