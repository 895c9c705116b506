"""Derived strike attributes: intensity class and point columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .geometry import MICRO

# Intensity classes by stored radiance: below 50 is Low, below 150 is Medium,
# everything else (including a missing radiance) is High.
LOW_BELOW = 50
MEDIUM_BELOW = 150
INTENSITY_LEVELS = ("Low", "Medium", "High")
FLASH_TYPES = ("CG", "IC", "CC")


def intensity_class(radiance: Column) -> Column:
    """Low, Medium or High from the stored four-place radiance; null radiance is High."""
    return (
        F.when(radiance < LOW_BELOW, F.lit("Low"))
        .when(radiance < MEDIUM_BELOW, F.lit("Medium"))
        .otherwise(F.lit("High"))
    )


def intensity_is(radiance: Column, level: str) -> Column:
    """True where ``intensity_class(radiance) == level``, as plain range tests on radiance.

    Unlike the class expression, these comparisons reach the Parquet scan as
    pushed filters, so row groups outside the class's radiance range are
    skipped. An unknown level matches nothing.
    """
    if level == "Low":
        return radiance < LOW_BELOW
    if level == "Medium":
        return (radiance >= LOW_BELOW) & (radiance < MEDIUM_BELOW)
    if level == "High":
        return (radiance >= MEDIUM_BELOW) | radiance.isNull()
    return F.lit(False)


def micro(coord: Column) -> Column:
    """A six-place decimal coordinate as exact integer micro-degrees."""
    return (coord.cast("decimal(20,6)") * F.lit(MICRO)).cast("bigint")


def ewkt_point(longitude: Column, latitude: Column) -> Column:
    """Extended WKT of a point with both numbers written to six decimals."""
    def six(c: Column) -> Column:
        return c.cast("decimal(20,6)").cast("string")

    return F.concat(F.lit("SRID=4326;POINT("), six(longitude), F.lit(" "), six(latitude), F.lit(")"))
