"""Strikes stored along a curve through place and time, so that lookups by either or both read few files.

A table sorted by time alone has strikes of all places in every file. Here
longitude, latitude and time are each counted in steps of a millionth of
their range, and the bits of the three step numbers are taken in turn. Rows
next to each other on this curve are close in place and in time. Each file
then spans a small box, and the statistics that Parquet keeps let filters on
any of the three columns skip the files outside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.intensity import micro
from ..sources.store import clustered_write
from .strikes import filter_near_point, filter_time_range

#: Bits of each column's step number.
BITS = 20


def _spaced(value: Column) -> Column:
    """The bits of a number below 2^21, with two zeros after each."""
    # Groups of 16, 8, 4, 2 and 1 bits move apart in turn.
    for shift, mask in ((32, 0x001F00000000FFFF), (16, 0x001F0000FF0000FF), (8, 0x100F00F00F00F00F), (4, 0x10C30C30C30C30C3), (2, 0x1249249249249249)):
        value = value.bitwiseOR(F.shiftleft(value, shift)).bitwiseAND(F.lit(mask))
    return value


def with_curve(strikes: DataFrame) -> DataFrame:
    """Add ``curve``, each strike's position on the curve through place and time.

    The ranges of the three columns come from one pass over them. A null
    counts as the least value of its column.
    """
    values = {"x": micro(F.col("longitude")), "y": micro(F.col("latitude")), "t": F.unix_micros("timestamp")}
    ends = strikes.agg(*[end(value).alias(f"{end.__name__}_{name}") for name, value in values.items() for end in (F.min, F.max)]).first()

    def step(name: str) -> Column:
        low, high = ends[f"min_{name}"], ends[f"max_{name}"]
        if low == high:
            return F.lit(0).cast("bigint")
        return F.coalesce(((values[name] - low) / F.lit(float(high - low)) * ((1 << BITS) - 1)).cast("bigint"), F.lit(0))

    strikes = strikes.withColumns({f"_{name}": step(name) for name in values})
    x, y, t = (_spaced(F.col(f"_{name}")) for name in values)
    curve = x.bitwiseOR(F.shiftleft(y, 1)).bitwiseOR(F.shiftleft(t, 2))
    return strikes.withColumn("curve", curve).drop(*[f"_{name}" for name in values])


def write_by_place_and_time(strikes: DataFrame, path: str, files: int | None = None) -> None:
    """Write strikes in the order of the curve; strikes of one place and time are told apart by id, so that none can crowd a file."""
    clustered_write(with_curve(strikes), path, ("curve", "event_id"), files)


def strikes_near(stored: DataFrame, longitude: float, latitude: float, radius: float, start, end) -> DataFrame:
    """Strikes within ``radius`` degrees of a place and between two UTC times, inclusive, with their distance."""
    return filter_near_point(filter_time_range(stored, start, end), longitude, latitude, radius)
