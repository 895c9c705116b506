"""Repeatable synthetic strikes and event times for load tests.

Every random field is a uniform integer taken from a 64-bit hash of
``(seed, event_id, field name)``, so the same seed and id give the same time
however the rows are partitioned, and no state is shared between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import STORE_SCHEMA
from .validate import DEFAULT_BOX, Box

FIRST_YEAR, LAST_YEAR = 2021, 2026
# Load-test radiance range.
RADIANCE_MIN, RADIANCE_MAX = 10.0, 300.0
# Flash types and quality flags of load-test strikes with their weights in per cent.
FLASH_TYPES, FLASH_WEIGHTS = ["CG", "IC", "CC"], [60, 30, 10]
QUALITY_FLAGS, QUALITY_WEIGHTS = [0, 1, 2], [90, 8, 2]
# Resolution of the uniform reals: one step is finer than the last printed decimal.
UNIT_STEPS = 1 << 40
# Relative weight of each month, January to December: June to September 4,
# May and October 2, the other months 1.
MONTH_WEIGHTS = [1, 1, 1, 1, 2, 4, 4, 4, 4, 2, 1, 1]
# Days per month; February always has 28 days.
MONTH_DAYS = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]


def _uniform(seed: int, field: str, n: int) -> Column:
    """A uniform integer in [0, n) from the hash of (seed, event_id, field)."""
    h = F.xxhash64(F.lit(seed), F.col("event_id"), F.lit(field))
    return F.pmod(h, F.lit(n)).cast("int")


def seasonal_time(seed: int = 42) -> Column:
    """A repeatable UTC time for the row's ``event_id``: uniform year, weighted month."""
    slots = [m + 1 for m, w in enumerate(MONTH_WEIGHTS) for _ in range(w)]
    year = F.lit(FIRST_YEAR) + _uniform(seed, "year", LAST_YEAR - FIRST_YEAR + 1)
    month = F.element_at(F.array(*[F.lit(m) for m in slots]), _uniform(seed, "month", len(slots)) + 1)
    days = F.element_at(F.array(*[F.lit(d) for d in MONTH_DAYS]), month)
    day = F.pmod(F.xxhash64(F.lit(seed), F.col("event_id"), F.lit("day")), days) + 1
    return F.make_timestamp(
        year, month, day.cast("int"),
        _uniform(seed, "hour", 24), _uniform(seed, "minute", 60),
        _uniform(seed, "second", 60).cast("decimal(8,6)"),
        F.lit("UTC"),
    )


def seasonal_timestamps(strikes: DataFrame, seed: int = 42) -> DataFrame:
    """One repeatable UTC time per distinct event id, with monsoon-weighted months."""
    ids = strikes.select("event_id").where(F.col("event_id").isNotNull()).distinct()
    return ids.select("event_id", seasonal_time(seed).alias("synthetic_time"))


def _uniform_real(seed: int, field: str, lo: float, hi: float, places: int) -> Column:
    """A uniform real in [lo, hi], rounded to ``places`` decimals, from the row's hash."""
    step = F.pmod(F.xxhash64(F.lit(seed), F.col("event_id"), F.lit(field)), F.lit(UNIT_STEPS))
    frac = step.cast("double") / F.lit(float(UNIT_STEPS - 1))
    return F.round(F.lit(lo) + frac * F.lit(hi - lo), places)


def _weighted_choice(seed: int, field: str, values: list, weights: list[int]) -> Column:
    """One of ``values``, picked with probability proportional to integer ``weights``."""
    draw = _uniform(seed, field, sum(weights))
    out, upper = None, 0
    for value, weight in zip(values, weights):
        upper += weight
        out = F.when(draw < upper, F.lit(value)) if out is None else out.when(draw < upper, F.lit(value))
    return out


def synthetic_strikes(ids: DataFrame, seed: int = 42, box: Box = DEFAULT_BOX, loaded_at=None) -> DataFrame:
    """Store-shaped load-test strikes, one per row of ``ids`` (column ``event_id``).

    Position is uniform in the accepted box (six decimals), radiance uniform
    from 10 to 300 (four decimals), flash type CG/IC/CC in 60/30/10 per cent,
    quality flag 0/1/2 in 90/8/2 per cent, and the time is ``seasonal_time``.
    No state is assigned. Every value depends only on ``(seed, event_id)``.
    """
    created = F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    return ids.select(
        F.col("event_id").cast("long").alias("event_id"),
        _uniform_real(seed, "latitude", box.lat_min, box.lat_max, 6).cast(STORE_SCHEMA["latitude"].dataType).alias("latitude"),
        _uniform_real(seed, "longitude", box.lon_min, box.lon_max, 6).cast(STORE_SCHEMA["longitude"].dataType).alias("longitude"),
        seasonal_time(seed).alias("timestamp"),
        _uniform_real(seed, "radiance", RADIANCE_MIN, RADIANCE_MAX, 4).cast(STORE_SCHEMA["radiance"].dataType).alias("radiance"),
        _weighted_choice(seed, "flash_type", FLASH_TYPES, FLASH_WEIGHTS).alias("flash_type"),
        _weighted_choice(seed, "quality_flag", QUALITY_FLAGS, QUALITY_WEIGHTS).cast("short").alias("quality_flag"),
        F.lit(None).cast("long").alias("state_id"),
        created.alias("created_at"),
    )
