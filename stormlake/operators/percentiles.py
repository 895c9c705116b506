"""Radiance percentiles from daily summaries that merge, so stored strikes aren't read again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timeparse import utc_date
from ..schema import UNKNOWN_STATE
from .joins import state_names

#: Size of a sketch. Its error in rank is about a tenth of a percentage point, and stays so when sketches merge.
SKETCH_SIZE = 4096


def radiance_days(strikes: DataFrame, shapes: DataFrame) -> DataFrame:
    """One summary per UTC day and state name: strike_date, state_name, measured and a sketch of the radiance values."""
    per_id = strikes.groupBy(utc_date(F.col("timestamp")).alias("strike_date"), "state_id").agg(
        F.count("radiance").alias("measured"), F.kll_sketch_agg_double(F.col("radiance").cast("double"), SKETCH_SIZE).alias("sketch")
    )
    named = per_id.join(state_names(shapes), "state_id", "left").withColumn("state_name", F.coalesce("state_name", F.lit(UNKNOWN_STATE)))
    return _merged(named, "strike_date")


def _merged(days: DataFrame, period: str) -> DataFrame:
    return days.groupBy(period, "state_name").agg(F.sum("measured").alias("measured"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))


def monthly_percentiles(days: DataFrame) -> DataFrame:
    """Median and 95th percentile per month and state name from any number of daily summaries; null without a measured strike."""
    months = _merged(days.withColumn("month", F.trunc("strike_date", "month")), "month")
    at = lambda rank: F.when(F.col("measured") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(rank)))
    return months.select("month", "state_name", "measured", at(0.5).alias("median_radiance"), at(0.95).alias("p95_radiance"))
