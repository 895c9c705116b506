"""Aggregations over stored strikes: dashboard statistics, daily summary, class counts.

All are single ``groupBy().agg()`` plans: Spark computes partial aggregates
before the shuffle, so a hot key (one state or one day holding a large share
of rows) costs one partial row per map task, not one row per strike.
Means are the exact decimal sum divided by the count of non-null values,
returned as doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.intensity import intensity_class
from ..functions.timeparse import parse_day, utc_year, zone_date
from ..schema import DAILY_COLUMNS, UNKNOWN_STATE
from .strikes import (
    filter_assigned,
    filter_intensity,
    filter_time_range,
    join_state_names,
)


def mean_radiance(col: str = "radiance") -> Column:
    """Mean of non-null radiance as a double; null when there is none."""
    n = F.count(col)
    return F.when(n > 0, F.sum(col).cast("double") / n)


def time_range_stats(strikes: DataFrame, start="2023-01-01", end="2023-12-31") -> DataFrame:
    """Count, mean and peak radiance of strikes in a UTC time range."""
    return filter_time_range(strikes, start, end).agg(
        F.count(F.lit(1)).alias("strikes"),
        mean_radiance().alias("avg_radiance"),
        F.max("radiance").alias("max_radiance"),
    )


def assigned_range_stats(strikes: DataFrame, start="2022-01-01", end="2022-06-30") -> DataFrame:
    """Count and mean radiance of strikes with a state id in a UTC time range."""
    return filter_assigned(filter_time_range(strikes, start, end)).agg(
        F.count(F.lit(1)).alias("strikes"), mean_radiance().alias("avg_radiance")
    )


def high_intensity_stats(strikes: DataFrame, start="2021-01-01", end="2025-12-31") -> DataFrame:
    """Count and mean radiance of High-intensity strikes in a UTC time range."""
    return filter_intensity(filter_time_range(strikes, start, end), "High").agg(
        F.count(F.lit(1)).alias("strikes"), mean_radiance().alias("avg_radiance")
    )


def state_stats(strikes: DataFrame, shapes: DataFrame | None, start="2023-01-01", end="2023-12-31") -> DataFrame:
    """Per state name (Ocean/Unknown included): count and mean radiance in a UTC time range.

    Strikes are first reduced to one row per state id; names are joined to
    that result and states sharing a name are merged. Rows of the master table
    have their names already and need no ``shapes``.
    """
    named = "state_name" in strikes.columns
    per_id = filter_time_range(strikes, start, end).groupBy("state_name" if named else "state_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("radiance").alias("_sum"), F.count("radiance").alias("_nr")
    )
    n = F.sum("_nr")
    return (per_id if named else join_state_names(per_id, shapes)).groupBy(
        F.coalesce(F.col("state_name"), F.lit(UNKNOWN_STATE)).alias("state_name")
    ).agg(
        F.sum("_n").alias("strikes"),
        F.when(n > 0, F.sum("_sum").cast("double") / n).alias("avg_radiance"),
    )


def state_ranking(strikes: DataFrame, shapes: DataFrame | None, start="2023-01-01", end="2023-12-31") -> DataFrame:
    """State names ranked by strike count, most first; ties share a rank.

    The window runs over the per-name result, whose size is bounded by the
    state dimension, so ranking it in one task is cheap at any data size.
    Rows carry their rank; callers that need them in order sort on it.
    """
    stats = state_stats(strikes, shapes, start, end)
    w = Window.orderBy(F.desc("strikes"))
    return stats.withColumn("rank", F.rank().over(w).cast("int"))


def class_count_columns() -> list[Column]:
    """Counts of the three intensity classes and three flash types; 0 when absent."""
    cls = intensity_class(F.col("radiance"))
    ft = F.col("flash_type")
    return [
        F.count_if(cls == "Low").alias("low_count"),
        F.count_if(cls == "Medium").alias("medium_count"),
        F.count_if(cls == "High").alias("high_count"),
        F.count_if(ft == "CG").alias("cg_count"),
        F.count_if(ft == "IC").alias("ic_count"),
        F.count_if(ft == "CC").alias("cc_count"),
    ]


def class_counts(strikes: DataFrame, shapes: DataFrame) -> DataFrame:
    """Intensity and flash-type counts per UTC year and region (null region for no state)."""
    per_id = strikes.groupBy(
        utc_year(F.col("timestamp")).alias("strike_year"), F.col("state_id")
    ).agg(*class_count_columns())
    return join_state_names(per_id, shapes).groupBy("strike_year", "region").agg(
        *[F.sum(c).alias(c) for c in COUNT_COLUMNS]
    )


COUNT_COLUMNS = ["low_count", "medium_count", "high_count", "cg_count", "ic_count", "cc_count"]
DAILY_KEYS = ["strike_date", "raw_name", "region"]


def daily_partials(strikes: DataFrame, shapes: DataFrame, zone: str = "UTC") -> DataFrame:
    """Mergeable daily aggregates per (date in the zone, raw state name, raw region).

    Besides the published measures it keeps the exact radiance sum and the
    count of non-null radiance, so that two partial summaries over disjoint
    strikes merge into exactly the summary of their union. Strikes are
    reduced per (date, state id) before names are joined, so the join and
    the merge by name only see one row per day and state.
    """
    per_id = strikes.groupBy(
        zone_date(F.col("timestamp"), zone).alias("strike_date"), F.col("state_id")
    ).agg(
        F.count(F.lit(1)).alias("total_strikes"),
        F.sum("radiance").alias("radiance_sum"),
        F.count("radiance").alias("radiance_n"),
        F.max("radiance").alias("max_radiance"),
        *class_count_columns(),
    )
    named = join_state_names(per_id, shapes).withColumnRenamed("state_name", "raw_name")
    return merge_daily_partials(named.drop("state_id"))


def merge_daily_partials(*parts: DataFrame) -> DataFrame:
    """Combine partial daily aggregates over disjoint strike sets."""
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p)
    return both.groupBy(*DAILY_KEYS).agg(
        F.sum("total_strikes").alias("total_strikes"),
        F.sum("radiance_sum").alias("radiance_sum"),
        F.sum("radiance_n").alias("radiance_n"),
        F.max("max_radiance").alias("max_radiance"),
        *[F.sum(c).alias(c) for c in COUNT_COLUMNS],
    )


def finish_daily(partials: DataFrame) -> DataFrame:
    """Published daily columns from partial aggregates; no state gets Ocean/Unknown."""
    n = F.col("radiance_n")
    return partials.select(
        "strike_date",
        F.coalesce(F.col("raw_name"), F.lit(UNKNOWN_STATE)).alias("state_name"),
        "region",
        F.col("total_strikes").cast("bigint").alias("total_strikes"),
        F.when(n > 0, F.col("radiance_sum").cast("double") / n).alias("avg_radiance"),
        "max_radiance",
        *[F.col(c).cast("bigint").alias(c) for c in COUNT_COLUMNS],
    )


def daily_summary(strikes: DataFrame, shapes: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per day (in the reporting zone), raw state name and raw region: counts, mean and peak.

    States sharing a name and region merge; the Ocean/Unknown label is
    applied after grouping, to rows without a state. Days without strikes
    have no row.
    """
    return finish_daily(daily_partials(strikes, shapes, zone))


def daily_summary_slice(daily: DataFrame, first, last, names=None) -> DataFrame:
    """Daily summary rows for chosen state names and an inclusive date range."""
    out = daily.where(
        F.col("strike_date").between(F.lit(parse_day(first)), F.lit(parse_day(last)))
    )
    if names is not None:
        out = out.where(F.col("state_name").isin(list(names)))
    return out


def partition_row_counts(strikes: DataFrame, first_year: int = 2021, last_year: int = 2026) -> DataFrame:
    """Rows per UTC-year partition label; years outside the range report as 'default'."""
    year = utc_year(F.col("timestamp"))
    label = F.when(year.between(first_year, last_year), year.cast("string")).otherwise(F.lit("default"))
    return strikes.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("rows"))


def batch_range_audit(
    strikes: DataFrame,
    batch_size: int = 10_000,
    start_id: int | None = None,
    lat_min: float = 6.5,
    lat_max: float = 35.5,
    slack: float = 0.0001,
) -> DataFrame:
    """Least and greatest latitude per batch of consecutive ids; flag batches leaving the box."""
    if start_id is None:
        start_id = strikes.agg(F.min("event_id")).first()[0]
        if start_id is None:
            start_id = 0
    batch = F.floor((F.col("event_id") - F.lit(start_id)) / F.lit(batch_size)).cast("bigint")
    agg = strikes.groupBy(batch.alias("batch")).agg(
        F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude")
    )
    return agg.withColumn(
        "flagged",
        (F.col("min_latitude") < F.lit(Decimal(str(lat_min)) - Decimal(str(slack))))
        | (F.col("max_latitude") > F.lit(Decimal(str(lat_max)) + Decimal(str(slack)))),
    )
