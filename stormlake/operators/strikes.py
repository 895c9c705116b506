"""Row-level operators on the stored strike table: filters, derived columns, enrichment.

Every filter is a plain Catalyst predicate on stored columns, so it reaches
the Parquet scan as a pushed filter; time bounds are UTC literals, and on a
year-partitioned table the matching ``strike_year`` predicate prunes folders.
"""

from __future__ import annotations

from decimal import Decimal
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.intensity import ewkt_point, intensity_class, intensity_is, micro
from ..functions.timeparse import bound_literal, parse_bound
from ..schema import STORE_COLUMNS, UNKNOWN_STATE
from .joins import state_names


def filter_time_range(strikes: DataFrame, start, end) -> DataFrame:
    """Rows with start <= timestamp <= end; bounds are read in UTC, a bare date is midnight."""
    return strikes.where(
        (F.col("timestamp") >= bound_literal(start)) & (F.col("timestamp") <= bound_literal(end))
    )


def year_predicate(start, end, column: str = "strike_year"):
    """Predicate on the UTC-year partition column for the years a time range overlaps."""
    lo, hi = parse_bound(start).year, parse_bound(end).year
    return F.col(column).between(lo, hi)


def pruned_time_range(partitioned: DataFrame, start, end) -> DataFrame:
    """Time-range filter on a year-partitioned strike table that reads only the overlapped years."""
    return filter_time_range(partitioned.where(year_predicate(start, end)), start, end)


def filter_assigned(strikes: DataFrame, assigned: bool = True) -> DataFrame:
    """Rows with a state id (any, even one naming no state), or without one."""
    c = F.col("state_id")
    return strikes.where(c.isNotNull() if assigned else c.isNull())


def filter_intensity(strikes: DataFrame, level: str = "High") -> DataFrame:
    """Rows of one intensity class, the class being derived from stored radiance.

    The class is tested as a radiance range so the filter reaches the scan.
    """
    return strikes.where(intensity_is(F.col("radiance"), level))


def filter_flash_type(strikes: DataFrame, types: Iterable[str] = ("CG",)) -> DataFrame:
    """Rows whose flash type is in the set, compared exactly; null never matches."""
    return strikes.where(F.col("flash_type").isin(list(types)))


def filter_state_time(strikes: DataFrame, state_id: int, start, end) -> DataFrame:
    """Rows of one state between two UTC times, inclusive."""
    return filter_time_range(strikes.where(F.col("state_id") == F.lit(state_id)), start, end)


def filter_near_point(strikes: DataFrame, x0: float, y0: float, radius: float) -> DataFrame:
    """Rows within a planar distance (degrees) of (x0, y0), with that distance.

    A bounding-box predicate reaches the scan first; the exact test compares
    squared distances in decimal arithmetic on the six-place stored values.
    """
    dx0, dy0, r = Decimal(str(x0)), Decimal(str(y0)), Decimal(str(radius))
    box = (
        F.col("longitude").between(F.lit(dx0 - r), F.lit(dx0 + r))
        & F.col("latitude").between(F.lit(dy0 - r), F.lit(dy0 + r))
    )
    dx = F.col("longitude") - F.lit(dx0)
    dy = F.col("latitude") - F.lit(dy0)
    d2 = dx * dx + dy * dy
    return (
        strikes.where(box)
        .where(d2 <= F.lit(r * r))
        .withColumn("distance", F.sqrt(d2.cast("double")))
    )


def classify_intensity(strikes: DataFrame) -> DataFrame:
    """Each row's intensity class from its stored radiance."""
    return strikes.select(
        "event_id", "radiance", intensity_class(F.col("radiance")).alias("intensity_category")
    )


def with_point(strikes: DataFrame) -> DataFrame:
    """Add the point in exact micro-degrees: geom_x from longitude, geom_y from latitude."""
    return strikes.withColumn("geom_x", micro(F.col("longitude"))).withColumn(
        "geom_y", micro(F.col("latitude"))
    )


def make_point(strikes: DataFrame) -> DataFrame:
    """Each row's point in micro-degrees and its extended WKT text."""
    return with_point(strikes).select(
        "event_id", "geom_x", "geom_y",
        ewkt_point(F.col("longitude"), F.col("latitude")).alias("ewkt"),
    )


def join_state_names(strikes: DataFrame, shapes: DataFrame, per_row: bool = False) -> DataFrame:
    """Left-join raw state name and region by state id (null when there is no such state).

    ``per_row`` marks a join against one row per strike; the dimension is
    then broadcast after a size check (see ``state_names``).
    """
    dim = state_names(shapes, checked_broadcast=per_row).withColumnRenamed("state_id", "_sid")
    return strikes.join(dim, strikes["state_id"] == dim["_sid"], "left").drop("_sid")


def enrich_state(strikes: DataFrame, shapes: DataFrame) -> DataFrame:
    """State name and region per row; unmatched or null ids get Ocean/Unknown and a null region."""
    joined = join_state_names(strikes, shapes, per_row=True)
    return joined.select(
        "event_id", "created_at", "state_id",
        F.coalesce(F.col("state_name"), F.lit(UNKNOWN_STATE)).alias("state_name"),
        F.col("region"),
    )


def master_view(strikes: DataFrame, shapes: DataFrame) -> DataFrame:
    """The enriched master table: stored columns, intensity, point, state name and region."""
    joined = join_state_names(with_point(strikes), shapes, per_row=True)
    return joined.select(
        *STORE_COLUMNS,
        intensity_class(F.col("radiance")).alias("intensity_category"),
        "geom_x", "geom_y",
        F.coalesce(F.col("state_name"), F.lit(UNKNOWN_STATE)).alias("state_name"),
        F.col("region"),
    )


def map_points(strikes: DataFrame, shapes: DataFrame, start, end, names=None) -> DataFrame:
    """Points behind the dashboard map for chosen state names (default all) and a time range."""
    rows = filter_time_range(strikes, start, end)
    joined = join_state_names(rows, shapes, per_row=True).withColumn(
        "state_name", F.coalesce(F.col("state_name"), F.lit(UNKNOWN_STATE))
    )
    if names is not None:
        joined = joined.where(F.col("state_name").isin(list(names)))
    return joined.select(
        "event_id", "latitude", "longitude", "timestamp", "radiance",
        intensity_class(F.col("radiance")).alias("intensity_category"),
        "state_name",
    )
