"""Join helpers: broadcast a side only when its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every task. Beyond it
# the join falls back to a shuffle join planned by Spark.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a dimension for broadcast after counting it; leave it to a shuffle join otherwise."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def state_names(shapes: DataFrame, checked_broadcast: bool = False) -> DataFrame:
    """The (state_id, state_name, region) dimension.

    Joins that meet one row per strike pass ``checked_broadcast=True``: the
    dimension's rows are counted (the boundary column is pruned from that
    scan) and it is broadcast when under ``MAX_BROADCAST_ROWS``, so the
    strike side is never shuffled for it. File statistics alone would count
    the boundary text and could wrongly plan a shuffle join of every strike.
    Aggregations instead reduce strikes to one row per state id first and
    join names to that small result, where any join strategy is cheap.
    """
    dim = shapes.select("state_id", "state_name", "region")
    return broadcast_if_small(dim) if checked_broadcast else dim
