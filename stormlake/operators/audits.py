"""Data-quality audits standing in for database constraints on plain Parquet tables.

Parquet has no NOT NULL, CHECK, foreign or unique keys, so each rule is an
aggregate that counts its violations; a publish step can refuse to switch
readers to a table that breaks one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.intensity import FLASH_TYPES

# Rules checked on the stored strike table, in reporting order.
CONSTRAINT_RULES = [
    "event_id_not_null", "latitude_not_null", "longitude_not_null", "timestamp_not_null",
    "flash_type_check", "quality_flag_check",
]


def constraint_audit(strikes: DataFrame) -> DataFrame:
    """One row per rule with its violation count; null passes a domain rule."""
    ft, qf = F.col("flash_type"), F.col("quality_flag")
    counts = strikes.agg(
        F.count_if(F.col("event_id").isNull()).alias("event_id_not_null"),
        F.count_if(F.col("latitude").isNull()).alias("latitude_not_null"),
        F.count_if(F.col("longitude").isNull()).alias("longitude_not_null"),
        F.count_if(F.col("timestamp").isNull()).alias("timestamp_not_null"),
        F.count_if(ft.isNotNull() & ~ft.isin(*FLASH_TYPES)).alias("flash_type_check"),
        F.count_if(qf.isNotNull() & ~qf.isin(0, 1, 2)).alias("quality_flag_check"),
    )
    return counts.unpivot([], CONSTRAINT_RULES, "rule", "violations").select(
        "rule", F.col("violations").cast("bigint").alias("violations")
    )


def orphan_state_audit(strikes: DataFrame, shapes: DataFrame) -> DataFrame:
    """Non-null state ids of stored strikes that name no state, with their row counts."""
    ids = shapes.select("state_id")
    orphans = strikes.where(F.col("state_id").isNotNull()).join(ids, "state_id", "left_anti")
    return orphans.groupBy("state_id").agg(F.count(F.lit(1)).alias("rows"))


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values occurring more than once, with their counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")


def unique_key_audit(shapes: DataFrame, master: DataFrame, daily: DataFrame) -> DataFrame:
    """Repeated key values of the state dimension, the master table and the daily table."""
    states = repeated_keys(shapes, ["state_id"]).select(
        F.lit("state_id").alias("key_name"), F.col("state_id").cast("string").alias("key_value"), "occurrences"
    )
    events = repeated_keys(master, ["event_id"]).select(
        F.lit("event_id").alias("key_name"), F.col("event_id").cast("string").alias("key_value"), "occurrences"
    )
    days = repeated_keys(daily, ["strike_date", "state_name"]).select(
        F.lit("strike_date,state_name").alias("key_name"),
        F.concat(F.col("strike_date").cast("string"), F.lit("|"), F.col("state_name")).alias("key_value"),
        "occurrences",
    )
    return states.unionByName(events).unionByName(days)
