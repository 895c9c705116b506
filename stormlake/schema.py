"""Column lists and Spark types of the strike tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The stored strike table, in stored order.
STORE_COLUMNS = [
    "event_id", "latitude", "longitude", "timestamp", "radiance",
    "flash_type", "quality_flag", "state_id", "created_at",
]

STORE_SCHEMA = StructType([
    StructField("event_id", LongType()),
    StructField("latitude", DecimalType(9, 6)),
    StructField("longitude", DecimalType(9, 6)),
    StructField("timestamp", TimestampType()),
    StructField("radiance", DecimalType(10, 4)),
    StructField("flash_type", StringType()),
    StructField("quality_flag", ShortType()),
    StructField("state_id", LongType()),
    StructField("created_at", TimestampType()),
])

# The seven text fields every raw feed line carries, in the order rejects are written.
RAW_FIELDS = ["event_id", "latitude", "longitude", "timestamp", "radiance", "flash_type", "quality_flag"]

FEED_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("received_at", TimestampType()),
    ]
    + [StructField(f, StringType()) for f in RAW_FIELDS]
)

FEED_FILES_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("received_at", TimestampType()),
    StructField("body", StringType()),
])

SHAPES_SCHEMA = StructType([
    StructField("state_id", LongType()),
    StructField("state_name", StringType()),
    StructField("state_code", StringType()),
    StructField("region", StringType()),
    StructField("boundary_wkt", StringType()),
])

POINT = StructType([StructField("x", LongType()), StructField("y", LongType())])
MULTIPOLYGON = ArrayType(ArrayType(ArrayType(POINT)))

# Daily summary columns, in published order.
DAILY_COLUMNS = [
    "strike_date", "state_name", "region", "total_strikes", "avg_radiance", "max_radiance",
    "low_count", "medium_count", "high_count", "cg_count", "ic_count", "cc_count",
]

# Name given to strikes without a known state.
UNKNOWN_STATE = "Ocean/Unknown"
