"""Writers for the strike table and versioned derived tables.

Plain Parquet has neither UPDATE nor materialised views, so every change is
a new version written beside the old one, and readers are switched by
appending one row to a small publish log. A version that fails its checks is
never logged, so readers keep seeing the previous one. Single writer per
table is assumed; a version folder is never overwritten by a plan that reads
it.
"""

from __future__ import annotations

import datetime as _dt
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ..functions.timeparse import utc_year
from ..schema import RAW_FIELDS
from ..session import read_if_present


def with_strike_year(strikes: DataFrame) -> DataFrame:
    """Add strike_year, the calendar year of the event in UTC."""
    return strikes.withColumn("strike_year", utc_year(F.col("timestamp")).cast("int"))


def write_year_partitioned(strikes: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write strikes with one folder per UTC year, time-ordered inside each folder.

    Rows are range-partitioned on (timestamp, event_id) rather than hashed
    by year: a hot year is cut into many tasks by sampled quantiles (ties on
    one instant are split by id), each task holds one contiguous time range
    and so writes into only one or two year folders, and every file covers
    a narrow time span whose Parquet statistics let time filters skip it.
    Without an explicit count, adaptive execution sizes the partitions.
    """
    (
        with_strike_year(strikes)
        .repartitionByRange("timestamp", "event_id")
        .sortWithinPartitions("strike_year", "timestamp", "event_id")
        .write.mode(mode)
        .partitionBy("strike_year")
        .parquet(path)
    )


def append_year_partitioned(strikes: DataFrame, path: str) -> None:
    """Append strikes to a year-partitioned table without touching stored files."""
    write_year_partitioned(strikes, path, mode="append")


def read_year_partitioned(spark: SparkSession, path: str, columns=None) -> DataFrame:
    """Read a year-partitioned strike table; strike_year comes back as an int column."""
    df = spark.read.parquet(path)
    df = df.withColumn("strike_year", F.col("strike_year").cast("int"))
    if columns is not None:
        df = df.select(*columns)
    return df


def clustered_write(
    strikes: DataFrame,
    path: str,
    sort_columns=("timestamp", "state_id"),
    files: int | None = None,
    partition_by: str | None = None,
) -> None:
    """Rewrite a table range-partitioned and sorted on its filter columns.

    Files then hold disjoint, ordered ranges of the sort columns, so the
    Parquet min/max statistics let time and state filters skip whole files
    and row groups. Without ``files``, adaptive execution sizes the files by
    the bytes that really are written.
    With ``partition_by`` (e.g. ``strike_year``) the output also gets one
    folder per value; since each task holds one contiguous range, a folder
    receives files from only the few tasks whose range reaches into it.
    """
    ranges = strikes.repartitionByRange(files, *sort_columns) if files else strikes.repartitionByRange(*sort_columns)
    writer = (
        ranges
        .sortWithinPartitions(*sort_columns)
        .write.mode("errorifexists")
    )
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_rejects(rejects: DataFrame, path: str) -> bool:
    """Write rejected lines as CSV with a header; write nothing when there are none.

    Fields are the exact received text (null written as empty), then
    ``_errors``. White space is kept: Spark's CSV writer would otherwise trim
    it. Returns whether a file was written.
    """
    out = rejects.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in RAW_FIELDS], F.col("errors").alias("_errors"))
    if out.isEmpty():
        return False
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("quoteAll", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("lineSep", "\n")
        .csv(path)
    )
    return True


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Read a reject folder back as text columns."""
    schema = StructType([StructField(c, StringType()) for c in RAW_FIELDS + ["_errors"]])
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("nullValue", None)
        .csv(path)
        .select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in RAW_FIELDS + ["_errors"]])
    )


_LOG_SCHEMA = StructType([
    StructField("version", LongType()),
    StructField("name", StringType()),
    StructField("path", StringType()),
    StructField("published_at", TimestampType()),
])


def listed(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A few rows of the driver as a DataFrame; unlike plain tuples, Arrow columns need no Python worker to read them."""
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return spark.createDataFrame(pa.Table.from_arrays([pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(columns, schema, strict=True)], schema.names), schema)


class VersionedTables:
    """A set of named tables whose versions are published together.

    ``write`` puts a candidate beside the published versions; ``publish``
    appends one log row per name under a single new version number, so
    readers switch all names at once; ``current`` reads the latest published
    version of a name.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_publish_log"

    def new_path(self, name: str) -> str:
        return f"{self.root}/{name}/v-{uuid.uuid4().hex[:16]}"

    def write(self, name: str, df: DataFrame, partition_by=None) -> str:
        path = self.new_path(name)
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(path)
        return path

    def _log(self) -> DataFrame | None:
        return read_if_present(lambda: self.spark.read.schema(_LOG_SCHEMA).json(self.log_path))

    def latest_version(self) -> int:
        log = self._log()
        if log is None:
            return 0
        v = log.agg(F.max("version")).first()[0]
        return int(v) if v is not None else 0

    def publish(self, paths: dict[str, str]) -> int:
        """Switch readers of every named table to the given paths in one step."""
        version = self.latest_version() + 1
        now = _dt.datetime.now(_dt.timezone.utc)
        rows = [(version, name, path, now) for name, path in paths.items()]
        listed(self.spark, rows, _LOG_SCHEMA).coalesce(1).write.mode("append").json(self.log_path)
        return version

    def current_path(self, name: str) -> str | None:
        log = self._log()
        if log is None:
            return None
        row = log.where(F.col("name") == name).orderBy(F.desc("version")).select("path").first()
        return row[0] if row else None

    def latest(self, prefix: str) -> dict[str, tuple[int, str]]:
        """Version and path of the latest entry of each name that starts with ``prefix``."""
        log = self._log()
        if log is None:
            return {}
        last = log.where(F.col("name").startswith(prefix)).groupBy("name").agg(F.max(F.struct("version", "path")).alias("last"))
        return {row.name: (row.last.version, row.last.path) for row in last.collect()}

    def current(self, name: str) -> DataFrame | None:
        path = self.current_path(name)
        return None if path is None else self.spark.read.parquet(path)

