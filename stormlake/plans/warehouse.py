"""The strike warehouse: the strike table and its derived master and daily tables.

Every table is versioned (see ``sources.store.VersionedTables``). Changing
the strike table writes a new year-partitioned version; a refresh recomputes
the master and daily tables beside the published ones and publishes both
together only when their unique keys hold, so readers never see a half
refresh and a failed refresh leaves the previous versions readable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..operators.aggregates import COUNT_COLUMNS, daily_partials
from ..operators.audits import repeated_keys
from ..operators.strikes import master_view
from ..schema import DAILY_COLUMNS, STORE_COLUMNS, STORE_SCHEMA, UNKNOWN_STATE
from ..session import cut_lineage, read_if_present
from ..sources.store import VersionedTables, clustered_write, write_year_partitioned

MASTER_KEY = ["event_id"]
DAILY_KEY = ["strike_date", "state_name"]

REFRESH_SCHEMA = StructType([
    StructField("view", StringType()),
    StructField("status", StringType()),
    StructField("rows", LongType()),
    StructField("repeated_keys", LongType()),
])


def daily_storage(partials: DataFrame) -> DataFrame:
    """Daily rows as stored: published columns, mergeable radiance sums, month partition."""
    return partials.select(
        "strike_date",
        F.coalesce(F.col("raw_name"), F.lit(UNKNOWN_STATE)).alias("state_name"),
        "region",
        F.col("total_strikes").cast("bigint").alias("total_strikes"),
        F.when(F.col("radiance_n") > 0, F.col("radiance_sum").cast("double") / F.col("radiance_n")).alias("avg_radiance"),
        "max_radiance",
        *[F.col(c).cast("bigint").alias(c) for c in COUNT_COLUMNS],
        F.col("radiance_sum").cast("decimal(38,4)").alias("radiance_sum"),
        F.col("radiance_n").cast("bigint").alias("radiance_n"),
        F.lit(-1).cast("bigint").alias("last_batch"),
        (F.year("strike_date") * 100 + F.month("strike_date")).cast("int").alias("strike_month"),
    )


@dataclass
class RefreshResult:
    status: DataFrame
    published: bool
    master_path: str
    daily_path: str


class Warehouse:
    """Versioned strike, master and daily tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = VersionedTables(spark, self.root)

    # strike table -----------------------------------------------------------
    def adopt_strikes(self, path: str) -> None:
        """Publish an existing Parquet strike table as the current version, without copying it."""
        self.tables.publish({"strikes": path, "appended": self.tables.new_path("appended")})

    def strikes(self) -> DataFrame:
        """The current strike table: the published version and what was appended to it."""
        path = self.tables.current_path("strikes")
        if path is None:
            raise ValueError("the warehouse has no strike table yet")
        stored = self.spark.read.parquet(path).select(*STORE_COLUMNS)
        added = self.appended()
        return stored if added is None else stored.unionByName(added)

    def appended(self) -> DataFrame | None:
        """The rows appended to the current version; None before the first append."""
        return read_if_present(lambda: self.spark.read.schema(STORE_SCHEMA).parquet(self.append_path()).select(*STORE_COLUMNS))

    def append_path(self) -> str | None:
        """The year-partitioned folder that takes rows appended to the current version, whose files stay as they are."""
        return self.tables.current_path("appended")

    def index_ids(self) -> None:
        """Write the current strike table's ids as a table of their own, clustered by id.

        Ingests look ids up there: the table is a small part of the strikes'
        bytes, and a batch reads only the files that its ids fall into.
        """
        path = self.tables.new_path("ids")
        clustered_write(self.strikes().select("event_id").distinct(), path, ("event_id",))
        self.tables.publish({"ids": path})

    def ids(self) -> DataFrame:
        """The id table with the ids of strikes appended since it was written, or the strike table if that was replaced since."""
        tables = self.tables.latest("")
        if "ids" not in tables or tables["ids"][0] < tables["strikes"][0]:
            return self.strikes()
        indexed = self.spark.read.parquet(tables["ids"][1])
        added = self.appended()
        return indexed if added is None else indexed.union(added.select("event_id"))

    def write_strikes(self, strikes: DataFrame) -> str:
        """Write a new year-partitioned version of the strike table and publish it."""
        path = self.tables.new_path("strikes")
        write_year_partitioned(strikes.select(*STORE_COLUMNS), path)
        self.adopt_strikes(path)
        return path

    # derived tables ---------------------------------------------------------
    def refresh_views(self, shapes: DataFrame) -> RefreshResult:
        """Recompute master and daily in full; publish both only if their keys are unique.

        The master table is written in order of time, so that the dashboard's
        time ranges read few of its files.
        """
        strikes = self.strikes().select(*STORE_COLUMNS)
        master_path = self.tables.new_path("master")
        clustered_write(master_view(strikes, shapes), master_path, ("timestamp", "event_id"))
        daily_path = self.tables.write(
            "daily", daily_storage(daily_partials(strikes, shapes)), partition_by="strike_month"
        )
        master = self.spark.read.parquet(master_path)
        daily = self.spark.read.parquet(daily_path)
        m_rep = repeated_keys(master, MASTER_KEY).count()
        d_rep = repeated_keys(daily, DAILY_KEY).count()
        ok = m_rep == 0 and d_rep == 0
        m_rows, d_rows = (master.count(), daily.count()) if ok else (None, None)
        if ok:
            self.tables.publish({"master": master_path, "daily": daily_path})
        status = "refreshed" if ok else "failed"
        rows = [("master", status, m_rows, m_rep), ("daily", status, d_rows, d_rep)]
        return RefreshResult(self.spark.createDataFrame(rows, REFRESH_SCHEMA), ok, master_path, daily_path)

    def master(self) -> DataFrame | None:
        return self.tables.current("master")

    def daily(self) -> DataFrame | None:
        """The published daily table in its published columns."""
        d = self._daily_rows()
        return None if d is None else d.select(*DAILY_COLUMNS)

    def _daily_rows(self) -> DataFrame | None:
        """The published daily table as stored: the last full version, with months merged since then in their place."""
        entries = self.tables.latest("daily")
        if "daily" not in entries:
            return None
        version, path = entries.pop("daily")
        merged = {int(name.removeprefix("daily/")): folder for name, (at, folder) in entries.items() if at > version}
        rows = self.spark.read.parquet(path)
        if not merged:
            return rows
        current = [f"{month} {folder}" for month, folder in merged.items()]
        months = self.spark.read.parquet(*sorted(set(merged.values())))
        months = months.where(F.concat_ws(" ", F.col("strike_month").cast("string"), "folder").isin(current)).drop("folder")
        return rows.where(~F.col("strike_month").isin(list(merged))).unionByName(months)

    def merge_daily(self, new_strikes: DataFrame, shapes: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert the daily rows touched by new strikes; other months are not rewritten.

        New strikes are summarised and merged with the stored rows of the months
        they touch. Those months are written beside the published table and then
        published together, so readers see all of the merge or none, and a stop
        at any point loses nothing. With a ``batch_id`` (increasing per batch) the
        merge is idempotent: months already holding that batch are skipped, so
        a replayed batch is not counted twice.
        """
        stored = self._daily_rows()
        if stored is None:
            raise ValueError("the warehouse has no daily table yet")
        tag = -1 if batch_id is None else int(batch_id)
        fresh = daily_storage(daily_partials(new_strikes, shapes)).withColumn("last_batch", F.lit(tag).cast("bigint"))
        months = fresh.select("strike_month").distinct()
        if batch_id is not None:
            done = stored.groupBy("strike_month").agg(F.max("last_batch").alias("_b")).where(F.col("_b") >= tag)
            months = months.join(done, "strike_month", "left_anti")
            fresh = fresh.join(F.broadcast(months), "strike_month", "left_semi")
        months = cut_lineage(months)
        old = stored.join(F.broadcast(months), "strike_month", "left_semi")
        keys = ["strike_date", "state_name", "region", "strike_month"]
        both = old.select(*fresh.columns).unionByName(fresh)
        merged = both.groupBy(*keys).agg(
            F.sum("total_strikes").cast("bigint").alias("total_strikes"),
            F.sum("radiance_sum").cast("decimal(38,4)").alias("radiance_sum"),
            F.sum("radiance_n").cast("bigint").alias("radiance_n"),
            F.max("max_radiance").alias("max_radiance"),
            *[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS],
            F.max("last_batch").alias("last_batch"),
        ).withColumn(
            "avg_radiance",
            F.when(F.col("radiance_n") > 0, F.col("radiance_sum").cast("double") / F.col("radiance_n")),
        ).select(*fresh.columns)
        touched = [row.strike_month for row in months.collect()]
        if touched:
            path = self.tables.new_path("daily-months")
            merged.withColumn("folder", F.lit(path)).write.parquet(path)
            self.tables.publish({f"daily/{month}": path for month in touched})
        return self.daily()
