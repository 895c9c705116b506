"""Storm alerts: one per state and hour, once enough distinct strikes have arrived.

Landed feed files are read as a stream in order of arrival. Each batch
writes its newly seen strikes and the alerts they raise to new folders, then
publishes both in one step under its batch id. A batch that was published is
skipped when it is replayed; one that stopped earlier is done again from what
the batches before it published. So no alert is lost or raised twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.outcomes import LINE_KEY, distinct_lines, kept_lines
from ..operators.spatial import SpatialIndex, assign_states_two_pass
from ..schema import FEED_SCHEMA
from ..session import cut_lineage
from ..sources.store import VersionedTables

log = logging.getLogger(__name__)

THRESHOLD = 5
GROUP = ["state_id", "hour_start"]
SEEN = "event_id long, received_at timestamp, state_id long, hour_start timestamp"
ALERTS = "state_id long, hour_start timestamp, alerted_at timestamp"


def utc_hour(at):
    """The first instant of an instant's hour in UTC."""
    return F.timestamp_seconds(F.floor(F.unix_micros(at) / 3_600_000_000) * 3600)


def reached(strikes: DataFrame, threshold: int) -> DataFrame:
    """Groups with at least ``threshold`` strikes, and the arrival with which they reached it.

    Only the first arrivals of a group leave a task, however many it has.
    """
    place = F.row_number().over(Window.partitionBy(*GROUP).orderBy("received_at"))
    return strikes.select(*GROUP, "received_at", place.alias("place")).where(F.col("place") <= threshold).where(F.col("place") == threshold).select(*GROUP, F.col("received_at").alias("alerted_at"))


class StormAlerts:
    """The alert stream of one landing folder, with its progress below ``root``."""

    def __init__(self, spark: SparkSession, landing: str, root: str, index: SpatialIndex, threshold: int = THRESHOLD, files_per_batch: int = 1000):
        self.spark, self.landing, self.root, self.index = spark, landing, root.rstrip("/"), index
        self.threshold, self.files_per_batch = threshold, files_per_batch
        self.tables = VersionedTables(spark, self.root)

    def _published(self, name: str, schema: str) -> DataFrame:
        """What all finished batches published under a name."""
        paths = [path for _, path in self.tables.latest(f"{name}/").values()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def process_batch(self, feed: DataFrame, batch_id: int) -> None:
        if f"seen/{batch_id}" in self.tables.latest("seen/"):
            return
        before = self._published("seen", SEEN)
        lines = cut_lineage(distinct_lines(feed))
        first = kept_lines(lines).join(before.select("event_id"), "event_id", "left_anti")
        new = lines.where(F.isnull("errors")).join(first, LINE_KEY, "left_semi")
        placed = assign_states_two_pass(new, self.index)
        seen, alerts = self.tables.new_path("seen"), self.tables.new_path("alerts")
        placed.select("event_id", "received_at", F.col("state_id_new").alias("state_id"), utc_hour(F.col("timestamp")).alias("hour_start")).write.parquet(seen)

        added = self.spark.read.schema(SEEN).parquet(seen).where(F.col("state_id").isNotNull())
        touched = added.select(*GROUP).distinct()
        counted = before.join(touched, GROUP, "left_semi").unionByName(added)
        raised = reached(counted, self.threshold).join(self._published("alerts", ALERTS), GROUP, "left_anti")
        raised.write.parquet(alerts)
        self.tables.publish({f"seen/{batch_id}": seen, f"alerts/{batch_id}": alerts})
        log.info("batch %s: %s new alerts", batch_id, self.spark.read.schema(ALERTS).parquet(alerts).count())

    def alerts(self) -> DataFrame:
        """Every alert raised so far, with its group's count of strikes up to now."""
        counts = self._published("seen", SEEN).where(F.col("state_id").isNotNull()).groupBy(*GROUP).agg(F.count("*").alias("strikes"))
        return self._published("alerts", ALERTS).join(counts, GROUP).select(*GROUP, "strikes", "alerted_at")

    def run_to_end(self, checkpoint: str) -> None:
        """Process every landed file, then stop."""
        stream = (
            self.spark.readStream.schema(FEED_SCHEMA)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(self.landing)
        )
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        writer.trigger(availableNow=True).start().awaitTermination()
