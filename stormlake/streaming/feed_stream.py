"""Structured Streaming ingest of landed feed files.

Feed files land as Parquet files of raw feed lines in one folder. A file
stream with ``foreachBatch`` runs the batch ingest on each micro-batch:
ids are checked against everything stored (no watermark, so no id is ever
forgotten and late events of any age are accepted), new rows are appended
by UTC year, rejects and counters are written per batch, and optionally the
daily table is upserted for the days the batch touched.

Restarts: the stream's checkpoint records which files each batch took, and
each batch is made safe to replay:

* the batch's new rows are decided once and recorded under the batch id
  (a replay reuses the record instead of re-deciding against a store that
  may already hold them);
* the append of a replayed batch skips rows whose ids are already stored, so
  a replay after a committed append adds nothing;
* the daily upsert is stamped with the batch id and skips months that
  already hold it.

So the end state after any number of stops and restarts is the one of a
single batch run over the same files in arrival order.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.outcomes import (
    collapse_copies,
    ingest_stats,
    known_ids,
    new_strikes,
    outcomes_of_lines,
    rejected_from_validated,
    validated_lines,
    with_ingest_columns,
)
from ..plans.warehouse import Warehouse
from ..schema import FEED_SCHEMA, STORE_COLUMNS
from ..session import cut_lineage, read_if_present
from ..sources.store import append_year_partitioned, write_rejects

log = logging.getLogger(__name__)


def _committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` has committed (its success marker exists)."""
    return read_if_present(lambda: spark.read.text(f"{path}/_SUCCESS")) is not None


class FeedStream:
    """Streaming ingest of a landing folder into a warehouse's strike table."""

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        warehouse: Warehouse,
        loaded_at,
        shapes: DataFrame | None = None,
        files_per_batch: int = 1,
    ):
        self.spark = spark
        self.landing = landing
        self.warehouse = warehouse
        self.loaded_at = loaded_at
        self.shapes = shapes
        self.files_per_batch = files_per_batch
        self.progress = f"{warehouse.root}/_stream"

    def batch_rows_path(self, batch_id: int) -> str:
        return f"{self.progress}/appended/batch={batch_id}"

    def appended(self) -> DataFrame:
        """Every row appended by the stream so far."""
        return self.spark.read.parquet(f"{self.progress}/appended").drop("batch")

    def counters(self) -> DataFrame:
        """Per-batch counters: total, inserted, duplicates, rejected."""
        return self.spark.read.parquet(f"{self.progress}/counters")

    def process_batch(self, feed: DataFrame, batch_id: int) -> None:
        spark, wh = self.spark, self.warehouse
        rows_path = self.batch_rows_path(batch_id)
        replayed = _committed(spark, rows_path)
        if not replayed:
            validated = cut_lineage(validated_lines(feed, keep_rejected_text=True))
            outcomes = cut_lineage(outcomes_of_lines(collapse_copies(validated), wh.ids()))
            rows = with_ingest_columns(new_strikes(outcomes, self.loaded_at))
            rejects = f"{self.progress}/rejects/batch={batch_id}"
            if not _committed(spark, rejects):
                write_rejects(rejected_from_validated(validated), rejects)
            (
                ingest_stats(outcomes).withColumn("batch", F.lit(batch_id).cast("bigint"))
                .write.mode("overwrite").parquet(f"{self.progress}/counters/batch={batch_id}")
            )
            rows.write.mode("overwrite").parquet(rows_path)  # last: it marks the batch as decided and reported
        rows = spark.read.parquet(rows_path)
        # Rows decided just now are new; only a replay may have appended them already.
        pending = cut_lineage(rows.join(known_ids(rows, wh.ids()), "event_id", "left_anti")) if replayed else rows
        if not pending.isEmpty():
            append_year_partitioned(pending.select(*STORE_COLUMNS), wh.append_path())
        if self.shapes is not None:
            wh.merge_daily(rows.select(*STORE_COLUMNS), self.shapes, batch_id)
        log.info("stream batch %s committed", batch_id)

    def start(self, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        stream = (
            self.spark.readStream.schema(FEED_SCHEMA)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(self.landing)
        )
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def run_to_end(self, checkpoint: str) -> None:
        """Process every landed file, then stop."""
        q = self.start(checkpoint, available_now=True)
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
