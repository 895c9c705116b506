"""Ingest outcomes: which feed lines are inserted, duplicates or rejected.

Rules: a line with errors is *rejected*. A valid line is *duplicate* when its
id is already stored, or when it is not the kept line of its id; the kept
line is the earliest valid arrival (smallest ``received_at``, then
``source_file``, then ``line_no``), and of exact repeated copies of it only
one occurrence is inserted.

Plan shape, chosen so that no key can pile up in one task:

* copies of a line (same file and line number) collapse in a ``groupBy``
  whose partial aggregation runs before the shuffle, keeping a copy count;
* the kept line per id is a ``min(struct(...))`` aggregate, again partial
  before the shuffle, so one id holding a third of all lines costs one
  partial row per map task;
* stored ids are never shuffled: the batch's ids (one row per id) go to the
  tasks that scan the stored ones, which read only the id ranges of the batch;
* the flag of the kept line of each id is joined back on the full line key
  (id, arrival, file, line), which is unique, so the join cannot skew.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.intensity import intensity_class, micro
from ..functions.timeparse import bound_literal, utc_year
from ..schema import RAW_FIELDS
from ..session import cut_lineage
from .joins import broadcast_if_small
from .validate import DEFAULT_BOX, Box, conformed_columns, validate

#: Id ranges of a batch that its lookup asks for.
MOST_RANGES = 32
LINE_KEY = ["event_id", "received_at", "source_file", "line_no"]
TYPED = ["event_id", "latitude", "longitude", "timestamp", "radiance", "flash_type", "quality_flag"]


def validated_lines(feed: DataFrame, box: Box = DEFAULT_BOX, keep_rejected_text: bool = False) -> DataFrame:
    """One row per feed line occurrence: line key, errors and conformed values of valid lines.

    With ``keep_rejected_text`` the seven raw fields are kept for rejected
    lines only (null for valid ones), so one validation pass can feed both
    the outcomes and the reject file.
    """
    v = validate(feed, box)
    valid = F.col("errors").isNull()
    typed = [F.when(valid, c).alias(n) for n, c in zip(TYPED, conformed_columns())]
    raw = [F.when(~valid, F.col(c)).alias(f"raw_{c}") for c in RAW_FIELDS] if keep_rejected_text else []
    return v.select("source_file", "line_no", "received_at", "errors", *typed, *raw)


def rejected_from_validated(validated: DataFrame) -> DataFrame:
    """Rejected lines with their exact received text, from ``validated_lines(..., keep_rejected_text=True)``."""
    return validated.where(F.col("errors").isNotNull()).select(
        "source_file", "line_no", *[F.col(f"raw_{c}").alias(c) for c in RAW_FIELDS], "errors"
    )


def collapse_copies(validated: DataFrame) -> DataFrame:
    """One row per distinct line with its copy count (copies of a line are identical)."""
    cols = validated.select("source_file", "line_no", "received_at", "errors", *TYPED)
    return cols.groupBy(*cols.columns).agg(F.count(F.lit(1)).alias("copies"))


def distinct_lines(feed: DataFrame, box: Box = DEFAULT_BOX) -> DataFrame:
    """One row per distinct feed line with its copy count, errors and conformed values."""
    return collapse_copies(validated_lines(feed, box))


def id_ranges(ids: DataFrame) -> list[tuple[int, int]]:
    """Up to ``MOST_RANGES`` ranges that hold all of ``ids`` (event_id), from equal shares of their span."""
    low, high = ids.agg(F.min("event_id"), F.max("event_id")).first()
    if low is None:
        return []
    width = F.lit((high - low) // MOST_RANGES + 1).cast("decimal(20,0)")
    share = ((F.col("event_id").cast("decimal(20,0)") - F.lit(low)) / width).cast("int")
    found = ids.groupBy(share.alias("share")).agg(F.min("event_id").alias("low"), F.max("event_id").alias("high"))
    return sorted((row.low, row.high) for row in found.collect())


def known_ids(ids: DataFrame, store: DataFrame) -> DataFrame:
    """Those of ``ids`` (event_id, materialised, one row per id) that ``store`` holds, each once.

    ``store`` is the strike table or its id table. Its scan is bounded by the
    ranges of ``ids``, so files clustered by id are passed over.
    """
    ids = ids.select("event_id")
    bounds = [F.col("event_id").between(low, high) for low, high in id_ranges(ids)]
    stored = store.select("event_id").where(reduce(or_, bounds, F.lit(False)))
    return stored.join(broadcast_if_small(ids), "event_id", "left_semi").distinct()


def kept_lines(lines: DataFrame) -> DataFrame:
    """The earliest valid arrival of each id, as its full line key."""
    valid = lines.where(F.col("errors").isNull())
    first = valid.groupBy("event_id").agg(
        F.min(F.struct("received_at", "source_file", "line_no")).alias("k")
    )
    return first.select("event_id", "k.received_at", "k.source_file", "k.line_no")


def line_outcomes(feed: DataFrame, store: DataFrame, box: Box = DEFAULT_BOX) -> DataFrame:
    """Distinct feed lines with copy counts and per-outcome counts.

    ``inserted`` is 1 for the one occurrence that is appended, ``duplicates``
    and ``rejected`` count the remaining occurrences of the line. The checked
    lines are materialised, so each is parsed once.
    """
    return outcomes_of_lines(cut_lineage(distinct_lines(feed, box)), store)


def outcomes_of_lines(lines: DataFrame, store: DataFrame) -> DataFrame:
    """Outcome counts for distinct lines from ``collapse_copies``."""
    kept = cut_lineage(kept_lines(lines))
    new = kept.join(known_ids(kept, store), "event_id", "left_anti").withColumn("_new", F.lit(True))
    flagged = lines.join(new, LINE_KEY, "left")
    rejected = F.col("errors").isNotNull()
    is_new = F.coalesce(F.col("_new"), F.lit(False))
    return flagged.select(
        *lines.columns,
        F.when(rejected, F.col("copies")).otherwise(F.lit(0)).alias("rejected"),
        F.when(~rejected & is_new, F.lit(1)).otherwise(F.lit(0)).alias("inserted"),
        F.when(rejected, F.lit(0))
        .when(is_new, F.col("copies") - 1)
        .otherwise(F.col("copies"))
        .alias("duplicates"),
    )


def feed_outcomes(outcomes: DataFrame) -> DataFrame:
    """One row per feed line occurrence with its outcome."""
    occ = outcomes.select(
        "source_file", "line_no", "inserted", "rejected",
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_i"),
    )
    outcome = (
        F.when(F.col("rejected") > 0, F.lit("rejected"))
        .when((F.col("inserted") == 1) & (F.col("_i") == 1), F.lit("inserted"))
        .otherwise(F.lit("duplicate"))
    )
    return occ.select("source_file", "line_no", outcome.alias("outcome"))


def ingest_stats(outcomes: DataFrame) -> DataFrame:
    """Run counters: total = inserted + duplicates + rejected."""
    return outcomes.agg(
        F.sum("copies").cast("bigint").alias("total"),
        F.sum("inserted").cast("bigint").alias("inserted"),
        F.sum("duplicates").cast("bigint").alias("duplicates"),
        F.sum("rejected").cast("bigint").alias("rejected"),
    ).select(*[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("total", "inserted", "duplicates", "rejected")])


def ingest_running_totals(outcomes: DataFrame) -> DataFrame:
    """Per-file outcome counts in arrival order with cumulative totals.

    The cumulative window runs over the per-file result (one row per file),
    not over feed lines.
    """
    from pyspark.sql import Window

    per_file = outcomes.groupBy("source_file").agg(
        F.min("received_at").alias("received_at"),
        F.sum("inserted").cast("bigint").alias("inserted"),
        F.sum("duplicates").cast("bigint").alias("duplicates"),
        F.sum("rejected").cast("bigint").alias("rejected"),
    )
    order = Window.orderBy("received_at", "source_file")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_file.select(
        "source_file",
        F.row_number().over(order).cast("bigint").alias("seq"),
        "received_at", "inserted", "duplicates", "rejected",
        F.sum("inserted").over(running).cast("bigint").alias("cum_inserted"),
        F.sum("duplicates").over(running).cast("bigint").alias("cum_duplicates"),
        F.sum("rejected").over(running).cast("bigint").alias("cum_rejected"),
    )


def new_strikes(outcomes: DataFrame, loaded_at) -> DataFrame:
    """Rows to append: one per inserted line, in stored form with a null state."""
    ins = outcomes.where(F.col("inserted") == 1)
    return ins.select(
        "event_id", "source_file", "line_no", "latitude", "longitude", "timestamp",
        "radiance", "flash_type", "quality_flag",
        bound_literal(loaded_at).alias("created_at"),
    )


def with_ingest_columns(rows: DataFrame) -> DataFrame:
    """Appended rows with state, intensity, point and UTC-year columns."""
    return rows.select(
        "event_id", "latitude", "longitude", "timestamp", "radiance", "flash_type", "quality_flag",
        F.lit(None).cast("bigint").alias("state_id"),
        "created_at",
        intensity_class(F.col("radiance")).alias("intensity_category"),
        micro(F.col("longitude")).alias("geom_x"),
        micro(F.col("latitude")).alias("geom_y"),
        utc_year(F.col("timestamp")).alias("strike_year"),
    )


def existing_ids(feed: DataFrame, store: DataFrame, box: Box = DEFAULT_BOX) -> DataFrame:
    """Distinct ids of valid feed lines that are already stored."""
    v = validate(feed, box).where(F.col("errors").isNull())
    return known_ids(cut_lineage(v.select(F.col("_id").alias("event_id")).distinct()), store)


def repeated_feed_ids(feed: DataFrame, store: DataFrame, box: Box = DEFAULT_BOX) -> DataFrame:
    """Ids on two or more valid lines, with their count of differing versions and stored flag."""
    lines = distinct_lines(feed, box).where(F.col("errors").isNull())
    per_version = lines.groupBy(*TYPED).agg(F.sum("copies").alias("n"))
    per_id = per_version.groupBy("event_id").agg(
        F.sum("n").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
    ).where(F.col("occurrences") >= 2)
    per_id = cut_lineage(per_id)
    stored = known_ids(per_id, store).withColumn("stored", F.lit(True))
    return per_id.join(stored, "event_id", "left").select(
        "event_id", "occurrences", "versions", F.coalesce(F.col("stored"), F.lit(False)).alias("stored")
    )
