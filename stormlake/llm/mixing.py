"""Mixing sources to target weights with a low-discrepancy schedule.

The documents of a source are shuffled by a hash, laid end to end as often as
its target asks for, and cut into blocks of equally many words; the last one is
trimmed to the target. The mix has a slot for each block of all sources.

Slot n draws the point n * g, g being the golden ratio's share of all points,
modulo their number. Each source owns a stretch of points as long as its
blocks, so points pass through cumulative weights, and a source's points are
ranked like its blocks. Golden-ratio points fill every stretch evenly as n grows,
so every part of the mix holds each source by its weight; and as no point is
drawn twice, every source gets its whole target, however small it is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import cut_lineage
from .texts import read_documents, word_count

#: Weights of the sources by name, repeating.
WEIGHTS = (5, 2, 1)
#: Size of the mix as a share of all words, and how often a source may be used at most.
SHARE = 1.5
MOST_REPEATS = 2
#: Documents that are put in order together, on average.
PART_ROWS = 1 << 13
GOLDEN = 0.6180339887498949


def golden_step(points: int) -> int:
    """The step nearest to the golden ratio's share of ``points`` that visits every point once."""
    near = round(points * GOLDEN)
    return next(step for away in range(points + 1) for step in (near + away, near - away) if step > 0 and math.gcd(step, points) == 1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` (words in the mix) to ``sizes``, which has source and source_size, one row per source.

    Sources are ordered by code point, null last, and share the mix by weight.
    None gets over ``repeats`` times its size; what is left over goes to the
    others by weight. Sources fill up in the order of size over weight, so the
    full ones come first in that order, and the first that isn't full sets the
    words per weight for itself and all later ones.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = sizes.withColumn("_weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1))
    room = F.col("source_size") * float(repeats)
    by_room = Window.orderBy(F.col("source_size") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum(room).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("source_size").over(everything) * share - full
    leveled = weighted.withColumn("_level", left / F.sum("_weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
    fits = F.when(room >= F.col("_weight") * F.col("_level"), F.col("_level"))
    level = F.coalesce(F.first(fits, ignorenulls=True).over(everything), F.lit(float("inf")))
    return leveled.withColumn("target", F.least(room, F.col("_weight") * level)).drop("_weight", "_level")


def _key(source: Column) -> Column:
    """A source's name as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def mix_sources(docs: DataFrame) -> DataFrame:
    """How many words the mix takes of each row of ``docs`` (doc_id, text, source), and where it comes first.

    Adds size (words; null text: 0), source_size, target (words of the row's
    source in the mix), taken (words taken, repeats counted: at most twice the
    size), first_slot (the slot of the block in which it begins; null if nothing
    is taken) and slots (the same for each time that it is taken). Every row stays, repeated ones
    too. The order within a source is by a hash of
    the row's id and text, so reruns agree. Columns of these names are
    replaced; an empty table gives no rows.
    """
    docs = docs.drop("size", "source_size", "target", "taken", "first_slot", "slots")
    sized = docs.withColumns({"size": word_count(F.col("text")), "_key": _key(F.col("source")), "_order": F.xxhash64(F.col("doc_id").cast("string"), "text")})
    totals = sized.groupBy(F.col("_key").alias("key")).agg(F.first("source").alias("source"), F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = cut_lineage(source_targets(totals).select(F.col("key").alias("_key"), "source_size", "target", "rows"))
    wanted = F.round("target").cast("long")
    words, rows = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    block = max(1, words // max(1, rows))  # about a document, so that the mix is as fine as documents allow
    before = Window.orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    targets = targets.withColumn("_blocks", F.ceil(wanted / block)).withColumn("_first", F.coalesce(F.sum("_blocks").over(before), F.lit(0)))
    slots = max(1, targets.agg(F.sum("_blocks")).first()[0] or 0)
    back = pow(golden_step(slots), -1, slots) if slots > 1 else 0  # from a point to the slot that draws it

    # where each document begins in its source's shuffled order: parts are summed first, so no task sees a whole source
    bits = max(1, (rows // PART_ROWS).bit_length())
    sized = sized.withColumn("_part", F.shiftrightunsigned("_order", 64 - bits))
    parts = sized.groupBy("_key", "_part").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_key", "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_key", "_part").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0))).join(parts, ["_key", "_part"])
    placed = placed.withColumn("_from", F.col("_before") + F.col("_within")).join(broadcast_if_small(targets.drop("rows", "_blocks")), "_key")

    # all documents are taken equally often, but for the first ones of a pass that the mix doesn't finish
    full = F.floor(wanted / F.greatest("source_size", F.lit(1)))
    rest = wanted - full * F.col("source_size")
    taken = full * F.col("size") + F.greatest(F.least(F.col("size"), rest - F.col("_from")), F.lit(0))
    point = lambda time: F.col("_first") + F.floor((F.col("_from") + time * F.col("source_size")) / block)
    slot = lambda time: (point(time).cast("decimal(18,0)") * F.lit(back).cast("decimal(18,0)") % F.lit(slots)).cast("long")
    times = F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)
    mixed = placed.withColumn("taken", taken.cast("long")).withColumn("first_slot", F.when(F.col("taken") > 0, slot(F.lit(0))))
    mixed = mixed.withColumn("slots", F.when(F.col("taken") > 0, F.transform(times, slot)))
    return mixed.select(*docs.columns, "size", "source_size", "target", "taken", "first_slot", "slots")


def run_mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents: words taken of each, with its source's size and target."""
    mixed = mix_sources(read_documents(spark, folder).select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "first_slot")
