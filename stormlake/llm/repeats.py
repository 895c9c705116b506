"""Removal of passages that occur more than once anywhere in a corpus, exact to the byte.

Every stretch of 200 bytes is a window. A window's anchor is the piece of 64
bytes in it with the least hash, so equal windows have equal anchors, at the
same place. Windows with one anchor are next to each other: together they are
a span of text.

1. Tasks list anchors and spans as hashes. Anchors that occur once are done.
2. Of all equal spans one is fetched, with its number of copies. Spans are
   gathered by anchor, so all windows that could be equal meet in one task.
3. There, spans form shards. Each shard's suffixes are sorted, which gives its
   Burrows-Wheeler transform, over an alphabet of 40-byte blocks. The
   transforms are merged: the interleaving of the shards starts as one block
   of suffixes and is refined by one symbol per round, by a stable sort of the
   transforms' symbols. After five rounds, suffixes in the same block share a
   prefix of 200 bytes. No suffix is compared with one of another shard.
4. Blocks with two or more suffixes, copies counted, are repeated windows;
   their bytes are removed wherever their span occurs.

An anchor can stand in millions of different spans, such as a common line with
other text around it. They would not fit in one task, so the windows of such a
crowded anchor are not merged but grouped by a hash of all their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import cut_lineage
from .texts import SLICE_BYTES, mix, read_documents, repeated, slices, text_bytes

LENGTH = 200
ANCHOR = 64
BLOCK = 40
#: Bytes of spans in a shard, and in the shards that are merged together; an anchor's spans always are.
SHARD_BYTES = 1 << 16
MERGE_BYTES = 1 << 18
#: Most different spans of an anchor that are merged in one task; they take about a megabyte.
MOST_SPANS = 1 << 12
#: Entries, of 64 bits each, of the bitmap that tells which texts a join needs.
KEY_SLOTS = 1 << 18

_PLACE_BITS = np.uint64(28)
_PLACE = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = []


class Rolling:
    """Hashes of any stretch of some bytes, from sums of a polynomial modulo 2^64."""

    def __init__(self, data: np.ndarray) -> None:
        n = len(data) + 1
        if not _powers or len(_powers[0]) < n:
            _powers[:] = [np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n, base, np.uint64)))) for base in (_BASE, _INVERSE)]
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTES[data] * _powers[0][: n - 1], out=self.sums[1:])

    def all(self, length: int) -> np.ndarray:
        """Hash of the stretch of ``length`` bytes at every place."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * _powers[1][:n])

    def some(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _powers[1][starts] + (ends - starts).astype(np.uint64))


def find_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, anchor hash, span hash, first byte and end of each span of texts that lie end to end."""
    rolling = Rolling(data)
    anchors = rolling.all(ANCHOR)
    least = (anchors & ~_PLACE) | np.arange(len(anchors), dtype=np.uint64)
    width, want = 1, LENGTH - ANCHOR + 1
    while width < want:
        step = min(width, want - width)
        least = np.minimum(least[: len(least) - step], least[step:]) if len(least) > step else least[:0]
        width += step
    texts = np.flatnonzero(np.diff(at) >= LENGTH)
    counts = np.diff(at)[texts] - LENGTH + 1
    text = np.repeat(texts, counts)
    window = np.arange(int(counts.sum())) + np.repeat(at[texts] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    place = (least[window] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate((np.ones(min(len(place), 1), bool), (place[1:] != place[:-1]) | (text[1:] != text[:-1]))))
    last = np.append(first[1:], len(place))[: len(first)] - 1
    start, end = window[first], window[last] + LENGTH
    return text[first], anchors[place[first]], rolling.some(start, end), start, end


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges, in the order of their starts, with those that touch or overlap made one."""
    if not len(starts):
        return starts, ends
    reach = np.maximum.accumulate(ends)
    fresh = np.flatnonzero(np.concatenate(([True], starts[1:] > reach[:-1])))
    return starts[fresh], reach[np.append(fresh[1:], len(starts)) - 1]


def _list_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per span; spans that a text repeats give one row, and rows with copies 0 for the bytes they cover."""
    for batch in slices(batches, "text"):
        data, at = text_bytes(batch.column("text"))
        keys = np.asarray(batch.column("key"))
        text, anchor, span, start, end = find_spans(data, at)
        again, more = repeated(anchor ^ mix(span), text)
        known = np.flatnonzero(again)
        wide = text[known] * LENGTH  # keeps ranges of different texts apart
        from_, to = merged(start[known] + wide, end[known] + wide)
        own = text[known][np.searchsorted(start[known] + wide, from_)]
        once = ~more
        begin = np.concatenate((start[once] - at[text[once]], from_ - own * LENGTH - at[own]))
        stop = np.concatenate((end[once] - at[text[once]], to - own * LENGTH - at[own]))
        columns = [
            np.concatenate((anchor[once], mix(keys[own].view(np.uint64) + from_.astype(np.uint64)))).view(np.int64),
            np.concatenate((span[once], np.zeros(len(own), np.uint64))).view(np.int64),
            np.concatenate((1 + again[once].astype(np.int32), np.zeros(len(own), np.int32))),
            np.concatenate((keys[text[once]], keys[own])),
            begin.astype(np.int32),
            stop.astype(np.int32),
        ]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["anchor", "span", "copies", "key", "start", "end"])


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the spans that each text was chosen for."""
    for batch in slices(batches, "text"):
        data, at = text_bytes(batch.column("text"))
        raw, wanted = data.tobytes(), batch.column("spans")
        row = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(wanted.offsets)))
        spans = wanted.flatten()
        start, end = np.asarray(spans.field("start")) + at[row], np.asarray(spans.field("end")) + at[row]
        pieces = pa.array([raw[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)], pa.binary())
        yield pa.RecordBatch.from_arrays([spans.field("anchor"), spans.field("span"), spans.field("copies"), pieces], ["anchor", "span", "copies", "bytes"])


def _list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per window of the spans that each text was chosen for: its hash and its place in the span."""
    for batch in slices(batches, "text", SLICE_BYTES >> 3):
        data, at = text_bytes(batch.column("text"))
        wanted = batch.column("spans")
        row = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(wanted.offsets)))
        spans = wanted.flatten()
        start, end = (np.asarray(spans.field(name)) + at[row] for name in ("start", "end"))
        counts = end - start - LENGTH + 1
        own = np.repeat(np.arange(len(spans)), counts)
        place = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
        hashes = Rolling(data).all(LENGTH)[start[own] + place].view(np.int64)
        arrays = [spans.field(name).take(pa.array(own)) for name in ("anchor", "span", "copies")]
        yield pa.RecordBatch.from_arrays([*arrays, pa.array(place.astype(np.int32)), pa.array(hashes)], ["anchor", "span", "copies", "place", "window"])


def stable_sort(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted symbols and their stable order; their low 28 bits are 0 and hold the place meanwhile."""
    both = np.sort(symbols | np.arange(len(symbols), dtype=np.uint64))
    order = (both & _PLACE).view(np.int64)
    return both & ~_PLACE, order


class Shard:
    """Spans' suffixes as strings of 40-byte symbols: their sorted order and Burrows-Wheeler transform.

    A suffix goes on 40 bytes later, so a span holds 40 interleaved strings.
    Symbol 0 ends a string.
    """

    def __init__(self, spans: list[bytes]) -> None:
        lengths = np.fromiter(map(len, spans), np.int64, len(spans)) + 1  # with the place after the last byte
        first = np.concatenate(([0], np.cumsum(lengths)))
        data = np.frombuffer(b"".join(span + b"\n" for span in spans), np.uint8)
        symbols = np.zeros(len(data) + LENGTH, np.uint64)
        hashes = (Rolling(data).all(BLOCK) | (_PLACE + np.uint64(1))) & ~_PLACE
        symbols[: len(hashes)] = hashes
        self.owner = np.repeat(np.arange(len(spans)), lengths)
        left = first[self.owner + 1] - 1 - np.arange(len(data))
        symbols[: len(data)][left < BLOCK] = 0
        self.order = np.arange(len(data))
        for at in reversed(range(0, LENGTH, BLOCK)):
            later = self.order + at
            self.order = self.order[stable_sort(np.where(left[self.order] >= at, symbols[later], 0))[1]]
        before = self.order - BLOCK
        inside = before >= first[self.owner[self.order]]
        self.transform = np.where(inside, symbols[before], 0)
        self.place = np.arange(len(data)) - first[self.owner]
        self.whole = left >= LENGTH


def merge(shards: list[Shard]) -> list[np.ndarray]:
    """The block of each suffix, in the order of its shard: suffixes in one block share their first 200 bytes.

    Only the transforms are read. Blocks of suffixes that are shorter mean nothing.
    """
    source = np.repeat(np.arange(len(shards), dtype=np.uint16), [len(shard.transform) for shard in shards])
    transforms = np.concatenate([shard.transform for shard in shards])
    block = np.zeros(len(source), np.int32)
    for _ in range(LENGTH // BLOCK):
        symbols = np.empty(len(source), np.uint64)
        symbols[np.argsort(source, kind="stable")] = transforms  # each shard's next symbols, in its order
        symbols, order = stable_sort(symbols)
        source, block = source[order], np.where(symbols == 0, 0, block[order])
        fresh = np.ones(len(source), bool)
        fresh[1:] = (symbols[1:] != symbols[:-1]) | (block[1:] != block[:-1])
        block = np.cumsum(fresh, dtype=np.int32)
    return [block[source == n] for n in range(len(shards))]


def repeated_ranges(spans: list[bytes], copies: np.ndarray) -> list[list[tuple[int, int]]]:
    """For each span, the ranges of its bytes that repeated windows cover."""
    shards, ends, held = [], [0], 0
    for n, span in enumerate(spans):
        held += len(span)
        if held >= SHARD_BYTES or n == len(spans) - 1:
            shards.append(Shard(spans[ends[-1] : n + 1]))
            ends.append(n + 1)
            held = 0
    blocks = merge(shards)
    windows = [shard.whole[shard.order] for shard in shards]
    weights = [copies[begin + shard.owner[shard.order]] * whole for shard, whole, begin in zip(shards, windows, ends, strict=False)]
    total = np.bincount(np.concatenate(blocks), np.concatenate(weights))
    found: list[list[tuple[int, int]]] = [[] for _ in spans]
    for shard, block, whole, begin in zip(shards, blocks, windows, ends, strict=False):
        at = np.sort(shard.order[whole & (total[block] >= 2)])
        owner, place = shard.owner[at], shard.place[at]
        apart = np.flatnonzero((np.diff(at) > 1) | (np.diff(owner) > 0)) + 1  # a gap of under 200 closes below
        firsts, lasts = np.concatenate(([0], apart)), np.append(apart, len(at)) - 1
        for a, b in zip(firsts.tolist(), lasts.tolist(), strict=True) if len(at) else ():
            ranges = found[begin + int(owner[a])]
            start, end = int(place[a]), int(place[b]) + LENGTH
            if ranges and start <= ranges[-1][1]:
                start = ranges.pop()[0]
            ranges.append((start, end))
    return found


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the transforms of all spans of some anchors at a time; rows come in the order of anchors."""
    kind = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))

    def judge(table: pa.Table) -> pa.RecordBatch:
        ranges = repeated_ranges(table.column("bytes").to_pylist(), np.asarray(table.column("copies")))
        ranges = pa.array([[{"from": a, "to": b} for a, b in own] for own in ranges], kind)
        return pa.RecordBatch.from_arrays([*(table.column(name).combine_chunks() for name in ("anchor", "span")), ranges], ["anchor", "span", "ranges"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(piece.nbytes for piece in held) < MERGE_BYTES:
            continue
        table = pa.Table.from_batches(held)
        anchors = np.asarray(table.column("anchor"))
        starts = np.append(np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1]))), len(anchors))
        size, row = table.nbytes / len(anchors), 0
        while True:
            end = starts[np.searchsorted(starts, row + max(1, int(MERGE_BYTES / size)))] if row + MERGE_BYTES / size < starts[-2] else starts[-2]
            if end <= row:
                break
            yield judge(table.slice(row, end - row))
            row = int(end)
        held = table.slice(row).combine_chunks().to_batches()  # the last anchor may go on in the next batch
    if held:
        yield judge(pa.Table.from_batches(held))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the covered bytes of each text."""
    for batch in slices(batches, "text"):
        rows = []
        data, at = text_bytes(batch.column("text"))
        raw = data.tobytes()
        for begin, stop, ranges in zip(at[:-1].tolist(), at[1:].tolist(), batch.column("ranges"), strict=True):
            text, kept, done, removed, spans = raw[begin:stop], hashlib.sha256(), 0, 0, 0
            parts = []
            if ranges.is_valid and len(ranges):
                starts, ends = (np.asarray(ranges.values.field(name)) for name in ("from", "to"))
                order = np.argsort(starts, kind="stable")
                for a, b in zip(*(x.tolist() for x in merged(starts[order], ends[order])), strict=True):
                    parts.append(text[done:a])
                    done, removed, spans = b, removed + b - a, spans + 1
            parts.append(text[done:])
            kept = b"".join(parts)
            rows.append((len(text), removed, spans, hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*rows, strict=True))
        arrays = [batch.column("doc_id"), *(pa.array(column, pa.int64()) for column in columns[:3]), pa.array(columns[3]), pa.array(columns[4], pa.binary())]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _may_have(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``may``: false for texts whose key isn't among ``keys``, true for all others and a few of these.

    A bitmap of fixed size stands for the keys, so it can be broadcast at any
    number of them, and texts that a join would drop needn't be shuffled for it.
    """
    slot = lambda: F.col("key").bitwiseAND(F.lit(KEY_SLOTS - 1)).alias("slot")
    bit = lambda: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned("key", 58).cast("int"))
    slots = keys.groupBy(slot()).agg(F.bit_or(bit()).alias("bits"))
    marked = texts.withColumn("slot", slot()).join(F.broadcast(slots), "slot", "left")
    return marked.withColumn("may", F.coalesce(F.col("bits").bitwiseAND(bit()) != 0, F.lit(False))).drop("slot", "bits")


def _chosen(spans: DataFrame) -> DataFrame:
    """The spans to look at in each text."""
    return spans.groupBy("key").agg(F.collect_list(F.struct("anchor", "span", F.col("all").alias("copies"), "start", "end")).alias("spans"))


def _judge_crowded(texts: DataFrame) -> DataFrame:
    """Ranges of repeated windows in the spans of crowded anchors, from texts with the spans to look at.

    A span's windows all hold its anchor, so the repeated ones overlap and make one range.
    """
    windows = cut_lineage(texts.mapInArrow(_list_windows, "anchor long, span long, copies int, place int, window long"))
    again = windows.groupBy("anchor", "window").agg(F.sum("copies").alias("all")).where("all > 1").select("anchor", "window")
    places = windows.join(again, ["anchor", "window"]).groupBy("anchor", "span").agg(F.min("place").alias("from"), (F.max("place") + LENGTH).alias("to"))
    return places.select("anchor", "span", F.array(F.struct("from", "to")).alias("ranges"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove each byte of ``docs`` (doc_id, text) in a 200-byte string that also starts elsewhere, in any document.

    Gives doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 and
    kept (the remaining bytes; a character may be cut). All copies go, none is
    kept. Repeated rows are copies of each other. A null text counts as empty,
    and texts under 200 bytes stay as they are.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64(F.col("doc_id").cast("string"), "text"))
    listed = docs.select("key", "text").mapInArrow(_list_spans, "anchor long, span long, copies int, key long, start int, end int")
    by_anchor, by_span = Window.partitionBy("anchor"), Window.partitionBy("anchor", "span")
    shared = listed.repartition("anchor").withColumn("total", F.sum("copies").over(by_anchor)).where("total > 1 or copies = 0")
    counted = shared.withColumn("all", F.least(F.sum("copies").over(by_span), F.lit(2)).cast("int"))
    shared = cut_lineage(counted.withColumn("turn", F.row_number().over(by_span.orderBy("key", "start"))).drop("total"))

    firsts = shared.where("turn = 1 and copies > 0")
    crowded = cut_lineage(firsts.groupBy("anchor").agg(F.count("*").alias("spans")).where(F.col("spans") > MOST_SPANS).select("anchor"))
    some_crowded = not crowded.isEmpty()
    if some_crowded:
        crowded = broadcast_if_small(crowded)
    chosen = _chosen(firsts.join(crowded, "anchor", "left_anti") if some_crowded else firsts)
    wanted = _may_have(docs.drop("doc_id"), firsts.select("key")).where("may")
    texts = wanted.join(chosen, "key").select("text", "spans")
    fetched = texts.mapInArrow(_fetch, "anchor long, span long, copies int, bytes binary")
    judged = fetched.repartition("anchor").sortWithinPartitions("anchor")
    judged = cut_lineage(judged.mapInArrow(_judge, "anchor long, span long, ranges array<struct<from:int,to:int>>").where(F.size("ranges") > 0))
    if some_crowded:
        texts = wanted.join(_chosen(firsts.join(crowded, "anchor", "left_semi")), "key").select("text", "spans")
        judged = judged.union(_judge_crowded(texts))

    found = shared.where("copies > 0").join(judged, ["anchor", "span"]).select("key", "start", F.explode("ranges").alias("range"))
    found = found.select("key", (F.col("start") + F.col("range.from")).alias("from"), (F.col("start") + F.col("range.to")).alias("to"))
    known = shared.where("copies = 0").select("key", F.col("start").alias("from"), F.col("end").alias("to"))
    ranges = cut_lineage(found.union(known).groupBy("key").agg(F.collect_set(F.struct("from", "to")).alias("ranges")))
    marked = _may_have(docs, ranges)
    touched = marked.where("may").join(ranges, "key", "left").select("doc_id", "text", "ranges")
    whole = marked.where("not may").select("doc_id", "text", F.lit(None).cast(ranges.schema["ranges"].dataType).alias("ranges"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return touched.union(whole).mapInArrow(_cut, schema)


def run_remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that repeat anywhere in the table."""
    return remove_repeats(read_documents(spark, folder)).drop("kept")
