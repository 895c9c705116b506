"""Packing tokenised documents into training sequences of several context sizes.

Documents are routed by token count to tiers of 256, 512, 1,024 and 2,048
tokens. Each tier is packed into windows of its size, longest pieces first;
gaps are filled with the longest fitting pieces of the same or a shorter tier,
and the last gap of a window by cutting one piece. So all windows but the last
of a task are full, and a full window needs no padding. Windows are then dealt
to steps of equal token count that mix the tiers evenly.

Every task packs the documents of its own partition: nothing is shuffled, and
memory holds a bounded number of tokens besides the longest document.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_pairs import Encoder, read_ranks, tokenizer_folder
from .texts import read_documents, slices

TIERS = (256, 512, 1024, 2048)
END_ID = 1
#: Tokens that a task gathers before it packs them.
POOL_TOKENS = 1 << 21
#: Tokens of one training step's group of windows.
STEP_TOKENS = 1 << 15


class Pool:
    """Pieces (length, order, document, start, ids, document length) waiting for a window, by tier."""

    def __init__(self) -> None:
        self.tiers: dict[int, list[tuple]] = {tier: [] for tier in TIERS}
        self.added = 0

    def add(self, document, start: int, ids: np.ndarray, total: int) -> None:
        tier = next(tier for tier in TIERS if tier >= len(ids))
        self.added += 1
        insort(self.tiers[tier], (len(ids), self.added, document, start, ids, total), key=lambda piece: piece[:2])

    def longest(self, tier: int, room: int) -> tuple | None:
        """Take the longest piece of at most ``room`` tokens from this tier or a shorter one."""
        for size in reversed(TIERS):
            held = self.tiers[size]
            if size <= tier and held and (at := bisect_right(held, room, key=lambda piece: piece[0])):
                return held.pop(at - 1)
        return None

    def cut(self, room: int) -> tuple | None:
        """Take the first ``room`` tokens of the shortest piece there is; the rest stays."""
        held = next((self.tiers[size] for size in TIERS if self.tiers[size]), None)
        if held is None:
            return None
        _, order, document, start, ids, total = held.pop(0)
        self.add(document, start + room, ids[room:], total)
        return room, order, document, start, ids[:room], total

    def windows(self, last: bool) -> Iterator[tuple[int, list[tuple]]]:
        """Full windows (tier, pieces), longest tier first; at the end also the one that stays short."""
        for tier in reversed(TIERS):
            while self.tiers[tier]:
                room, pieces = tier, []
                while room and (piece := self.longest(tier, room) or self.cut(room)):
                    pieces.append(piece)
                    room -= piece[0]
                if room and not last:  # everything else is packed: keep the rest for the next documents
                    for _, _, document, start, ids, total in pieces:
                        self.add(document, start, ids, total)
                    return
                yield tier, pieces


def dealt(windows: list[tuple[int, list[tuple]]]) -> list[tuple[int, list[tuple]]]:
    """Order windows so that any stretch of them holds each tier in about its overall share."""
    seen, counts = dict.fromkeys(TIERS, 0), dict.fromkeys(TIERS, 0)
    for tier, _ in windows:
        counts[tier] += 1
    keyed = []
    for n, (tier, pieces) in enumerate(windows):
        slot = 2048 // tier  # windows of one tier that together take a long window's tokens stay together
        keyed.append(((seen[tier] // slot * slot + 0.5) / counts[tier], tier, n, pieces))
        seen[tier] += 1
    return [(tier, pieces) for _, tier, _, pieces in sorted(keyed, key=lambda k: k[:3])]


def pack_documents(docs: DataFrame, folder: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Tokenise and pack ``docs`` (doc_id, text), giving one row per piece of a document.

    Each document is its text's token ids and an end id; a null or empty text
    is the end id alone. Texts of any length are encoded whole, and strings
    such as ``<|endoftext|>`` in them are ordinary text. Columns: doc_id, start (tokens of the document
    before the piece), length, ids_crc32 (of the little-endian 32-bit ids),
    doc_tokens, sequence_id, offset (place in the sequence), context_size (the
    window's tier) and step (its group of equal token count, unique with the
    task part of sequence_id); with ``keep_ids`` also ids. Repeated rows are
    packed as often as they occur; other columns are ignored. An empty table
    gives no rows. The vocabulary is read on the driver from ``folder``
    (default: TOKENIZER_DIR) and broadcast: its size is fixed.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(folder or tokenizer_folder()))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context_size", "step"]
    schema = f"doc_id {id_type}, " + ", ".join(f"{name} long" for name in names[1:]) + ", ids array<int>" * keep_ids

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        base = TaskContext.get().partitionId() << 40
        pool, full, held, sequence, tokens = Pool(), [], 0, 0, 0
        arrow_id = None

        def emit(windows) -> pa.RecordBatch:
            nonlocal sequence, tokens
            rows = []
            for tier, pieces in dealt(windows):
                offset = 0
                for length, _, document, start, ids, total in pieces:
                    rows.append((document, start, length, zlib.crc32(ids.tobytes()), total, base + sequence, offset, tier, base + tokens // STEP_TOKENS, *([ids.astype(np.int32)] if keep_ids else [])))
                    offset += length
                sequence += 1
                tokens += tier
            columns = list(zip(*rows, strict=True))
            arrays = [pa.array(columns[0], arrow_id), *(pa.array(column, pa.int64()) for column in columns[1:9])]
            if keep_ids:
                arrays.append(pa.array(columns[9], pa.list_(pa.int32())))
            return pa.RecordBatch.from_arrays(arrays, names + ["ids"] * keep_ids)

        for batch in slices(batches, "text"):
            arrow_id = batch.schema.field("doc_id").type
            for document, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(END_ID)).astype("<u4")
                whole = len(ids) // TIERS[-1] * TIERS[-1]
                for start in range(0, whole, TIERS[-1]):
                    full.append((TIERS[-1], [(TIERS[-1], 0, document, start, ids[start : start + TIERS[-1]], len(ids))]))
                if whole < len(ids):
                    pool.add(document, whole, ids[whole:], len(ids))
                held += len(ids)
            if held >= POOL_TOKENS:
                full.extend(pool.windows(last=False))
                if full:
                    yield emit(full)
                full, held = [], 0
        full.extend(pool.windows(last=True))
        if full:
            yield emit(full)

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(pack, schema)


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    return pack_documents(read_documents(spark, folder))
