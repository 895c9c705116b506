"""Text columns as byte arrays: words, lines and their hashes for a whole Arrow batch at once.

Python tasks that look at every word work on the raw UTF-8 bytes of a batch
with numpy. Batches are cut into slices of a few megabytes first, so that the
temporary arrays stay small however many rows a batch holds; a single text is
never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 21

_random = np.random.default_rng(20240611)
_BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACES = 1 << 12
_PLACE_CODES = _random.integers(1, 1 << 63, _PLACES, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return read_table(spark, folder, "documents")


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's start, with the total length last.

    A null text counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] else np.zeros(0, np.uint8)
    return data, at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each holds at most ``most`` bytes of text, or a single row."""
    for batch in batches:
        _, at = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty byte span; spans are in order and don't overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    place = np.arange(int(lengths.sum()), dtype=np.int64)
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place -= np.repeat(first, lengths)
    picked = data[np.repeat(starts, lengths) + place]
    codes = _BYTE_CODES[picked] * _PLACE_CODES[place & (_PLACES - 1)]
    if int(lengths.max()) > _PLACES:
        codes *= (place >> 12).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    return mix(np.add.reduceat(codes, first) + lengths.astype(np.uint64))


@dataclass
class Spans:
    """Words or lines of several texts: byte ranges, hashes, and which text each belongs to."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray  # index of each text's first span, with the number of spans last

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)


def _spans(data: np.ndarray, at: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Spans:
    first = np.searchsorted(starts, at)
    text = np.repeat(np.arange(len(at) - 1), np.diff(first))
    return Spans(starts, ends, span_hashes(data, starts, ends), text, first)


def _runs(held: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of marked bytes, which end with their text; also gives the marks."""
    inside = np.append(held, False)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = at[(at > 0) & (at < len(held))]
    begins[cuts] = inside[cuts]
    stops = np.zeros(len(inside), bool)
    stops[1:] = inside[:-1] & ~inside[1:]
    stops[cuts] |= inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(stops), held


def words(data: np.ndarray, at: np.ndarray) -> Spans:
    """All words of the texts that lie end to end in ``data``."""
    starts, ends, _ = _runs(~_IS_SPACE[data], at)
    return _spans(data, at, starts, ends)


def split_terms(texts: pa.Array, inside: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Runs of the bytes that ``inside`` marks, A-Z in lower case, and each one's text and first byte.

    ``inside`` has an entry per byte value. First bytes count from the start of
    all texts, which lie end to end.
    """
    data, at = text_bytes(texts)
    starts, ends, held = _runs(inside[data], at)
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    terms = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[held]]))
    return terms, np.searchsorted(at, starts, "right") - 1, starts


def lines_with_words(data: np.ndarray, at: np.ndarray) -> Spans:
    """All lines (split at line feeds) that hold a word."""
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate((at[:-1], breaks + 1)))
    starts = starts[starts < len(data)]
    nexts = np.append(starts[1:], len(data))
    ends = nexts - ((data[nexts - 1] == 10) if len(nexts) else 0)
    solid = np.concatenate(([0], np.cumsum(~_IS_SPACE[data])))
    full = solid[ends] > solid[starts]
    return _spans(data, at, starts[full], ends[full])


def shingles(found: Spans, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text, and the index of each run's first word."""
    n = len(found.hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total += found.hashes[i : i + n] * _PLACE_CODES[i]
    whole = np.flatnonzero(found.text[:n] == found.text[width - 1 :])
    return mix(total[whole]), whole


def repeated(keys: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once within their group, and which of them are not the first there."""
    order = np.argsort(mix(keys + group.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), kind="stable")
    key, own = keys[order], group[order]
    same = (key[1:] == key[:-1]) & (own[1:] == own[:-1])
    again, more = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    more[order[1:]] = same
    again[order[1:]] |= same
    again[order[:-1]] |= same
    return again, more


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, whose ranges ``first`` bounds; 0 where a text has none."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[first[1:]] - total[first[:-1]]
