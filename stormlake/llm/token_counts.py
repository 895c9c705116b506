"""Token counts that follow edits without encoding a document again.

A document's text is cut into leaves of some hundred characters, at places
where the tokenizer splits in any case: before a single space between two
other characters. A segment tree over the leaves holds their characters and
tokens. An edit encodes the leaves that it touches, with those whose borders
it could move, and updates the sums above them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from .byte_pairs import Encoder, read_ranks, tokenizer_folder
from .texts import slices

LEAF = 400
#: The end of a word, or of anything else before white space: the tokenizer never joins what is on both sides.
BORDER = regex.compile(r"(?<=\p{L})(?=\P{L})|(?<=\S)(?=\s)")


def cut_leaves(text: str) -> list[str]:
    """The text in leaves that can be encoded on their own."""
    leaves, start = [], 0
    while border := BORDER.search(text, start + LEAF):
        leaves.append(text[start : border.start()])
        start = border.start()
    return [*leaves, text[start:]]


class CountTree:
    """Characters and tokens of a document's leaves, with their sums in a binary tree."""

    def __init__(self, characters: list[int], tokens: list[int]) -> None:
        self.size = 1 << max(0, len(characters) - 1).bit_length()
        self.sums = np.zeros((2 * self.size, 2), np.int64)
        self.sums[self.size : self.size + len(characters)] = np.stack([characters, tokens], 1)
        level = self.size
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level].reshape(-1, 2, 2).sum(1)
            level //= 2

    @property
    def total(self) -> tuple[int, int]:
        return tuple(map(int, self.sums[1]))

    def leaf_at(self, character: int) -> tuple[int, int]:
        """The leaf that holds a character, and the characters before that leaf."""
        node, before = 1, 0
        while node < self.size:
            node *= 2
            if character - before >= self.sums[node, 0]:
                before += int(self.sums[node, 0])
                node += 1
        return node - self.size, before

    def put(self, leaf: int, characters: int, tokens: int) -> None:
        node = leaf + self.size
        change = np.array([characters, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, text: str, start: int, end: int, new: str, count) -> tuple[str, int]:
        """Replace text[start:end] by ``new``; gives the new text and how many characters were encoded."""
        length = self.total[0]
        first, begin = self.leaf_at(max(0, min(start, length) - 2)) if length else (0, 0)
        last, before = self.leaf_at(min(end + 1, length - 1)) if length else (0, 0)
        stop = before + int(self.sums[last + self.size, 0])
        part = text[begin:start] + new + text[end:stop]
        self.put(first, len(part), count(part))
        for leaf in range(first + 1, last + 1):
            self.put(leaf, 0, 0)
        return text[:begin] + part + text[stop:], len(part)


def count_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Add n_tokens, leaf_chars and leaf_tokens (the leaves of the count tree) to ``docs`` (text).

    A null text counts as empty: one leaf without tokens.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(folder or tokenizer_folder()))
    docs = docs.drop("n_tokens", "leaf_chars", "leaf_tokens")
    ints = ArrayType(IntegerType())
    schema = StructType([*docs.schema, StructField("n_tokens", LongType()), StructField("leaf_chars", ints), StructField("leaf_tokens", ints)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        for batch in slices(batches, "text"):
            leaves = [cut_leaves(text.as_py() or "") for text in batch.column("text")]
            characters = [list(map(len, own)) for own in leaves]
            tokens = [[len(encoder.encode(leaf)) for leaf in own] for own in leaves]
            ints = pa.list_(pa.int32())
            arrays = [*batch.columns, pa.array(map(sum, tokens), pa.int64()), pa.array(characters, ints), pa.array(tokens, ints)]
            yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return docs.mapInArrow(count, schema)


def recount_edited(counted: DataFrame, folder: str | None = None) -> DataFrame:
    """Apply each row's ``edits`` to its text and bring the count tree up to date.

    ``counted`` is the result of ``count_tokens`` with a column edits, an
    array of (start, end, text) in characters, applied one after another; null
    means none. Ranges outside the text are cut to it, and a null text counts as
    empty. Replaces text and n_tokens and adds encoded_chars, the characters
    that had to be encoded.
    """
    ranks = counted.sparkSession.sparkContext.broadcast(read_ranks(folder or tokenizer_folder()))
    kept = [name for name in counted.columns if name not in ("text", "edits", "n_tokens", "leaf_chars", "leaf_tokens", "encoded_chars")]
    schema = counted.select(*kept).schema.add("text", "string").add("n_tokens", "long").add("encoded_chars", "long")

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        count = lambda part: len(encoder.encode(part))
        for batch in slices(batches, "text"):
            rows = []
            for text, edits, characters, tokens in zip(*(batch.column(name) for name in ("text", "edits", "leaf_chars", "leaf_tokens")), strict=True):
                text, tree, encoded = text.as_py() or "", CountTree(characters.as_py(), tokens.as_py()), 0
                for edit in edits.as_py() or []:
                    start = min(max(edit["start"], 0), len(text))
                    text, part = tree.edit(text, start, min(max(edit["end"], start), len(text)), edit["text"] or "", count)
                    encoded += part
                rows.append((text, tree.total[1], encoded))
            columns = zip(*rows, strict=True)
            arrays = [batch.column(name) for name in kept] + [pa.array(column, kind) for column, kind in zip(columns, (pa.string(), pa.int64(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return counted.mapInArrow(recount, schema)
