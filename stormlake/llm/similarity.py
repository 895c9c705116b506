"""Similarity join of documents on their sets of five-word shingles.

1. Each text becomes a MinHash signature in bands; texts with the same set of
   shingles count as one from here on.
2. Texts that agree in a band are candidates. Only the links to the first text
   of each band's bucket are kept; they group candidates without listing pairs.
3. Within each such group, in blocks of bounded size, all pairs are verified on
   the full shingle sets. Tasks return a count for each text and links that
   join similar texts, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import components
from ..session import cut_lineage
from .texts import mix, read_documents, shingles, slices, text_bytes, words

WIDTH = 5
LEAST_SIMILARITY = 0.8
ROWS = 6
#: Chance that a pair of just the least similarity shares a band.
RECALL = 0.9999
#: Texts of a group that one task compares with as many others.
BLOCK = 1000

_codes = np.random.default_rng(7).integers(1, 1 << 63, (64, ROWS), dtype=np.uint64) | np.uint64(1)


def band_count(similarity: float = LEAST_SIMILARITY, rows: int = ROWS, recall: float = RECALL) -> int:
    """Bands needed for the recall, given that a band's rows all agree with probability similarity^rows."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Different shingles of all texts, sorted within each, and each text's range.

    A text with fewer than five words has one shingle, all of its words; one
    without a word has none.
    """
    data, at = text_bytes(texts)
    found = words(data, at)
    hashes, first_word = shingles(found, WIDTH)
    text = found.text[first_word]
    short = np.flatnonzero((found.per_text > 0) & (found.per_text < WIDTH))
    if len(short):
        whole = [_joined(found.hashes[found.first[i] : found.first[i + 1]]) for i in short]
        hashes, text = np.concatenate((hashes, np.array(whole, np.uint64))), np.concatenate((text, short))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[fresh], text[fresh]
    return hashes, np.searchsorted(text, np.arange(len(at)))


def _joined(hashes: np.ndarray) -> np.uint64:
    """One hash for a few words in their order."""
    places = 2 * np.arange(len(hashes), dtype=np.uint64) + np.uint64(3)
    return mix((mix(hashes) * places).sum(keepdims=True))[0]


def set_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A key of each text's set of shingles; 0 for an empty set."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))))
    sums = total[first[1:]] - total[first[:-1]]
    return np.where(np.diff(first) > 0, mix(sums + np.diff(first).astype(np.uint64)) | np.uint64(1), np.uint64(0)).view(np.int64)


def signatures(docs: DataFrame, bands: int) -> DataFrame:
    """doc_id, key (of the shingle set) and the hash of each band, for every row of ``docs``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, first = shingle_sets(batch.column("text"))
            full = np.flatnonzero(np.diff(first))
            found = np.zeros((batch.num_rows, bands), np.uint64)
            for band in range(bands if len(full) else 0):
                for row in range(ROWS):
                    code = _codes[band, row]
                    found[full, band] = mix(found[full, band] + np.minimum.reduceat((hashes ^ (code >> np.uint64(1))) * code, first[full]))
                found[full, band] += np.uint64(band)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * bands), pa.array(found.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(set_keys(hashes, first)), lists], ["doc_id", "key", "bands"])

    return docs.mapInArrow(sign, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, key long, bands array<long>")


def _least_reached(similar: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least key that a chain of links reaches from each row and each column of a matrix of links."""
    far = np.iinfo(np.int64).max
    while True:
        to_left = np.minimum(left, np.where(similar, right[None, :], far).min(1, initial=far))
        to_right = np.minimum(right, np.where(similar, to_left[:, None], far).min(0, initial=far))
        if (to_left == left).all() and (to_right == right).all():
            return left, right
        left, right = to_left, to_right


def _compare(table: pa.Table) -> pa.Table:
    """Verify all pairs within a block or between two; for each linked text: key, linked documents, least key reached."""
    table = table.combine_chunks()
    texts = table.column("text").chunk(0) if table.num_rows else pa.array([], pa.string())
    hashes, first = shingle_sets(texts)
    keys = np.asarray(table.column("key"))
    row = np.flatnonzero((set_keys(hashes, first) == keys))  # another text may have the same doc_id
    row = row[np.unique(keys[row], return_index=True)[1]]
    keys, copies, block = keys[row], np.asarray(table.column("copies"))[row], np.asarray(table.column("block"))[row]
    one, other = table.column("one")[0].as_py(), table.column("other")[0].as_py()
    size = np.diff(first)[row]
    owner = np.repeat(np.arange(len(row)), size)
    member = np.concatenate([hashes[first[i] : first[i + 1]] for i in row]) if len(row) else hashes[:0]
    _, code, times = np.unique(member, return_inverse=True, return_counts=True)
    shared = times[code] > 1
    owner, code = owner[shared], code[shared]
    _, code = np.unique(code, return_inverse=True)
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    left, right = np.flatnonzero(block == one), np.flatnonzero(block == other)
    place = np.zeros(len(row), np.int64)
    place[left] = np.arange(len(left))
    place_right = np.zeros(len(row), np.int64)
    place_right[right] = np.arange(len(right))
    common = np.zeros((len(left), len(right)), np.float32)
    step = 1 << 11
    for at in range(0, int(code[-1]) + 1 if len(code) else 0, step):
        start, end = np.searchsorted(code, (at, at + step))
        own, column = owner[start:end], code[start:end] - at
        width = int(column.max()) + 1
        a, b = np.zeros((len(left), width), np.float32), np.zeros((len(right), width), np.float32)
        is_left, is_right = block[own] == one, block[own] == other
        a[place[own[is_left]], column[is_left]] = 1
        b[place_right[own[is_right]], column[is_right]] = 1
        common += a @ b.T
    similar = common >= LEAST_SIMILARITY * (size[left][:, None] + size[right][None, :] - common) - 1e-6
    similar &= common > 0
    if one == other:
        np.fill_diagonal(similar, False)
    reached = _least_reached(similar, keys[left], keys[right])
    found = [(keys[left], similar @ copies[right], reached[0])]
    if one != other:
        found.append((keys[right], copies[left] @ similar, reached[1]))
    key, links, to = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.table({"key": key[links > 0], "links": links[links > 0].astype(np.int64), "to": to[links > 0]})


def row_id() -> Column:
    """The doc_id with a hash of the text, which tells rows apart whose doc_id is missing or repeated; missing ones come last."""
    return F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.xxhash64("text").alias("hash"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The class and the number of links of each row of ``docs`` (doc_id, text).

    Two documents are linked if their shingle sets have a Jaccard similarity
    of 0.8 or more; class_id is the least doc_id that a chain of links
    reaches, and n_links the number of other documents linked directly, equal
    ones included. Null and empty texts are linked to nothing and are their
    own class. Repeated rows count as documents of their own, and so do rows
    with the same doc_id or none; a class in which no row has one is null.
    """
    found = _linked(docs.select(row_id().alias("doc_id"), "text"))
    return found.select("doc_id.doc_id", F.col("class_id.doc_id").alias("class_id"), "n_links")


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each class, the one with the least doc_id stays.

    Rows with the same doc_id and other texts are different documents. Of
    equal rows one stays.
    """
    named = docs.withColumn("_row", row_id())
    found = _linked(named.select(F.col("_row").alias("doc_id"), "text"))
    kept = found.where(F.col("doc_id") == F.col("class_id")).select(F.col("doc_id").alias("_row")).distinct()
    return named.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def _linked(docs: DataFrame) -> DataFrame:
    """doc_id, class_id and n_links of each row, where doc_id is a ``row_id``."""
    docs = docs.withColumn("text", F.col("text").cast("string"))
    signed = cut_lineage(signatures(docs, band_count()))
    sets = cut_lineage(signed.where("key != 0").groupBy("key").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")))
    buckets = sets.select("key", F.explode("bands").alias("band"))
    heads = buckets.groupBy("band").agg(F.min("key").alias("head"), F.count("*").alias("n")).where("n > 1")
    groups = components(buckets.join(heads, "band").select(F.col("key").alias("a"), F.col("head").alias("b")))

    # groups are cut into blocks, and each pair of blocks is a task's work
    sized = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    members = groups.withColumnRenamed("node", "key").join(sized, "root").join(sets.drop("bands"), "key").withColumn("block", block)
    texts = docs.join(members, "doc_id").drop("doc_id")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(i, "block").alias("one"), F.greatest(i, "block").alias("other")))
    work = texts.withColumn("pair", F.explode(pairs)).select("root", "pair.one", "pair.other", "key", "copies", "block", "text")
    verified = cut_lineage(work.groupBy("root", "one", "other").applyInArrow(_compare, "key long, links long, to long"))
    return _classes(signed, sets, verified)


def _classes(signed: DataFrame, sets: DataFrame, verified: DataFrame) -> DataFrame:
    """Join what the tasks found back to all documents."""
    joined = components(verified.select(F.col("key").alias("a"), F.col("to").alias("b"))).select(F.col("node").alias("key"), "root")
    links = verified.groupBy("key").agg(F.sum("links").alias("links"))
    known = sets.select("key", "copies", "doc_id").join(joined, "key", "left").join(links, "key", "left").withColumn("root", F.coalesce("root", "key"))
    least = known.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    known = known.join(least, "root").select("key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "key").join(known, "key", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return near_duplicates(read_documents(spark, folder))
