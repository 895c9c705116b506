"""Ranked lexical search over a corpus, with an index in strata of equal document length.

A document's score for a query adds, per term that they share, the term's
weight times its impact. The impact depends on how often the document holds the
term and on m, the normaliser that follows from the document's length. So
documents of equal m make a stratum, in which postings lie by term and by their
number of occurrences (tf): an impact is computed once for all postings of one
tf, and the greatest tf of each query term bounds the score of all documents of
the stratum. Strata are visited in the order of their bounds, until no bound
reaches the scores found before.

Every task searches the strata of its range of lengths, and the best documents
of all tasks are ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import read_table
from .texts import read_documents, slices, split_terms

BEST = 50
#: Different terms of the queries that are answered in one pass over the corpus.
BLOCK_TERMS = 1 << 19
#: Documents whose strata a task holds at a time.
BLOCK_DOCS = 1 << 16
#: ASCII letters and digits, and all bytes of other characters.
_TERMS = np.zeros(256, bool)
_TERMS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def impact(tf, m):
    """How much ``tf`` occurrences count in a document with normaliser ``m``; whole numbers, rounded down."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * m)


def term_weight(df: int, documents: int) -> int:
    """Weight of a term that ``df`` of the ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))


def query_terms(text: str | None) -> list[str]:
    """The different terms of a query, in order."""
    terms, _, _ = split_terms(pa.array([text], pa.string()), _TERMS)
    return terms.unique().to_pylist()


def _blocks(queries: DataFrame, most: int) -> Iterator[dict]:
    """The queries' terms by query id, in blocks of bounded size."""
    block, size = {}, 0
    for row in queries.select("item_id", F.col("text").cast("string").alias("text")).distinct().toLocalIterator():
        terms = query_terms(row.text)
        if block and size + len(terms) > most:
            yield block
            block, size = {}, 0
        # The same id may stand for several texts: together they are one query.
        block[row.item_id] = list(dict.fromkeys([*block.get(row.item_id, []), *terms]))
        size += len(terms)
    if block:
        yield block


def index_documents(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Postings of ``terms`` (all different) by document: doc_id, n (its terms, with repeats), terms and tfs.

    ``terms`` in the result are places in the given list. Documents without
    any term are left out.
    """
    known = docs.sparkSession.sparkContext.broadcast(terms)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, terms array<int>, tfs array<int>"

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(known.value, pa.string())
        for batch in slices(batches, "text"):
            found, text, _ = split_terms(batch.column("text"), _TERMS)
            found = found.dictionary_encode()
            places = np.asarray(pa.compute.index_in(found.dictionary, wanted).fill_null(-1)).astype(np.int64)
            term = places[np.asarray(found.indices)] if len(found) else np.zeros(0, np.int64)
            keys, tfs = np.unique((text * len(wanted) + term)[term >= 0], return_counts=True)
            n = np.bincount(text, minlength=batch.num_rows)
            offsets = np.searchsorted(keys, np.arange(batch.num_rows + 1) * len(wanted)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32))) for values in (keys % max(1, len(wanted)), tfs)]
            rows = pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), *lists], ["doc_id", "n", "terms", "tfs"])
            yield rows.filter(pa.array(n > 0))

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(index, schema)


class Strata:
    """Postings of a block of documents by stratum, term and tf."""

    def __init__(self, batch: pa.Table, weights: np.ndarray) -> None:
        lists = batch.column("terms").combine_chunks()
        document = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(lists.offsets)))
        term, tf = np.asarray(lists.flatten()).astype(np.int64), np.asarray(batch.column("tfs").combine_chunks().flatten()).astype(np.int64)
        self.m, stratum = np.unique(np.asarray(batch.column("m")), return_inverse=True)
        self.terms = len(weights)
        key = stratum[document] * self.terms + term
        order = np.lexsort((tf, key))
        key, tf, self.document = key[order], tf[order], document[order]
        new = np.concatenate(([True], (np.diff(key) > 0) | (np.diff(tf) > 0))) if len(key) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        impacts = weights[key[first] % self.terms] * impact(tf[first], self.m[key[first] // self.terms])
        self.score = np.repeat(impacts, np.diff(np.append(first, len(key))))
        #: Ranges of the postings of one term in one stratum. The last has the greatest tf, so the greatest impact.
        self.keys, self.starts = np.unique(key, return_index=True)
        self.ends = np.append(self.starts[1:], len(key))[: len(self.starts)]

    def best(self, query: np.ndarray, ids: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``most`` best documents for the terms ``query``, unless they score below ``least``."""
        wanted = (np.arange(len(self.m))[:, None] * self.terms + query).ravel()
        at = np.minimum(np.searchsorted(self.keys, wanted), max(0, len(self.keys) - 1))
        held = (self.keys[at] == wanted) if len(self.keys) else np.zeros(len(wanted), bool)
        bounds = np.where(held, self.score[self.ends[at] - 1] if len(self.keys) else 0, 0).reshape(len(self.m), -1).sum(1)
        order, at, held = np.argsort(-bounds, kind="stable"), at.reshape(len(self.m), -1), held.reshape(len(self.m), -1)
        places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        visited, step = 0, 1
        while visited < len(order) and bounds[order[visited]] >= max(least, 1):
            some = order[visited : visited + step]
            ranges = at[some][held[some]]
            starts, sizes = self.starts[ranges], self.ends[ranges] - self.starts[ranges]
            posting = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))
            found, own = np.unique(self.document[posting], return_inverse=True)
            total = np.zeros(len(found), np.int64)
            np.add.at(total, own, self.score[posting])
            good = total >= max(least, 1)
            places, scores = np.concatenate((places, found[good])), np.concatenate((scores, total[good]))
            top = np.lexsort((ids[places], -scores))[:most]
            places, scores = places[top], scores[top]
            if len(top) == most:
                least = max(least, int(scores[-1]))
            visited, step = visited + step, step * 2
        return places, scores


def search(docs: DataFrame, queries: DataFrame, best: int = BEST, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``best`` documents of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text) that share a term with it.

    Gives item_id, rank (from 1), doc_id and score; equal scores rank by
    doc_id. Queries are answered in blocks, each in one pass over all
    documents. Null and empty texts match nothing, rows of queries with one id
    are one query, repeated documents rank one after another. Documents
    with a null doc_id rank last of their score.
    """
    schema = f"item_id {queries.schema['item_id'].dataType.simpleString()}, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long"
    found = [_search_block(docs, block, best, schema) for block in _blocks(queries, block_terms)]
    if not found:
        found = [docs.sparkSession.createDataFrame([], schema)]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, block: dict, best: int, schema: str) -> DataFrame:
    terms = list(dict.fromkeys(term for own in block.values() for term in own))
    place = {term: at for at, term in enumerate(terms)}
    index = cut_lineage(index_documents(docs, terms))
    documents, length = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = Counter({row.term: row["count"] for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()})
    weights = np.array([term_weight(frequency[at], documents) for at in range(len(terms))], np.int64)
    asked = [(item, np.array([place[term] for term in own if frequency[place[term]]], np.int64)) for item, own in block.items()]
    shared = docs.sparkSession.sparkContext.broadcast((weights, [(item, own) for item, own in asked if len(own)]))
    m = 50 + F.expr(f"(50 * n * {documents}L) div {max(1, length)}L")
    # Equal lengths lie next to each other; a length that very many documents have is split by doc_id.
    strata = index.withColumn("m", m).repartitionByRange("m", "doc_id").sortWithinPartitions("m", "doc_id")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, asked = shared.value
        least = [1] * len(asked)
        top: list[list[int]] = [[] for _ in asked]
        held: list[pa.RecordBatch] = []

        def answer() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            strata, ids = Strata(table, weights), table.column("doc_id")
            by_id = np.arange(table.num_rows)
            by_id[np.asarray(pa.compute.sort_indices(ids))] = np.arange(table.num_rows)
            for number, (item, terms) in enumerate(asked):
                places, scores = strata.best(terms, by_id, least[number], best)
                if len(places):
                    top[number] = sorted([*top[number], *scores.tolist()], reverse=True)[:best]
                    least[number] = max(1, top[number][-1]) if len(top[number]) == best else 1
                    columns = [pa.array([item] * len(places)), ids.take(pa.array(places)).combine_chunks(), pa.array(scores)]
                    yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

        for batch in batches:
            held.append(batch)
            if sum(own.num_rows for own in held) >= BLOCK_DOCS:
                yield from answer()
                held.clear()
        if held:
            yield from answer()

    return strata.mapInArrow(find, schema)


def run_search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return search(read_documents(spark, folder), read_table(spark, folder, "benchmark"))
