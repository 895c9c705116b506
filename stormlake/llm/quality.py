"""Document quality: counting rules, and a classifier on hashed word and character n-grams.

The classifier is a logistic regression trained on labelled documents and
calibrated on some that it has not seen, so that its score is a probability
and a fixed threshold means the same after each training. Texts are scored in
Arrow batches, whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .texts import lines_with_words, mix, read_documents, repeated, shingles, slices, sums, text_bytes, words

#: Labelled documents used for training and calibration, and the hashed features' number.
SAMPLE_DOCUMENTS = 2000
BUCKETS = 1 << 16
CHARACTERS = 4
#: Least probability of good quality for a document to stay.
THRESHOLD = 0.5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def features(data: np.ndarray, at: np.ndarray, found) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers of all texts, in order, with each text's range: words, word pairs and character n-grams."""
    half = np.uint64(BUCKETS - 1)
    pairs, first_word = shingles(found, 2)
    n = max(0, len(data) - CHARACTERS + 1)
    grams = np.zeros(n, np.uint64)
    for i in range(CHARACTERS):
        grams = grams << np.uint64(8) | data[i : i + n]
    return [
        ((found.hashes & half).astype(np.int64), found.first),
        ((pairs & half).astype(np.int64) + BUCKETS, np.searchsorted(first_word, found.first)),
        ((mix(grams) & half).astype(np.int64) + 2 * BUCKETS, np.minimum(at, n)),
    ]


@dataclass
class Model:
    """Weights of the hashed features, and slope and intercept of the calibration."""

    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def probability(self, data: np.ndarray, at: np.ndarray, found) -> np.ndarray:
        raw = np.zeros(len(at) - 1)
        for numbers, first in features(data, at, found):
            raw += sums(self.weights[numbers], first) / np.maximum(np.diff(first), 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * raw + self.intercept, -30, 30)))


def train(texts: pa.Array, good: np.ndarray, passes: int = 60) -> Model:
    """Fit a model to labelled texts: four fifths for the weights, the rest for the calibration.

    Classes count equally. With a class missing, the model gives every text 0.5.
    """
    if not len(good) or good.all() or not good.any():
        return Model(np.zeros(3 * BUCKETS, np.float32))
    rows, columns, values = [], [], []
    data, at = text_bytes(texts)
    for numbers, first in features(data, at, words(data, at)):
        counts = np.diff(first)
        keys, times = np.unique(np.repeat(np.arange(len(good)), counts) * (3 * BUCKETS) + numbers[first[0] : first[-1]], return_counts=True)
        rows.append(keys // (3 * BUCKETS))
        columns.append(keys % (3 * BUCKETS))
        values.append(times / np.maximum(counts, 1)[rows[-1]])
    row, column, value = map(np.concatenate, (rows, columns, values))
    score = lambda weights: np.bincount(row, value * weights[column], len(good))
    fitted = np.arange(len(good)) % 5 != 0
    share = np.where(good, 0.5 / max(1, (good & fitted).sum()), 0.5 / max(1, (~good & fitted).sum())) * fitted
    weights, mean, square = np.zeros(3 * BUCKETS), np.zeros(3 * BUCKETS), np.zeros(3 * BUCKETS)
    for step in range(1, passes + 1):  # Adam
        error = share * (1 / (1 + np.exp(-np.clip(score(weights), -30, 30))) - good)
        slope = np.bincount(column, value * error[row], 3 * BUCKETS) + 1e-7 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    raw, target = score(weights)[~fitted], good[~fitted].astype(float)
    if target.all() or not target.any():
        return Model(weights.astype(np.float32))
    target = np.where(target > 0, (target.sum() + 1) / (target.sum() + 2), 1 / ((1 - target).sum() + 2))
    x, line = np.stack([raw, np.ones(len(raw))], 1), np.array([1.0, 0.0])
    for _ in range(50):  # Newton's method for Platt's two parameters
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-6 * np.eye(2), x.T @ (p - target) + 1e-6 * (line - [1, 0]))
        line -= np.clip(step, -1, 1)
    return Model(weights.astype(np.float32), *map(float, line))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> Model:
    """Train on at most ``most`` labelled documents, taken in the order of a hash of their ids.

    ``labels`` has doc_id and quality (1 good, 0 bad; null doesn't count).
    """
    order = F.xxhash64(F.col("doc_id").cast("string"))
    chosen = labels.where(F.col("quality").isNotNull()).select("doc_id", "quality").orderBy(order, "doc_id", "quality").limit(most)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(order, "doc_id", "text").select("text", "quality").toArrow()
    return train(sample.column("text").combine_chunks(), np.asarray(sample.column("quality").to_pylist(), dtype=float) > 0)


def judge_quality(docs: DataFrame, model: Model) -> DataFrame:
    """Counts, rules and the classifier's verdict for each row of ``docs`` (doc_id, text).

    n_words; word_chars, the code points in words; n_symbols; n_dup_lines,
    lines with a word that equal an earlier line; n_repeat_words, words in
    runs of five that occur more than once; base_failed, if there are few
    words or too many repeated ones; quality, the probability of being good;
    and kept. A null text counts as empty and fails. Repeated rows are judged
    alike; other columns are ignored.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{name} long" for name in counts)
    schema += ", base_failed boolean, kept boolean, quality double"

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, at = text_bytes(batch.column("text"))
            found = words(data, at)
            points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            lines = lines_with_words(data, at)
            runs, first_word = shingles(found)
            again, _ = repeated(runs, found.text[first_word])
            edges = np.zeros(len(found.hashes) + 6, np.int64)
            np.add.at(edges, first_word[again], 1)
            np.add.at(edges, first_word[again] + 5, -1)
            n_words = found.per_text
            n_repeat = sums((np.cumsum(edges)[: len(found.hashes)] > 0).astype(np.int64), found.first)
            failed = (n_words < LEAST_WORDS) | (100 * n_repeat > MOST_REPEATED_PERCENT * n_words)
            quality = model.probability(data, at, found)
            columns = [
                n_words,
                sums(points[found.ends] - points[found.starts], found.first),
                sums(_IS_SYMBOL[data].astype(np.int64), at),
                sums(repeated(lines.hashes, lines.text)[1].astype(np.int64), lines.first),
                n_repeat,
                failed,
                ~failed & (quality >= THRESHOLD),
                quality,
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", *counts, "base_failed", "kept", "quality"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(judge, schema)


def run_judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the quality of every document, with a model trained on the folder's labels."""
    docs = read_documents(spark, folder)
    return judge_quality(docs, fit_quality(docs, read_table(spark, folder, "labels")))
