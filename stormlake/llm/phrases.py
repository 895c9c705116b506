"""Phrases whose words occur together far more often than apart.

Every prefix of a phrase keys a stripe: an associative counter of the words
that follow it. Tasks build stripes from their texts, and stripes are merged
element by element. The merged stripes hold all that is needed: a phrase's
count is an entry of its prefix's stripe, the empty prefix's stripe counts
single words, and the greatest entry of a stripe tells whether the prefix
nearly always goes on in the same way.

No phrase is more frequent than the two phrases in it that are a word shorter.
So phrases are counted by length, and longer ones only where both shorter ones
are frequent. Tasks know frequent phrases from a bitmap of fixed size; it can
let rare phrases pass, which costs time but changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .texts import read_documents, slices, split_terms, text_bytes

MOST_WORDS = 5
LEAST_COUNT = 100
#: Percent of a phrase's occurrences that lie in one longer phrase, from which the phrase is dropped.
INSIDE_PERCENT = 100
PER_LANGUAGE = 2000
#: Bits of the map of frequent phrases of one length: 8 MB.
MAP_BITS = 1 << 26
#: Bytes of text whose stripes a task builds at a time.
STRIPE_BYTES = 1 << 20

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORDS = ~_BREAKS
_WORDS[[0x20, 0x09]] = False
_STRIPES = "lang string, prefix string, stripe map<string,long>"
#: Entry of the empty prefix's stripe that counts all words; no word is empty.
_ALL = ""


def _spark_hashes(terms: pa.Array) -> np.ndarray:
    """Spark's xxhash64 of each term."""
    return np.fromiter((xxhash.xxh64_intdigest(term, 42) for term in terms.cast(pa.binary()).to_pylist()), np.uint64, len(terms))


class Words:
    """The words of a slice as numbers, with their language and piece (a stretch without punctuation)."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        terms, text, starts = split_terms(batch.column("text"), _WORDS)
        data, _ = text_bytes(batch.column("text"))
        pieces = np.cumsum(_BREAKS[data], dtype=np.int32)[starts] if len(starts) else starts
        terms, langs = terms.dictionary_encode(), batch.column("lang").dictionary_encode()
        self.terms, self.langs = terms.dictionary, langs.dictionary
        self.word = np.asarray(terms.indices).astype(np.int64)
        self.lang = np.asarray(langs.indices).astype(np.int64)[text]
        #: Whether the next word is in the same piece.
        self.goes_on = np.zeros(len(self.word), bool)
        self.goes_on[:-1] = (text[1:] == text[:-1]) & (pieces[1:] == pieces[:-1])

    def stripes(self, prefixes: pa.Array, prefix: np.ndarray, at: np.ndarray) -> tuple[pa.RecordBatch, pa.Array, np.ndarray]:
        """Count the words at places ``at`` by the prefix before them.

        ``prefix`` gives each place's entry in ``prefixes``. Returns the
        stripes, the phrases found, and each place's phrase.
        """
        size = np.int64(len(self.terms))
        keys, first, phrase, counts = np.unique((prefix * len(self.langs) + self.lang[at]) * size + self.word[at], return_index=True, return_inverse=True, return_counts=True)
        owner, words = keys // size, self.terms.take(pa.array(keys % size))
        new = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1]))) if len(keys) else np.zeros(0, np.int64)
        own = prefixes.take(pa.array(prefix[first]))
        stripes = pa.MapArray.from_arrays(np.append(new, len(keys)).astype(np.int32), words, pa.array(counts))
        langs = self.langs.take(pa.array(self.lang[at[first[new]]]))
        batch = pa.RecordBatch.from_arrays([langs, own.take(pa.array(new)), stripes], ["lang", "prefix", "stripe"])
        phrases = pc.if_else(pc.equal(own, ""), words, pc.binary_join_element_wise(own, words, " "))
        return batch, phrases, phrase

    def counters(self, phrases: pa.Array, phrase: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        """Count the whole phrases that begin at places ``at``, in one stripe for each language."""
        _, first, counts = np.unique(phrase, return_index=True, return_counts=True)
        lang = self.lang[at[first]]
        order = np.argsort(lang, kind="stable")
        found, new = np.unique(lang[order], return_index=True)
        stripes = pa.MapArray.from_arrays(np.append(new, len(order)).astype(np.int32), phrases.take(pa.array(order)), pa.array(counts[order]))
        return pa.RecordBatch.from_arrays([self.langs.take(pa.array(found)), pa.array([""] * len(found)), stripes], ["lang", "prefix", "stripe"])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of the empty prefix and of single words."""
    for batch in slices(batches, "text", STRIPE_BYTES):
        words = Words(batch)
        if not len(words.word):
            continue
        stripes, phrases, phrase = words.stripes(pa.array([""]), np.zeros(len(words.word), np.int64), np.arange(len(words.word)))
        yield stripes
        held = np.bincount(words.lang, minlength=len(words.langs))
        totals = pa.MapArray.from_arrays(np.arange(len(held) + 1, dtype=np.int32), pa.array([_ALL] * len(held)), pa.array(held))
        yield pa.RecordBatch.from_arrays([words.langs, pa.array([""] * len(held)), totals], stripes.schema.names)
        before = np.flatnonzero(words.goes_on)
        yield words.stripes(phrases, phrase[before], before + 1)[0]


def _count_longer(batches: Iterator[pa.RecordBatch], length: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of phrases of ``length`` words whose first and last ``length`` - 1 words are in the bitmap ``frequent``.

    A larger table has more frequent prefixes, and a stripe for each of them
    from every task would be their product. So whole phrases are counted in
    one stripe per language and slice of text, whose number follows the text.
    """
    for batch in slices(batches, "text", STRIPE_BYTES):
        words = Words(batch)
        places = np.arange(max(0, len(words.word) - length + 2))
        for more in range(length - 2):
            places = places[words.goes_on[places + more]]
        terms, langs = _spark_hashes(words.terms), _spark_hashes(words.langs)
        code = langs[words.lang[places]] << np.uint64(MOST_WORDS)
        for at in range(length - 1):
            code ^= terms[words.word[places + at]] << np.uint64(at)
        bit = code % np.uint64(len(frequent) * 64)
        known = np.zeros(len(words.word) + 1, bool)
        known[places] = (frequent[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
        places = np.flatnonzero(known[:-1] & known[1:])
        places = places[words.goes_on[places]]
        prefixes, prefix = words.terms, words.word[places]
        for at in range(1, length):
            _, prefixes, prefix = words.stripes(prefixes, prefix, places + at)
        if len(places):
            yield words.counters(prefixes, prefix, places)


def _merged(stripes: DataFrame) -> DataFrame:
    """Merge stripes element by element: lang, prefix, word and n."""
    entries = stripes.select("lang", "prefix", F.explode("stripe").alias("word", "n"))
    return entries.groupBy("lang", "prefix", "word").agg(F.sum("n").alias("n"))


def _phrase_map(phrases: DataFrame, bits: int) -> np.ndarray:
    """A bitmap with a bit set for each phrase. Its size doesn't depend on their number."""
    words = F.transform(F.split(F.concat_ws(" ", "prefix", "word"), " "), lambda word, at: F.call_function("shiftleft", F.xxhash64(word), at))
    code = F.aggregate(words, F.shiftleft(F.xxhash64("lang"), MOST_WORDS), lambda code, word: code.bitwiseXOR(word))
    marked = phrases.select(code.bitwiseAND(F.lit(bits - 1)).alias("bit"))
    marked = marked.select(F.shiftright("bit", 6).alias("slot"), F.expr("shiftleft(1L, cast(bit & 63 as int))").alias("mask"))
    slots = marked.groupBy("slot").agg(F.bit_or("mask").alias("mask")).toArrow()
    found = np.zeros(bits // 64, np.uint64)
    found[np.asarray(slots.column("slot"))] = np.asarray(slots.column("mask")).view(np.uint64)
    return found


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT, map_bits: int = MAP_BITS) -> DataFrame:
    """Exact counts of all words and phrases of up to five words with ``least`` occurrences or more.

    Gives lang, prefix (all words but the last, joined by spaces), word and n.
    The row with an empty prefix and word counts all words of the language.
    ``docs`` has text and lang. A-Z are lower-cased; a null lang counts as
    ``und``, a null text as empty. ``map_bits`` is a power of two.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    enough = (F.col("n") >= least) | ((F.col("prefix") == "") & (F.col("word") == _ALL))
    found = cut_lineage(_merged(docs.mapInArrow(_count_pairs, _STRIPES)).where(enough))
    phrases = found.where("prefix != ''")
    for length in range(3, MOST_WORDS + 1):
        frequent = docs.sparkSession.sparkContext.broadcast(_phrase_map(phrases, map_bits))
        longer = docs.mapInArrow(lambda batches, length=length, frequent=frequent: _count_longer(batches, length, frequent.value), _STRIPES)
        phrases = _merged(longer).where(F.col("n") >= least)
        phrases = cut_lineage(phrases.select("lang", F.substring_index("word", " ", length - 1).alias("prefix"), F.substring_index("word", " ", -1).alias("word"), "n"))
        found = found.union(phrases)
    return found


def mine_phrases(docs: DataFrame, least: int = LEAST_COUNT, inside_percent: int = INSIDE_PERCENT, map_bits: int = MAP_BITS) -> DataFrame:
    """Score phrases of two to five words by how much more often their parts occur together than apart.

    A phrase of count a, cut into parts of counts l and r, among n words,
    scores floor(1000 * a * n / (l * r)); its lowest-scoring cut counts, of
    equal ones the first. Phrases are dropped if one longer phrase holds
    ``inside_percent`` of their occurrences. Gives lang, phrase, a, l, r, n and
    score. An empty table gives no rows.
    """
    counts = count_phrases(docs, least, map_bits)
    all_words = (F.col("prefix") == "") & (F.col("word") == _ALL)
    totals = counts.where(all_words).select("lang", F.col("n").alias("total"))
    counted = counts.where(~all_words).withColumn("phrase", F.when(F.col("prefix") == "", F.col("word")).otherwise(F.concat_ws(" ", "prefix", "word")))

    # A phrase lies in a longer one at most as often as in the longer one's part that is a word longer than itself.
    longer = counted.where("prefix != ''")
    without_first = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    around = longer.select("lang", F.col("prefix").alias("phrase"), "n").union(longer.select("lang", without_first.alias("phrase"), "n"))
    around = around.groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    kept = longer.join(around, ["lang", "phrase"], "left").where(F.col("most").isNull() | (100 * F.col("most") < inside_percent * F.col("n")))

    words = F.split("phrase", " ")
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut"))
    cuts = cuts.withColumn("left", F.array_join(F.slice("words", 1, F.col("cut")), " ")).withColumn("right", F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " "))
    part = lambda side, name: counted.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
    # Decimals keep the products exact; DIV rounds down.
    exact = lambda name, digits: F.col(name).cast(f"decimal({digits},0)")
    above, below = F.lit(1000).cast("decimal(4,0)") * exact("a", 15) * exact("total", 16), exact("l", 16) * exact("r", 16)
    cuts = cuts.withColumn("above", above).withColumn("below", below).withColumn("score", F.expr("above div below"))
    lowest = cuts.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))
    return lowest.select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score")


def rank_phrases(phrases: DataFrame, most: int = PER_LANGUAGE) -> DataFrame:
    """The ``most`` best phrases of each language, with their rank from 1."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)


def run_mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return rank_phrases(mine_phrases(read_documents(spark, folder))).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
