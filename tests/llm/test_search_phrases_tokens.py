"""Search, phrases and byte-pair encoding against brute force over small tables.

The texts are made up for these tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from stormlake.llm import byte_pairs, mixing, phrases, privacy, search


def _encoding():
    ranks = byte_pairs.read_ranks(byte_pairs.tokenizer_folder())
    return tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def odd_texts():
    draw = random.Random(8)
    pool = ["don't", "we'll", "'sabc", "''s", " ", "  ", "\n\n", "\t", "12345", "été", "日本語。", "x" * 90, "...", "<|endoftext|>", "a", "　", "é", "\x1c", "🙂"]
    mixed = ["".join(draw.choices(pool, k=draw.randint(1, 400))) for _ in range(60)]
    return [None, "", " ", "a", " " * 700, "y" * 900, "'" * 333, "'s" * 300, *mixed, mixed[0]]


def test_encoding_in_chunks_equals_encoding_whole(spark, odd_texts):
    docs = spark.createDataFrame([(i % 70, text, "other", 1) for i, text in enumerate(odd_texts)] + [(None, odd_texts[9], "", 2)] * 2, "doc_id long, text string, ids string, piece int")
    encoding = _encoding()
    want = collections.Counter((i % 70, tuple(encoding.encode_ordinary(text or ""))) for i, text in enumerate(odd_texts))
    want[None, tuple(encoding.encode_ordinary(odd_texts[9]))] = 2
    encoded = byte_pairs.encode_texts(docs, step=64, overlap=24)
    rows = byte_pairs.decode_texts(encoded).collect()
    assert collections.Counter((row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in rows) == want
    assert collections.Counter(bytes(row.decoded) for row in rows) == collections.Counter((text or "").encode() for text in [*odd_texts, odd_texts[9], odd_texts[9]])


def test_most_chunks_are_separate_pieces(spark):
    text = " ".join(random.Random(1).choices(["one", "two,", "three's", "four."], k=4000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    pieces = byte_pairs._pieces(docs, 512, 64).collect()
    assert len(pieces) > len(text) // 512 - 2
    assert max(len(piece.text) for piece in pieces) < 700


def test_very_long_white_space(spark):
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 1_500_000, "x " + "\t" * 1_000_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in byte_pairs.decode_texts(byte_pairs.encode_texts(docs)).collect():
        assert bytes(row.decoded).decode() == texts[row.doc_id]
    encoder = byte_pairs.Encoder(byte_pairs.read_ranks(byte_pairs.tokenizer_folder()))
    for text in ("a" + " " * 5000 + "b", " " * 5000, "a\n" + " " * 3000 + "　" * 3000 + ".", "\t" * 999 + "x"):
        assert encoder.encode(text).tolist() == _encoding().encode_ordinary(text)


def test_round_trip_digests(spark, sf001):
    encoding = _encoding()
    documents = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = byte_pairs.run_encode_round_trip(spark, sf001).collect()
    assert len(rows) == len(documents)
    for row in rows:
        text = documents[row.doc_id]
        ids = encoding.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def _brute_search(documents, queries, best):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    split = lambda text: term.findall((text or "").translate(lower))
    counts = [(i, collections.Counter(split(text))) for i, text in documents if split(text)]
    n_all, length = len(counts), sum(own.total() for _, own in counts)
    df = collections.Counter(word for _, own in counts for word in own)
    found = []
    for item, text in queries:
        scores = []
        for i, own in counts:
            m = 100 - 50 + (50 * own.total() * n_all) // length
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * df[word] + 1))) * ((1000000000 * own[word]) // (1000 * own[word] + 20 * m)) for word in set(split(text)) if own[word])
            scores += [(-score, i)] * (score > 0)
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)]
    return found


@pytest.mark.parametrize("block_terms", [3, 1000])
def test_search_equals_scoring_every_document(spark, monkeypatch, block_terms):
    draw = random.Random(2)
    vocabulary = ["Alpha", "beta", "ÉTÉ", "été", "x1", "gamma-ray", "日本", "delta", "the", "THE", "of"]
    text = lambda: " ".join(draw.choices(vocabulary, range(1, 12), k=draw.choice([1, 3, 3, 8, 8, 8, 60])))
    documents = [(i, text()) for i in range(400)] + [(i, "the of the of") for i in range(400, 460)] + [(900, None), (901, ""), (902, "?!")]
    queries = [(i, " ".join(draw.sample(vocabulary, 3))) for i in range(8)] + [(20, None), (21, "absent"), (22, "the"), (23, "x1 X1 beta!")]
    monkeypatch.setattr(search, "BLOCK_DOCS", 37)
    docs = spark.createDataFrame([(*row, 1, "") for row in documents], "doc_id long, text string, score int, rank string")
    found = search.search(docs.repartition(5), spark.createDataFrame(queries, "item_id long, text string"), 10, block_terms)
    assert sorted(map(tuple, found.collect())) == sorted(_brute_search(documents, queries, 10))


def test_search_of_nothing(spark):
    docs, queries = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert search.search(docs, queries).count() == 0
    assert search.search(queries.withColumnRenamed("item_id", "doc_id"), queries.limit(0)).count() == 0


def _brute_phrases(documents, least, most):
    counts, totals = collections.Counter(), collections.Counter()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for lang, text in documents:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    candidates = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    inside = lambda part, whole: any(whole[i : i + len(part)] == part for i in range(len(whole) - len(part) + 1))
    for (lang, phrase), a in candidates.items():
        if any(own == lang and len(longer) > len(phrase) and inside(phrase, longer) and 100 * b >= 100 * a for (own, longer), b in candidates.items()):
            continue
        cuts = []
        for k in range(1, len(phrase)):
            left, right = counts[lang, phrase[:k]], counts[lang, phrase[k:]]
            cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.append((lang, " ".join(phrase), a, left, right, totals[lang], score))
    ranked = []
    for lang in totals:
        own = sorted((row for row in found if row[0] == lang), key=lambda row: (-row[6], -row[2], row[1].encode()))[:most]
        ranked += [(lang, rank, *row[1:]) for rank, row in enumerate(own, 1)]
    return ranked


@pytest.mark.parametrize("map_bits", [64, 1 << 16])
def test_phrases_equal_counting_everything(spark, monkeypatch, map_bits):
    draw = random.Random(4)
    vocabulary = ["New", "york", "of", "the", "city", "hall", "é\x01", "a'b", "日本"]
    common = ["the city hall of york", "The City Hall", "new york new york new york"]
    text = lambda: draw.choice([" ", "\t ", ", ", "\n"]).join(draw.choices([*vocabulary, *common], k=draw.randint(0, 30)))
    documents = [(draw.choice(["en", "fr", None]), text()) for _ in range(300)] + [("en", None), ("xx", ""), ("fr", "the the the the the the the")]
    monkeypatch.setattr(phrases, "STRIPE_BYTES", 2000)
    docs = spark.createDataFrame([(*row, 1) for row in documents], "lang string, text string, n int").repartition(4)
    found = phrases.rank_phrases(phrases.mine_phrases(docs, 12, map_bits=map_bits), 40)
    assert sorted(map(tuple, found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())) == sorted(_brute_phrases(documents, 12, 40))


def test_phrases_of_nothing(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_many_numbers_in_one_text(spark):
    """The spans of a text with very many matches are those of its parts, moved."""
    part = "card 4111 1111 1111 1111, call +44 20 7946 0958 or 10.0.0.1 then 12-34 56.78 "
    docs = spark.createDataFrame([(1, part), (2, part * 3000)], "doc_id long, text string")
    found = {row.doc_id: row.spans for row in privacy.find_spans(docs).collect()}
    assert {span.kind for span in found[1]} >= {"card", "phone", "ip"}
    moved = [(span.kind, span.start + at * len(part), span.end + at * len(part)) for at in range(3000) for span in found[1]]
    assert [(span.kind, span.start, span.end) for span in found[2]] == moved


@pytest.mark.parametrize("points", [1, 2, 3, 10, 97, 1000])
def test_golden_steps_visit_every_point(points):
    step = mixing.golden_step(points)
    assert sorted(n * step % points for n in range(points)) == list(range(points))


def test_counts_of_long_phrases_leave_a_slice_in_one_row_per_language():
    texts = [" ".join(f"w{(at * at) % 97}" for at in range(own, own + 300)) for own in range(20)]  # made up
    batch = pa.RecordBatch.from_pydict({"lang": ["de", "en"] * 10, "text": texts})
    every = np.full(1, 2**64 - 1, np.uint64)  # takes all phrases for frequent
    rows = [row for found in phrases._count_longer(iter([batch]), 3, every) for row in found.to_pylist()]
    assert sorted(row["lang"] for row in rows) == ["de", "en"]
    for row in rows:
        words = [text.split() for lang, text in zip(["de", "en"] * 10, texts) if lang == row["lang"]]
        assert dict(row["stripe"]) == collections.Counter(" ".join(own[at : at + 3]) for own in words for at in range(len(own) - 2))
