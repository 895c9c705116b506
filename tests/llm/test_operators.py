"""Corpus operators against brute force, exact round trips and held-out accuracy.

The texts, numbers and addresses are made up for these tests.
"""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stormlake.llm import boilerplate, byte_pairs, fingerprints, language, mixing, packing, privacy, quality, repeats, similarity, token_counts
from stormlake.llm.texts import read_documents

from ..helpers import data_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, spans int, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeéüñ", k=draw.randint(2, 8))) for _ in range(400)]
    text = lambda n: " ".join(draw.choices(vocabulary, k=n))
    shared, base = text(60), text(120)
    near = [" ".join("changed" if i == at else word for i, word in enumerate(base.split())) for at in (5, 60, 119)]
    odd = [None, "", " \n\t", "one", "one", "two words", "x" * 5000, "ab " * 2000, "日本語 " * 90, "\n".join([text(9), "same line", "same line", "", text(9)])]
    return [*odd, base, base, *near, text(30) + " " + shared + text(20), text(45) + " " + shared, *(text(draw.randint(1, 300)) for _ in range(20)), text(30000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 5 else "xx", None if i % 7 == 0 else f"s{i % 3}", 0, "other", 1, "other") for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.01")


def test_repeated_passages(docs, texts):
    raw = {i: text.encode() for i, text in texts.items()}
    seen = collections.Counter(data[at : at + 200] for data in raw.values() for at in range(len(data) - 199))
    for row in repeats.remove_repeats(docs).collect():
        data, covered, done = raw[row.doc_id], bytearray(len(raw[row.doc_id])), 0
        for at in range(len(data) - 199):
            if seen[data[at : at + 200]] > 1:
                covered[max(at, done) : at + 200] = b"\1" * (at + 200 - max(at, done))
                done = at + 200
        kept = bytes(byte for byte, gone in zip(data, covered, strict=True) if not gone)
        spans = len(re.findall(b"\1+", bytes(covered)))
        assert (row.kept, row.n_removed, row.n_spans, row.kept_sha256) == (kept, sum(covered), spans, hashlib.sha256(kept).hexdigest()), row.doc_id


def test_common_line_in_different_texts(spark, monkeypatch):
    """The spans around a line that many texts share don't meet in one task, and passages around it are still found."""
    draw = random.Random(8)
    text = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    line, passage = text(150), text(90)
    rows = [(i, text(300) + line + (passage if i % 10 == 0 else "") + text(300)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    merged = {row.doc_id: row.kept for row in repeats.remove_repeats(docs).collect()}
    judge = repeats._judge

    def watched(batches):
        batches = list(batches)
        spans = collections.Counter(anchor for batch in batches for anchor in batch.column("anchor").to_pylist())
        assert max(spans.values(), default=0) <= 20
        return judge(iter(batches))

    monkeypatch.setattr(repeats, "MOST_SPANS", 20, raising=False)
    monkeypatch.setattr(repeats, "_judge", watched)
    assert {row.doc_id: row.kept for row in repeats.remove_repeats(docs).collect()} == merged
    assert all((len(merged[i]) < 620) == (i % 10 == 0) for i in merged)


def test_packing_round_trip(docs, texts):
    rows = packing.pack_documents(docs, keep_ids=True).collect()
    encoding = byte_pairs.Encoder(byte_pairs.read_ranks(byte_pairs.tokenizer_folder())).encoding
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
        assert zlib.crc32(b"".join(i.to_bytes(4, "little") for i in row.ids)) == row.ids_crc32
    for doc_id, text in texts.items():
        own = sorted(pieces[doc_id], key=lambda row: row.start)
        ids = [i for row in own for i in row.ids]
        assert ids == [*encoding.encode_ordinary(text), packing.END_ID]
        assert [row.start for row in own] == [0, *itertools.accumulate(row.length for row in own[:-1])]
    lengths = []
    for own in sequences.values():
        own.sort(key=lambda row: row.offset)
        assert [row.offset for row in own] == [0, *itertools.accumulate(row.length for row in own[:-1])]
        lengths.append(sum(row.length for row in own))
    assert max(lengths) <= 2048
    assert sum(length not in packing.TIERS for length in lengths) <= 3  # one for each task


def _shingles(text: str) -> set:
    words = WORD.findall(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(docs, texts):
    sets = {i: _shingles(text) for i, text in texts.items()}
    links, leader = collections.Counter(), {i: i for i in texts}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and len(sets[a] & sets[b]) * 5 >= 4 * len(sets[a] | sets[b]):
            links.update((a, b))
            old, new = sorted((leader[a], leader[b]))[::-1]
            leader = {i: new if own == old else own for i, own in leader.items()}
    got = {r.doc_id: (r.class_id, r.n_links) for r in similarity.near_duplicates(docs).collect()}
    assert got == {i: (leader[i], links[i]) for i in texts}


def test_large_group_of_near_copies_in_blocks(spark, monkeypatch):
    words = [f"w{i}" for i in range(100)]
    rows = [(n, " ".join("new" + str(n) if i == n else word for i, word in enumerate(words))) for n in range(60)]
    monkeypatch.setattr(similarity, "BLOCK", 16)
    got = similarity.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sets = [_shingles(text) for _, text in rows]
    near = lambda a, b: len(a & b) * 5 >= 4 * len(a | b)
    assert {r.doc_id: r.n_links for r in got} == {i: sum(near(a, b) for b in sets) - 1 for i, a in enumerate(sets)}
    assert {r.class_id for r in got} == {0}


def test_missing_and_repeated_ids_of_near_duplicates(spark, texts):
    base = texts[10]
    near = base.replace(base.split()[60], "changed", 1)
    rows = [(None, base), (None, near), (None, "some other words that are alone here"), (7, "words of one document"), (7, "and those of another"), (7, "and those of another"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(r.n_links for r in similarity.near_duplicates(table).collect())
    assert got == [0, 0, 0, 1, 1, 1, 1]
    kept = [r.text for r in similarity.keep_one_of_each_class(table).collect()]
    assert len(kept) == 5 and set(kept) > {None, rows[2][1], rows[3][1], rows[4][1]}
    named = similarity.near_duplicates(table.union(spark.createDataFrame([(9, base)], table.schema))).where("n_links = 2").collect()
    assert [r.class_id for r in named] == [9, 9, 9]


def test_token_counts_follow_edits(docs, texts):
    draw, encoding = random.Random(3), byte_pairs.Encoder(byte_pairs.read_ranks(byte_pairs.tokenizer_folder())).encoding
    for text in texts.values():
        leaves = token_counts.cut_leaves(text)
        count = lambda part: len(encoding.encode_ordinary(part))
        tree = token_counts.CountTree(list(map(len, leaves)), list(map(count, leaves)))
        assert tree.total == (len(text), count(text))
        for new in ("", " ", "new words", "\n\n", "'s"):
            start = draw.randint(0, len(text))
            end = min(len(text), start + draw.choice([0, 1, 30, 900]))
            expected = text[:start] + new + text[end:]
            text, _ = tree.edit(text, start, end, new, count)
            assert text == expected and tree.total == (len(text), count(text))
    edits = F.when(F.col("doc_id") % 2 == 0, F.array(F.struct(F.lit(2).alias("start"), F.lit(9).alias("end"), F.lit("xy").alias("text"))))
    counted = token_counts.count_tokens(docs.select("doc_id", "text", edits.alias("edits")))
    for row in token_counts.recount_edited(counted).collect():
        old = texts[row.doc_id]
        assert row.text == (old if row.doc_id % 2 else old[:2] + "xy" + old[9:])
        assert row.n_tokens == len(encoding.encode_ordinary(row.text))


def test_fingerprints(spark):
    text = "First words of a paragraph that goes on for a while.\nSecond one.\n\nNew section with its own words and more of them."
    rows = [(text, text), (text, text.replace("Second", "Other")), (text, "nothing alike in here at all"), (None, ""), ("", "a")]
    one, other = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    got = spark.createDataFrame(rows, "a string, b string").select((one == other).alias("same"), fingerprints.likeness(one, other).alias("near"), fingerprints.edited_paragraphs(one, other).alias("edited")).collect()
    assert [r.same for r in got] == [True, False, False, True, False]
    assert got[0].near == 1 and 0.5 < got[1].near < 1 and got[2].near == 0 and got[3].near == 1 and got[4].near == 0
    assert got[0].edited == [] and got[1].edited == [1]


def test_edits_are_located_by_branch(spark):
    draw, lines = random.Random(3), [f"line {n} with some words of its own, more than one piece long" for n in range(12)]
    rows, expected = [], []
    for _ in range(60):
        old = [draw.choice(lines) for _ in range(draw.randint(1, 9))]
        new = list(old)
        for _ in range(draw.randint(0, 2)):
            at = draw.randint(0, len(new))
            new[at : at + draw.randint(0, 1)] = [draw.choice([*lines, "a new line", "another one"])] * draw.randint(0, 2)
        new = new or [""]
        head = next((n for n, (a, b) in enumerate(zip(old, new)) if a != b), min(len(old), len(new)))
        tail = next((n for n, (a, b) in enumerate(zip(old[head:][::-1], new[head:][::-1])) if a != b), min(len(old), len(new)) - head)
        rows.append(("\n".join(old), "\n".join(new)))
        expected.append([n for n in range(head, len(new) - tail) if new[n] not in old[head : len(old) - tail]])
    rows.append(("\n".join(lines), "\n".join(["put in at the top", *lines])))
    expected.append([0])
    found = fingerprints.edited_paragraphs(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))
    got = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], "n int, a string, b string").select("n", found.alias("edited")).orderBy("n").collect()
    assert [r.edited for r in got] == expected


def test_quality_counts(docs, texts):
    model = quality.Model(quality.np.zeros(3 * quality.BUCKETS, "float32"))
    for row in quality.judge_quality(docs, model).collect():
        text = texts[row.doc_id]
        words = WORD.findall(text)
        windows = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = collections.Counter(line for line in text.split("\n") if WORD.search(line))
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(n - 1 for n in lines.values()), len(again))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected, row.doc_id
        assert row.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))


def test_quality_on_unseen_labels(spark, tables):
    docs, labels = read_documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet")
    unseen = F.col("doc_id") % 3 == 0
    judged = quality.judge_quality(docs.where(unseen), quality.fit_quality(docs, labels.where(~unseen)))
    found = judged.where("not base_failed").join(labels.withColumnRenamed("quality", "good"), "doc_id").select(F.avg((F.col("kept") == (F.col("good") == 1)).cast("int"))).first()[0]
    assert found > 0.9


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _base_spans(text: str) -> list[str]:
    digits = lambda found: re.sub("[^0-9]", "", found)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(part) <= 255 for part in found.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda found: 12 <= len(digits(found)) <= 19 and _luhn(digits(found))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 9 <= len(digits(found)) <= 15),
    }
    found = [(m.start(), n, kind, m.end()) for n, (kind, (pattern, valid)) in enumerate(kinds.items()) for m in re.finditer(pattern, text) if valid(m[0])]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_personal_data(spark):
    parts = ["a.b@c.de", "x@y", "a@b.c%d@e.f", "@", ".", "..", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "0010.0.0.255", "4111 1111-1111 1111", "4111  1111", "4111111111111111", "+1 (988) 555-2485", "+12", "é😀", "", "-", " ", "7", "+"]
    draw = random.Random(8)
    made = ["".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(400)]
    made += [None, "", "7 " * 30000, "a" * 200000, "a." * 30000, "IBAN DE89 3704 0044 0532 0130 00", "DE88 3704 0044 0532 0130 00", "call 030 1234 567 now", "030 1234 567"]
    got = privacy.find_spans(spark.createDataFrame(list(enumerate(made)), "doc_id int, text string")).collect()
    for row in got:
        base = [f"{s.kind}:{s.start}:{s.end}" for s in row.spans if s.kind in privacy.BASE_KINDS]
        assert base == _base_spans(row.text or ""), row.text[:200]
    extra = [[s.kind for s in row.spans if s.kind not in privacy.BASE_KINDS] for row in sorted(got, key=lambda row: row.doc_id)[-4:]]
    assert extra == [["iban"], [], ["local_phone"], []]


def test_masking(spark):
    found = privacy.find_spans(spark.createDataFrame([("mail é a@b.cd or 1.2.3.4",)], "text string"))
    assert found.select(privacy.mask_spans(F.col("text"), F.col("spans"))).first()[0] == "mail é <email> or <ip>"


def test_source_mix(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    size = {i: len(WORD.findall(text)) for i, text in texts.items()}
    sources = collections.defaultdict(int)
    for row in rows:
        assert row.size == size[row.doc_id] and 0 <= row.taken <= 2 * row.size
        sources[row.source] += row.size
    order = sorted(sources, key=lambda name: (name is None, name or ""))
    weight = {name: (5, 2, 1)[i % 3] for i, name in enumerate(order)}
    left, open_, target = 1.5 * sum(sources.values()), set(order), {}
    while full := {s for s in open_ if weight[s] * left / sum(weight[o] for o in open_) > 2 * sources[s]}:
        target |= {s: 2 * sources[s] for s in full}
        left, open_ = left - sum(target[s] for s in full), open_ - full
    target |= {s: weight[s] * left / sum(weight[o] for o in open_) for s in open_}
    for name in order:
        own = [row for row in rows if row.source == name]
        assert own[0].target == pytest.approx(target[name]) and own[0].source_size == sources[name]
        assert sum(row.taken for row in own) == pytest.approx(target[name], rel=0.01, abs=4)
    assert sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect())) == sorted(map(str, rows))


def test_small_sources_reach_their_targets(spark):
    """Sources of three words beside one of eight million get all that they are due."""
    large = spark.range(80).selectExpr("id as doc_id", "repeat('w ', 100000) as text", "'large' as source")
    small = spark.range(100, 160).selectExpr("id as doc_id", "'a few words' as text", "concat('small', id) as source")
    mixed = mixing.mix_sources(large.union(small)).where("source != 'large'").collect()
    assert len(mixed) == 60 and all(row.taken == row.target == 6 for row in mixed)
    places = sorted(row.first_slot for row in mixed)
    assert max(b - a for a, b in itertools.pairwise(places)) < places[-1] / 15  # spread over the whole mix


def test_weights_hold_along_the_mix(spark):
    rows = [(i, f"text {i} " + "word " * 20, "en", f"s{i % 3}", 0) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mix = [row.source for row in corpus_pipeline.mix_to_weights(spark, docs, "").collect()]
    whole = collections.Counter(mix)
    assert len(whole) == 3 and len(mix) == pytest.approx(1350, abs=3)
    for at in range(0, len(mix) - 50, 50):
        part = collections.Counter(mix[at : at + 50])
        assert all(abs(part[source] - 50 * n / len(mix)) <= 3 for source, n in whole.items())


def test_boilerplate(spark):
    rows = [(i, "big.example", f"Home page\nwords of page {i} that are its own and go on\n\nAll rights reserved ") for i in range(20)]
    rows += [(90, "small.example", "Home page\nalone"), (91, None, None), (92, None, "")]
    got = {r.page_id: r for r in boilerplate.drop_boilerplate(spark.createDataFrame(rows, "page_id int, host string, text string"), "host").collect()}
    assert len(got) == 23 and got[3].text == "words of page 3 that are its own and go on\n" and (got[3].n_lines, got[3].n_dropped) == (3, 2)
    assert (got[90].text, got[91].text, got[92].text) == ("Home page\nalone", None, "")
    html = "<html><script>var t='</p>';</script><nav><a href=x>Menu</a></nav><!-- no --><p>One <b>two</b> &amp; three<br>four</p></html>"
    page = spark.createDataFrame([(html, "https://u@Www.Example.com:80/x")], "html string, url string")
    assert tuple(page.select(boilerplate.page_text(F.col("html")), boilerplate.host(F.col("url"))).first()) == ("Menu\nOne two & three\nfour", "www.example.com")


def test_lines_on_few_documents_of_a_source(spark):
    """Lines on 2 to 10 % of a source go, from other sources too if all share them; rarer lines stay."""
    shares = {"a": {"on 9 %": 27, "on 3 %": 9, "on 1 %": 5}, "b": {"on 9 %": 5}}
    rows = []
    for source, lines in shares.items():
        for i in range(300):
            own = [f"first words of document {i} in {source}", *(line for line, n in lines.items() if i < n), f"last words of document {i} in {source}"]
            rows.append((len(rows), "\n".join(own), "en", source, 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = {row.doc_id: row.text for row in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert got == {i: text.replace("\non 9 %", "").replace("\non 3 %", "") for i, text, *_ in rows}


def test_language_of_held_out_documents(spark, tables):
    found = language.run_identify_language(spark, tables).where("held_out").join(read_documents(spark, tables).select("doc_id", "lang"), "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_of_long_texts_alone_are_learned(spark):
    # Made up for the test: words of two invented languages, one of them in long texts only.
    words = {"short": ["kala", "miro", "tesu", "vonda"], "long": ["brixt", "gnorp", "flimsch", "dwarg"]}
    draw = random.Random(2)
    text = lambda lang, n: " ".join(draw.choice(words[lang]) for _ in range(n))
    rows = [(i, text("short", 50), "short") for i in range(20)] + [(100 + i, text("long", 20_000), "long") for i in range(5)]
    learned = language.build_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert set(learned) == {"short", "long"} and max(map(len, learned.values())) <= language.DICTIONARY_BYTES + 100
    found = language.identify(spark.createDataFrame([(text("short", 30),), (text("long", 30),)], "text string"), learned)
    assert [row.lang_pred for row in found.collect()] == ["short", "long"]


def test_language_of_odd_texts(docs, texts):
    for row in language.identify(docs, {"a": b"some words", "b": b"other words"}).collect():
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, texts[row.doc_id]))) and 0 <= row.score <= 1


def test_empty_tables(spark, docs):
    none = docs.where("false")
    empty = [repeats.remove_repeats(none), packing.pack_documents(none), boilerplate.drop_boilerplate(none, "source"), similarity.near_duplicates(none), token_counts.count_tokens(none)]
    empty += [quality.judge_quality(none, quality.fit_quality(none, spark.createDataFrame([], "doc_id long, quality int"))), privacy.find_spans(none), mixing.mix_sources(none), language.identify(none, language.build_dictionaries(none))]
    assert [found.count() for found in empty] == [0] * 9


def test_repeated_rows(docs):
    twice = docs.where("doc_id in (3, 10, 40)").unionAll(docs.where("doc_id in (3, 10, 40)"))
    assert {(r.doc_id, r.n_removed == r.n_bytes or r.n_bytes < 200) for r in repeats.remove_repeats(twice).collect()} == {(3, True), (10, True)} | ({(40, True)} if docs.where("doc_id = 40").count() else set())
    assert all(r.n_links >= 1 for r in similarity.near_duplicates(twice).collect())
    assert mixing.mix_sources(twice).count() == twice.count()
