"""Personal data in texts: patterns propose spans, checksums and nearby words decide.

Everything is a column expression. The patterns are written so that a regular
expression never recurses or backtracks over a long run: separators that
continue a number or a domain are first replaced by marker characters of the
same length, which turns repeated groups into plain character classes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import read_documents

#: Kinds in the order in which spans with the same start are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone")
#: Score that a span needs.
LEAST_SCORE = 0.5
#: Code points before a span in which a context word counts.
CONTEXT = 32
#: Matches whose spans are gathered in one array.
STRETCH = 256
CONTEXT_WORDS = {
    "email": "mail|contact|contacto|kontakt",
    "ip": r"\bip\b|address|host|server",
    "card": "card|visa|credit|karte|carte|tarjeta",
    "phone": "phone|call|mobile|fax|telefon|téléphone|teléfono",
    "iban": "iban|bank|account|konto|compte|cuenta",
    "local_phone": r"phone|\bcall\b|\btel\b|mobile|\bfax\b|telefon|téléphone|teléfono",
}

#: Characters for private use, which stand for separators inside a number or a domain, and for themselves.
_IN_NUMBER, _IN_DOMAIN, _OTHER = "\ue000", "\ue001", "\ue002"
_LOCAL = f"[A-Za-z0-9.{_IN_DOMAIN}_%+-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++{_IN_DOMAIN}[A-Za-z0-9{_IN_DOMAIN}-]++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
CARD = f"[0-9][0-9{_IN_NUMBER}]++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
LOCAL_PHONE = r"(?<![A-Za-z0-9+.(-])\(?[0-9]{2,5}\)?(?:[\x20./-][0-9]{2,5}){1,4}(?![A-Za-z0-9]|[.-][0-9])"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod97(match: Column) -> Column:
    """Remainder of an account number by its checksum rule: first four signs last, letters as two digits."""
    signs = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substring(signs, 5, 40), F.substring(signs, 1, 4))
    value = lambda sign: F.when(sign.between("0", "9"), F.ascii(sign) - 48).otherwise(F.ascii(sign) - 55)
    step = lambda total, sign: ((total * F.when(sign.between("0", "9"), 10).otherwise(100) + value(sign)) % 97).cast("int")
    return F.aggregate(F.regexp_extract_all(moved, F.lit("."), F.lit(0)), F.lit(0), step)


def _spans(text: Column, kind: str, pattern: str, score: Callable[[Column], Column]) -> Column:
    """Array of (start, rank, kind, end, score) of all matches with a high enough score; null for a null text.

    The text between matches and the matches themselves give the positions, in
    code points. Matches are taken in stretches of STRETCH, each with an array of
    its own, as adding to an array copies it: so the time grows with the
    number of matches, not with its square.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    rank, item = KINDS.index(kind), "struct<start:int,rank:int,kind:string,end:int,score:double>"
    state = lambda at, before, found: F.struct(at.alias("at"), before.alias("before"), found.alias("found"))

    def step(held: Column, part: Column) -> Column:
        start = held["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        before = F.substring(F.concat(held["before"], part["gap"]), -CONTEXT, CONTEXT)
        near = F.when(F.lower(before).rlike(CONTEXT_WORDS[kind]), 0.3).otherwise(0.0)
        points = score(part["match"])
        total = F.when(points > 0, F.least(points + near, F.lit(1.0))).otherwise(0.0)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), total.alias("score"))
        found = F.when(part["match"].isNotNull() & (total >= LEAST_SCORE), F.array_append(held["found"], span)).otherwise(held["found"])
        return state(end, F.substring(F.concat(before, F.coalesce(part["match"], F.lit(""))), -CONTEXT, CONTEXT), found)

    def stretch(parts: Column, held: Column, number: Column) -> Column:
        own = state(held["at"], held["before"], F.expr(f"cast(array() as array<{item}>)"))
        done = F.aggregate(F.slice(parts, number * STRETCH + 1, F.lit(STRETCH)), own, step)
        return F.transform(F.array(done), lambda done: state(done["at"], done["before"], F.array_append(held["found"], done["found"])))[0]

    def spans(parts: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / STRETCH).cast("int"))
        start = state(F.lit(0), F.lit(""), F.expr(f"cast(array() as array<array<{item}>>)"))
        return F.aggregate(numbers, start, lambda held, number: stretch(parts, held, number), lambda held: F.flatten(held["found"]))

    # A lambda's argument is computed once, however often it is read.
    return F.when(text.isNotNull(), F.transform(F.array(parts), spans)[0])


def find_spans(docs: DataFrame) -> DataFrame:
    """Add ``spans`` to ``docs``: kind, start, end (exclusive, in code points) and score of each find, by start.

    Kinds: email; ip, with parts up to 255; card, 12 to 19 digits that pass
    the Luhn check; phone, an international number of 9 to 15 digits; iban, if
    the mod-97 check holds; local_phone, only after a word such as "call". A
    null or empty text has no spans. A column named spans is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    clean = F.when(text.rlike(f"[{_IN_NUMBER}{_IN_DOMAIN}]"), F.translate(text, _IN_NUMBER + _IN_DOMAIN, _OTHER * 2)).otherwise(text)
    found = docs.drop("spans").withColumn("_clean", clean)
    clean = F.col("_clean")
    domains = F.when(clean.contains("@"), F.regexp_replace(clean, r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", _IN_DOMAIN))
    numbers = F.when(clean.rlike(r"[0-9][0-9\x20-]{10}"), F.regexp_replace(clean, r"(?<=[0-9])[\x20-](?=[0-9])", _IN_NUMBER))
    found = found.withColumns(
        {
            "_email": domains,
            "_card": numbers,
            "_ip": F.when(clean.rlike(r"[0-9]\.[0-9]++\.[0-9]"), clean),
            "_phone": F.when(clean.contains("+"), clean),
            "_iban": F.when(clean.rlike(r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}"), clean),
            "_local_phone": F.when(clean.rlike(r"[0-9]{2}\)?[\x20./-][0-9]{2}"), clean),
        }
    )
    n_digits = lambda match: F.length(_digits(match))
    scores = {
        "email": (EMAIL, lambda match: F.lit(0.7)),
        "ip": (IP, lambda match: F.when(match.rlike(IP_PARTS), 0.6).otherwise(0.0)),
        "card": (CARD, lambda match: F.when(n_digits(match).between(12, 19) & F.call_function("luhn_check", _digits(match)), 0.7).otherwise(0.0)),
        "phone": (PHONE, lambda match: F.when(n_digits(match).between(9, 15), 0.6).otherwise(0.0)),
        "iban": (IBAN, lambda match: F.when(_mod97(match) == 1, 0.7).otherwise(0.0)),
        "local_phone": (LOCAL_PHONE, lambda match: F.when(n_digits(match).between(7, 15), 0.3).otherwise(0.0)),
    }
    none = F.expr("cast(array() as array<struct<start:int,rank:int,kind:string,end:int,score:double>>)")
    lists = [F.coalesce(_spans(F.col(f"_{kind}"), kind, *scores[kind]), none) for kind in KINDS]
    merged = F.transform(F.array_sort(F.concat(*lists)), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["score"].alias("score")))
    return found.withColumn("spans", merged).drop("_clean", *(f"_{kind}" for kind in KINDS))


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with each span's content replaced by its kind in angle brackets; overlapping ones show the first."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(held: Column, span: Column) -> Column:
        gap = F.substring(text, held["at"] + 1, span["start"] - held["at"])
        out = F.concat(held["out"], gap, F.lit("<"), span["kind"], F.lit(">"))
        fresh = span["start"] >= held["at"]
        return F.struct(F.when(fresh, span["end"]).otherwise(held["at"]).alias("at"), F.when(fresh, out).otherwise(held["out"]).alias("out"))

    return F.aggregate(spans, start, step, lambda held: F.concat(held["out"], F.substring(text, held["at"] + 1, F.char_length(text))))


def run_find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a checksum of those of the four base kinds."""
    found = find_spans(read_documents(spark, folder).select("doc_id", "text")).select("doc_id", "spans")
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda span: span["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
