"""Language identification by compression.

For each language some labelled texts become a raw-content zstandard
dictionary. A text is compressed with each dictionary in turn, and the
language whose dictionary makes it smallest is chosen. If the runner-up is
nearly as small, the choice is marked as rejected. Both sides are in lower
case, so that capitals don't hide the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .texts import read_documents

#: Labelled documents read per language, and bytes of dictionary made of them.
SAMPLE_DOCUMENTS = 400
DICTIONARY_BYTES = 1 << 15
#: Longest text, in bytes, that enters a dictionary whole, and characters of the stretch taken from a longer one.
WHOLE_BYTES = DICTIONARY_BYTES // 4
STRETCH = WHOLE_BYTES // 4
#: A long text is compressed in pieces, so that its own history doesn't outweigh the dictionary.
PIECE_BYTES = 1 << 13
#: Least share of bytes that the best dictionary must save over the second for a sure verdict.
LEAST_MARGIN = 0.01
UNKNOWN = "und"


def settings():
    """Compression that also finds short matches (four bytes), in tables small enough to reset for each piece."""
    import zstandard

    return zstandard.ZstdCompressionParameters.from_level(
        5, strategy=zstandard.STRATEGY_LAZY, min_match=4, hash_log=14, chain_log=14, search_log=3, write_content_size=False, write_dict_id=False
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of the dictionaries, to measure accuracy: a quarter, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def build_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for each language, from a bounded sample of ``labelled`` (doc_id, text, lang).

    Documents are taken in the order of a hash of their ids, up to
    SAMPLE_DOCUMENTS; those that don't fit the space left are passed over.
    A text over WHOLE_BYTES gives one stretch, from a place that its id
    decides, so languages of long texts alone are learned too. Rows with a
    null language or text don't count. Texts are looked up for the sample only.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    start = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.greatest(F.length("text") - STRETCH, F.lit(0)) + 1).cast("int") + 1
    piece = F.when(F.octet_length("text") <= WHOLE_BYTES, F.col("text")).otherwise(F.substring("text", start, F.lit(STRETCH)))
    order = F.struct(F.xxhash64(F.col("doc_id").cast("string")), "doc_id")
    ranked = usable.select("doc_id", "lang", F.row_number().over(Window.partitionBy("lang").orderBy(order)).alias("rank"))
    sample = F.broadcast(ranked.where(F.col("rank") <= SAMPLE_DOCUMENTS))
    texts = usable.join(sample, ["doc_id", "lang"]).select("lang", "rank", piece.alias("text")).orderBy("lang", "rank", "text")
    parts: dict[str, list[bytes]] = {}
    for row in texts.toLocalIterator():
        held, text = parts.setdefault(row.lang, []), row.text.lower().encode()
        if sum(map(len, held)) + len(text) <= DICTIONARY_BYTES:
            held.append(text)
    return {lang: b"\n".join(held) for lang, held in sorted(parts.items()) if held}


def identify(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """Add lang_pred, score and lang_rejected to ``docs``, judging each whole text alone.

    score (0 to 1) is the share of bytes that the best dictionary saves over
    the second best, 1 if there is only one. A null text, or one without a
    letter, is ``und`` with score 0 and rejected; so is everything if there
    are no dictionaries. Equal sizes go to the first language by name. Columns
    of the same names are replaced.
    """
    names = list(dictionaries)
    kept = [name for name in docs.columns if name not in ("lang_pred", "score", "lang_rejected")]
    source = docs.select(*kept, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    schema = source.drop("_letters").schema.add("lang_pred", "string").add("score", "double").add("lang_rejected", "boolean")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        compressors = []
        for name in names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=settings())
            compressors.append(zstandard.ZstdCompressor(dict_data=content, compression_params=settings()))

        def verdict(text, letters: bool) -> tuple[str, float]:
            if not letters or not compressors:
                return UNKNOWN, 0.0
            data = text.as_py().lower().encode()
            pieces = [data[at : at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
            sizes = [sum(len(compressor.compress(piece)) for piece in pieces) for compressor in compressors]
            best = min(range(len(sizes)), key=sizes.__getitem__)
            second = min((size for n, size in enumerate(sizes) if n != best), default=None)
            return names[best], 1.0 if second is None else 1 - sizes[best] / second

        for batch in batches:
            found = [verdict(*row) for row in zip(batch.column("text"), batch.column("_letters").to_pylist(), strict=True)]
            arrays = [batch.column(name) for name in kept]
            arrays += [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            arrays.append(pa.array([x[1] < LEAST_MARGIN for x in found], pa.bool_()))
            yield pa.RecordBatch.from_arrays(arrays, [*kept, "lang_pred", "score", "lang_rejected"])

    return source.mapInArrow(judge, schema)


def run_identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, with dictionaries from those that aren't held out."""
    docs = read_documents(spark, folder)
    dictionaries = build_dictionaries(docs.where(~held_out(F.col("doc_id"))))
    judged = identify(docs.select("doc_id", "text"), dictionaries)
    return judged.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "lang_rejected")
