"""Byte-level BPE encoding and decoding of texts of any length.

A tokenizer first splits a text into pre-tokens and then merges bytes within
each. A long text is cut into chunks that overlap, and tasks split the chunks
into pre-tokens in parallel. Where two neighbours agree on a boundary within
their overlap, everything after it is split alike, so the text can be cut
there: the pieces between these seams are encoded on their own, and their ids
one after another are those of the whole text. Neighbours that don't agree, as
in the middle of a very long word, stay together in one piece.

Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from .texts import read_documents, slices

#: How this vocabulary's byte-level tokenizer splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters between the starts of two chunks, and those that neighbours share.
CHUNK = 1 << 14
OVERLAP = 1 << 8
#: A boundary depends on at most so many characters after it.
_AHEAD = 3
_PRE_TOKEN = regex.compile(SPLIT_PATTERN)
#: The end of a word: a boundary wherever the splitting of the text began.
_WORD_END = regex.compile(r"(?<=\p{L})(?!\p{L})")
#: Longer white space overflows the tokenizer's pattern.
_LONG_SPACE = regex.compile(r"\s{1000,}+")


def tokenizer_folder() -> str:
    """The folder of public vocabulary files, named by the environment variable TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


def read_ranks(folder: str) -> dict[bytes, int]:
    """Token bytes and ids of the ``byte_bpe_50k`` vocabulary."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """The tokenizer, for texts with white space of any length.

    Strings such as ``<|endoftext|>`` in a text are ordinary text.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        import tiktoken

        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The text's ids.

        Of a run of white space, the last character belongs to what follows
        and the others are one pre-token, which is merged without the pattern.
        """
        parts, done = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts.append(self.encoding.encode_to_numpy(text[done : run.start()]))
            parts.append(np.array(self.encoding._encode_single_piece(text[run.start() : end]), np.uint32))
            done = end
        parts.append(self.encoding.encode_to_numpy(text[done:]))
        return np.concatenate(parts) if len(parts) > 1 else parts[0]

    def decode(self, ids: np.ndarray) -> bytes:
        return self.encoding.decode_bytes(ids.tolist())


def boundaries(chunk: str, first: bool, step: int, overlap: int) -> tuple[list[int], list[int]]:
    """Pre-token boundaries of a chunk within the overlaps with the chunk before and the one after.

    Left out are boundaries that text beyond the chunk could move, and in the
    later overlap those that depend on where the chunk starts or follow white
    space, which is split differently at the end of a text.
    """
    end = len(chunk) - _AHEAD * (len(chunk) == step + overlap)
    head = [0, *(token.end() for token in _PRE_TOKEN.finditer(chunk, 0, overlap + _AHEAD) if token.end() <= min(end, overlap))]
    if len(chunk) <= step:
        return head, []
    begin = next((match.end() for match in _WORD_END.finditer(chunk, step - overlap)), len(chunk))
    if begin > step:
        begin = 0 if first else next((match.end() for match in _WORD_END.finditer(chunk)), len(chunk))
    return head, [at for at in (begin, *(token.end() for token in _PRE_TOKEN.finditer(chunk, begin))) if step <= at <= end and not chunk[at - 1].isspace()]


def _pieces(docs: DataFrame, step: int, overlap: int) -> DataFrame:
    """Texts cut at seams: doc_id, digest, copies, piece (from 0) and the piece's text."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for row, text in enumerate(batch.column("text")):
                text = text.as_py()
                starts = range(0, len(text), step)
                own = [batch.column(name).take(pa.array([row] * len(starts))) for name in ("doc_id", "digest")]
                arrays = [*own, pa.array(range(len(starts)), pa.int64()), pa.array([text[at : at + step + overlap] for at in starts])]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "digest", "no", "chunk"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for no, chunk in zip(batch.column("no").to_pylist(), batch.column("chunk").to_pylist(), strict=True):
                head, tail = boundaries(chunk, no == 0, step, overlap)
                found.append(([no * step + at for at in head], [no * step + at for at in tail]))
            arrays = [pa.array([own[side] for own in found], pa.list_(pa.int64())) for side in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], [*batch.schema.names, "head", "tail"])

    key = ["doc_id", "digest"]
    chunks = docs.withColumn("digest", F.xxhash64("text")).select(*key, "text").mapInArrow(cut, f"doc_id {id_type}, digest long, no long, chunk string")
    # Repeated rows are encoded once; this also spreads the chunks of a long text over the tasks.
    chunks = chunks.groupBy(*key, "no").agg(F.first("chunk").alias("chunk"), F.count("*").alias("copies"))
    chunks = chunks.mapInArrow(split, f"doc_id {id_type}, digest long, no long, chunk string, copies long, head array<long>, tail array<long>")
    in_text = Window.partitionBy(*key).orderBy("no")
    seams = chunks.withColumn("seam", F.array_min(F.array_intersect("tail", F.lead("head").over(in_text))))
    start = F.col("no") * step
    seams = seams.withColumn("end", F.coalesce("seam", start + step))
    seams = seams.withColumn("begin", F.coalesce(F.lag("end").over(in_text), F.lit(0)))
    seams = seams.withColumn("piece", F.count("seam").over(in_text.rowsBetween(Window.unboundedPreceding, -1)))
    part = F.substring("chunk", (F.col("begin") - start + 1).cast("int"), (F.col("end") - F.col("begin")).cast("int"))
    parts = seams.groupBy(*key, "copies", "piece").agg(F.sort_array(F.collect_list(F.struct("no", part.alias("part")))).alias("parts"))
    return parts.select(*key, "copies", "piece", F.array_join("parts.part", "").alias("text"))


def encode_texts(docs: DataFrame, folder: str | None = None, step: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Encode each text of ``docs`` (doc_id, text) by the ``byte_bpe_50k`` vocabulary in ``folder`` (default: TOKENIZER_DIR).

    Gives doc_id and ids, the token ids as little-endian 32-bit integers. A
    null or empty text has no ids; repeated rows appear as often as they
    occur, and other columns are ignored. Texts of up to ``step`` characters
    are one chunk without seams. The vocabulary is read on the driver and
    broadcast: its size is fixed.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(folder or tokenizer_folder()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        for batch in slices(batches, "text"):
            ids = [encoder.encode(text.as_py()).astype("<u4").tobytes() for text in batch.column("text")]
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(ids, pa.binary())], [*kept, "ids"])

    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    short = docs.where(F.char_length("text") <= step).mapInArrow(encode, f"doc_id {id_type}, ids binary")
    pieces = _pieces(docs.where(F.char_length("text") > step), step, overlap)
    encoded = pieces.mapInArrow(encode, f"doc_id {id_type}, digest long, copies long, piece long, ids binary")
    whole = encoded.groupBy("doc_id", "digest", "copies").agg(F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("pieces"))
    # Arrays of binaries can't be joined, their hexadecimal digits can.
    ids = F.unhex(F.array_join(F.transform("pieces", lambda piece: F.hex(piece["ids"])), ""))
    long = whole.withColumn("ids", ids).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return short.union(long.select("doc_id", "ids"))


def decode_texts(encoded: DataFrame, folder: str | None = None) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that ``ids`` stand for; null ids have none."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(folder or tokenizer_folder()))
    encoded = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        for batch in batches:
            decoded = [encoder.decode(np.frombuffer(ids.as_buffer(), "<u4")) if ids.is_valid else b"" for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("decoded", BinaryType())]))


def run_encode_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: its number of tokens, and digests of its ids and of the decoded bytes."""
    decoded = decode_texts(encode_texts(read_documents(spark, folder)))
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return decoded.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
