"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder). Its result is written as
Parquet and read again as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.llm.boilerplate import drop_boilerplate
from stormlake.llm.language import build_dictionaries, identify
from stormlake.llm.mixing import mix_sources
from stormlake.llm.packing import pack_documents
from stormlake.llm.similarity import keep_one_of_each_class
from stormlake.llm.texts import read_documents
from stormlake.session import run_dir

#: Share of a source's documents that a line must be on to be taken out. Sources are wider than web sites, so it is low.
LINE_RATIO = 0.02
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of documents, with n_chars counted again."""
    return docs.withColumn("n_chars", F.coalesce(F.char_length("text"), F.lit(0)).cast("long")).select(*COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language is sure, and set lang to it; dictionaries come from the labelled documents."""
    judged = identify(docs, build_dictionaries(docs))
    return _documents(judged.where(~F.col("lang_rejected")).withColumn("lang", F.col("lang_pred")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that many documents of the same source, or of all sources, share."""
    return _documents(drop_boilerplate(docs, "source", ratio=LINE_RATIO, across=True))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    return _documents(keep_one_of_each_class(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    A document of which the mix takes a part only stays if that is half or more.
    The result is sorted by the mix's slots, so the weights hold in every
    stretch of it, and in what is packed from any of its files.
    """
    mixed = mix_sources(docs)
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    repeated = mixed.withColumn("_slot", F.explode(F.slice("slots", 1, times)))
    return _documents(repeated.orderBy("_slot", "doc_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mix into sequences; the ids of each piece are in the result."""
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; intermediate tables go to the shared work folder."""
    docs, out = read_documents(spark, folder), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
