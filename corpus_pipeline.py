"""The corpus pipeline: from raw documents to the token ids of a training mix.

Each stage takes the documents that the one before left and returns those that stay, with all their columns.
Stages are written to shared storage in between, so a lost executor costs no more than its own tasks.
Documents are told apart by ``doc_id``; rows without one pass the deduplication stages unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealwright.llm.bpe import default_ranks, encode_and_decode
from sealwright.llm.common import checkpointed
from sealwright.llm.exact_dedup import exact_duplicates
from sealwright.llm.language_id import UNDETERMINED, label_languages, learn_languages
from sealwright.llm.mixing import mix_sources
from sealwright.llm.near_dedup import near_duplicates
from sealwright.sources.scratch import fresh_folder


def _kept(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The documents that ``judged`` keeps, once each, and those that it cannot name."""
    ids = judged.filter("kept").select("doc_id")
    return docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).unionByName(docs.filter("doc_id is null"))


def in_a_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a letter in their text, each with its ``lang``.

    A missing one is filled in by what the labelled documents teach; it stays null if none is labelled.
    """
    written = docs.filter(F.col("text").rlike(r"\p{L}"))
    labelled = label_languages(written, learn_languages(docs), lang_col="_lang", score_col="_score")
    return labelled.withColumn("lang", F.coalesce("lang", F.nullif("_lang", F.lit(UNDETERMINED)))).drop("_lang", "_score")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each distinct text."""
    return _kept(docs, exact_duplicates(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: runs of five words, similarity 0.8 or more."""
    return _kept(docs, near_duplicates(docs))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, so that sources come near their target shares.

    Rows are told apart by a stored number, so those without a ``doc_id`` or with a repeated one are taken too.
    """
    rows = checkpointed(docs.withColumn("_row", F.monotonically_increasing_id()))
    copies = mix_sources(rows, id_col="_row").filter("copies > 0").select(F.col("doc_id").alias("_row"), F.col("copies").alias("_copies"))
    return rows.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_row", "_copy", "_copies")


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, and whether they decode to its very text."""
    coded = encode_and_decode(docs, default_ranks())
    intact = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return coded.select("doc_id", "lang", "source", "tokens", F.size("tokens").alias("n_tokens"), intact.alias("intact"))


STAGES = [
    ("language", in_a_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mix", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``, each written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_folder(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
