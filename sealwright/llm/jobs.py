"""Ready-made corpus jobs: each applies one operator, with production settings, to a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sealwright.llm.bpe import default_ranks, token_digests
from sealwright.llm.common import read_table
from sealwright.llm.decontamination import contamination_report
from sealwright.llm.embedding_dedup import near_vectors
from sealwright.llm.exact_dedup import exact_duplicates
from sealwright.llm.language_id import identify_languages
from sealwright.llm.mixing import mix_sources
from sealwright.llm.near_dedup import near_duplicates
from sealwright.llm.secrets import secret_report
from sealwright.llm.sharding import balanced_shards
from sealwright.llm.source_divergence import source_divergence
from sealwright.llm.substring_dedup import repeat_report
from sealwright.llm.url_filter import filter_urls


def label_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Name the language of every document, learnt from the labelled ones."""
    return identify_languages(read_table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 40 even shards, copies together where they fit."""
    return balanced_shards(read_table(spark, folder, "documents"), shards=40)


def deduplicate_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Name, for every document, the copy of its text that stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return filter_urls(read_table(spark, folder, "pages"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Take documents so that sources reach their target shares of the mix."""
    return mix_sources(read_table(spark, folder, "documents"))


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the tokenizer in the folder that TOKENIZER_DIR names."""
    return token_digests(read_table(spark, folder, "documents"), default_ranks())


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """List the credentials in every document, nested encodings included."""
    return secret_report(read_table(spark, folder, "documents"))


def deduplicate_near(spark: SparkSession, folder: str) -> DataFrame:
    """Name, for every document, the near copy that stands for its group, at a similarity of 0.85."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=85)


def deduplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every passage of 13 words that an earlier document has already."""
    return repeat_report(read_table(spark, folder, "documents"))


def deduplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Link all vectors with a cosine of 0.9 or more, and keep one of each linked group."""
    return near_vectors(read_table(spark, folder, "embeddings"), least=0.9)


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the word use of all sources of a language, and list what each overuses."""
    return source_divergence(read_table(spark, folder, "documents"))


def find_test_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Mark the documents that hold passages of benchmark items."""
    return contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
