"""Exact deduplication: equal texts are found by a 128-bit content hash and confirmed byte by byte."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealwright.llm.common import checkpointed


def content_hash(sha256: Column) -> Column:
    """The first 128 bits of a hexadecimal SHA-256 digest."""
    return F.substring(sha256, 1, 32)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_of=content_hash) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are grouped by ``hash_of`` their digest.  The row with the largest id of a group stays, and each
    member's text is compared with the text of that row; members that differ although their hashes agree
    are grouped anew by the text itself.  A null text counts as empty.  Ids identify rows: repeated ids
    give repeated output rows, each naming the id that stays.  An empty table gives no rows; other columns
    are ignored.

    Copies are combined before the shuffle that finds the group's row, and the join that brings each
    member its group's text can be split by Spark, so one group may hold a large part of all rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("sha", F.sha2(F.encode("text", "UTF-8"), 256)).withColumn("hash", hash_of(F.col("sha")))
    groups = texts.groupBy("hash").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n")).filter("n > 1")
    stays = texts.select("doc_id", F.col("text").alias("keep_text")).join(groups, F.col("doc_id") == F.col("keep_id"))
    # Written, so that the join below reads both sides from plain shuffles, which Spark can split.
    stays = checkpointed(stays.select("hash", "keep_id", "keep_text", "n").dropDuplicates(["hash"]))
    equal = F.col("keep_text").isNull() | (F.col("text") == F.col("keep_text"))
    judged = checkpointed(
        texts.join(stays, "hash", "left").select(
            "doc_id", "sha", "hash", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("n", F.lit(1)).alias("n"),
            equal.alias("equal"), F.when(~equal, F.col("text")).alias("text"),
        )
    )
    others = judged.filter("not equal")
    fewer = others.groupBy("hash").agg(F.count("*").alias("others"))
    same = judged.filter("equal").join(fewer, "hash", "left")
    same = same.select("doc_id", "keep_id", (F.col("n") - F.coalesce("others", F.lit(0))).alias("group_size"), "sha")
    regrouped = others.groupBy("hash", "text").agg(F.max("doc_id").alias("keep"), F.count("*").alias("group_size"))
    rest = others.join(regrouped, ["hash", "text"]).select("doc_id", F.col("keep").alias("keep_id"), "group_size", "sha")
    return same.unionByName(rest).select(
        "doc_id", "keep_id", F.col("group_size").cast("long").alias("group_size"),
        (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256"),
    )
