from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame

from corpus_pipeline import in_a_language, mixed, run, without_copies, without_near_copies
from sealwright.sources.scratch import fresh_folder

SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.mark.parametrize("lang", [None, "en"])
def test_documents_without_a_label_stay(spark, lang):
    rows = [(k, f"plain words number {k}", lang, "a") for k in range(20)]
    rows += [(30, "more plain words", None, "a"), (None, "words without an id", None, "a"), (31, "12 34", lang, "a"), (32, None, lang, "a")]
    found = in_a_language(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {r["doc_id"] for r in found} == {*range(20), 30, None}
    assert {r["lang"] for r in found} == {lang}


def test_mix_takes_documents_with_missing_and_repeated_ids(spark):
    rows = [(None, f"unnamed document {k}", "en", "a") for k in range(30)] + [(7, f"repeated id {k}", "en", "b") for k in range(30)]
    found = Counter(r["text"] for r in mixed(spark, spark.createDataFrame(rows, SCHEMA), "").collect())
    assert found == {text: 2 if source == "a" else 1 for _, text, _, source in rows}


def made_up(spark) -> DataFrame:
    """Made-up documents with exact and near copies, junk, and columns named as stages name theirs."""
    words = [f"w{k}" for k in range(60)]
    rows = [(k, " ".join(f"{w}x{k}" for w in words), "en", "a") for k in range(12)]
    rows += [(20, rows[0][1], "en", "b"), (21, rows[1][1] + " end", None, "b"), (22, "12 34", "en", "b"), (23, None, None, None), (24, "", "en", None)]
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "9 as copies", "true as kept", "1 as size")


def test_one_of_all_copies_stays(spark):
    docs = made_up(spark)
    exact, near = ({r["doc_id"] for r in stage(spark, docs, "").collect()} for stage in (without_copies, without_near_copies))
    assert exact == {*range(1, 12), 20, 21, 22, 24}
    assert len(near & {0, 20}) == len(near & {1, 21}) == 1 and {*range(2, 12), 22, 23, 24} <= near
    assert without_copies(spark, docs, "").columns == without_near_copies(spark, docs, "").columns == docs.columns


@pytest.mark.parametrize("rows", [0, 100])
def test_the_whole_run(spark, rows):
    folder = fresh_folder(spark, "pipeline-input")
    made_up(spark).limit(rows).write.parquet(f"{folder}/documents.parquet")
    found = run(spark, folder).collect()
    assert all(r["intact"] and r["n_tokens"] > 60 for r in found)
    ids = {r["doc_id"] for r in found}
    assert ids <= {*range(12), 20, 21} and (len(ids) > 6 if rows else not ids)
