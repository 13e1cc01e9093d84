from __future__ import annotations

import os
import zlib

from sealwright.llm.language_id import identify_languages


def test_held_out_documents(spark, data_dir):
    documents = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    lang = {r["doc_id"]: r["lang"] for r in documents.collect()}
    rows = identify_languages(documents).collect()
    assert {r["doc_id"] for r in rows} == set(lang)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) and 0 <= r["score"] <= 1 for r in rows)
    judged = [r["lang_pred"] == lang[r["doc_id"]] for r in rows if r["held_out"] and lang[r["doc_id"]] and r["lang_pred"] != "und"]
    assert sum(judged) >= 0.95 * len(judged)


def test_nothing_to_learn_from(spark, odd_rows):
    assert {r["lang_pred"] for r in identify_languages(odd_rows).collect()} == {"und"}
    assert identify_languages(odd_rows.limit(0)).count() == 0


def test_texts_without_letters(documents, texts):
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(documents).collect()}
    assert {d for d, lang in found.items() if lang == "und"} == {d for d, t in texts.items() if not any(c.isalpha() for c in t or "")}
