from __future__ import annotations

import hashlib
import re

import pytest

from sealwright.llm import decontamination
from sealwright.llm.decontamination import contamination, contamination_report, decontaminated


def words_of(text: str | None) -> list[str]:
    lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def searched(texts: dict, items: list[tuple]) -> dict[int, tuple]:
    """Every window of every item looked for at every place."""
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = words_of(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    out = {}
    for doc, text in texts.items():
        words, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(words[i : i + size])]
        names = sorted(str(f) for f in found if f is not None)
        out[doc] = len(words), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit)
    return out


@pytest.fixture(scope="module")
def items(spark, small):
    """The small table's items, and made-up ones: short, repeated, without text, words or id."""
    made_up = [(900, "Word5 AND5, more5"), (901, "é ü"), (902, None), (903, "--"), (None, "long-text long text"), (904, "12345"), (904, "twice THE same row")]
    table = spark.read.parquet(f"{small}/benchmark.parquet").selectExpr("item_id", "text")
    return table.unionByName(spark.createDataFrame(made_up, table.schema))


def test_matches_looking_everywhere(documents, texts, items):
    expected = searched(texts, [tuple(r) for r in items.collect()])
    assert {r[0]: tuple(r[1:]) for r in contamination_report(documents, items).collect()} == expected
    assert 3 < sum(e[4] for e in expected.values()) < len(expected)


def test_large_benchmarks_take_several_passes(documents, items, monkeypatch):
    whole = sorted(contamination_report(documents, items).collect())
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 2_000)
    assert len(list(decontamination.portions(items))) > 1
    assert sorted(contamination_report(documents, items).collect()) == whole


def test_removes_spans_or_documents(spark):
    test = spark.createDataFrame([(1, "what is the name of the river that crosses the old town")], "item_id long, text string")
    clean = "a  clean\ttext"
    rows = [(1, "Before, one. What is the NAME of the river -- that crosses the hill! And after."), (2, clean), (3, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in decontaminated(docs, test).collect()} == {(1, "Before, one. hill! And after."), (2, clean), (3, None), (None, "")}
    assert {r["doc_id"] for r in decontaminated(docs, test, remove="documents").collect()} == {2, 3, None}


def test_repeated_rows_missing_ids_and_empty_tables(odd_rows, items):
    assert contamination(odd_rows, items).count() == odd_rows.count()
    assert contamination(odd_rows.limit(0), items).count() == 0
    assert {r["n_hit"] for r in contamination_report(odd_rows, items.limit(0)).collect()} == {0}
