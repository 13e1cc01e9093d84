from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sealwright.llm.periodic_runs import periodic_runs, run_report, runs_of


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every period tried at every place."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i + p >= max(6, 4 * p):
                found.setdefault((i, j - i + p), p)  # of equal stretches the smallest period comes first
            i = max(i, j) + 1
    return sorted(((i, n, p) for (i, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random, most: int) -> list[int]:
    words: list[int] = []
    for _ in range(rng.randint(1, 4)):
        piece = [rng.randint(1, 3) for _ in range(rng.randint(1, 6))]
        words += (piece * 9)[: rng.randint(1, most)]
    return words


@pytest.mark.parametrize("seed", range(8))
def test_finds_what_trying_every_period_finds(seed):
    rng = random.Random(seed)
    for _ in range(150):
        words = repetitive(rng, 30)
        assert [tuple(r) for r in runs_of(words).tolist()] == all_runs(words), words


def expected(text: str | None) -> tuple:
    words = (text or "").encode().split()
    found = all_runs(words)
    gone = {i for start, n, p in found for i in range(start + p, start + n)}
    best = min(found, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
    sha = lambda b: hashlib.sha256(b).hexdigest()
    return (
        len(found), *best, best[0] is not None and 1000 * best[1] // best[2] or None,
        sha("".join(f"{s},{n},{p}\n" for s, n, p in found).encode()), sha(b" ".join([w for i, w in enumerate(words) if i not in gone])),
    )


def test_matches_trying_every_period_in_documents(documents, texts):
    """Short documents of the table, the odd ones, and repetitive texts made up for the test."""
    rng = random.Random(5)
    made_up = {10**9 + k: " ".join(f"w{k}x{x}" if rng.random() < 0.99 else "odd" for x in repetitive(rng, 60)) for k in range(300)}
    short = {i: t for i, t in texts.items() if len(t or "") < 4000} | made_up
    rows = documents.select("doc_id", "text", "size", "id").filter("coalesce(length(text), 0) < 4000")
    extra = rows.sparkSession.createDataFrame(list(made_up.items()), "doc_id long, text string").withColumns({"size": F.lit(1), "id": F.lit("y")})
    assert {r[0]: tuple(r[1:]) for r in run_report(rows.unionByName(extra)).collect()} == {i: expected(t) for i, t in short.items()}


def test_long_texts(spark):
    rows = [(1, "long text " * 60_000), (2, "x" * 200_000), (3, " ".join(str(i) for i in range(100_000)))]
    found = {r["doc_id"]: r for r in periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(r) for r in found[1]["runs"]] == [(0, 120_000, 2)] and found[1]["collapsed_text"] == "long text"
    assert found[2]["runs"] == [] == found[3]["runs"] and found[3]["n_words"] == 100_000


def test_repeated_rows_missing_ids_and_no_rows(odd_rows):
    assert periodic_runs(odd_rows).count() == odd_rows.count()
    assert periodic_runs(odd_rows.limit(0)).count() == 0
