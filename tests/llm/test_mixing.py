from __future__ import annotations

import re
from collections import defaultdict

import pytest

from sealwright.llm.mixing import mix_sources


def targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Excess is shared again and again until no target is above twice its source's size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full: dict[str | None, float] = {}
    while True:
        left, rest = 1.5 * sum(sizes.values()) - sum(full.values()), [s for s in order if s not in full]
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        above = [s for s in rest if share[s] > 2 * sizes[s]]
        if not above:
            return full | share
        full |= {s: 2.0 * sizes[s] for s in above}


def test_sources_reach_their_targets(documents, texts):
    rows = mix_sources(documents).collect()
    source = {r["doc_id"]: r["source"] for r in documents.collect()}
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or ""))
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        largest[source[r["doc_id"]]] = max(largest[source[r["doc_id"]]], r["size"])
    want = targets(sizes)
    assert {r["doc_id"] for r in rows} == set(texts)
    for r in rows:
        assert r["source_size"] == sizes[source[r["doc_id"]]]
        assert r["target"] == pytest.approx(want[source[r["doc_id"]]])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= largest[s]
    assert sorted(mix_sources(documents.repartition(5)).collect()) == sorted(rows)


def test_many_documents_of_one_source(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "repeat('w ', cast(id % 50 as int)) as text", "if(id % 3 = 0, 'a', 'b') as source")
    rows = mix_sources(docs).groupBy("target").sum("taken", "size").collect()
    assert all(abs(r["sum(taken)"] - r["target"]) <= 50 for r in rows)


def test_repeated_rows_and_missing_ids(odd_rows):
    assert mix_sources(odd_rows).count() == odd_rows.count()
    assert mix_sources(odd_rows.limit(0)).count() == 0
    assert mix_sources(odd_rows.filter("text = ''")).first()["taken"] == 0
