from __future__ import annotations

import re

import pytest

from sealwright.llm import near_dedup
from sealwright.llm.near_dedup import near_duplicates


def shingles(text: str | None) -> set[tuple[str, ...]]:
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(sets: dict[int, set], percent: int) -> dict[int, int]:
    """All pairs compared, one by one."""
    label = {d: d for d in sets}

    def root(d):
        while label[d] != d:
            d = label[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {d: root(d) for d in ids}


@pytest.mark.parametrize("percent", [80, 85])
def test_components_match_all_pairs(documents, texts, percent):
    sets = {d: shingles(t) for d, t in texts.items()}
    want = {(d, len(sets[d]), c, c == d) for d, c in components(sets, percent).items()}
    assert {tuple(r) for r in near_duplicates(documents, percent).collect()} == want


def test_chain_of_near_copies_and_a_large_group(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(100 + k, " ".join(words[k * 8 :] + [f"z{i}" for i in range(k * 8)])) for k in range(20)]  # each near the next only
    rows += [(1000 + k, " ".join([f"v{i}" for i in range(300)] + [f"u{k}"])) for k in range(1500)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = components({d: shingles(t) for d, t in rows[:20]}, 80)
    assert {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] < 1000} == want
    assert {r["component_id"] for r in found if r["doc_id"] >= 1000} == {1000}


def test_pages_of_one_template_are_compared_in_small_blocks(spark, monkeypatch):
    page = lambda k, own: " ".join([f"t{i}" for i in range(160)] + [f"p{k}x{i}" for i in range(own)])
    rows = [(k, page(k, 34 + k % 5)) for k in range(300)]  # alike at about 0.7
    rows += [(1000 + k, page(k, 34 + k % 5) + f" end{k}") for k in range(0, 300, 10)]
    compare_block = near_dedup._compare_block

    def limited(percent):
        def compare(rows):
            assert len(rows) <= 100
            return compare_block(percent)(rows)

        return compare

    monkeypatch.setattr(near_dedup, "BLOCK", 20)
    monkeypatch.setattr(near_dedup, "_compare_block", limited)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == components({d: shingles(t) for d, t in rows}, 80)


def test_repeated_rows_and_missing_ids(odd_rows):
    assert near_duplicates(odd_rows).count() == odd_rows.count()
    assert near_duplicates(odd_rows.limit(0)).count() == 0
