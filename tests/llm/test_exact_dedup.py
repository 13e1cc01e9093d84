from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sealwright.llm.exact_dedup import content_hash, exact_duplicates


@pytest.mark.parametrize("hash_of", [content_hash, lambda sha: F.substring(sha, 1, 1)], ids=["full hash", "colliding hash"])
def test_groups_are_equal_texts(documents, texts, hash_of):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text or ""].append(doc_id)
    want = {(d, max(ids), len(ids), d == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for d in ids}
    assert {tuple(r) for r in exact_duplicates(documents, hash_of=hash_of).collect()} == want


def test_repeated_rows_and_missing_ids(odd_rows):
    found = sorted((r["doc_id"] or 0, r["group_size"]) for r in exact_duplicates(odd_rows).collect())
    assert [d for d, _ in found] == [0, 0, 7, 7, 8]
    assert exact_duplicates(odd_rows.limit(0)).count() == 0
