from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from sealwright.llm.sharding import balanced_shards


def check_places(rows, texts, shards):
    counts = Counter(r["shard"] for r in rows)
    assert set(counts) <= set(range(shards))
    assert max(counts.values()) - min(counts[s] for s in range(shards)) <= 1
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 16, zlib.crc32(data), "rows", None)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_places_are_even_and_gapless(documents, texts):
    rows = balanced_shards(documents, 7).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    check_places(rows, texts, 7)


def test_copies_share_a_shard_where_they_fit(spark):
    texts = {i: f"text {i // 4}" if i < 800 else f"single {i}" for i in range(1600)} | {i: "hot" for i in range(1600, 2400)}
    rows = balanced_shards(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 10).collect()
    check_places(rows, texts, 10)
    shard = {r["doc_id"]: r["shard"] for r in rows}
    together = sum(len({shard[i] for i in range(k, k + 4)}) == 1 for k in range(0, 800, 4))
    assert together >= 150
    assert len({shard[i] for i in range(1600, 2400)}) <= 7
    assert max(Counter(shard[i] for i in range(1600, 2400)).values()) >= 1.5 * 800 / 10


def test_a_third_of_all_rows_fills_only_the_shards_it_needs(spark):
    texts = {i: "hot" if i % 3 == 0 else f"text {i // 12}" if i % 2 else f"single {i}" for i in range(2400)}
    rows = balanced_shards(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 40).collect()
    check_places(rows, texts, 40)
    assert len({r["shard"] for r in rows if r["doc_id"] % 3 == 0}) <= 14


def test_repeated_rows_and_missing_ids(odd_rows):
    assert balanced_shards(odd_rows, 3).count() == odd_rows.count()
    assert balanced_shards(odd_rows.limit(0), 3).count() == 0
