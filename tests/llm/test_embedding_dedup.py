from __future__ import annotations

import numpy as np
import pytest

from sealwright.llm import embedding_dedup
from sealwright.llm.embedding_dedup import near_vectors


def brute(vectors: dict[int, np.ndarray], least: float) -> dict[int, tuple[int, int]]:
    ids = sorted(vectors)
    matrix = np.array([vectors[i] for i in ids], np.float64)
    norms = np.sqrt((matrix * matrix).sum(1))
    links = matrix @ matrix.T / np.outer(norms, norms) >= least
    np.fill_diagonal(links, False)
    label = np.arange(len(ids))
    while True:
        new = np.where(links, label[None, :], len(ids)).min(1, initial=len(ids))
        new = np.minimum(label, new)
        if (new == label).all():
            return {i: (int(n), ids[c]) for i, n, c in zip(ids, links.sum(1), label, strict=True)}
        label = new


@pytest.mark.parametrize("tile", [4096, 64])
def test_links_match_all_cosines(spark, small, monkeypatch, tile):
    monkeypatch.setattr(embedding_dedup, "TILE", tile)
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    width = len(rows[0][1])
    random = np.random.default_rng(0)
    rows += [(10_000 + k, (np.array(rows[0][1]) + random.normal(0, 0.02, width)).astype(np.float32).tolist()) for k in range(200)]
    want = brute({i: np.array(v, np.float32) for i, v in rows if v is not None and np.isfinite(v).all() and np.any(v)}, 0.9)
    odd = [(20_000, None), (20_001, [0.0] * width), (20_002, [float("nan")] * width), (20_003, [float("inf")] * width), (20_004, [None] * width), (20_005, []), (20_006, [3.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").selectExpr("*", "7 as n", "7 as tile", "7 as copies")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(vectors).collect()}
    assert found == want | {i: (0, i) for i, _ in odd}


def test_linked_vectors_without_an_id(spark):
    rows = [(None, [1.0, 0.0]), (5, [1.0, 0.01]), (3, [1.0, 0.02]), (None, [0.0, 1.0]), (9, [-1.0, 0.0]), (9, [0.0, -1.0])]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    want = [(None, 2, 3, None), (5, 2, 3, False), (3, 2, 3, True), (None, 0, None, None), (9, 0, 9, True), (9, 0, 9, True)]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
