from __future__ import annotations

import hashlib
import re

from sealwright.llm.substring_dedup import PASSAGE_WORDS, remove_repeats, repeat_report


def cut(texts: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    """Every passage of every document looked up in a table of first holders."""
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in texts.items()}
    first: dict[tuple[str, ...], int] = {}
    passages = lambda w: [tuple(w[i : i + PASSAGE_WORDS]) for i in range(len(w) - PASSAGE_WORDS + 1)]
    for d in sorted(words):
        for p in passages(words[d]):
            first.setdefault(p, d)
    out = {}
    for d, w in words.items():
        gone = {i + k for i, p in enumerate(passages(w)) if first[p] < d for k in range(PASSAGE_WORDS)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out[d] = len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()
    return out


def test_matches_a_table_of_all_passages(documents, texts):
    assert {r[0]: tuple(r[1:]) for r in repeat_report(documents).collect()} == cut(texts)


def test_passages_at_every_shift(spark):
    shared = [f"s{i}" for i in range(13)]
    texts = {100 + 20 * a + b: " ".join([f"a{a}x{b}y{i}" for i in range(a + b)] + [f"{w}g{a}" for w in shared] + ["end"]) for a in range(8) for b in range(9)}
    found = repeat_report(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == cut(texts)


def test_repeated_rows_and_missing_ids(odd_rows):
    assert remove_repeats(odd_rows).count() == odd_rows.count()
    assert remove_repeats(odd_rows.limit(0)).count() == 0


def test_rows_with_equal_ids_keep_their_own_places(spark):
    """Made-up texts: two share an id, and each repeats another passage of the first document."""
    passages = [" ".join(f"p{k}w{i}" for i in range(15)) for k in range(2)]
    rows = [(1, " ".join(passages)), (2, f"start {passages[0]} end"), (2, f"some other words {passages[1]}"), (2, "own " * 3 + passages[1])]
    found = {r["kept_text"] for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {rows[0][1], "start end", "some other words", "own own own"}
