from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from sealwright.llm import source_divergence as divergence
from sealwright.llm.source_divergence import source_divergence


def audited(rows: list[tuple]) -> set[tuple]:
    """Every term of every group compared in turn."""
    uses, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        for key in ((lang or "", source or ""), (lang or "", None)):
            uses[key].update(terms)
        holders[lang or ""].update(set(terms))
    out = set()
    for lang, source in uses:
        if source is None:
            continue
        kept = [t for t, n in holders[lang].items() if n >= 30]

        def shares(group):
            total = sum(uses[group][t] for t in kept)
            return {t: 1 + 10**9 * (uses[group][t] + 5) // (total + 5 * len(kept)) for t in kept}

        own, whole = shares((lang, source)), shares((lang, None))
        pairs = [(sum(abs(own[t] - other[t]) for t in kept), s) for (g, s) in uses if g == lang and s not in (None, source) for other in [shares((g, s))]]
        above = [(own[t] - whole[t], t) for t in kept if uses[lang, source][t] and own[t] > whole[t]]
        for part, found, most in (("pair", pairs, None), ("term", above, 50)):
            for rank, (value, item) in enumerate(sorted(found, key=lambda f: (-f[0], f[1].encode()))[:most], 1):
                out.add((lang, source, part, item, value, rank))
    return out


def check(docs) -> None:
    found = source_divergence(docs).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == audited([tuple(r) for r in docs.select("text", "lang", "source").collect()])


def test_matches_comparing_every_term(documents):
    check(documents)


def test_parts_and_blocks_change_nothing(spark, monkeypatch):
    """Made-up texts of 40 sources, compared in many small parts."""
    monkeypatch.setattr(divergence, "TERMS_PER_PART", 20)
    monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", 7)
    rows = [(" ".join(f"w{'abcdefghij'[k % 10]}{'xyz'[k % 3]}é" * (1 + k % 4) for k in range(i % 50, i % 50 + 30)), "en", f"s{i * i % 41}") for i in range(900)]
    check(spark.createDataFrame([*rows, ("rare", "en", "other"), ("", "xx", "a"), (None, "xx", None)], "text string, lang string, source string"))


def test_large_counts_stay_exact(spark):
    counts = spark.createDataFrame([(9 * 10**15, 10**16, 7)], "n long, total long, terms long")
    value = counts.select(divergence.share(counts["n"], counts["total"], counts["terms"])).first()[0]
    assert value == 1 + 10**9 * (9 * 10**15 + 5) // (10**16 + 35)


@pytest.mark.parametrize("rows", [0, 5])
def test_repeated_rows_and_no_rows(odd_rows, rows):
    check(odd_rows.limit(rows))
