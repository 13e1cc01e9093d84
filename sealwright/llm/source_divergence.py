"""Source divergence audit: how differently the sources of a language use its words.

A source's share of a term depends only on how often the source has it.  So each source keeps, for every count, a
bitmap of the terms it has that often; two sources' bitmaps, combined and counted, say how many terms stand at each
pair of counts, and each such cell is worth the same difference.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sealwright.llm.common import checkpointed
from sealwright.llm.words import small_batches

#: A language keeps the terms that occur in this many of its documents.
LEAST_DOCUMENTS = 30
#: Added to each count, so that unseen terms have a share too.
SMOOTHING = 5
#: Terms that a source overuses most are listed up to this rank.
TOP_TERMS = 50
#: About this many terms, and at most twice as many sources, are compared in one task.
TERMS_PER_PART, SOURCES_PER_BLOCK = 4096, 16
SLICES = 64
_HELD_TERMS = 1 << 19
_TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each source has each term, and in how many documents, as far as one task has read."""
    uses: dict[tuple[str, str], Counter] = {}
    holders: dict[tuple[str, str], Counter] = {}

    def flushed() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in uses.items():
            names, held = list(terms), holders[lang, source]
            for i in range(0, len(names), 1 << 14):
                part = names[i : i + (1 << 14)]
                own = [pa.array([lang] * len(part)), pa.array([source] * len(part)), pa.array([t.decode() for t in part])]
                counts = [pa.array([c[t] for t in part], pa.int64()) for c in (terms, held)]
                yield pa.RecordBatch.from_arrays([*own, *counts], ["lang", "source", "term", "n", "docs"])
            terms.clear()
            held.clear()

    for batch in small_batches(batches, 0):
        for text, lang, source in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            words = _TERM.findall(text.encode().lower())
            uses.setdefault((lang, source), Counter()).update(words)
            holders.setdefault((lang, source), Counter()).update(set(words))
        if sum(map(len, uses.values())) > _HELD_TERMS:
            yield from flushed()
    yield from flushed()
    # A row without a term for each group, so that those without any are known too.
    none = [pa.nulls(len(uses), pa.string()), *[pa.array([0] * len(uses), pa.int64())] * 2]
    yield pa.RecordBatch.from_arrays([pa.array([k[i] for k in uses], pa.string()) for i in (0, 1)] + none, ["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n``: the kept terms that each group has, and for each group a row without a term."""
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")]
    counted = docs.select(*columns).mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    # All of a term's rows meet in one partition, where sources are summed up and then compared with the language.
    summed = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    in_language = F.sum("docs").over(Window.partitionBy("lang", "term"))
    return summed.withColumn("docs", in_language).filter(F.col("term").isNull() | (F.col("docs") >= LEAST_DOCUMENTS)).drop("docs")


def share(count: Column, total: Column, terms: Column) -> Column:
    """A count's smoothed share of ``total``, in billionths, rounded down, plus one; exact for any count."""
    above = (count + SMOOTHING).cast("decimal(19)") * F.lit(10**9).cast("decimal(10)")
    return F.call_function("div", above, (total + SMOOTHING * terms).cast("decimal(19)")).cast("long") + 1


def _compared(rows: pa.Table) -> pa.Table:
    """The difference of each pair of sources over one part of a language's terms."""
    lang = rows["lang"][0].as_py()
    names, blocks = rows["source"].combine_chunks().dictionary_encode(), rows["block"].to_numpy()
    codes, sources = names.indices.to_numpy(), names.dictionary.to_pylist()
    word, bits, value = (rows[c].to_numpy() for c in ("word", "bits", "share"))
    order = np.lexsort((word, codes))
    codes, word, bits, value, blocks = codes[order], word[order], bits[order].view(np.uint64), value[order], blocks[order]
    edges = np.searchsorted(codes, np.arange(len(sources) + 1))
    left, right = rows["left"][0].as_py(), rows["right"][0].as_py()
    out: dict[str, list] = {"source": [], "item": [], "value": []}
    # The first row of a source has word -1: its share of a term it lacks, and the number of terms in this part.
    for a in range(len(sources)):
        for b in range(a + 1, len(sources)):
            if {int(blocks[edges[a]]), int(blocks[edges[b]])} != {left, right}:
                continue
            (i, j), (k, m) = (edges[a], edges[a + 1]), (edges[b], edges[b + 1])
            lacks_a, lacks_b, terms = int(value[i]), int(value[k]), int(bits[i])
            own, other = slice(i + 1, j), slice(k + 1, m)
            start = np.searchsorted(word[other], word[own])
            matches = np.searchsorted(word[other], word[own], "right") - start
            x = np.repeat(np.arange(j - i - 1), matches)
            y = np.arange(len(x)) - np.repeat(np.cumsum(matches) - matches, matches) + start[x]
            joint = np.bitwise_count(bits[own][x] & bits[other][y]).astype(np.int64)
            total = int((joint * np.abs(value[own][x] - value[other][y])).sum())
            # What a bitmap holds beyond its joint cells stands at count zero on the other side.
            alone_a = np.bitwise_count(bits[own]).astype(np.int64) - np.bincount(x, joint, j - i - 1).astype(np.int64)
            alone_b = np.bitwise_count(bits[other]).astype(np.int64) - np.bincount(y, joint, m - k - 1).astype(np.int64)
            total += int((alone_a * np.abs(value[own] - lacks_b)).sum()) + int((alone_b * np.abs(value[other] - lacks_a)).sum())
            total += (terms - int(joint.sum()) - int(alone_a.sum()) - int(alone_b.sum())) * abs(lacks_a - lacks_b)
            for pair in ((a, b), (b, a)):
                out["source"].append(sources[pair[0]])
                out["item"].append(sources[pair[1]])
                out["value"].append(total)
    columns = [pa.array([lang] * len(out["value"]), pa.string()), pa.array(out["source"], pa.string()), pa.array(out["item"], pa.string()), pa.array(out["value"], pa.int64())]
    return pa.table(columns, ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank`` for the sources of each language in ``docs`` (``text, lang, source``).

    Terms are the runs of letters and characters outside ASCII, with A-Z read as a-z; those in at least 30 of a
    language's documents count.  A group's share of a term is its smoothed frequency there, in billionths.

    Part ``pair`` compares a source with every other of its language: the absolute difference of their shares,
    summed over all terms; 0 if the language has none.  Part ``term`` lists the 50 terms that a source uses most
    above their share in the whole language.  Ranks start at 1; equal values go by item.

    Null text, lang and source count as empty.  Every row is a document, repeated ones too.  A language with one
    source has no pairs, and an empty table gives no rows.
    """
    counted = checkpointed(term_counts(docs))
    used = counted.filter(F.col("term").isNotNull())
    terms = used.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    groups = counted.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    languages = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.count("*").alias("sources"))
    languages = languages.join(terms.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").fillna(0, ["terms"])
    groups = checkpointed(groups.join(languages, "lang"))
    shared = used.join(groups, ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("total"), F.col("terms")))

    # Terms that are about as frequent get neighbouring bits, so that few counts occur in each word of 64 bits.
    per_part = languages.select("lang", F.expr(f"1 + terms div {TERMS_PER_PART}").alias("parts"))
    # Slices spread the terms of a common language over several tasks.
    sliced = per_part.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SLICES - 1).cast("long"))))
    dealt = terms.withColumn("slice", F.pmod(F.xxhash64("term", F.lit(1)), F.lit(SLICES))).join(sliced, ["lang", "slice"])
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("term"), "parts")).drop("slice")
    bit = F.row_number().over(Window.partitionBy("lang", "part").orderBy(F.desc("lang_n"), "term")) - 1
    places = dealt.select("lang", "term", "part", bit.alias("bit"))
    bitmaps = (
        shared.join(places, ["lang", "term"]).groupBy("lang", "source", "part", "n", F.expr("bit div 64").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"), F.first("share").alias("share"))
    )
    sizes = dealt.groupBy("lang", "part").agg(F.count("*").alias("bits"))
    parts = per_part.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).join(sizes, ["lang", "part"], "left")
    unused = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    lacking = groups.join(parts, "lang").select("lang", "source", "part", F.lit(-1).cast("long").alias("word"), F.coalesce("bits", F.lit(0)).cast("long").alias("bits"), unused.alias("share"))

    blocks = F.expr(f"1 + sources div {SOURCES_PER_BLOCK}")
    blocked = groups.select("lang", "source", blocks.alias("blocks")).withColumn("block", F.pmod(F.xxhash64("source"), "blocks"))
    rows = lacking.unionByName(bitmaps.select(*lacking.columns)).join(blocked, ["lang", "source"])
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")}).drop("blocks", "other")
    compared = rows.groupBy("lang", "part", "left", "right").applyInArrow(_compared, "lang string, source string, item string, value long")
    pairs = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    above = F.col("share") - share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    overused = shared.join(terms, ["lang", "term"]).select("lang", "source", F.col("term").alias("item"), above.alias("value")).filter("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    parts = [(pairs.withColumn("rank", rank), "pair"), (overused.withColumn("rank", rank).filter(F.col("rank") <= TOP_TERMS), "term")]
    both = parts[0][0].withColumn("part", F.lit("pair")).unionByName(parts[1][0].withColumn("part", F.lit("term")))
    return both.select("lang", "source", "part", "item", "value", "rank")
