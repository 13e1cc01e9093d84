"""Near-duplicate detection: min-max hash signatures find candidates, full shingle sets confirm them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealwright.llm.common import checkpointed
from sealwright.llm.components import connected_components
from sealwright.llm.words import WordHasher, mix, runs, small_batches

SHINGLE_WORDS = 5
#: The chance that a pair right at the threshold shares no band.
MISS_RATE = 2e-5
#: Documents on each side of one comparison, about.
BLOCK = 1000
#: Counters that shingles share when rare ones are told from common ones.
SLOTS = 1 << 20

_SKETCH = "doc_id long, n_shingles long, set_high long, set_low long, bands array<long>"


def banding(percent: int) -> tuple[int, int]:
    """Rows per band and number of bands for a similarity threshold, so that ``MISS_RATE`` holds."""
    rows = 6 if percent >= 85 else 5
    return rows, math.ceil(math.log(MISS_RATE) / math.log(1 - (percent / 100) ** rows))


def shingle_sets(hasher: WordHasher, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text, one after the other, and where each text's begin, then the total."""
    data, starts, stops, first = hasher.spans(texts)
    words = hasher.hashes(data, starts, stops)
    full, sets = runs(words, SHINGLE_WORDS, 0x5DEECE66D), []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        own = full[a : b - SHINGLE_WORDS + 1] if b - a >= SHINGLE_WORDS else runs(words[a:b], b - a, 0x5DEECE66D) if b > a else full[:0]
        sets.append(np.unique(own))
    return np.concatenate([full[:0], *sets]), np.cumsum([0, *map(len, sets)])


def _signatures(shingles: np.ndarray, begin: np.ndarray, rows: int, bands: int) -> np.ndarray:
    """Band keys of each non-empty set: minimum and maximum under each permutation, ``rows`` to a band."""
    values = rows * bands
    factors = mix(np.arange(1, values // 2 + 2, dtype=np.uint64)) | np.uint64(1)
    keys = np.broadcast_to(mix(np.arange(bands, dtype=np.uint64)), (len(begin), bands)).copy()
    for k in range(0, values, 2):
        permuted = shingles * factors[k // 2]
        for j, ends in ((k, np.minimum), (k + 1, np.maximum)):
            if j < values:
                keys[:, j // rows] = mix(keys[:, j // rows] ^ ends.reduceat(permuted, begin))
    return keys


def sketches(docs: DataFrame, percent: int) -> DataFrame:
    """For each document its set's size, a 128-bit digest of the set, and its band keys (null if empty)."""
    rows, bands = banding(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        for batch in small_batches(batches, 1, 1 << 21):
            shingles, begin = shingle_sets(hasher, batch.column(1))
            sizes = np.diff(begin)
            some = np.flatnonzero(sizes)
            digests, keys = np.zeros((2, len(sizes)), np.uint64), np.empty((0, bands), np.uint64)
            if len(some):
                for lane in (0, 1):
                    digests[lane, some] = np.add.reduceat(mix(shingles ^ np.uint64(0xA5A5 + lane)), begin[some])
                keys = _signatures(shingles, begin[some], rows, bands)
            offsets = np.concatenate([[0], np.cumsum(sizes > 0)]) * bands
            lists = pa.ListArray.from_arrays(offsets.astype(np.int32), keys.reshape(-1).view(np.int64))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), *[pa.array(d.view(np.int64)) for d in digests], lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_high", "set_low", "bands"])

    return docs.mapInArrow(sketch, _SKETCH)


def _full_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, shingles``: the whole shingle set of each document."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        for batch in small_batches(batches, 1, 1 << 21):
            shingles, begin = shingle_sets(hasher, batch.column(1))
            lists = pa.ListArray.from_arrays(begin.astype(np.int32), shingles.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "shingles"])

    return docs.mapInArrow(sets, "doc_id long, shingles array<long>")


def _overlaps(probes: list[np.ndarray], members: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, by products of bit matrices over the shingles that occur in both lists."""
    shared = np.intersect1d(np.concatenate(probes), np.concatenate(members))
    total = np.zeros((len(probes), len(members)), np.float32)
    for k in range(0, len(shared), 4096):
        part = shared[k : k + 4096]
        bits = [np.array([np.isin(part, s, assume_unique=True) for s in side], np.float32) for side in (probes, members)]
        total += bits[0] @ bits[1].T
    return total


def _compare_block(percent: int):
    """For one block of a bucket: the pairs of components that a link between two documents joins."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        probes, members = rows[rows["probe"]], rows[~rows["probe"]]
        found = set()
        if len(probes) and len(members):
            sizes = members["shingles"].map(len).to_numpy()
            others = members["component"].to_numpy()
            for k in range(0, len(probes), BLOCK):
                some = probes.iloc[k : k + BLOCK]
                both = _overlaps(list(some["shingles"]), list(members["shingles"]))
                union = some["shingles"].map(len).to_numpy()[:, None] + sizes - both
                own = some["component"].to_numpy()
                rows, columns = np.nonzero((100 * both >= percent * union) & (own[:, None] != others))
                found.update(map(tuple, np.unique(np.stack([own[rows], others[columns]], 1), axis=0).tolist()))
        return pd.DataFrame(sorted(found), columns=["a", "b"]).astype("int64")

    return compare


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles.view(np.uint64)) % np.uint64(SLOTS)).astype(np.int64)


def _commonness(sets: DataFrame) -> np.ndarray:
    """How many shingles fall on each of ``SLOTS`` counters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            total += np.bincount(_slots(batch.column(0).flatten().to_numpy()), minlength=SLOTS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["slot", "n"])

    found = sets.select("shingles").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(SLOTS, np.int64)
    total[found["slot"].to_numpy()] = found["n"].to_numpy()
    return total


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``bucket, doc_id, component, short``: the rarest shingles of each set, as buckets in which all linked pairs meet.

    All sets are put in one order, rare shingles first.  The first shingle that two linked sets share leaves
    room for their whole intersection behind it.  So it is among the first of either set, and among still
    fewer of the smaller one: these are marked ``short``.  Pages of one template differ in their rare
    shingles, so they hardly meet.
    """
    common = _commonness(sets)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, short, sizes = [np.empty(0, np.int64)], [np.empty(0, bool)], []
            for value in batch.column(2):
                own = value.values.to_numpy()
                n = len(own)
                upto = n - -(-percent * n // 100) + 1
                keys.append(own[np.lexsort((own, common[_slots(own)]))[:upto]])
                short.append(np.arange(upto) <= n - -(-2 * percent * n // (100 + percent)))
                sizes.append(upto)
            row = np.repeat(np.arange(batch.num_rows), np.array(sizes, np.int64))
            columns = [pa.array(np.concatenate(keys)), batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(np.concatenate(short))]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "doc_id", "component", "short"])

    return sets.select("doc_id", "component", "shingles").mapInArrow(rarest, "bucket long, doc_id long, component long, short boolean")


def _open_buckets(entries: DataFrame) -> DataFrame:
    """Buckets that hold several components: the largest one, and how many documents each comparison has on either side."""
    parts = entries.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.count_if("short").alias("short"))
    top = F.max(F.struct("n", "component", "short")).alias("top")
    found = parts.groupBy("bucket").agg(top, F.sum("n").alias("n"), F.sum("short").alias("short"), F.count("*").alias("parts")).filter("parts > 1")
    outside = F.col("short") - F.col("top.short")
    return found.select(
        "bucket", F.col("top.component").alias("largest"), outside.alias("probes"), F.col("n").alias("members"),
        (F.col("n") - F.col("top.n") - outside).alias("long_probes"), F.col("top.short").alias("short_members"),
    )


def _blocks(entries: DataFrame, buckets: DataFrame) -> DataFrame:
    """Documents of open buckets, dealt into comparisons of about ``BLOCK`` by ``BLOCK`` documents.

    Of each pair one document lies outside the largest component and one is ``short``.  If one is both, it is
    compared with the whole bucket; other documents outside are compared with the short ones of the largest.
    """
    outside = F.col("component") != F.col("largest")
    role = lambda when, second, probe, own, other: F.when(
        when & (F.col(own) > 0) & (F.col(other) > 0),
        F.struct(F.lit(second).alias("second"), F.lit(probe).alias("probe"), F.ceil(F.col(own) / BLOCK).alias("own"), F.ceil(F.col(other) / BLOCK).alias("other")),
    )
    roles = F.array_compact(F.array(
        role(F.lit(True), False, False, "members", "probes"), role(outside & F.col("short"), False, True, "probes", "members"),
        role(~outside & F.col("short"), True, False, "short_members", "long_probes"), role(outside & ~F.col("short"), True, True, "long_probes", "short_members"),
    ))
    dealt = entries.join(buckets, "bucket").select("bucket", "doc_id", "component", F.explode(roles).alias("role")).select("bucket", "doc_id", "component", "role.*")
    dealt = dealt.withColumn("mine", F.pmod(F.xxhash64("doc_id"), F.col("own"))).withColumn("theirs", F.explode(F.sequence(F.lit(0).cast("long"), F.col("other") - 1)))
    pick = lambda a, b: F.when(F.col("probe"), F.col(a)).otherwise(F.col(b))
    return dealt.select("bucket", "second", pick("mine", "theirs").alias("i"), pick("theirs", "mine").alias("j"), "doc_id", "component", "probe")


def near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    A document's set holds its distinct runs of five words, A-Z lower-cased; a shorter text is one run.  Two
    documents are linked if their sets' intersection has at least ``percent`` hundredths of the union's size.
    ``component_id`` is the smallest id reachable over links; the document with that id is kept.  Null
    texts and texts without words have no set and no links.  Rows with equal ids count as one document.
    An empty table gives no rows.

    Documents with equal sets form a class first, and only the smallest of each class is compared, so copies
    cost nothing more.  Documents that share a band are compared in two steps.  Each is compared with the
    band's smallest document, which joins most of a group of near copies at linear cost.  Where a bucket
    still holds several components, its documents outside the largest one are compared with all others, in
    blocks of bounded size on both sides.  If they are many, only those that share a rare shingle are, which
    all linked pairs do.  Every pair of a bucket is thereby confirmed, refused, or joined already.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketched = checkpointed(sketches(texts, percent))
    equal_sets = ["set_high", "set_low", "n_shingles"]
    classes = sketched.filter("n_shingles > 0").groupBy(*equal_sets).agg(F.min("doc_id").alias("doc_id"))
    banded = sketched.select("doc_id", "bands").join(classes.select("doc_id"), "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.min("doc_id").alias("leader"), F.count("*").alias("members")).filter("members > 1")
    members = checkpointed(banded.join(buckets, "bucket"))

    wanted = members.select("doc_id").distinct()
    sets = checkpointed(_full_sets(texts.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])))
    pairs = members.filter("doc_id <> leader").select("leader", "doc_id").distinct()
    leaders = sets.select(F.col("doc_id").alias("leader"), F.col("shingles").alias("leading"))
    both = F.size(F.array_intersect("shingles", "leading"))
    compared = pairs.join(sets, "doc_id").join(leaders, "leader").withColumn("both", both)
    similar = 100 * F.col("both") >= percent * (F.size("shingles") + F.size("leading") - F.col("both"))
    links = checkpointed(compared.filter(similar).select(F.col("doc_id").alias("a"), F.col("leader").alias("b")))
    joined = connected_components(links)

    # Buckets whose members beside the leader lie in several components have pairs not yet compared.
    placed = members.join(joined, F.col("doc_id") == F.col("id"), "left").select("bucket", "doc_id", "leader", F.coalesce("component", "doc_id").alias("component"))
    placed = checkpointed(placed)
    entries = placed.filter("doc_id <> leader").select("bucket", "doc_id", "component", F.lit(True).alias("short"))
    buckets = checkpointed(_open_buckets(entries))
    work = _blocks(entries, buckets.filter(F.col("probes") <= BLOCK))
    crowded = buckets.filter(F.col("probes") > BLOCK).select("bucket")
    if not crowded.isEmpty():
        crowd = entries.join(crowded, "bucket").select("doc_id", "component").distinct()
        rare = checkpointed(rare_shingles(checkpointed(sets.join(crowd, "doc_id")), percent))
        work = work.unionByName(_blocks(rare, _open_buckets(rare)))
    more = work.join(sets, "doc_id").groupBy("bucket", "second", "i", "j").applyInPandas(_compare_block(percent), "a long, b long")

    merged = connected_components(more).select(F.col("id").alias("part"), F.col("component").alias("whole"))
    found = classes.join(joined, F.col("doc_id") == F.col("id"), "left").withColumn("part_id", F.coalesce("component", "doc_id"))
    found = found.join(merged, F.col("part_id") == F.col("part"), "left").select(*equal_sets, F.coalesce("whole", "part_id").alias("component_id"))
    # Stored first, so that Spark can split the join for a text with very many copies.
    return sketched.join(checkpointed(found), equal_sets, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )
