"""Periodic runs: stretches of words that repeat with a fixed period, found in suffix trees.

A run of exponent two or more contains a Lyndon word, of the length of its period, that is the longest one to
start at its place, in the usual order of words or in the reverse one.  So each place gives two candidates, and
the common extensions of a candidate and its next repeat, rightwards in the tree of the document and leftwards in
that of its reversal, give the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealwright.llm.words import WordHasher, mix, runs, small_batches

#: A run has at least this many words, and this many repeats of its period.
LEAST_WORDS, LEAST_REPEATS = 6, 4
_SLOTS = 1 << 22

_RUNS = "array<struct<start:long,length:long,period:long>>"


def suffix_tree(words: list[int]) -> tuple[list[int], dict[int, int], int]:
    """Ukkonen's tree of ``words``, which end with the only 0: depths of nodes, children, and the number of symbols.

    Nodes below ``len(words)`` are the leaves, numbered by where their suffixes start; the next one is the root.
    The child of ``node`` by ``symbol`` is found under ``node * symbols + symbol``.
    """
    n, symbols = len(words), max(words) + 1
    root = n
    # A node's path is read off the text at ``place``.  Leaves grow with the text, so they count as endless.
    place, depth, link, child = [*range(n), 0], [n + 1] * n + [0], [root], {}
    node, leaf, d = root, 0, 0
    for i, word in enumerate(words):
        unlinked = 0
        while leaf <= i:
            matched = i - leaf
            if d == matched:
                if unlinked:
                    link[unlinked - n] = node
                    unlinked = 0
                key = node * symbols + word
                if key in child:
                    break
                child[key] = leaf
            else:
                key = node * symbols + words[leaf + d]
                below = child[key]
                if depth[below] <= matched:
                    node, d = below, depth[below]
                    continue
                onward = words[place[below] + matched]
                if onward == word:
                    break
                fresh = len(place)
                place.append(leaf)
                depth.append(matched)
                link.append(root)
                child[key] = fresh
                child[fresh * symbols + onward] = below
                child[fresh * symbols + word] = leaf
                if unlinked:
                    link[unlinked - n] = fresh
                unlinked = fresh
            leaf += 1
            if node != root:
                node = link[node - n]
                d = depth[node]
    return depth, child, symbols


def euler_tour(depth: list[int], child: dict[int, int], symbols: int, leaves: int, backwards: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The leaves in the order of their suffixes, and the depth of the inner node visited before each.

    The end of the text comes before every word; ``backwards`` reverses the order of the words alone.
    """
    keys = np.fromiter(child, np.int64, len(child))
    parents, steps = keys // symbols, keys % symbols
    order = np.lexsort(((symbols - steps) % symbols if backwards else steps, parents))[::-1]
    below = np.fromiter(child.values(), np.int64, len(child))[order].tolist()
    ends = np.searchsorted(parents[order][::-1], np.arange(leaves, len(depth) + 1))
    first = (len(below) - ends).tolist()  # children of inner node k: below[first[k + 1]:first[k]], last one first
    stack, lows, tour, visits = [leaves], [0], [], []
    while stack:
        node, low = stack.pop(), lows.pop()
        if node < leaves:
            tour.append(node)
            visits.append(low)
        else:
            own = below[first[node - leaves + 1] : first[node - leaves]]
            stack += own
            lows += [depth[node]] * (len(own) - 1)
            lows.append(low)
    return np.array(tour), np.array(visits, np.int32)


class CommonExtension:
    """How far two suffixes agree: the depth of their leaves' lowest common ancestor, in constant time."""

    def __init__(self, tour: np.ndarray, visits: np.ndarray):
        self.rank = np.empty(len(tour), np.int64)
        self.rank[tour] = np.arange(len(tour))
        self.lowest = [visits]
        while 2 << len(self.lowest) - 1 <= len(visits):
            last, step = self.lowest[-1], 1 << len(self.lowest) - 1
            self.lowest.append(np.minimum(last[:-step], last[step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level).tolist():
            at = level == k
            out[at] = np.minimum(self.lowest[k][low[at]], self.lowest[k][high[at] - (1 << k)])
        return out


def lyndon_lengths(rank: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word from each place: up to the next smaller suffix."""
    ranks = rank.tolist()
    following = [0] * len(ranks)
    for i in range(len(ranks) - 2, -1, -1):  # the last suffix is the end of the text, the smallest
        own, j = ranks[i], i + 1
        while ranks[j] > own:
            j = following[j]
        following[i] = j
    return np.array(following[:-1]) - np.arange(len(ranks) - 1)


def runs_of(words: list[int]) -> np.ndarray:
    """Start, length and smallest period of each run in ``words``, numbers from 1, by start and then period."""
    n = len(words)
    depth, child, symbols = suffix_tree([*words, 0])
    tour, visits = euler_tour(depth, child, symbols, n + 1)
    onward = CommonExtension(tour, visits)
    reverse_rank = np.empty(n + 1, np.int64)
    reverse_rank[euler_tour(depth, child, symbols, n + 1, backwards=True)[0]] = np.arange(n + 1)
    periods = np.concatenate([lyndon_lengths(onward.rank), lyndon_lengths(reverse_rank)])
    del depth, child, tour, visits
    places = np.tile(np.arange(n), 2)
    short = periods * LEAST_REPEATS <= n
    places, periods = places[short], periods[short]
    right = onward(places, places + periods)
    backward = CommonExtension(*euler_tour(*suffix_tree([*words[::-1], 0]), n + 1))
    # Place i of the text is place n - 1 - i of the reversal; before place 0 comes its end, n.
    left = backward(n - places, n - places - periods)
    length = left + periods + right
    long = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * periods)
    found = np.stack([places - left, length, periods], 1)[long]
    return np.unique(found[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def repetitive_stretches(hashes: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of a batch's words that hold all its runs; ``first`` is where texts start, then the total.

    Three words in a row that lie in a run occur there three times or more.  Stretches are narrowed to such
    words, counted within each stretch, until nothing changes; what is left is searched.
    """
    three = runs(hashes, 3, 0x9E3779B1)
    inside = np.ones(len(three), bool)
    for edge in first[1:-1]:
        inside[max(edge - 2, 0) : edge] = False
    places = np.flatnonzero(inside)
    owner = np.searchsorted(first, places, "right")
    exact = False
    while len(places):
        keys = mix(three[places] + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        if exact:
            _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
            often = counts[which] >= 3
        else:  # a cheap first pass, which may keep too much
            slots = (keys % np.uint64(_SLOTS)).astype(np.int64)
            often = np.bincount(slots, minlength=_SLOTS)[slots] >= 3
        places, owner = places[often], owner[often]
        new = np.ones(len(places), bool)
        new[1:] = (places[1:] != places[:-1] + 1) | (owner[1:] != owner[:-1])
        owner = np.cumsum(new)
        long = np.bincount(owner)[owner] >= LEAST_WORDS - 2
        places, owner = places[long], owner[long]
        if exact and often.all() and long.all():
            break
        exact = True
    cuts = np.flatnonzero(np.diff(owner, prepend=-1))
    ends = [*(cuts[1:] - 1), len(places) - 1]
    return [(int(places[a]), int(places[b]) + 3) for a, b in zip(cuts, ends, strict=True)] if len(places) else []


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    struct = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in small_batches(batches, 0, 1 << 22):
        texts = batch.column(0)
        data, starts, stops, first = hasher.spans(texts)
        stretches = repetitive_stretches(hasher.hashes(data, starts, stops), first)
        del data, starts, stops
        owners = np.searchsorted(first, [a for a, _ in stretches], "right") - 1
        own = {}
        for row, (a, b) in zip(owners.tolist(), stretches, strict=True):
            own.setdefault(row, []).append((a - int(first[row]), b - int(first[row])))
        found, counts, kept = [], [], []
        for row, text in enumerate(texts):
            words = (text.as_py() or "").encode().split()
            counts.append(len(words))
            spans = []
            for a, b in own.get(row, []):
                numbers: dict[bytes, int] = {}
                spans += [(a + s, n, p) for s, n, p in runs_of([numbers.setdefault(w, len(numbers) + 1) for w in words[a:b]]).tolist()]
            if spans:
                gone = np.zeros(len(words) + 1, int)
                for start, length, period in spans:
                    gone[start + period] += 1
                    gone[start + length] -= 1
                words = [w for w, g in zip(words, np.cumsum(gone).tolist(), strict=False) if not g]
            found.append([{"start": s, "length": n, "period": p} for s, n, p in spans])
            kept.append(b" ".join(words).decode())
        columns = [pa.array(counts, pa.int64()), pa.array(found, pa.list_(struct)), pa.array(kept, pa.string())]
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], *columns], [*batch.schema.names[1:], "n_words", "runs", "collapsed_text"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_words, runs, collapsed_text``.

    Words are the runs of characters other than space and those from tab to carriage return.  ``runs`` holds
    ``start`` (a word's number, from 0), ``length`` and smallest ``period``, all in words, of each stretch that
    repeats four times or more, has six words at least and cannot be extended; by start, then period.
    ``collapsed_text`` keeps only the first period of each run, its words joined by one space.

    Null texts have no words.  Rows are taken one by one: repeated ids and rows without one stay apart, and an
    empty table gives no rows.  Texts are searched whole, each in one task, where the repetitive part of a text
    takes about 600 bytes a word.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text"), F.col(id_col).alias("doc_id"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_found, f"doc_id {kind}, n_words long, runs {_RUNS}, collapsed_text string")


def run_report(docs: DataFrame) -> DataFrame:
    """``periodic_runs`` in short: the number of runs, the longest one, and digests of all runs and of the kept words.

    Of equally long runs the first counts, then the one with the smallest period; without a run its columns are null.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("_longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_longest.start").alias("start"), (-F.col("_longest.less")).alias("length"), F.col("_longest.period").alias("period"),
        F.expr("-1000 * _longest.less div _longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
