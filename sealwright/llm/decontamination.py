"""Benchmark decontamination: training documents are searched for passages of test items."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sealwright.llm.common import checkpointed
from sealwright.llm.words import WordHasher, runs, small_batches

#: Words of a window; an item with fewer, but not none, is one window.
WINDOW_WORDS = 10
#: Bytes of benchmark text whose windows are broadcast at once; more are searched for in further passes.
BROADCAST_BYTES = 1 << 23
_FACTOR = 0x51ED270B

_ITEMS, _SPANS = "array<string>", "array<struct<start:long,end:long>>"


class TokenHasher(WordHasher):
    """Words are runs of letters, digits and characters outside ASCII; A-Z count as a-z."""

    def __init__(self):
        super().__init__(fold_case=True)
        codes = np.arange(256)
        self.is_word = (codes >= 128) | ((codes >= 48) & (codes <= 57)) | ((codes | 32) >= 97) & ((codes | 32) <= 122) & (codes < 128)


def _joined(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> bytes:
    """The words between the given places, lower-cased and joined by one space."""
    return b" ".join([data[a:b].tobytes() for a, b in zip(starts, stops, strict=True)]).lower()


@dataclass
class Windows:
    """All windows of ``size`` words: their hashes in order, their words, and the items that hold each."""

    size: int
    hashes: np.ndarray
    words: list[bytes]
    holders: list[list[str]]


def item_windows(items: list[Row]) -> list[Windows]:
    """The windows of benchmark items (pairs of id and text), by their number of words."""
    hasher, found = TokenHasher(), {}
    for item, text in items:
        data, starts, stops, _ = hasher.spans(pa.array([text], pa.string()))
        words, size = hasher.hashes(data, starts, stops), min(len(starts), WINDOW_WORDS)
        for i, h in enumerate(runs(words, size, _FACTOR).tolist() if size else []):
            own = found.setdefault(size, {}).setdefault((h, _joined(data, starts[i : i + size], stops[i : i + size])), set())
            own |= {item} - {None}
    out = []
    for size, windows in found.items():
        order = sorted(windows)
        out.append(Windows(size, np.array([h for h, _ in order], np.uint64), [w for _, w in order], [sorted(windows[k]) for k in order]))
    return out


def portions(benchmark: DataFrame) -> Iterator[list[Row]]:
    """The benchmark's rows in portions of about BROADCAST_BYTES of text, one empty portion if it has none."""
    portion, held = [], 0
    for row in benchmark.toLocalIterator():
        if held >= BROADCAST_BYTES:
            yield portion
            portion, held = [], 0
        portion.append(row)
        held += len((row[1] or "").encode())
    yield portion


def _marked(texts: DataFrame, items: list[Row]) -> DataFrame:
    """``texts`` with the items and spans of one portion added to those that it has."""
    broadcast = texts.sparkSession.sparkContext.broadcast(item_windows(items))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = TokenHasher()
        for batch in small_batches(batches, 0, 1 << 22):
            data, starts, stops, first = hasher.spans(batch.column(0))
            words = hasher.hashes(data, starts, stops)
            named = [set(names) for names in batch.column(3).to_pylist()]
            marks = np.zeros(len(words) + 1, np.int64)
            for row, spans in enumerate(batch.column(4).to_pylist()):
                for s in spans:
                    marks[first[row] + s["start"]] += 1
                    marks[first[row] + s["end"]] -= 1
            for windows in broadcast.value:
                own = runs(words, windows.size, _FACTOR)
                place = np.searchsorted(windows.hashes, own)
                places = np.flatnonzero(windows.hashes[np.minimum(place, len(windows.hashes) - 1)] == own)
                owners = np.searchsorted(first, places, "right") - 1
                within = places + windows.size <= first[owners + 1]
                for i, row in zip(places[within].tolist(), owners[within].tolist(), strict=True):
                    k, text = int(place[i]), _joined(data, starts[i : i + windows.size], stops[i : i + windows.size])
                    while k < len(windows.words) and windows.hashes[k] == own[i] and windows.words[k] != text:
                        k += 1
                    if k < len(windows.words) and windows.words[k] == text:
                        named[row].update(windows.holders[k])
                        marks[i] += 1
                        marks[i + windows.size] -= 1
            hit, spans = np.cumsum(marks[:-1]) > 0, []
            for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                edges = np.flatnonzero(np.diff(hit[a:b], prepend=False, append=False)).reshape(-1, 2)
                spans.append([{"start": s, "end": e} for s, e in edges.tolist()])
            found = [pa.array(np.diff(first), pa.int64()), pa.array([sorted(n) for n in named], pa.list_(pa.string())), pa.array(spans, pa.list_(span))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *found], batch.schema.names)

    return texts.mapInArrow(search, texts.schema)


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``text, doc_id, n_words, items, spans``.

    ``items`` are the ids, as strings and in order, of the ``benchmark`` rows (``item_id, text``) that share ten
    consecutive words with the document, or all their words if they have fewer.  ``spans`` are the words in such
    passages, as disjoint ranges of word numbers from 0, without their ``end``.  Words are the runs of letters,
    digits and characters outside ASCII, with A-Z read as a-z.

    Null texts have no words.  An item without an id marks words but is not named; items with equal ids count as
    one.  Documents are taken row by row, whatever their ids, and without any the result is empty.  The benchmark's
    windows are broadcast in portions of bounded size, each of which is searched for in all documents.
    """
    texts = docs.select(
        F.col(text_col).cast("string").alias("text"), F.col(id_col).alias("doc_id"), F.lit(None).cast("long").alias("n_words"),
        F.array().cast(_ITEMS).alias("items"), F.array().cast(_SPANS).alias("spans"),
    )
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    marked = None
    for portion in portions(items):
        marked = _marked(texts if marked is None else checkpointed(marked), portion)
    return marked


def without_passages(marked: DataFrame) -> DataFrame:
    """``doc_id, text`` of what ``contamination`` returned, without the words in ``spans``; the others are joined by one space."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = TokenHasher()
        for batch in small_batches(batches, 1, 1 << 22):
            kept = []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                if spans:
                    data, starts, stops, _ = hasher.spans(pa.array([text.as_py()], pa.string()))
                    edges = [0, *[int(e) for s in spans for e in (starts[s["start"]], stops[s["end"] - 1])], len(data)]
                    kept.append(b" ".join([data[a:b].tobytes().strip() for a, b in zip(edges[::2], edges[1::2], strict=True)]).strip().decode())
                else:
                    kept.append(text.as_py())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string())], ["doc_id", "text"])

    return marked.select("doc_id", "text", "spans").mapInArrow(cut, marked.select("doc_id", "text").schema)


def decontaminated(docs: DataFrame, benchmark: DataFrame, remove: str = "spans", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text`` of the documents without the benchmark's passages, or with ``remove="documents"`` without those that hold any.

    Odd rows are treated as in ``contamination``; texts without a passage stay as they are.
    """
    if remove not in ("spans", "documents"):
        raise ValueError("remove must be 'spans' or 'documents'")
    marked = contamination(docs, benchmark, id_col, text_col)
    return without_passages(marked) if remove == "spans" else marked.filter(F.size("spans") == 0).select("doc_id", "text")


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``contamination`` in short: words in test passages, the number of items found, and a digest of their ids."""
    marked = contamination(docs, benchmark)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return marked.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )
