"""Substring deduplication: passages that an earlier document has already are cut from later ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealwright.llm.words import WordHasher, mix, runs, small_batches

#: Words of the shortest passage that is cut.
PASSAGE_WORDS = 13
#: Anchors start at these places modulo PERIOD.  Any shift between two documents is the difference of two of
#: them, so two equal passages of ANCHOR_WORDS + PERIOD - 1 words share an anchor at the same place in both.
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR_WORDS = PASSAGE_WORDS - PERIOD + 1
#: Anchors are compared by this many bytes of their hash; passages, which decide, by 16.
ANCHOR_BYTES = 6
_ANCHOR_BITS = np.uint64((1 << 8 * ANCHOR_BYTES) - 1)
_NO_ID = -(1 << 63)
#: Bytes of text whose hashes one task compares.
BYTES_PER_PART = 1 << 25

_DEALT = "part int, known boolean, keys binary, docs binary, places binary"


def _anchors_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of one document's anchors, and their hashes."""
    hashes = runs(words, ANCHOR_WORDS, 0x2545F491) & _ANCHOR_BITS
    places = np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[np.arange(len(hashes)) % PERIOD])
    return places, hashes[places]


def _judged(keys: np.ndarray, docs: np.ndarray, with_first: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, whether it is in its key's first document, and whether the key repeats one of an earlier document.

    ``with_first`` also counts those whose key a later document has.
    """
    order = np.lexsort((docs, *keys.T[::-1]))
    keys, docs = keys[order], docs[order]
    starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(1)])) if len(docs) else np.empty(0, int)
    ends = np.append(starts, len(docs))[1:]
    first, repeated = np.empty(len(docs), bool), np.empty(len(docs), bool)
    first[order] = docs == np.repeat(docs[starts], ends - starts)
    repeated[order] = ~first[order]
    if with_first:
        repeated[order] |= np.repeat(docs[starts] != docs[ends - 1], ends - starts)
    return first, repeated


def _packed(keys: np.ndarray) -> np.ndarray:
    """The bytes of each key; anchors have no more than ANCHOR_BYTES."""
    data = np.ascontiguousarray(keys).view(np.uint8)
    return data[:, :ANCHOR_BYTES] if keys.shape[1] == 1 else data


def _unpacked(data: bytes, width: int) -> np.ndarray:
    size = ANCHOR_BYTES if width == 1 else 8 * width
    keys = np.zeros((len(data) // size, 8 * width), np.uint8)
    keys[:, :size] = np.frombuffer(data, np.uint8).reshape(-1, size)
    return keys.view(np.uint64)


def _squeezed(ordered: np.ndarray) -> bytes:
    """Numbers that hardly differ from one to the next, as steps whose like bytes lie together, which compress well."""
    return np.diff(ordered, prepend=np.int64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _restored(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64))


def _dealt(part: np.ndarray, known: bool, keys: np.ndarray | None, docs: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """Entries packed into one row for each part; known repeats need no key."""
    order = np.lexsort((places, docs, part))
    own = np.empty((len(docs), 0), np.uint8) if keys is None else _packed(keys[order])
    part, docs, places = part[order], docs[order], places[order]
    cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(part) else np.empty(0, int)
    ends = [*cuts[1:], len(part)]
    packed = [(own[i:j].tobytes(), _squeezed(docs[i:j]), _squeezed(places[i:j])) for i, j in zip(cuts, ends, strict=False)]
    rows = [pa.array([row[k] for row in packed], pa.binary()) for k in range(3)]
    return pa.RecordBatch.from_arrays([pa.array(part[cuts].astype(np.int32)), pa.array(np.full(len(cuts), known)), *rows], ["part", "known", "keys", "docs", "places"])


def _entries(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Documents and places in rows of ``_dealt``."""
    docs, places = (np.concatenate([np.empty(0, np.int64), *map(_restored, rows[c].to_pylist())]) for c in ("docs", "places"))
    return docs, places


def _deal(keys: np.ndarray, docs: np.ndarray, places: np.ndarray, parts: int, with_first: bool) -> Iterator[pa.RecordBatch]:
    """Deal a batch's keys to ``parts`` by their value, one row for each part.

    Repeats inside the batch are known at once and only passed on, evenly.  Of each key just the first document
    is left to compare, so a key that very many documents share gives few entries per batch.
    """
    first, known = _judged(keys, docs, with_first)
    part = (keys[first, 0] >> np.uint64(8)) % np.uint64(parts)
    yield _dealt(part, False, keys[first], docs[first], places[first])
    yield _dealt(np.arange(known.sum()) % parts, True, None, docs[known], places[known])


def repeated_places(dealt: DataFrame, parts: int, width: int, with_first: bool) -> DataFrame:
    """``doc_id, ranges``: where each document repeats another, as starts and ends of ranges of places, in turn.

    What a part finds goes back packed, one row for each part of the documents, however many these are.
    """

    def compare(table: pa.Table) -> pa.Table:
        unknown = table.filter(pa.compute.equal(table["known"], False))
        docs, places = _entries(unknown)
        _, found = _judged(_unpacked(b"".join(unknown["keys"].to_pylist()), width), docs, with_first)
        owners, known = _entries(table.filter(table["known"]))
        docs, places = np.concatenate([docs[found], owners]), np.concatenate([places[found], known])
        return pa.Table.from_batches([_dealt(mix(docs.astype(np.uint64)) % np.uint64(parts), True, None, docs, places)])

    def gather(table: pa.Table) -> pa.Table:
        docs, places = _entries(table)
        order = np.lexsort((places, docs))
        docs, places = docs[order], places[order]
        new_doc = np.concatenate([[True], docs[1:] != docs[:-1]])[: len(docs)]
        apart = np.concatenate([[True], places[1:] > places[:-1] + 1])[: len(docs)] | new_doc
        starts = np.flatnonzero(apart)
        ranges = np.stack([places[starts], places[np.append(starts, len(docs))[1:] - 1] + 1], 1)
        cuts = np.flatnonzero(new_doc[starts])
        return pa.table({"doc_id": docs[starts][cuts], "ranges": pa.ListArray.from_arrays(np.append(cuts, len(starts)).astype(np.int32) * 2, ranges.reshape(-1))})

    found = dealt.groupBy("part").applyInArrow(compare, _DEALT)
    return found.groupBy("part").applyInArrow(gather, "doc_id long, ranges array<long>")


def _covered(ranges: pa.Scalar, base: int, n: int, more: int = 0) -> np.ndarray:
    """Which of a text's ``n`` places lie in ``ranges``, each longer by ``more``; ranges of other texts don't count."""
    starts, ends = (ranges.values.to_numpy().reshape(-1, 2) - base).T
    own = (starts >= 0) & (starts < n)
    marks = np.zeros(n + 1, int)
    np.add.at(marks, starts[own], 1)
    np.add.at(marks, np.minimum(ends[own] + more, n), -1)
    return np.cumsum(marks[:-1]) > 0


def anchors(texts: DataFrame, parts: int) -> DataFrame:
    """The anchors of every document that can hold a passage, dealt by their hash."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in small_batches(batches, 1, 1 << 22):
            data, starts, stops, first = hasher.spans(batch.column(1))
            words, found, owners, places = hasher.hashes(data, starts, stops), [np.empty(0, np.uint64)], [np.empty(0, int)], [np.empty(0, int)]
            for doc_id, base, a, b in zip(batch.column(0).to_numpy(), batch.column(2).to_numpy(), first[:-1], first[1:], strict=True):
                if b - a >= PASSAGE_WORDS:
                    found.append(_anchors_of(words[a:b])[1])
                    owners.append(np.full(len(found[-1]), doc_id))
                    places.append(base + np.arange(len(found[-1])))
            yield from _deal(np.concatenate(found)[:, None], *map(np.concatenate, (owners, places)), parts, with_first=True)

    return texts.mapInArrow(hashed, _DEALT)


def _passages(words: np.ndarray) -> np.ndarray:
    """Two hashes of each passage, as pairs."""
    return np.stack([runs(words, PASSAGE_WORDS, 0x9E3779B1), runs(words, PASSAGE_WORDS, 0xC2B2AE35)], 1)


def candidate_passages(texts: DataFrame, parts: int) -> DataFrame:
    """A 128-bit hash of each passage that holds one of the document's anchors in ``ranges``, dealt by that hash."""

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in small_batches(batches, 1, 1 << 22):
            data, starts, stops, first = hasher.spans(batch.column(1))
            words, found, owners, places = hasher.hashes(data, starts, stops), [np.empty((0, 2), np.uint64)], [np.empty(0, int)], [np.empty(0, int)]
            for doc_id, base, wanted, a, b in zip(batch.column(0).to_numpy(), batch.column(2).to_numpy(), batch.column(3), first[:-1], first[1:], strict=True):
                hits, _ = _anchors_of(words[a:b])
                hits = hits[_covered(wanted, base, len(hits))]
                begins = np.zeros(b - a + 1, int)
                np.add.at(begins, np.maximum(hits - PERIOD + 1, 0), 1)
                np.add.at(begins, hits + 1, -1)
                own = _passages(words[a:b])
                near = np.flatnonzero(np.cumsum(begins)[: len(own)] > 0)
                found.append(own[near])
                owners.append(np.full(len(near), doc_id))
                places.append(base + near)
            yield from _deal(*map(np.concatenate, (found, owners, places)), parts, with_first=False)

    return texts.mapInArrow(extended, _DEALT)


def cut_passages(texts: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text``: each text without the words of the passages that start in ``ranges``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, 1 << 21):
            counts, removed, kept = [], [], []
            for text, base, repeated in zip(batch.column(1), batch.column(2).to_numpy(), batch.column(3), strict=True):
                words = text.as_py().encode().split()
                gone = _covered(repeated, base, len(words), PASSAGE_WORDS - 1) if repeated.is_valid else np.zeros(len(words), bool)
                counts.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g] if removed[-1] else words).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    return texts.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept_text``, the kept words joined by one space.

    A word goes if it lies in a passage of 13 consecutive words that a document with a smaller id holds as
    well.  Passages are judged on the whole input, not on what is left of it.  Words are the runs of
    characters other than space and those from tab to carriage return.  Null texts have no words; a null
    id comes before all others.  Rows with equal ids count as one document and do not lose words to each
    other.  An empty table gives no rows.

    Anchors, at three of seven places, tell which documents share something; only passages around shared
    anchors are then compared.  Hashes travel packed, in parts that grow in number with the texts.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    parts = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BYTES_PER_PART + 1
    # Places count from a number that the text gives, so that rows with equal ids are told apart.
    texts = texts.withColumn("base", F.crc32("text") % 2**31 * 2**32)
    shared = repeated_places(anchors(texts, parts), parts, 1, with_first=True)
    candidates = texts.join(shared, "doc_id").select("doc_id", "text", "base", "ranges")
    repeated = repeated_places(candidate_passages(candidates, parts), parts, 2, with_first=False)
    cut = cut_passages(texts.join(repeated, "doc_id", "left").select("doc_id", "text", "base", "ranges"))
    return cut.withColumn("doc_id", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")))


def repeat_report(docs: DataFrame) -> DataFrame:
    """``remove_repeats`` with ``kept_sha256`` in place of the kept text."""
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
