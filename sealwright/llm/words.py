"""Vectorised word hashing: whole Arrow batches of texts become arrays of word hashes.

Words are the runs of bytes other than space and the control characters from tab to carriage return.
These separators are ASCII, so UTF-8 texts can be split as bytes.  All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in pieces of about this many bytes, always whole words.
PIECE_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Hashes the words of text batches; ``fold_case`` reads A-Z as a-z."""

    def __init__(self, fold_case: bool = False):
        codes = np.arange(256, dtype=np.uint64)
        if fold_case:
            codes[65:91] += 32
        self.values = mix(codes + np.uint64(0x632BE59BD9B4E019))
        self.is_word = np.ones(256, bool)
        self.is_word[[32, *range(9, 14)]] = False
        with np.errstate(over="ignore"):
            self.powers = np.cumprod(np.full(PIECE_BYTES, _BASE, np.uint64))
            self.inverses = np.cumprod(np.full(PIECE_BYTES, pow(_BASE, -1, 1 << 64), np.uint64))

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The texts' bytes; start and end of each word in them; and the first word of each text, then the total."""
        texts = texts.cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = self.is_word[data]
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        begins[cuts], ends[cuts - 1] = inside[1:-1][cuts], inside[1:-1][cuts - 1]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        return data, starts, stops, np.searchsorted(starts, offsets)

    def hashes(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each word: a polynomial in its bytes, scrambled."""
        out, i = np.empty(len(starts), np.uint64), 0
        while i < len(starts):
            j = max(i + 1, int(np.searchsorted(stops, starts[i] + PIECE_BYTES, "right")))
            piece = data[starts[i] : stops[j - 1]]
            if len(piece) > PIECE_BYTES:  # a single longer word: fold its pieces
                value = np.zeros(1, np.uint64)
                for k in range(0, len(piece), PIECE_BYTES):
                    part = self.values[piece[k : k + PIECE_BYTES]]
                    value = mix(value + np.sum(part * self.powers[: len(part)], dtype=np.uint64))
                out[i] = value[0]
            else:
                sums = np.zeros(len(piece) + 1, np.uint64)
                np.cumsum(self.values[piece] * self.powers[: len(piece)], out=sums[1:])
                first = starts[i:j] - starts[i]
                out[i:j] = mix((sums[stops[i:j] - starts[i]] - sums[first]) * self.inverses[first])
            i = j
        return out


def runs(hashes: np.ndarray, length: int, factor: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` consecutive words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, length):
        total *= np.uint64(factor | 1)
        total += hashes[k : k + n]
    return mix(total)


def small_batches(batches: Iterator[pa.RecordBatch], column: int, most_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most about ``most_bytes`` of text, one row at least."""
    for batch in batches:
        sizes = np.cumsum(np.nan_to_num(pa.compute.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(float)))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + most_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end
