"""Byte-level BPE encoding and decoding of whole texts by a tree reduction over their parts."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealwright.llm.words import small_batches

#: How texts are split before merging; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts of up to this many characters are encoded at once; longer ones are halved.
LEAF_CHARS = 1 << 9
#: The first window on either side of a joint, in characters; it doubles until it holds a stable place.
WINDOW_CHARS = 32
#: White space to every definition of it.
PLAIN_SPACE = " \n\t\r"


def load_encoding(path: str):
    """The tokenizer of a rank file: one Base64 token and its rank per line."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def default_ranks() -> str:
    """The rank file of 50,256 tokens in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def stable_place(text: str, places: Iterable[int]) -> int | None:
    """The first of ``places`` at which plain white space follows a character that is none.

    No match of the split pattern holds white space after anything else, and none looks further ahead than
    the white space that ends it.  So a match starts at such a place whatever surrounds it, and the
    tokens on both sides do not depend on each other.
    """
    return next((i for i in places if text[i] in PLAIN_SPACE and not text[i - 1].isspace()), None)


def _window(text: str, from_end: bool) -> int:
    """Where the part next to the joint begins or ends: a stable place in the smallest doubled window."""
    seen, reach = 1, WINDOW_CHARS
    while seen < len(text):
        upto = min(reach, len(text))
        places = range(len(text) - seen, len(text) - upto, -1) if from_end else range(seen, upto)
        if (place := stable_place(text, places)) is not None:
            return place
        seen, reach = upto, 2 * reach
    return 0 if from_end else len(text)


def encode_tree(text: str, encode: Callable[[str], np.ndarray], leaf: int = LEAF_CHARS) -> np.ndarray:
    """Token ids of ``text``, equal to ``encode(text)``: halves are encoded by themselves, then joined.

    Joining re-encodes a window around the joint, from the last stable place before it to the first one
    after it, and replaces the tokens that the halves had there.  A half without any stable place is
    re-encoded whole.
    """
    if len(text) <= leaf:
        return encode(text)
    middle = len(text) // 2
    left, right = text[:middle], text[middle:]
    start, end = _window(left, from_end=True), _window(right, from_end=False)
    if start == 0 and end == len(right):
        return encode(text)
    before = encode_tree(left, encode, leaf) if start else np.empty(0, np.uint32)
    after = encode_tree(right, encode, leaf) if end < len(right) else np.empty(0, np.uint32)
    kept = len(before) - len(encode(left[start:])) if start else 0
    dropped = len(encode(right[:end])) if end < len(right) else 0
    return np.concatenate([before[:kept], encode(left[start:] + right[:end]), after[dropped:]])


def decode_tree(ids: np.ndarray, decode: Callable[[list[int]], bytes], leaf: int = LEAF_CHARS) -> bytes:
    """The bytes of ``ids``: those of both halves, one after the other."""
    if len(ids) <= leaf:
        return decode(ids.tolist())
    middle = len(ids) // 2
    return decode_tree(ids[:middle], decode, leaf) + decode_tree(ids[middle:], decode, leaf)


def _encoder(path: str) -> tuple[Callable[[str], np.ndarray], Callable[[list[int]], bytes]]:
    encoding = load_encoding(path)
    return lambda text: np.array(encoding.encode_ordinary(text), np.uint32), encoding.decode_bytes


def _ids_of(texts: pa.Array, to_ids: Callable[[str], np.ndarray]) -> pa.Array:
    ids = [encode_tree(text.as_py() or "", to_ids) for text in texts]
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.uint32), *ids]).astype(np.int32))


def _bytes_of(rows: pa.Array, to_bytes: Callable[[list[int]], bytes]) -> pa.Array:
    ids, ends = rows.flatten().to_numpy(zero_copy_only=False), np.cumsum(pa.compute.fill_null(pa.compute.list_value_length(rows), 0))
    return pa.array([decode_tree(ids[a:b], to_bytes) for a, b in zip([0, *ends], ends, strict=False)], pa.binary())


def _in_small_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same texts in order, in arrays of a few megabytes."""
    for part in small_batches((pa.RecordBatch.from_arrays([texts], ["text"]) for texts in batches), 0, 1 << 22):
        yield part.column(0)


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text", tokens_col: str = "tokens") -> DataFrame:
    """``docs`` with ``tokens_col``: the token ids of each whole text, as an array of integers.

    A null or empty text has no tokens.  Repeated rows are encoded one by one.  An existing ``tokens_col``
    is replaced; all other columns stay.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        to_ids, _ = _encoder(ranks_path)
        for texts in _in_small_parts(batches):
            yield _ids_of(texts, to_ids)

    return docs.withColumn(tokens_col, F.arrow_udf(encode, "array<int>")(F.col(text_col).cast("string")))


def decode_tokens(docs: DataFrame, ranks_path: str, tokens_col: str = "tokens", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with ``bytes_col``: the bytes that the ids in ``tokens_col`` stand for (null: none)."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _, to_bytes = _encoder(ranks_path)
        for rows in batches:
            yield _bytes_of(rows, to_bytes)

    return docs.withColumn(bytes_col, F.arrow_udf(decode, "binary")(F.col(tokens_col)))


def encode_and_decode(docs: DataFrame, ranks_path: str, text_col: str = "text", tokens_col: str = "tokens", bytes_col: str = "decoded") -> DataFrame:
    """``encode_texts`` and ``decode_tokens`` in one pass, so that a task needs one Python process and not two."""

    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        to_ids, to_bytes = _encoder(ranks_path)
        for texts in _in_small_parts(batches):
            ids = _ids_of(texts, to_ids)
            yield pa.StructArray.from_arrays([ids, _bytes_of(ids, to_bytes)], ["tokens", "decoded"])

    coded = F.arrow_udf(both, "struct<tokens:array<int>,decoded:binary>")(F.col(text_col).cast("string"))
    return docs.withColumn("_coded", coded).withColumns({tokens_col: F.col("_coded.tokens"), bytes_col: F.col("_coded.decoded")}).drop("_coded")


def token_digests(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``, from a full round trip.

    Ids are digested in decimal, joined by one space.  An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    coded = encode_and_decode(texts, ranks_path)
    return coded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(F.array_join("tokens", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
