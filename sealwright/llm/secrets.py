"""Secret scanning: finds credentials in texts, also under nested encodings, and says where they stand."""

from __future__ import annotations

import binascii
import bz2
import gzip
import hashlib
import io
import lzma
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]{12,}")
_HEX = re.compile("[0-9a-f]{32,}")

_CODE = re.compile(r"%[0-9A-Fa-f]{2}|\\x[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|&#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});")
_LAST_CODE = re.compile(rb"(?:%|\\x|\\u(?=[0-9A-Fa-f]{4}\Z))([0-9A-Fa-f]{2,4})\Z|&#([0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});\Z")
#: Letters that stand for a control character or themselves after a backslash.
_LETTERS = dict(zip(b"abfnrtv0\\'\"", b"\a\b\f\n\r\t\v\0\\'\"", strict=True))
_HEX_DIGITS = frozenset(b"0123456789abcdefABCDEF")
_BASE64 = re.compile("[A-Za-z0-9+/_-]{16,}={0,2}")
_WRAPPED = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:[\x20\t]*\r?\n[\x20\t]*[A-Za-z0-9+/_-]+)+={0,2}")
_BREAK = re.compile(r"\s+")
_URL_SAFE = bytes.maketrans(b"-_", b"+/")
#: Text as long as the shortest secret at least.  Secrets and codes are ASCII, so other characters only end it.
_TEXT = re.compile(rb"[\t-\r\x20-\x7e]{14,}+")
_PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]|\xfd7zXZ\x00")
_DAMAGED = (OSError, EOFError, ValueError, zlib.error, lzma.LZMAError)
#: Unpacked data are scanned in pieces of this many bytes, each of which begins with the end of the one before.
PIECE_BYTES, OVERLAP = 1 << 25, 1 << 16

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """Start, end and kind of each secret written in plain: whole matches, leftmost first within a kind."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]


class Layer:
    """A decoded text and, for each of its characters, the range of the document it comes from."""

    def __init__(self, text: str, starts: np.ndarray, ends: np.ndarray):
        self.text, self.starts, self.ends = text, starts, ends


def _decoded(line: str, letters: bool = False) -> tuple[bytes, np.ndarray, np.ndarray]:
    """``line`` without percent codes, backslash codes and character references, and the place of each byte in it.

    A code that others make up is read as soon as it is complete, so nested codes of any depth take one pass.
    Characters beyond one byte become question marks.  ``letters`` also reads codes like a backslash and an n.
    """
    out, starts, ends = bytearray(), [], []
    for i, byte in enumerate(line.encode("latin-1", "replace")):
        out.append(byte)
        starts.append(i)
        ends.append(i)
        while True:
            last, size = out[-1], 0
            if last in _HEX_DIGITS and (out[-3:-2] == b"%" or out[-4:-2] == b"\\x" or out[-6:-4] == b"\\u") or last == 59:
                if code := _LAST_CODE.search(out, max(0, len(out) - 10)):
                    digits, number = code.groups()
                    size = len(out) - code.start()
                    value = int(digits, 16) if digits else int(number[1:], 16) if number[:1] in b"xX" else int(number)
            elif letters and last in _LETTERS and out[-2:-1] == b"\\":
                size, value = 2, _LETTERS[last]
            if not size:
                break
            del out[-size:], starts[len(starts) - size + 1 :], ends[-size:]
            out.append(value if value < 256 else 63)
            ends.append(i)
            if letters and value == 92:  # a backslash that was written as a code begins no other one
                break
    return bytes(out), np.array(starts, int), np.array(ends, int)


class _Inflated(io.RawIOBase):
    """The content of zlib data in a file."""

    def __init__(self, file: io.BufferedIOBase):
        self.file, self.unpacker = file, zlib.decompressobj()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self.unpacker.eof:
            packed = self.unpacker.unconsumed_tail or self.file.read1(1 << 16)
            out = self.unpacker.decompress(packed, len(buffer))
            buffer[: len(out)] = out
            if out or not packed:
                return len(out)
        return 0


def _opened(file: io.BufferedIOBase) -> io.BufferedIOBase | None:
    """The content of gzip, zlib, bzip2 or xz data, all members of it; None for anything else."""
    head = file.peek(6)[:6]
    if head[:3] == b"\x1f\x8b\x08":
        return gzip.GzipFile(fileobj=file)
    if head[:1] == b"\x78" and len(head) > 1 and int.from_bytes(head[:2], "big") % 31 == 0:
        return io.BufferedReader(_Inflated(file))
    if head[:3] == b"BZh":
        return bz2.BZ2File(file)
    return lzma.LZMAFile(file) if head == b"\xfd7zXZ\x00" else None


def _contents(packed: bytes) -> Iterator[str]:
    """Texts in compressed data, packed any number of times; as far as they go, if damaged.

    The data are read as a stream, so memory does not grow with their unpacked size.  Layers that begin like one
    around them are taken for data that unpack to themselves.
    """
    file, seen, held, more = io.BufferedReader(io.BytesIO(packed)), set(), b"", b""
    try:
        while (inner := _opened(file)) is not None and (head := bytes(inner.peek(256)[:256])) not in seen:
            seen.add(head)
            file = inner
    except _DAMAGED:
        return
    while seen:
        try:
            more = file.read1(1 << 20)
        except _DAMAGED:
            more = b""
        held += more
        if not more or len(held) >= PIECE_BYTES:
            yield from (m.group().decode("ascii") for m in _TEXT.finditer(held))
            held = held[-OVERLAP:]
        if not more:
            return


def _layers(data: bytes, places: Callable[[int, int], tuple[np.ndarray, np.ndarray]]) -> Iterator[Layer]:
    """Texts in ``data`` and in compressed data there; ``places`` gives where a range of its bytes comes from.

    What was compressed maps to everything from the start of the compressed data on.
    """
    for m in _TEXT.finditer(data):
        yield Layer(m.group().decode("ascii"), *places(m.start(), m.end()))
    for m in _PACKED.finditer(data):
        for text in _contents(data[m.start() :]):
            starts, ends = places(m.start(), len(data))
            yield Layer(text, np.broadcast_to(starts[0], len(text)), np.broadcast_to(ends[-1], len(text)))


def _uncoded(layer: Layer) -> Iterator[Layer]:
    """What each line of the layer that holds a code says without codes.  No secret spans two lines."""
    position = 0
    while match := _CODE.search(layer.text, position):
        begin = layer.text.rfind("\n", 0, match.start()) + 1
        position = layer.text.find("\n", match.end()) + 1 or len(layer.text) + 1
        line = layer.text[begin : position - 1]
        data, starts, ends = _decoded(line)
        if "\\" in line and _PACKED.search(data):
            yield from _layers(*_placed(layer, begin, *_decoded(line, letters=True)))
        yield from _layers(*_placed(layer, begin, data, starts, ends))


def _placed(layer: Layer, begin: int, data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, Callable]:
    return data, lambda a, b: (layer.starts[begin + starts[a:b]], layer.ends[begin + ends[a:b]])


def _runs(text: str) -> Iterator[tuple[bytes, np.ndarray]]:
    """Base64 digits in the text, within a line and over line breaks, and the place of each digit and padding."""
    for m in _BASE64.finditer(text):
        yield m.group().rstrip("=").encode().translate(_URL_SAFE), np.arange(m.start(), m.end())
    for m in _WRAPPED.finditer(text) if "\n" in text else ():
        breaks = [(b.start(), b.end()) for b in _BREAK.finditer(text, m.start(), m.end())]
        begins, ends = [m.start(), *[b for _, b in breaks]], [*[a for a, _ in breaks], m.end()]
        places = np.concatenate([np.arange(a, b) for a, b in zip(begins, ends, strict=True)])
        yield _BREAK.sub("", m.group()).rstrip("=").encode().translate(_URL_SAFE), places


def _unpacked(layer: Layer) -> Iterator[Layer]:
    """What stands in Base64 in the layer.

    What is written before the encoded text, such as a path, can belong to the same run of digits.  So each run is
    decoded from its first four digits on: one of these ways meets any start.  Each byte maps to the digits that
    hold it.
    """
    for run, places in _runs(layer.text):
        for shift in range(4):
            digits, at = run[shift:], places[shift:]
            if len(digits) < 19:  # fewer hold no secret
                break
            digits = digits[: len(digits) - (len(digits) % 4 == 1)]

            def origin(a: int, b: int, at: np.ndarray = at) -> tuple[np.ndarray, np.ndarray]:
                byte = np.arange(a, b)
                return layer.starts[at[byte * 4 // 3]], layer.ends[at[((byte + 1) * 4 + 2) // 3 - 1]]

            yield from _layers(binascii.a2b_base64(digits + b"=" * (-len(digits) % 4)), origin)


def all_spans(text: str) -> list[Span]:
    """Secrets in ``text`` and in every layer below it, as ranges of ``text``, by start and then by kind.

    Each new layer is scanned and unwrapped in turn, until nothing new appears.  A layer that was seen at
    the same place is not unwrapped again, so that data which unpack to themselves come to an end.
    """
    found, seen, whole = set(base_spans(text)), set(), np.arange(len(text))
    work = [chain(_unpacked(Layer(text, whole, whole)), _uncoded(Layer(text, whole, whole)))]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        key = (hashlib.sha256(layer.text.encode()).digest(), int(layer.starts[0]))
        if key not in seen:
            seen.add(key)
            found |= {(int(layer.starts[a]), int(layer.ends[b - 1]) + 1, kind) for a, b, kind in base_spans(layer.text)}
            work.append(chain(_unpacked(layer), _uncoded(layer)))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


_SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``plain_secrets``, those written in plain, and ``secrets``, those under encodings as well.

    Both are arrays of ``kind, start, end``: characters of the whole text from 0, end exclusive, by start and
    then by kind.  A null or empty text has none.  Repeated rows are scanned one by one.
    """

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        rows = lambda spans: [{"kind": kind, "start": a, "end": b} for a, b, kind in spans]
        for texts in batches:
            plain, every = [], []
            for value in texts:
                text = value.as_py() or ""
                plain.append(rows(sorted(base_spans(text), key=lambda s: (s[0], KINDS.index(s[2])))))
                every.append(rows(all_spans(text)))
            yield pa.StructArray.from_arrays([pa.array(plain, pa.list_(span)), pa.array(every, pa.list_(span))], ["plain", "every"])

    found = F.arrow_udf(scan, f"struct<plain:{_SPANS},every:{_SPANS}>")(F.col(text_col).cast("string"))
    return docs.withColumn("_found", found).withColumns({"plain_secrets": F.col("_found.plain"), "secrets": F.col("_found.every")}).drop("_found")


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, counts of plain secrets by kind, ``base_sha256`` and ``spans``.

    ``spans`` lists all secrets as ``kind:start:end``, comma-joined; ``base_sha256`` digests the same list of
    the plain ones alone.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("plain_secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(texts).select(
        "doc_id", *[count(kind) for kind in KINDS], F.sha2(listed("plain_secrets"), 256).alias("base_sha256"), listed("secrets").alias("spans")
    )
