"""All credentials here are made up for the tests."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import time
import zlib
from urllib.parse import quote

from sealwright.llm import secrets
from sealwright.llm.secrets import all_spans, secret_report

PATTERNS = {
    "assign": r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+",
}


def plain(text: str) -> list[tuple[int, int, str]]:
    least = {"assign": lambda m: len(m[2]) >= 8, "access": lambda m: len(m[0]) >= 16, "hex": lambda m: len(m[0]) >= 32}
    found = [(m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if least[kind](m)]
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


def test_plain_secrets_match_the_patterns(documents, texts):
    for row in secret_report(documents).collect():
        found = plain(texts[row["doc_id"]] or "")
        listed = [f"{kind}:{a}:{b}" for a, b, kind in found]
        assert row["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == tuple(sum(k == kind for *_, k in found) for kind in PATTERNS)
        assert set(listed) <= set(row["spans"].split(","))


def test_nested_layers_map_to_the_text():
    secret = "password=hunter2hunter2"
    once = base64.b64encode(secret.encode()).decode()
    forms = {
        "base64": once, "twice": base64.b64encode(once.encode()).decode(), "percent": quote(secret, safe="").replace("p", "%70"),
        "unicode": "".join(f"\\u{ord(c):04x}" for c in secret), "gzip": base64.b64encode(gzip.compress(secret.encode())).decode(),
        "mixed": quote(base64.b64encode(gzip.compress(once.encode())).decode(), safe=""),
    }
    for name, form in forms.items():
        text = f"é see {form} there"
        spans = [(a, b) for a, b, kind in all_spans(text) if kind == "assign"]
        assert spans, name
        assert all(6 <= a < b <= 6 + len(form) for a, b in spans), name


def test_base64_over_lines_and_after_a_path():
    secret = b"password=hunter2hunter2"
    filler = base64.b85encode(hashlib.sha512(b"filler").digest() * 2).replace(b"=", b"~")
    wrapped = base64.encodebytes(b"a b " * 12 + secret + b" c d" * 12).decode()
    packed = base64.encodebytes(gzip.compress(filler + b" " + secret)).decode()
    forms = {"plain": wrapped, "windows": wrapped.replace("\n", "\r\n"), "indented": wrapped.replace("\n", "\n  "), "gzip": packed}
    for before in ("/callback/", "/a/callback/", "x-", "to_"):
        forms |= {before: before + base64.b64encode(secret).decode(), before + "gzip": before + base64.b64encode(gzip.compress(secret)).decode()}
    for name, form in forms.items():
        spans = [(a, b) for a, b, kind in all_spans(f"é see {form} there") if kind == "assign"]
        assert any(6 <= a and b <= 6 + len(form) and b - a >= 4 * len(secret) // 3 for a, b in spans), name
    start = wrapped.index(base64.b64encode(secret).decode()[:8])
    assert (start, "assign") in {(a, kind) for a, _, kind in all_spans(wrapped)}


def test_data_that_unpack_to_themselves_end():
    assert all_spans("A" * 5000 + "%25" * 2000 + "%2525252541") == []


def test_compressed_data_under_any_code():
    secret = b"password=hunter2hunter2"
    filler = base64.b85encode(hashlib.sha512(b"filler").digest() * 3)
    for pack in (gzip.compress, zlib.compress, bz2.compress, lzma.compress):
        data = pack(filler + b"\n" + secret)
        forms = {
            "percent": "".join(f"%{b:02X}" for b in data), "url": quote(data, safe=""), "hex": "".join(f"\\x{b:02x}" for b in data),
            "python": repr(data), "json": "".join(f"\\u{b:04x}" for b in data), "html": "".join(f"&#{b};" for b in data),
            "prefixed": base64.b64encode(b"ab" + data).decode(), "twice": quote(quote(base64.b64encode(pack(data)).decode(), safe=""), safe=""),
        }
        for name, form in forms.items():
            spans = [(a, b) for a, b, kind in all_spans(f"é see {form} there") if kind == "assign"]
            assert spans and all(6 <= a < b for a, b in spans), (pack, name)


def test_every_member_of_a_stream_and_all_of_a_large_one(monkeypatch):
    secret = b"password=hunter2hunter2"
    members = base64.b64encode(gzip.compress(b"nothing here") + gzip.compress(secret)).decode()
    assert all_spans(members)
    damaged = base64.b64encode(gzip.compress(secret + b" " + hashlib.sha512(b"x").digest() * 50)[:-30]).decode()
    assert all_spans(damaged)
    monkeypatch.setattr(secrets, "PIECE_BYTES", 1 << 20)
    for before in (0, (1 << 20) - 10, 200 << 20):
        assert all_spans(base64.b64encode(gzip.compress(b" " * before + secret + b" " * 100, 1)).decode())


def test_nested_codes_take_one_pass():
    secret = "".join(f"%{ord(c):02x}" for c in "password=hunter2hunter2")
    nested = {"percent": "%" + "25" * 20_000 + "70" + secret[3:], "backslash": "\\x5c" + "x5c" * 13_000 + "x70" + secret[3:]}
    for name, text in nested.items():
        started = time.perf_counter()
        assert "assign" in {kind for *_, kind in all_spans(text)}, name
        assert time.perf_counter() - started < 1, name


def test_empty_tables_and_repeated_rows(odd_rows):
    assert secret_report(odd_rows).count() == odd_rows.count()
    assert secret_report(odd_rows.limit(0)).count() == 0
