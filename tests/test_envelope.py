"""The envelope format, byte for byte: known answers, length laws, line breaks and the parser."""

from __future__ import annotations

import base64
import struct

from pyspark.sql import functions as F

from sealwright.functions import envelope as env
from sealwright.operators import encryption

DATA_KEY = "000102030405060708090a0b0c0d0e0f101112131415161718191a1b1c1d1e1f"
IV = "000102030405060708090a0b0c0d0e0f"
WRAPPED = "deadbeef"  # a 4-byte stand-in that catches a reader assuming W = 60

# Envelopes computed with `openssl enc -aes-256-cbc` under the key and IV above (test values only).
KNOWN = {
    "": "AAAABN6tvu8AAQIDBAUGBwgJCgsMDQ4P6cPvirI0U+bwdJzWNueojg==",
    "1": "AAAABN6tvu8AAQIDBAUGBwgJCgsMDQ4Pz6wsdrfPVVwHadHKQ9HC0Q==",
    "山田太郎": "AAAABN6tvu8AAQIDBAUGBwgJCgsMDQ4PLD152kMMBswIQCYDdtPfQg==",
    "10000000000000000000000000000007":
        "AAAABN6tvu8AAQIDBAUGBwgJCgsMDQ4PIJMeB/iCb+ZpYvXv5kKopSgxprLKMVUOlvcJ8pXs3Er/erjJNy6as0ph8ehbY/89",
}


def test_known_answer_envelopes(spark):
    df = spark.createDataFrame([(k,) for k in KNOWN], "plain string")
    block = F.aes_encrypt(env.utf8_bytes(F.col("plain")), F.unhex(F.lit(DATA_KEY)), F.lit("CBC"), F.lit("PKCS"),
                          F.unhex(F.lit(IV)))
    sealed = env.one_line_base64(env.envelope_bytes(F.unhex(F.lit(WRAPPED)), block))
    got = {r["plain"]: r["e"] for r in df.select("plain", sealed.alias("e")).collect()}
    assert got == KNOWN


def test_known_answers_parse_with_their_own_length_prefix(spark):
    df = spark.createDataFrame([(v,) for v in KNOWN.values()], "encrypted_id string")
    rows = encryption.describe_envelopes(df).collect()
    assert {r["wrapped_bytes"] for r in rows} == {4}
    assert all(r["well_formed"] for r in rows)
    assert sorted(r["cipher_bytes"] for r in rows) == [16, 16, 16, 48]


def test_long_base64_has_no_line_breaks(spark):
    df = spark.createDataFrame([("x" * 57,), ("y" * 58,), ("z" * 5000,)], "t string")
    rows = df.select("t", env.base64_of_text(F.col("t")).alias("b")).collect()
    for r in rows:
        assert "\r" not in r["b"] and "\n" not in r["b"]
        assert r["b"] == base64.b64encode(r["t"].encode()).decode()
    assert [len(r["b"]) for r in rows[:2]] == [76, 80]


def test_malformed_values_are_reported(spark):
    good = KNOWN["1"]
    raw = base64.b64decode(good)
    bad_prefix = base64.b64encode(b"\xff\xff\xff\xff" + raw[4:]).decode()
    cut = base64.b64encode(raw[:-5]).decode()
    # Deliberately corrupted envelopes, made up for this test.
    values = [None, "", "N/A", "####", good + " ", good + "\n", good[:40] + "\r\n" + good[40:], bad_prefix, cut, "AAAA"]
    df = spark.createDataFrame([(v,) for v in values], "encrypted_id string")
    rows = encryption.describe_envelopes(df).collect()
    assert rows[0]["well_formed"] is None
    assert [r["well_formed"] for r in rows[1:]] == [False] * (len(values) - 1)


def test_length_prefix_is_big_endian(spark):
    df = spark.createDataFrame([(bytes(300),)], "b binary")
    (row,) = df.select(env.length_prefix(F.col("b")).alias("p")).collect()
    assert bytes(row["p"]) == struct.pack(">I", 300)
