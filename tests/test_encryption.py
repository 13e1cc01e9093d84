"""Encryption laws checked on real Spark output: round trips, randomization, sizes, NULLs and key policies."""

from __future__ import annotations

import base64

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sealwright import keys
from sealwright.functions import envelope as env
from sealwright.operators import encryption
from sealwright.plans import encryption_jobs
from sealwright.plans.common import usable_key_ids
from sealwright.sources import scratch

F1 = [
    ("10000000000000000000000000000007", "Alice", "1990-01-01"),
    ("10000000000000000000000000000007", "Bob", "1995-06-15"),
    ("10000000000000000000000000000002", "Charlie", "1988-12-25"),
    ("10000000000000000000000000000001", "whisky", "1988-12-25"),
]


def source(spark, rows):
    return spark.createDataFrame(rows, "id string, name string, birthdate string").withColumn(
        "birthdate", F.to_date("birthdate")
    )


def test_reference_rows_get_distinct_envelopes(spark, master_keys, key_ref):
    out = encryption.encrypt_column(source(spark, F1), master_keys, key_ref).collect()
    assert [r["id"] for r in out] == [r[0] for r in F1]
    envelopes = [r["encrypted_id"] for r in out]
    assert len(set(envelopes)) == 4
    assert all(len(e) == 172 for e in envelopes)
    raw = [base64.b64decode(e) for e in envelopes]
    assert all(int.from_bytes(b[:4], "big") == 60 for b in raw)
    assert len({b[64:80] for b in raw}) == 4  # IVs
    assert len({b[4:64] for b in raw}) == 4  # wrapped data keys


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=60)), min_size=1, max_size=40))
def test_round_trip_is_exact(spark, master_keys, key_ref, values):
    df = spark.createDataFrame([(v, str(i)) for i, v in enumerate(values)], "id string, name string")
    sealed = encryption.encrypt_column(df, master_keys, key_ref)
    opened = encryption.decrypt_column(sealed, master_keys, key_ref).collect()
    for r in opened:
        assert r["decrypted_id"] == r["id"]
        assert r["status"] == ("null" if r["id"] is None else "ok")
        if r["id"] is not None:
            n = len(r["id"].encode())
            assert len(base64.b64decode(r["encrypted_id"])) - 80 == 16 * (n // 16 + 1)
            assert len(r["encrypted_id"]) == 4 * -(-(96 + 16 * (n // 16)) // 3)
            assert "\n" not in r["encrypted_id"]


@pytest.mark.parametrize("scope", ["row", "run"])
def test_constant_id_gives_distinct_envelopes(spark, master_keys, key_ref, scope):
    df = spark.range(1000).select(F.lit("10000000000000000000000000000007").alias("id"))
    out = encryption.encrypt_column(df, master_keys, key_ref, key_scope=scope)
    assert out.select(F.countDistinct("encrypted_id")).first()[0] == 1000
    prefixes = out.select(F.substring(F.unbase64("encrypted_id"), 1, 64).alias("p")).distinct().count()
    assert prefixes == (1000 if scope == "row" else 1)


def test_null_ids_stay_null_and_empty_string_is_encrypted(spark, master_keys, key_ref):
    df = spark.createDataFrame([(None,), ("",), (None,)], "id string")
    out = encryption.encrypt_column(df, master_keys, key_ref).collect()
    assert out[0]["encrypted_id"] is None and out[2]["encrypted_id"] is None
    assert len(base64.b64decode(out[1]["encrypted_id"])) == 4 + 60 + 16 + 16


def test_sizes_at_block_boundaries(spark, master_keys, key_ref):
    ids = ["", "x" * 15, "x" * 16, "x" * 17, "x" * 32, "7" * 2991, "7" * 2992]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    desc = encryption.describe_envelopes(encryption.encrypt_column(df, master_keys, key_ref))
    rows = desc.select("cipher_bytes", F.length("encrypted_id").alias("chars")).collect()
    assert [r["cipher_bytes"] for r in rows][:5] == [16, 16, 32, 32, 48]
    assert [r["chars"] for r in rows][5:] == [4096, 4120]


def test_plan_text_holds_no_key_material(spark, master_keys, key_ref):
    material = master_keys.filter(F.col("key_id") == key_ref).first()["key_material"].hex()
    df = source(spark, F1)
    out = encryption.encrypt_column(df, master_keys, key_ref)
    plan = out._jdf.queryExecution().toString().lower()
    assert material not in plan


def test_identifier_types_needing_a_cast_are_rejected(spark, master_keys, key_ref):
    df = spark.createDataFrame([(True, 1.5)], "b boolean, d double")
    for column in ("b", "d"):
        with pytest.raises(TypeError):
            encryption.encrypt_column(df, master_keys, key_ref, column=column)
    ints = spark.createDataFrame([(1,), (None,)], "id bigint")
    assert encryption.encode_column(ints, "id", "e").collect()[0]["e"] == "MQ=="


def test_unknown_key_fails_by_default_and_falls_back_when_asked(spark, master_keys):
    df = source(spark, F1)
    with pytest.raises(keys.KeyUnavailableError):
        keys.check_key(master_keys, "alias/not-in-catalogue")
    with pytest.raises(Exception):
        encryption.encrypt_column(df, master_keys, "alias/not-in-catalogue").collect()
    out = encryption.encrypt_column(df, master_keys, "alias/not-in-catalogue", on_key_error="encode",
                                    status_column="status").collect()
    assert {r["status"] for r in out} == {"encoded"}
    assert out[0]["encrypted_id"] == "MTAwMDAwMDAwMDAwMDAwMDAwMDAwMDAwMDAwMDAwMDc="


def test_disabled_key_is_not_usable(spark, master_keys):
    disabled = master_keys.filter(F.col("key_state") != "Enabled").first()["key_id"]
    (status,) = keys.key_status(master_keys, disabled).collect()
    assert status["usable"] is False and status["reason"] == keys.KEY_NOT_ENABLED


def test_wrong_key_is_a_key_error(spark, master_keys):
    from sealwright.plans.common import usable_key_ids

    a, b = usable_key_ids(master_keys, 2)
    sealed = encryption.encrypt_column(source(spark, F1), master_keys, a)
    statuses = {r["status"] for r in encryption.decrypt_column(sealed, master_keys, b).collect()}
    assert statuses == {"key_error"}


def test_rewrap_keeps_iv_and_ciphertext_and_moves_the_key(spark, master_keys):
    from sealwright.plans.common import usable_key_ids

    a, b = usable_key_ids(master_keys, 2)
    stored = encryption.encrypt_column(source(spark, F1 + [(None, "Dora", None)]), master_keys, a)
    # Freeze the random envelopes so both sides of the comparison read the same values.
    stored = spark.createDataFrame(stored.collect(), stored.schema)
    moved = encryption.rewrap_column(stored, master_keys, a, b)
    before = {r["name"]: r["encrypted_id"] for r in stored.collect()}
    after = moved.collect()
    for r in after:
        if before[r["name"]] is None:
            assert r["encrypted_id"] is None
            continue
        old, new = base64.b64decode(before[r["name"]]), base64.b64decode(r["encrypted_id"])
        assert old[64:] == new[64:] and old[4:64] != new[4:64] and len(old) == len(new)
    opened = encryption.decrypt_column(moved, master_keys, b).collect()
    assert all(r["decrypted_id"] == r["id"] for r in opened)
    assert {r["status"] for r in encryption.decrypt_column(moved, master_keys, a).collect()} <= {"key_error", "null"}


def test_rewrap_fails_when_an_envelope_does_not_open(spark, master_keys):
    from sealwright.plans.common import usable_key_ids

    a, b = usable_key_ids(master_keys, 2)
    df = spark.createDataFrame([("1", "not an envelope")], "id string, encrypted_id string")
    with pytest.raises(Exception):
        encryption.rewrap_column(df, master_keys, a, b).collect()


def test_missing_column_in_projection_is_an_error(spark):
    from sealwright.operators import inspection

    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises((ValueError, AnalysisException)):
        inspection.project_columns(df, ["a", "b"])


def test_outside_key_service_opens_its_own_wraps(spark, master_keys, key_ref):
    # A made-up key service for this test: it "wraps" a data key by reversing its bytes behind a
    # 124-byte header, so W is 128 and only this service can open it.
    class ReversingService:
        header = b"\x01" * 124

        def unwrap(self, wrapped: bytes) -> bytes:
            if not wrapped.startswith(self.header):
                raise ValueError("not ours")
            return wrapped[len(self.header):][::-1]

    data_key = bytes(range(32))
    wrapped = ReversingService.header + data_key[::-1]
    df = spark.createDataFrame([("山田", ), ("", ), (None, )], "id string")
    block = F.aes_encrypt(env.utf8_bytes(F.col("id")), F.lit(data_key), F.lit("CBC"), F.lit("PKCS"))
    sealed = df.withColumn("encrypted_id", env.one_line_base64(env.envelope_bytes(F.lit(wrapped), block)))
    foreign = spark.createDataFrame([("x", "AAAAPAVK")], "id string, encrypted_id string")
    opened = encryption.decrypt_column_external(sealed.unionByName(foreign), ReversingService).collect()
    assert [(r["decrypted_id"], r["status"]) for r in opened] == [
        ("山田", "ok"), ("", "ok"), (None, "null"), (None, "malformed")
    ]
    assert {r["status"] for r in encryption.decrypt_column(sealed, master_keys, key_ref).collect()} == {"key_error", "null"}


def test_key_census_follows_a_rotation(spark, master_keys):
    from sealwright.plans.common import usable_key_ids

    a, b = usable_key_ids(master_keys, 2)
    rows = F1 + [(None, "Dora", None)]
    stored = encryption.encrypt_column(source(spark, rows), master_keys, a)
    # Freeze the random envelopes, then rotate half of them by rewrapping under b; one value is junk.
    stored = spark.createDataFrame(stored.collect(), stored.schema)
    rotated = encryption.rewrap_column(stored.filter(F.col("name").isin("Alice", "Bob")), master_keys, a, b)
    mixed = rotated.unionByName(stored.filter(~F.col("name").isin("Alice", "Bob") | F.col("name").isNull()))
    mixed = mixed.unionByName(spark.createDataFrame([("1", "Eve", None, "N/A")], mixed.schema))
    census = {r["key_id"]: r["n_envelopes"] for r in encryption.key_census(mixed, master_keys).collect()}
    assert census[a] == 2 and census[b] == 2 and census["none"] == 1
    assert sum(census.values()) == 5


def test_opening_an_envelope_decodes_it_once(spark, master_keys):
    scratch.ensure_checkpoint_dir(spark)
    old, new = usable_key_ids(master_keys, 2)
    stored = encryption.encrypt_column(source(spark, F1), master_keys, old).checkpoint()
    for opened in (
        encryption.decrypt_column(stored, master_keys, old),
        encryption.reencrypt_column(stored, master_keys, old, new),
        encryption.rewrap_column(stored, master_keys, old, new),
    ):
        assert opened._jdf.queryExecution().optimizedPlan().toString().count("unbase64(") == 1


def test_envelopes_are_compared_where_an_iv_repeats(spark):
    rows = [("a", b"1"), ("a", b"1"), ("b", b"1"), ("c", b"2"), ("d", b"3"), ("d", b"3")]
    sealed = scratch.stored(spark.createDataFrame(rows, "encrypted_id string, iv binary"), "ivs")
    found = encryption_jobs.distinct_envelopes(sealed)
    assert tuple(found.first()) == (6, 4, 3)
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert tuple(encryption_jobs.distinct_envelopes(sealed.limit(0)).first()) == (0, 0, 0)


def test_a_sample_is_drawn_without_sorting_the_table(spark, master_keys, key_ref):
    df = spark.range(2000).select(F.when(F.col("id") % 4 > 0, F.col("id").cast("string")).alias("id"))
    sealed = scratch.stored(encryption.encrypt_column(df, master_keys, key_ref), "sampled")
    wrong = sealed.withColumn("id", F.concat("id", F.lit("x")))
    for rows, size, found in ((sealed, 100, (100, 0)), (wrong, 100, (100, 100)), (sealed, 5000, (1500, 0))):
        checked = encryption.verify_sample(rows, master_keys, key_ref, size)
        assert tuple(checked.first()) == found
        assert "Sort [" not in checked._jdf.queryExecution().executedPlan().toString()
