"""Pseudonyms, reused envelopes, and how finely released columns single customers out, against plain Python."""

from __future__ import annotations

import datetime
import hashlib
import hmac
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sealwright.functions import digest
from sealwright.operators import encryption, privacy
from sealwright.plans import loads, releases
from sealwright.plans.common import usable_key_ids
from sealwright.sources import scratch


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def read(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def test_hmac_gives_the_published_vectors(spark):
    """Vectors 1, 2, 6 and 7 of RFC 4231; the last two have keys longer than a block."""
    vectors = [
        (b"\x0b" * 20, b"Hi There", "b0344c61d8db38535ca8afceaf0bf12b881dc200c9833da726e9376c2e32cff7"),
        (b"Jefe", b"what do ya want for nothing?", "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843"),
        (b"\xaa" * 131, b"Test Using Larger Than Block-Size Key - Hash Key First", "60e431591ee0b67f0d8a26aacbf5b77f8e0bc6213728c5140546040f0ee37f54"),
        (
            b"\xaa" * 131, b"This is a test using a larger than block-size key and a larger than block-size data. The key needs to be hashed before being used by the HMAC algorithm.",
            "9b09ffa71b942fcb27635fbcd5b0e944bfdc63644f0713938a7f51535c3a35e2",
        ),
    ]
    made_up = [(os.urandom(n), b"x" * n) for n in (0, 1, 63, 64, 65)]
    vectors += [(k, m, hmac.new(k, m, hashlib.sha256).hexdigest()) for k, m in made_up]
    df = spark.createDataFrame([(bytearray(k), bytearray(m), v) for k, m, v in vectors], "k binary, m binary, v string")
    assert df.filter(digest.hmac_sha256(F.col("m"), digest.hmac_pads(F.col("k"))) == F.col("v")).count() == len(vectors)


def test_linked_counts_match_python(spark, folder):
    keys = read(spark, folder, "master_keys")
    key = bytes(keys.filter(F.col("key_id") == usable_key_ids(keys)[0]).first()["key_material"])
    orders = Counter(r["id"] for r in read(spark, folder, "user_order").select("id").collect() if r["id"] is not None)
    inserts = defaultdict(dict)
    for r in read(spark, folder, "user_order_inserts").collect():
        if r["id"] is not None:
            inserts[r["id"]][r["insert_id"]] = min(r["inserted_at"], inserts[r["id"]].get(r["insert_id"], r["inserted_at"]))
    expected = {
        (hmac.new(key, i.encode(), hashlib.sha256).hexdigest(), orders[i], len(inserts.get(i, {})), min(inserts.get(i, {}).values(), default=None))
        for i in orders.keys() | inserts.keys()
    }
    found = releases.link_by_pseudonym(spark, folder).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_refresh_reuses_every_envelope_it_can(spark, folder, master_keys, key_ref):
    source = read(spark, folder, "user_order")
    target = f"{loads.fresh_database(spark)}.user_order_encrypted"
    spark.sql(f"CREATE TABLE {target} (id STRING, name VARCHAR(100), birthdate DATE, encrypted_id VARCHAR(4096), reused BOOLEAN) USING parquet")
    stored = encryption.describe_envelopes(read(spark, folder, "user_order_encrypted").dropDuplicates()).collect()
    read(spark, folder, "user_order_encrypted").withColumn("reused", F.lit(None).cast("boolean")).write.insertInto(target)
    envelopes = defaultdict(set)
    for r in stored:
        if r["well_formed"] and r["id"] is not None:
            envelopes[r["id"]].add(r["encrypted_id"])
    loads.refresh_reusing(source, master_keys, key_ref, target)
    rows = spark.table(target)
    assert Counter(map(tuple, source.collect())) == Counter(tuple(r)[:3] for r in rows.collect())
    per_id, kept = Counter(r["id"] for r in source.collect()), defaultdict(list)
    for r in rows.filter("reused").collect():
        kept[r["id"]].append(r["encrypted_id"])
    assert {i: len(e) for i, e in kept.items()} == {i: min(n, len(envelopes[i])) for i, n in per_id.items() if i in envelopes}
    assert all(len(set(e)) == len(e) and set(e) <= envelopes[i] for i, e in kept.items())
    fresh = encryption.decrypt_column(rows.filter("not reused"), master_keys, key_ref)
    assert fresh.filter(~F.col("decrypted_id").eqNullSafe(F.col("id"))).count() == 0
    assert fresh.filter("id is null and encrypted_id is not null").count() == 0


def coarsened(rows: list[tuple]) -> dict:
    """Each birthdate's level and period, with rows left over regrouped level by level."""
    starts = {
        "day": lambda d: d, "month": lambda d: d.replace(day=1), "year": lambda d: d.replace(month=1, day=1),
        "decade": lambda d: datetime.date(d.year - d.year % 10, 1, 1),
    }
    left, out = [r for r in rows if r[1] is not None], {None: (None, None)}
    for level, start in starts.items():
        ids = defaultdict(set)
        for i, d in left:
            ids[start(d)] |= {i} - {None}
        for _, d in left:
            if len(ids[start(d)]) >= 5:
                out[d] = (level, start(d))
        left = [r for r in left if len(ids[start(r[1])]) < 5]
    return out | {d: (None, None) for _, d in left}


def test_release_is_as_fine_as_five_customers_allow(spark, folder):
    source = read(spark, folder, "user_order").select("id", "birthdate")
    rows = [tuple(r) for r in source.collect()]
    expected = coarsened(rows)
    coarse = privacy.generalized_birthdates(source.withColumn("was", F.col("birthdate"))).collect()
    assert Counter((r["id"], r["was"], r["level"], r["period_start"]) for r in coarse) == Counter((i, d, *expected[d]) for i, d in rows)
    released = releases.generalized_release(spark, folder)
    assert released.columns == ["encrypted_id", "level", "period_start"] and released.count() == len(rows)


def test_data_map_counts_every_store(spark, folder):
    found = {(r["id"], r["store"]): r["n_records"] for r in releases.customer_data_map(spark, folder).collect()}
    expected = Counter()
    for name in ("user_order", "user_order_encrypted"):
        expected.update((r["id"], name) for r in read(spark, folder, name).select("id").collect())
    expected.update((r["id"], "user_order_inserts") for r in read(spark, folder, "user_order_inserts").select("id", "insert_id").distinct().collect())
    for r in read(spark, folder, "connection_rows").collect():
        expected[r["id"], f"{r['connection_name']}.{r['db_schema']}.{r['db_table']}"] += 1
    archived = {k: n for k, n in found.items() if k[1] == "user_order_archive"}
    assert {k: n for k, n in found.items() if k not in archived} == {k: n for k, n in expected.items() if k[0] is not None}
    assert 0 < sum(archived.values()) <= read(spark, folder, "user_order_archive").count()


def test_a_release_does_not_shuffle_its_rows_by_birthdate(spark):
    days = spark.range(300).selectExpr("string(id) as id", "date_add(date'1990-01-01', int(id % 50)) as birthdate")
    stored = scratch.stored(days, "days")
    assert "SortMergeJoin" not in privacy.generalized_birthdates(stored)._jdf.queryExecution().executedPlan().toString()
