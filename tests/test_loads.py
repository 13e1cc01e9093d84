"""Sinks and whole loads: staging before publishing, kept definitions, refusals, reruns and restarts."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sealwright.functions import envelope as env
from sealwright.operators import encryption
from sealwright.plans import encryption_jobs, loads
from sealwright.plans.common import usable_key_ids
from sealwright.sources import scratch, tables
from sealwright.streaming import inserts as streams
from sealwright.streaming import jobs as stream_jobs

from .reference import rows_equal

DDL = "id STRING, name VARCHAR(100), birthdate DATE, encrypted_id VARCHAR(4096)"


def fresh_target(spark, rows=None):
    name = f"{loads.fresh_database(spark)}.user_order_encrypted"
    spark.sql(f"CREATE TABLE {name} ({DDL}) USING parquet")
    if rows is not None:
        rows.select("id", "name", "birthdate", "encrypted_id").write.insertInto(name)
    return name


def source(spark, folder):
    return spark.read.parquet(os.path.join(folder, "user_order.parquet"))


def stale(spark, folder):
    return spark.read.parquet(os.path.join(folder, "user_order_encrypted.parquet"))


def test_refresh_replaces_rows_and_keeps_definitions(spark, small, master_keys, key_ref):
    target = fresh_target(spark, stale(spark, small))
    before = tables.column_definitions(spark, target)
    counts = loads.encrypt_table(source(spark, small), master_keys, key_ref, target).first()
    n = source(spark, small).count()
    assert (counts["n_source"], counts["n_encrypted"], counts["n_target"]) == (n, n, n)
    assert tables.column_definitions(spark, target) == before
    opened = encryption.decrypt_column(spark.table(target), master_keys, key_ref)
    assert opened.filter(~F.col("decrypted_id").eqNullSafe(F.col("id"))).count() == 0


def test_oversize_envelope_fails_before_the_target_changes(spark, small, master_keys, key_ref):
    target = fresh_target(spark, stale(spark, small))
    rows_before = spark.table(target).collect()
    too_long = spark.createDataFrame([("7" * 2992, "x", None)], "id string, name string, birthdate date")
    with pytest.raises(loads.LoadFailed):
        loads.encrypt_table(too_long, master_keys, key_ref, target)
    assert rows_equal(spark.table(target).collect(), rows_before)[0]


def test_unknown_key_fails_before_the_target_changes(spark, small, master_keys):
    target = fresh_target(spark, stale(spark, small))
    report = loads.failed_load_report(source(spark, small), master_keys, "no-such-key", target).first()
    assert report["failed"] and report["reason"] == "unknown_key" and report["n_changed"] == 0


@pytest.mark.parametrize("stop_at", ["before_staging", "before_switch"])
def test_rerun_after_a_stop_gives_one_clean_load(spark, small, master_keys, key_ref, stop_at):
    target = fresh_target(spark, stale(spark, small))
    row = loads.rerun_after_stop(source(spark, small), master_keys, key_ref, target, stop_at).first()
    assert row["n_source"] == row["n_target"] and row["n_mismatch"] == 0 and row["n_missing"] == 0


def test_empty_source_empties_the_target(spark, small, master_keys, key_ref):
    target = fresh_target(spark, stale(spark, small))
    empty = source(spark, small).limit(0)
    counts = loads.encrypt_table(empty, master_keys, key_ref, target).first()
    assert (counts["n_source"], counts["n_target"]) == (0, 0)
    assert spark.table(target).columns == ["id", "name", "birthdate", "encrypted_id"]


def test_overwrite_from_itself_is_refused(spark, small):
    target = fresh_target(spark, stale(spark, small))
    n = spark.table(target).count()
    with pytest.raises(tables.TableWriteError):
        tables.overwrite_table(spark.table(target), target)
    assert spark.table(target).count() == n


def test_append_by_name_and_refusal_of_unknown_columns(spark, small):
    target = fresh_target(spark, stale(spark, small))
    n = spark.table(target).count()
    batch = source(spark, small).select("birthdate", "id", "name")
    tables.append_table(batch, target)
    assert spark.table(target).count() == n + batch.count()
    with pytest.raises(tables.TableWriteError):
        tables.append_table(batch.withColumn("extra", F.lit(1)), target)
    assert spark.table(target).count() == n + batch.count()


def test_parquet_load_never_writes_into_its_source(spark, small, master_keys, key_ref):
    folder = scratch.fresh_folder(spark, "src")
    source(spark, small).write.parquet(folder)
    with pytest.raises(tables.TableWriteError):
        loads.encrypt_parquet(spark.read.parquet(folder), master_keys, key_ref, folder + "/inner")


def test_a_table_in_many_files_streams_like_one_file(spark, small):
    folder = scratch.fresh_folder(spark, "parts")
    rows = spark.read.parquet(os.path.join(small, "user_order_inserts.parquet"))
    rows.repartition(3).write.parquet(f"{folder}/user_order_inserts.parquet")
    for name in ("master_keys",):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).write.parquet(f"{folder}/{name}.parquet")
    for job in (stream_jobs.stream_dedupe_inserts, stream_jobs.stream_batch_counts):
        assert sorted(map(repr, job(spark, folder).collect())) == sorted(map(repr, job(spark, small).collect()))


def test_refresh_refuses_partitioned_targets_and_wide_values(spark):
    db = loads.fresh_database(spark)
    spark.sql(f"CREATE TABLE {db}.parted (name STRING, day DATE) USING parquet PARTITIONED BY (day)")
    with pytest.raises(tables.TableWriteError):
        tables.refresh_table(spark.sql("SELECT 'a' AS name, DATE'2026-03-01' AS day"), f"{db}.parted")
    spark.sql(f"CREATE TABLE {db}.narrow (name VARCHAR(5)) USING parquet")
    tables.refresh_table(spark.sql("SELECT 'abc  ' AS name"), f"{db}.narrow")
    with pytest.raises(Exception, match="exceeds 5 characters"):
        tables.refresh_table(spark.sql("SELECT 'abc   ' AS name"), f"{db}.narrow")
    assert spark.table(f"{db}.narrow").first()["name"] == "abc  "


def test_a_damaging_failure_is_reported(spark, small, master_keys, key_ref, monkeypatch):
    target = fresh_target(spark, stale(spark, small))
    n = spark.table(target).count()

    def damage(*args, **kwargs):
        """A made-up failure that replaces the target's rows before it stops."""
        tables.refresh_table(spark.sql("SELECT 'x' AS id, 'y' AS name, DATE'2000-01-01' AS birthdate, 'z' AS encrypted_id"), target)
        raise loads.LoadFailed("stopped")

    monkeypatch.setattr(loads, "encrypt_table", damage)
    row = loads.failed_load_report(source(spark, small), master_keys, key_ref, target).first()
    assert (row["failed"], row["n_before"], row["n_after"], row["n_changed"]) == (True, n, 1, n + 1)


def test_trailing_line_breaks_are_rejected(spark):
    with pytest.raises(ValueError):
        tables.check_identifier("abc\n")
    values = spark.createDataFrame([("AAA=",), ("AAA\n",), ("AA=\n",)], "v string")
    assert [r[0] for r in values.select(env.is_strict_base64(F.col("v"))).collect()] == [True, False, False]


def test_inserts_count_for_their_smallest_batch_in_any_order_of_arrival(spark, master_keys, key_ref):
    """Made-up deliveries: insert 1 turns up in ever smaller batches, insert 2 again in a larger one, 3 and 4 once."""
    landing, state = scratch.fresh_folder(spark, "landing"), scratch.fresh_folder(spark, "stream")
    schema = "insert_id long, batch_id long, id string, name string, birthdate date, inserted_at timestamp, received_at timestamp"
    arrivals = [[(1, 9, None), (2, 9, "b")], [(1, 7, None), (1, 8, None), (2, 10, "b"), (3, 7, "7" * 2992)], [(1, 5, None), (4, 9, "d")]]
    for i, rows in enumerate(arrivals):
        at = f"2026-03-0{i + 1} 00:00:00"
        arrived = spark.createDataFrame(rows, "insert_id long, batch_id long, id string").selectExpr(
            "*", "'n' as name", "date'2000-01-01' as birthdate", "timestamp'2026-03-01' as inserted_at", f"timestamp'{at}' as received_at"
        )
        arrived.coalesce(1).write.parquet(f"{landing}/{i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
        streams.start_encrypt(stream, master_keys, key_ref, state).awaitTermination()
    found = {tuple(r) for r in streams.batch_counts(spark, f"{state}/counts").collect()}
    assert found == {(5, 1, 1, 1, 0, 1), (7, 2, 1, 0, 1, 0), (8, 1, 0, 0, 0, 0), (9, 3, 2, 0, 0, 2), (10, 1, 0, 0, 0, 0)}
    assert sorted(r["insert_id"] for r in spark.read.parquet(f"{state}/target").collect()) == [1, 2, 4]


def test_repairs_and_rotations_replace_the_target_or_leave_it(spark, small, master_keys, key_ref):
    target = fresh_target(spark, stale(spark, small))
    before = spark.table(target).collect()
    new = usable_key_ids(master_keys, 2)[1]
    for change in (encryption.reencrypt_column, encryption.rewrap_column):  # the stored envelopes don't open here
        with pytest.raises(Exception, match="does not open"):
            tables.refresh_table(change(spark.table(target), master_keys, key_ref, new), target)
        assert rows_equal(spark.table(target).collect(), before)[0]
    encryption_jobs.repair_table(target, master_keys, key_ref)
    assert {r["class"]: r["n_rows"] for r in encryption.classify_envelopes(spark.table(target)).collect()} == {
        "envelope": spark.table(target).filter("encrypted_id is not null").count(), "fallback": 0, "malformed": 0,
        "null": spark.table(target).filter("encrypted_id is null").count(),
    }
    good = [(r["id"], r["encrypted_id"]) for r in encryption.describe_envelopes(stale(spark, small)).filter("well_formed").collect()]
    assert not Counter(good) - Counter((r["id"], r["encrypted_id"]) for r in spark.table(target).collect())


@pytest.mark.parametrize("job", [encryption_jobs.rotate_reencrypt, encryption_jobs.rotate_rewrap])
def test_rotated_envelopes_open_under_the_new_key_alone(spark, small, master_keys, job):
    old, new = usable_key_ids(master_keys, 2)
    rotated = job(spark, small)
    opened = encryption.decrypt_column(rotated, master_keys, new)
    assert rows_equal(opened.select("decrypted_id", "name", "birthdate").collect(), source(spark, small).collect())[0]
    assert {r[0] for r in encryption.decrypt_column(rotated, master_keys, old).select("status").distinct().collect()} == {"null", "key_error"}


def test_envelopes_are_stored_packed_unless_the_table_says_otherwise(spark, small, master_keys, key_ref):
    folder = scratch.fresh_folder(spark, "packed")
    loads.encrypt_parquet(source(spark, small), master_keys, key_ref, folder)
    assert all(f.endswith(".zstd.parquet") for f in spark.read.parquet(folder).inputFiles())
    target, own = fresh_target(spark), fresh_target(spark) + "_gz"
    spark.sql(f"CREATE TABLE {own} ({DDL}) USING parquet OPTIONS (compression 'gzip')")
    for name, ending in ((target, ".zstd.parquet"), (own, ".gz.parquet")):
        loads.encrypt_table(source(spark, small), master_keys, key_ref, name)
        assert all(f.endswith(ending) for f in spark.table(name).inputFiles())
    assert "Storage Properties" not in tables.table_details(spark, target) or "zstd" not in tables.table_details(spark, target)["Storage Properties"]
