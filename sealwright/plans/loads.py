"""The whole encryption load: read a table, envelope-encrypt its id column and publish the result.

``encrypt_table`` is the full-refresh job.  Its order of work is chosen so that a failure at any point
leaves the target as it was:

1. validate identifiers and resolve the master key (a lookup in the small key catalogue), so an unknown
   or disabled key fails before any data is read;
2. encrypt and write the result into a staging folder under the target's storage, in one Spark job; the
   source is scanned once, row counts before and after encryption are observed on that same job, and an
   envelope wider than the target column fails the job (the staging table declares the target's widths);
3. repoint the target at the staged folder in one catalog update (``tables.refresh_table``), or, for the
   overwrite mode, replace the target's definition from the staged rows.

A rerun after a stop therefore needs no cleanup: the target is either fully old or fully new.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sealwright import keys
from sealwright.functions import envelope as env
from sealwright.operators import encryption, inspection, retention, reuse
from sealwright.plans.common import KEY_CATALOG, SOURCE, table, usable_key_ids
from sealwright.sources import scratch, tables

log = logging.getLogger(__name__)

ENCRYPTED_SUFFIX = "_encrypted"


class LoadFailed(RuntimeError):
    """An encryption load failed; the target was left unchanged."""


def counts_frame(spark: SparkSession, n_source: int, n_encrypted: int, n_target: int) -> DataFrame:
    return spark.createDataFrame(
        [(n_source, n_encrypted, n_target)], "n_source bigint, n_encrypted bigint, n_target bigint"
    )


def encrypted_load(
    source: DataFrame,
    master_keys: DataFrame,
    key_reference: str,
    column: str = "id",
    output: str = "encrypted_id",
    width: int | None = None,
) -> tuple[DataFrame, Observation, Observation]:
    """The encrypted rows of one load, with row-count observations before and after encryption.

    ``width`` is the target column's, if it has one; longer envelopes then fail the load.
    """
    keys.check_key(master_keys, key_reference)
    seen_source = Observation("source")
    seen_encrypted = Observation("encrypted")
    counted = source.observe(seen_source, F.count(F.lit(1)).alias("n"))
    sealed = encryption.encrypt_column(counted, master_keys, key_reference, column=column, output=output)
    checked = (tables.within_width(sealed, output, width) if width else sealed).observe(seen_encrypted, F.count(F.lit(1)).alias("n"))
    return checked, seen_source, seen_encrypted


def ensure_target(spark: SparkSession, source: DataFrame, target: str, output: str = "encrypted_id") -> bool:
    """Create the target's schema and table, shaped like the source plus ``output VARCHAR(4096)``, if absent."""
    return tables.ensure_table(spark, source, target, {output: f"varchar({env.TARGET_WIDTH})"})


def encrypt_table(
    source: DataFrame,
    master_keys: DataFrame,
    key_reference: str,
    target: str,
    mode: str = "refresh",
    column: str = "id",
    before_switch: Callable[[], None] | None = None,
) -> DataFrame:
    """Encrypt ``source`` into the catalog table ``target`` and return (n_source, n_encrypted, n_target).

    ``mode="refresh"`` replaces the rows and keeps the target's column definitions (the target is created
    first when absent); ``"overwrite"`` drops and recreates it from the result's schema.  Any failure
    raises ``LoadFailed`` with the target unchanged.
    """
    spark = source.sparkSession
    if mode not in ("refresh", "overwrite"):
        raise ValueError("mode must be 'refresh' or 'overwrite'")
    for part in target.split("."):
        tables.check_identifier(part)
    try:
        rows, seen_source, seen_encrypted = encrypted_load(
            source, master_keys, key_reference, column, width=env.TARGET_WIDTH if mode == "refresh" else None
        )
        if mode == "refresh":
            ensure_target(spark, source, target)
            tables.refresh_table(rows, target, before_switch=before_switch)
        else:
            staged = scratch.fresh_folder(spark, "staged-load")
            rows.write.parquet(staged)
            if before_switch is not None:
                before_switch()
            tables.overwrite_table(spark.read.parquet(staged), target)
    except keys.KeyUnavailableError:
        raise
    except Exception as exc:
        raise LoadFailed(f"encryption load into {target} failed: {type(exc).__name__}") from exc
    n_target = spark.table(target).count()
    return counts_frame(spark, seen_source.get["n"], seen_encrypted.get["n"], n_target)


def refresh_reusing(source: DataFrame, master_keys: DataFrame, key_reference: str, target: str, flag: str = "reused") -> None:
    """Refresh ``target`` with the rows of ``source``, keeping the envelopes that it holds for their ids already.

    Only ids without a stored envelope cost a data key.  ``source`` must be a stored table (see
    ``reuse.reuse_envelopes``).  If the target has a column ``flag``, it tells which rows kept an envelope.  The
    target changes only after all rows are ready.
    """
    keys.check_key(master_keys, key_reference)
    stored = source.sparkSession.table(target)
    rows = reuse.reuse_envelopes(source, stored, master_keys, key_reference, flag=flag)
    tables.refresh_table(rows if flag in stored.columns else rows.drop(flag), target)


def purge_archive(archive: str, source: DataFrame, client_factory: Callable) -> DataFrame:
    """Delete from the catalog table ``archive`` the rows of customers that ``source`` lacks, and log how many."""
    counts = retention.purge_former(archive, source, client_factory)
    row = counts.first()
    log.info("archive rows deleted: %d, not opened: %d", row["n_deleted"], row["n_unopened"])
    return counts


def row_hashes(df: DataFrame) -> DataFrame:
    """Two hashes of each row, pinned to storage: what a table held, whatever happens to it later."""
    scratch.ensure_checkpoint_dir(df.sparkSession)
    columns = [F.col(c) for c in df.columns]
    nulls = F.concat(*[F.col(c).isNull().cast("string") for c in df.columns])
    return df.select(F.xxhash64(nulls, *columns).alias("high"), F.xxhash64(F.lit(1), nulls, *columns).alias("low")).checkpoint(eager=True)


def failed_load_report(
    source: DataFrame, master_keys: DataFrame, key_reference: str, target: str
) -> DataFrame:
    """Run a refresh expected to fail and report whether the target kept every row.

    One row: failed, reason (the key check's reason, or the failure class), n_before, n_after and
    n_changed, the target rows (as a multiset of all columns) that were not there before.
    """
    spark = source.sparkSession
    before = row_hashes(spark.table(target))
    n_before = before.count()
    failed, reason = False, None
    try:
        encrypt_table(source, master_keys, key_reference, target)
    except keys.KeyUnavailableError as exc:
        failed, reason = True, exc.reason
    except LoadFailed:
        failed, reason = True, "load_failed"
    after = spark.table(target)
    diff = inspection.reconcile(before, row_hashes(after), before.columns)
    # Rows added plus rows removed, as multisets: the sum of copy-count differences.
    changed = diff.agg(F.coalesce(F.sum(F.abs(F.col("n_target") - F.col("n_source"))), F.lit(0)))
    n_after = after.count()
    n_changed = changed.first()[0]
    return spark.createDataFrame(
        [(failed, reason, n_before, n_after, int(n_changed))],
        "failed boolean, reason string, n_before bigint, n_after bigint, n_changed bigint",
    )


def target_check(source: DataFrame, target: DataFrame, master_keys: DataFrame, key_reference: str) -> DataFrame:
    """One row: n_source, n_target, n_mismatch (envelopes not opening to their id) and n_missing
    (source rows, as a multiset, absent from the target)."""
    opened = encryption.decrypt_column(target, master_keys, key_reference, output="__sw_plain", status=None)
    bad = F.when(F.col("id").isNull(), F.col("encrypted_id").isNotNull()).otherwise(
        ~F.col("__sw_plain").eqNullSafe(F.col("id"))
    )
    n_target = opened.agg(F.count(F.lit(1)).alias("n_target"), F.count_if(bad).alias("n_mismatch"))
    missing = inspection.count_missing(source, target, source.columns)
    n_source = source.agg(F.count(F.lit(1)).alias("n_source"))
    # Each single-row aggregate enters as a scalar subquery, so no join is planned.
    return n_target.select(
        n_source.scalar().alias("n_source"), "n_target", "n_mismatch", missing.scalar().alias("n_missing")
    )


def rerun_after_stop(
    source: DataFrame, master_keys: DataFrame, key_reference: str, target: str, stop_at: str = "before_switch"
) -> DataFrame:
    """Stop a refresh at ``stop_at`` ('before_staging' or 'before_switch'), rerun it, and check the target."""

    class Stopped(Exception):
        pass

    def stop() -> None:
        raise Stopped()

    if stop_at == "before_staging":
        stopped_source = source.withColumn(
            "id", F.when(F.lit(True), F.raise_error(F.lit("stopped"))).cast("string")
        )
        try:
            encrypt_table(stopped_source, master_keys, key_reference, target)
        except LoadFailed:
            pass
    else:
        try:
            encrypt_table(source, master_keys, key_reference, target, before_switch=stop)
        except LoadFailed:
            pass
    encrypt_table(source, master_keys, key_reference, target)
    return target_check(source, source.sparkSession.table(target), master_keys, key_reference)


def encrypt_parquet(source: DataFrame, master_keys: DataFrame, key_reference: str, path: str) -> DataFrame:
    """Encrypt into a new Parquet folder (all files or none; never into the source's folder); read it back."""
    keys.check_key(master_keys, key_reference)
    tables.write_parquet_folder(encryption.encrypt_column(source, master_keys, key_reference), path)
    return source.sparkSession.read.parquet(path)


def fresh_database(spark: SparkSession, label: str = "sealwright") -> str:
    """A new, empty database rooted at a new folder under the shared scratch root."""
    name = f"{label}_{scratch.fresh_folder(spark, 'db').rsplit('-', 1)[1]}"
    tables.create_database(spark, name, scratch.fresh_folder(spark, name))
    return name


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Encrypt user_order into a fresh target and return the counts observed around the write."""
    master_keys = table(spark, folder, KEY_CATALOG)
    target = f"{fresh_database(spark)}.{SOURCE}{ENCRYPTED_SUFFIX}"
    return encrypt_table(table(spark, folder, SOURCE), master_keys, usable_key_ids(master_keys)[0], target)


def encrypt_parquet_table(spark: SparkSession, folder: str) -> DataFrame:
    """Encrypt user_order's id into a new Parquet folder and return the stored rows."""
    master_keys = table(spark, folder, KEY_CATALOG)
    return encrypt_parquet(
        table(spark, folder, SOURCE), master_keys, usable_key_ids(master_keys)[0],
        scratch.fresh_folder(spark, f"{SOURCE}{ENCRYPTED_SUFFIX}"),
    )
