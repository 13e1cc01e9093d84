"""Ready-made encryption jobs over a folder of tables: encrypt, encode, decrypt, rotate and repair.

Each job reads ``user_order`` (or another table) and the ``master_keys`` catalogue from the folder, and
uses the smallest usable key_id unless a reference is passed.  All of them are narrow plans over the
source: one scan, the cipher as built-in expressions, one Arrow-batched Python step for data keys, and
no shuffle except where a report needs a global count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sealwright import keys, service
from sealwright.functions import envelope as env
from sealwright.operators import encryption
from sealwright.plans import loads
from sealwright.plans.common import KEY_CATALOG, KEY_SERVICE, SOURCE, TARGET, table, usable_key_ids
from sealwright.sources import scratch, tables


def _key(spark: SparkSession, folder: str, reference: str | None) -> tuple[DataFrame, str]:
    master_keys = table(spark, folder, KEY_CATALOG)
    return master_keys, reference if reference is not None else usable_key_ids(master_keys)[0]


def encrypt_source(spark: SparkSession, folder: str, reference: str | None = None) -> DataFrame:
    """id, name, birthdate and encrypted_id: a fresh data key per row, NULL ids stay NULL."""
    master_keys, ref = _key(spark, folder, reference)
    keys.check_key(master_keys, ref)
    return encryption.encrypt_column(table(spark, folder, SOURCE), master_keys, ref)


def encrypt_source_through_service(spark: SparkSession, folder: str, reference: str | None = None) -> DataFrame:
    """As ``encrypt_source``, with data keys that the key service issues and wraps under a master key it holds.

    The folder's ``key_service`` table stands in for the outside service.  Without a reference the job uses the
    smallest key_id that the service may use.
    """
    master_keys, held = table(spark, folder, KEY_CATALOG), table(spark, folder, KEY_SERVICE)
    if reference is None:
        reference = held.join(master_keys.filter(F.col("key_state") == keys.ENABLED), "key_id", "left_semi").agg(F.min("key_id")).first()[0]
    key_id = keys.service_key_id(master_keys, reference)
    return encryption.encrypt_column_external(table(spark, folder, SOURCE), service.trial_client(held, master_keys), key_id)


def encrypt_source_run_key(spark: SparkSession, folder: str, reference: str | None = None) -> DataFrame:
    """As ``encrypt_source`` with one data key for the whole run (one wrap; IVs still random per row)."""
    master_keys, ref = _key(spark, folder, reference)
    keys.check_key(master_keys, ref)
    return encryption.encrypt_column(table(spark, folder, SOURCE), master_keys, ref, key_scope="run")


def encrypt_source_drop_plaintext(spark: SparkSession, folder: str, reference: str | None = None) -> DataFrame:
    """name, birthdate and encrypted_id: the stored table no longer exposes identifiers."""
    master_keys, ref = _key(spark, folder, reference)
    keys.check_key(master_keys, ref)
    return encryption.encrypt_column(table(spark, folder, SOURCE), master_keys, ref, keep_plaintext=False)


def round_trip(spark: SparkSession, folder: str, reference: str | None = None) -> DataFrame:
    """Encrypt id, drop it, open the envelopes again: name, birthdate, decrypted_id."""
    master_keys, ref = _key(spark, folder, reference)
    keys.check_key(master_keys, ref)
    sealed = encryption.encrypt_column(table(spark, folder, SOURCE), master_keys, ref, keep_plaintext=False)
    opened = encryption.decrypt_column(sealed, master_keys, ref, status=None)
    return opened.select("name", "birthdate", "decrypted_id")


def randomization_report(spark: SparkSession, folder: str, reference: str | None = None) -> DataFrame:
    """Distinct ids against envelopes, distinct envelopes and distinct IVs of one encryption run.

    The run is stored, so that all counts see the same envelopes.  Only the 16-byte IVs are grouped; envelopes can be
    equal only where an IV occurs twice, and no others are compared.
    """
    stored = loads.encrypt_parquet(table(spark, folder, SOURCE), *_key(spark, folder, reference), scratch.fresh_folder(spark, "randomness"))
    decoded = env.strict_base64_decode(F.col("encrypted_id"))
    sealed = stored.filter("encrypted_id is not null").withColumn("iv", env.iv_part(decoded, env.wrapped_length(decoded)))
    return stored.agg(F.count_distinct("id").alias("n_ids")).join(distinct_envelopes(sealed))


def distinct_envelopes(sealed: DataFrame) -> DataFrame:
    """One row: ``n_envelopes, n_distinct_envelopes, n_distinct_ivs`` of a stored table with ``encrypted_id`` and its ``iv``.

    The IVs that occur twice are stored first; if they are few, as they should be, no envelope is shuffled.
    """
    seen = Observation("ivs")
    totals = F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") == 1).alias("single"), F.count(F.lit(1)).alias("ivs")
    ivs = sealed.groupBy("iv").agg(F.count(F.lit(1)).alias("n")).observe(seen, *totals)
    repeated = scratch.stored(ivs.filter("n > 1").select("iv"), "repeated-ivs")
    alike = sealed.join(repeated, "iv", "left_semi").agg(F.count_distinct("encrypted_id").alias("alike"))
    n, single, distinct = (F.lit(seen.get[name]).cast("bigint") for name in ("n", "single", "ivs"))
    return alike.select(n.alias("n_envelopes"), (single + F.col("alike")).alias("n_distinct_envelopes"), distinct.alias("n_distinct_ivs"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id and one-line Base64 of each document's text: reversible by anyone, not encryption."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return encryption.encode_column(docs, "text", "encoded").select("doc_id", "encoded")


def encrypt_with_fallback(spark: SparkSession, folder: str, reference: str | None = None) -> DataFrame:
    """Encrypt under ``reference``; if that key cannot encrypt, store Base64 and mark status 'encoded'.

    Without a reference the job uses a key reference that matches no catalogue key, which is the case
    this policy exists for.
    """
    master_keys = table(spark, folder, KEY_CATALOG)
    ref = reference if reference is not None else "alias/not-in-catalogue"
    return encryption.encrypt_column(
        table(spark, folder, SOURCE), master_keys, ref, on_key_error="encode", status_column="status"
    )


def null_id_rows(spark: SparkSession, folder: str, reference: str | None = None) -> DataFrame:
    """After encryption, the rows whose id is NULL: name, birthdate and their (NULL) encrypted_id."""
    sealed = encrypt_source(spark, folder, reference)
    return encryption.null_key_rows(sealed, "id").select("name", "birthdate", "encrypted_id")


def encrypt_name_too(spark: SparkSession, folder: str, reference: str | None = None) -> DataFrame:
    """encrypted_id and encrypted_name, each under its own fresh data key per row."""
    master_keys, ref = _key(spark, folder, reference)
    keys.check_key(master_keys, ref)
    sealed = encryption.encrypt_column(table(spark, folder, SOURCE), master_keys, ref)
    return encryption.encrypt_column(sealed, master_keys, ref, column="name", output="encrypted_name")


def encrypt_documents(spark: SparkSession, folder: str, reference: str | None = None) -> DataFrame:
    """Encrypt long document texts and report measured sizes and whether each round trip is exact.

    Sizes are read back from the envelopes themselves (not predicted), so a wrong padding or a line
    break would show up as a size that disagrees with the formula.
    """
    master_keys, ref = _key(spark, folder, reference)
    keys.check_key(master_keys, ref)
    docs = table(spark, folder, "documents").select("doc_id", "text")
    sealed = encryption.encrypt_column(docs, master_keys, ref, column="text", output="sealed")
    described = encryption.describe_envelopes(sealed, "sealed")
    opened = encryption.decrypt_column(described, master_keys, ref, column="sealed", output="opened", status=None)
    return opened.select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("text_bytes"),
        F.col("cipher_bytes"),
        F.length("sealed").cast("bigint").alias("envelope_chars"),
        F.when(F.col("text").isNull(), F.col("sealed").isNull())
        .otherwise(F.coalesce(F.col("opened") == F.col("text"), F.lit(False)))
        .alias("round_trip_ok"),
    )


def verify_sample_round_trip(
    spark: SparkSession, folder: str, reference: str | None = None, sample_size: int = 1000
) -> DataFrame:
    """Encrypt the source into a stored Parquet folder, then open a uniform sample of its envelopes."""
    master_keys, ref = _key(spark, folder, reference)
    keys.check_key(master_keys, ref)
    stored = scratch.stored(encryption.encrypt_column(table(spark, folder, SOURCE), master_keys, ref), "verified-load")
    return encryption.verify_sample(stored, master_keys, ref, sample_size)


def decrypt_target(spark: SparkSession, folder: str, reference: str | None = None) -> DataFrame:
    """Open every stored envelope of the target with a master key: plaintext or the reason it fails."""
    master_keys, ref = _key(spark, folder, reference)
    target = table(spark, folder, TARGET)
    return encryption.decrypt_column(target, master_keys, ref).select(
        "id", "name", "birthdate", "decrypted_id", "status"
    )


def _stored_under(spark: SparkSession, folder: str, master_keys: DataFrame, reference: str) -> str:
    """A new catalog table that holds the source encrypted under one master key."""
    target = f"{loads.fresh_database(spark)}.{TARGET}"
    loads.encrypt_table(table(spark, folder, SOURCE), master_keys, reference, target)
    return target


def rotate_reencrypt(spark: SparkSession, folder: str) -> DataFrame:
    """Encrypt the source under key A, then re-encrypt the stored envelopes under key B in place.

    The table changes only after every envelope opened under A; otherwise it stays as it was.
    """
    master_keys = table(spark, folder, KEY_CATALOG)
    old, new = usable_key_ids(master_keys, 2)
    target = _stored_under(spark, folder, master_keys, old)
    tables.refresh_table(encryption.reencrypt_column(spark.table(target), master_keys, old, new), target)
    return spark.table(target)


def rotate_rewrap(spark: SparkSession, folder: str) -> DataFrame:
    """Encrypt the source under key A, then rewrap every stored data key under key B in place, all or none."""
    master_keys = table(spark, folder, KEY_CATALOG)
    old, new = usable_key_ids(master_keys, 2)
    target = _stored_under(spark, folder, master_keys, old)
    tables.refresh_table(encryption.rewrap_column(spark.table(target), master_keys, old, new), target)
    return spark.table(target)


def repair_table(target: str, master_keys: DataFrame, reference: str, flag: str = "repaired") -> None:
    """Give the catalog table ``target`` fresh envelopes for fallback, malformed and missing values, all or none.

    Good rows keep their bytes.  If the target has a column ``flag``, it tells which rows changed.
    """
    stored = master_keys.sparkSession.table(target)
    repaired = encryption.repair_envelopes(stored, master_keys, reference, flag=flag)
    tables.refresh_table(repaired if flag in stored.columns else repaired.drop(flag), target)
