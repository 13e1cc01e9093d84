"""Encrypt, encode, decrypt and describe identifier columns, as DataFrame-to-DataFrame operators.

All of these are narrow transformations: one output row per input row, no shuffle, and the cipher,
Base64 and parsing run as built-in expressions in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

from sealwright import keys
from sealwright.functions import envelope as env
from sealwright.functions.udfs import external_issuer, external_unwrapper
from sealwright.sources import scratch

_DATA_KEY = "__sealwright_data_key"

ENCRYPTED = "encrypted"
ENCODED = "encoded"

# Decryption status values.
STATUS_OK = "ok"
STATUS_NULL = "null"
STATUS_MALFORMED = "malformed"
STATUS_KEY_ERROR = "key_error"
STATUS_BAD_CIPHERTEXT = "bad_ciphertext"


def identifier_type_problem(data_type: DataType) -> str | None:
    """Why a column of this type cannot be encrypted as an identifier without an explicit cast.

    Text, integers, dates and decimals of scale 0 turn into the same text everywhere; other types
    (booleans, floating point, fractional decimals, timestamps, binary, nested types) have no single
    agreed text form, so the caller must cast them first.  Returns None when the type is accepted.
    """
    if isinstance(data_type, (StringType, ByteType, ShortType, IntegerType, LongType, DateType)):
        return None
    if isinstance(data_type, DecimalType):
        return None if data_type.scale == 0 else "decimal with a fractional part"
    return data_type.simpleString()


def identifier_text(df: DataFrame, column: str) -> Column:
    """The column as text, after checking that its type has one unambiguous text form."""
    problem = identifier_type_problem(df.schema[column].dataType)
    if problem is not None:
        raise TypeError(f"column {column!r} of type {problem} needs an explicit cast to string before encryption")
    return F.col(column).cast("string")


def encode_column(df: DataFrame, column: str, output: str) -> DataFrame:
    """Add ``output``: one-line Base64 of the column's UTF-8 text.  Reversible by anyone: not encryption."""
    return df.withColumn(output, env.base64_of_text(identifier_text(df, column)))


def encrypt_column(
    df: DataFrame,
    master_keys: DataFrame,
    key_reference: str,
    column: str = "id",
    output: str = "encrypted_id",
    key_scope: str = "row",
    keep_plaintext: bool = True,
    on_key_error: str = "fail",
    status_column: str | None = None,
) -> DataFrame:
    """Envelope-encrypt ``column`` into ``output``.

    One row out per row in, duplicates kept.  NULL stays NULL and asks for no data key; the empty string
    is encrypted.  ``key_scope="row"`` draws a fresh data key per row; ``"run"`` one per query execution
    (same envelope format, IVs still random).  ``on_key_error="fail"`` makes any evaluation fail when the
    master key cannot encrypt; ``"encode"`` stores Base64 of the text instead and sets ``status_column``
    to 'encoded' ('encrypted' otherwise).  An existing ``output`` column is replaced.
    """
    if key_scope not in ("row", "run"):
        raise ValueError("key_scope must be 'row' or 'run'")
    if on_key_error not in ("fail", "encode"):
        raise ValueError("on_key_error must be 'fail' or 'encode'")
    plain = identifier_text(df, column)
    master = keys.master_key_column(master_keys, key_reference)
    plain_bytes = env.utf8_bytes(plain)

    if key_scope == "row":
        staged = df.withColumn(_DATA_KEY, keys.fresh_data_key(plain.isNull() | master.isNull()))
        data_key = F.col(_DATA_KEY)
        wrapped = env.gcm_wrap(data_key, master)
        prefix = env.gcm_wrapped_length_prefix(data_key)
    else:
        staged = df
        pair = keys.run_data_key(df.sparkSession, master)
        data_key, wrapped = pair["dk"], pair["wrapped"]
        prefix = None

    sealed = env.one_line_base64(env.envelope_bytes(wrapped, env.cbc_encrypt(plain_bytes, data_key), prefix))
    if on_key_error == "fail":
        value = F.when(plain.isNotNull() & master.isNull(), F.raise_error(F.lit("master key cannot encrypt"))) \
            .otherwise(sealed)
    else:
        value = F.when(master.isNull(), env.base64_of_text(plain)).otherwise(sealed)

    out = staged.withColumn(output, value.cast("string"))
    if status_column is not None:
        out = out.withColumn(
            status_column,
            F.when(plain.isNull(), F.lit(None).cast("string"))
            .when(master.isNull(), F.lit(ENCODED))
            .otherwise(F.lit(ENCRYPTED)),
        )
    out = out.drop(_DATA_KEY)
    if not keep_plaintext:
        out = out.drop(column)
    return out


def encrypt_column_external(
    df: DataFrame,
    client_factory,
    key_id: str,
    column: str = "id",
    output: str = "encrypted_id",
    keep_plaintext: bool = True,
) -> DataFrame:
    """Envelope-encrypt ``column`` into ``output`` with data keys that an outside key service issues and wraps.

    As ``encrypt_column``, but the master key never leaves the service: ``client_factory()`` is called once per
    task, and its client's ``issue(key_id, count)`` once per Arrow batch.  Only NULL flags go to Python; the
    cipher runs in the JVM.  NULL ids ask for no data key.  A service that refuses the key fails the run.
    """
    plain = identifier_text(df, column)
    staged = df.withColumn(_DATA_KEY, external_issuer(client_factory, key_id)(plain.isNull()))
    data_key, wrapped = F.col(_DATA_KEY)["dk"], F.col(_DATA_KEY)["wrapped"]
    sealed = env.one_line_base64(env.envelope_bytes(wrapped, env.cbc_encrypt(env.utf8_bytes(plain), data_key)))
    out = staged.withColumn(output, sealed.cast("string")).drop(_DATA_KEY)
    return out if keep_plaintext else out.drop(column)


def parse_envelope(column: Column) -> tuple[Column, Column, Column]:
    decoded = env.strict_base64_decode(column)
    w = env.wrapped_length(decoded)
    return decoded, w, F.coalesce(env.is_well_formed(decoded, w), F.lit(False))


def describe_envelopes(df: DataFrame, column: str = "encrypted_id") -> DataFrame:
    """Add wrapped_bytes, cipher_bytes and well_formed, parsed from each stored value without keys.

    wrapped_bytes is W whenever the value is strict Base64 of at least 4 bytes; cipher_bytes only for
    well-formed values; well_formed is NULL for NULL and false for anything malformed (white space,
    line breaks, junk, truncation, impossible length prefixes).
    """
    c = F.col(column)
    decoded, w, ok = parse_envelope(c)
    return df.select(
        "*",
        w.alias("wrapped_bytes"),
        F.when(ok, env.cipher_length(decoded, w)).alias("cipher_bytes"),
        F.when(c.isNotNull(), ok).alias("well_formed"),
    )


def envelope_class(id_column: Column, value: Column) -> Column:
    """'null', 'fallback' (Base64 of the id text), 'envelope' (well-formed) or 'malformed'."""
    _, _, ok = parse_envelope(value)
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(id_column.isNotNull() & (value == env.base64_of_text(id_column)), F.lit("fallback"))
        .when(ok, F.lit("envelope"))
        .otherwise(F.lit("malformed"))
    )


ENVELOPE_CLASSES = ("envelope", "fallback", "malformed", "null")


def classify_envelopes(df: DataFrame, id_column: str = "id", column: str = "encrypted_id") -> DataFrame:
    """Count rows per envelope class, always all four classes.

    One global aggregation (partial per partition, then a single tiny merge), unpivoted to four rows,
    so no shuffle grows with the table.
    """
    cls = envelope_class(F.col(id_column), F.col(column))
    counts = df.select(cls.alias("cls")).agg(
        *[F.count_if(F.col("cls") == name).alias(name) for name in ENVELOPE_CLASSES]
    )
    stack = "stack(4, " + ", ".join(f"'{name}', `{name}`" for name in ENVELOPE_CLASSES) + ") as (class, n_rows)"
    return counts.selectExpr(stack)


def decrypt_column(
    df: DataFrame,
    master_keys: DataFrame,
    key_reference: str,
    column: str = "encrypted_id",
    output: str = "decrypted_id",
    status: str | None = "status",
) -> DataFrame:
    """Open each envelope with a master key, adding the plaintext and a status.

    status is 'null' (no value), 'malformed' (not a well-formed envelope), 'key_error' (the master key
    cannot open the wrapped data key, always so when it is not a 60-byte local wrap), 'bad_ciphertext'
    (padding check failed) or 'ok'.  The plaintext is set only for 'ok'.  A successful CBC decrypt
    proves nothing about integrity; the GCM-wrapped data key is the only authenticated part.
    """
    c = F.col(column)
    master = keys.any_master_key_column(master_keys, key_reference)
    staged = _with_data_key(df, column, master)
    b, wl = F.col("__sw_dec_bytes"), F.col("__sw_dec_w")
    staged = staged.withColumn(
        "__sw_dec_plain",
        F.when(F.col("__sw_dec_dk").isNotNull(), env.cbc_decrypt(env.iv_and_ciphertext_part(b, wl), F.col("__sw_dec_dk"))),
    )
    state = (
        F.when(c.isNull(), F.lit(STATUS_NULL))
        .when(~F.col("__sw_dec_ok"), F.lit(STATUS_MALFORMED))
        .when(F.col("__sw_dec_dk").isNull(), F.lit(STATUS_KEY_ERROR))
        .when(F.col("__sw_dec_plain").isNull(), F.lit(STATUS_BAD_CIPHERTEXT))
        .otherwise(F.lit(STATUS_OK))
    )
    out = staged.withColumn("__sw_dec_state", state).withColumn(
        output, F.when(F.col("__sw_dec_state") == STATUS_OK, F.col("__sw_dec_plain").cast("string"))
    )
    if status is not None:
        out = out.withColumn(status, F.col("__sw_dec_state"))
    return out.drop("__sw_dec_bytes", "__sw_dec_w", "__sw_dec_ok", "__sw_dec_dk", "__sw_dec_plain", "__sw_dec_state")


def decrypt_column_external(
    df: DataFrame,
    client_factory,
    column: str = "encrypted_id",
    output: str = "decrypted_id",
    status: str | None = "status",
    fail_on_error: bool = False,
) -> DataFrame:
    """Open envelopes whose data keys were wrapped by an outside key service.

    Only the wrapped-key bytes go to Python, in Arrow batches, through one client per task
    (``client_factory()`` returning an object with ``unwrap(bytes) -> bytes``); the CBC decrypt runs in
    the JVM.  Statuses are as for ``decrypt_column``; any W is accepted, since the service decides.  An
    error of the service counts as a key error of the row, or with ``fail_on_error`` fails the run.
    """
    c = F.col(column)
    decoded, w, ok = parse_envelope(c)
    staged = (
        df.withColumn("__sw_ext_bytes", decoded)
        .withColumn("__sw_ext_w", w)
        .withColumn("__sw_ext_ok", ok)
    )
    b, wl = F.col("__sw_ext_bytes"), F.col("__sw_ext_w")
    unwrap = external_unwrapper(client_factory, fail_on_error)
    staged = staged.withColumn(
        "__sw_ext_dk", unwrap(F.when(F.col("__sw_ext_ok"), env.wrapped_key_part(b, wl)))
    )
    staged = staged.withColumn(
        "__sw_ext_plain",
        F.when(F.col("__sw_ext_dk").isNotNull(), env.cbc_decrypt(env.iv_and_ciphertext_part(b, wl), F.col("__sw_ext_dk"))),
    )
    state = (
        F.when(c.isNull(), F.lit(STATUS_NULL))
        .when(~F.col("__sw_ext_ok"), F.lit(STATUS_MALFORMED))
        .when(F.col("__sw_ext_dk").isNull(), F.lit(STATUS_KEY_ERROR))
        .when(F.col("__sw_ext_plain").isNull(), F.lit(STATUS_BAD_CIPHERTEXT))
        .otherwise(F.lit(STATUS_OK))
    )
    out = staged.withColumn("__sw_ext_state", state).withColumn(
        output, F.when(F.col("__sw_ext_state") == STATUS_OK, F.col("__sw_ext_plain").cast("string"))
    )
    if status is not None:
        out = out.withColumn(status, F.col("__sw_ext_state"))
    return out.drop("__sw_ext_bytes", "__sw_ext_w", "__sw_ext_ok", "__sw_ext_dk", "__sw_ext_plain", "__sw_ext_state")


def null_key_rows(df: DataFrame, column: str = "id") -> DataFrame:
    """Rows whose identifier is NULL, to confirm that their encrypted value is NULL as well."""
    return df.filter(F.col(column).isNull())


def _with_data_key(df: DataFrame, column: str, master: Column) -> DataFrame:
    """``df`` with the parsed parts of each envelope and its data key, NULL if ``master`` does not open it.

    Each step is its own projection over named columns, so the Base64 decode and the key unwrap run once per row
    instead of once per place that uses them.
    """
    bytes_, w = F.col("__sw_dec_bytes"), F.col("__sw_dec_w")
    parsed = df.withColumn("__sw_dec_bytes", env.strict_base64_decode(F.col(column))).withColumn("__sw_dec_w", env.wrapped_length(bytes_))
    return parsed.withColumn("__sw_dec_ok", F.coalesce(env.is_well_formed(bytes_, w), F.lit(False))).withColumn(
        "__sw_dec_dk",
        F.when(F.col("__sw_dec_ok") & (w == env.LOCAL_WRAPPED_KEY_BYTES), env.gcm_unwrap(env.wrapped_key_part(bytes_, w), master)),
    )


def rewrap_column(
    df: DataFrame,
    master_keys: DataFrame,
    old_reference: str,
    new_reference: str,
    column: str = "encrypted_id",
) -> DataFrame:
    """Key rotation by rewrapping: each envelope keeps its IV and ciphertext bytes, and its data key is
    unwrapped with the old master key and wrapped again under the new one.

    No plaintext is read.  Any non-NULL value whose wrapped key does not open under the old key fails
    the whole evaluation, so a caller that writes the result publishes all rows or none.
    """
    keys.check_key(master_keys, new_reference)
    old = keys.any_master_key_column(master_keys, old_reference)
    new = keys.master_key_column(master_keys, new_reference)
    c = F.col(column)
    staged = _with_data_key(df, column, old)
    dk = F.col("__sw_dec_dk")
    block = env.iv_and_ciphertext_part(F.col("__sw_dec_bytes"), F.col("__sw_dec_w"))
    rewrapped = env.one_line_base64(env.envelope_bytes(env.gcm_wrap(dk, new), block, env.gcm_wrapped_length_prefix(dk)))
    value = (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(dk.isNull(), F.raise_error(F.lit("an envelope does not open under the old master key")))
        .otherwise(rewrapped)
    )
    return staged.withColumn(column, value.cast("string")).drop("__sw_dec_bytes", "__sw_dec_w", "__sw_dec_ok", "__sw_dec_dk")


def reencrypt_column(
    df: DataFrame,
    master_keys: DataFrame,
    old_reference: str,
    new_reference: str,
    column: str = "encrypted_id",
) -> DataFrame:
    """Key rotation by re-encryption: open each envelope with the old key and seal its plaintext again
    under the new key with a fresh data key and IV.

    The plaintext stays inside the plan (no plaintext column is needed or added).  Any non-NULL value that
    does not open fails the whole evaluation before anything can be written.
    """
    opened = decrypt_column(df, master_keys, old_reference, column=column, output="__sw_opened", status=None)
    plain = F.col("__sw_opened")
    refused = F.raise_error(F.lit("an envelope does not open under the old master key"))
    opened = opened.withColumn("__sw_plain", F.when(F.col(column).isNotNull() & plain.isNull(), refused).otherwise(plain)).drop("__sw_opened")
    sealed = encrypt_column(opened, master_keys, new_reference, column="__sw_plain", output=column)
    return sealed.drop("__sw_plain")


def repair_envelopes(
    df: DataFrame,
    master_keys: DataFrame,
    key_reference: str,
    id_column: str = "id",
    column: str = "encrypted_id",
    flag: str = "repaired",
) -> DataFrame:
    """Replace every value that is not a well-formed envelope: Base64 fallbacks, malformed values and
    missing envelopes get a fresh envelope of the id; rows without an id get NULL.  Well-formed
    envelopes keep their stored bytes.  ``flag`` says whether the row's value changed class.
    """
    keys.check_key(master_keys, key_reference)
    cls = envelope_class(F.col(id_column), F.col(column))
    tagged = df.withColumn("__sw_class", cls)
    needs = (F.col("__sw_class") != F.lit("envelope")) & F.col(id_column).isNotNull()
    # Only rows needing repair carry the id into encryption, so good rows draw no data key.
    staged = tagged.withColumn("__sw_plain", F.when(needs, F.col(id_column)))
    sealed = encrypt_column(staged, master_keys, key_reference, column="__sw_plain", output="__sw_new")
    value = (
        F.when(F.col("__sw_class") == F.lit("envelope"), F.col(column))
        .when(F.col(id_column).isNull(), F.lit(None).cast("string"))
        .otherwise(F.col("__sw_new"))
    )
    repaired = (F.col("__sw_class") != F.lit("envelope")) & ~(
        F.col(id_column).isNull() & (F.col("__sw_class") == F.lit("null"))
    )
    out = sealed.withColumn(flag, repaired).withColumn(column, value)
    return out.drop("__sw_class", "__sw_plain", "__sw_new")


def verify_sample(
    df: DataFrame,
    master_keys: DataFrame,
    key_reference: str,
    sample_size: int = 1000,
    id_column: str = "id",
    column: str = "encrypted_id",
) -> DataFrame:
    """Open a uniform random sample (without replacement) of non-NULL envelopes and compare with the id.

    Each row gets an independent random number and the ``sample_size`` smallest are kept, which Spark
    plans as a per-partition take-ordered plus a merge of ``sample_size`` rows per partition, so the
    sample is exact and uniform without a pass to count the table first.  The sample is stored before it is
    opened; otherwise Spark would sort the whole table and open more than the sample.
    """
    scratch.ensure_checkpoint_dir(df.sparkSession)
    drawn = (
        df.filter(F.col(column).isNotNull())
        .select(id_column, column)
        .withColumn("__sw_u", F.rand())
        .orderBy("__sw_u")
        .limit(sample_size)
        .checkpoint()
    )
    opened = decrypt_column(drawn, master_keys, key_reference, column=column, output="__sw_plain", status=None)
    return opened.agg(
        F.count(F.lit(1)).alias("n_checked"),
        F.count_if(~F.col("__sw_plain").eqNullSafe(F.col(id_column))).alias("n_mismatch"),
    )


def key_census(df: DataFrame, master_keys: DataFrame, column: str = "encrypted_id") -> DataFrame:
    """Per usable master key, the stored envelopes whose wrapped data key it opens; plus the envelopes
    that no usable key opens (under the reference 'none').

    One scan and one global aggregation: each usable key of the (small, fixed-size) key catalogue adds
    one unwrap attempt per well-formed 60-byte-wrap envelope, as a column of the same aggregation.
    Tracks a key rotation and finds envelopes that need an outside key service.
    """
    usable = [
        r["key_id"]
        for r in master_keys.filter(keys.is_usable(F.col("key_state"), F.col("key_material")))
        .select("key_id").orderBy("key_id").collect()
    ]
    decoded, w, ok = parse_envelope(F.col(column))
    staged = df.filter(F.col(column).isNotNull()).select(
        F.when(ok & (w == env.LOCAL_WRAPPED_KEY_BYTES), env.wrapped_key_part(decoded, w)).alias("__sw_wrapped")
    )
    opens = [
        env.gcm_unwrap(F.col("__sw_wrapped"), keys.master_key_column(master_keys, key_id)).isNotNull()
        for key_id in usable
    ]
    per_key = [F.count_if(o).alias(f"k{i}") for i, o in enumerate(opens)]
    opened_by_any = F.lit(False)
    for o in opens:
        opened_by_any = opened_by_any | o
    counts = staged.agg(*per_key, F.count_if(~opened_by_any).alias("none"))
    pairs = ", ".join([f"'{key_id}', k{i}" for i, key_id in enumerate(usable)] + ["'none', `none`"])
    return counts.selectExpr(f"stack({len(usable) + 1}, {pairs}) as (key_id, n_envelopes)")
