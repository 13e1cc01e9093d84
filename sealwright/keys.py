"""The local key provider: master keys from a catalogue table, fresh data keys per row or per run.

A master key is named by a reference that must equal a catalogue row's ``key_id``, ``alias`` or
``key_path`` exactly (no trimming or case folding).  It can encrypt locally when it is ``Enabled`` and
carries ``key_material``.

Key material never enters plan text as a literal: it reaches the cipher through a scalar subquery over
the catalogue, which Spark evaluates once per query and ships to the tasks.  Data keys are drawn from the
operating system's CSPRNG inside a non-deterministic Arrow-batched UDF that sees only a NULL flag, so no
plaintext ever crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sealwright.functions import envelope as env
from sealwright.functions.udfs import fresh_data_key

ENABLED = "Enabled"

# Reasons a key reference cannot encrypt, in the order they are checked.
UNKNOWN_KEY = "unknown_key"
KEY_NOT_ENABLED = "key_not_enabled"
NO_KEY_MATERIAL = "no_key_material"


class KeyUnavailableError(RuntimeError):
    """Raised when a master key reference cannot be used to encrypt."""

    def __init__(self, reference: str, reason: str):
        super().__init__(f"master key cannot encrypt: {reason}")
        self.reference = reference
        self.reason = reason


def reference_matches(reference: Column) -> Column:
    """Catalogue rows named by ``reference`` through key_id, alias or key_path, byte-exact."""
    return (F.col("key_id") == reference) | (F.col("alias") == reference) | (F.col("key_path") == reference)


def _match_rank(reference: Column) -> Column:
    # key_id wins over alias, alias over key_path, should one reference name two catalogue rows.
    return (
        F.when(F.col("key_id") == reference, 0)
        .when(F.col("alias") == reference, 1)
        .otherwise(2)
    )


def is_usable(state: Column, material: Column) -> Column:
    return (state == ENABLED) & material.isNotNull()


def key_status(master_keys: DataFrame, reference: str) -> DataFrame:
    """One row describing a reference: key_id, key_state, usable and reason (NULL when usable)."""
    ref = F.lit(reference)
    best = master_keys.filter(reference_matches(ref)).agg(
        F.min_by(
            F.struct("key_id", "key_state", (F.col("key_material").isNotNull()).alias("has_material")),
            _match_rank(ref),
        ).alias("m")
    )
    return best.select(
        F.lit(reference).alias("reference"),
        F.col("m.key_id").alias("key_id"),
        F.col("m.key_state").alias("key_state"),
        F.coalesce((F.col("m.key_state") == ENABLED) & F.col("m.has_material"), F.lit(False)).alias("usable"),
        F.when(F.col("m.key_id").isNull(), F.lit(UNKNOWN_KEY))
        .when(F.col("m.key_state") != ENABLED, F.lit(KEY_NOT_ENABLED))
        .when(~F.col("m.has_material"), F.lit(NO_KEY_MATERIAL))
        .alias("reason"),
    )


def check_key(master_keys: DataFrame, reference: str) -> None:
    """Raise KeyUnavailableError unless ``reference`` names a usable master key (a 40-row lookup)."""
    row = key_status(master_keys, reference).first()
    if row is None or row["reason"] is not None:
        raise KeyUnavailableError(reference, row["reason"] if row else UNKNOWN_KEY)


def service_key_id(master_keys: DataFrame, reference: str) -> str:
    """The key_id of an Enabled key that an outside service may hold; raises KeyUnavailableError for any other."""
    row = key_status(master_keys, reference).first()
    if row["reason"] not in (None, NO_KEY_MATERIAL):
        raise KeyUnavailableError(reference, row["reason"])
    return row["key_id"]


def secret_column(spark: SparkSession, secret: bytes) -> Column:
    """A secret as a scalar-subquery column, so that it does not appear in plan text."""
    return spark.createDataFrame([(bytearray(secret),)], "secret binary").scalar()


def master_key_column(master_keys: DataFrame, reference: str) -> Column:
    """The usable master key's material as a scalar-subquery column; NULL when the key cannot encrypt."""
    ref = F.lit(reference)
    usable = master_keys.filter(reference_matches(ref))
    return usable.agg(
        F.min_by(
            F.when(is_usable(F.col("key_state"), F.col("key_material")), F.col("key_material")),
            _match_rank(ref),
        )
    ).scalar()


def any_master_key_column(master_keys: DataFrame, reference: str) -> Column:
    """The matched key's material whatever its state (for opening old envelopes); NULL if unmatched."""
    ref = F.lit(reference)
    return master_keys.filter(reference_matches(ref)).agg(
        F.min_by(F.col("key_material"), _match_rank(ref))
    ).scalar()


def run_data_key(spark: SparkSession, master_key: Column) -> Column:
    """One data key for a whole run and its wrapped form, as a scalar-subquery struct (dk, wrapped).

    The subquery is evaluated once per query execution, so every row and every task retry sees the
    same key pair.
    """
    one = spark.range(1).select(fresh_data_key(F.lit(False)).alias("dk"))
    return one.select(F.struct(F.col("dk").alias("dk"), env.gcm_wrap(F.col("dk"), master_key).alias("wrapped"))).scalar()


def first_usable_reference(master_keys: DataFrame) -> str | None:
    """The smallest key_id among usable keys: a convenient default reference for examples and checks."""
    row = master_keys.filter(is_usable(F.col("key_state"), F.col("key_material"))).agg(F.min("key_id")).first()
    return row[0] if row else None
