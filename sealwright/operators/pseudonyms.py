"""Keyed pseudonyms: the same id gives the same pseudonym, which says nothing without the key.

Envelopes are randomized, so they cannot be joined on.  Pseudonyms can: they let analysts link rows of one customer
across tables without seeing an id.  Whoever holds the key can link them to ids again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealwright import keys
from sealwright.functions import digest
from sealwright.functions.envelope import utf8_bytes


def pseudonym_pads(master_keys: DataFrame, key_reference: str) -> Column:
    """What pseudonyms need of a master key, as a scalar-subquery column that is computed once per query."""
    usable = keys.is_usable(F.col("key_state"), F.col("key_material"))
    matching = master_keys.filter(usable & keys.reference_matches(F.lit(key_reference)))
    return matching.agg(F.min_by("key_material", "key_id").alias("key")).select(digest.hmac_pads(F.col("key"))).scalar()


def pseudonymize(df: DataFrame, master_keys: DataFrame, key_reference: str, column: str = "id", output: str = "pseudonym") -> DataFrame:
    """``df`` with ``output`` in place of ``column``: the HMAC-SHA-256 of its UTF-8 bytes under a master key.

    Ids count byte for byte; the empty string has a pseudonym and NULL has none.
    """
    keys.check_key(master_keys, key_reference)
    value = digest.hmac_sha256(utf8_bytes(F.col(column)), pseudonym_pads(master_keys, key_reference))
    return df.select(value.alias(output), *[c for c in df.columns if c != column])
