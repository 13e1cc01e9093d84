"""Keyed digests of text as column expressions: HMAC-SHA-256 from Spark's built-in SHA-2."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 64
INNER_BYTE, OUTER_BYTE = 0x36, 0x5C


def hmac_pads(key: Column) -> Column:
    """The two blocks that HMAC-SHA-256 derives from a key of any length, as a struct ``inner, outer``.

    Costs far more than the digest of a short text: select it once, in a scalar subquery, not for every row.
    """
    short = F.when(F.octet_length(key) > BLOCK_BYTES, F.unhex(F.sha2(key, 256))).otherwise(key)
    digits = F.rpad(F.hex(short), 2 * BLOCK_BYTES, "0")

    def block(pad: int) -> Column:
        def masked(i: Column) -> Column:
            value = F.conv(F.substring(digits, 2 * i + 1, F.lit(2)), 16, 10).cast("int")
            return F.lpad(F.hex(value.bitwiseXOR(F.lit(pad))), 2, "0")

        return F.unhex(F.array_join(F.transform(F.sequence(F.lit(0), F.lit(BLOCK_BYTES - 1)), masked), ""))

    return F.struct(block(INNER_BYTE).alias("inner"), block(OUTER_BYTE).alias("outer"))


def hmac_sha256(message: Column, pads: Column) -> Column:
    """Lower-case hexadecimal HMAC-SHA-256 of a binary column under the key whose ``hmac_pads`` are given; NULL for NULL."""
    inner = F.unhex(F.sha2(F.concat(pads["inner"], message), 256))
    return F.sha2(F.concat(pads["outer"], inner), 256)
