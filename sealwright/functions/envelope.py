"""Column expressions for the envelope format.

An envelope is one line of padded standard Base64 over the bytes

    W (4 bytes, unsigned big-endian) | wrapped data key (W bytes) | IV (16 bytes) | AES-256-CBC ciphertext

where the ciphertext is PKCS#7 padded, so it holds 16 * (floor(n / 16) + 1) bytes for n plaintext bytes.
Everything here is a built-in Spark expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IV_BYTES = 16
BLOCK_BYTES = 16
LENGTH_PREFIX_BYTES = 4
GCM_NONCE_BYTES = 12
GCM_TAG_BYTES = 16
# 12-byte GCM nonce + 32-byte AES-GCM ciphertext of a 256-bit data key + 16-byte tag.
LOCAL_WRAPPED_KEY_BYTES = 60
# Width of the encrypted_id column of the target table, in characters.
TARGET_WIDTH = 4096

# Strict padded standard Base64: alphabet A-Z a-z 0-9 + /, at most two '=' at the end, no white space.
STRICT_BASE64_PATTERN = r"^[A-Za-z0-9+/]*={0,2}\z"


def utf8_bytes(text: Column) -> Column:
    """The UTF-8 bytes of a text column (NULL stays NULL)."""
    return F.encode(text, "UTF-8")


def one_line_base64(data: Column) -> Column:
    """Padded standard Base64 on one line.

    Spark's ``base64`` may break its output with CRLF every 76 characters depending on the session,
    so the line breaks are removed here; the caller owns the session settings.
    """
    return F.replace(F.base64(data), F.lit("\r\n"), F.lit(""))


def base64_of_text(text: Column) -> Column:
    """One-line Base64 of a text column's UTF-8 bytes.  Reversible by anyone: not encryption."""
    return one_line_base64(utf8_bytes(text))


def length_prefix(data: Column) -> Column:
    """4-byte unsigned big-endian length of a binary column."""
    return F.unhex(F.lpad(F.hex(F.length(data)), 8, "0"))


def envelope_bytes(wrapped_key: Column, iv_and_ciphertext: Column, prefix: Column | None = None) -> Column:
    """Concatenate the length prefix, the wrapped key and the IV-plus-ciphertext block.

    ``prefix`` may supply the 4-byte length when it is known without evaluating the wrap twice.
    """
    return F.concat(length_prefix(wrapped_key) if prefix is None else prefix, wrapped_key, iv_and_ciphertext)


def gcm_wrapped_length_prefix(data_key: Column) -> Column:
    """Length prefix of a GCM wrap, known from the data key alone: nonce + key bytes + tag."""
    return F.unhex(F.lpad(F.hex(F.octet_length(data_key) + (GCM_NONCE_BYTES + GCM_TAG_BYTES)), 8, "0"))


def cbc_encrypt(plain: Column, data_key: Column) -> Column:
    """AES-256-CBC with PKCS#7 padding under a fresh random IV; returns IV followed by ciphertext."""
    return F.aes_encrypt(plain, data_key, F.lit("CBC"), F.lit("PKCS"))


def gcm_wrap(data_key: Column, master_key: Column) -> Column:
    """Wrap a data key with AES-256-GCM: 12-byte nonce, ciphertext, 16-byte tag."""
    return F.aes_encrypt(data_key, master_key, F.lit("GCM"))


def gcm_unwrap(wrapped_key: Column, master_key: Column) -> Column:
    """Open a GCM-wrapped data key; NULL when the tag does not verify under the master key."""
    return F.try_aes_decrypt(wrapped_key, master_key, F.lit("GCM"))


def cbc_decrypt(iv_and_ciphertext: Column, data_key: Column) -> Column:
    """Open an IV-plus-CBC-ciphertext block; NULL on bad padding or a bad key length."""
    return F.try_aes_decrypt(iv_and_ciphertext, data_key, F.lit("CBC"), F.lit("PKCS"))


def is_strict_base64(text: Column) -> Column:
    """True when the text is padded standard Base64 with no white space; NULL for NULL."""
    return text.rlike(STRICT_BASE64_PATTERN) & ((F.length(text) % 4) == 0)


def strict_base64_decode(text: Column) -> Column:
    """The decoded bytes of strict Base64 text, else NULL (never raises)."""
    return F.when(is_strict_base64(text), F.try_to_binary(text, F.lit("base64")))


def wrapped_length(decoded: Column) -> Column:
    """W, the unsigned big-endian length prefix of decoded envelope bytes (needs at least 4 bytes)."""
    return F.when(
        F.octet_length(decoded) >= LENGTH_PREFIX_BYTES,
        F.conv(F.hex(F.substring(decoded, 1, LENGTH_PREFIX_BYTES)), 16, 10).cast("bigint"),
    )


def cipher_length(decoded: Column, w: Column) -> Column:
    """len(b) - 20 - W: the ciphertext bytes after the length prefix, wrapped key and IV."""
    return F.octet_length(decoded).cast("bigint") - (LENGTH_PREFIX_BYTES + IV_BYTES) - w


def is_well_formed(decoded: Column, w: Column) -> Column:
    """W > 0 and the remaining ciphertext is a positive multiple of the block size."""
    c = cipher_length(decoded, w)
    return (w > 0) & (c > 0) & ((c % BLOCK_BYTES) == 0)


def wrapped_key_part(decoded: Column, w: Column) -> Column:
    """The W wrapped-key bytes of a well-formed envelope."""
    return F.substring(decoded, F.lit(LENGTH_PREFIX_BYTES + 1), w.cast("int"))


def iv_part(decoded: Column, w: Column) -> Column:
    """The 16-byte IV of a well-formed envelope."""
    return F.substring(decoded, (w + LENGTH_PREFIX_BYTES + 1).cast("int"), F.lit(IV_BYTES))


def iv_and_ciphertext_part(decoded: Column, w: Column) -> Column:
    """IV followed by ciphertext, the block that ``aes_decrypt`` in CBC mode expects."""
    return F.substring(decoded, (w + LENGTH_PREFIX_BYTES + 1).cast("int"), F.octet_length(decoded))


def cipher_bytes_for(plain_bytes: Column) -> Column:
    """Ciphertext length for n plaintext bytes under PKCS#7: 16 * (floor(n / 16) + 1)."""
    return (F.floor(plain_bytes / BLOCK_BYTES) + 1) * BLOCK_BYTES


def envelope_chars_for(plain_bytes: Column, wrapped_bytes: Column) -> Column:
    """Characters of the Base64 envelope: 4 * ceil((20 + W + C) / 3)."""
    total = wrapped_bytes + (LENGTH_PREFIX_BYTES + IV_BYTES) + cipher_bytes_for(plain_bytes)
    return (F.ceil(total / 3) * 4).cast("bigint")
