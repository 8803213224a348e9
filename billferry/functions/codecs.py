"""Decode binary columns: CP1251 text and AES-encrypted passwords."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from billferry.functions.text import ColumnOrName, as_column

_NON_ASCII_BYTES = bytes(range(128, 256))
_AES_KEY_BYTES = 16


def from_cp1251(encoded: ColumnOrName) -> Column:
    """Decode CP1251 bytes from a binary or string column. The undefined byte 0x98 becomes U+FFFD.

    Spark supports this charset only with a legacy setting, so the bytes are decoded as Latin-1, which
    maps each byte to one character, and the non-ASCII characters are then translated.
    """
    latin1_text = F.decode(as_column(encoded).cast("binary"), "ISO-8859-1")
    return F.translate(
        latin1_text,
        _NON_ASCII_BYTES.decode("latin-1"),
        _NON_ASCII_BYTES.decode("cp1251", "replace"),
    )


def derive_mysql_aes_key(passphrase: str) -> bytes:
    """Derive an AES-128 key from a passphrase the way MySQL does: XOR byte i into position i mod 16."""
    key = bytearray(_AES_KEY_BYTES)
    for index, byte in enumerate(passphrase.encode()):
        key[index % _AES_KEY_BYTES] ^= byte
    return bytes(key)


def build_key_subquery(spark: SparkSession, passphrase: str) -> Column:
    """Return the derived key as a scalar subquery. A literal would leak into query plans and event logs."""
    return spark.createDataFrame(
        pa.table({"key": [derive_mysql_aes_key(passphrase)]})
    ).scalar()


def decrypt_text(ciphertext: ColumnOrName, key: Column) -> Column:
    """Decrypt AES-128-ECB with PKCS#7 padding. Return null if the value is empty, corrupt or not UTF-8."""
    size = F.length(ciphertext)
    block_aligned = F.when(
        (size > 0) & (size % _AES_KEY_BYTES == 0), as_column(ciphertext)
    )
    plaintext = F.try_aes_decrypt(block_aligned, key, F.lit("ECB"), F.lit("PKCS"))
    return F.try_validate_utf8(plaintext.cast("string"))
