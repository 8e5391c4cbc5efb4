"""Authenticated encryption of files and columns with AES-256-GCM.

An encrypted value consists of a random 12-byte nonce, the ciphertext and a 16-byte tag.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    lit,
    octet_length,
    try_aes_decrypt,
    when,
)

from loadbay.errors import LoadbayError
from loadbay.functions.columns import as_column

KEY_BYTES = 32
OVERHEAD_BYTES = 28
# Each value is encrypted and authenticated as a whole, and a Spark row must be under 2 GiB.
MAX_SEALED_BYTES = 2**31 - 2**20


@dataclass(frozen=True)
class EncryptionKey:
    """A secret key that is hidden from ``repr`` output, query plans and event logs."""

    secret: bytes = field(repr=False)

    def __post_init__(self) -> None:
        if len(self.secret) != KEY_BYTES:
            raise ValueError(
                f"a sealing key has {KEY_BYTES} bytes, not {len(self.secret)}"
            )

    def column(self, spark: SparkSession) -> Column:
        """Return the key as a scalar subquery, since a literal would leak into query plans."""
        return spark.createDataFrame(pa.table({"secret": [self.secret]})).scalar()


def require_encryptable_size(size_bytes: int, label: str = "a file") -> None:
    """Fail the job if the input is too large to encrypt. It is valid, so it is not quarantined."""
    if size_bytes > MAX_SEALED_BYTES:
        raise LoadbayError(
            f"{label} has {size_bytes} bytes; a seal holds {MAX_SEALED_BYTES}"
        )


def seal(content: str | Column, key: Column) -> Column:
    """Encrypt and authenticate bytes. Identical plaintexts produce different ciphertexts."""
    return aes_encrypt(as_column(content), key, lit("GCM"))


def try_decrypt(sealed: str | Column, key: Column) -> Column:
    """Decrypt bytes, returning null if truncated, tampered with or encrypted with another key."""
    sealed = as_column(sealed)
    has_min_length = octet_length(sealed) >= OVERHEAD_BYTES
    return when(has_min_length, try_aes_decrypt(sealed, key, lit("GCM")))


def seal_columns(
    rows: DataFrame, names: Sequence[str], key: EncryptionKey
) -> DataFrame:
    """Replace string columns with their encrypted UTF-8 bytes, preserving nulls."""
    key_col = key.column(rows.sparkSession)
    return rows.withColumns(
        {name: seal(as_column(name).cast("binary"), key_col) for name in names}
    )


def decrypt_columns(
    rows: DataFrame, names: Sequence[str], key: EncryptionKey
) -> DataFrame:
    """Decrypt :func:`seal_columns` output. A wrong key fails the job instead of returning nulls."""
    key_col = key.column(rows.sparkSession)
    return rows.withColumns(
        {
            name: aes_decrypt(as_column(name), key_col, lit("GCM")).cast("string")
            for name in names
        }
    )
