"""Column-level privacy: authenticated encryption and masking of personal data.

Everything here is a built-in Spark expression (``aes_encrypt``,
``aes_decrypt``, ``left``/``right``/``concat``), so the work stays inside
whole-stage codegen on the executors.

Keys appear in no query plan, event log or message: the key is the only cell
of a one-row table, and expressions read it through a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpile.functions.columns import resolve_column

VALID_KEY_BYTES = (16, 24, 32)

# Replacement texts of the masking rule.
MASK_MIDDLE = "*****"
MASK_SHORT = "****"


def _key_bytes(key: bytes | bytearray | str) -> bytes:
    raw = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    if len(raw) not in VALID_KEY_BYTES:
        raise ValueError(
            f"encryption key must be 16, 24 or 32 bytes long, got {len(raw)} bytes"
        )
    return raw


def _key_column(spark: SparkSession, key: bytes) -> Column:
    """The key as a column whose value no plan shows."""
    return spark.createDataFrame([(bytearray(key),)], "k binary").select("k").scalar()


def _target(df: DataFrame, column_name: str, ignore_missing: bool) -> str | None:
    actual = resolve_column(df, column_name)
    if actual is None and not ignore_missing:
        raise ValueError(f"column {column_name!r} not found; columns are {df.columns}")
    return actual


def _col(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def _replace(df: DataFrame, actual: str, expr: Column) -> DataFrame:
    return df.select(*[expr.alias(c) if c == actual else _col(c) for c in df.columns])


def encrypt_column(
    df: DataFrame,
    column_name: str,
    key: bytes | bytearray | str,
    ignore_missing: bool = False,
) -> DataFrame:
    """Replace a column with AES-GCM ciphertext (binary): 12-byte nonce, ciphertext, 16-byte tag.

    NULL stays NULL. Non-binary values are encrypted as the UTF-8 bytes of
    their text form. The nonce is random, so equal inputs give different
    outputs and the result cannot be joined or grouped on.
    """
    raw = _key_bytes(key)
    actual = _target(df, column_name, ignore_missing)
    if actual is None:
        return df
    value = _col(actual)
    if not isinstance(df.schema[actual].dataType, T.BinaryType):
        value = value.cast("string").cast("binary")
    return _replace(df, actual, F.aes_encrypt(value, _key_column(df.sparkSession, raw), F.lit("GCM")))


def decrypt_column(
    df: DataFrame,
    column_name: str,
    key: bytes | bytearray | str,
    ignore_missing: bool = False,
    as_type: T.DataType | str | None = None,
) -> DataFrame:
    """Inverse of :func:`encrypt_column`; the result is binary unless ``as_type`` is given.

    A wrong key fails the job (the GCM tag does not verify) instead of
    returning data.
    """
    raw = _key_bytes(key)
    actual = _target(df, column_name, ignore_missing)
    if actual is None:
        return df
    plain = F.aes_decrypt(_col(actual), _key_column(df.sparkSession, raw), F.lit("GCM"))
    if as_type is not None:
        plain = plain.cast("string").cast(as_type) if as_type != "binary" else plain
    return _replace(df, actual, plain)


def mask_value(value: Column) -> Column:
    """More than 3 characters: first two, five asterisks, last one; otherwise four asterisks.

    NULL and empty text also mask to four asterisks. Length counts Unicode
    characters and padding spaces are kept.
    """
    text = value.cast("string")
    return (
        F.when(
            F.length(text) > 3,
            F.concat(F.left(text, F.lit(2)), F.lit(MASK_MIDDLE), F.right(text, F.lit(1))),
        )
        .otherwise(F.lit(MASK_SHORT))
    )


def mask_pii(
    df: DataFrame, columns: Iterable[str], ignore_missing: bool = False
) -> DataFrame:
    """Mask each listed column with :func:`mask_value`; all other columns pass through."""
    targets = {}
    for name in columns:
        actual = _target(df, name, ignore_missing)
        if actual is not None:
            targets[actual] = mask_value(_col(actual))
    return df.select(*[targets[c].alias(c) if c in targets else _col(c) for c in df.columns])
