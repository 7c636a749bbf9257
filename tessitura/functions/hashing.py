"""Stable hash buckets for reproducible train/test splits, and digests to compare rows by.

A row's bucket depends only on its key and a seed, never on partitioning, row
order or which other rows exist: the first eight hex digits of
``md5('<seed>:<key>')`` read as an unsigned number, modulo the bucket count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_bucket(key: Column | str, seed: int, buckets: int = 100) -> Column:
    """Bucket 0..buckets-1 of a key for a seed, stable across runs and partitionings."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def text_hash(text: Column | str) -> Column:
    """64-bit hash of a text for distinct-count sketches, which would leave out the empty text; null stays null."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.isNotNull(), F.xxhash64(t))


def row_digest(df: DataFrame, *columns: str) -> Column:
    """SHA-256 of plain columns (text, numbers, times), to compare wide rows without shuffling them.

    Equal rows have equal digests: nulls equal each other, as do NaNs and the two zeros.
    """
    kinds = dict(df.dtypes)
    # Adding zero makes the two zeros equal. The lengths keep neighbouring values apart, and tell null from any text.
    texts = [(F.col(c) + F.lit(0.0) if kinds[c] == "double" else F.col(c)).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)
