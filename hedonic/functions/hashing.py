"""Repeatable bucket numbers for splitting rows by key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(salt: str, key: Column, buckets: int = 100) -> Column:
    """Bucket 0..buckets-1 from the first 8 hex digits of md5(salt || key).

    Depends only on the key, so rows with the same key always share a bucket,
    whatever the partitioning, order or engine. DuckDB computes the same value
    as ``CAST(concat('0x', substr(md5(salt || key), 1, 8)) AS BIGINT) % 100``.
    """
    prefix = F.substring(F.md5(F.concat(F.lit(salt), key.cast("string"))), 1, 8)
    return (F.conv(prefix, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")
