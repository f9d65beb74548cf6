"""Portable, partition-independent bucketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_bucket(key: Column | str, seed: int = 42, buckets: int = 100) -> Column:
    """Bucket in ``[0, buckets)`` from the first eight hex digits of
    ``md5("<seed>|<key>")``. It depends only on the key, so a split built on
    it never changes with partitioning and every row of one key lands on the
    same side."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}|"), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(buckets)).cast("int")
