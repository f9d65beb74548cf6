"""Keeping the newest row per key across releases, and versioned history.

"Newest" is decided by an ordering tuple compared field by field. Taking the
maximum of a struct whose leading fields are that tuple is an ordinary
aggregate, so it combines map-side and a key with many rows never gathers
them in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple."""
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]) \
        .select(*df.columns)


def version_ranges(versions: DataFrame, key: str, version: str, valid_from: str = "valid_from",
                   valid_to: str = "valid_to", current: str = "is_current") -> DataFrame:
    """Adds validity ranges to one row per (key, version): a version is valid
    until the key's next version, and current when there is none. The window
    holds one row per version of one key, so it stays small per key."""
    nxt = F.lead(version).over(Window.partitionBy(key).orderBy(version))
    return versions.withColumn(valid_to, nxt).withColumn(current, F.col(valid_to).isNull()) \
        .withColumnRenamed(version, valid_from)


def changes(versions: DataFrame, key: str, version: str, value: str) -> DataFrame:
    """Versions whose ``value`` differs (NULL-safe) from the key's previous
    version, with both values and the difference."""
    w = Window.partitionBy(key).orderBy(version)
    prev = versions.select(key, version, F.lag(version).over(w).alias("previous_" + version),
                           F.lag(value).over(w).alias("_old"), F.col(value).alias("_new"))
    changed = prev.where(F.col("previous_" + version).isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new")))
    return changed.select(key, version, "previous_" + version, F.col("_old").alias("old_price"),
                          F.col("_new").alias("new_price"), (F.col("_new") - F.col("_old")).alias("change"))
