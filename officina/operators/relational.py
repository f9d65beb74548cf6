"""Generic projections, filters and joins that compose with
``DataFrame.transform``. All predicates are native Column expressions so
Catalyst can merge them and push them into the scan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def project(df: DataFrame, *cols: str, **aliases: str) -> DataFrame:
    """Selects ``cols`` as they are and ``aliases`` as ``new=old``."""
    return df.select(*cols, *[F.col(old).alias(new) for new, old in aliases.items()])


def rename(df: DataFrame, names: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Renames by position (a sequence of all new names) or by name (a mapping
    old -> new)."""
    if isinstance(names, Mapping):
        return df.withColumnsRenamed(dict(names))
    return df.toDF(*names)


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    return df.drop(*cols)


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Keeps the rows where ``condition`` is true, testing it after the
    projection that computes its inputs. A plain ``where`` on computed
    columns is pushed below that projection and the optimizer substitutes the
    computing expressions into the test, re-running them (a decode, a split,
    regular expressions) once per reference; rows drawn from a 0-or-1 element
    array by a generator are filtered where they are."""
    return df.select(F.inline(F.when(condition, F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns])))))


def filter_equals(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """AND of exact equalities; case, accents and spaces must match."""
    preds = [F.col(c) == F.lit(v) for c, v in conditions.items()]
    return df.where(reduce(lambda a, b: a & b, preds)) if preds else df


def require_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drops rows missing any of ``cols``."""
    preds = [F.col(c).isNotNull() for c in cols]
    return df.where(reduce(lambda a, b: a & b, preds)) if preds else df


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drops rows with NULL (or NaN) in any column of ``subset`` (all by default)."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def filter_non_negative(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keeps rows whose amounts are each NULL or >= 0."""
    preds = [F.col(c).isNull() | (F.col(c) >= 0) for c in cols]
    return df.where(reduce(lambda a, b: a & b, preds)) if preds else df


def contains_any(cols: Sequence[str], keywords: Sequence[str]) -> Column:
    """True when any column contains any keyword (case-sensitive substring).
    A NULL column makes the result NULL unless some other test is true."""
    tests = [F.col(c).contains(k) for c in cols for k in keywords]
    return reduce(lambda a, b: a | b, tests)


def exclude_keywords(df: DataFrame, cols: Sequence[str], keywords: Sequence[str],
                     keep_nulls: bool = False) -> DataFrame:
    """Drops rows where any of ``cols`` contains any keyword. With
    ``keep_nulls=False`` a NULL in a tested column drops the row too, as SQL's
    three-valued ``NOT (... LIKE ...)`` does."""
    hit = contains_any(cols, keywords)
    if keep_nulls:
        hit = F.coalesce(hit, F.lit(False))
    return df.where(~hit)


def filter_members(df: DataFrame, allowed: Mapping[str, Sequence[object]]) -> DataFrame:
    """Keeps rows whose column values each lie in their own list; the lists
    are tested independently, not as pairs."""
    preds = [F.col(c).isin(list(values)) for c, values in allowed.items()]
    return df.where(reduce(lambda a, b: a & b, preds)) if preds else df


def join_on(left: DataFrame, right: DataFrame, key: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join keeping one copy of the key. NULL keys never match and
    duplicates on either side multiply. No strategy is forced: adaptive
    execution turns a side into a broadcast only once its measured size is
    under the broadcast threshold, and splits skewed partitions otherwise."""
    return left.join(right, key if isinstance(key, str) else list(key), how)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str | Column] | None = None,
            rank_col: str | None = None) -> DataFrame:
    """First ``n`` rows; with ``order_by`` the choice is deterministic and
    ``rank_col`` numbers them from 1. The top-n runs as a per-partition
    top-n followed by a final merge of at most n rows per partition."""
    if order_by is None:
        return df.limit(n)
    ordered = [F.col(c) if isinstance(c, str) else c for c in order_by]
    top = df.orderBy(*ordered).limit(n)
    if rank_col is None:
        return top
    # The limited frame holds at most n rows, so a global window is cheap.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*ordered)).cast("int"))
