"""Words and small column helpers that the corpus operators share.

A word is a maximal run of characters other than the space and the control
characters from tab to carriage return. ``bytes.split()`` cuts UTF-8 text at
the same places, so Python and SQL code agree on every text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]"


def text_or_empty(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text, in order; none for an empty text."""
    return F.array_remove(F.split(text, SPACE_PATTERN + "+"), "")


def n_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body``
    (or a lambda within it) refers to it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def window_hashes(items: Column, width: int) -> Column:
    """One 64-bit hash for each run of ``width`` items, in order. An array
    with fewer items counts as one run; an empty one has none."""
    def hashes(xs: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(xs) - width, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(xs, i + k) for k in range(width)]))

    return bound(items, lambda xs: F.when(F.size(xs) > 0, hashes(xs)).otherwise(F.array().cast("array<bigint>")))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """The documents that ``labels`` marks, with their mark as ``label``.

    At most ``max_rows`` of them, chosen by a hash of the id, so that the
    choice depends neither on order nor on partitions. The chosen ids are
    broadcast: ``max_rows`` bounds them.
    """
    marked = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias(label))
    share = min(1.0, 1.2 * max_rows / max(marked.count(), 1))
    order = F.xxhash64("doc_id", F.lit("sample"))
    chosen = marked.where(F.pmod(order, F.lit(1_000_000)) < share * 1_000_000).orderBy(order, "doc_id").limit(max_rows)
    return documents.drop(label).join(F.broadcast(chosen), "doc_id")
