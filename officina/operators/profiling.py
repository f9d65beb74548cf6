"""Feature/label profiling: pairs, ambiguity, majority-class baselines and
candidate selection. All are two-level aggregations that combine map-side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_pairs(df: DataFrame, feature: str, label: str) -> DataFrame:
    return df.select(feature, label).distinct()


def pair_counts(df: DataFrame, feature: str, label: str, entity: str | None = None) -> DataFrame:
    """Rows per (feature, label) pair, counted before any deduplication, and
    optionally the distinct ``entity`` values among them."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if entity:
        aggs.append(F.count_distinct(entity).alias("packages"))
    return df.groupBy(feature, label).agg(*aggs)


def _majority(counts: DataFrame, feature: str, label: str, rows: str = "rows") -> Column:
    """Struct (rows, -label) whose max picks the most frequent label, ties to
    the smallest label."""
    return F.max(F.struct(F.col(rows), (-F.col(label)).alias("neg")))


def majority_by_feature(df: DataFrame, feature: str, label: str) -> DataFrame:
    """Per feature value: rows, distinct labels, majority label (ties to the
    smallest) and its row count."""
    counts = df.groupBy(feature, label).agg(F.count(F.lit(1)).alias("rows"))
    best = _majority(counts, feature, label)
    return counts.groupBy(feature).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("classes"), best.alias("_best")
    ).select(feature, "rows", "classes", (-F.col("_best.neg")).alias("majority_class"),
             F.col("_best.rows").alias("majority_rows"))


def ambiguous_features(df: DataFrame, feature: str, label: str) -> DataFrame:
    """Feature values seen with several labels: the error no model on this
    feature alone can remove."""
    m = majority_by_feature(df, feature, label).where(F.col("classes") >= 2)
    minority = F.col("rows") - F.col("majority_rows")
    return m.select(feature, F.col("classes").cast("long"), F.col("rows").cast("long"),
                    F.col("majority_class").cast("long"), F.col("majority_rows").cast("long"),
                    minority.cast("long").alias("minority_rows"), (minority / F.col("rows")).alias("min_error_share"))


def safe_candidates(df: DataFrame, feature: str, label: str, features: Sequence[object],
                    labels: Sequence[object]) -> DataFrame:
    """Pairs (s, c) that can join an experiment selecting ``features`` and
    ``labels`` without adding ambiguity: s is new and occurs with exactly one
    label c in the whole table, and c is either selected or linked to no
    selected feature. ``rows`` is the pair's number of rows."""
    counts = df.groupBy(feature, label).agg(F.count(F.lit(1)).alias("rows"))
    single = counts.groupBy(feature).agg(F.count(F.lit(1)).alias("_labels"), F.min(label).alias(label),
                                         F.sum("rows").alias("rows")).where(F.col("_labels") == 1)
    linked = counts.where(F.col(feature).isin(list(features))).select(label).distinct() \
        .withColumn("_linked", F.lit(True))
    new = single.where(~F.col(feature).isin(list(features)))
    return new.join(linked, label, "left").where(F.col(label).isin(list(labels)) | F.col("_linked").isNull()) \
        .select(feature, label, "rows")


def majority_rule(train: DataFrame, feature: str, label: str) -> DataFrame:
    """Baseline predictor fitted on ``train``: each feature value's majority
    label (ties to the smallest) with its row counts."""
    m = majority_by_feature(train, feature, label)
    return m.select(feature, F.col("rows").alias("train_rows"), F.col("majority_class").alias("predicted_class"),
                    "majority_rows")


def score_with_rule(rows: DataFrame, rule: DataFrame, feature: str, label: str) -> DataFrame:
    """Adds ``predicted_class`` and ``correct``; a feature value without a
    prediction counts as wrong. The rule has one row per feature value, so
    the join never multiplies rows."""
    scored = rows.join(rule.select(feature, "predicted_class"), feature, "left")
    return scored.withColumn("correct", F.coalesce(F.col(label) == F.col("predicted_class"), F.lit(False)))
