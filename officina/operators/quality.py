"""Audits of cleaning rules: first-failure tagging, funnels, rejected keys and
row differences. Each audit is a single pass over the tagged rows instead of
one diff per rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAILED_RULE = "failed_rule"
FAILED_STEP = "failed_step"


def tag_first_failure(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Adds ``failed_rule`` (name of the first rule whose ``passes`` test is
    not true, or NULL) and ``failed_step`` (its 1-based position). Applying
    the rules as successive filters keeps exactly the rows with NULL tags."""
    name = step = None
    for i, (rule, passes) in enumerate(rules, start=1):
        failed = ~F.coalesce(passes, F.lit(False))
        name = F.when(failed, F.lit(rule)) if name is None else name.when(failed, F.lit(rule))
        step = F.when(failed, F.lit(i)) if step is None else step.when(failed, F.lit(i))
    return df.withColumns({FAILED_RULE: name, FAILED_STEP: step})


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def filter_funnel(tagged: DataFrame, rule_names: Sequence[str], first_step: str = "read") -> DataFrame:
    """Rows left after each successive rule, from rows tagged by
    :func:`tag_first_failure`. One aggregation computes every step."""
    n = len(rule_names)
    survivors = [F.count(F.lit(1)).alias("s0")]
    for k in range(1, n + 1):
        left = F.col(FAILED_STEP).isNull() | (F.col(FAILED_STEP) > k)
        survivors.append(F.count_if(left).alias(f"s{k}"))
    counts = tagged.agg(*survivors)
    names = [first_step, *rule_names]
    stack = ", ".join(f"{i}, '{name}', s{i}, {'CAST(0 AS BIGINT)' if i == 0 else f's{i - 1} - s{i}'}"
                      for i, name in enumerate(names))
    return counts.selectExpr(f"stack({n + 1}, {stack}) as (step_no, rule, rows_left, rows_removed)") \
        .select(F.col("step_no").cast("int"), "rule", F.col("rows_left").cast("long"),
                F.col("rows_removed").cast("long"))


def rejected_keys(tagged: DataFrame, keys: Sequence[str], rule_names: Sequence[str]) -> DataFrame:
    """For each rule, the distinct key tuples it removed that survive on no
    other row entering it. A tuple is reported for rule r exactly when r is
    the largest failing step among its rows and none of its rows survived,
    so one grouping by the keys answers every rule (NULL keys group together,
    matching EXCEPT semantics)."""
    never = len(rule_names) + 1
    last = tagged.groupBy(*keys).agg(F.max(F.coalesce(F.col(FAILED_STEP), F.lit(never))).alias("_last"))
    names = F.element_at(F.array(*[F.lit(r) for r in rule_names]), F.col("_last"))
    return last.where(F.col("_last") < never).select(names.alias("rule"), *keys)


def row_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows of ``before`` absent from ``after`` (EXCEPT DISTINCT;
    NULLs compare equal). Column types must already match."""
    if [f.dataType for f in before.schema] != [f.dataType for f in after.schema]:
        raise TypeError("row_difference needs identical column types on both sides")
    return before.subtract(after)


def duplicate_rows(df: DataFrame, cols: Sequence[str] | None = None, count_col: str = "copies") -> DataFrame:
    """Distinct rows occurring at least twice, with their multiplicity; NULLs
    group together. The count is combined map-side before the shuffle."""
    cols = list(cols) if cols else df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) >= 2)
