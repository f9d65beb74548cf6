"""The two price-list cleaning policies and the active-catalogue narrowing.

Both policies are column expressions over an already typed scan; rule order,
column names and status values are arguments (see ``officina.plans.spec``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from officina.functions.amounts import corrected_price, null_if_negative, parse_amount, parse_decimal_comma, strip_percent
from officina.operators.quality import FAILED_RULE, FAILED_STEP, tag_first_failure
from officina.operators.relational import drop_incomplete, filter_equals, where_computed


def audit_tagged(typed: DataFrame, key_rules: Sequence[tuple[str, str]],
                 amount_rules: Sequence[tuple[str, str]], base: str = "prix_de_base", tax: str = "taxe",
                 final: str = "prix_final") -> DataFrame:
    """Audited policy as tags: every typed row with its amounts parsed
    (missing -> 0, junk -> NULL) and the first rule it fails. Key rules fail
    on a NULL key; amount rules fail on a negative amount, NULL passing. The
    final price is rebuilt afterwards as rounded base + tax when both are
    positive, else NULL."""
    amounts = {c: parse_amount(F.col(c), missing=0) for _, c in amount_rules}
    parsed = typed.withColumns(amounts)
    rules = [(name, F.col(c).isNotNull()) for name, c in key_rules]
    rules += [(name, F.col(c).isNull() | (F.col(c) >= 0)) for name, c in amount_rules]
    tagged = tag_first_failure(parsed, rules)
    return tagged.withColumn(final, corrected_price(base, tax))


def rule_names(key_rules: Sequence[tuple[str, str]], amount_rules: Sequence[tuple[str, str]]) -> list[str]:
    return [n for n, _ in key_rules] + [n for n, _ in amount_rules]


def amounts_as_double(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in cols})


def clean_audited(typed: DataFrame, key_rules: Sequence[tuple[str, str]],
                  amount_rules: Sequence[tuple[str, str]], **names: str) -> tuple[DataFrame, DataFrame]:
    """Returns (clean rows, tagged rejects). Clean rows keep the typed
    columns with parsed amounts as doubles; rejects keep every column plus
    ``failed_rule``."""
    tagged = audit_tagged(typed, key_rules, amount_rules, **names)
    amount_cols = [c for _, c in amount_rules]
    clean = amounts_as_double(where_computed(tagged, F.col(FAILED_STEP).isNull()), amount_cols).select(*typed.columns)
    rejects = where_computed(tagged, F.col(FAILED_STEP).isNotNull())
    return clean, rejects


def strict_amounts(typed: DataFrame, base: str = "prix_de_base", tax: str = "taxe",
                   final: str = "prix_final", recompute: bool = True) -> DataFrame:
    """Amounts parsed with NULL kept NULL; with ``recompute`` the final price
    becomes the unrounded base + tax."""
    parsed = typed.withColumns({c: parse_decimal_comma(F.col(c)) for c in (base, tax, final)})
    if recompute:
        parsed = parsed.withColumn(final, F.col(base) + F.col(tax))
    return parsed


def clean_strict(typed: DataFrame, subset: Sequence[str] | None = None, base: str = "prix_de_base",
                 tax: str = "taxe", final: str = "prix_final") -> DataFrame:
    """Strict policy: recompute the final price, turn negative amounts into
    NULL, then keep only rows without any NULL (in ``subset`` if given)."""
    parsed = strict_amounts(typed, base, tax, final)
    parsed = parsed.withColumns({c: null_if_negative(c) for c in (base, tax, final)})
    cols = list(subset) if subset else parsed.columns
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    return amounts_as_double(where_computed(parsed, complete), [base, tax, final])


def active_catalogue(clean: DataFrame, status: Mapping[str, str], drop: Sequence[str] = ("prix_de_base", "taxe"),
                     rate: str = "taux_de_remboursement") -> DataFrame:
    """Rows whose status columns equal ``status`` exactly, without the
    ``drop`` columns and with every '%' removed from ``rate``."""
    narrowed = filter_equals(clean.drop(*drop), status)
    return narrowed.withColumn(rate, strip_percent(rate))


__all__ = [
    "FAILED_RULE",
    "active_catalogue",
    "audit_tagged",
    "clean_audited",
    "clean_strict",
    "rule_names",
    "strict_amounts",
]
