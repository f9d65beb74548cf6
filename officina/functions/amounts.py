"""Money parsing and arithmetic.

Amounts are parsed to ``DECIMAL`` and added as decimals so that rounding is
exact half-up; only the final value is turned into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

# 30 digits before the point, and a sum of two still fits; extra fractional digits round half-up.
AMOUNT_TYPE = DecimalType(37, 7)

# A plain decimal number once commas became dots: optional minus, digits,
# optional dot followed by digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_comma(c: Column | str) -> Column:
    """``"12,5"`` -> 12.5 as a decimal. Every comma becomes a dot first, so
    ``"1,234,56"`` is not a number; NULL and junk give NULL."""
    text = F.regexp_replace(_col(c), ",", ".")
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(AMOUNT_TYPE))


def parse_plain_decimal(c: Column | str, data_type: DataType) -> Column:
    """A field that is a plain decimal number with a point, as ``data_type``;
    NULL for decimal commas, exponents, spaces and anything else."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(data_type))


def parse_amount(c: Column | str, missing: float | None = 0, invalid: float | None = None) -> Column:
    """Like :func:`parse_decimal_comma`, but a missing (NULL) field becomes
    ``missing`` and an unparseable one ``invalid``."""
    c = _col(c)
    parsed = parse_decimal_comma(c)
    missing_value = F.lit(None).cast(AMOUNT_TYPE) if missing is None else F.lit(missing).cast(AMOUNT_TYPE)
    if invalid is not None:
        parsed = F.coalesce(parsed, F.lit(invalid).cast(AMOUNT_TYPE))
    return F.when(c.isNull(), missing_value).otherwise(parsed)


def null_if_negative(c: Column | str) -> Column:
    """Negative amounts become NULL; NULL stays NULL."""
    c = _col(c)
    return F.when(c >= 0, c)


def total_price(base: Column | str, tax: Column | str) -> Column:
    """Unrounded ``base + tax``; NULL when either side is NULL."""
    return _col(base) + _col(tax)


def corrected_price(
    base: Column | str,
    tax: Column | str,
    fallback: Column | str | None = None,
    scale: int = 2,
) -> Column:
    """``base + tax`` rounded half-up to ``scale`` decimals when both are
    strictly positive; otherwise ``fallback`` (NULL by default)."""
    base, tax = _col(base), _col(tax)
    value = F.when((base > 0) & (tax > 0), F.round(base + tax, scale))
    if fallback is not None:
        value = value.otherwise(_col(fallback))
    return value


def strip_percent(c: Column | str) -> Column:
    """Removes every ``%``; nothing is trimmed, so ``"30 %"`` gives ``"30 "``."""
    return F.regexp_replace(_col(c), "%", "")
