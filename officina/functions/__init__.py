"""Column-level functions: each returns a ``pyspark.sql.Column`` built from
built-in Spark expressions, so everything stays inside whole-stage codegen."""

from officina.functions.amounts import (
    corrected_price,
    null_if_negative,
    parse_amount,
    parse_decimal_comma,
    strip_percent,
    total_price,
)
from officina.functions.dates import parse_date
from officina.functions.ids import digits_fitting, extract_id
from officina.functions.text import decode_windows_1252, strip_line_break
from officina.functions.hashing import split_bucket

__all__ = [
    "corrected_price",
    "decode_windows_1252",
    "digits_fitting",
    "extract_id",
    "null_if_negative",
    "parse_amount",
    "parse_date",
    "parse_decimal_comma",
    "split_bucket",
    "strip_line_break",
    "strip_percent",
    "total_price",
]
