"""Identifier extraction and validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType


def extract_id(c: Column | str, min_digits: int = 7, max_digits: int = 13) -> Column:
    """First run of ``min_digits`` to ``max_digits`` consecutive digits as a
    long. A longer run is cut to its first ``max_digits`` digits; no run gives
    NULL. Different IRIs carrying the same digits therefore share an id."""
    c = F.col(c) if isinstance(c, str) else c
    found = F.regexp_extract(c, f"[0-9]{{{min_digits},{max_digits}}}", 0)
    return F.when(found != "", found.try_cast(LongType()))


def digits_fitting(c: Column | str, data_type: DataType = IntegerType()) -> Column:
    """The value of a field made only of ASCII digits, when it fits
    ``data_type``; NULL for anything else (signs, letters, spaces, overflow)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast(data_type))
