"""Date parsing that never throws under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHAPES = {
    "dd/MM/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def parse_date(c: Column | str, fmt: str = "dd/MM/yyyy") -> Column:
    """Text to ``DATE``; an invalid calendar date (``31/02/2020``) or a text
    in another layout gives NULL. The shape check keeps lenient parses such
    as one-digit days out."""
    c = F.col(c) if isinstance(c, str) else c
    parsed = F.try_to_date(c, fmt)
    shape = _SHAPES.get(fmt)
    return F.when(c.rlike(shape), parsed) if shape else parsed
