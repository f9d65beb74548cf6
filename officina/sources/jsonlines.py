"""JSON Lines parsing with explicit handling of bad lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from officina.functions.ids import digits_fitting
from officina.operators.relational import where_computed

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_id_lines(lines: DataFrame, fields: Mapping[str, str], line_col: str = "line") -> DataFrame:
    """One row per line holding a complete, valid JSON object; other lines give
    no row. ``fields`` maps a JSON field to an output column holding its value
    as a long when it is a JSON integer or a string of ASCII digits, else
    NULL. Extra fields, key order and spacing do not matter.

    The parser stops at the end of a value and doesn't look at what follows.
    So each line is parsed twice, as the only element of a list and as the only
    field of an object: what could close the one is an error in the other."""
    texts = StructType([StructField(f, StringType()) for f in fields])
    numbers = StructType([StructField(f, LongType()) for f in fields])
    line = F.col(line_col)
    parsed = lines.select(
        F.from_json(F.concat(F.lit("["), line, F.lit("]")), ArrayType(texts), _STRICT).alias("_texts"),
        F.from_json(F.concat(F.lit('{"v":'), line, F.lit("}")), StructType([StructField("v", numbers)]), _STRICT)["v"].alias("_numbers"),
        line.rlike(r"^[ \t\r\n]*\{").alias("_object"))
    valid = F.col("_object") & (F.size("_texts") == 1) & F.col("_texts")[0].isNotNull() & F.col("_numbers").isNotNull()
    # Read as a number, a JSON string is NULL; then its digits count.
    return where_computed(parsed, valid).select(*[
        F.coalesce(F.col("_numbers")[f], digits_fitting(F.col("_texts")[0][f], LongType())).alias(c) for f, c in fields.items()])
