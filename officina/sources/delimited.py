"""Delimited text scans over raw lines.

The price list arrives as one row per raw line (``file``, ``line_no`` and the
line's bytes). Parsing happens line by line with built-in expressions, so a
line's fate never depends on which columns a later step reads, and no Python
runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType

from officina.functions.amounts import AMOUNT_TYPE, parse_plain_decimal
from officina.functions.dates import parse_date
from officina.functions.ids import digits_fitting
from officina.functions.text import decode_iso_8859_15, decode_windows_1252, strip_line_break
from officina.operators.relational import where_computed

FIELDS = "_fields"
NUMBER_TYPES = {"float": FloatType(), "double": DoubleType(), "decimal": AMOUNT_TYPE}


@dataclass(frozen=True)
class Field:
    """One field of a delimited layout: its header name, output column and
    kind (``string``, ``int``, ``long``, ``float``, ``double``, ``decimal`` or
    ``date``)."""

    source: str
    column: str
    kind: str = "string"
    date_format: str = "dd/MM/yyyy"

    @property
    def typed(self) -> bool:
        return self.kind != "string"


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of the files under ``path`` as (file, line_no, line bytes),
    in the same shape as the stored price-list line table. Only a line feed
    ends a line; it is kept, and added to a last line without one.

    Large files are read in splits. Lines are numbered within their split,
    and the lines of the splits before it are added."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.concat(F.col("value").cast("binary"), F.lit(b"\n")).alias("line"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("path", "split").agg(F.count(F.lit(1)).alias("lines")).select(
        "path", "split", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    numbered = lines.withColumn("nth", F.row_number().over(Window.partitionBy("path", "split").orderBy("place")))
    return numbered.join(splits, ["path", "split"]).select("file", (F.col("before") + F.col("nth")).cast("int").alias("line_no"), "line")


def decode_lines(lines: DataFrame, bytes_col: str = "line", text_col: str = "text",
                 encoding: str = "windows-1252") -> DataFrame:
    """Adds ``text_col``: the line decoded and stripped of one trailing line
    break. Windows-1252, ISO-8859-1, ISO-8859-15 and UTF-8 are understood."""
    raw = F.col(bytes_col)
    enc = encoding.lower().replace("_", "-")
    if enc in ("windows-1252", "cp1252"):
        decoded = decode_windows_1252(raw)
    elif enc in ("iso-8859-1", "latin-1", "latin1"):
        decoded = F.decode(raw.cast("binary"), "ISO-8859-1")
    elif enc in ("iso-8859-15", "latin-9", "latin9"):
        decoded = decode_iso_8859_15(raw)
    elif enc in ("utf-8", "utf8"):
        decoded = F.decode(raw.cast("binary"), "UTF-8")
    else:
        raise ValueError(f"unsupported encoding: {encoding}")
    return lines.withColumn(text_col, strip_line_break(decoded))


def data_lines(decoded: DataFrame, header_lines: int = 1, line_no_col: str = "line_no",
               text_col: str = "text") -> DataFrame:
    """Drops the header line(s) (a filter pushed into the scan) and empty lines."""
    return where_computed(decoded.where(F.col(line_no_col) > header_lines), F.col(text_col) != "")


def with_fields(df: DataFrame, sep: str = "\t", text_col: str = "text") -> DataFrame:
    """Adds the array of raw fields; a separator is matched literally."""
    import re

    return df.withColumn(FIELDS, F.split(F.col(text_col), re.escape(sep), -1))


def raw_field(position: int) -> Column:
    """Field ``position`` (0-based) of the split line; missing or empty gives NULL."""
    return F.nullif(F.get(F.col(FIELDS), position), F.lit(""))


def typed_value(field: Field, raw: Column) -> Column:
    if field.kind == "int":
        return digits_fitting(raw, IntegerType())
    if field.kind == "long":
        return digits_fitting(raw, LongType())
    if field.kind in NUMBER_TYPES:
        return parse_plain_decimal(raw, NUMBER_TYPES[field.kind])
    if field.kind == "date":
        return parse_date(raw, field.date_format)
    if field.kind == "string":
        return raw
    raise ValueError(f"unknown field kind: {field.kind}")


def typed_columns(layout: list[Field]) -> list[Column]:
    return [typed_value(f, raw_field(i)).alias(f.column) for i, f in enumerate(layout)]


def violation(layout: list[Field]) -> Column:
    """Stable reason code of the first schema check a line fails, or NULL:
    ``field_count`` when the number of fields differs from the layout, then
    the header name of the first non-empty typed field that does not parse."""
    reason = F.when(F.size(F.col(FIELDS)) != len(layout), F.lit("field_count"))
    for i, f in enumerate(layout):
        if f.typed:
            raw = raw_field(i)
            reason = reason.when(raw.isNotNull() & typed_value(f, raw).isNull(), F.lit(f.source))
    return reason


def typed_scan(lines: DataFrame, layout: list[Field], sep: str = "\t", keep: tuple[str, ...] = ("file", "line_no"),
               header_lines: int = 1, encoding: str = "windows-1252") -> DataFrame:
    """Permissive typed scan: one row per data line; a field that fails its
    type becomes NULL, missing trailing fields are NULL, extra ones ignored."""
    fields = with_fields(data_lines(decode_lines(lines, encoding=encoding), header_lines), sep)
    return fields.select(*[F.col(k) for k in keep], *typed_columns(layout))


def scan_with_reason(lines: DataFrame, layout: list[Field], sep: str = "\t",
                     keep: tuple[str, ...] = ("file", "line_no"), header_lines: int = 1,
                     encoding: str = "windows-1252") -> DataFrame:
    """Typed columns plus ``reason`` (NULL for a conforming line) and the
    decoded ``record``, computed in one pass over the lines."""
    fields = with_fields(data_lines(decode_lines(lines, encoding=encoding), header_lines), sep)
    return fields.select(*[F.col(k) for k in keep], *typed_columns(layout),
                         violation(layout).alias("reason"), F.col("text").alias("record"))


def drop_malformed(lines: DataFrame, layout: list[Field], **opts) -> DataFrame:
    """Typed scan keeping only lines that satisfy the layout: right field
    count and every typed field empty or valid. Decided per line."""
    tagged = scan_with_reason(lines, layout, **opts)
    return where_computed(tagged, F.col("reason").isNull()).drop("reason", "record")


def quarantine(lines: DataFrame, layout: list[Field], **opts) -> tuple[DataFrame, DataFrame]:
    """Splits the lines into (good typed rows, rejects). Rejects carry the
    kept key columns, a stable ``reason`` and the raw decoded ``record``."""
    keep = opts.get("keep", ("file", "line_no"))
    tagged = scan_with_reason(lines, layout, **opts)
    good = where_computed(tagged, F.col("reason").isNull()).drop("reason", "record")
    bad = where_computed(tagged, F.col("reason").isNotNull()).select(*keep, "reason", "record")
    return good, bad
