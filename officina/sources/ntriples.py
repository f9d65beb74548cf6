"""N-Triples text to statement rows, with built-in expressions only.

Each line is trimmed, split once into subject, predicate and the rest, and the
object term is classified (IRI, blank node, literal). Literal escapes
(``\\"``, ``\\\\``, ``\\uXXXX``, ``\\n``, ...) are undone by the JSON parser,
and only for literals that contain a backslash, so the common path is a few
regular expressions per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STATEMENT_COLUMNS = ["subject", "predicate", "object", "lang", "datatype", "object_kind"]

_IRI = r"<[^<>\s]*>"
_BLANK = r"_:[^\s]+"
# Unrolled, possessive form: no backtracking or deep recursion on long literals.
_LITERAL = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^(' + _IRI + r"))?"
_SUBJECT = f"^(?:{_IRI}|{_BLANK})\\z"
_PREDICATE = f"^{_IRI}\\z"
# The object term followed by the terminating " ." at the end of the line.
_OBJECT_AND_DOT = f"^({_IRI}|{_BLANK}|{_LITERAL})[ \\t]+\\.\\z"
_JSON_OPTIONS = {"allowBackslashEscapingAnyCharacter": "true", "allowUnquotedControlChars": "true"}


def unescape_literal(c: Column) -> Column:
    """Undoes N-Triples string escapes."""
    # Escaped backslashes first: what follows them is no escape.
    plain = F.regexp_replace(c, r"\\\\", r"\\u005c")
    plain = F.regexp_replace(plain, r"\\U0000([0-9A-Fa-f]{4})", r"\\u$1")
    # JSON writes the remaining long escapes as a pair of surrogates.
    codes = F.array_distinct(F.regexp_extract_all(plain, F.lit(r"\\U([0-9A-Fa-f]{8})"), F.lit(1)))
    pairs = F.aggregate(codes, plain, lambda text, code: F.replace(text, F.concat(F.lit("\\U"), code), _surrogates(code)))
    as_json = F.concat(F.lit('["'), F.when(plain.contains("\\U"), pairs).otherwise(plain), F.lit('"]'))
    decoded = F.from_json(as_json, "array<string>", _JSON_OPTIONS)[0]
    return F.when(c.contains("\\"), decoded).otherwise(c)


def _surrogates(code: Column) -> Column:
    above = F.conv(code, 16, 10).cast("long") - 0x10000
    high, low = F.shiftright(above, 10) + 0xD800, above.bitwiseAND(0x3FF) + 0xDC00
    return F.concat(F.lit("\\u"), F.hex(high), F.lit("\\u"), F.hex(low))


def parse_ntriples(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per statement line: subject and predicate as written, the
    object's unescaped lexical value (IRIs and blank nodes as written),
    ``lang``, ``datatype`` (with brackets) and ``object_kind`` (``iri``,
    ``blank`` or ``literal``). Comments, empty and malformed lines give no
    row; repeated lines give repeated rows. Only spaces and tabs around a
    statement are ignored: a carriage return after it makes the line malformed.

    Per line this costs one split and one validating regular expression; the
    parts of a valid literal are then cut out by position (its closing quote
    is the last quote of the term, as tags and datatype IRIs hold none)."""
    trimmed = F.expr(f"trim(BOTH ' \t' FROM `{line_col}`)")
    parts = lines.select(*keep, F.split(trimmed, r"[ \t]+", 3).alias("_p"))
    parts = parts.select(*keep, F.get("_p", 0).alias("subject"), F.get("_p", 1).alias("predicate"),
                         F.regexp_extract(F.get("_p", 2), _OBJECT_AND_DOT, 1).alias("_term"))
    term = F.col("_term")
    valid = (term != "") & F.col("subject").rlike(_SUBJECT) & F.col("predicate").rlike(_PREDICATE)
    literal = term.startswith('"')
    suffix = F.substring_index(term, '"', -1)
    lexical = F.expr("substring(_term, 2, length(_term) - length(substring_index(_term, '\"', -1)) - 2)")
    kind = F.when(literal, "literal").when(term.startswith("_:"), "blank").otherwise("iri")
    statement = F.struct(
        F.col("subject"), F.col("predicate"),
        F.when(literal, unescape_literal(lexical)).otherwise(term).alias("object"),
        F.when(literal & suffix.startswith("@"), F.substring(suffix, 2, 1 << 30)).alias("lang"),
        F.when(literal & suffix.startswith("^^"), F.substring(suffix, 3, 1 << 30)).alias("datatype"),
        kind.alias("object_kind"),
    )
    # A generator instead of a filter: a filter would be pushed below the
    # projections and re-run the split and regular expressions per line.
    return parts.select(*keep, F.inline(F.when(valid, F.array(statement))))


def read_ntriples(spark: SparkSession, path: str) -> DataFrame:
    """Statements of N-Triples files; lines are read as text and split across
    tasks like any line-oriented file."""
    return parse_ntriples(spark.read.text(path).withColumnRenamed("value", "line"))
