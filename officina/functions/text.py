"""Text decoding helpers built from JVM-side string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_single_byte(c: Column | str, encoding: str) -> Column:
    """Binary in a single-byte ``encoding`` close to ISO-8859-1 to a Unicode
    string. Every byte is decoded as ISO-8859-1 first; the characters that
    differ are then translated. Bytes that the encoding leaves undefined keep
    their ISO-8859-1 control character."""
    c = F.col(c) if isinstance(c, str) else c
    latin = [chr(b) for b in range(0x80, 0x100)]
    pairs = [(a, a.encode("latin-1").decode(encoding, "ignore")) for a in latin]
    differ = [(a, b) for a, b in pairs if b and a != b]
    return F.translate(F.decode(c.cast("binary"), "ISO-8859-1"), "".join(a for a, _ in differ), "".join(b for _, b in differ))


def decode_windows_1252(c: Column | str) -> Column:
    """Windows-1252: byte E9 gives 'é' and byte 80 gives '€'."""
    return decode_single_byte(c, "cp1252")


def decode_iso_8859_15(c: Column | str) -> Column:
    """ISO-8859-15: byte A4 gives '€' and byte BD gives 'œ'."""
    return decode_single_byte(c, "iso8859-15")


def strip_line_break(c: Column | str) -> Column:
    """Removes one trailing CR LF, or a lone LF, and nothing else."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"\r?\n\z", "")
