"""Text column expressions. Characters are Unicode code points, never graphemes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_newlines(text: Column) -> Column:
    """Universal-newline reading: CRLF and a lone CR each become one LF."""
    return F.regexp_replace(text, "\r\n?", "\n")


def delete_cr(text: Column) -> Column:
    """Delete every carriage return (a lone CR vanishes, CRLF becomes LF)."""
    return F.translate(text, "\r", "")


def code_points(text: Column) -> Column:
    """The text as an array of one-code-point strings; empty text gives []."""
    return F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(text, ""))


def n_chars(text: Column) -> Column:
    """Length in code points."""
    return F.length(text).cast("bigint")


def n_bytes(text: Column) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(text).cast("bigint")


def lang_key(lang: Column) -> Column:
    """Language key for reports: trimmed and lower-cased; null stays null."""
    return F.lower(F.trim(lang))
