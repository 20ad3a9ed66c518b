"""Strict parsing of CSV lines, numbers and timestamps.

Spark's built-in casts trim whitespace and accept formats such as ``1.5d`` or a bare year. These are
invalid in sensor files, so each value is validated against a regex before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN)\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?\z"
)

# Possessive quantifiers keep the matcher from recursing once per character of a long field.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CSV_FIELD_PATTERN = rf',((?:"{_QUOTED_TEXT_PATTERN})?+[^,]*+)'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?(.*)'


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if it is invalid.

    The separator may be a space or ``T``. Up to six fractional digits and a zone offset (``Z`` or
    ``+hh:mm``) may follow; the default zone is UTC.
    """
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    text_with_zone = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text_with_zone.try_cast("timestamp"))


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as an ``int``, ``bigint``, ``double``, ``timestamp`` or ``string``.

    Returns null if the text is empty or does not match the format for that type.
    """
    if data_type == "string":
        return F.when(text != "", text)
    if data_type == "timestamp":
        return parse_timestamp(text)
    pattern = _DECIMAL_PATTERN if data_type == "double" else _INTEGER_PATTERN
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only whitespace."""
    return ~line.rlike(r"(?U)\S")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields and remove their enclosing quotes.

    ``""`` inside quotes is an escaped quote, an unclosed quote extends to the end of the line,
    and a quote inside an unquoted field is a literal character. Whitespace is not trimmed.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)
