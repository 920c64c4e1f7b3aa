"""Strict parsing and lossless serialisation of JSON Lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# By default Spark omits null fields and truncates timestamps to milliseconds, which would change record keys.
WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}

_CORRUPT_RECORD_COLUMN = "_parser_complaint"
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only whitespace."""
    return ~(line.startswith("{") | line.rlike(r"\S"))


def _closes_only_at_end(line: Column) -> Column:
    """Check whether the first closing brace ends the line. Cheaply rules out trailing text for flat objects."""
    return F.octet_length(F.substring_index(line, "}", 1)) == F.octet_length(line) - 1


def is_single_object(line: Column) -> Column:
    """Check whether a line that starts with valid JSON is a single object with no trailing text.

    Spark's parsers stop at the end of the first value. Wrapping the line in an array turns trailing text
    into a syntax error or an extra element. Appending a sentinel element verifies that the line didn't
    close the array itself.
    """
    wrapped_length = F.json_array_length(F.concat(F.lit("["), line, F.lit("]")))
    length_with_sentinel = F.json_array_length(F.concat(F.lit("["), line, F.lit(",0]")))
    is_single_value = _closes_only_at_end(line) | (
        wrapped_length.eqNullSafe(1) & length_with_sentinel.eqNullSafe(2)
    )
    return (line.startswith("{") | line.rlike(r"\A\s*\{")) & is_single_value


def is_object(line: Column) -> Column:
    """Check whether a line is exactly one complete JSON object."""
    is_well_formed = F.from_json(
        line, f"{_CORRUPT_RECORD_COLUMN} string", _READ_OPTIONS
    )[_CORRUPT_RECORD_COLUMN].isNull()
    return is_single_object(line) & is_well_formed


def parse_object(line: Column, schema: StructType) -> Column:
    """Parse a line into a struct using ``schema``. Missing or mistyped fields become null; the rest are kept.

    Spark returns partial results for some malformed lines, so validate the result with ``is_parsed_object``.
    """
    return F.from_json(
        line,
        StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]),
        _READ_OPTIONS,
    )


def is_parsed_object(line: Column, parsed: Column) -> Column:
    """Like ``is_object``, but avoids reparsing a flat object that ``parse_object`` parsed without errors."""
    return (
        parsed[_CORRUPT_RECORD_COLUMN].isNull() & _closes_only_at_end(line)
    ) | is_object(line)


def to_json_line(column_names: Sequence[str]) -> Column:
    """Serialise the columns, in order, to a JSON object with explicit nulls and microsecond timestamps."""
    return F.to_json(
        F.expr(f"struct({', '.join(f'`{name}`' for name in column_names)})"),
        WRITE_OPTIONS,
    )
