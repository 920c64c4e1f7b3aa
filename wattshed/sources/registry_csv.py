"""Read, write and parse the device registry as CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wattshed.functions.time import parse_instant
from wattshed.schemas import REGISTRY_SCHEMA
from wattshed.sources.formats import CSV_DIALECT, CSV_FILE_OPTIONS

# Every field is read as a string, so the parser marks a record corrupt only if its field count is wrong.
_CORRUPT_RECORD_COLUMN = "_wrong_field_count"
_STRING_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in [*REGISTRY_SCHEMA.names, _CORRUPT_RECORD_COLUMN]
    ]
)
_CORRUPT_RECORD_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}

# Spark fails the job on a record with very many fields, so the field count is validated before parsing.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,]*+'
_RECORD_PATTERN = (
    rf"\A(?:{_FIELD_PATTERN},){{{len(REGISTRY_SCHEMA) - 1}}}{_FIELD_PATTERN}\z"
)

# from_csv treats the noncharacter U+FFFF as a line separator, so it is escaped with another noncharacter.
_ESCAPES = (("\ufdd0", "\ufdd00"), ("\uffff", "\ufdd01"))

_DECIMAL_PATTERN = (
    r"(?i)\A\s*[+-]?(\d+\.?\d*(e[+-]?\d+)?|\.\d+(e[+-]?\d+)?|inf|infinity|nan)\s*\z"
)


def _strict_cast(field: StructField) -> Column:
    """Cast a string column to the field's type, or null if invalid. A plain cast accepts 'y' as true and '7d' as 7."""
    text = F.col(field.name)
    if field.dataType == TimestampType():
        return parse_instant(text)
    if field.dataType == BooleanType():
        text = F.when(F.lower(text).isin("true", "false"), text)
    elif field.dataType == DoubleType():
        text = F.when(text.rlike(_DECIMAL_PATTERN), text)
    return text.try_cast(field.dataType.simpleString())


def _cast_valid_records(raw_df: DataFrame) -> DataFrame:
    """Cast to the registry schema, dropping records with a wrong field count or no integer ID, including headers."""
    typed_df = raw_df.withColumns(
        {
            field.name: _strict_cast(field)
            for field in REGISTRY_SCHEMA
            if field.dataType != StringType()
        }
    )
    return typed_df.filter(
        F.col(_CORRUPT_RECORD_COLUMN).isNull() & F.col("id").isNotNull()
    ).drop(_CORRUPT_RECORD_COLUMN)


def parse_records(df: DataFrame) -> DataFrame:
    """Replace ``csv_text``, one CSV record per row, with the parsed registry columns. Invalid records are dropped."""
    text = F.col("csv_text")
    unescaped_cols = {
        field.name: F.col(field.name)
        for field in REGISTRY_SCHEMA
        if field.dataType == StringType()
    }
    for char, escaped in _ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(escaped))
    for char, escaped in reversed(_ESCAPES):
        unescaped_cols = {
            name: F.replace(value, F.lit(escaped), F.lit(char))
            for name, value in unescaped_cols.items()
        }
    fields = F.inline(
        F.array(
            F.from_csv(
                text,
                _STRING_SCHEMA.simpleString(),
                CSV_DIALECT | _CORRUPT_RECORD_OPTIONS,
            )
        )
    )
    well_formed_df = df.filter(F.col("csv_text").rlike(_RECORD_PATTERN))
    return _cast_valid_records(
        well_formed_df.select("*", fields).drop("csv_text")
    ).withColumns(unescaped_cols)


def write_registry(
    registry_df: DataFrame, path: str, rows_per_file: int = 250_000
) -> None:
    """Export the registry to a new directory. Multi-line CSV files are not splittable, so their size is capped."""
    writer = registry_df.selectExpr(*REGISTRY_SCHEMA.names).write.options(
        maxRecordsPerFile=rows_per_file, **CSV_FILE_OPTIONS
    )
    writer.csv(path, emptyValue="")


def read_registry(
    spark: SparkSession, path: str, line_separator: str = "\n"
) -> DataFrame:
    """Read the valid records from exported registry files."""
    # Column pruning would hide a wrong field count, so all columns are parsed into a struct and then unpacked.
    raw_df = (
        spark.read.schema(_STRING_SCHEMA)
        .options(
            **CSV_FILE_OPTIONS | _CORRUPT_RECORD_OPTIONS | {"lineSep": line_separator}
        )
        .csv(path)
    )
    return _cast_valid_records(raw_df.select(F.inline(F.array(F.struct("*")))))
