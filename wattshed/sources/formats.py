"""Reader and writer options for lossless round trips through each file format."""

from __future__ import annotations

from wattshed.functions import json_lines

# Standard CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
# Spark's defaults differ on all three.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# An explicit line separator keeps the reader from normalising line breaks inside quoted fields.
CSV_FILE_OPTIONS = CSV_DIALECT | {
    "header": "true",
    "encoding": "UTF-8",
    "multiLine": "true",
    "lineSep": "\n",
    "timestampFormat": json_lines.WRITE_OPTIONS["timestampFormat"],
    "timeZone": "UTC",
}

LOSSLESS_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "orc": {"compression": "zstd"},
    "json": json_lines.WRITE_OPTIONS,
    "csv": CSV_FILE_OPTIONS | {"nullValue": r"\N"},
}
