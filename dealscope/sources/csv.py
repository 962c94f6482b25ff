"""Flat deal CSV files: writing with a header, and reading back with a declared schema.

Quotes are escaped by doubling (RFC 4180), fields may span lines, and null is
written as an empty field while an empty string is written as `""`, so text
with commas, quotes, line breaks or any Unicode reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


# On read, an unquoted empty field is reported as this marker and becomes null,
# while a quoted empty field stays an empty string.
_READ_NULL = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files written with `write_options()`, with a declared schema."""
    opts = dict(CSV_OPTIONS)
    opts["emptyValue"] = ""
    opts["nullValue"] = _READ_NULL
    return spark.read.options(**opts).schema(schema).csv(path)


def write_options() -> dict:
    return {k: v for k, v in CSV_OPTIONS.items() if k not in ("multiLine", "mode")}
