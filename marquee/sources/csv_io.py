"""Headed CSV export and import that round-trips every value.

Writing quotes every field that needs it (commas, quotes, line breaks),
doubles embedded quotes, keeps outer white space, and writes NULL as an
unquoted empty field but empty text as ``""``, so the two stay distinct.
Reading declares the schema, allows quoted line breaks, reads only a truly
empty field as NULL and fails fast on a malformed record instead of
silently nulling it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An unquoted empty field is NULL; no text equals this marker, so a quoted "" stays empty text.
    "nullValue": "\u0000",
    "emptyValue": "",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of headed CSV files (one per partition)."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read headed CSV written by :func:`write_csv` with a declared schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
