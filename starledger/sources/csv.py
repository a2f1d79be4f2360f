"""Headed UTF-8 CSV datasets that round-trip text exactly.

Values are quoted when needed and quotes are doubled, line breaks stay inside
quoted fields, surrounding white space is kept, NULL is an empty field and an
empty string is ``""``.  Reads take a declared schema and fail on a bad row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """One headed CSV dataset per table, replacing an earlier export at ``path``."""
    df.write.mode("overwrite").options(**_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a dataset written by ``write_csv`` with a declared schema, failing on malformed rows."""
    return spark.read.options(**_OPTIONS).option("mode", "FAILFAST").schema(schema).csv(path)
