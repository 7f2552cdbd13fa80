"""Headed CSV that reads back exactly what was written.

Spark's CSV defaults lose data: an empty string reads back as NULL and
surrounding spaces are trimmed on write. Writing NULL as an escape token,
quoting every value, keeping white space and reading multi-line records gives
a lossless round trip for text with quotes, commas, line breaks and words such
as 'NA' or 'None'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_TOKEN = "\\N"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "emptyValue": "",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV. Text that starts with a backslash gets one more, so that
    none reads back as the NULL token."""
    text = {n: F.when(F.col(n).startswith("\\"), F.concat(F.lit("\\"), n)).otherwise(F.col(n))
            for n, kind in df.dtypes if kind == "string"}
    (df.withColumns(text).write.options(**_COMMON)
     .option("quoteAll", "true")
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    rows = (spark.read.schema(schema).options(**_COMMON)
            .option("multiLine", "true")
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))
    text = {n: F.when(F.col(n).startswith("\\\\"), F.substring(n, 2, 2**31 - 1)).otherwise(F.col(n))
            for n, kind in rows.dtypes if kind == "string"}
    return rows.withColumns(text)


def bulk_load_csv(spark: SparkSession, csv_path: str, table_path: str, schema: str) -> DataFrame:
    """Append headed, optionally quoted CSV files to the Parquet table at
    ``table_path``, columns taken by position under the declared ``schema``.
    Returns the rows loaded."""
    rows = read_csv(spark, csv_path, schema)
    rows.write.mode("append").parquet(table_path)
    return rows
