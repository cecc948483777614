"""CSV and JSON sinks that read back to the same rows.

CSV: a header, NULL written as an empty field, an empty string as ``""``,
values holding a comma, quote or line break quoted with quotes doubled,
white space kept, and times in ISO 8601 with offset.  JSON: one document
per row, NULL fields written as null instead of being omitted.  Output is a
folder of part files written by the executors; nothing passes through the
Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "encoding": "UTF-8",
}

# A quoted empty field is read as this mark and then turned back into "",
# so it is not confused with an unquoted empty field, which is NULL.
EMPTY_MARK = "\u0000empty\u0000"

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": EMPTY_MARK,
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder (header in every part, so each part reads alone)."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    from pyspark.sql import functions as F

    raw = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return raw.select(*[
        F.when(F.col(f.name) == F.lit(EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields])


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON lines, keeping NULL fields as null."""
    (df.write.mode("errorifexists")
     .option("ignoreNullFields", "false")
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .option("dateFormat", DATE_FORMAT)
     .json(path))


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema)
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .option("dateFormat", DATE_FORMAT)
            .option("mode", "FAILFAST")
            .json(path))
