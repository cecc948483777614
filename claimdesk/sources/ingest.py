"""JSON-lines ingestion of lifecycle requests with a quarantine for malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimdesk.sources.sinks import TIMESTAMP_FORMAT
from claimdesk.sources.tables import SCHEMAS

JSON_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "mode": "PERMISSIVE"}


def parse_json_lines(lines: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Split text lines (column ``value``) into typed rows and malformed lines.

    A line is well formed when it is one JSON object whose values fit the
    declared types.  Malformed lines come with their raw text (``raw``) and
    how often each occurs (``n_lines``).
    """
    marked = T.StructType([*schema.fields, T.StructField("_malformed", T.StringType())])
    options = {**JSON_OPTIONS, "columnNameOfCorruptRecord": "_malformed"}
    parsed = lines.select("value", F.from_json("value", marked, options).alias("r"))
    ok = (F.col("value").rlike(r"^\s*\{") & F.try_parse_json("value").isNotNull()
          & F.col("r").isNotNull() & F.col("r._malformed").isNull())
    good = parsed.filter(ok).select("r.*").drop("_malformed")
    bad = parsed.filter(~F.coalesce(ok, F.lit(False))).groupBy(F.col("value").alias("raw")).agg(F.count("*").alias("n_lines"))
    return good, bad


def ingest_commands(spark: SparkSession, path: str, quarantine_dir: str) -> tuple[DataFrame, int]:
    """Read JSON lines of commands; write malformed lines to ``quarantine_dir``.

    Returns the typed command rows and the number of quarantined lines.
    """
    lines = spark.read.text(path)
    good, bad = parse_json_lines(lines, SCHEMAS["commands"])
    bad.write.mode("errorifexists").parquet(quarantine_dir)
    n_bad = spark.read.parquet(quarantine_dir).agg(F.sum("n_lines")).first()[0]
    return good, n_bad or 0
