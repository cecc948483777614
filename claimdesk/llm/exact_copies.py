"""Exact duplicates: texts that are identical once white space is evened out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def even_spaces(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    # Single spaces stay as they are, so only other runs need replacing.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def exact_copies(documents: DataFrame, content_hash=lambda text: F.unhex(F.md5(text))) -> DataFrame:
    """One row per document with the copy that stands for it.

    Documents are grouped by a 128-bit hash of the evened text. The text
    itself is part of the grouping key, so Spark compares bytes inside a hash
    group and a collision never merges different texts. Copies are combined
    before the shuffle, so a group of any size costs one row per task.

    Returns doc_id, keep_id (smallest doc_id with the same text), group_size,
    kept and text_sha256. Null and empty texts form one group. Extra columns
    of the input are ignored; an empty input gives no rows.
    """
    texts = documents.select("doc_id", even_spaces(F.col("text")).alias("body"))
    keyed = texts.select("doc_id", "body", content_hash(F.col("body")).alias("content_hash"),
                         F.sha2("body", 256).alias("text_sha256"))
    classes = (keyed.groupBy("content_hash", "text_sha256", "body")
               .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
               .drop("body"))
    return (keyed.drop("body").join(classes, ["content_hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"))


def keep_first_copies(documents: DataFrame) -> DataFrame:
    """The documents without later exact copies, all columns as they were."""
    kept = exact_copies(documents).filter("kept").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies over the whole documents table."""
    return exact_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
