"""Listing stored files without reading their content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """(path, length, modification_time) of the files under a folder.

    Uses the ``binaryFile`` source with only metadata columns selected, so
    Spark prunes the content column and never opens the files' data.
    """
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(folder)
            .select("path", "length", F.col("modificationTime").alias("modification_time")))
