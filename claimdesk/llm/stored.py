"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimdesk.session import new_run_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write the table once and read it from there, so that a lost executor costs no earlier work."""
    folder = new_run_dir(table.sparkSession, name)
    table.write.parquet(folder, compression="zstd")
    return table.sparkSession.read.schema(table.schema).parquet(folder)
