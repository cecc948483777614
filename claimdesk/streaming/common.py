"""Shared pieces of the streaming jobs: sources, finite runs and their remaining state."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimdesk.session import SESSION_SETTINGS, path_exists
from claimdesk.sources.tables import SCHEMAS, table_path

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

#: A backlog is worked off in batches of so many files, which bounds what one batch holds of a key.
FILES_A_BATCH = 200

#: Streams start one at a time, since each changes a setting of the session while it starts.
_STARTING = threading.Lock()


def read_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """A Parquet file source for one of the request tables, with its declared schema.

    ``path`` is a folder of Parquet files (new files are picked up as they
    arrive) or a single file, which is read through its folder with a name
    filter, since a file source lists folders.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(sc._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return reader.option("pathGlobFilter", jpath.getName()).parquet(str(jpath.getParent()))
    return reader.parquet(path)


def request_table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_stream(spark, table_path(tables_dir, name), name, FILES_A_BATCH)


def run_available(spark: SparkSession, query_builder, checkpoint: str) -> None:
    """Run a stream over everything currently available, then stop.

    Progress and state live in ``checkpoint``, so a later run resumes where
    this one stopped.  The stream keeps its state in the store that the jobs
    need, whichever one ``spark``, the stream's session, is set to; the
    session's setting stays.
    """
    with _STARTING:
        before = spark.conf.get(STATE_STORE)
        spark.conf.set(STATE_STORE, SESSION_SETTINGS[STATE_STORE])
        try:
            query = (query_builder.option("checkpointLocation", checkpoint)
                     .trigger(availableNow=True).start())
        finally:
            spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_state(spark: SparkSession, checkpoint: str, operator: str) -> DataFrame | None:
    """What a stopped stream still holds in its operator of that name, as (key, value) rows.

    Reading does not change the state; None if the stream has not run a batch yet.
    """
    if not path_exists(spark, f"{checkpoint}/state"):
        return None
    number = (spark.read.format("state-metadata").load(checkpoint)
              .filter(F.col("operatorName") == operator).agg(F.max("operatorId")).first()[0])
    return spark.read.format("statestore").option("operatorId", number).load(checkpoint)


def last_batch(spark: SparkSession, folder: str) -> int | None:
    """The greatest batch number among the sub-folders that batches wrote; None if there is none."""
    if not path_exists(spark, folder):
        return None
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(folder)
    found = jpath.getFileSystem(sc._jsc.hadoopConfiguration()).listStatus(jpath)
    return max((int(f.getPath().getName()) for f in found), default=None)
