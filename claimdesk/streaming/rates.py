"""Per-client request counts in fixed 15-minute windows, over the request log as a stream.

A window is final once the newest request seen is ``delay`` past its end; it
is then counted and appended to the sink once.  The requests of windows that
are still open are stored beside the sink and join the next batch, so
re-delivered rows (same seq) count once, a stopped run resumes without double
counting, and a long backlog leaves no entry per request behind.  Reading the
result adds the open windows' counts so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimdesk.session import path_exists
from claimdesk.sources.tables import SCHEMAS
from claimdesk.streaming.common import last_batch, run_available

RATE_SCHEMA = T.StructType([
    T.StructField("client", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("requests", T.LongType()),
    T.StructField("excess", T.LongType()),
])


def count_windows(requests: DataFrame, window: str = "15 minutes", max_requests: int = 100) -> DataFrame:
    """Per-client window counts, repeats left out, with the excess over ``max_requests``."""
    counts = (requests.dropDuplicates(["seq"]).groupBy("client", F.window("ts", window))
              .agg(F.count("*").alias("requests")))
    return counts.select("client", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "requests",
                         F.greatest(F.col("requests") - F.lit(int(max_requests)), F.lit(0)).cast("bigint").alias("excess"))


def _split(requests: DataFrame, newest: int | None, window: str, delay: str) -> tuple[DataFrame, DataFrame]:
    """(requests of final windows, those of open ones), given the newest request's time in microseconds."""
    end = requests.select("*", F.window("ts", window)["end"].alias("_end"))
    final = F.lit(False) if newest is None else F.col("_end") <= F.timestamp_micros(F.lit(newest)) - F.expr(f"INTERVAL {delay}")
    return end.filter(final).drop("_end"), end.filter(~final).drop("_end")


def window_writer(sink: str, still_open: str, window: str, max_requests: int, delay: str):
    """foreachBatch function that appends final windows to the sink and stores the requests of open ones.

    The newest request's own window is always open, so the stored requests also
    tell how far the log has come.  A repeated batch replaces its own files.
    """
    def newest(requests: DataFrame) -> int | None:
        return requests.agg(F.unix_micros(F.max("ts"))).first()[0]

    def write(batch: DataFrame, number: int) -> None:
        spark, requests = batch.sparkSession, batch
        if path_exists(spark, f"{still_open}/{number - 1}"):
            held = spark.read.schema(SCHEMAS["request_log"]).parquet(f"{still_open}/{number - 1}")
            requests = _split(batch, newest(held), window, delay)[1].unionByName(held)
        final, waiting = _split(requests, newest(requests), window, delay)
        count_windows(final, window, max_requests).write.mode("overwrite").parquet(f"{sink}/{number}")
        waiting.dropDuplicates(["seq"]).write.mode("overwrite").parquet(f"{still_open}/{number}")
    return write


def run_rate_windows(spark: SparkSession, requests: DataFrame, sink: str, checkpoint: str,
                     window: str = "15 minutes", max_requests: int = 100,
                     delay: str = "1 hour") -> DataFrame:
    """Run the stream over what is available; return its closed windows and the open ones so far."""
    still_open = f"{sink}-open"
    run_available(spark, requests.writeStream.foreachBatch(window_writer(sink, still_open, window, max_requests, delay)), checkpoint)
    number = last_batch(spark, still_open)
    if number is None:
        return spark.createDataFrame([], RATE_SCHEMA)
    held = spark.read.schema(SCHEMAS["request_log"]).parquet(f"{still_open}/{number}")
    return spark.read.schema(RATE_SCHEMA).parquet(f"{sink}/*").unionByName(count_windows(held, window, max_requests))
