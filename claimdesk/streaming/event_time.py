"""The claim lifecycle applied in request-time order within a lateness allowance.

Commands can arrive out of order: a request's time (``ts``) may trail requests
already seen.  A command is late if it trails the newest time seen at a lower
seq by ``delay`` or more.  The rule depends on the log alone, not on how it is
cut into files or batches.  Late commands are not applied; they are listed with
reason ``late``, to be repaired by a replay of the full log.

Each batch marks its late commands and holds the others until the watermark,
the newest time seen less ``delay``, passes them.  Those it has passed are
applied in (ts, seq) order with the fold of the batch replay, so no Python runs
per item.  Beside its outcomes a batch stores the items and claims changed so
far and the commands still held, from which the next batch goes on.  Reading
the result adds the outcomes of commands still held, as if nothing more
arrived; what is stored stays as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimdesk.operators.analytics import with_newest_seen
from claimdesk.operators.lifecycle import FOLD_OUTPUT, STREAM_OUTCOME_COLUMNS, fold_histories, request_guards
from claimdesk.session import path_exists, ship_package
from claimdesk.sources.tables import SCHEMAS
from claimdesk.streaming.common import last_batch, run_available

ARRIVALS = T.StructType(SCHEMAS["commands"].fields + [T.StructField("late", T.BooleanType())])


def _newest(spark: SparkSession, folder: str, number: int):
    """The newest time seen up to that batch, as a column."""
    if not path_exists(spark, f"{folder}/newest/{number}"):
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(spark.read.parquet(f"{folder}/newest/{number}").select(F.unix_micros("newest")).first()[0]))


def store_arrivals(batch: DataFrame, number: int, folder: str, delay: str) -> None:
    """Store the batch with its late commands marked, and the newest time seen so far."""
    seen, before = with_newest_seen(batch), _newest(batch.sparkSession, folder, number - 1)
    late = F.greatest("max_seen_ts", before) - F.expr(f"INTERVAL {delay}") >= F.col("ts")
    (seen.withColumn("late", F.coalesce(late, F.lit(False))).select(*ARRIVALS.fieldNames())
     .write.mode("overwrite").parquet(f"{folder}/arrivals/{number}"))
    (seen.agg(F.greatest(F.max("ts"), before).alias("newest"))
     .write.mode("overwrite").parquet(f"{folder}/newest/{number}"))


def guard_in_time_order(commands: DataFrame, students: DataFrame) -> DataFrame:
    """The commands, repeats dropped, with the student's key and the refusal that needs only the request."""
    keys = students.groupBy("student_id").agg(F.min("id").alias("id"))
    # A key for submits without one that does not depend on how the log is cut.
    keyless = (F.col("action") == "submit") & F.col("claim_id").isNull()
    return (request_guards(commands, keys).withColumnRenamed("pre_reason", "refusal")
            .withColumn("out_id", F.coalesce("claim_id", "lost_id_id"))
            .withColumn("claim_id", F.when(keyless, -F.col("seq")).otherwise(F.col("claim_id"))))


def apply_in_time_order(guarded: DataFrame, lost_ids: DataFrame, claims: DataFrame, state: DataFrame | None) -> DataFrame:
    """Outcomes of the commands, and the items and claims that they changed.

    ``state`` holds the items and claims that earlier commands changed; the
    others are as in the snapshot.
    """
    if state is not None:
        items = state.filter("rec = 'item'").select(F.col("lost_id_id").alias("id"), "exists", "status", "updated_at")
        lost_ids = (lost_ids.join(items, "id", "left_anti").select("id", "status", "updated_at")
                    .unionByName(items.filter("exists").drop("exists")))
        claims = (claims.join(items.select(F.col("id").alias("lost_id_id")), "lost_id_id", "left_anti")
                  .unionByName(state.filter("rec = 'claim'").select(*claims.columns)))
    return fold_histories(lost_ids, claims, guarded, order=("ts", "seq"))


def event_time_writer(folder: str, lost_ids: DataFrame, claims: DataFrame, students: DataFrame, delay: str):
    """foreachBatch function that stores a batch and applies the commands that the watermark has passed.

    A repeated batch replaces its own files.
    """
    spark = lost_ids.sparkSession

    def write(batch: DataFrame, number: int) -> None:
        store_arrivals(batch, number, folder, delay)
        waiting = spark.read.schema(ARRIVALS).parquet(f"{folder}/arrivals/{number}").filter("NOT late").drop("late")
        state = None
        if path_exists(spark, f"{folder}/held/{number - 1}"):
            waiting = waiting.unionByName(spark.read.schema(SCHEMAS["commands"]).parquet(f"{folder}/held/{number - 1}"))
            state = spark.read.schema(FOLD_OUTPUT).parquet(f"{folder}/state/{number - 1}")
        passed = F.coalesce(F.col("ts") <= _newest(spark, folder, number) - F.expr(f"INTERVAL {delay}"), F.lit(True))
        # Stored, since the fold reads its commands more than once.
        guard_in_time_order(waiting.filter(passed), students).write.mode("overwrite").parquet(f"{folder}/due/{number}")
        (apply_in_time_order(spark.read.parquet(f"{folder}/due/{number}"), lost_ids, claims, state)
         .write.mode("overwrite").parquet(f"{folder}/applied/{number}"))
        changed = spark.read.schema(FOLD_OUTPUT).parquet(f"{folder}/applied/{number}").filter("rec <> 'outcome'")
        if state is not None:
            changed = changed.unionByName(state.join(changed.filter("rec = 'item'").select("lost_id_id"), "lost_id_id", "left_anti"))
        changed.write.mode("overwrite").parquet(f"{folder}/state/{number}")
        waiting.filter(~passed).write.mode("overwrite").parquet(f"{folder}/held/{number}")
    return write


def run_event_time_stream(spark: SparkSession, commands: DataFrame, lost_ids: DataFrame, claims: DataFrame,
                          students: DataFrame, folder: str, delay: str = "1 hour") -> DataFrame:
    """Run the stream over what is available; return one outcome per command seen so far.

    Progress, state and outcomes live in ``folder``, where a later run resumes.
    """
    ship_package(spark)
    run_available(spark, commands.writeStream.foreachBatch(event_time_writer(folder, lost_ids, claims, students, delay)),
                  f"{folder}/checkpoint")
    number = last_batch(spark, f"{folder}/held")
    if number is None:
        return spark.createDataFrame([], T.StructType([FOLD_OUTPUT[name] for name in STREAM_OUTCOME_COLUMNS]))

    held = guard_in_time_order(spark.read.schema(SCHEMAS["commands"]).parquet(f"{folder}/held/{number}"), students)
    state = spark.read.schema(FOLD_OUTPUT).parquet(f"{folder}/state/{number}")
    outcomes = (spark.read.schema(FOLD_OUTPUT).parquet(f"{folder}/applied/*")
                .unionByName(apply_in_time_order(held, lost_ids, claims, state))
                .filter("rec = 'outcome'").select(*STREAM_OUTCOME_COLUMNS))
    # A repeat can be late where the first delivery was not.
    arrivals = spark.read.schema(ARRIVALS).parquet(f"{folder}/arrivals/*")
    late = (arrivals.groupBy("seq").agg(F.min("late").alias("late"), F.first("action").alias("action"),
                                        F.first(F.coalesce("claim_id", "lost_id_id")).alias("id"),
                                        F.first("lost_id_id").alias("lost_id_id"))
            .filter("late").select("seq", "action", F.lit(False).alias("accepted"), F.lit("late").alias("reason"), "id", "lost_id_id"))
    return outcomes.unionByName(late, allowMissingColumns=True)
