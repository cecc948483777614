"""Replay of the claim command log against the snapshot.

Plan:

1. Repeated deliveries (rows sharing a ``seq``) are dropped.
2. Guards that need only the request row -- validation, an unknown student
   number, an unknown action -- are decided with column expressions and a
   join to ``students``; those commands never reach step 3.
3. The remaining commands are grouped by item into an array in ``seq`` order,
   and ``item_fold.fold_items`` applies them one after the other to the item's
   state with a Spark expression; no Python runs.
4. Items with more than ``LONG_HISTORY`` commands and claims would make rows
   too large for that.  Theirs are hash-partitioned by item key and sorted by
   (item, seed rows first, seq), and a ``mapInPandas`` fold walks them with
   ``claim_rules.apply_command``, keeping only the state of the item it is on.
5. Untouched items and claims pass through with anti joins.

The result is written as a new snapshot folder (next ``lost_ids``, next
``claims``, ``outcomes``) and a manifest written last marks it complete; the
input tables are never overwritten.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimdesk.operators.claim_rules import ACTIONS, ItemState, apply_command
from claimdesk.operators.item_fold import fold_items
from claimdesk.operators.validation import claim_request_ok, notes_ok
from claimdesk.session import ship_package
from claimdesk.sources.tables import SCHEMAS

# Keys that can be null travel as text: pandas would turn them into doubles, which cut off large keys.
FOLD_INPUT = T.StructType([
    T.StructField("lost_id_id", T.LongType()), T.StructField("kind", T.IntegerType()),
    T.StructField("seq", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("action", T.StringType()), T.StructField("claim_id", T.StringType()),
    T.StructField("student_key", T.StringType()), T.StructField("admin_id", T.StringType()),
    T.StructField("verification_details", T.StringType()),
    T.StructField("admin_notes", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("collection_date", T.TimestampType()),
    T.StructField("out_id", T.StringType()), T.StructField("refusal", T.StringType()),
])

# Kinds of fold input rows, in the order they are sorted within an item.
ITEM_SEED, CLAIM_SEED, COMMAND = 0, 1, 2

FOLD_OUTPUT = T.StructType([
    T.StructField("rec", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("action", T.StringType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("lost_id_id", T.LongType()),
    T.StructField("item_status_before", T.StringType()),
    T.StructField("item_status_after", T.StringType()),
    T.StructField("claim_status_before", T.StringType()),
    T.StructField("claim_status_after", T.StringType()),
    T.StructField("exists", T.BooleanType()), T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("claimant_student_id", T.LongType()),
    T.StructField("claim_date", T.TimestampType()),
    T.StructField("verification_details", T.StringType()),
    T.StructField("admin_notes", T.StringType()), T.StructField("processed_by", T.LongType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("collection_date", T.TimestampType()),
])

OUTCOME_COLUMNS = ["seq", "action", "accepted", "reason", "id"]
#: Items with more commands and claims than this are walked row by row instead of as one array.
LONG_HISTORY = 1000
STREAM_OUTCOME_COLUMNS = OUTCOME_COLUMNS + ["lost_id_id", "item_status_before", "item_status_after",
                                            "claim_status_before", "claim_status_after"]


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _int(v):
    v = _none(v)
    return None if v is None else int(v)


def _frame(rows: list[dict]) -> pd.DataFrame:
    """Rows as a pandas frame with one explicit dtype per output column.

    Explicit dtypes keep an all-null column typed (otherwise pandas makes it
    float and Arrow cannot convert it to a timestamp).
    """
    data = {}
    for f in FOLD_OUTPUT.fields:
        values = [r.get(f.name) for r in rows]
        if isinstance(f.dataType, T.TimestampType):
            data[f.name] = pd.to_datetime(pd.Series(values, dtype="object"))
        elif isinstance(f.dataType, T.LongType):
            data[f.name] = pd.array(values, dtype="Int64")
        elif isinstance(f.dataType, T.BooleanType):
            data[f.name] = pd.array(values, dtype="boolean")
        else:
            data[f.name] = pd.Series(values, dtype="object")
    return pd.DataFrame(data)


def _emit_state(out: list, item_id, state: ItemState) -> None:
    if not state.changed:
        return
    out.append({"rec": "item", "lost_id_id": item_id, "exists": state.exists,
                "status": state.status, "updated_at": state.updated_at})
    for c in state.claims.values():
        row = {"rec": "claim"}
        row.update(c)
        out.append(row)


def fold_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk one partition sorted by (item, kind, seq), one item's state at a time.

    Emits an outcome per command and, for each item some command changed,
    its final state and all its final claims (rec = 'item' / 'claim').
    """
    current = None
    state = ItemState()
    out: list[dict] = []
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            item_id = int(row.lost_id_id)
            if item_id != current:
                if current is not None:
                    _emit_state(out, current, state)
                current, state = item_id, ItemState()
            if row.kind == ITEM_SEED:
                state.exists, state.status = True, _none(row.status)
                state.updated_at = _none(row.ts)
            elif row.kind == CLAIM_SEED:
                cid = int(row.claim_id)
                state.claims[cid] = {
                    "id": cid, "lost_id_id": item_id, "claimant_student_id": _int(row.student_key),
                    "claim_date": _none(row.ts), "verification_details": _none(row.verification_details),
                    "status": _none(row.status), "admin_notes": _none(row.admin_notes),
                    "processed_by": _int(row.admin_id), "processed_at": _none(row.processed_at),
                    "collection_date": _none(row.collection_date)}
            else:
                cmd = {"action": row.action, "claim_id": _int(row.claim_id), "ts": row.ts,
                       "student_key": _int(row.student_key), "admin_id": _int(row.admin_id),
                       "verification_details": _none(row.verification_details),
                       "admin_notes": _none(row.admin_notes), "refusal": _none(row.refusal)}
                o = apply_command(state, item_id, cmd)
                out.append({"rec": "outcome", "seq": int(row.seq), "action": row.action,
                            "accepted": o.accepted, "reason": o.reason,
                            "id": _int(row.out_id),
                            "lost_id_id": item_id, "item_status_before": o.item_before,
                            "item_status_after": o.item_after, "claim_status_before": o.claim_before,
                            "claim_status_after": o.claim_after})
            if len(out) >= 10000:
                yield _frame(out)
                out = []
    if current is not None:
        _emit_state(out, current, state)
    if out:
        yield _frame(out)


def request_guards(commands: DataFrame, students: DataFrame) -> DataFrame:
    """Commands (repeats dropped) with the student key and the request-level refusal, if any."""
    cmds = commands.dropDuplicates(["seq"])
    keys = students.select("student_id", F.col("id").alias("student_key"))
    # Decisions and deletions name no student; joining them would gather all their null keys in one task.
    by_student = F.coalesce(F.col("action").isin("submit", "cancel"), F.lit(False)) & F.col("student_id").isNotNull()
    cmds = (cmds.filter(by_student).join(keys, "student_id", "left")
            .unionByName(cmds.filter(~by_student), allowMissingColumns=True))
    a = F.col("action")
    pre = (F.when(~F.coalesce(a.isin(*ACTIONS), F.lit(False)), F.lit("unknown_action"))
           .when((a == "submit") & ~claim_request_ok(F.col("lost_id_id"),
                                                    F.col("verification_details")), "invalid")
           .when(a.isin("submit", "cancel") & F.col("student_key").isNull(), "student_not_found")
           .when(a.isin("approve", "reject", "collect") & ~notes_ok(a, F.col("admin_notes")),
                 "invalid"))
    return cmds.withColumn("pre_reason", pre)


def _assign_missing_claim_keys(live: DataFrame, claims: DataFrame, commands: DataFrame) -> DataFrame:
    """Give submits that carry no claim key a new one above every stored or requested key, in seq order."""
    from claimdesk.functions.ordering import with_position

    missing = live.filter((F.col("action") == "submit") & F.col("claim_id").isNull())
    # Looked up at once: each use of the commands would read both tables again.
    top = (claims.select(F.col("id").alias("k"))
           .unionByName(commands.select(F.col("claim_id").alias("k")))
           .agg(F.coalesce(F.max("k"), F.lit(0))).first()[0])
    keys = (with_position(missing.select("seq"), [F.col("seq").asc()], "_rank")
            .select("seq", (F.lit(top).cast("bigint") + F.col("_rank")).alias("_new_key")))
    return (live.join(keys, "seq", "left")
            .withColumn("claim_id", F.coalesce(F.col("claim_id"), F.col("_new_key")))
            .drop("_new_key"))


def fold_input(lost_ids: DataFrame, claims: DataFrame, live: DataFrame) -> DataFrame:
    """The commands with the items they name and those items' claims, as rows of one shape."""
    touched = live.select(F.col("lost_id_id").alias("id")).distinct()
    items = lost_ids.join(touched, "id", "left_semi").select(
        F.col("id").alias("lost_id_id"), F.lit(ITEM_SEED).alias("kind"),
        F.lit(0).alias("seq"), F.col("updated_at").alias("ts"), "status")
    seeds = claims.join(touched.withColumnRenamed("id", "lost_id_id"), "lost_id_id", "left_semi") \
        .select("lost_id_id", F.lit(CLAIM_SEED).alias("kind"), F.lit(0).alias("seq"),
                F.col("claim_date").alias("ts"), F.col("id").alias("claim_id"),
                F.col("claimant_student_id").alias("student_key"),
                F.col("processed_by").alias("admin_id"), "verification_details", "admin_notes",
                "status", "processed_at", "collection_date")
    cmds = live.withColumn("kind", F.lit(COMMAND))
    cols = [f.name for f in FOLD_INPUT.fields]

    def shape(df):
        have = set(df.columns)
        return df.select(*[F.col(f.name).cast(f.dataType) if f.name in have
                           else F.lit(None).cast(f.dataType).alias(f.name) for f in FOLD_INPUT.fields])

    return shape(items).unionByName(shape(seeds)).unionByName(shape(cmds)).select(*cols)


def replay_fold(lost_ids: DataFrame, claims: DataFrame, guarded: DataFrame,
                commands: DataFrame, long_history: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(fold output, request-level refusals) for a command log.

    ``guarded`` is the log after ``request_guards``.
    """
    guarded = guarded.withColumn("out_id", F.coalesce(F.col("claim_id"), F.col("lost_id_id")))
    refused = guarded.filter(F.col("pre_reason").isNotNull())
    live = _assign_missing_claim_keys(guarded.filter(F.col("pre_reason").isNull()), claims, commands)
    return fold_histories(lost_ids, claims, live, long_history=long_history), refused


def fold_histories(lost_ids: DataFrame, claims: DataFrame, live: DataFrame, order: tuple[str, ...] = ("seq",),
                   long_history: int | None = None) -> DataFrame:
    """Outcomes of the commands, taken per item in the given order, and the items and claims they changed."""
    long_history = LONG_HISTORY if long_history is None else long_history
    # Found first: mostly there are none, and then the rows are put together once instead of three times.
    sizes = live.select("lost_id_id").unionByName(claims.select("lost_id_id")).groupBy("lost_id_id").agg(F.count("*").alias("_rows"))
    long_items = sizes.filter(F.col("_rows") > long_history).select("lost_id_id").checkpoint()
    walked = None
    if not long_items.isEmpty():
        walked = (fold_input(lost_ids, claims, live.join(long_items, "lost_id_id", "left_semi"))
                  .repartition("lost_id_id").sortWithinPartitions("lost_id_id", "kind", *order)
                  .mapInPandas(fold_partition, FOLD_OUTPUT))
        live = live.join(long_items, "lost_id_id", "left_anti")
    folded = fold_items(fold_input(lost_ids, claims, live), order)
    shaped = folded.select(*[F.col(f.name).cast(f.dataType) if f.name in folded.columns
                             else F.lit(None).cast(f.dataType).alias(f.name) for f in FOLD_OUTPUT.fields])
    return shaped if walked is None else shaped.unionByName(walked)


def replay_outcomes(spark: SparkSession, lost_ids: DataFrame, claims: DataFrame, students: DataFrame,
                    commands: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """One outcome per command, and the fold they come from; no next tables are written.

    The guarded log and the fold are each computed once, written under out_dir
    and read back, cutting the lineage before the joins that follow.
    """
    ship_package(spark)
    guarded_path = f"{out_dir}/_guarded"
    request_guards(commands, students).write.mode("errorifexists").parquet(guarded_path)
    folded, refused = replay_fold(lost_ids, claims, spark.read.parquet(guarded_path), commands)
    fold_path = f"{out_dir}/_fold"
    folded.write.mode("errorifexists").parquet(fold_path)
    fold = spark.read.parquet(fold_path)

    refused_out = refused.select(
        "seq", "action", F.lit(False).alias("accepted"), F.col("pre_reason").alias("reason"),
        F.coalesce(F.col("claim_id"), F.col("lost_id_id")).alias("id"), "lost_id_id")
    outcomes = (fold.filter(F.col("rec") == "outcome")
                .select(*STREAM_OUTCOME_COLUMNS)
                .unionByName(refused_out, allowMissingColumns=True))
    return outcomes, fold


def write_manifest(spark: SparkSession, paths: dict[str, str], out_dir: str) -> None:
    """List the written tables and their row counts; a run without this file did not finish."""
    parts = [spark.read.parquet(path).agg(F.count("*").alias("row_count"))
             .select(F.lit(name).alias("table"), F.lit(path).alias("path"), "row_count") for name, path in paths.items()]
    reduce(DataFrame.unionByName, parts).coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/_manifest.parquet")


def write_replay(spark: SparkSession, lost_ids: DataFrame, claims: DataFrame, students: DataFrame, commands: DataFrame,
                 out_dir: str, tables_dir: str | None = None,
                 finish_items: Callable[[DataFrame], DataFrame] | None = None) -> dict[str, str]:
    """Replay the commands and write next lost_ids, next claims and outcomes under out_dir, then a manifest.

    The next lost_ids and claims go to ``tables_dir`` where one is given;
    ``finish_items`` makes last changes to the items before they are written.
    """
    outcomes, fold = replay_outcomes(spark, lost_ids, claims, students, commands, out_dir)
    item_state = fold.filter(F.col("rec") == "item").select(
        F.col("lost_id_id").alias("id"), F.col("exists").alias("_exists"),
        F.col("status").alias("_status"), F.col("updated_at").alias("_updated_at"))
    next_items = (lost_ids.join(item_state, "id", "left")
                  .filter(F.coalesce(F.col("_exists"), F.lit(True)))
                  .withColumn("status", F.when(F.col("_exists").isNotNull(), F.col("_status"))
                              .otherwise(F.col("status")))
                  .withColumn("updated_at", F.when(F.col("_exists").isNotNull(), F.col("_updated_at"))
                              .otherwise(F.col("updated_at")))
                  .select(*SCHEMAS["lost_ids"].fieldNames()))
    if finish_items:
        next_items = finish_items(next_items)
    changed_items = item_state.select(F.col("id").alias("lost_id_id"))
    claim_cols = SCHEMAS["claims"].fieldNames()
    next_claims = (claims.join(changed_items, "lost_id_id", "left_anti").select(*claim_cols)
                   .unionByName(fold.filter(F.col("rec") == "claim").select(*claim_cols)))

    tables_dir = tables_dir or out_dir
    paths = {"lost_ids": f"{tables_dir}/lost_ids.parquet", "claims": f"{tables_dir}/claims.parquet",
             "outcomes": f"{out_dir}/outcomes.parquet"}
    next_items.write.mode("errorifexists").parquet(paths["lost_ids"])
    next_claims.write.mode("errorifexists").parquet(paths["claims"])
    outcomes.write.mode("errorifexists").parquet(paths["outcomes"])
    write_manifest(spark, paths, out_dir)
    return paths


def replay(spark: SparkSession, lost_ids: DataFrame, claims: DataFrame, students: DataFrame, commands: DataFrame,
           out_dir: str, tables_dir: str | None = None,
           finish_items: Callable[[DataFrame], DataFrame] | None = None) -> dict[str, DataFrame]:
    """Replay and return the written next tables and outcomes as DataFrames; arguments as for ``write_replay``."""
    paths = write_replay(spark, lost_ids, claims, students, commands, out_dir, tables_dir, finish_items)
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Commands per action and outcome (reason NULL when accepted), with the share of the action."""
    per = outcomes.groupBy("action", "reason").agg(F.count("*").alias("n_commands"))
    totals = outcomes.groupBy("action").agg(F.count("*").alias("_total"))
    return (per.join(totals, "action")
            .select("action", "reason", "n_commands",
                    (F.col("n_commands") / F.col("_total")).cast("double").alias("share")))


def changed_claims(claims: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The claims of items that an accepted command changed; a replay leaves all others as they were."""
    touched = outcomes.filter("accepted").select("lost_id_id").distinct()
    return claims.join(touched, "lost_id_id", "left_semi").select(*claims.columns)


def change_set(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """Row-level changes that turn ``before`` into ``after``: insert, update or delete.

    Rows are compared by key with NULL-safe equality on every column; a
    delete carries only its key.
    """
    cols = [c for c in after.columns if c != key]
    b = before.select(key, F.struct(*cols).alias("_b"))
    a = after.select(key, F.struct(*cols).alias("_a"))
    both = b.join(a, key, "full")
    op = (F.when(F.col("_b").isNull(), "insert").when(F.col("_a").isNull(), "delete")
          .when(~F.col("_a").eqNullSafe(F.col("_b")), "update"))
    return (both.withColumn("op", op).filter(F.col("op").isNotNull())
            .select("op", key, *[F.col(f"_a.{c}").alias(c) for c in cols]))


def merge_change_set(table: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """Apply a change set: upsert inserts and updates by key, remove deletes."""
    kept = table.join(changes.select(key), key, "left_anti").select(*table.columns)
    upserts = changes.filter(F.col("op") != "delete").select(*table.columns)
    return kept.unionByName(upserts)
