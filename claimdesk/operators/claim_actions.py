"""Claim commands of one action, applied to the snapshot as if one by one in seq order.

With a single action the outcome of a command depends on the others only
through the first one that succeeds on the same item or claim. So all guards
are joins against the snapshot, and the first eligible ``seq`` of each key is
an aggregate: no step handles a key's commands in order.

Every function returns a dict with ``outcomes`` (seq, accepted, reason, id)
and the next ``lost_ids`` and ``claims`` tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimdesk.functions.ordering import with_position
from claimdesk.operators.claim_rules import APPROVE_NOTE, COLLECT_NOTE
from claimdesk.operators.validation import claim_request_ok, notes_ok


def _commands(commands: DataFrame, action: str) -> DataFrame:
    """The action's commands without repeated deliveries."""
    return commands.filter(F.col("action") == action).dropDuplicates(["seq"])


def _with_student_key(rows: DataFrame, students: DataFrame) -> DataFrame:
    return rows.join(students.select("student_id", F.col("id").alias("student_key")), "student_id", "left")


def _with_claim(rows: DataFrame, claims: DataFrame) -> DataFrame:
    """Add the claim that a command names, if it is one on the command's item."""
    named = claims.select(F.col("id").alias("claim_id"), "lost_id_id", F.col("status").alias("claim_status"),
                          F.col("claimant_student_id").alias("claimant"))
    return rows.join(named, ["claim_id", "lost_id_id"], "left")


def _first_wins(rows: DataFrame, key: str, later: str) -> DataFrame:
    """Accept the first command without a reason on each key; refuse the others with ``later``."""
    firsts = rows.filter("reason IS NULL").groupBy(key).agg(F.min("seq").alias("first_seq"))
    return (rows.join(firsts, key, "left")
            .withColumn("reason", F.when(F.col("reason").isNull() & (F.col("seq") > F.col("first_seq")), later)
                        .otherwise(F.col("reason"))))


def _outcomes(rows: DataFrame, key: str = "claim_id") -> DataFrame:
    return rows.select("seq", F.col("reason").isNull().alias("accepted"), "reason", F.col(key).alias("id"))


def _set(table: DataFrame, changes: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Give columns new values in the rows that have a change (matched by id)."""
    joined = table.join(changes.withColumn("_changed", F.lit(True)), "id", "left")
    return joined.select(*[F.when(F.col("_changed"), values[c]).otherwise(table[c]).alias(c) if c in values else table[c]
                           for c in table.columns])


def _release(lost_ids: DataFrame, accepted: DataFrame, status: str) -> DataFrame:
    """The items with the status that accepted commands leave, as of the last of them."""
    last = accepted.groupBy(F.col("lost_id_id").alias("id")).agg(F.max_by("ts", "seq").alias("_ts"))
    return _set(lost_ids, last, {"status": F.lit(status), "updated_at": F.col("_ts")})


def submit(lost_ids: DataFrame, claims: DataFrame, students: DataFrame, commands: DataFrame) -> dict[str, DataFrame]:
    """New claims on available items; the first eligible student gets the item.

    A command without a claim key is given one above all known keys in the
    next claims table; its outcome keeps the null.
    """
    items = lost_ids.select(F.col("id").alias("lost_id_id"), F.lit(True).alias("_exists"), F.col("status").alias("_status"))
    held = claims.select("lost_id_id", F.col("claimant_student_id").alias("student_key")).distinct().withColumn("_held", F.lit(True))
    rows = (_with_student_key(_commands(commands, "submit"), students).join(items, "lost_id_id", "left")
            .join(held, ["lost_id_id", "student_key"], "left")
            .withColumn("reason", F.when(~claim_request_ok(F.col("lost_id_id"), F.col("verification_details")), "invalid")
                        .when(F.col("student_key").isNull(), "student_not_found")
                        .when(F.col("_exists").isNull(), "item_not_found")
                        .when(~F.col("_status").eqNullSafe("available"), "not_available")
                        .when(F.col("_held"), "duplicate")))
    rows = _first_wins(rows, "lost_id_id", "not_available")
    # Once someone has the item, a repeated claim is refused for that first.
    rows = rows.withColumn("reason", F.when((F.col("reason") == "duplicate") & (F.col("seq") > F.col("first_seq")),
                                            "not_available").otherwise(F.col("reason"))).checkpoint()
    accepted = rows.filter("reason IS NULL")
    top = (claims.select("id").union(rows.select("claim_id")).agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top")))
    new_keys = (with_position(accepted.filter("claim_id IS NULL").select("seq"), [F.col("seq").asc()], "_rank")
                .crossJoin(top).select("seq", (F.col("_top") + F.col("_rank")).alias("_new_key")))
    added = accepted.join(new_keys, "seq", "left").select(
        F.coalesce("claim_id", "_new_key").alias("id"), "lost_id_id", F.col("student_key").alias("claimant_student_id"),
        F.col("ts").alias("claim_date"), "verification_details", F.lit("pending").alias("status"))
    return {"outcomes": _outcomes(rows), "lost_ids": _release(lost_ids, accepted, "claimed"),
            "claims": claims.unionByName(added, allowMissingColumns=True)}


def cancel(lost_ids: DataFrame, claims: DataFrame, students: DataFrame, commands: DataFrame) -> dict[str, DataFrame]:
    """Pending claims withdrawn by the student who made them; the claim is removed and the item free again."""
    rows = _with_claim(_with_student_key(_commands(commands, "cancel"), students), claims)
    own = F.coalesce(F.col("claimant") == F.col("student_key"), F.lit(False))
    rows = rows.withColumn("reason", F.when(F.col("student_key").isNull(), "student_not_found")
                           .when(~own, "claim_not_found")
                           .when(~F.col("claim_status").eqNullSafe("pending"), "not_pending"))
    rows = _first_wins(rows, "claim_id", "claim_not_found").checkpoint()
    accepted = rows.filter("reason IS NULL")
    return {"outcomes": _outcomes(rows), "lost_ids": _release(lost_ids, accepted, "available"),
            "claims": claims.join(accepted.select(F.col("claim_id").alias("id")), "id", "left_anti").select(claims.columns)}


def _decide(claims: DataFrame, commands: DataFrame, action: str, needed: str) -> DataFrame:
    """Commands of staff on claims that must have the status ``needed``."""
    rows = _with_claim(_commands(commands, action), claims)
    rows = rows.withColumn("reason", F.when(~notes_ok(F.col("action"), F.col("admin_notes")), "invalid")
                           .when(F.col("claimant").isNull(), "claim_not_found")
                           .when(~F.col("claim_status").eqNullSafe(needed), f"not_{needed}"))
    return _first_wins(rows, "claim_id", f"not_{needed}").checkpoint()


def _decided(claims: DataFrame, accepted: DataFrame, status: str, note: str | None, time: str) -> DataFrame:
    changes = accepted.select(F.col("claim_id").alias("id"), F.col("admin_notes").alias("_notes"),
                              F.col("admin_id").alias("_admin"), F.col("ts").alias("_ts"))
    notes = F.when(F.length("_notes") > 0, F.col("_notes")).otherwise(note) if note else F.col("_notes")
    return _set(claims, changes, {"status": F.lit(status), "admin_notes": notes, "processed_by": F.col("_admin"),
                                  time: F.col("_ts")})


def approve(lost_ids: DataFrame, claims: DataFrame, commands: DataFrame) -> dict[str, DataFrame]:
    """Pending claims approved by staff; the item stays as it is."""
    rows = _decide(claims, commands, "approve", "pending")
    return {"outcomes": _outcomes(rows), "lost_ids": lost_ids,
            "claims": _decided(claims, rows.filter("reason IS NULL"), "approved", APPROVE_NOTE, "processed_at")}


def reject(lost_ids: DataFrame, claims: DataFrame, commands: DataFrame) -> dict[str, DataFrame]:
    """Pending claims rejected by staff with a reason; the item is free again."""
    rows = _decide(claims, commands, "reject", "pending")
    accepted = rows.filter("reason IS NULL")
    return {"outcomes": _outcomes(rows), "lost_ids": _release(lost_ids, accepted, "available"),
            "claims": _decided(claims, accepted, "rejected", None, "processed_at")}


def collect(lost_ids: DataFrame, claims: DataFrame, commands: DataFrame) -> dict[str, DataFrame]:
    """Approved claims handed over; the item is returned."""
    rows = _decide(claims, commands, "collect", "approved")
    accepted = rows.filter("reason IS NULL")
    return {"outcomes": _outcomes(rows), "lost_ids": _release(lost_ids, accepted, "returned"),
            "claims": _decided(claims, accepted, "collected", COLLECT_NOTE, "collection_date")}


def delete(lost_ids: DataFrame, claims: DataFrame, commands: DataFrame) -> dict[str, DataFrame]:
    """Items removed with all their claims, unless one is pending."""
    pending = (claims.filter("status = 'pending'").select("lost_id_id").distinct().withColumn("_pending", F.lit(True)))
    items = lost_ids.select(F.col("id").alias("lost_id_id"), F.lit(True).alias("_exists"))
    rows = (_commands(commands, "delete_item").join(items, "lost_id_id", "left").join(pending, "lost_id_id", "left")
            .withColumn("reason", F.when(F.col("_exists").isNull(), "item_not_found").when(F.col("_pending"), "has_pending_claim")))
    rows = _first_wins(rows, "lost_id_id", "item_not_found").checkpoint()
    gone = rows.filter("reason IS NULL").select("lost_id_id")
    return {"outcomes": _outcomes(rows, "lost_id_id"),
            "lost_ids": lost_ids.join(gone.withColumnRenamed("lost_id_id", "id"), "id", "left_anti").select(lost_ids.columns),
            "claims": claims.join(gone, "lost_id_id", "left_anti").select(claims.columns)}
