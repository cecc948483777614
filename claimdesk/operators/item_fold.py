"""Apply each item's commands in order with Spark expressions alone.

``claim_rules.apply_command`` states the same rules for one command at a time;
the tests hold both against a plain sequential model.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimdesk.operators.claim_rules import APPROVE_NOTE, COLLECT_NOTE

CLAIM = ("struct<claimant_student_id: bigint, claim_date: timestamp, verification_details: string, status: string, "
         "admin_notes: string, processed_by: bigint, processed_at: timestamp, collection_date: timestamp>")
OUTCOME = ("struct<seq: bigint, action: string, reason: string, id: bigint, item_status_before: string, item_status_after: string, "
           "claim_status_before: string, claim_status_after: string>")
STATE = (f"struct<exists: boolean, status: string, updated_at: timestamp, changed: boolean, "
         f"claims: map<bigint, {CLAIM}>, outcomes: array<{OUTCOME}>>")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _refusal(state: Column, command: Column, claim: Column) -> Column:
    """Why the item's state does not allow the command; null if it does."""
    claims = F.map_values(state["claims"])
    submit = (F.when(~state["exists"], "item_not_found")
              .when(~state["status"].eqNullSafe("available"), "not_available")
              .when(F.exists(claims, lambda c: c["claimant_student_id"] == command["student_key"]), "duplicate")
              .when(claim.isNotNull(), "constraint"))
    delete = (F.when(~state["exists"], "item_not_found")
              .when(F.exists(claims, lambda c: c["status"] == "pending"), "has_pending_claim"))
    stranger = (command["action"] == "cancel") & ~claim["claimant_student_id"].eqNullSafe(command["student_key"])
    other = (F.when(claim.isNull() | stranger, "claim_not_found")
             .when((command["action"] == "collect") & ~claim["status"].eqNullSafe("approved"), "not_approved")
             .when((command["action"] != "collect") & ~claim["status"].eqNullSafe("pending"), "not_pending"))
    by_state = F.when(command["action"] == "submit", submit).when(command["action"] == "delete_item", delete).otherwise(other)
    return F.coalesce(command["refusal"], by_state)


def _changed_claim(command: Column, claim: Column) -> Column:
    """The claim after an accepted submit, approval, rejection or hand-over."""
    def noted(default: str) -> Column:
        return F.when(command["admin_notes"] != "", command["admin_notes"]).otherwise(default)

    nothing = F.lit(None)
    new = F.struct(command["student_key"], command["ts"], command["verification_details"], F.lit("pending"), nothing, nothing, nothing, nothing)
    kept = [claim[name] for name in ("claimant_student_id", "claim_date", "verification_details")]
    approved = F.struct(*kept, F.lit("approved"), noted(APPROVE_NOTE), command["admin_id"], command["ts"], claim["collection_date"])
    rejected = F.struct(*kept, F.lit("rejected"), command["admin_notes"], command["admin_id"], command["ts"], claim["collection_date"])
    collected = F.struct(*kept, F.lit("collected"), noted(COLLECT_NOTE), command["admin_id"], claim["processed_at"], command["ts"])
    return (F.when(command["action"] == "submit", new.cast(CLAIM)).when(command["action"] == "approve", approved.cast(CLAIM))
            .when(command["action"] == "reject", rejected.cast(CLAIM)).otherwise(collected.cast(CLAIM)))


def _next_state(state: Column, command: Column, claim: Column, reason: Column) -> Column:
    action, accepted = command["action"], reason.isNull()
    deleted = accepted & (action == "delete_item")
    others = F.map_filter(state["claims"], lambda key, _: key != command["claim_id"])
    claims = (F.when(~accepted, state["claims"]).when(deleted, F.map_filter(state["claims"], lambda key, _: F.lit(False)))
              .when(action == "cancel", others)
              .otherwise(F.map_concat(others, F.create_map(command["claim_id"], _changed_claim(command, claim)))))
    # Approvals leave the item as it is, and so do all changes to claims whose item is gone.
    moves = accepted & state["exists"] & (action != "approve")
    moved = (F.when(action == "submit", "claimed").when(action.isin("cancel", "reject"), "available")
             .when(action == "collect", "returned"))
    status = F.when(moves, moved).otherwise(state["status"])
    claim_before = F.when(action != "delete_item", claim["status"])
    claim_after = F.when(~accepted, claim_before).when(~action.isin("delete_item", "cancel"), _changed_claim(command, claim)["status"])
    outcome = F.struct(command["seq"], action, reason, command["out_id"], F.when(state["exists"], state["status"]),
                       F.when(state["exists"] & ~deleted, status), claim_before, claim_after).cast(OUTCOME)
    return F.struct(state["exists"] & ~deleted, status, F.when(moves & ~deleted, command["ts"]).otherwise(state["updated_at"]),
                    state["changed"] | accepted, claims, F.concat(state["outcomes"], F.array(outcome))).cast(STATE)


def _apply(state: Column, command: Column) -> Column:
    return _with(F.struct(state.alias("state"), command.alias("command"), state["claims"][command["claim_id"]].alias("claim")),
                 lambda x: _with(F.struct(x.alias("x"), _refusal(x["state"], x["command"], x["claim"]).alias("reason")),
                                 lambda y: _next_state(y["x"]["state"], y["x"]["command"], y["x"]["claim"], y["reason"])))


def fold_items(rows: DataFrame, order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Outcomes of all commands, and the final rows of items that changed and of their claims.

    ``rows`` holds an item (kind 0), its claims (1) and its commands (2), which
    apply in the order of the columns ``order``; ``rec`` tells outcomes, items and
    claims of the result apart.
    """
    keys = {name: F.col(name).cast("long") for name in ("claim_id", "student_key", "admin_id", "out_id")}
    typed = rows.withColumns(keys)
    claim = F.struct("student_key", "ts", "verification_details", "status", "admin_notes", "admin_id", "processed_at",
                     "collection_date").cast(CLAIM)
    fields = ("seq", "ts", "action", "claim_id", "student_key", "admin_id", "verification_details", "admin_notes", "out_id", "refusal")
    command = F.struct(*order, *[name for name in fields if name not in order])
    items = typed.groupBy("lost_id_id").agg(
        F.max(F.when(F.col("kind") == 0, F.struct("status", "ts"))).alias("item"),
        F.collect_list(F.when(F.col("kind") == 1, F.struct("claim_id", claim.alias("claim")))).alias("claims"),
        F.sort_array(F.collect_list(F.when(F.col("kind") == 2, command))).alias("commands"))
    start = F.struct(F.col("item").isNotNull(), F.col("item.status"), F.col("item.ts"), F.lit(False),
                     F.map_from_entries("claims"), F.array().cast(f"array<{OUTCOME}>")).cast(STATE)
    folded = items.select("lost_id_id", F.aggregate("commands", start, _apply).alias("state"))
    changed_item = F.when(F.col("state.changed"), F.array(F.struct("state.exists", "state.status", "state.updated_at")))
    changed_claims = F.when(F.col("state.changed"), F.map_entries("state.claims"))
    # One pass over the folded items gives all three kinds of rows.
    parts = folded.select("lost_id_id", F.explode(F.concat(
        F.transform("state.outcomes", lambda o: _part("outcome", outcome=o)),
        F.coalesce(F.transform(changed_item, lambda i: _part("item", item=i)), F.array().cast(f"array<{PART}>")),
        F.coalesce(F.transform(changed_claims, lambda c: _part("claim", key=c["key"], claim=c["value"])), F.array().cast(f"array<{PART}>")))).alias("part"))
    of = F.col("part")
    return parts.select(
        of["rec"].alias("rec"), "lost_id_id", *[of["outcome"][n].alias(n) for n in (
            "seq", "action", "reason", "item_status_before", "item_status_after", "claim_status_before", "claim_status_after")],
        F.when(of["rec"] == "outcome", of["outcome"]["reason"].isNull()).alias("accepted"),
        F.coalesce(of["outcome"]["id"], of["key"]).alias("id"), of["item"]["exists"].alias("exists"),
        F.coalesce(of["item"]["status"], of["claim"]["status"]).alias("status"), of["item"]["updated_at"].alias("updated_at"),
        *[of["claim"][n].alias(n) for n in ("claimant_student_id", "claim_date", "verification_details", "admin_notes",
                                            "processed_by", "processed_at", "collection_date")])


ITEM = "struct<exists: boolean, status: string, updated_at: timestamp>"
PART = f"struct<rec: string, key: bigint, outcome: {OUTCOME}, item: {ITEM}, claim: {CLAIM}>"


def _part(rec: str, **fields: Column) -> Column:
    given = [fields.get(name, F.lit(None)) for name in ("key", "outcome", "item", "claim")]
    return F.struct(F.lit(rec), *given).cast(PART)
