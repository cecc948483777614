"""Table-change and lifecycle jobs over a tables folder.

Each job writes its results -- the next version of the tables it changes
and its outcomes -- to a fresh folder under the shared work folder and
returns the outcomes read back from there.  Input tables are never
overwritten.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimdesk.operators import archives as AR
from claimdesk.operators import changes as C
from claimdesk.operators import claim_actions as CA
from claimdesk.operators import lifecycle as LC
from claimdesk.operators.images import unneeded_files
from claimdesk.operators.listings import claim_receipt
from claimdesk.session import new_run_dir
from claimdesk.sources.sinks import read_csv, write_csv
from claimdesk.sources.tables import Snapshot, read_table


def _write(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    out = {}
    for name, df in tables.items():
        path = f"{folder}/{name}.parquet"
        df.write.mode("errorifexists").parquet(path)
        out[name] = spark.read.parquet(path)
    return out


def append_with_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, added = C.append_with_defaults(read_table(spark, tables_dir, "lost_ids"),
                                       read_table(spark, tables_dir, "new_items"))
    folder = new_run_dir(spark, "append-items")
    return _write(spark, folder, {"new_lost_ids": added, "appended": rows})["appended"]


def register_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    outcomes, nxt = C.register_students(read_table(spark, tables_dir, "students"),
                                        read_table(spark, tables_dir, "signups"))
    folder = new_run_dir(spark, "register-students")
    return _write(spark, folder, {"outcomes": outcomes, "students": nxt})["outcomes"]


def register_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = lambda n: read_table(spark, tables_dir, n)
    outcomes, nxt = C.register_items(t("lost_ids"), t("new_items"), t("uploads"), t("admins"))
    folder = new_run_dir(spark, "register-items")
    return _write(spark, folder, {"outcomes": outcomes, "lost_ids": nxt})["outcomes"]


def patch_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = lambda n: read_table(spark, tables_dir, n)
    folder = new_run_dir(spark, "patch-items")
    outcomes, nxt, released = C.patch_items(t("lost_ids"), t("item_patches"), t("uploads"))
    return _write(spark, folder, {"outcomes": outcomes, "lost_ids": nxt,
                                  "released_images": released})["outcomes"]


def bulk_approve(spark: SparkSession, tables_dir: str) -> DataFrame:
    outcomes, nxt = C.bulk_approve(read_table(spark, tables_dir, "claims"),
                                   read_table(spark, tables_dir, "bulk_approvals"))
    folder = new_run_dir(spark, "bulk-approve")
    return _write(spark, folder, {"outcomes": outcomes, "claims": nxt})["outcomes"]


def _replay(spark: SparkSession, tables_dir: str, name: str):
    s = Snapshot.read(spark, tables_dir)
    commands = read_table(spark, tables_dir, "commands")
    folder = new_run_dir(spark, name)
    return s, folder, LC.replay(spark, s.lost_ids, s.claims, s.students, commands, folder)


def _claim_action(spark: SparkSession, tables_dir: str, action, name: str, by_student: bool = False):
    """Apply one action's commands; write the outcomes and the next snapshot."""
    s = Snapshot.read(spark, tables_dir)
    people = [s.students] if by_student else []
    folder = new_run_dir(spark, name)
    out = _write(spark, folder, action(s.lost_ids, s.claims, *people, read_table(spark, tables_dir, "commands")))
    return s, folder, out


def submit_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _claim_action(spark, tables_dir, CA.submit, "submit-claims", by_student=True)[2]["outcomes"]


def cancel_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _claim_action(spark, tables_dir, CA.cancel, "cancel-claims", by_student=True)[2]["outcomes"]


def approve_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approvals; also writes the receipts of the approved claims beside the next tables."""
    s, folder, out = _claim_action(spark, tables_dir, CA.approve, "approve-claims")
    approved = out["outcomes"].filter("accepted").select("id")
    receipts = claim_receipt(out["claims"].join(approved, "id", "left_semi"), s.lost_ids, s.students)
    _write(spark, folder, {"receipts": receipts})
    return out["outcomes"]


def reject_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _claim_action(spark, tables_dir, CA.reject, "reject-claims")[2]["outcomes"]


def collect_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _claim_action(spark, tables_dir, CA.collect, "collect-claims")[2]["outcomes"]


def delete_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deletions; also lists the image files the deleted items release."""
    s, folder, out = _claim_action(spark, tables_dir, CA.delete, "delete-items")
    deleted = out["outcomes"].filter("accepted").select("id")
    released = (s.lost_ids.join(deleted, "id", "left_semi")
                .filter(F.col("image_filename").isNotNull()).select("id", "image_filename"))
    _write(spark, folder, {"released_images": released})
    return out["outcomes"]


def replay_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replay(spark, tables_dir, "replay")[2]["outcomes"].select(*LC.OUTCOME_COLUMNS)


def _outcomes(spark: SparkSession, tables_dir: str, name: str) -> tuple[Snapshot, DataFrame, DataFrame]:
    """The snapshot, the commands and their outcomes, without the next tables."""
    s, commands = Snapshot.read(spark, tables_dir), read_table(spark, tables_dir, "commands")
    outcomes, _ = LC.replay_outcomes(spark, s.lost_ids, s.claims, s.students, commands, new_run_dir(spark, name))
    return s, commands, outcomes


def lifecycle_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LC.outcome_counts(_outcomes(spark, tables_dir, "outcome-counts")[2])


def claims_change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change set from the snapshot claims to the replayed claims, merged back as a check."""
    s, folder, out = _replay(spark, tables_dir, "replay")
    before, after = (LC.changed_claims(claims, out["outcomes"]) for claims in (s.claims, out["claims"]))
    changes = _write(spark, folder, {"claims_changes": LC.change_set(before, after)})
    merged = LC.merge_change_set(s.claims, changes["claims_changes"])
    _write(spark, folder, {"claims_merged": merged})
    return changes["claims_changes"]


def archive_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write old finished claims to an archive by month and the rest as the next claims table."""
    archived, live = AR.split_old_claims(read_table(spark, tables_dir, "claims"), read_table(spark, tables_dir, "lost_ids"))
    folder = new_run_dir(spark, "archive-claims")
    archived.write.partitionBy("archive_month").parquet(f"{folder}/archive.parquet")
    _write(spark, folder, {"claims": live})
    return spark.read.schema(archived.schema).parquet(f"{folder}/archive.parquet")


def pseudonymised_export(spark: SparkSession, tables_dir: str, secret: str | None = None,
                         min_students: int = 5) -> DataFrame:
    """Write coded claims as CSV.

    The secret is the argument, else ``spark.claimdesk.exportSecret``, else a
    random one, whose codes match no other export.
    """
    s = Snapshot.read(spark, tables_dir)
    secret = secret or spark.conf.get("spark.claimdesk.exportSecret", None) or secrets.token_hex(32)
    rows = AR.pseudonymised_claims(s.claims, s.lost_ids, s.students, secret, min_students)
    folder = new_run_dir(spark, "pseudonymised-export")
    write_csv(rows, folder)
    return read_csv(spark, folder, rows.schema)


def student_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages to students about the decisions in the command log."""
    s, commands, outcomes = _outcomes(spark, tables_dir, "student-updates")
    return AR.student_updates(outcomes, commands, s.lost_ids, s.claims, s.students)


def roll_forward_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all requests to the snapshot; returns the changed rows of its tables."""
    return _roll_forward(spark, tables_dir)[1]


def clean_up_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored image files that no card needs once all requests are applied."""
    folder, _ = _roll_forward(spark, tables_dir)
    t = lambda n: read_table(spark, tables_dir, n)
    return unneeded_files(t("stored_files"), spark.read.parquet(f"{folder}/snapshot/lost_ids.parquet"), t("lost_ids"), t("uploads"))


def _roll_forward(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    """Apply all requests to the snapshot: signups, registrations, edits, bulk approvals, then commands.

    Each stage starts from the tables that the stage before wrote.  The run's
    folder ends up with the next snapshot, the refused requests with their
    reasons and the image files that edits and deletions released.  A
    manifest of the snapshot is written last: a folder without it holds a broken
    run.  Returns the folder and the changed rows of the snapshot tables.
    """
    t = lambda n: read_table(spark, tables_dir, n)
    s = Snapshot.read(spark, tables_dir)
    folder = new_run_dir(spark, "roll-forward")

    outcomes, students = C.register_students(s.students, t("signups"))
    signups = _write(spark, f"{folder}/signups", {"outcomes": outcomes})["outcomes"]
    students = _write(spark, f"{folder}/snapshot", {"students": students, "admins": s.admins})["students"]
    outcomes, items = C.register_items(s.lost_ids, t("new_items"), t("uploads"), s.admins)
    added = _write(spark, f"{folder}/new_items", {"outcomes": outcomes, "lost_ids": items})
    outcomes, items, released = C.patch_items(added["lost_ids"], t("item_patches"), t("uploads"))
    items = C.keep_later_update(items, added["lost_ids"], added["outcomes"].filter("accepted"))
    edited = _write(spark, f"{folder}/item_patches", {"outcomes": outcomes, "lost_ids": items, "released": released})
    outcomes, claims = C.bulk_approve(s.claims, t("bulk_approvals"))
    bulk = _write(spark, f"{folder}/bulk_approvals", {"outcomes": outcomes, "claims": claims})
    changed = added["outcomes"].unionByName(edited["outcomes"]).filter("accepted")
    # The replay's tables are the snapshot's, so they are written there at once.
    final = LC.replay(spark, edited["lost_ids"], bulk["claims"], students, t("commands"), f"{folder}/commands", f"{folder}/snapshot",
                      lambda items: C.keep_later_update(items, edited["lost_ids"], changed))

    stages = {"signups": signups, "new_items": added["outcomes"], "item_patches": edited["outcomes"],
              "bulk_approvals": bulk["outcomes"], "commands": final["outcomes"]}
    refused = reduce(DataFrame.unionByName, [
        o.filter("NOT accepted").select(F.lit(name).alias("requests"), "seq", "reason") for name, o in stages.items()])
    deleted = (edited["lost_ids"].filter("image_filename IS NOT NULL").select("id", "image_filename")
               .join(final["lost_ids"], "id", "left_anti"))
    _write(spark, folder, {"refused": refused,
                           "released_images": edited["released"].select("id", "image_filename").unionByName(deleted)})

    # Claims submitted without a key got one in the replay; the report shows them without.
    named = t("commands").select(F.col("claim_id").alias("id")).distinct().withColumn("named", F.lit(True))
    claim_changes = LC.change_set(s.claims, final["claims"]).join(named, "id", "left").withColumn(
        "id", F.when((F.col("op") != "insert") | F.col("named"), F.col("id")))
    changes = {"students": LC.change_set(s.students, students).withColumn("status", F.lit(None).cast("string")),
               "lost_ids": LC.change_set(s.lost_ids, final["lost_ids"]), "claims": claim_changes}
    report = reduce(DataFrame.unionByName, [
        c.select(F.lit(name).alias("table"), "id", "op", "status") for name, c in changes.items()])
    changed_rows = _write(spark, folder, {"changes": report})["changes"]
    LC.write_manifest(spark, {name: f"{folder}/snapshot/{name}.parquet" for name in ("admins", "students", "lost_ids", "claims")}, folder)
    return folder, changed_rows
