"""Validation, audit, analytics and file jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimdesk.operators import analytics as A
from claimdesk.operators import audits as AU
from claimdesk.operators import histories as H
from claimdesk.operators import images as IM
from claimdesk.operators import validation as V
from claimdesk.session import new_run_dir
from claimdesk.sources.tables import Snapshot, load_snapshot as _load, read_table


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def validate_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.validate_signups(_t(spark, tables_dir, "signups"))


def validate_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.validate_items(_t(spark, tables_dir, "new_items"))


def validate_item_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.validate_item_patches(_t(spark, tables_dir, "item_patches"))


def validate_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.validate_decisions(_t(spark, tables_dir, "commands"),
                                _t(spark, tables_dir, "bulk_approvals"))


def validate_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.validate_claims(_t(spark, tables_dir, "commands"))


def validate_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.validate_images(_t(spark, tables_dir, "uploads"))


def constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Snapshot.read(spark, tables_dir)
    return AU.constraint_audit(s.admins, s.students, s.lost_ids, s.claims)


def invariant_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.invariant_audit(_t(spark, tables_dir, "lost_ids"), _t(spark, tables_dir, "claims"))


def admin_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Snapshot.read(spark, tables_dir)
    return A.admin_activity(s.admins, s.lost_ids, s.claims)


def serial_claimants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.serial_claimants(_t(spark, tables_dir, "claims"), _t(spark, tables_dir, "students"))


def daily_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_backlog(_t(spark, tables_dir, "claims"))


def repeat_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.repeat_cards(_t(spark, tables_dir, "lost_ids"))


def card_owner_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.card_owner_match(_t(spark, tables_dir, "lost_ids"), _t(spark, tables_dir, "students"))


def claimant_card_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Snapshot.read(spark, tables_dir)
    return A.claimant_card_mismatch(s.claims, s.lost_ids, s.students)


def turnaround_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.turnaround_percentiles(_t(spark, tables_dir, "claims"), _t(spark, tables_dir, "lost_ids"))


def distinct_clients_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.distinct_clients_daily(_t(spark, tables_dir, "request_log"))


def request_rate_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.request_rate_windows(_t(spark, tables_dir, "request_log"))


def late_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.late_commands(_t(spark, tables_dir, "commands"))


def card_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.card_status_history(_t(spark, tables_dir, "lost_ids"), _t(spark, tables_dir, "claims"))


def claim_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.claim_rings(_t(spark, tables_dir, "claims"), _t(spark, tables_dir, "students"))


def claim_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Snapshot.read(spark, tables_dir)
    return H.claim_triage(s.claims, s.lost_ids, s.students)


def image_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IM.image_manifest(_t(spark, tables_dir, "stored_files"), _t(spark, tables_dir, "uploads"))


def image_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IM.image_reconcile(_t(spark, tables_dir, "lost_ids"), _t(spark, tables_dir, "stored_files"))


def load_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the snapshot tables typed in a fresh folder; one row per table with its count."""
    return _load(spark, tables_dir, new_run_dir(spark, "snapshot"))
