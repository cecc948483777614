"""Search, listing, feed and export jobs over a tables folder.

Parameters that a listing needs but a folder of tables cannot supply are
fixed here (a search term) or chosen from the data by Spark (the student
whose claims are listed), never collected to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimdesk.operators import exports as X
from claimdesk.operators import feed as FD
from claimdesk.operators import listings as L
from claimdesk.session import new_run_dir
from claimdesk.sources.sinks import read_csv, read_json, write_csv, write_json
from claimdesk.sources.tables import Snapshot, read_table

# Default search term of the keyword search job: a place name written with
# and without an accent in the desk's data ('Café', 'Cafe').
DEFAULT_TERM = "cafe"
# Default typed fragment of the suggestion job.
DEFAULT_FRAGMENT = "an"


def _snap(spark: SparkSession, tables_dir: str) -> Snapshot:
    return Snapshot.read(spark, tables_dir)


def keyword_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.keyword_search(read_table(spark, tables_dir, "lost_ids"), DEFAULT_TERM)


def browse_available(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.browse_available(read_table(spark, tables_dir, "lost_ids")).orderBy(*L.browse_order())


def paginate(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = L.browse_available(read_table(spark, tables_dir, "lost_ids"))
    return L.paginate(rows, L.browse_order(), page=1, limit=10)


def page_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = L.browse_available(read_table(spark, tables_dir, "lost_ids"))
    return L.page_totals(rows, page=1, limit=10)


def available_item_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.available_item_lookup(read_table(spark, tables_dir, "lost_ids"),
                                   read_table(spark, tables_dir, "item_patches"))


def search_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.search_suggestions(read_table(spark, tables_dir, "lost_ids"), DEFAULT_FRAGMENT)


def item_with_admin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.item_with_admin(read_table(spark, tables_dir, "lost_ids"),
                             read_table(spark, tables_dir, "admins"))


def item_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _snap(spark, tables_dir)
    return L.item_register(s.lost_ids, s.admins, s.claims)


def item_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _snap(spark, tables_dir)
    return L.item_history(s.lost_ids, s.admins, s.claims, s.students)


def item_history_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item histories written as JSON documents (nulls kept) and read back."""
    rows = item_history(spark, tables_dir)
    out = new_run_dir(spark, "item-history-json")
    write_json(rows, out)
    return read_json(spark, out, rows.schema)


def claim_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _snap(spark, tables_dir)
    return L.claim_register(s.claims, s.lost_ids, s.students, s.admins)


def sort_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _snap(spark, tables_dir)
    return L.sort_claims(s.claims, s.lost_ids, s.students, s.admins)


def claim_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _snap(spark, tables_dir)
    decisions = (read_table(spark, tables_dir, "commands")
                 .filter(F.col("action").isin("approve", "reject", "collect")
                         & F.col("claim_id").isNotNull())
                 .select(F.col("claim_id").alias("id")))
    return L.claim_detail(s.claims, s.lost_ids, s.students, s.admins, decisions)


def busiest_claimant(claims: DataFrame, students: DataFrame) -> DataFrame:
    """The student number with the most claims (smallest key on ties), as a one-row frame."""
    top = (claims.groupBy("claimant_student_id").agg(F.count("*").alias("n"))
           .orderBy(F.col("n").desc(), F.col("claimant_student_id").asc()).limit(1))
    return (students.join(top.select(F.col("claimant_student_id").alias("id")), "id", "inner")
            .select("student_id"))


def student_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _snap(spark, tables_dir)
    return L.student_claims(s.claims, s.lost_ids, s.students, busiest_claimant(s.claims, s.students))


def student_claim_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _snap(spark, tables_dir)
    cancels = read_table(spark, tables_dir, "commands").filter(F.col("action") == "cancel")
    return L.student_claim_detail(s.claims, s.lost_ids, s.students, cancels)


def claim_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _snap(spark, tables_dir)
    return L.claim_receipt(s.claims, s.lost_ids, s.students)


def resolve_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = (read_table(spark, tables_dir, "commands")
                .filter(F.col("action").isin("submit", "cancel")))
    return L.resolve_student(requests, read_table(spark, tables_dir, "students"))


def recent_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.recent_items(read_table(spark, tables_dir, "lost_ids"),
                           read_table(spark, tables_dir, "admins"))


def recent_claim_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _snap(spark, tables_dir)
    return FD.recent_claim_events(s.claims, s.lost_ids, s.students, s.admins)


def activity_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _snap(spark, tables_dir)
    return FD.activity_feed(s.lost_ids, s.claims, s.students, s.admins)


def export_claims(spark: SparkSession, tables_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Claims export written as a CSV folder and read back."""
    s = _snap(spark, tables_dir)
    rows = X.export_claims_rows(s.claims, s.lost_ids, s.students, s.admins, start_date, end_date)
    out = new_run_dir(spark, "export-claims")
    write_csv(rows, out)
    return read_csv(spark, out, rows.schema)


def export_items(spark: SparkSession, tables_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Items export written as a CSV folder and read back."""
    s = _snap(spark, tables_dir)
    rows = X.export_items_rows(s.lost_ids, s.admins, s.claims, start_date, end_date)
    out = new_run_dir(spark, "export-items")
    write_csv(rows, out)
    return read_csv(spark, out, rows.schema)
