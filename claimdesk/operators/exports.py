"""Claim and item exports, optionally limited to a date range.

A date bound means that day's midnight (UTC), so an end date excludes the
rest of its day.  Rows are sorted by Spark's range-partitioned sort and
written by the executors as a folder of CSV parts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimdesk.functions.timefn import ts_lit
from claimdesk.operators.listings import claims_per_item


def _date_range(df: DataFrame, column: str, start_date, end_date) -> DataFrame:
    def bound(v):
        return ts_lit(v if isinstance(v, (dt.date, dt.datetime)) else dt.date.fromisoformat(str(v)))

    if start_date:
        df = df.filter(F.col(column) >= bound(start_date))
    if end_date:
        df = df.filter(F.col(column) <= bound(end_date))
    return df


def export_claims_rows(claims: DataFrame, lost_ids: DataFrame, students: DataFrame,
                       admins: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Claims with item, claimant and deciding admin, newest first."""
    items = lost_ids.select(F.col("id").alias("lost_id_id"),
                            F.col("student_id").alias("lost_student_id"),
                            F.col("student_name").alias("lost_student_name"),
                            "id_type", "found_date", "found_location")
    people = students.select(F.col("id").alias("claimant_student_id"),
                             F.col("student_id").alias("claimant_number"),
                             F.col("first_name").alias("claimant_first_name"),
                             F.col("last_name").alias("claimant_last_name"),
                             F.col("email").alias("claimant_email"))
    names = admins.select(F.col("id").alias("processed_by"),
                          F.col("full_name").alias("processed_by_admin"))
    rows = (_date_range(claims, "claim_date", start_date, end_date)
            .join(items, "lost_id_id", "inner").join(people, "claimant_student_id", "inner")
            .join(names, "processed_by", "left"))
    return (rows.select(F.col("id").alias("claim_id"), "status", "claim_date", "processed_at",
                        "collection_date", "lost_student_id", "lost_student_name", "id_type",
                        "found_date", "found_location",
                        F.col("claimant_number").alias("claimant_student_id"),
                        "claimant_first_name", "claimant_last_name", "claimant_email",
                        "processed_by_admin")
            .orderBy(F.col("claim_date").desc_nulls_last(), F.col("claim_id").asc()))


def export_items_rows(lost_ids: DataFrame, admins: DataFrame, claims: DataFrame,
                      start_date=None, end_date=None) -> DataFrame:
    """Items with registering admin and number of claims, newest first."""
    names = admins.select(F.col("id").alias("added_by"), F.col("full_name").alias("added_by_admin"))
    rows = (_date_range(lost_ids, "created_at", start_date, end_date)
            .join(names, "added_by", "left")
            .join(claims_per_item(claims, "total_claims"), "id", "left"))
    return (rows.select("id", "student_id", "student_name", "id_type", "found_date",
                        "found_location", "description", "status", "created_at", "added_by_admin",
                        F.coalesce(F.col("total_claims"), F.lit(0)).cast("bigint")
                        .alias("total_claims"))
            .orderBy(F.col("created_at").desc_nulls_last(), F.col("id").asc()))
