"""Report jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimdesk.operators import reports as R
from claimdesk.sources.tables import read_table


def dashboard_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = lambda n: read_table(spark, tables_dir, n)
    return R.dashboard_overview(t("lost_ids"), t("claims"), t("students"))


def dashboard_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dashboard_recent(read_table(spark, tables_dir, "lost_ids"),
                              read_table(spark, tables_dir, "claims"))


def monthly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_trends(read_table(spark, tables_dir, "lost_ids"),
                            read_table(spark, tables_dir, "claims"))


def id_type_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.id_type_stats(read_table(spark, tables_dir, "lost_ids"))


def location_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.location_stats(read_table(spark, tables_dir, "lost_ids"))


def processing_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.processing_times(read_table(spark, tables_dir, "claims"))


def collection_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.collection_times(read_table(spark, tables_dir, "claims"))


def backlog_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.backlog_alerts(read_table(spark, tables_dir, "lost_ids"),
                            read_table(spark, tables_dir, "claims"))


def claims_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.claims_summary(read_table(spark, tables_dir, "claims"))


def daily_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_claims(read_table(spark, tables_dir, "claims"))


def claims_by_id_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.claims_by_id_type(read_table(spark, tables_dir, "claims"),
                               read_table(spark, tables_dir, "lost_ids"))


def available_id_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.available_id_types(read_table(spark, tables_dir, "lost_ids"))


def item_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.item_turnover(read_table(spark, tables_dir, "lost_ids"), read_table(spark, tables_dir, "claims"))
