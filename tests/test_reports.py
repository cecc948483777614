"""Reports agree with their reference SQL and handle empty and boundary input."""

from __future__ import annotations

import datetime as dt

import pytest
from claimdesk.operators import reports as R
from claimdesk.plans import reports as P
from claimdesk.sources.tables import SCHEMAS
from tests.conftest import duck_views, normalize

CASES = [
    (P.dashboard_overview, R.DASHBOARD_OVERVIEW_SQL),
    (P.dashboard_recent, R.DASHBOARD_RECENT_SQL),
    (P.monthly_trends, R.MONTHLY_TRENDS_SQL),
    (P.id_type_stats, R.ID_TYPE_STATS_SQL),
    (P.location_stats, R.LOCATION_STATS_SQL),
    (P.processing_times, R.PROCESSING_TIMES_SQL),
    (P.collection_times, R.COLLECTION_TIMES_SQL),
    (P.backlog_alerts, R.BACKLOG_ALERTS_SQL),
    (P.claims_summary, R.CLAIMS_SUMMARY_SQL),
    (P.daily_claims, R.DAILY_CLAIMS_SQL),
    (P.claims_by_id_type, R.CLAIMS_BY_ID_TYPE_SQL),
    (P.available_id_types, R.AVAILABLE_ID_TYPES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    got = normalize(job(spark, folder).collect())
    want = normalize(duck_views(folder).execute(sql).fetchall())
    assert got == want


def _claims(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["claims"])


def _ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def test_empty_tables_give_one_row_of_zeros(spark):
    empty_items = spark.createDataFrame([], SCHEMAS["lost_ids"])
    empty_claims = spark.createDataFrame([], SCHEMAS["claims"])
    empty_students = spark.createDataFrame([], SCHEMAS["students"])
    row = R.dashboard_overview(empty_items, empty_claims, empty_students).collect()
    assert [tuple(r) for r in row] == [(0, 0, 0, 0, 0, 0, 0, 0)]
    pt = R.processing_times(empty_claims).collect()
    assert [tuple(r) for r in pt] == [(None, None, None, 0)]


def test_success_rate_divides_first(spark):
    rows = [(i, 1, 1, _ts("2024-11-20T00:00:00"), "x" * 12,
             "collected" if i < 29 else "rejected", None, 1, _ts("2024-11-21T00:00:00"),
             _ts("2024-11-22T00:00:00") if i < 29 else None) for i in range(200)]
    out = R.claims_summary(_claims(spark, rows)).first()
    assert out["total_claims"] == 200 and out["success_rate"] == 14


def test_hours_truncate_and_window_boundary(spark):
    rows = [
        (1, 1, 1, _ts("2024-11-01T00:00:00"), None, "approved", None, 1, _ts("2024-11-01T00:59:00"), None),
        (2, 1, 1, _ts("2024-10-31T23:59:59"), None, "approved", None, 1, _ts("2024-11-02T00:00:00"), None),
        (3, 1, 1, _ts("2024-11-05T00:00:00"), None, "rejected", None, 1, _ts("2024-11-05T03:30:00"), None),
    ]
    out = R.processing_times(_claims(spark, rows)).first()
    assert tuple(out) == (1.5, 0, 3, 2)


def test_backlog_age_is_strict(spark):
    rows = [(1, 1, 1, _ts("2024-11-24T00:00:00"), None, "pending", None, None, None, None),
            (2, 1, 1, _ts("2024-11-23T23:59:59"), None, "pending", None, None, None, None)]
    items = spark.createDataFrame([], SCHEMAS["lost_ids"])
    out = R.backlog_alerts(items, _claims(spark, rows)).first()
    assert out["stuck_claims"] == 1


def test_month_cutoff_clamps_to_month_end(spark):
    claims = _claims(spark, [
        (1, 1, 1, _ts("2024-02-29T12:00:00"), None, "pending", None, None, None, None),
        (2, 1, 1, _ts("2024-02-29T11:59:59"), None, "pending", None, None, None, None)])
    items = spark.createDataFrame([], SCHEMAS["lost_ids"])
    out = R.monthly_trends(items, claims, as_of="2024-08-31 12:00:00", months=6).collect()
    assert [(r["series"], r["month"], r["count"]) for r in out] == [("claims", "2024-02", 1)]


def test_location_groups_ignore_case_and_accents_not_space(spark):
    names = ["Café", "cafe", "CAFE ", None, "", "Cafe"]
    rows = [(i, "1", "n", None, dt.date(2024, 1, 1), loc, None, None, None, None, None, None,
             "returned" if i == 0 else "available", None, None, None) for i, loc in enumerate(names)]
    items = spark.createDataFrame(rows, SCHEMAS["lost_ids"])
    got = {r["found_location"]: (r["total_count"], r["returned_count"], r["return_rate"])
           for r in R.location_stats(items).collect()}
    assert got == {"Cafe": (3, 1, 33.3), "CAFE ": (1, 0, 0.0), None: (1, 0, 0.0), "": (1, 0, 0.0)}
