"""Operational reports over the snapshot tables.

Each report is one or a few grouped aggregates.  Where a report combines
counts from several tables, each table is reduced to a one-row aggregate in
its own scan and the one-row results are cross-joined, so no fact table is
ever joined to another for a count.  All cut-offs derive from ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimdesk.functions.numbers import exact_mean, percent_one_decimal, whole_percent
from claimdesk.functions.text import ci_ai
from claimdesk.functions.timefn import (SNAPSHOT_AS_OF, days_before, months_before,
                                        ts_lit, whole_hours)


def _count_if(cond) -> "F.Column":
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _period_filter(items: DataFrame, as_of, period) -> DataFrame:
    """Keep items created within ``period`` days of ``as_of``; 'all' keeps every item."""
    if period is None or str(period) == "all":
        return items
    return items.filter(F.col("created_at") >= days_before(as_of, int(period)))


def dashboard_overview(lost_ids: DataFrame, claims: DataFrame, students: DataFrame) -> DataFrame:
    """Headline counts of items by status, claims, pending claims and students.

    success_rate is collected claims over all claims as a whole percent.
    """
    items = lost_ids.agg(
        F.count("*").alias("total_lost_ids"),
        _count_if(F.col("status") == "available").alias("available_ids"),
        _count_if(F.col("status") == "claimed").alias("claimed_ids"),
        _count_if(F.col("status") == "returned").alias("returned_ids"))
    cl = claims.agg(
        F.count("*").alias("total_claims"),
        _count_if(F.col("status") == "pending").alias("pending_claims"),
        _count_if(F.col("status") == "collected").alias("_collected"))
    st = students.agg(F.count("*").alias("total_students"))
    return (items.crossJoin(cl).crossJoin(st)
            .select("total_lost_ids", "available_ids", "claimed_ids", "returned_ids",
                    "total_claims", "pending_claims", "total_students",
                    whole_percent(F.col("_collected"), F.col("total_claims")).alias("success_rate")))


def dashboard_recent(lost_ids: DataFrame, claims: DataFrame, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """New items, new claims and hand-overs of the last seven days."""
    cutoff = days_before(as_of, 7)
    items = lost_ids.filter(F.col("created_at") >= cutoff).agg(F.count("*").alias("new_lost_ids"))
    cl = claims.filter((F.col("claim_date") >= cutoff) | (F.col("collection_date") >= cutoff)).agg(
        _count_if(F.col("claim_date") >= cutoff).alias("new_claims"),
        _count_if((F.col("status") == "collected") & (F.col("collection_date") >= cutoff))
        .alias("recent_collections"))
    return items.crossJoin(cl)


def monthly_trends(lost_ids: DataFrame, claims: DataFrame, as_of=SNAPSHOT_AS_OF,
                   months: int = 6) -> DataFrame:
    """Per series and yyyy-MM month: new items, new claims, hand-overs since the cut-off.

    The filters sit below the union, so each reaches its Parquet scan.
    """
    cutoff = months_before(as_of, months)
    series = [
        lost_ids.select(F.lit("lost_ids").alias("series"), F.col("created_at").alias("t")),
        claims.select(F.lit("claims").alias("series"), F.col("claim_date").alias("t")),
        claims.filter(F.col("status") == "collected")
        .select(F.lit("collections").alias("series"), F.col("collection_date").alias("t")),
    ]
    times = series[0].filter(F.col("t") >= cutoff)
    for s in series[1:]:
        times = times.unionByName(s.filter(F.col("t") >= cutoff))
    return (times.groupBy("series", F.date_format("t", "yyyy-MM").alias("month"))
            .agg(F.count("*").alias("count")))


def id_type_stats(lost_ids: DataFrame, as_of=SNAPSHOT_AS_OF, period="all") -> DataFrame:
    """Per card type: total items and how many are available, claimed, returned."""
    return (_period_filter(lost_ids, as_of, period)
            .groupBy("id_type")
            .agg(F.count("*").alias("total_count"),
                 _count_if(F.col("status") == "available").alias("available_count"),
                 _count_if(F.col("status") == "claimed").alias("claimed_count"),
                 _count_if(F.col("status") == "returned").alias("returned_count"))
            .orderBy(F.col("total_count").desc(), F.col("id_type").asc_nulls_first()))


def location_stats(lost_ids: DataFrame, as_of=SNAPSHOT_AS_OF, period="all",
                   top: int = 10) -> DataFrame:
    """Top places where cards are found, with how many went back to their owners.

    Places are grouped ignoring case and accents (not white space) and
    labelled by the group's smallest spelling in binary order.  NULL is one
    group and the empty string another.  The top-k is planned as a
    TakeOrderedAndProject over the partially aggregated groups.
    """
    grouped = (_period_filter(lost_ids, as_of, period)
               .groupBy(ci_ai("found_location").alias("_place"))
               .agg(F.min("found_location").alias("found_location"),
                    F.count("*").alias("total_count"),
                    _count_if(F.col("status") == "returned").alias("returned_count")))
    return (grouped
            .select("found_location", "total_count", "returned_count",
                    percent_one_decimal(F.col("returned_count"), F.col("total_count"))
                    .alias("return_rate"))
            .orderBy(F.col("total_count").desc(), F.col("found_location").asc_nulls_first())
            .limit(top))


def _hours_summary(claims: DataFrame, start: str, end: str, prefix: str, count_name: str) -> DataFrame:
    hours = whole_hours(start, end)
    return claims.select(hours.alias("_h")).agg(
        exact_mean(F.col("_h")).alias(f"avg_{prefix}_hours"),
        F.min("_h").cast("bigint").alias(f"min_{prefix}_hours"),
        F.max("_h").cast("bigint").alias(f"max_{prefix}_hours"),
        F.count("_h").alias(count_name))


def processing_times(claims: DataFrame, as_of=SNAPSHOT_AS_OF, days: int = 30) -> DataFrame:
    """Whole hours from claim to decision for decided claims submitted in the window."""
    decided = claims.filter(F.col("processed_at").isNotNull()
                            & (F.col("claim_date") >= days_before(as_of, days)))
    return _hours_summary(decided, "claim_date", "processed_at", "processing", "processed_claims")


def collection_times(claims: DataFrame, as_of=SNAPSHOT_AS_OF, days: int = 30) -> DataFrame:
    """Whole hours from decision to hand-over for claims decided in the window."""
    handed = claims.filter(F.col("collection_date").isNotNull()
                           & (F.col("processed_at") >= days_before(as_of, days)))
    return _hours_summary(handed, "processed_at", "collection_date", "collection", "collected_claims")


def backlog_alerts(lost_ids: DataFrame, claims: DataFrame, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Items added in the last day; claims pending over a week; approvals uncollected over two weeks."""
    items = lost_ids.filter(F.col("created_at") >= days_before(as_of, 1)).agg(F.count("*").alias("recent_activity"))
    waiting = (((F.col("status") == "pending") & (F.col("claim_date") < days_before(as_of, 7)))
               | ((F.col("status") == "approved") & (F.col("processed_at") < days_before(as_of, 14))))
    cl = claims.filter(waiting).agg(
        _count_if((F.col("status") == "pending") & (F.col("claim_date") < days_before(as_of, 7)))
        .alias("stuck_claims"),
        _count_if((F.col("status") == "approved") & (F.col("processed_at") < days_before(as_of, 14)))
        .alias("overdue_collections"))
    return items.crossJoin(cl).withColumn("timestamp", ts_lit(as_of))


def claims_summary(claims: DataFrame, as_of=SNAPSHOT_AS_OF, period: int = 30) -> DataFrame:
    """Claims, hand-overs and rejections of the period; pending and approved overall."""
    cutoff = days_before(as_of, period)
    row = claims.agg(
        _count_if(F.col("claim_date") >= cutoff).alias("total_claims"),
        _count_if(F.col("status") == "pending").alias("pending_claims"),
        _count_if(F.col("status") == "approved").alias("approved_claims"),
        _count_if((F.col("status") == "collected") & (F.col("collection_date") >= cutoff))
        .alias("collected_claims"),
        _count_if((F.col("status") == "rejected") & (F.col("processed_at") >= cutoff))
        .alias("rejected_claims"))
    return row.withColumn("success_rate",
                          whole_percent(F.col("collected_claims"), F.col("total_claims")))


def daily_claims(claims: DataFrame, as_of=SNAPSHOT_AS_OF, days: int = 7) -> DataFrame:
    """Claims per UTC submission date since the cut-off, with how many are now approved or collected."""
    return (claims.filter(F.col("claim_date") >= days_before(as_of, days))
            .groupBy(F.to_date("claim_date").alias("date"))
            .agg(F.count("*").alias("claims_count"),
                 _count_if(F.col("status") == "approved").alias("approved_count"),
                 _count_if(F.col("status") == "collected").alias("collected_count"))
            .orderBy(F.col("date").desc()))


def claims_by_id_type(claims: DataFrame, lost_ids: DataFrame, as_of=SNAPSHOT_AS_OF,
                      period: int = 30) -> DataFrame:
    """Claims submitted in the period per card type.

    Claims are counted per item first, so the join to items moves one row
    per claimed item instead of one per claim, and a heavily claimed item
    cannot skew it.
    """
    per_item = (claims.filter(F.col("claim_date") >= days_before(as_of, period))
                .groupBy("lost_id_id").agg(F.count("*").alias("n")))
    return (per_item.join(lost_ids.select(F.col("id").alias("lost_id_id"), "id_type"),
                          "lost_id_id", "inner")
            .groupBy("id_type").agg(F.sum("n").cast("bigint").alias("claims_count")))


def available_id_types(lost_ids: DataFrame) -> DataFrame:
    """Available items per card type, largest first."""
    return (lost_ids.filter(F.col("status") == "available")
            .groupBy("id_type").agg(F.count("*").alias("count"))
            .orderBy(F.col("count").desc(), F.col("id_type").asc_nulls_first()))


# Reference SQL (DuckDB) stating what the reports return over the snapshot
# as of 2024-12-01 00:00:00 UTC with default parameters.
def item_turnover(lost_ids: DataFrame, claims: DataFrame) -> DataFrame:
    """Cards registered and handed over per month, with the median days from found date to hand-over.

    A card counts once, in the month of its earliest hand-over.
    """
    handed = (claims.filter((F.col("status") == "collected") & F.col("collection_date").isNotNull())
              .groupBy(F.col("lost_id_id").alias("id")).agg(F.min("collection_date").alias("handed_over")))
    returned = (lost_ids.select("id", "found_date").join(handed, "id")
                .groupBy(F.date_format("handed_over", "yyyy-MM").alias("month"))
                .agg(F.count("*").alias("cards_returned"),
                     F.median(F.datediff(F.to_date("handed_over"), "found_date")).alias("median_days")))
    registered = (lost_ids.filter(F.col("created_at").isNotNull())
                  .groupBy(F.date_format("created_at", "yyyy-MM").alias("month"))
                  .agg(F.count("*").alias("cards_registered")))
    return registered.join(returned, "month", "full").select(
        "month", F.coalesce("cards_registered", F.lit(0)).alias("cards_registered"),
        F.coalesce("cards_returned", F.lit(0)).alias("cards_returned"), "median_days")


DASHBOARD_OVERVIEW_SQL = """
SELECT i.total_lost_ids, i.available_ids, i.claimed_ids, i.returned_ids,
       c.total_claims, c.pending_claims, s.total_students,
       CASE WHEN c.total_claims = 0 THEN 0
            ELSE CAST(floor(c.collected::DOUBLE / c.total_claims::DOUBLE * 100 + 0.5) AS BIGINT) END
         AS success_rate
FROM (SELECT count(*) AS total_lost_ids,
             CAST(count_if(status = 'available') AS BIGINT) AS available_ids,
             CAST(count_if(status = 'claimed') AS BIGINT) AS claimed_ids,
             CAST(count_if(status = 'returned') AS BIGINT) AS returned_ids FROM lost_ids) i,
     (SELECT count(*) AS total_claims,
             CAST(count_if(status = 'pending') AS BIGINT) AS pending_claims,
             CAST(count_if(status = 'collected') AS BIGINT) AS collected FROM claims) c,
     (SELECT count(*) AS total_students FROM students) s
"""

DASHBOARD_RECENT_SQL = """
SELECT (SELECT CAST(count_if(created_at >= TIMESTAMPTZ '2024-11-24 00:00:00+00') AS BIGINT) FROM lost_ids)
         AS new_lost_ids,
       (SELECT CAST(count_if(claim_date >= TIMESTAMPTZ '2024-11-24 00:00:00+00') AS BIGINT) FROM claims)
         AS new_claims,
       (SELECT CAST(count_if(status = 'collected'
                             AND collection_date >= TIMESTAMPTZ '2024-11-24 00:00:00+00') AS BIGINT)
          FROM claims) AS recent_collections
"""

MONTHLY_TRENDS_SQL = """
WITH t AS (
  SELECT 'lost_ids' AS series, created_at AS t FROM lost_ids
  UNION ALL SELECT 'claims', claim_date FROM claims
  UNION ALL SELECT 'collections', collection_date FROM claims WHERE status = 'collected')
SELECT series, strftime(t AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS count
FROM t WHERE t >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
GROUP BY 1, 2
"""

ID_TYPE_STATS_SQL = """
SELECT id_type, count(*) AS total_count,
       CAST(count_if(status = 'available') AS BIGINT) AS available_count,
       CAST(count_if(status = 'claimed') AS BIGINT) AS claimed_count,
       CAST(count_if(status = 'returned') AS BIGINT) AS returned_count
FROM lost_ids GROUP BY id_type
"""

LOCATION_STATS_SQL = """
WITH g AS (
  SELECT strip_accents(lower(found_location)) AS k, min(found_location) AS found_location,
         count(*) AS total_count, CAST(count_if(status = 'returned') AS BIGINT) AS returned_count
  FROM lost_ids GROUP BY 1)
SELECT found_location, total_count, returned_count,
       ((2000 * returned_count + total_count) // (2 * total_count)) / 10.0 AS return_rate
FROM g ORDER BY total_count DESC, found_location ASC NULLS FIRST LIMIT 10
"""

PROCESSING_TIMES_SQL = """
WITH h AS (SELECT date_sub('hour', claim_date, processed_at) AS h FROM claims
           WHERE processed_at IS NOT NULL AND claim_date >= TIMESTAMPTZ '2024-11-01 00:00:00+00')
SELECT round(avg(h), 4) AS avg_processing_hours, min(h) AS min_processing_hours,
       max(h) AS max_processing_hours, count(h) AS processed_claims FROM h
"""

COLLECTION_TIMES_SQL = """
WITH h AS (SELECT date_sub('hour', processed_at, collection_date) AS h FROM claims
           WHERE collection_date IS NOT NULL AND processed_at >= TIMESTAMPTZ '2024-11-01 00:00:00+00')
SELECT round(avg(h), 4) AS avg_collection_hours, min(h) AS min_collection_hours,
       max(h) AS max_collection_hours, count(h) AS collected_claims FROM h
"""

BACKLOG_ALERTS_SQL = """
SELECT (SELECT CAST(count_if(created_at >= TIMESTAMPTZ '2024-11-30 00:00:00+00') AS BIGINT) FROM lost_ids)
         AS recent_activity,
       (SELECT CAST(count_if(status = 'pending' AND claim_date < TIMESTAMPTZ '2024-11-24 00:00:00+00')
                    AS BIGINT) FROM claims) AS stuck_claims,
       (SELECT CAST(count_if(status = 'approved' AND processed_at < TIMESTAMPTZ '2024-11-17 00:00:00+00')
                    AS BIGINT) FROM claims) AS overdue_collections,
       TIMESTAMPTZ '2024-12-01 00:00:00+00' AS timestamp
"""

CLAIMS_SUMMARY_SQL = """
WITH s AS (
  SELECT CAST(count_if(claim_date >= TIMESTAMPTZ '2024-11-01 00:00:00+00') AS BIGINT) AS total_claims,
         CAST(count_if(status = 'pending') AS BIGINT) AS pending_claims,
         CAST(count_if(status = 'approved') AS BIGINT) AS approved_claims,
         CAST(count_if(status = 'collected' AND collection_date >= TIMESTAMPTZ '2024-11-01 00:00:00+00')
              AS BIGINT) AS collected_claims,
         CAST(count_if(status = 'rejected' AND processed_at >= TIMESTAMPTZ '2024-11-01 00:00:00+00')
              AS BIGINT) AS rejected_claims
  FROM claims)
SELECT *, CASE WHEN total_claims = 0 THEN 0 ELSE
          CAST(floor(collected_claims::DOUBLE / total_claims::DOUBLE * 100 + 0.5) AS BIGINT) END
          AS success_rate FROM s
"""

DAILY_CLAIMS_SQL = """
SELECT CAST(claim_date AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS claims_count,
       CAST(count_if(status = 'approved') AS BIGINT) AS approved_count,
       CAST(count_if(status = 'collected') AS BIGINT) AS collected_count
FROM claims WHERE claim_date >= TIMESTAMPTZ '2024-11-24 00:00:00+00' GROUP BY 1
"""

CLAIMS_BY_ID_TYPE_SQL = """
SELECT l.id_type, count(*) AS claims_count
FROM claims c JOIN lost_ids l ON c.lost_id_id = l.id
WHERE c.claim_date >= TIMESTAMPTZ '2024-11-01 00:00:00+00' GROUP BY l.id_type
"""

AVAILABLE_ID_TYPES_SQL = """
SELECT id_type, count(*) AS count FROM lost_ids WHERE status = 'available' GROUP BY id_type
"""

ITEM_TURNOVER_SQL = """
WITH h AS (SELECT lost_id_id, min(collection_date) AS t FROM claims WHERE status = 'collected' GROUP BY 1),
r AS (SELECT strftime(h.t, '%Y-%m') AS month, count(*) AS n, median(CAST(h.t AS DATE) - l.found_date) AS days
      FROM lost_ids l JOIN h ON h.lost_id_id = l.id WHERE h.t IS NOT NULL GROUP BY 1),
c AS (SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS n FROM lost_ids WHERE created_at IS NOT NULL GROUP BY 1)
SELECT coalesce(c.month, r.month) AS month, coalesce(c.n, 0), coalesce(r.n, 0), r.days
FROM c FULL JOIN r ON c.month = r.month
"""
