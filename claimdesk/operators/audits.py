"""Constraint and invariant audits of the snapshot tables.

Every rule is a row predicate, a grouped count or an anti join; the
violations of all rules are one union, one row per violation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimdesk.functions.text import ci_ai
from claimdesk.sources.tables import ADMIN_ROLES, CLAIM_STATUSES, ID_TYPES, ITEM_STATUSES

NOT_NULL = {
    "students": ["id", "student_id", "first_name", "last_name", "email", "password_hash"],
    "admins": ["id", "username", "email", "password_hash", "full_name"],
    "lost_ids": ["id", "student_id", "student_name", "found_date"],
    "claims": ["id", "lost_id_id", "claimant_student_id"],
}

# Declared column lengths in characters.
MAX_CHARS = {
    "students": {"student_id": 20, "first_name": 50, "last_name": 50, "email": 100, "phone": 15,
                 "password_hash": 255},
    "admins": {"username": 50, "email": 100, "password_hash": 255, "full_name": 100},
    "lost_ids": {"student_id": 20, "student_name": 100, "found_location": 100,
                 "image_filename": 255, "image_path": 500, "image_url": 500, "image_mimetype": 50},
}
# TEXT columns, limited to 65,535 bytes of UTF-8.
TEXT_COLUMNS = {"lost_ids": ["description"], "claims": ["verification_details", "admin_notes"]}
MAX_TEXT_BYTES = 65535

ENUMS = {
    "admins": {"role": ADMIN_ROLES},
    "lost_ids": {"id_type": ID_TYPES, "status": ITEM_STATUSES},
    "claims": {"status": CLAIM_STATUSES},
}

UNIQUE = {"students": ["student_id", "email"], "admins": ["username", "email"]}

# (table, column, target table)
FOREIGN_KEYS = [
    ("lost_ids", "added_by", "admins"),
    ("claims", "processed_by", "admins"),
    ("claims", "lost_id_id", "lost_ids"),
    ("claims", "claimant_student_id", "students"),
]


def _violations(df: DataFrame, table: str, column: str, rule: str, cond) -> DataFrame:
    return df.filter(cond).select(F.lit(table).alias("table"), F.col("id").cast("bigint").alias("id"),
                                  F.lit(column).alias("column"), F.lit(rule).alias("rule"))


def constraint_audit(admins: DataFrame, students: DataFrame, lost_ids: DataFrame,
                     claims: DataFrame) -> DataFrame:
    """One row (table, id, column, rule) per violation of the declared constraints."""
    tables = {"admins": admins, "students": students, "lost_ids": lost_ids, "claims": claims}
    parts: list[DataFrame] = []
    for t, cols in NOT_NULL.items():
        df = tables[t]
        # One scan per table for all row-level rules: a single array of hits, exploded.
        hits = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column"), F.lit("not_null").alias("rule")))
                for c in cols]
        hits += [F.when(F.length(c) > n, F.struct(F.lit(c).alias("column"), F.lit("length").alias("rule")))
                 for c, n in MAX_CHARS.get(t, {}).items()]
        hits += [F.when(F.octet_length(c) > MAX_TEXT_BYTES,
                        F.struct(F.lit(c).alias("column"), F.lit("length").alias("rule")))
                 for c in TEXT_COLUMNS.get(t, [])]
        hits += [F.when(F.col(c).isNotNull() & ~F.col(c).isin(*vals),
                        F.struct(F.lit(c).alias("column"), F.lit("enum").alias("rule")))
                 for c, vals in ENUMS.get(t, {}).items()]
        parts.append(df.select(F.lit(t).alias("table"), "id",
                               F.explode(F.array_compact(F.array(*hits))).alias("v"))
                     .select("table", "id", "v.column", "v.rule"))
    for t, cols in UNIQUE.items():
        df = tables[t]
        for c in cols:
            keyed = df.filter(F.col(c).isNotNull()).select("id", ci_ai(c).alias("_k"))
            first = keyed.groupBy("_k").agg(F.min("id").alias("_first"))
            parts.append(_violations(keyed.join(first, "_k"), t, c, "unique",
                                     F.col("id") > F.col("_first")))
    for t, df in tables.items():
        dup = df.filter(F.col("id").isNotNull()).groupBy("id").count().filter(F.col("count") > 1)
        parts.append(_violations(dup, t, "id", "primary_key", F.lit(True)))
    for t, c, target in FOREIGN_KEYS:
        keys = tables[target].select(F.col("id").alias(c)).filter(F.col(c).isNotNull()).distinct()
        orphans = tables[t].filter(F.col(c).isNotNull()).join(keys, c, "left_anti")
        parts.append(_violations(orphans, t, c, "foreign_key", F.lit(True)))
    return reduce(DataFrame.unionByName, parts)


def claim_counts_per_item(claims: DataFrame) -> DataFrame:
    """Per item key: claims by status (partial counts are combined map-side)."""
    return claims.groupBy("lost_id_id").agg(
        *[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in CLAIM_STATUSES])


def invariant_audit(lost_ids: DataFrame, claims: DataFrame) -> DataFrame:
    """Items whose status disagrees with their claims, or that one student claimed twice."""
    counts = claim_counts_per_item(claims)
    repeat = (claims.groupBy("lost_id_id", "claimant_student_id").count()
              .filter(F.col("count") >= 2).select("lost_id_id").distinct()
              .withColumn("_repeat", F.lit(True)))
    n = {s: F.coalesce(F.col(f"n_{s}"), F.lit(0)).cast("bigint") for s in CLAIM_STATUSES}
    live = n["pending"] + n["approved"]
    st = F.col("status")
    rules = [
        ("available_with_live_claim", (st == "available") & (live + n["collected"] > 0)),
        ("claimed_without_single_live_claim", (st == "claimed") & ((live != 1) | (n["collected"] > 0))),
        ("returned_without_single_collection", (st == "returned") & ((n["collected"] != 1) | (live > 0))),
        ("no_status", st.isNull()),
        ("repeat_claimant", F.coalesce(F.col("_repeat"), F.lit(False))),
    ]
    flagged = (lost_ids.select(F.col("id").alias("lost_id_id"), "status")
               .join(counts, "lost_id_id", "left").join(repeat, "lost_id_id", "left")
               .select("lost_id_id", "status",
                       F.explode(F.array_compact(F.array(*[
                           F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])))
                       .alias("rule"),
                       *[n[s].alias(f"n_{s}") for s in CLAIM_STATUSES]))
    return flagged


INVARIANT_AUDIT_SQL = """
WITH c AS (
  SELECT lost_id_id, CAST(count_if(status = 'pending') AS BIGINT) AS p,
         CAST(count_if(status = 'approved') AS BIGINT) AS a,
         CAST(count_if(status = 'rejected') AS BIGINT) AS r,
         CAST(count_if(status = 'collected') AS BIGINT) AS k
  FROM claims GROUP BY 1),
rep AS (SELECT DISTINCT lost_id_id FROM claims GROUP BY lost_id_id, claimant_student_id
        HAVING count(*) >= 2),
b AS (SELECT l.id AS lost_id_id, l.status, coalesce(p, 0) AS p, coalesce(a, 0) AS a,
             coalesce(r, 0) AS r, coalesce(k, 0) AS k, rep.lost_id_id IS NOT NULL AS rp
      FROM lost_ids l LEFT JOIN c ON c.lost_id_id = l.id LEFT JOIN rep ON rep.lost_id_id = l.id)
SELECT lost_id_id, status, rule, p AS n_pending, a AS n_approved, r AS n_rejected, k AS n_collected
FROM (
  SELECT *, 'available_with_live_claim' AS rule FROM b WHERE status = 'available' AND p + a + k > 0
  UNION ALL SELECT *, 'claimed_without_single_live_claim' FROM b
    WHERE status = 'claimed' AND (p + a <> 1 OR k > 0)
  UNION ALL SELECT *, 'returned_without_single_collection' FROM b
    WHERE status = 'returned' AND (k <> 1 OR p + a > 0)
  UNION ALL SELECT *, 'no_status' FROM b WHERE status IS NULL
  UNION ALL SELECT *, 'repeat_claimant' FROM b WHERE rp)
"""
