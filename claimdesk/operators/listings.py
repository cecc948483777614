"""Search, listings and joined views of items and claims.

Joins follow the foreign keys.  Dimension tables (admins, students) are
joined without hints: Spark broadcasts a side only when its estimated size
is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise plans a
sort-merge join, and adaptive execution re-plans from the sizes it observes.
Counts of claims per item are aggregated before they meet the items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimdesk.functions.ordering import with_position
from claimdesk.functions.text import (ci_ai, contains_term, facet_given, search_filter,
                                      term_given)

BROWSE_COLUMNS = ["id", "student_id", "student_name", "id_type", "found_date",
                  "found_location", "description", "image_url", "status", "created_at"]
ITEM_SEARCH_COLUMNS = ["student_name", "student_id", "description"]
KEYWORD_COLUMNS = ["student_name", "student_id", "description", "found_location"]
CLAIM_STATUS_ORDER = ["pending", "approved", "rejected", "collected"]
CLAIM_SORT_KEYS = ("claim_date", "status", "lost_student_name", "found_date")


def keyword_search(lost_ids: DataFrame, term: str | None) -> DataFrame:
    """Items whose name, number, description or location contains the term.

    Returns the item key and the names of the matching columns, in listed
    order.  With no term every item is returned with its non-null columns.
    """
    if term_given(term):
        hits = [F.when(contains_term(c, term), F.lit(c)) for c in KEYWORD_COLUMNS]
    else:
        hits = [F.when(F.col(c).isNotNull(), F.lit(c)) for c in KEYWORD_COLUMNS]
    out = lost_ids.select("id", F.array_compact(F.array(*hits)).alias("matched_columns"))
    if term_given(term):
        out = out.filter(F.size("matched_columns") > 0)
    return out


def _facet(df: DataFrame, column: str, value: str | None) -> DataFrame:
    return df.filter(F.col(column) == F.lit(value)) if facet_given(value) else df


def browse_available(lost_ids: DataFrame, term: str | None = None,
                     id_type: str | None = None) -> DataFrame:
    """Available items for students, searchable by name, number and description."""
    rows = lost_ids.filter(F.col("status") == "available")
    rows = _facet(rows, "id_type", id_type).filter(search_filter(ITEM_SEARCH_COLUMNS, term))
    return rows.select(*BROWSE_COLUMNS)


def browse_order() -> list[Column]:
    """found_date descending, then created_at descending (NULL last), then key."""
    return [F.col("found_date").desc_nulls_last(), F.col("created_at").desc_nulls_last(),
            F.col("id").asc()]


def _check_page(page: int, limit: int) -> None:
    for name, value in (("page", page), ("limit", limit)):
        if not isinstance(value, int) or isinstance(value, bool) or value < 1:
            raise ValueError(f"{name} must be an integer of at least 1, got {value!r}")


def paginate(rows: DataFrame, order: list[Column], page: int = 1, limit: int = 10) -> DataFrame:
    """One page of an ordered listing, with each row's 1-based position.

    ``orderBy().offset().limit()`` plans as a top-k that keeps at most
    ``page * limit`` rows per partition; numbering the page itself touches
    only ``limit`` rows.
    """
    _check_page(page, limit)
    start = (page - 1) * limit
    page_rows = rows.orderBy(*order).offset(start).limit(limit)
    return page_rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*order)).cast("bigint") + F.lit(start))


def page_totals(rows: DataFrame, page: int = 1, limit: int = 10) -> DataFrame:
    """Row count of a filtered listing and its number of pages."""
    _check_page(page, limit)
    return rows.agg(F.count("*").alias("totalItems")).select(
        F.lit(page).cast("int").alias("currentPage"),
        F.ceil(F.col("totalItems") / F.lit(limit)).cast("bigint").alias("totalPages"),
        "totalItems",
        F.lit(limit).cast("int").alias("itemsPerPage"))


def available_item_lookup(lost_ids: DataFrame, keys: DataFrame) -> DataFrame:
    """Requested item keys that are items currently available (one row per key)."""
    return (lost_ids.filter(F.col("status") == "available")
            .join(keys.select(F.col("id")).distinct(), "id", "left_semi")
            .select(*BROWSE_COLUMNS))


def search_suggestions(lost_ids: DataFrame, term: str | None, top: int = 10) -> DataFrame:
    """Up to ``top`` distinct (name, number) pairs of available items matching the term."""
    pairs = lost_ids.filter(F.col("status") == "available").select("student_name", "student_id")
    if term is None or len(term) < 2:
        return pairs.limit(0)
    cond = contains_term("student_name", term) | contains_term("student_id", term)
    return (pairs.filter(cond).distinct()
            .orderBy(F.col("student_name").asc_nulls_first(), F.col("student_id").asc_nulls_first())
            .limit(top))


def _admin_names(admins: DataFrame, key: str, name: str) -> DataFrame:
    return admins.select(F.col("id").alias(key), F.col("full_name").alias(name))


def item_with_admin(lost_ids: DataFrame, admins: DataFrame) -> DataFrame:
    """Every item with all its columns plus the registering admin's full name."""
    return lost_ids.join(_admin_names(admins, "added_by", "added_by_admin"), "added_by", "left") \
        .select(*lost_ids.columns, "added_by_admin")


def claims_per_item(claims: DataFrame, name: str = "claims_count") -> DataFrame:
    """Number of claims per item key (map-side partial counts, then one row per item)."""
    return claims.groupBy(F.col("lost_id_id").alias("id")).agg(F.count("*").alias(name))


def item_register(lost_ids: DataFrame, admins: DataFrame, claims: DataFrame,
                  term: str | None = None, status: str | None = None,
                  id_type: str | None = None) -> DataFrame:
    """Staff listing of items in any status, with admin name and number of claims."""
    rows = _facet(_facet(lost_ids, "status", status), "id_type", id_type)
    rows = rows.filter(search_filter(ITEM_SEARCH_COLUMNS, term))
    rows = rows.join(_admin_names(admins, "added_by", "added_by_admin"), "added_by", "left")
    rows = rows.join(claims_per_item(claims), "id", "left")
    return (rows.select(*BROWSE_COLUMNS, "updated_at", "added_by_admin",
                        F.coalesce(F.col("claims_count"), F.lit(0)).cast("bigint").alias("claims_count"))
            .orderBy(F.col("created_at").desc_nulls_last(), F.col("id").asc()))


CLAIM_ELEMENT_FIELDS = ["id", "verification_details", "status", "claim_date", "admin_notes",
                        "first_name", "last_name", "student_id", "email"]


def item_history(lost_ids: DataFrame, admins: DataFrame, claims: DataFrame,
                 students: DataFrame) -> DataFrame:
    """Every item with its claims and claimants nested, newest claim first.

    Claims are ordered by claim_date descending (NULL last), then claim key
    descending.  An item without claims has an empty array.
    """
    people = students.select(F.col("id").alias("claimant_student_id"), "first_name", "last_name",
                             "student_id", "email")
    nested = (claims.join(people, "claimant_student_id", "inner")
              .select("lost_id_id", F.struct(
                  F.col("claim_date").alias("k1"), F.col("id").alias("k2"),
                  F.struct(*[F.col(c) for c in CLAIM_ELEMENT_FIELDS]).alias("v")).alias("e"))
              .groupBy(F.col("lost_id_id").alias("id"))
              .agg(F.sort_array(F.collect_list("e"), asc=False).alias("_sorted"))
              .select("id", F.transform("_sorted", lambda e: e["v"]).alias("claims")))
    element = nested.schema["claims"].dataType
    base = lost_ids.select("id", "status", "added_by").join(
        _admin_names(admins, "added_by", "added_by_admin"), "added_by", "left")
    return (base.join(nested, "id", "left")
            .select("id", "status", "added_by_admin",
                    F.coalesce(F.col("claims"), F.array().cast(element)).alias("claims")))


def _claim_register_rows(claims: DataFrame, lost_ids: DataFrame, students: DataFrame,
                         admins: DataFrame, with_description: bool = False) -> DataFrame:
    items = lost_ids.select(F.col("id").alias("lost_id_id"),
                            F.col("student_id").alias("lost_student_id"),
                            F.col("student_name").alias("lost_student_name"),
                            "id_type", "found_date", "found_location", "image_url",
                            *(["description"] if with_description else []))
    people = students.select(F.col("id").alias("claimant_student_id"),
                             F.col("student_id").alias("claimant_number"),
                             "first_name", "last_name", "email", "phone")
    rows = (claims.join(items, "lost_id_id", "inner")
            .join(people, "claimant_student_id", "inner")
            .join(_admin_names(admins, "processed_by", "processed_by_admin"), "processed_by", "left"))
    return rows.select(
        "id", "lost_id_id", "verification_details", "status", "claim_date", "admin_notes",
        "processed_at", "collection_date", "lost_student_id", "lost_student_name", "id_type",
        "found_date", "found_location", "image_url",
        F.col("claimant_number").alias("claimant_student_id"),
        "first_name", "last_name", "email", "phone", "processed_by_admin",
        *(["description"] if with_description else []))


CLAIM_SEARCH_COLUMNS = ["lost_student_name", "lost_student_id", "first_name", "last_name",
                        "claimant_student_id"]


def claim_register(claims: DataFrame, lost_ids: DataFrame, students: DataFrame,
                   admins: DataFrame, term: str | None = None,
                   status: str | None = None) -> DataFrame:
    """Staff listing of claims with item, claimant and deciding admin."""
    rows = _facet(claims, "status", status)
    rows = _claim_register_rows(rows, lost_ids, students, admins)
    return rows.filter(search_filter(CLAIM_SEARCH_COLUMNS, term))


def claim_sort_order(sort_by: str | None = "claim_date", sort_order: str | None = "DESC") -> list[Column]:
    """Order of the claim register for an allowed sort key and direction.

    Unknown keys mean claim_date; descending unless the order is 'asc' in
    any case.  Status follows pending < approved < rejected < collected;
    names ignore case and accents.  NULL is lowest; ties go to the claim key.
    """
    key = sort_by if sort_by in CLAIM_SORT_KEYS else "claim_date"
    ascending = sort_order is not None and sort_order.lower() == "asc"
    if key == "status":
        value = F.array_position(F.array(*[F.lit(s) for s in CLAIM_STATUS_ORDER]), F.col("status"))
        value = F.when(value > 0, value)
    elif key == "lost_student_name":
        value = ci_ai("lost_student_name")
    else:
        value = F.col(key)
    first = value.asc_nulls_first() if ascending else value.desc_nulls_last()
    return [first, F.col("id").asc()]


def sort_claims(claims: DataFrame, lost_ids: DataFrame, students: DataFrame, admins: DataFrame,
                sort_by: str | None = "claim_date", sort_order: str | None = "DESC") -> DataFrame:
    """Every claim register row's 1-based position under the chosen order."""
    rows = _claim_register_rows(claims, lost_ids, students, admins)
    key = sort_by if sort_by in CLAIM_SORT_KEYS else "claim_date"
    keyed = rows.select("id", key)
    return with_position(keyed, claim_sort_order(sort_by, sort_order)).select("id", "position")


def claim_detail(claims: DataFrame, lost_ids: DataFrame, students: DataFrame,
                 admins: DataFrame, keys: DataFrame) -> DataFrame:
    """Register rows, with the item description, of the requested claim keys."""
    wanted = keys.select(F.col("id")).distinct()
    return _claim_register_rows(claims.join(wanted, "id", "left_semi"), lost_ids, students,
                                admins, with_description=True)


STUDENT_CLAIM_COLUMNS = ["id", "lost_id_id", "verification_details", "status", "claim_date",
                         "admin_notes", "processed_at", "collection_date", "student_id",
                         "student_name", "id_type", "found_date", "found_location",
                         "description", "image_url"]


def _claims_with_item(claims: DataFrame, lost_ids: DataFrame) -> DataFrame:
    items = lost_ids.select(F.col("id").alias("lost_id_id"), "student_id", "student_name",
                            "id_type", "found_date", "found_location", "description", "image_url")
    return claims.join(items, "lost_id_id", "inner")


def student_claims(claims: DataFrame, lost_ids: DataFrame, students: DataFrame,
                   student_number: DataFrame | str, status: str | None = None) -> DataFrame:
    """One student's claims with item details and the student's claim total.

    ``student_number`` is a number, or a one-column DataFrame holding it, so
    the student can be chosen by a query without collecting anything.
    """
    if isinstance(student_number, str):
        who = students.filter(F.col("student_id") == F.lit(student_number))
    else:
        who = students.join(student_number.select(F.col(student_number.columns[0]).alias("student_id")),
                            "student_id", "left_semi")
    keys = who.select(F.col("id").alias("claimant_student_id"))
    mine = claims.join(keys, "claimant_student_id", "left_semi")
    totals = mine.groupBy("claimant_student_id").agg(F.count("*").alias("total_claims"))
    rows = _claims_with_item(_facet(mine, "status", status), lost_ids)
    return (rows.join(totals, "claimant_student_id", "inner")
            .select(*STUDENT_CLAIM_COLUMNS, "total_claims")
            .orderBy(F.col("claim_date").desc_nulls_last(), F.col("id").asc()))


def student_claim_detail(claims: DataFrame, lost_ids: DataFrame, students: DataFrame,
                         requests: DataFrame) -> DataFrame:
    """Claims shown to the students who asked, only where the claim is their own.

    ``requests`` holds (student_id, claim_id) pairs.
    """
    asks = (requests.select(F.col("student_id").alias("requested_by"), F.col("claim_id").alias("id"))
            .dropna().distinct())
    owners = students.select(F.col("id").alias("claimant_student_id"),
                             F.col("student_id").alias("requested_by"))
    rows = (claims.join(asks, "id", "inner")
            .join(owners, ["claimant_student_id", "requested_by"], "inner"))
    return _claims_with_item(rows, lost_ids).select("requested_by", *STUDENT_CLAIM_COLUMNS)


def claim_receipt(claims: DataFrame, lost_ids: DataFrame, students: DataFrame) -> DataFrame:
    """Decided claims with the item's name and type and the claimant's contact details."""
    items = lost_ids.select(F.col("id").alias("lost_id_id"),
                            F.col("student_name").alias("lost_student_name"), "id_type")
    people = students.select(F.col("id").alias("claimant_student_id"), "first_name",
                             "last_name", "email")
    return (claims.filter(F.col("processed_at").isNotNull())
            .join(items, "lost_id_id", "inner").join(people, "claimant_student_id", "inner")
            .select(*claims.columns, "lost_student_name", "id_type", "first_name", "last_name",
                    "email"))


def resolve_student(requests: DataFrame, students: DataFrame) -> DataFrame:
    """Student number of each request turned into the student key, exactly as given."""
    keys = students.select("student_id", F.col("id").alias("student_key"))
    return (requests.select("seq", "student_id").dropDuplicates(["seq"])
            .join(keys, "student_id", "left")
            .select("seq", "student_id", "student_key",
                    F.col("student_key").isNotNull().alias("found")))


def resolve_account(lookups: DataFrame, students: DataFrame, admins: DataFrame) -> DataFrame:
    """Match (kind, identifier) lookups to accounts by number, username or email.

    Each account's identifying columns are unpivoted into (kind, value,
    column) rows and equi-joined on the value under the case- and
    accent-insensitive collation, instead of an OR condition that would
    plan as a nested loop.  The smallest matching account key wins.

    Accounts with the same text are settled before the join, so a text that
    many share is one row in it.  Joins and groupings name the text before the
    kind: sorting compares the start of the first key without working out the
    rest, and nearly all kinds are alike.
    """
    keys = (students.select(F.lit("student").alias("kind"), "id",
                            F.col("student_id").alias("v1"), F.col("email").alias("v2"))
            .unpivot(["kind", "id"], ["v1", "v2"], "slot", "value")
            .select("kind", "id", "value",
                    F.when(F.col("slot") == "v1", "student_id").otherwise("email").alias("matched_by"))
            .unionByName(
                admins.select(F.lit("admin").alias("kind"), "id", F.col("username").alias("v1"),
                              F.col("email").alias("v2"))
                .unpivot(["kind", "id"], ["v1", "v2"], "slot", "value")
                .select("kind", "id", "value",
                        F.when(F.col("slot") == "v1", "username").otherwise("email").alias("matched_by")))
            .filter(F.col("value").isNotNull())
            .groupBy("value", "kind").agg(F.min(F.struct("id", "matched_by")).alias("account"))
            .select("kind", "account", ci_ai("value").alias("_key")))
    asks = lookups.select("kind", "identifier").distinct()
    return (asks.withColumn("_key", ci_ai("identifier")).join(keys, ["_key", "kind"], "left")
            .groupBy("identifier", "kind").agg(F.min("account").alias("best"))
            .select("kind", "identifier", F.col("best.id").alias("account_id"),
                    F.col("best.matched_by").alias("matched_by")))


# Reference SQL (DuckDB) of the listing jobs with their default parameters.
BROWSE_AVAILABLE_SQL = """
SELECT id, student_id, student_name, id_type, found_date, found_location, description, image_url,
       status, created_at
FROM lost_ids WHERE status = 'available'
"""

PAGE_TOTALS_SQL = """
SELECT 1 AS currentPage, CAST(ceil(count(*) / 10.0) AS BIGINT) AS totalPages,
       count(*) AS totalItems, 10 AS itemsPerPage
FROM lost_ids WHERE status = 'available'
"""

PAGINATE_SQL = """
SELECT * FROM (
  SELECT id, student_id, student_name, id_type, found_date, found_location, description, image_url,
         status, created_at,
         row_number() OVER (ORDER BY found_date DESC NULLS LAST, created_at DESC NULLS LAST, id)
           AS position
  FROM lost_ids WHERE status = 'available') WHERE position <= 10
"""

AVAILABLE_ITEM_LOOKUP_SQL = """
SELECT id, student_id, student_name, id_type, found_date, found_location, description, image_url,
       status, created_at
FROM lost_ids WHERE status = 'available' AND id IN (SELECT id FROM item_patches)
"""

ITEM_REGISTER_SQL = """
SELECT l.id, l.student_id, l.student_name, l.id_type, l.found_date, l.found_location,
       l.description, l.image_url, l.status, l.created_at, l.updated_at,
       a.full_name AS added_by_admin, coalesce(c.n, 0) AS claims_count
FROM lost_ids l LEFT JOIN admins a ON l.added_by = a.id
LEFT JOIN (SELECT lost_id_id, count(*) AS n FROM claims GROUP BY 1) c ON c.lost_id_id = l.id
"""

RESOLVE_STUDENT_SQL = """
WITH r AS (SELECT DISTINCT seq, student_id FROM commands WHERE action IN ('submit', 'cancel'))
SELECT r.seq, r.student_id, s.id AS student_key, s.id IS NOT NULL AS found
FROM r LEFT JOIN students s ON s.student_id = r.student_id
"""
