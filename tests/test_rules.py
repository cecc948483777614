"""Hand-built rows for the validators, search terms and ordering helpers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimdesk.functions.ordering import with_position
from claimdesk.functions.text import _MARKED, SPELLED_OUT, ci_ai, contains_term, fold
from claimdesk.operators import changes as C
from claimdesk.operators import listings as L
from claimdesk.operators import validation as V
from claimdesk.sources.tables import SCHEMAS

TS = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


def _signup(spark, rows):
    return spark.createDataFrame(
        [(i, TS, *r) for i, r in enumerate(rows)], SCHEMAS["signups"])


def test_signup_rules_list_every_failure(spark):
    # Made-up signups; the hash is a placeholder, not a real credential.
    rows = [("2021000001", "Ann", "Banda", "ann@uni.example.edu", "0977000001", 9, "h"),
            ("", "Ann", "Banda", "ann@uni.example.edu", "0977000001", 9, "h"),
            (" 2021000002 ", "Zoë", "O'Neil", "bad@", "123", 5, "h"),
            (None, None, None, None, None, None, "h")]
    got = {r.seq: r.error_fields for r in V.validate_signups(_signup(spark, rows)).collect()}
    assert got[0] == []
    assert got[1] == ["student_id", "student_id"]
    assert got[2] == ["firstName", "lastName", "email", "phone", "password"]
    assert got[3] == ["student_id", "student_id", "firstName", "firstName", "lastName", "lastName",
                      "email", "email", "phone", "phone", "password", "password"]


def test_item_date_rule(spark):
    dates = ["2024/12/03", "2024-12-03", "03/12/2024", "2024-02-30", "", None, "2024-12/03",
             "2024-1-05", " 2024-12-03"]
    rows = [(i, TS, 1, "1", "n", "student_id", d, "place", None) for i, d in enumerate(dates)]
    df = spark.createDataFrame(rows, SCHEMAS["new_items"])
    got = {r.seq: r.valid for r in V.validate_items(df).collect()}
    assert [got[i] for i in range(len(dates))] == [True, True, False, False, False, False, False,
                                                   False, False]


def test_patch_rules_only_for_present_keys(spark):
    rows = [(1, TS, 1, {"description": None, "status": "bogus"}),
            (2, TS, 1, {"student_name": None}),
            (3, TS, 1, {}),
            (4, TS, 1, {"id_type": "Other", "found_date": "2024/01/31"})]
    df = spark.createDataFrame(rows, SCHEMAS["item_patches"])
    got = {r.seq: r.error_fields for r in V.validate_item_patches(df).collect()}
    assert got == {1: [], 2: ["student_name"], 3: [], 4: ["id_type"]}


def test_claim_details_count_utf16_units(spark):
    rows = [(1, TS, "submit", 5, 9, "1", None, " " * 10, None),
            (2, TS, "submit", 5, 9, "1", None, "\U0001F600" * 5, None),
            (3, TS, "submit", 5, 9, "1", None, "abcdefgh", None),
            (4, TS, "submit", 0, 9, "1", None, "long enough text", None)]
    df = spark.createDataFrame(rows, SCHEMAS["commands"])
    got = {r.seq: (r.valid, r.details_units) for r in V.validate_claims(df).collect()}
    assert got == {1: (True, 10), 2: (True, 10), 3: (False, 8), 4: (False, 16)}


def test_image_rules(spark):
    rows = [(1, TS, "/u/a.png", "a.png", "image/png", 5 * 1024 * 1024),
            (2, TS, "/u/b.png", "b.png", "image/png", 5 * 1024 * 1024 + 1),
            (3, TS, "/u/c.pdf", "c.pdf", "application/pdf", 0),
            (4, TS, "/u/d.png", "d.png", "IMAGE/PNG", 1)]
    df = spark.createDataFrame(rows, SCHEMAS["uploads"])
    got = {r.seq: r.reason for r in V.validate_images(df).collect()}
    assert got == {1: None, 2: "size", 3: "type", 4: "type"}


def _items(spark, names):
    rows = [(i, f"20210000{i:02d}", n, "student_id", dt.date(2024, 1, 1), None, d, None, None,
             None, None, None, "available", None, TS, TS) for i, (n, d) in enumerate(names)]
    return spark.createDataFrame(rows, SCHEMAS["lost_ids"])


@pytest.mark.parametrize("place, terms", [
    ("Søren", ["soren", "SØREN", "sören", "s_ren"]), ("Łukasz", ["lukasz", "ŁUKASZ", "_ukasz"]), ("Đorđe", ["dorde", "đorđe"]),
    ("Straße", ["strasse", "STRASSE", "straße", "stra_e", "stras", "stra__e"]), ("strasse", ["straße", "stra__e"]),
    ("Ærø", ["aero", "ærø", "_ro", "a"]), ("ﬁsh", ["fish", "FI"]), ("Ελλάδα", ["ελλαδα", "ΕΛΛΆΔΑ"]), ("Jose\u0301", ["josé", "jose"])])
def test_a_trailing_wildcard_changes_nothing(spark, place, terms):
    rows = spark.createDataFrame([(place,), ("none of these words",), (None,)], "place string")
    for term in terms:
        for given in (term, f"{term}%", f"%{term}"):
            assert [r.place for r in rows.filter(contains_term("place", given)).collect()
                    if r.place == place] == [place], given
    assert rows.filter(contains_term("place", "stra_se")).count() == (place == "strasse" or place == "Straße")


def test_folding_follows_the_collation(spark):
    """Every letter equals its folded form under the collation that groups and compares use."""
    letters = [*_MARKED, *SPELLED_OUT]
    rows = spark.createDataFrame([(c,) for c in letters], "letter string")
    assert rows.filter(ci_ai("letter") != ci_ai(fold("letter"))).collect() == []


def test_search_ignores_case_and_accents_and_honours_wildcards(spark):
    items = _items(spark, [("José Banda", None), ("JOSE", "50% off"), ("Mary", "a_b"),
                           ("Zoe", None), (None, None)])
    hits = lambda term: sorted(r.id for r in L.keyword_search(items, term).collect())
    assert hits("jose") == [0, 1]
    assert hits("JOSÉ") == [0, 1]
    assert hits("j_se") == [0, 1]
    assert hits("50\\%") == [1]
    assert hits("a\\_b") == [2]
    assert hits("%") == [0, 1, 2, 3, 4]  # every row has a non-null student_id
    assert hits("zz") == []
    assert hits("") == [0, 1, 2, 3, 4]


def test_first_wins_settles_chains(spark):
    # Signups A(e1, n1), B(e1, n2), C(e2, n2): A and C win, B loses.
    reqs = spark.createDataFrame([(1,), (2,), (3,)], "seq long")
    emails = spark.createDataFrame([(1, "e1"), (2, "e1"), (3, "e2")], "seq long, k string")
    numbers = spark.createDataFrame([(1, "n1"), (2, "n2"), (3, "n2")], "seq long, k string")
    got = {r.seq: r.won for r in C.first_wins(reqs, [emails, numbers]).collect()}
    assert got == {1: True, 2: False, 3: True}


def test_bulk_approve_all_or_nothing(spark):
    claims = spark.createDataFrame(
        [(c, 1, 1, TS, "x" * 12, s, None, None, None, None)
         for c, s in [(10, "pending"), (11, "pending"), (12, "approved"), (13, "pending")]],
        SCHEMAS["claims"])
    reqs = spark.createDataFrame(
        [(1, TS, 7, [10, 11], None), (2, TS, 7, [11, 13], "ok"), (3, TS, 7, [13], ""),
         (4, TS, 7, [12], None), (5, TS, 7, [], None), (6, TS, 7, None, None),
         (7, TS, 7, [13, 13], None)], SCHEMAS["bulk_approvals"])
    outcomes, nxt = C.bulk_approve(claims, reqs)
    got = {r.seq: (r.accepted, r.reason, r.n_claims) for r in outcomes.collect()}
    assert got == {1: (True, None, 2), 2: (False, "not_all_pending", 0), 3: (True, None, 1),
                   4: (False, "not_all_pending", 0), 5: (False, "empty", 0),
                   6: (False, "invalid", 0), 7: (False, "not_all_pending", 0)}
    status = {r.id: r.status for r in nxt.collect()}
    assert status == {10: "approved", 11: "approved", 12: "approved", 13: "approved"}


def test_with_position_is_a_dense_total_order(spark):
    df = spark.range(0, 5000, numPartitions=7).select(((F.col("id") * 7919) % 5000).alias("v"))
    got = with_position(df, [F.col("v").desc()]).collect()
    assert sorted((r.position, r.v) for r in got) == [(i + 1, 4999 - i) for i in range(5000)]
