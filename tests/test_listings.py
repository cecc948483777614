"""Listings, exports, audits and table changes on hand-built rows."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from claimdesk.operators import audits, changes, exports, lifecycle, listings, validation
from claimdesk.session import new_run_dir
from claimdesk.sources.files import list_files
from claimdesk.sources.sinks import read_csv, read_json, write_csv, write_json
from claimdesk.sources.tables import SchemaMismatch, load_snapshot, read_table
from tests.conftest import normalize, table


def at(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 11, day, hour, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def desk(spark):
    """Admins, students, cards and claims with quotes, line breaks, empty and missing text."""
    admins = table(spark, "admins", [{"id": 1, "username": "ann", "email": "ann@x", "password_hash": "h", "full_name": "Ann Lee"}])
    people = [{"id": 7, "student_id": "100", "first_name": "Éva", "last_name": "Banda", "email": "eva@x", "password_hash": "h"},
              {"id": 8, "student_id": "200", "first_name": "Tom", "last_name": "Phiri", "email": "tom@x", "password_hash": "h"}]
    items = [{"id": 1, "student_id": " 100 ", "student_name": "eva  BANDA", "found_date": date(2024, 11, 1), "status": "available",
              "found_location": "", "description": 'a "red", torn\ncard', "added_by": 1, "created_at": at(2)},
             {"id": 2, "student_id": "200", "student_name": "Ann", "found_date": date(2024, 11, 2), "status": "available",
              "added_by": None, "created_at": at(3)},
             {"id": 3, "student_id": "300", "student_name": "Banda", "found_date": date(2024, 11, 3), "status": "returned",
              "created_at": at(3, 1)}]
    claims = [{"id": 11, "lost_id_id": 1, "claimant_student_id": 7, "status": "rejected", "claim_date": at(4), "processed_at": at(4, 2),
               "processed_by": 1, "admin_notes": ""},
              {"id": 12, "lost_id_id": 1, "claimant_student_id": 8, "status": "pending", "claim_date": at(5)},
              {"id": 13, "lost_id_id": 2, "claimant_student_id": 7, "status": "approved", "claim_date": at(5), "processed_at": at(5, 10)},
              {"id": 14, "lost_id_id": 2, "claimant_student_id": 8, "status": None}]
    return admins, table(spark, "students", people), table(spark, "lost_ids", items), table(spark, "claims", claims)


def test_suggestions(desk):
    pairs = listings.search_suggestions(desk[2], "an").collect()
    assert [tuple(p) for p in pairs] == [("Ann", "200"), ("eva  BANDA", " 100 ")]
    assert listings.search_suggestions(desk[2], "a").isEmpty()


def test_item_history_nests_claims_newest_first(spark, desk):
    admins, students, items, claims = desk
    rows = listings.item_history(items, admins, claims, students)
    got = {r.id: (r.added_by_admin, [(c.id, c.first_name) for c in r.claims]) for r in rows.collect()}
    assert got == {1: ("Ann Lee", [(12, "Tom"), (11, "Éva")]), 2: (None, [(13, "Éva"), (14, "Tom")]), 3: (None, [])}
    folder = new_run_dir(spark, "test-history")
    write_json(rows, folder)
    assert normalize(read_json(spark, folder, rows.schema).collect()) == normalize(rows.collect())
    assert spark.read.text(folder).filter(F.col("value").contains('"added_by_admin":null')).count() == 2


@pytest.mark.parametrize("key, order, ids", [
    ("claim_date", "DESC", [12, 13, 11, 14]), ("claim_date", "asc", [14, 11, 12, 13]), ("password", "DESC", [12, 13, 11, 14]),
    ("status", "ASC", [14, 12, 13, 11]), ("lost_student_name", "ASC", [13, 14, 11, 12])])
def test_claim_ranking(desk, key, order, ids):
    admins, students, items, claims = desk
    ranked = listings.sort_claims(claims, items, students, admins, key, order).orderBy("position").collect()
    assert [(r.id, r.position) for r in ranked] == [(k, n) for n, k in enumerate(ids, 1)]


def test_student_claims(desk):
    rows = listings.student_claims(desk[3], desk[2], desk[1], "100", status="approved").collect()
    assert [(r.id, r.student_name, r.total_claims) for r in rows] == [(13, "Ann", 2)]


def test_exports_read_back_with_quotes_breaks_and_nulls(spark, desk):
    admins, students, items, claims = desk
    rows = exports.export_items_rows(items, admins, claims)
    folder = new_run_dir(spark, "test-export")
    write_csv(rows, folder)
    back = read_csv(spark, folder, rows.schema).orderBy("id").collect()
    assert [(r.id, r.found_location, r.description, r.added_by_admin, r.total_claims) for r in back] == [
        (1, "", 'a "red", torn\ncard', "Ann Lee", 2), (2, None, None, None, 2), (3, None, None, None, 0)]
    # Both bounds mean midnight: the last day itself is left out.
    assert [r.id for r in exports.export_items_rows(items, admins, claims, "2024-11-02", "2024-11-03").collect()] == [2, 1]
    got = exports.export_claims_rows(claims, items, students, admins, "2024-11-04", "2024-11-05").collect()
    assert [(r.claim_id, r.claimant_student_id, r.lost_student_id, r.processed_by_admin) for r in got] == [
        (12, "200", " 100 ", None), (13, "100", "200", None), (11, "100", " 100 ", "Ann Lee")]


def test_decision_requests(spark):
    commands = table(spark, "commands", [{"seq": k, "action": a, "admin_notes": n} for k, (a, n) in enumerate(
        [("approve", None), ("approve", "x" * 1001), ("reject", None), ("reject", ""), ("reject", "no"), ("collect", "x" * 1000), ("submit", None)])] * 2)
    bulk = table(spark, "bulk_approvals", [{"seq": 1, "claim_ids": [1]}, {"seq": 2}, {"seq": 3, "claim_ids": [], "admin_notes": "x" * 1001}])
    got = validation.validate_decisions(commands, bulk).orderBy("source", "seq").collect()
    assert [(r.source, r.valid) for r in got] == [("bulk", True), ("bulk", False), ("bulk", False)] + [
        ("command", v) for v in (True, False, False, False, True, True)]


def test_constraint_audit_finds_one_violation_per_rule(spark, desk):
    admins, students, items, claims = desk
    assert audits.constraint_audit(admins, students, items, claims).isEmpty()
    bad = [{"id": 9, "student_id": "900", "first_name": None, "last_name": "x" * 51, "email": "EVA@x", "password_hash": "h"}]
    cards = [{"id": 4, "student_id": "1", "student_name": "A", "found_date": date(2024, 1, 1), "status": "lost", "added_by": 99,
              "description": "é" * 32768}, {"id": 3, "student_id": "1", "student_name": "A", "found_date": date(2024, 1, 1)}]
    got = audits.constraint_audit(admins, students.unionByName(table(spark, "students", bad)),
                                  items.unionByName(table(spark, "lost_ids", cards)),
                                  claims.unionByName(table(spark, "claims", [{"id": 15, "lost_id_id": 77, "claimant_student_id": 78}])))
    assert sorted(map(tuple, got.collect())) == sorted([
        ("students", 9, "first_name", "not_null"), ("students", 9, "last_name", "length"), ("students", 9, "email", "unique"),
        ("lost_ids", 4, "status", "enum"), ("lost_ids", 4, "added_by", "foreign_key"), ("lost_ids", 4, "description", "length"),
        ("lost_ids", 3, "id", "primary_key"), ("claims", 15, "lost_id_id", "foreign_key"),
        ("claims", 15, "claimant_student_id", "foreign_key")])


def test_snapshot_with_a_wrong_column_type_is_refused(spark, desk):
    folder = new_run_dir(spark, "test-snapshot")
    for name, rows in zip(("admins", "students", "lost_ids", "claims"), desk):
        (rows.withColumn("id", F.col("id").cast("string")) if name == "claims" else rows).write.parquet(f"{folder}/{name}.parquet")
    with pytest.raises(SchemaMismatch, match="id is string, declared bigint"):
        load_snapshot(spark, folder, f"{folder}/typed")
    desk[3].write.mode("overwrite").parquet(f"{folder}/claims.parquet")
    assert {tuple(r) for r in load_snapshot(spark, folder, f"{folder}/copy").collect()} == {
        ("admins", 1), ("students", 2), ("lost_ids", 3), ("claims", 4)}
    assert list_files(spark, f"{folder}/copy", "*.parquet").filter("length > 0").count() >= 4


def test_new_cards_are_registered_or_refused(spark, desk):
    good = {"admin_id": 1, "student_id": "12345", "student_name": "Ann Lee", "id_type": "other", "found_date": "2024-11-20",
            "found_location": "Library", "description": ""}
    rows = [{"seq": k, "ts": at(21), **good, **change} for k, change in enumerate(
        [{}, {"found_date": "2024-02-30"}, {"admin_id": 5}, {}, {"found_date": "2024/11/19"}])]
    uploads = table(spark, "uploads", [{"seq": 3, "path": "up/1-a.exe", "mimetype": "text/plain", "size": 5},
                                       {"seq": 4, "path": "up/1-b.png", "mimetype": "image/png", "size": 5}])
    requests = table(spark, "new_items", rows)
    outcomes, after = changes.register_items(desk[2], requests, uploads, desk[0])
    assert [tuple(r)[1:] for r in outcomes.orderBy("seq").collect()] == [
        (True, None, 4), (False, "invalid", None), (False, "constraint", None), (False, "invalid", None), (True, None, 5)]
    assert [(r.id, r.status, r.description, r.image_filename, r.found_date) for r in after.filter("id > 3").orderBy("id").collect()] == [
        (4, "available", None, None, date(2024, 11, 20)), (5, "available", None, "1-b.png", date(2024, 11, 19))]
    summary, added = changes.append_with_defaults(desk[2], requests)
    assert [r.id for r in summary.orderBy("seq").collect()] == [4, 5, 6, 7, 8]
    assert [r.found_date for r in added.orderBy("id").collect()][:2] == [date(2024, 11, 20), None]


def test_edits_apply_in_order(spark, desk):
    edits = [(1, {"description": "blue", "found_location": "Gate"}), (1, {"description": None}), (99, {"description": "x"}),
             (2, {}), (2, {"status": "returned"}), (2, {"found_date": "soon"})]
    requests = table(spark, "item_patches", [{"seq": k, "ts": at(20, k), "id": i, "patch": p} for k, (i, p) in enumerate(edits)])
    uploads = table(spark, "uploads", [{"seq": 3, "path": "up/2-c.png", "mimetype": "image/png", "size": 9}])
    outcomes, after, released = changes.patch_items(desk[2], requests, uploads)
    assert [r.reason for r in outcomes.orderBy("seq").collect()] == [None, None, "item_not_found", None, "no_fields", "invalid"]
    assert [(r.description, r.found_location, r.status, r.image_filename, r.hour) for r in after.withColumn("hour", F.hour("updated_at")).orderBy("id").collect()][:2] == [
        (None, "Gate", "available", None, 1), (None, None, "available", "2-c.png", 3)]
    assert released.isEmpty()


def test_edits_of_odd_rows(spark):
    items = table(spark, "lost_ids", [{"id": k, "description": d, "image_filename": f, "updated_at": at(1)} for k, d, f in
                                      ((1, "red", "old.png"), (1, "green", None), (2, None, None), (None, "keyless", None))])
    edits = [(1, {"description": "blue"}), (None, {"description": "x"}), (2, None), (2, {"description": None}), (2, {"description": "late"}),
             (2, {"description": "late"})]
    requests = table(spark, "item_patches", [{"seq": min(k, 4), "ts": at(20, k), "id": i, "patch": p} for k, (i, p) in enumerate(edits)])
    outcomes, after, released = changes.patch_items(items, requests, table(spark, "uploads", [
        {"seq": 0, "path": "up/new.png", "mimetype": "image/png", "size": 9}]))
    # Every row of a repeated key counts: two cards for one edit, and two requests with one number that meet their checks twice.
    assert sorted((r.seq, r.accepted, r.reason) for r in outcomes.collect()) == [
        (0, True, None), (0, True, None), (1, False, "item_not_found"), (2, False, "no_fields"), (3, True, None), *[(4, True, None)] * 4]
    assert sorted((r.id or 0, r.description, r.image_filename) for r in after.collect()) == [
        (0, "keyless", None), (1, "blue", "new.png"), (1, "blue", "new.png"), (2, "late", None)]
    assert {r.image_filename for r in released.collect()} <= {"old.png", "new.png"}


def test_requests_are_read_and_checked_once(spark, small_dir):
    items, new_items, edits, uploads, admins = (read_table(spark, small_dir, n) for n in ("lost_ids", "new_items", "item_patches", "uploads", "admins"))
    results = [*changes.register_items(items, new_items, uploads, admins), *changes.patch_items(items, edits, uploads)]
    # What the results still read is the items table alone.
    assert {file.rsplit("/", 1)[1] for result in results for file in result.inputFiles()} == {"lost_ids.parquet"}


def test_accounts_of_login_names(spark):
    # Made-up people; two share an address, and one has another's number as address.
    students = table(spark, "students", [{"id": k, "student_id": n, "email": e} for k, n, e in (
        (3, "s3", "Zoé@mail.com"), (2, "s2", "zoe@mail.com"), (1, "s1", "S3"), (4, "same", "SAME"), (5, "s5", None), (6, None, "zoe@mail.com"))])
    admins = table(spark, "admins", [{"id": k, "username": n, "email": e} for k, n, e in ((9, "root", "zoe@mail.com"), (8, "desk", "ROOT"))])
    lookups = spark.createDataFrame([("student", "ZOE@MAIL.COM"), ("student", "zoe@mail.com"), ("student", "zoe@mail.com"), ("student", " s2"),
                                     ("student", "s3"), ("student", "same"), ("student", None), ("student", None), (None, "s2"), ("student", ""),
                                     ("admin", "Zoe@mail.com"), ("admin", "Root"), ("admin", "s2")], "kind string, identifier string")
    found = listings.resolve_account(lookups, students, admins)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        ("student", "ZOE@MAIL.COM", 2, "email"), ("student", "zoe@mail.com", 2, "email"), ("student", " s2", None, None),
        ("student", "s3", 1, "email"), ("student", "same", 4, "email"), ("student", None, None, None), (None, "s2", None, None),
        ("student", "", None, None), ("admin", "Zoe@mail.com", 9, "email"), ("admin", "Root", 8, "email"), ("admin", "s2", None, None)], key=repr)
    # The lookups meet the accounts once and are not joined with themselves.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_outcome_shares(spark):
    outcomes = spark.createDataFrame([("submit", None), ("submit", None), ("submit", "duplicate"), ("submit", "invalid"), (None, "unknown_action")],
                                     "action string, reason string")
    got = {(r.action, r.reason): (r.n_commands, r.share) for r in lifecycle.outcome_counts(outcomes).collect()}
    assert got[("submit", None)] == (2, 0.5) and got[("submit", "invalid")] == (1, 0.25)


def test_claim_register_joins_card_claimant_and_admin(desk):
    admins, students, items, claims = desk
    rows = {r.id: r for r in listings.claim_register(claims, items, students, admins).collect()}
    assert {k: (r.lost_student_id, r.lost_student_name, r.claimant_student_id, r.first_name, r.processed_by_admin, r.status)
            for k, r in rows.items()} == {
        11: (" 100 ", "eva  BANDA", "100", "Éva", "Ann Lee", "rejected"), 12: (" 100 ", "eva  BANDA", "200", "Tom", None, "pending"),
        13: ("200", "Ann", "100", "Éva", None, "approved"), 14: ("200", "Ann", "200", "Tom", None, None)}
    found = lambda **choice: sorted(r.id for r in listings.claim_register(claims, items, students, admins, **choice).collect())
    assert found(term="EVA") == [11, 12, 13]  # the card's name or the claimant's
    assert found(term="phiri", status="pending") == [12]
    assert found(term="eva", status="all") == [11, 12, 13]
    assert found(status="collected") == []


def test_claim_details_of_wanted_keys(spark, desk):
    admins, students, items, claims = desk
    keys = spark.createDataFrame([(11,), (11,), (14,), (99,)], "id long")
    rows = listings.claim_detail(claims, items, students, admins, keys).orderBy("id").collect()
    assert [(r.id, r.description, r.email, r.processed_at is None) for r in rows] == [
        (11, 'a "red", torn\ncard', "eva@x", False), (14, None, "tom@x", True)]


def test_receipts_cover_decided_claims_only(desk):
    admins, students, items, claims = desk
    rows = listings.claim_receipt(claims, items, students).orderBy("id").collect()
    assert [(r.id, r.admin_notes, r.lost_student_name, r.id_type, r.first_name, r.last_name, r.email) for r in rows] == [
        (11, "", "eva  BANDA", None, "Éva", "Banda", "eva@x"), (13, None, "Ann", None, "Éva", "Banda", "eva@x")]


def test_students_see_only_their_own_claims(spark, desk):
    admins, students, items, claims = desk
    asks = spark.createDataFrame([("100", 11), ("100", 11), ("200", 11), ("100", 12), ("200", 14), (None, 13), ("900", 13), ("100", None)],
                                 "student_id string, claim_id long")
    rows = listings.student_claim_detail(claims, items, students, asks).orderBy("id").collect()
    assert [(r.requested_by, r.id, r.student_id, r.student_name, r.found_date) for r in rows] == [
        ("100", 11, " 100 ", "eva  BANDA", date(2024, 11, 1)), ("200", 14, "200", "Ann", date(2024, 11, 2))]


def test_items_with_the_admin_who_registered_them(desk):
    admins, _, items, _ = desk
    rows = listings.item_with_admin(items, admins)
    assert rows.columns == [*items.columns, "added_by_admin"]
    assert [(r.id, r.added_by, r.added_by_admin) for r in rows.orderBy("id").collect()] == [(1, 1, "Ann Lee"), (2, None, None), (3, None, None)]


def test_signups_are_registered_or_refused(spark, desk):
    # Made-up people.
    good = {"firstName": " Zoe ", "lastName": "Moyo", "phone": "0971234567", "password_length": 8, "password_hash": "h"}
    rows = [{"seq": k, "ts": at(20, k), **good, "student_id": number, "email": email, **change} for k, (number, email, change) in enumerate([
        (" 202100000001 ", "zoe@mail.com", {}),
        ("202100000002", "ZOE@mail.com", {}),                   # the first one has the address
        ("202100000002", "two@mail.com", {}),                   # free again, as the one before was refused
        ("202100000003", "not an address", {}),
        ("202100000004", "four@mail.com", {"password_length": 3}),
        ("202100000001", "five@mail.com", {})])]
    outcomes, after = changes.register_students(desk[1], table(spark, "signups", rows))
    assert [tuple(r)[1:] for r in outcomes.orderBy("seq").collect()] == [
        (True, None, 9), (False, "duplicate", None), (True, None, 10), (False, "invalid", None), (False, "invalid", None),
        (False, "duplicate", None)]
    assert [(r.id, r.student_id, r.first_name, r.email, r.created_at.hour) for r in after.filter("id > 8").orderBy("id").collect()] == [
        (9, "202100000001", "Zoe", "zoe@mail.com", 0), (10, "202100000002", "Zoe", "two@mail.com", 2)]
