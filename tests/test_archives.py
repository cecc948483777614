"""Archiving, coded exports, student messages, turnover and the snapshot roll-forward."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from claimdesk.operators import archives, lifecycle, reports
from claimdesk.plans import changes
from claimdesk.session import path_exists
from claimdesk.sources.tables import read_table
from tests.conftest import normalize, table


def day(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def test_old_finished_claims_of_returned_cards_are_archived(spark):
    items = table(spark, "lost_ids", [{"id": 1, "status": "returned"}, {"id": 2, "status": "available"}, {"id": 3}])
    old, limit = day("2023-11-30T12:00"), day("2023-12-02T00:00")
    claims = table(spark, "claims", [
        {"id": 1, "lost_id_id": 1, "status": "collected", "processed_at": day("2023-01-05"), "collection_date": old},
        {"id": 2, "lost_id_id": 1, "status": "rejected", "processed_at": old},
        {"id": 3, "lost_id_id": 1, "status": "rejected", "processed_at": limit},
        {"id": 4, "lost_id_id": 2, "status": "rejected", "processed_at": old},
        {"id": 5, "lost_id_id": 3, "status": "rejected", "processed_at": old},
        {"id": 6, "lost_id_id": 1, "status": "approved", "processed_at": old},
        {"id": 7, "lost_id_id": 1, "processed_at": old}, {"id": 8, "lost_id_id": 1, "status": "rejected"},
        {"id": 9, "lost_id_id": 99, "status": "rejected", "processed_at": old}])
    archived, live = archives.split_old_claims(claims, items)
    assert sorted((r.id, r.archive_month) for r in archived.collect()) == [(1, "2023-11"), (2, "2023-11")]
    assert sorted(r.id for r in live.collect()) == [3, 4, 5, 6, 7, 8, 9]
    assert archives.split_old_claims(live, items)[0].isEmpty()


def test_small_groups_lose_their_place_or_are_left_out(spark):
    items = table(spark, "lost_ids", [{"id": 1, "id_type": "other", "found_location": "Library"},
                                      {"id": 2, "id_type": "other", "found_location": "Gate"},
                                      {"id": 3, "id_type": "student_id", "found_location": "Gate"}, {"id": 4}])
    students = table(spark, "students", [{"id": k} for k in range(1, 6)])
    asked = [(1, 1), (1, 2), (1, 3), (2, 4), (2, 4), (2, 5), (3, 1), (3, 2), (4, 1), (4, 2), (4, 3), (1, 77), (88, 1)]
    claims = table(spark, "claims", [
        {"id": k, "lost_id_id": i, "claimant_student_id": s, "status": "rejected", "claim_date": day("2024-03-01T10:00"),
         "processed_at": day("2024-03-01T08:30")} for k, (i, s) in enumerate(asked)])

    def run(secret, n):
        return archives.pseudonymised_claims(claims, items, students, secret, n).collect()

    rows = run("one", 3)
    # The gate has two claimants, too few with or without a place.
    assert sorted((r.id_type or "", r.found_location or "") for r in rows) == [("", "")] * 3 + [("other", "Library")] * 3
    assert {r.hours_to_decision for r in rows} == {-1} and {r.claim_month for r in rows} == {"2024-03"}
    assert len({r.student_code for r in rows}) == 3 and len({r.card_code for r in rows}) == 2
    assert {r.student_code for r in rows} == {r.student_code for r in run("one", 3)}
    assert not {r.student_code for r in rows} & {r.student_code for r in run("two", 3)}
    # Library and gate are too small for four claimants each, but not without their places.
    assert [(r.id_type, r.found_location) for r in run("one", 4)] == [("other", None)] * 6


def test_students_hear_of_decisions_on_their_own_claims(spark):
    items = table(spark, "lost_ids", [{"id": 1, "status": "claimed", "student_name": "A Card"},
                                      {"id": 2, "status": "available", "student_name": "B Card"}])
    claims = table(spark, "claims", [{"id": 10, "lost_id_id": 1, "claimant_student_id": 7, "status": "pending"}])
    students = table(spark, "students", [{"id": 7, "student_id": "s7", "email": "s7@x"}, {"id": 8, "student_id": "s8", "email": "s8@x"}])
    log = [("approve", 1, 10, None, "", 1), ("submit", 2, 20, "s8", None, 1), ("reject", 2, 20, None, "not yours", 2),
           ("submit", 2, 21, "s7", None, 2), ("approve", 2, 21, None, "come by", 2), ("collect", 1, 10, None, None, 2),
           ("approve", 1, 10, None, None, 3), ("collect", 2, 21, None, None, 3), ("delete_item", 2, None, None, None, 3)]
    rows = [{"seq": k, "ts": day(f"2024-12-0{d}"), "action": a, "lost_id_id": i, "claim_id": c, "student_id": s, "admin_id": 1,
             "admin_notes": n, "verification_details": "my name is on the card"} for k, (a, i, c, s, n, d) in enumerate(log)]
    commands = table(spark, "commands", rows + rows[:1])
    from claimdesk.session import new_run_dir

    outcomes = lifecycle.replay(spark, items, claims, students, commands, new_run_dir(spark, "test-messages"))["outcomes"]
    got = archives.student_updates(outcomes, commands, items, claims, students)
    told = {(r.student_key, r.date.day, r.email): [(u.claim_id, u.decision, u.card_name, u.admin_notes) for u in r.updates]
            for r in got.collect()}
    assert told == {
        (7, 1, "s7@x"): [(10, "approved", "A Card", "Claim approved - ID ready for collection")],
        (8, 2, "s8@x"): [(20, "rejected", "B Card", "not yours")],
        (7, 2, "s7@x"): [(21, "approved", "B Card", "come by"),
                         (10, "collected", "A Card", "ID successfully collected by verified owner")],
        (7, 3, "s7@x"): [(21, "collected", "B Card", "ID successfully collected by verified owner")]}


def test_turnover_counts_a_card_at_its_first_hand_over(spark):
    items = table(spark, "lost_ids", [{"id": 1, "found_date": date(2024, 1, 30), "created_at": day("2024-01-31")},
                                      {"id": 2, "found_date": date(2024, 2, 3), "created_at": day("2024-02-03")},
                                      {"id": 3, "found_date": date(2024, 2, 3)}])
    claims = table(spark, "claims", [{"id": k, "lost_id_id": i, "status": s, "collection_date": day(t)} for k, (i, s, t) in enumerate(
        [(1, "collected", "2024-03-01"), (1, "collected", "2024-02-02"), (2, "collected", "2024-02-02"), (3, "approved", "2024-02-05"), (9, "collected", "2024-05-05")])])
    assert normalize(reports.item_turnover(items, claims).collect()) == [("2024-01", 1, 0, None), ("2024-02", 1, 2, 1.0)]


def test_roll_forward_lists_every_changed_row(spark, small_dir):
    report = changes.roll_forward_snapshot(spark, small_dir)
    folder = report.inputFiles()[0].rsplit("/", 2)[0]
    for name in ("students", "lost_ids", "claims"):
        before, after = read_table(spark, small_dir, name), read_table(spark, f"{folder}/snapshot", name)
        ops = {r.op: r.n for r in report.filter(F.col("table") == name).groupBy("op").agg(F.count("*").alias("n")).collect()}
        assert after.count() == before.count() + ops.get("insert", 0) - ops.get("delete", 0)
        listed = report.filter((F.col("table") == name) & (F.col("op") != "insert")).select("id")
        kept = before.join(listed, "id", "left_anti").select(*before.columns)
        assert kept.exceptAll(after).isEmpty()
        assert before.join(listed, "id", "left_semi").select(*before.columns).intersect(after).isEmpty()
    assert read_table(spark, f"{folder}/snapshot", "admins").count() == 60
    assert spark.read.parquet(f"{folder}/refused.parquet").filter("reason IS NULL").isEmpty()
    # The replay writes its cards and claims as the snapshot's tables, not a second time.
    assert not any(path_exists(spark, f"{folder}/commands/{name}.parquet") for name in ("lost_ids", "claims"))
    edits = spark.read.parquet(f"{folder}/item_patches/lost_ids.parquet").join(
        spark.read.parquet(f"{folder}/item_patches/outcomes.parquet").filter("accepted").select("id").distinct(), "id")
    final = read_table(spark, f"{folder}/snapshot", "lost_ids").select("id", F.col("updated_at").alias("final"))
    # Of an edit and a command on one card, the later time stands.
    assert final.join(edits, "id").filter("final < updated_at").isEmpty()
