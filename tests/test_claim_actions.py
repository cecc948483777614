"""Claim commands of one action on hand-built tables: every refusal, repeated rows and the next tables."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from claimdesk.operators import changes, claim_actions
from claimdesk.sources.ingest import parse_json_lines
from claimdesk.functions.text import contains_term
from claimdesk.sources.tables import SCHEMAS
from tests.conftest import table

DETAILS = "my name is on the card"


def at(hour: int) -> datetime:
    return datetime(2024, 12, 1, hour, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def desk(spark):
    items = table(spark, "lost_ids", [{"id": k, "status": s, "updated_at": at(0)} for k, s in
                                      ((1, "available"), (2, "claimed"), (3, "claimed"), (4, "returned"), (5, "available"))])
    claims = table(spark, "claims", [
        {"id": 20, "lost_id_id": 2, "claimant_student_id": 7, "status": "pending"},
        {"id": 30, "lost_id_id": 3, "claimant_student_id": 8, "status": "approved", "processed_by": 1, "processed_at": at(0)},
        {"id": 40, "lost_id_id": 4, "claimant_student_id": 7, "status": "collected"},
        {"id": 10, "lost_id_id": 1, "claimant_student_id": 8, "status": "rejected"}])
    students = table(spark, "students", [{"id": 7, "student_id": "s7"}, {"id": 8, "student_id": "s8"}])
    return items, claims, students


def commands(spark, action: str, rows: list[dict]):
    return table(spark, "commands", [{"seq": k, "ts": at(k), "action": action, **r} for k, r in enumerate(rows, 1)]
                 + [{"seq": 1, "ts": at(1), "action": action, **rows[0]}, {"seq": 99, "ts": at(1), "action": "other"}])


def outcomes(result) -> list[tuple]:
    return [(r.accepted, r.reason, r.id) for r in result["outcomes"].orderBy("seq").collect()]


def test_submit(spark, desk):
    def ask(item, student, claim, details=DETAILS):
        return {"lost_id_id": item, "student_id": student, "claim_id": claim, "verification_details": details}
    got = claim_actions.submit(*desk, commands(spark, "submit", [
        ask(1, "s8", 51), ask(1, "s7", None), ask(1, "s8", 53), ask(0, "s7", 54), ask(5, "s7", 55, "short"),
        ask(5, "nobody", 56), ask(77, "s7", 57), ask(2, "s8", 58)]))
    assert outcomes(got) == [
        (False, "duplicate", 51), (True, None, None), (False, "not_available", 53), (False, "invalid", 54),
        (False, "invalid", 55), (False, "student_not_found", 56), (False, "item_not_found", 57), (False, "not_available", 58)]
    new = got["claims"].filter("id > 40").collect()
    assert [(r.id, r.lost_id_id, r.claimant_student_id, r.status, r.verification_details) for r in new] == [(59, 1, 7, "pending", DETAILS)]
    assert got["lost_ids"].filter("id = 1").first().status == "claimed"


def test_cancel(spark, desk):
    got = claim_actions.cancel(*desk, commands(spark, "cancel", [
        {"lost_id_id": 2, "claim_id": 20, "student_id": None}, {"lost_id_id": 2, "claim_id": 20, "student_id": "s8"},
        {"lost_id_id": 1, "claim_id": 20, "student_id": "s7"}, {"lost_id_id": 3, "claim_id": 30, "student_id": "s8"},
        {"lost_id_id": 2, "claim_id": 20, "student_id": "s7"}, {"lost_id_id": 2, "claim_id": 20, "student_id": "s7"},
        {"lost_id_id": 2, "claim_id": None, "student_id": "s7"}]))
    assert outcomes(got) == [
        (False, "student_not_found", 20), (False, "claim_not_found", 20), (False, "claim_not_found", 20), (False, "not_pending", 30),
        (True, None, 20), (False, "claim_not_found", 20), (False, "claim_not_found", None)]
    assert got["claims"].filter("id = 20").isEmpty() and got["lost_ids"].filter("id = 2").first().status == "available"


@pytest.mark.parametrize("action,item,claim,other,late,status", [
    ("approve", 2, 20, 30, "not_pending", "approved"), ("reject", 2, 20, 30, "not_pending", "rejected"),
    ("collect", 3, 30, 20, "not_approved", "collected")])
def test_staff_decisions(spark, desk, action, item, claim, other, late, status):
    rows = [{"lost_id_id": item, "claim_id": claim, "admin_notes": "" if action == "reject" else "n" * 1001}, {"lost_id_id": item, "claim_id": 99, "admin_notes": "why"},
            {"lost_id_id": 5 - item, "claim_id": other, "admin_notes": "why"}, {"lost_id_id": item, "claim_id": claim, "admin_notes": "why", "admin_id": 4},
            {"lost_id_id": item, "claim_id": claim, "admin_notes": "why", "admin_id": 5}]
    got = getattr(claim_actions, action)(*desk[:2], commands(spark, action, rows))
    assert outcomes(got) == [(False, "invalid", claim), (False, "claim_not_found", 99), (False, late, other), (True, None, claim), (False, late, claim)]
    row = got["claims"].filter(f"id = {claim}").first()
    assert (row.status, row.admin_notes, row.processed_by) == (status, "why", 4)
    decided = spark.createDataFrame([(at(4),)], "t timestamp").first().t
    assert (row.collection_date if action == "collect" else row.processed_at) == decided
    assert got["lost_ids"].filter(f"id = {item}").first().status == {"approve": "claimed", "reject": "available", "collect": "returned"}[action]


def test_delete(spark, desk):
    got = claim_actions.delete(*desk[:2], commands(spark, "delete_item", [{"lost_id_id": k} for k in (4, 4, 2, 88)]))
    assert outcomes(got) == [(True, None, 4), (False, "item_not_found", 4), (False, "has_pending_claim", 2), (False, "item_not_found", 88)]
    assert got["lost_ids"].count() == 4 and got["claims"].count() == 3


def test_first_wins_equals_one_by_one(spark):
    claimed = {seq: {f"k{seq}", f"k{seq + 1}", *(["hot"] if seq % 3 == 0 else [])} for seq in range(1, 41)}
    held, won = set(), {}
    for seq, keys in claimed.items():
        won[seq] = not keys & held
        held |= keys if won[seq] else set()
    seqs = spark.createDataFrame([(s,) for s in claimed], "seq long")
    keys = spark.createDataFrame([(s, k) for s, ks in claimed.items() for k in ks], "seq long, k string")
    assert {r.seq: r.won for r in changes.first_wins(seqs, [keys]).collect()} == won


def test_malformed_json_lines_are_set_aside(spark):
    # The broken lines are made up.
    lines = ['{"seq": 1, "action": "submit"}', "5", "[1]", '{"seq": "abc"}', '{"seq": 2', "", "5"]
    good, bad = parse_json_lines(spark.createDataFrame([(x,) for x in lines], "value string"), SCHEMAS["commands"])
    assert [(r.seq, r.action) for r in good.collect()] == [(1, "submit")]
    assert {r.raw: r.n_lines for r in bad.collect()} == {"5": 2, "[1]": 1, '{"seq": "abc"}': 1, '{"seq": 2': 1, "": 1}


def test_search_treats_loose_and_joined_accents_alike(spark):
    places = spark.createDataFrame([("Caf\u00e9",), ("Cafe\u0301",), ("cafe",), ("office",)], "place string")
    for term in ("caf\u00e9", "cafe\u0301", "caf\u00e9%", "cafe\u0301%", "caf_"):
        assert places.filter(contains_term("place", term)).count() == 3, term
