"""The batch replay agrees with a plain sequential model of the state machine."""

from __future__ import annotations

import pandas as pd
import pytest

from claimdesk.operators import lifecycle as LC
from claimdesk.session import new_run_dir
from claimdesk.sources.tables import Snapshot, read_table
from tests.conftest import table

APPROVE_NOTE = "Claim approved - ID ready for collection"
COLLECT_NOTE = "ID successfully collected by verified owner"


def utf16(s):
    return len(s.encode("utf-16-be")) // 2


def sequential_replay(items: pd.DataFrame, claims: pd.DataFrame, students: pd.DataFrame,
                      commands: pd.DataFrame):
    """Apply every command one at a time over whole tables held in dicts."""
    status = {int(r.id): r.status for r in items.itertuples()}
    updated = {int(r.id): r.updated_at for r in items.itertuples()}
    cl = {int(r.id): {"item": int(r.lost_id_id), "who": int(r.claimant_student_id), "status": r.status,
                      "notes": r.admin_notes, "by": r.processed_by, "asked": r.claim_date,
                      "decided": r.processed_at, "collected": r.collection_date}
          for r in claims.itertuples()}
    key_of = {r.student_id: int(r.id) for r in students.itertuples()}
    out = []
    cmds = commands.drop_duplicates("seq").sort_values("seq")
    for c in cmds.itertuples():
        a, item = c.action, int(c.lost_id_id)
        cid = None if pd.isna(c.claim_id) else int(c.claim_id)
        notes = None if c.admin_notes is None or (isinstance(c.admin_notes, float)) else c.admin_notes
        claim = cl.get(cid) if cid is not None else None
        if claim is not None and claim["item"] != item:
            claim = None
        reason = None
        who = key_of.get(c.student_id) if isinstance(c.student_id, str) else None
        if a == "submit":
            det = c.verification_details if isinstance(c.verification_details, str) else None
            if item == 0 or det is None or utf16(det) < 10:
                reason = "invalid"
            elif who is None:
                reason = "student_not_found"
            elif item not in status:
                reason = "item_not_found"
            elif status[item] != "available":
                reason = "not_available"
            elif any(v["item"] == item and v["who"] == who for v in cl.values()):
                reason = "duplicate"
            else:
                cl[cid if cid is not None else ("new", int(c.seq))] = {"item": item, "who": who, "status": "pending", "notes": None, "by": None,
                                                                           "asked": c.ts, "decided": None, "collected": None}
                status[item], updated[item] = "claimed", c.ts
        elif a == "cancel":
            if who is None:
                reason = "student_not_found"
            elif claim is None or claim["who"] != who:
                reason = "claim_not_found"
            elif claim["status"] != "pending":
                reason = "not_pending"
            else:
                del cl[cid]
                status[item], updated[item] = "available", c.ts
        elif a in ("approve", "reject", "collect"):
            if a == "reject" and (notes is None or notes == ""):
                reason = "invalid"
            elif a != "reject" and notes is not None and len(notes) > 1000:
                reason = "invalid"
            elif claim is None:
                reason = "claim_not_found"
            elif a != "collect" and claim["status"] != "pending":
                reason = "not_pending"
            elif a == "collect" and claim["status"] != "approved":
                reason = "not_approved"
            elif a == "approve":
                claim.update(decided=c.ts, status="approved", notes=notes or APPROVE_NOTE, by=None if pd.isna(c.admin_id) else int(c.admin_id))
            elif a == "reject":
                claim.update(decided=c.ts, status="rejected", notes=notes, by=None if pd.isna(c.admin_id) else int(c.admin_id))
                status[item], updated[item] = "available", c.ts
            else:
                claim.update(collected=c.ts, status="collected", notes=notes or COLLECT_NOTE, by=None if pd.isna(c.admin_id) else int(c.admin_id))
                status[item], updated[item] = "returned", c.ts
        elif a == "delete_item":
            if item not in status:
                reason = "item_not_found"
            elif any(v["item"] == item and v["status"] == "pending" for v in cl.values()):
                reason = "has_pending_claim"
            else:
                del status[item]
                for k in [k for k, v in cl.items() if v["item"] == item]:
                    del cl[k]
        else:
            reason = "unknown_action"
        out.append((int(c.seq), a, reason is None, reason, cid if cid is not None else item))
    return sorted(out), {k: (v, updated[k]) for k, v in status.items()}, cl


@pytest.mark.parametrize("which, long_history", [("small_dir", 1000), ("odd_dir", 1000), ("small_dir", 0), ("odd_dir", 4)])
def test_replay_matches_sequential_model(spark, request, monkeypatch, which, long_history):
    """Whether items are folded as arrays or, having long histories, row by row."""
    monkeypatch.setattr(LC, "LONG_HISTORY", long_history)
    folder = request.getfixturevalue(which)
    s = Snapshot.read(spark, folder)
    cmds = read_table(spark, folder, "commands")
    got = LC.replay(spark, s.lost_ids, s.claims, s.students, cmds, new_run_dir(spark, "test-replay"))
    want_out, want_status, want_claims = sequential_replay(
        s.lost_ids.toPandas(), s.claims.toPandas(), s.students.toPandas(), cmds.toPandas())
    got_out = sorted(tuple(r) for r in got["outcomes"].select(*LC.OUTCOME_COLUMNS).collect())
    assert got_out == want_out
    got_items = {r.id: (r.status, r.updated_at) for r in got["lost_ids"].select("id", "status", "updated_at").toPandas().itertuples()}
    assert got_items == want_status
    fields = ["lost_id_id", "claimant_student_id", "status", "admin_notes", "processed_by", "claim_date", "processed_at", "collection_date"]

    def plain(values) -> tuple:
        return tuple(None if pd.isna(v) else v for v in values)
    got_claims = {r[0]: plain(r[1:]) for r in got["claims"].select("id", *fields).toPandas().itertuples(index=False)}
    want_keyed = {k: plain(v[n] for n in ("item", "who", "status", "notes", "by", "asked", "decided", "collected"))
                  for k, v in want_claims.items()}
    assert {k: v for k, v in got_claims.items() if k in want_keyed} == {k: v for k, v in want_keyed.items() if isinstance(k, int)}
    # Claims submitted without a key have got new ones.
    assert sorted((v for k, v in got_claims.items() if k not in want_keyed), key=repr) == sorted(
        (v for k, v in want_keyed.items() if not isinstance(k, int)), key=repr)


def test_change_set_merges_back(spark, small_dir):
    s = Snapshot.read(spark, small_dir)
    cmds = read_table(spark, small_dir, "commands")
    got = LC.replay(spark, s.lost_ids, s.claims, s.students, cmds, new_run_dir(spark, "test-cs"))
    before, after = (LC.changed_claims(claims, got["outcomes"]) for claims in (s.claims, got["claims"]))
    changes = LC.change_set(before, after)
    merged = LC.merge_change_set(s.claims, changes)
    assert merged.exceptAll(got["claims"]).count() == 0
    assert got["claims"].exceptAll(merged).count() == 0


def test_large_keys_stay_whole(spark):
    key, at = 2 ** 53 + 1, pd.Timestamp("2024-12-02", tz="UTC").to_pydatetime()
    items = table(spark, "lost_ids", [{"id": key, "status": "available"}])
    students = table(spark, "students", [{"id": key, "student_id": "s"}])
    cmds = table(spark, "commands", [
        {"seq": 1, "ts": at, "action": "submit", "lost_id_id": key, "claim_id": key, "student_id": "s",
         "verification_details": "my name is on the card"},
        {"seq": 2, "ts": at, "action": "delete_item", "lost_id_id": key}])
    got = LC.replay(spark, items, table(spark, "claims", []), students, cmds, new_run_dir(spark, "test-keys"))
    assert [tuple(r) for r in got["outcomes"].select("id", "reason").orderBy("seq").collect()] == [(key, None), (key, "has_pending_claim")]
    assert tuple(got["claims"].select("id", "lost_id_id", "claimant_student_id").first()) == (key, key, key)


def test_short_histories_are_put_together_once(spark, small_dir):
    s, cmds = Snapshot.read(spark, small_dir), read_table(spark, small_dir, "commands")
    folded, _ = LC.replay_fold(s.lost_ids, s.claims, LC.request_guards(cmds, s.students), cmds)
    # No second copy of the rows waits for long histories where there are none.
    assert "MapInPandas" not in folded._jdf.queryExecution().optimizedPlan().toString()
