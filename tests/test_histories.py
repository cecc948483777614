"""Card histories, claim rings, triage and image clean-up against plain models."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimdesk.operators import histories, images
from claimdesk.sources.tables import read_table
from tests.conftest import table

START = datetime(2024, 11, 1, tzinfo=timezone.utc)


def status_at(card: dict, claims: list[dict], t: datetime) -> str:
    if any(c["status"] == "collected" and c["collection_date"] and c["collection_date"] <= t for c in claims):
        return "returned"
    for c in claims:
        if c["status"] and c["claim_date"] and c["claim_date"] <= t and (
                c["status"] != "rejected" or c["processed_at"] and t < c["processed_at"]):
            return "claimed"
    return "available"


def test_status_history_agrees_with_every_moment(spark):
    pick = random.Random(3)
    hour = lambda: pick.choice([None, *[START + timedelta(hours=h) for h in range(12)]])
    cards = [{"id": k, "created_at": hour()} for k in range(60)]
    claims = [{"id": k, "lost_id_id": pick.randrange(65), "claimant_student_id": 1, "claim_date": hour(), "processed_at": hour(),
               "collection_date": hour(), "status": pick.choice([None, "pending", "approved", "rejected", "rejected", "collected"])}
              for k in range(150)]
    got = defaultdict(list)
    for r in histories.card_status_history(table(spark, "lost_ids", cards), table(spark, "claims", claims)).orderBy("valid_from").collect():
        got[r.lost_id_id].append((r.status, r.valid_from.astimezone(timezone.utc), r.valid_to and r.valid_to.astimezone(timezone.utc)))
    for card in cards:
        want, mine = [], [c for c in claims if c["lost_id_id"] == card["id"]]
        for h in range(12) if card["created_at"] else ():
            t = START + timedelta(hours=h)
            if t >= card["created_at"] and (not want or want[-1][0] != status_at(card, mine, t)):
                want.append((status_at(card, mine, t), t))
        ends = ([t for _, t in want[1:]] + [None])[:len(want)]
        assert got[card["id"]] == [(*w, end) for w, end in zip(want, ends, strict=True)]


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_rings_of_students(spark, min_shared):
    pick = random.Random(min_shared)
    students = [{"id": k, "student_id": f"n{k}"} for k in range(40)]
    claims = [{"id": k, "lost_id_id": pick.randrange(30), "claimant_student_id": pick.randrange(44)} for k in range(60 * min_shared)]
    claims += [{"id": 900 + 2 * k + j, "lost_id_id": 100 + k // 3, "claimant_student_id": k // 3 + j}
               for k in range(36) for j in range(2)]  # a chain, each link over one card
    cards = defaultdict(set)
    for c in claims:
        if c["claimant_student_id"] < 40:
            cards[c["claimant_student_id"]].add(c["lost_id_id"])
    linked = {a: {b for b in cards if a != b and len(cards[a] & cards[b]) >= min_shared} for a in cards}
    want = []
    for a in (a for a in linked if linked[a]):
        ring, new = {a}, {a}
        while new:
            new = set().union(*(linked[b] for b in new)) - ring
            ring |= new
        want.append((a, f"n{a}", min(ring), len(ring), len(linked[a])))
    got = histories.claim_rings(table(spark, "claims", claims), table(spark, "students", students), min_shared)
    assert sorted(map(tuple, got.collect())) == sorted(want) and want


def test_triage_beats_the_plain_rule_and_ignores_the_own_outcome(spark, mid_dir):
    t = lambda name: read_table(spark, mid_dir, name)
    claims, items, students = t("claims"), t("lost_ids"), t("students")
    got = histories.claim_triage(claims, items, students).toPandas().set_index("id")
    assert got.p_approved.between(0, 1).all()
    rows = (claims.join(items.select(F.col("id").alias("lost_id_id"), F.trim("student_id").alias("card")), "lost_id_id")
            .join(students.select(F.col("id").alias("claimant_student_id"), "student_id"), "claimant_student_id")
            .select("id", (F.col("card") == F.col("student_id")).alias("own"))).toPandas().set_index("id")
    assert len(rows) == len(got)
    decided = got[got.approved.notna()].join(rows)
    share = decided.approved.astype(float).groupby(decided.own).transform("mean")

    def loss(chance: pd.Series) -> float:
        return -sum(math.log(p if yes else 1 - p) for p, yes in zip(chance, decided.approved, strict=True)) / len(decided)
    assert loss(decided.p_approved) <= 1.02 * loss(share)
    one = int(decided.index[0])
    for status in ("pending", "rejected", "collected"):
        changed = claims.withColumn("status", F.when(F.col("id") == one, status).otherwise(F.col("status")))
        again = histories.claim_triage(changed, items, students).filter(F.col("id") == one).first()
        assert again.p_approved == pytest.approx(got.p_approved[one], abs=1e-12)


def test_unneeded_images(spark):
    cards = table(spark, "lost_ids", [{"id": 1, "image_filename": "a.png"}, {"id": 2, "image_filename": "b.png"}, {"id": 3}])
    final = table(spark, "lost_ids", [{"id": 1, "image_filename": "a.png"}, {"id": 2, "image_filename": "c.png"}])
    uploads = table(spark, "uploads", [{"seq": 1, "path": "up/c.png"}, {"seq": 2, "path": "up/d.png"}, {"seq": 3, "path": "up/d.png"}])
    files = table(spark, "stored_files", [{"path": p, "length": 1} for p in ("up/a.png", "b.png", "up/c.png", "up/d.png", "x/A.png")])
    got = images.unneeded_files(files, final, cards, uploads)
    assert {r.path: r.reason for r in got.collect()} == {"b.png": "released", "up/d.png": "unused_upload", "x/A.png": "unknown"}
