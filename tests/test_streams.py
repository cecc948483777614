"""Streams stopped and resumed give the batch results, with no double counting."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import tempfile
from pathlib import Path

import pytest

import claimdesk
from claimdesk.operators import lifecycle
from claimdesk.session import new_run_dir
from claimdesk.streaming.common import STATE_STORE, read_stream
from claimdesk.streaming.event_time import run_event_time_stream
from tests.conftest import normalize, table


@pytest.mark.parametrize("long_history", [lifecycle.LONG_HISTORY, 0])
def test_event_time_stream_holds_only_commands_within_the_allowance(spark, monkeypatch, long_history):
    """Whether items are folded as arrays or row by row; refused commands tell the statuses of their moment."""
    monkeypatch.setattr(lifecycle, "LONG_HISTORY", long_history)
    src, run = tempfile.mkdtemp(prefix="commands-src-"), new_run_dir(spark, "test-held")
    at = lambda minute: dt.datetime(2024, 12, 1, 9) + dt.timedelta(minutes=minute)
    proof = {"student_id": "2020000001", "verification_details": "It has my name on the back"}
    deliveries = [[{"seq": 1, "ts": at(5), "action": "approve", "lost_id_id": 5, "claim_id": 9},
                   {"seq": 2, "ts": at(0), "action": "submit", "lost_id_id": 5, "claim_id": 9, **proof},
                   {"seq": 3, "ts": at(90), "action": "submit", "lost_id_id": 5, "claim_id": 10, **proof, "student_id": "unknown"}],
                  [{"seq": 4, "ts": at(80), "action": "collect", "lost_id_id": 5, "claim_id": 9},
                   {"seq": 5, "ts": at(10), "action": "delete_item", "lost_id_id": 5}]]
    for k, part in enumerate(deliveries):
        table(spark, "commands", part).write.parquet(f"{src}/part-{k}")
        got = run_event_time_stream(spark, read_stream(spark, f"{src}/*", "commands"), table(spark, "lost_ids", [{"id": 5, "status": "available"}]),
                                    table(spark, "claims", []), table(spark, "students", [{"id": 7, "student_id": "2020000001"}]), run)
        held = spark.read.parquet(f"{run}/held/{k}")
        assert sorted(r.seq for r in held.collect()) == [[3], [3, 4]][k]
    assert sorted(map(tuple, got.select("seq", "reason", "item_status_before", "item_status_after", "claim_status_after").collect())) == [
        (1, None, "claimed", "claimed", "approved"), (2, None, "available", "claimed", "pending"),
        (3, "student_not_found", "returned", "returned", None), (4, None, "claimed", "returned", "collected"), (5, "late", None, None, None)]


def _one_claim_taken(spark) -> tuple:
    """A card with a student's claim on it, as a command stream over a snapshot."""
    src = tempfile.mkdtemp(prefix="commands-src-")
    at = dt.datetime(2024, 12, 1, 9)
    table(spark, "commands", [{"seq": 1, "ts": at, "action": "submit", "lost_id_id": 5, "claim_id": 9, "student_id": "2020000001",
                               "verification_details": "It has my name on the back"}]).write.parquet(f"{src}/part")
    return (read_stream(spark, f"{src}/*", "commands"), table(spark, "lost_ids", [{"id": 5, "status": "available"}]),
            table(spark, "claims", []), table(spark, "students", [{"id": 7, "student_id": "2020000001"}]))


@pytest.fixture
def default_store(spark):
    """The session with Spark's own choice of state store, as a job finds it that configured nothing."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    yield spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, before)
