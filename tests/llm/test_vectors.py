"""Vector searches against plain models that compare all pairs; all vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimdesk.llm import hard_negatives, nearest_vectors
from claimdesk.llm.hard_negatives import mine_hard_negatives, summaries

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, block int"


def vector_rows(seed: int, n: int, width: int = 20) -> list[tuple]:
    """Clustered vectors with copies, ties, odd rows, and extra columns whose names operators use themselves."""
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(6, width))
    rows = []
    for k in range(n):
        vector = (centres[pick.integers(6)] + 0.6 * pick.normal(size=width)).astype(np.float32).tolist()
        rows.append([k, vector, int(pick.integers(4))])
    for k in range(5, n, 9):
        rows[k][1] = rows[5][1]  # one vector is very common
    rows[3][1], rows[4][1], rows[8][1], rows[10][1] = None, [None] * width, [float("nan")] * width, [float("inf")] * width
    rows[11][1], rows[12][1], rows[13][2], rows[20][1] = [0.0] * width, rows[12][1][:7], None, []
    rows += [rows[0], rows[6], [None, rows[0][1], 1]]
    return [(*row, "x", 1) for row in rows]


def sound(rows: list[tuple], width: int = 20) -> dict[int, tuple[np.ndarray, int]]:
    kept = {}
    for key, vector, label, *_ in rows:
        if key is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            kept[key] = np.array(vector + [0.0] * (width - len(vector)), np.float32).astype(float), label
    return kept


def expected_negatives(rows: list[tuple], every: int) -> list[tuple]:
    table = {k: (np.floor(256 * v).astype(int), label) for k, (v, label) in sound(rows).items() if label is not None}
    out = []
    for anchor in sorted(k for k in table if k % every == 0):
        own, label = table[anchor]
        scores = sorted((-int(own @ v), k, other == label) for k, (v, other) in table.items() if k != anchor)
        for top, positive, _ in [s for s in scores if s[2]][:5]:
            hard = [s for s in scores if not s[2] and 80 * -top <= 100 * -s[0] <= 100 * -top][:5]
            out += [(anchor, positive, rank, k, -top, -score) for rank, (score, k, _) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, small):
    if small:  # many blocks and strips
        for name, value in (("BLOCK_ROWS", 90), ("BLOCK_ANCHORS", 7), ("_STRIP", 16), ("_PAIRS", 50)):
            monkeypatch.setattr(hard_negatives, name, value)
    rows = vector_rows(1, 600)
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected_negatives(rows, 10)


def test_hard_negatives_of_nothing(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0


def test_summaries_bound_products():
    pick = np.random.default_rng(2)
    a, b = pick.normal(size=(2, 50, 18))
    for size in (1, 4, 16, 32):
        of_a, of_b = summaries(a, size), summaries(b, size)
        half = of_a.shape[1] // 2
        means, spread = of_a[:, :half] @ of_b[:, :half].T, of_a[:, half:] @ of_b[:, half:].T
        assert (np.abs(a @ b.T - means) <= spread + 1e-9).all()


def neighbours(rows: list[tuple], every: int) -> list[tuple]:
    table = {k: v for k, (v, _) in sound(rows).items() if v.any()}
    out = []
    for query in sorted(k for k in table if k % every == 0):
        own = table[query]
        scores = sorted((-float((own * v).sum() / (np.sqrt((own * own).sum()) * np.sqrt((v * v).sum()))), k)
                        for k, v in table.items() if k != query)
        out += [(query, rank, k, -score) for rank, (score, k) in enumerate(scores[:5], 1)]
    return out


@pytest.mark.parametrize("small", [False, True])
def test_nearest_vectors_against_all_pairs(spark, monkeypatch, small):
    if small:  # many shards, fitted on few rows
        for name, value in (("SHARD_ROWS", 60), ("SHARD_QUERIES", 20), ("FITTED_ROWS", 200), ("_CELL_ROWS", 8)):
            monkeypatch.setattr(nearest_vectors, name, value)
    rows = vector_rows(3, 1200)
    table = spark.createDataFrame(rows, SCHEMA)
    want = neighbours(rows, 10)
    got = sorted(map(tuple, nearest_vectors.nearest_vectors(table, F.col("vec_id") % 10 == 0).collect()))
    assert [row[:2] for row in got] == [row[:2] for row in want]
    true = {(query, k): score for query, _, k, score in want}
    found = [true[row[0], row[2]] == pytest.approx(row[3], abs=1e-12) for row in got if (row[0], row[2]) in true]
    assert all(found) and len(found) >= 0.95 * len(want)
    certain = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 10 == 0, certainty=1 - 1e-12)
    assert [row[:3] for row in sorted(map(tuple, certain.collect()))] == [row[:3] for row in want]


def test_few_or_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors.nearest_vectors(empty, F.col("vec_id") % 10 == 0).count() == 0
    rows = [(k, [1.0, float(k)], 0, "x", 1) for k in range(3)]
    got = nearest_vectors.nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert [(r.query_id, r.rank, r.vec_id) for r in got.orderBy("rank").collect()] == [(0, 1, 1), (0, 2, 2)]


def test_chi_square_limit():
    draws = (np.random.default_rng(4).normal(size=(200_000, 8)) ** 2).sum(axis=1)
    assert abs((draws < nearest_vectors.chi_square_limit(0.95, 8)).mean() - 0.95) < 0.003
