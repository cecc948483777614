"""Approximate nearest neighbours: few random projections in a kd-tree, searched until a chi-square test says stop.

Normally distributed projections are stable: the projected distance of two
vectors, squared and divided by their true squared distance, follows a chi-square
distribution whatever the vectors are. A query visits the cells of the tree by
their projected distance and checks the vectors there exactly. Once all that is
left lies so far away in the projection that a vector nearer than those found
would hardly be projected there, the search ends.

The upper part of the tree divides the table into shards of bounded size; every
shard has a tree of its own. A query first searches its own shard and then only
those that the test does not rule out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimdesk.llm.stored import stored
from claimdesk.llm.vectors import best, block_of, last_places, matrix, packed, usable_vectors

#: Projections. With more, fewer vectors are checked but more cells looked at.
PROJECTIONS = 8
#: The search ends when a nearer vector would be projected within the searched distance with this probability.
CERTAINTY = 0.97
#: Rows a shard, and queries that are searched in it at once.
SHARD_ROWS, SHARD_QUERIES = 16384, 1024
#: Vectors that the upper part of the tree is fitted on, at most about; all vectors are indexed.
FITTED_ROWS = 50_000
_CELL_ROWS = 64
_TINY = 1e-9


def chi_square_limit(certainty: float, degrees: int) -> float:
    """The value that a chi-square variable of an even number of degrees stays below with the given probability."""
    low, high = 0.0, 1e3
    while high - low > 1e-9:
        x = (low + high) / 4
        below = 1 - math.exp(-x) * sum(x ** k / math.factorial(k) for k in range(degrees // 2))
        low, high = (2 * x, high) if below < certainty else (low, 2 * x)
    return high


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def projected(vectors: np.ndarray, seed: int) -> np.ndarray:
    directions = np.random.default_rng(seed).normal(size=(vectors.shape[1], PROJECTIONS))
    return unit_rows(vectors) @ directions


class SplitTree:
    """A binary tree that halves points, again and again, across their widest dimension."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self.axis, self.cut = np.zeros(1 << depth, np.int64), np.zeros(1 << depth)
        leaf = np.ones(len(points), np.int64)
        for _ in range(depth):
            order = np.argsort(leaf, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(leaf[order])) + 1):
                if len(part):
                    held = points[part]
                    axis = int(np.ptp(held, axis=0).argmax())
                    self.axis[leaf[part[0]]], self.cut[leaf[part[0]]] = axis, np.median(held[:, axis])
            leaf = self._step(points, leaf)

    def _step(self, points: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        return 2 * leaf + (points[np.arange(len(points)), self.axis[leaf]] > self.cut[leaf])

    def leaves(self, points: np.ndarray) -> np.ndarray:
        leaf = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            leaf = self._step(points, leaf)
        return leaf - (1 << self.depth)


def _distances_to_boxes(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box."""
    out = np.zeros((len(points), len(low)))
    for k in range(points.shape[1]):
        out += np.maximum(np.maximum(low[:, k] - points[:, k, None], points[:, k, None] - high[:, k]), 0) ** 2
    return out


def search_shard(queries: np.ndarray, query_ids: np.ndarray, worst: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 cells: np.ndarray, most: int, certainty: float, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest vectors of a shard for each query that may be nearer than its ``worst`` cosine so far.

    ``cells`` tells where the cells of the shard's tree begin among the vectors. Returns query row, id and cosine.
    """
    limit = chi_square_limit(certainty, PROJECTIONS)
    points = projected(vectors, seed)
    low, high = np.minimum.reduceat(points, cells[:-1]), np.maximum.reduceat(points, cells[:-1])
    away = _distances_to_boxes(projected(queries, seed), low, high)
    order = np.argsort(away, axis=1)
    away = np.take_along_axis(away, order, axis=1)
    units, own = unit_rows(vectors), unit_rows(queries)
    norms, own_norms = (np.sqrt((x.astype(np.float64) ** 2).sum(axis=1)) for x in (vectors, queries))
    worst = worst.copy()
    row, found, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    begin, end = 0, 1
    while begin < len(low):
        # The next cells in each query's order, as long as the test lets it go on.
        wanted = away[:, begin:end] <= limit * (2 - 2 * worst[:, None]) + _TINY
        at, step = np.nonzero(wanted)
        if not len(at):
            break
        cell = order[at, begin + step]
        by_cell = np.argsort(cell, kind="stable")
        new_rows, new_vectors = [], []
        for group in np.split(by_cell, np.flatnonzero(np.diff(cell[by_cell])) + 1):
            first = cells[cell[group[0]]]
            cosine = own[at[group]] @ units[first:cells[cell[group[0]] + 1]].T
            near = np.nonzero(cosine >= worst[at[group], None] - _TINY)
            new_rows.append(at[group[near[0]]])
            new_vectors.append(first + near[1])
        q, v = np.concatenate(new_rows), np.concatenate(new_vectors)
        q, v = q[query_ids[q] != ids[v]], v[query_ids[q] != ids[v]]
        # Scored alike wherever a vector stands, so that equal vectors tie.
        exact = (queries[q].astype(np.float64) * vectors[v]).sum(axis=1) / (own_norms[q] * norms[v])
        row, found, score = np.concatenate((row, q)), np.concatenate((found, ids[v])), np.concatenate((score, exact))
        kept = best(row, score, found, most)
        row, found, score = row[kept], found[kept], score[kept]
        full = last_places(row, most)
        worst[row[full]] = np.maximum(worst[row[full]], score[full])
        begin, end = end, 2 * end + 1
    return row, found, score


def nearest_vectors(table: DataFrame, is_query: Column, most: int = 5, certainty: float = CERTAINTY, seed: int = 7) -> DataFrame:
    """The nearest rows by cosine for those rows of ``table`` (vec_id, embedding) that ``is_query`` picks.

    Returns query_id, rank (from 1), vec_id and score, nearest first, ties by
    smaller vec_id; a query never finds itself. Each true neighbour is found
    with a probability of about ``certainty`` or more. Null vectors, zero
    vectors and those with a null or infinite component take no part; repeated
    rows count once. Of equal vectors only the smallest ids can be among the
    results, so only those are indexed.
    """
    spark = table.sparkSession
    rows = usable_vectors(table, is_query.alias("chosen")).filter("exists(vector, x -> x <> 0)")
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("chosen")).first()
    real = np.float32 if dict(table.dtypes)["embedding"] == "array<float>" else np.float64

    # The upper tree, fitted on a sample that is spread evenly over vec_id.
    share = F.pmod(F.xxhash64("vec_id", F.lit("fit")), F.lit(max(1, n_rows // FITTED_ROWS))) == 0
    fitted = matrix(rows.filter(share).select("vector").toArrow().column("vector"))
    depth = max(0, math.ceil(math.log2(max(1, n_rows) / SHARD_ROWS)))
    tree = spark.sparkContext.broadcast(SplitTree(projected(fitted, seed), depth))

    @F.pandas_udf("int")
    def leaf(vectors: pd.Series) -> pd.Series:
        return pd.Series(tree.value.leaves(projected(np.stack(vectors), seed)) if len(vectors) else [], dtype="int32")

    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    first = rows.withColumn("place", F.dense_rank().over(same)).filter(F.col("place") <= most + 1).drop("place", "chosen")
    placed = stored(first.withColumn("leaf", leaf("vector")), "placed-vectors")
    # A cell that the sample left too full is divided by vec_id.
    parts = (placed.groupBy("leaf").count().withColumn("parts", F.ceil(F.col("count") / SHARD_ROWS).cast("int"))
             .withColumn("before", F.sum("parts").over(Window.orderBy("leaf")) - F.col("parts")).drop("count"))
    shard = (F.col("before") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))).cast("int")

    def build(part: pa.Table) -> dict[str, np.ndarray]:
        vectors = matrix(part.column("vector")).astype(real)
        points = projected(vectors, seed)
        cells = SplitTree(points, max(0, math.ceil(math.log2(len(points) / _CELL_ROWS)))).leaves(points)
        order = np.argsort(cells, kind="stable")
        begins = np.flatnonzero(np.append(True, np.diff(cells[order]) != 0))
        return {"ids": part.column("vec_id").to_numpy()[order], "vectors": vectors[order],
                "cells": np.append(begins, len(order)).astype(np.int64),
                "box": np.stack((points.min(axis=0), points.max(axis=0)))}

    shards = stored(packed(placed.join(F.broadcast(parts), "leaf").withColumn("shard", shard), {"shard": "int"}, build,
                           ["ids", "vectors", "cells", "box"]), "vector-shards")

    n_shards = max(1, shards.count())

    def query_block(part: pa.Table) -> dict[str, np.ndarray]:
        return {"query_ids": part.column("vec_id").to_numpy(), "queries": matrix(part.column("vector")).astype(real),
                "worst": part.column("worst").to_numpy().astype(np.float64)}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                query_ids, queries, worst, ids, vectors, cells = (
                    np.frombuffer(batch.column(name)[k].as_buffer(), kind) for name, kind in (
                        ("query_ids", np.int64), ("queries", real), ("worst", np.float64), ("ids", np.int64), ("vectors", real),
                        ("cells", np.int64)))
                row, found, score = search_shard(queries.reshape(len(query_ids), -1), query_ids, worst, vectors.reshape(len(ids), -1),
                                                 ids, cells, most, certainty, seed)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[row]), pa.array(found), pa.array(score)],
                                                 names=["query_id", "vec_id", "score"])

    def found_in(routed: DataFrame) -> DataFrame:
        blocks = packed(routed.withColumn("slice", block_of(-(-n_queries // SHARD_QUERIES), 1)),
                        {"shard": "int", "slice": "int"}, query_block, ["query_ids", "queries", "worst"])
        # One task for each shard, however few bytes it has: searching costs more than reading.
        return (blocks.repartition(n_shards, "shard").join(shards.drop("box").repartition(n_shards, "shard"), "shard").drop("shard", "slice")
                .mapInArrow(search, "query_id long, vec_id long, score double"))

    queries = rows.filter("chosen").drop("chosen").withColumn("leaf", leaf("vector"))
    home = queries.join(F.broadcast(parts), "leaf").select("vec_id", "vector", shard.alias("shard"), F.lit(-1.0).alias("worst"))
    home = stored(home, "queries")
    near = stored(found_in(home), "near-home")
    worst = near.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") >= most, F.min("score")).otherwise(-1.0).alias("reached"))

    # Shards that may hold something nearer than what the query's own one has.
    boxes = shards.select("shard", "box").toPandas().sort_values("shard")
    edges = np.stack([np.frombuffer(b, np.float64).reshape(2, -1) for b in boxes["box"]]) if len(boxes) else np.zeros((0, 2, PROJECTIONS))
    outline = spark.sparkContext.broadcast((boxes["shard"].to_numpy(np.int32), edges))

    @F.pandas_udf("array<int>")
    def others(vectors: pd.Series, home_shard: pd.Series, reached: pd.Series) -> pd.Series:
        numbers, boxes_ = outline.value
        away = _distances_to_boxes(projected(np.stack(vectors), seed), boxes_[:, 0], boxes_[:, 1])
        may = away <= chi_square_limit(certainty, PROJECTIONS) * (2 - 2 * reached.to_numpy()[:, None]) + _TINY
        may &= numbers != home_shard.to_numpy()[:, None]
        return pd.Series([numbers[row] for row in may])

    far = (home.drop("worst").join(worst, "vec_id", "left").withColumn("worst", F.coalesce("reached", F.lit(-1.0)))
           .withColumn("shard", F.explode(others("vector", "shard", "worst"))).drop("reached"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.union(found_in(far)).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest rows for every fiftieth row of the embeddings table."""
    return nearest_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
