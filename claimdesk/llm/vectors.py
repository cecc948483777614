"""Vector tables in packed blocks, so that tasks compare many vectors at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, *columns: str | Column) -> DataFrame:
    """vec_id, vector and the given columns of rows whose vec_id and vector components are all there and finite.

    Vectors that are shorter than the longest are filled up with zeros.
    """
    sound = table.filter("vec_id IS NOT NULL AND embedding IS NOT NULL AND NOT exists(embedding, "
                         "x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))")
    sound = sound.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), *columns)
    width = sound.agg(F.max(F.size("vector"))).first()[0] or 1
    zero = F.array_repeat(F.lit(0).cast(table.schema["embedding"].dataType.elementType), F.lit(width) - F.size("vector"))
    return sound.withColumn("vector", F.when(F.size("vector") < width, F.concat("vector", zero)).otherwise(F.col("vector")))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of arrays of one length as the rows of a matrix."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(len(whole), -1) if len(whole) else np.zeros((0, 1))


def packed(rows: DataFrame, keys: dict[str, str], build: Callable[[pa.Table], dict[str, np.ndarray]], parts: list[str]) -> DataFrame:
    """One row for each value of the keys (name: type), with ``parts`` as binary columns made by ``build``.

    ``build`` gets the rows of one key, each vec_id once; callers choose keys that few rows share.
    """
    def pack(table: pa.Table) -> pa.Table:
        _, once = np.unique(table.column("vec_id").to_numpy(), return_index=True)
        made = build(table.take(pa.array(once)))
        return pa.table([table.column(k).slice(0, 1) for k in keys] + [pa.array([made[p].tobytes()], pa.binary()) for p in parts],
                        names=[*keys, *parts])

    schema = ", ".join([f"{k} {t}" for k, t in keys.items()] + [f"{p} binary" for p in parts])
    return rows.groupBy(*keys).applyInArrow(pack, schema)


def block_of(n_blocks: int, salt: int = 0) -> Column:
    """An even choice among blocks by vec_id."""
    return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(max(1, n_blocks))).cast("int")


def best(group: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Rows with the ``most`` highest scores of each group, ties by smaller id; groups in order, best first."""
    order = np.lexsort((ids, -score, group))
    starts = np.flatnonzero(np.append(True, np.diff(group[order]) != 0)[:len(order)])
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < most]


def last_places(group: np.ndarray, most: int) -> np.ndarray:
    """Where the row in place ``most`` stands, for groups that have so many rows and come in order."""
    return np.flatnonzero(group[most - 1:] == group[:max(0, len(group) - most + 1)]) + most - 1
