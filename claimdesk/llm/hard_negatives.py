"""Hard negatives: rows of another label that an anchor resembles nearly as much as its own kind.

Each vector is cut into segments, and a segment is summed up by its mean and
deviation. The product of two vectors lies within the products of the means plus
or minus the products of the deviations, so most pairs are settled by their
summaries: first by few long segments, then by more and shorter ones. Only what
is left is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimdesk.llm.stored import stored
from claimdesk.llm.vectors import best, block_of, last_places, matrix, packed, usable_vectors

#: Components a segment, coarse to fine.
SEGMENTS = (16, 4, 2)
#: Rows and anchors that a task compares at once.
BLOCK_ROWS, BLOCK_ANCHORS = 16384, 512
_STRIP = 4096
_PAIRS = 1 << 16
#: Below every score; its opposite is above every score.
LOWEST = -(1 << 62)


def summaries(vectors: np.ndarray, size: int) -> np.ndarray:
    """Scaled means, then scaled deviations, of all segments of ``size`` components.

    The scalar product of two such rows is the upper bound of the vectors'
    product; with the deviations' signs turned on one side it is the lower one.
    """
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % size))).reshape(len(vectors), -1, size)
    return np.concatenate((padded.mean(axis=2), padded.std(axis=2)), axis=1) * np.sqrt(size)


def _numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Whole-number vectors, limited so that every product fits into 64 bits."""
    limit = float(int(np.sqrt(2.0 ** 61 / vectors.shape[1])))
    return np.clip(np.floor(vectors.astype(np.float64) * scale), -limit, limit).astype(np.int64)


def _products(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> np.ndarray:
    out = np.zeros(len(at_a), np.int64)
    for k in range(0, len(at_a), _PAIRS):
        out[k:k + _PAIRS] = np.einsum("ij,ij->i", a[at_a[k:k + _PAIRS]], b[at_b[k:k + _PAIRS]])
    return out


def best_in_ranges(anchors: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, allowed: np.ndarray,
                   low: np.ndarray, high: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor and each of its ranges, the rows with the highest products from low to high.

    ``anchors`` and ``rows`` hold whole numbers, ``allowed`` tells which pairs
    count, ``low`` and ``high`` have one row per anchor and one column per
    range. Returns anchor, range, row id and product; ties go to the smaller id.
    """
    n_ranges, low = low.shape[1], low.copy()
    norm_a, norm_b = (np.sqrt((x.astype(np.float64) ** 2).sum(axis=1)) for x in (anchors, rows))
    levels = [(summaries(anchors, size), summaries(rows, size)) for size in SEGMENTS]
    group, score, ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for start in range(0, len(rows), _STRIP):
        strip = slice(start, start + _STRIP)
        open_ = allowed[:, strip].copy()
        slack = 1e-9 * np.outer(norm_a, norm_b[strip]) + 1e-6
        for of_a, of_b in levels:
            half = of_a.shape[1] // 2
            means = of_a[:, :half] @ of_b[strip, :half].T
            spread = of_a[:, half:] @ of_b[strip, half:].T + slack
            wanted = np.zeros_like(open_)
            for k in range(n_ranges):
                if not start and open_.shape[1] >= most:
                    # Rows surely within the range push its lower end up to the last of their best.
                    sure = np.where(open_ & (means + spread <= high[:, k, None]), means - spread, LOWEST)
                    low[:, k] = np.maximum(low[:, k], np.floor(np.partition(sure, -most, axis=1)[:, -most]).astype(np.int64))
                wanted |= (means + spread >= low[:, k, None]) & (means - spread <= high[:, k, None])
            open_ &= wanted
        at_a, at_b = np.nonzero(open_)
        product = _products(anchors, rows, at_a, at_b + start)
        for k in range(n_ranges):
            fits = (product >= low[at_a, k]) & (product <= high[at_a, k])
            group = np.concatenate((group, at_a[fits] * n_ranges + k))
            score, ids = np.concatenate((score, product[fits])), np.concatenate((ids, row_ids[at_b[fits] + start]))
        kept = best(group, score, ids, most)
        group, score, ids = group[kept], score[kept], ids[kept]
        full = last_places(group, most)
        low.ravel()[group[full]] = np.maximum(low.ravel()[group[full]], score[full])
    return *np.divmod(group, n_ranges), ids, score


def _lowest_scores(high: np.ndarray, percent: int) -> np.ndarray:
    """The least whole score of at least ``percent`` percent of each given one; negative ones have none."""
    hundreds, rest = np.divmod(high, 100)
    return np.where(high < 0, -LOWEST, hundreds * percent - (-rest * percent) // 100)


def _search(anchors: DataFrame, blocks: DataFrame, n_blocks: int, percent: int | None, most: int) -> DataFrame:
    """Best rows of all blocks for each anchor and upper limit: anchor_id, high, vec_id, score.

    Without ``percent``, these are rows of the anchor's label; with it, rows of
    other labels from that share of the limit.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                a_ids, a_labels, high, a, ids, labels, b = (
                    np.frombuffer(batch.column(name)[row].as_buffer(), np.int64)
                    for name in ("a_ids", "a_labels", "high", "a_numbers", "ids", "labels", "numbers"))
                allowed = ((a_labels[:, None] == labels) == (percent is None)) & (a_ids[:, None] != ids)
                high = high.reshape(len(a_ids), -1)
                low = np.full_like(high, LOWEST) if percent is None else _lowest_scores(high, percent)
                anchor, part, found, score = best_in_ranges(a.reshape(len(a_ids), -1), b.reshape(len(ids), -1), ids, allowed,
                                                            low, high, most)
                yield pa.RecordBatch.from_arrays([pa.array(a_ids[anchor]), pa.array(high[anchor, part]), pa.array(found),
                                                  pa.array(score)], names=["anchor_id", "high", "vec_id", "score"])

    everywhere = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    # One task for each block, however few bytes it has: comparing costs more than reading.
    pairs = everywhere.repartition(n_blocks, "block").join(blocks.repartition(n_blocks, "block"), "block")
    found = pairs.drop("block", "part").mapInArrow(compare, "anchor_id long, high long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most)


def mine_hard_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        percent: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives of the rows of ``table`` (vec_id, embedding, label) that ``is_anchor`` picks.

    Components count as floor(scale * x), and a pair's score is the product of
    its vectors. An anchor's positives are the best other rows of its label; a
    positive's negatives are the best rows of other labels that score from
    ``percent`` percent of the positive's score up to that score. Higher scores
    come first, then smaller vec_id. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score; a positive without such rows
    gives none.

    Rows without a label, vec_id or vector, or with a null or infinite
    component, take no part; repeated rows count once. Components are limited
    so that scores fit into 64 bits. All rows are compared with all anchors, in
    blocks of fixed size.
    """
    rows = usable_vectors(table, F.col("label").cast("long").alias("label"), is_anchor.alias("chosen")).filter("label IS NOT NULL")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("chosen")).first()
    n_blocks = max(1, -(-n_rows // BLOCK_ROWS))

    def block(part: pa.Table) -> dict[str, np.ndarray]:
        return {"ids": part.column("vec_id").to_numpy(), "labels": part.column("label").to_numpy(),
                "numbers": _numbers(matrix(part.column("vector")), scale)}

    def anchor_block(part: pa.Table) -> dict[str, np.ndarray]:
        made = {f"a_{name}": values for name, values in block(part).items()}
        return made | {"high": matrix(part.column("high"))}

    def anchors_with(ranges: DataFrame) -> DataFrame:
        parts = ranges.withColumn("part", block_of(-(-n_anchors // BLOCK_ANCHORS), 1))
        return packed(parts, {"part": "int"}, anchor_block, ["a_ids", "a_labels", "a_numbers", "high"])

    blocks = stored(packed(rows.withColumn("block", block_of(n_blocks)), {"block": "int"}, block, ["ids", "labels", "numbers"]),
                    "vector-blocks")
    anchors = rows.filter("chosen")
    unlimited = anchors.withColumn("high", F.array(F.lit(-LOWEST)))
    near = stored(_search(anchors_with(unlimited), blocks, n_blocks, None, positives)
                  .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Every anchor gets the same number of limits; those beyond its positives are below every score.
    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("high"))
    limits = scores.withColumn("high", F.concat("high", F.array_repeat(F.lit(LOWEST), F.lit(positives) - F.size("high"))))
    hard = _search(anchors_with(anchors.join(limits, "vec_id")), blocks, n_blocks, percent, negatives)
    return (near.join(hard.withColumnRenamed("high", "positive_score"), ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth row of the embeddings table; every seventh row takes the next label first."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)
