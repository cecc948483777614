"""Chat formatting: recover who speaks in plain transcripts and render canonical turns.

A hidden Markov model has the roles as states and, for each line, what its
speaker marker and form suggest. It is counted from labelled lines. The
Viterbi algorithm runs in blocks of lines: each block first tells the best
score between any two roles at its ends, a short pass over these finds the
roles at block ends, and the blocks are then decoded on their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimdesk.llm.stored import stored

ROLES = ("system", "user", "assistant")
BLOCK = 256
#: Names before a colon by which speakers are marked, in lower case.
MARKER = r"^\s*([\p{L} ]{1,20}?)\s*:\s+"
KNOWN = {"system": ("system", "instructions"), "user": ("user", "human", "customer", "student", "question", "q"),
         "assistant": ("assistant", "ai", "bot", "agent", "answer", "a")}


def line_signs(text: Column, first: Column) -> Column:
    """What a line shows: the role its marker names or ``none``, its length, a question mark, being the first."""
    name = F.lower(F.regexp_extract(F.coalesce(text, F.lit("")), MARKER, 1))
    marker = F.lit("none")
    for role, names in KNOWN.items():
        marker = F.when(name.isin(*names), role).otherwise(marker)
    size = F.when(F.length(text) > 600, "long").when(F.length(text) > 150, "middle").otherwise("short")
    return F.concat_ws("/", marker, size, F.when(text.contains("?"), "asks").otherwise("tells"),
                       F.when(first, "first").otherwise("later"))


def _signed(lines: DataFrame, *more: str) -> DataFrame:
    """Lines numbered within blocks, with their signs."""
    at = F.coalesce(F.col("turn"), F.lit(-1)).cast("long")
    return (lines.select("conv_id", at.alias("turn"), F.col("text").cast("string").alias("text"), *more)
            .withColumn("sign", line_signs(F.col("text"), F.col("turn") <= 0)))


def count_roles(labelled: DataFrame) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Log chances of each sign and of each next role, from lines with a known role."""
    known = _signed(labelled, "role").filter(F.col("role").isin(*ROLES))
    signs = np.ones(3)
    table: dict[str, np.ndarray] = {}
    for row in known.groupBy("sign", "role").count().collect():
        table.setdefault(row["sign"], np.full(3, 0.1))[ROLES.index(row["role"])] += row["count"]
        signs[ROLES.index(row["role"])] += row["count"]
    order = Window.partitionBy("conv_id").orderBy("turn", "text")
    # A role that follows another rarely is as likely as it is common; one that is never seen, hardly at all.
    steps = np.tile((signs - 0.99) / (signs - 0.99).sum(), (3, 1))
    for row in (known.withColumn("before", F.lag("role").over(order)).filter("before IS NOT NULL")
                .groupBy("before", "role").count().collect()):
        steps[ROLES.index(row["before"]), ROLES.index(row["role"])] += row["count"]
    return ({sign: np.log(many / signs) for sign, many in table.items()}, np.log(steps / steps.sum(1, keepdims=True)))


def _unseen(sign: str) -> np.ndarray:
    return np.log([0.9 if sign.startswith(role + "/") else 0.05 for role in ROLES])


def block_scores(score: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The best score from each role before a block to each role at its end."""
    total = steps + score[0]
    for row in score[1:]:
        total = (total[:, :, None] + steps).max(1) + row
    return total


def decode_block(score: np.ndarray, steps: np.ndarray, before: int, end: int) -> list[int]:
    """The best roles of a block between a role before it and the role of its last line."""
    total, back = steps[before] + score[0], []
    for row in score[1:]:
        step = total[:, None] + steps
        back.append(step.argmax(0))
        total = step.max(0) + row
    roles = [end]
    for choice in reversed(back):
        roles.append(int(choice[roles[-1]]))
    return roles[::-1]


def recover_roles(lines: DataFrame, labelled: DataFrame) -> DataFrame:
    """The role of each transcript line and its canonical rendering.

    ``lines`` has conv_id, turn and text; ``labelled`` also has role. Lines are
    taken by turn, equal turns by text, a null turn first. Returns conv_id,
    turn (-1 for null), position (from 0), role and rendered: the text without
    its marker between role tags; a null text renders as empty. Repeated lines
    are kept. Extra columns are ignored, and an empty input gives no rows.
    """
    table, steps = count_roles(labelled)
    shared = lines.sparkSession.sparkContext.broadcast((table, steps))

    def scores(signs: list[str]) -> np.ndarray:
        known = shared.value[0]
        return np.array([known[s] if s in known else _unseen(s) for s in signs])

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def between(signs: pd.Series) -> pd.Series:
        return pd.Series([block_scores(scores(s), shared.value[1]).ravel() for s in signs])

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def ends(blocks: pd.Series) -> pd.Series:
        out = []
        for rows in blocks:
            total, back = np.array([0.0, 0.0, -1.0]), []
            for row in rows:
                step = total[:, None] + np.array(row, float).reshape(3, 3)
                back.append(step.argmax(0))
                total = step.max(0)
            roles = [int(total.argmax())]
            for choice in reversed(back):
                roles.append(int(choice[roles[-1]]))
            out.append(roles[::-1])
        return pd.Series(out)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def decoded(signs: pd.Series, before: pd.Series, end: pd.Series) -> pd.Series:
        return pd.Series([decode_block(scores(s), shared.value[1], int(a), int(b))
                          for s, a, b in zip(signs, before, end, strict=True)])

    order = Window.partitionBy("conv_id").orderBy("turn", "text")
    placed = stored(_signed(lines).withColumn("position", F.row_number().over(order).cast("long") - 1)
                    .withColumn("block", F.floor(F.col("position") / BLOCK)), "transcript-lines")
    blocks = (placed.groupBy("conv_id", "block")
              .agg(F.array_sort(F.collect_list(F.struct("position", "sign"))).alias("lines"))
              .select("conv_id", "block", F.col("lines.sign").alias("signs")))
    # One row of nine scores stands for a block, so even a very long transcript is short here.
    edges = (blocks.withColumn("between", between("signs")).groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(F.struct("block", "between"))).alias("all"))
             .select("conv_id", F.posexplode(F.arrays_zip(
                 ends(F.col("all.between")).alias("before"), F.col("all.block").alias("block"))).alias("k", "edge"))
             .select("conv_id", "k", F.col("edge.before").alias("role")))
    borders = edges.select("conv_id", F.col("k").alias("block"), F.col("role").alias("before")).join(
        edges.select("conv_id", (F.col("k") - 1).alias("block"), F.col("role").alias("end")), ["conv_id", "block"])
    roles = (blocks.join(borders, ["conv_id", "block"])
             .select("conv_id", "block", F.posexplode(decoded("signs", "before", "end")).alias("k", "role"))
             .select("conv_id", (F.col("block") * BLOCK + F.col("k")).alias("position"),
                     F.element_at(F.array(*map(F.lit, ROLES)), F.col("role") + 1).alias("role")))
    marked = F.split_part("sign", F.lit("/"), F.lit(1)) != "none"
    body = F.when(marked, F.regexp_replace("text", MARKER, "")).otherwise(F.coalesce("text", F.lit("")))
    return (placed.join(roles, ["conv_id", "position"])
            .select("conv_id", "turn", "position", "role",
                    F.concat(F.lit("<|"), "role", F.lit("|>\n"), body, F.lit("\n<|end|>\n")).alias("rendered")))
