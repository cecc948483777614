"""Quality rules: an ordered list of learned threshold rules over text statistics.

Rules are learned from labelled documents by sequential covering: one rule at
a time is grown condition by condition on two thirds of the rows, pruned on
the rest, and the rows it covers are set aside. The result is a Spark
conditional expression that anyone can read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimdesk.llm.words import mix, slices, small_batches, string_bytes, windows, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Labelled documents that rules are learned from, at most; chosen by a hash of their id.
TRAINING_ROWS = 20_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
STATISTICS = "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS)


def _flags(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_SYMBOL, _CAPITAL, _MARK = _flags(SYMBOLS), _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _flags("!?")
_START = (np.arange(256) & 0xC0) != 0x80  # not a later byte of a character


def _per_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(values)))
    return sums[first[1:]] - sums[first[:-1]]


def _repeated_words(found, size: int = 3) -> np.ndarray:
    """For each text, the words inside windows of ``size`` words that occur twice or more in it."""
    rows, hashed = found.rows, found.hashes()
    covered = np.zeros(len(rows) + size, bool)
    inside = np.flatnonzero(rows[:len(rows) - size + 1] == rows[size - 1:]) if len(rows) >= size else np.zeros(0, int)
    keys = mix(windows(hashed, size)[inside] + rows[inside].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice):
        place = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
        hit = inside[twice[place] == keys]
        for k in range(size):
            covered[hit + k] = True
    return _per_row(covered[:len(rows)], found.first)


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = pc.fill_null(batch.column("text"), "")
        found = words(texts)
        data, at = string_bytes(texts)
        columns = [found.counts, _per_row(found.count_bytes(_START), found.first), _per_row(_SYMBOL[data], at),
                   [_repeated_lines(text) for text in texts.to_pylist()], _repeated_words(found),
                   _per_row(_CAPITAL[data], at), _per_row(_MARK[data], at)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), *(pa.array(c, pa.int64()) for c in columns)],
            names=["doc_id", *COUNTS])


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts over each whole text; a null text counts as one without words.

    n_words; word_chars, characters in words; n_symbols, characters of
    ``#*$%&|<>``; n_dup_lines, lines with a word that equal an earlier line;
    n_repeat_words, words in three-word windows found twice or more in the
    text; n_capitals, letters A-Z; n_marks, exclamation and question marks.
    """
    small_batches(documents.sparkSession)
    return documents.select("doc_id", "text").mapInArrow(_statistics, STATISTICS)


#: What rules may test, as Spark SQL over the statistics.
FEATURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Rule:
    """Rejects documents that meet every condition (feature, above or not, threshold)."""

    conditions: tuple[tuple[str, bool, float], ...]

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        hit = np.ones(len(rows), bool)
        for name, above, limit in self.conditions:
            hit &= (rows[name] > limit) if above else (rows[name] <= limit)
        return hit

    def expression(self) -> Column:
        parts = [f"({FEATURES[name]}) {'>' if above else '<='} {limit!r}D" for name, above, limit in self.conditions]
        return F.expr(" AND ".join(parts))


def _limits(values: np.ndarray, most: int = 40) -> np.ndarray:
    """Thresholds to try: midway between neighbouring values, so that none hugs the rows seen."""
    distinct = np.unique(values)
    below = np.unique(np.searchsorted(distinct, np.quantile(values, np.linspace(0, 1, most), method="lower")))
    below = below[below < len(distinct) - 1]
    return (distinct[below] + distinct[below + 1]) / 2


def _grow(rows: pd.DataFrame, bad: np.ndarray, most: int = 3) -> Rule:
    """Add the condition with the highest information gain until only bad rows are covered."""
    rule, held = Rule(()), np.ones(len(rows), bool)
    while len(rule.conditions) < most and (held & ~bad).any():
        p, n = (held & bad).sum(), (held & ~bad).sum()
        best, gain = None, 0.0
        for name in FEATURES:
            values = rows[name].to_numpy()
            for limit in _limits(values[held]):
                for above in (True, False):
                    hit = held & ((values > limit) if above else (values <= limit))
                    p1, n1 = (hit & bad).sum(), (hit & ~bad).sum()
                    if p1 and (g := p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))) > gain:
                        best, gain = (name, above, float(limit)), g
        if best is None:
            break
        rule = Rule((*rule.conditions, best))
        held = rule.covers(rows)
    return rule


def _prune(rule: Rule, rows: pd.DataFrame, bad: np.ndarray) -> tuple[Rule, float]:
    """The shortest beginning of the rule that tells best on rows it has not seen, and its precision there."""
    best, worth, precision = rule, -2.0, 0.0
    for k in range(1, len(rule.conditions) + 1):
        part = Rule(rule.conditions[:k])
        hit = part.covers(rows)
        p, n = (hit & bad).sum(), (hit & ~bad).sum()
        if p + n and (p - n) / (p + n) > worth:
            best, worth, precision = part, (p - n) / (p + n), p / (p + n)
    return best, precision


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, least_precision: float = 0.95, most: int = 12) -> list[Rule]:
    """An ordered list of rules that reject bad rows; none where the rows give no ground for any."""
    rules: list[Rule] = []
    order = np.random.default_rng(0).permutation(len(rows))
    rows, bad = rows.iloc[order].reset_index(drop=True), np.asarray(bad, bool)[order]
    while len(rules) < most and bad.sum() >= 5:
        part = np.arange(len(rows)) % 3 == 0
        rule = _grow(rows[~part], bad[~part])
        if not rule.conditions:
            break
        rule, precision = _prune(rule, rows[part], bad[part])
        if precision < least_precision:
            break
        rules.append(rule)
        left = ~rule.covers(rows)
        rows, bad = rows[left].reset_index(drop=True), bad[left]
    return rules


def rejecting_rule(rules: list[Rule]) -> Column:
    """The number of the first rule that a document meets, from 1; null if it meets none."""
    chosen = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        chosen = F.when(rule.expression(), k).otherwise(chosen)
    return chosen


def train_rules(documents: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learn rules from documents whose label has quality 0 or 1."""
    chosen = (labels.filter("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    rows = (text_statistics(texts).join(F.broadcast(chosen), "doc_id")
            .selectExpr("doc_id", "quality", *(f"double({sql}) AS {name}" for name, sql in FEATURES.items()))
            .toPandas().sort_values(["doc_id", *FEATURES]))
    return learn_rules(rows, (rows["quality"] == 0).to_numpy()) if len(rows) else []


def judge_quality(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Statistics and verdict of each document.

    base_failed: under 50 words, or over half of the words repeated. kept:
    neither base_failed nor rejected by a rule; rule numbers the one that
    rejects. Null and empty texts fail the base test. Repeated input rows give
    repeated results; extra columns are ignored.
    """
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    judged = text_statistics(documents).withColumn("base_failed", failed).withColumn("rule", rejecting_rule(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, all columns as they were."""
    kept = judge_quality(documents, train_rules(documents, labels)).filter("kept").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn rules from the labels table and judge the whole documents table."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge_quality(documents, train_rules(documents, spark.read.parquet(f"{tables_dir}/labels.parquet")))
