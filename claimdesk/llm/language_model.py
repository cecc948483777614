"""Language-model scores: word counts of the whole corpus, and a hashed maximum-entropy model on top.

Words are counted by a 64-bit hash. Each word belongs to a bucket: frequent
words to one of their own, the others to one chosen by their hash. The model
gives the probability of a bucket from the two words before, by a softmax over
bucket classes and one over the members of a class; inside a bucket, words
share its probability by their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimdesk.llm.stored import stored
from claimdesk.llm.words import mix, slices, small_batches, words

CLASSES, MEMBERS = 32, 32
#: Words with a bucket of their own; words whose counts every task holds, the others are joined.
OWN_BUCKETS, HELD_COUNTS = 768, 1 << 17
CLASS_SLOTS, MEMBER_SLOTS = 1 << 12, 1 << 13
SLOTS = CLASS_SLOTS + MEMBER_SLOTS
#: The token after a text's last word; no word hashes to it by design of its text.
END = np.uint64(0x0E4D0F7E87000001)
ROUNDS = 3
TOKENS_AT_ONCE = 1 << 15


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's tokens begin, and the hash of each: its words, then one end."""
    found = words(texts, lower=True)
    return found.first + np.arange(len(found.first)), np.insert(found.hashes(), found.first[1:], END)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        word, many = np.unique(_tokens(batch.column("text"))[1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(many)], names=["word", "many"])


def count_words(documents: DataFrame) -> DataFrame:
    """How often each token occurs in all texts; a null text has its end alone."""
    small_batches(documents.sparkSession)
    return (documents.select("text").mapInArrow(_count, "word long, many long")
            .groupBy("word").agg(F.sum("many").alias("many")))


@dataclass
class Vocabulary:
    """Counts of frequent words, the bucket of every word and the share of tokens in each bucket."""

    words: np.ndarray
    many: np.ndarray
    own: np.ndarray
    shares: np.ndarray
    tokens: int
    distinct: int

    def counts(self, hashed: np.ndarray) -> np.ndarray:
        """The count of each token, 0 for those not held."""
        if not len(self.words):
            return np.zeros(len(hashed), np.int64)
        place = np.minimum(np.searchsorted(self.words, hashed), len(self.words) - 1)
        return np.where(self.words[place] == hashed, self.many[place], 0)

    def buckets(self, hashed: np.ndarray) -> np.ndarray:
        out = OWN_BUCKETS + (mix(hashed) % np.uint64(CLASSES * MEMBERS - OWN_BUCKETS)).astype(np.int64)
        if len(self.own):
            order = self.own.argsort()
            place = order[np.minimum(np.searchsorted(self.own, hashed, sorter=order), len(order) - 1)]
            out = np.where(self.own[place] == hashed, place, out)
        return out


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """Gather what tasks need of the counts: bounded numbers of words and buckets."""
    total = counts.agg(F.sum("many"), F.count("*")).first()
    top = counts.orderBy(F.desc("many"), "word").limit(HELD_COUNTS).toPandas()
    hashed, many = top["word"].to_numpy(np.int64).view(np.uint64), top["many"].to_numpy(np.int64)
    order = hashed.argsort()
    vocabulary = Vocabulary(hashed[order], many[order], hashed[:OWN_BUCKETS], np.zeros(0), total[0] or 0, total[1])

    def masses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mass = np.zeros(CLASSES * MEMBERS, np.int64)
        for batch in batches:
            bucket = vocabulary.buckets(batch.column("word").to_numpy().view(np.uint64))
            np.add.at(mass, bucket, batch.column("many").to_numpy() + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(mass))), pa.array(mass)], names=["bucket", "mass"])

    shares = np.full(CLASSES * MEMBERS, 1e-3)
    for row in counts.mapInArrow(masses, "bucket long, mass long").groupBy("bucket").agg(F.sum("mass").alias("m")).collect():
        shares[row["bucket"]] += row["m"]
    vocabulary.shares = shares / (vocabulary.tokens + vocabulary.distinct + 1)
    return vocabulary


class Model:
    """Weights of the class features, then of the member features, a row for each slot."""

    def __init__(self, shares: np.ndarray):
        self.weights = np.zeros((SLOTS, 32), np.float32)
        grid = shares.reshape(CLASSES, MEMBERS)
        self.weights[0] = np.log(grid.sum(1))
        self.weights[CLASS_SLOTS:CLASS_SLOTS + CLASSES] = np.log(grid / grid.sum(1, keepdims=True))

    @staticmethod
    def features(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slots that speak for each token's class and for its place in the class.

        Used are the word before, the two words before together, and the word
        before the last alone. A text starts after two ends of text.
        """
        near, far = np.zeros_like(codes), np.zeros_like(codes)
        near[1:], far[2:] = codes[:-1] + 1, codes[:-2] + 1
        starts = first[:-1]
        near[starts], far[starts] = 0, 0
        far[starts[starts + 1 < len(codes)] + 1] = 0
        near, far, group = near.astype(np.uint64), far.astype(np.uint64), (codes // MEMBERS).astype(np.uint64)

        def slot(key: np.ndarray, kind: int, low: int, size: int) -> np.ndarray:
            return low + (mix(key * np.uint64(8) + np.uint64(kind)) % np.uint64(size - low % CLASS_SLOTS)).astype(np.int64)

        wide = np.uint64(4096)
        by_class = np.stack([np.zeros_like(codes), slot(near, 1, 1, CLASS_SLOTS),
                             slot(near * wide + far, 2, 1, CLASS_SLOTS), slot(far, 3, 1, CLASS_SLOTS)])
        low = CLASS_SLOTS + CLASSES
        by_member = np.stack([CLASS_SLOTS + group.astype(np.int64), slot(near * wide + group, 4, low, MEMBER_SLOTS),
                              slot(far * wide + group, 5, low, MEMBER_SLOTS)])
        return by_class, by_member

    def _shares(self, slots: np.ndarray) -> np.ndarray:
        score = self.weights[slots[0]]
        for row in slots[1:]:
            score = score + self.weights[row]
        score -= score.max(1, keepdims=True)
        np.exp(score, out=score)
        score /= score.sum(1, keepdims=True)
        return score

    def log_shares(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The log10 probability of each token's bucket after the words before it."""
        by_class, by_member = self.features(codes, first)
        out = np.empty(len(codes))
        for a in range(0, len(codes), TOKENS_AT_ONCE):
            part = slice(a, a + TOKENS_AT_ONCE)
            at = np.arange(len(codes[part]))
            out[part] = (np.log10(self._shares(by_class[:, part])[at, codes[part] // MEMBERS])
                         + np.log10(self._shares(by_member[:, part])[at, codes[part] % MEMBERS]))
        return out

    def learn(self, codes: np.ndarray, first: np.ndarray, seen: np.ndarray, rate: float = 0.3) -> None:
        """Gradient steps on some texts; a slot's steps shrink with how often it was ``seen``."""
        by_class, by_member = self.features(codes, first)
        for a in range(0, len(codes), TOKENS_AT_ONCE):
            part = slice(a, a + TOKENS_AT_ONCE)
            at = np.arange(len(codes[part]))
            for slots, wanted in ((by_class[:, part], codes[part] // MEMBERS), (by_member[:, part], codes[part] % MEMBERS)):
                error = -self._shares(slots)
                error[at, wanted] += 1
                for row in slots:
                    order = row.argsort()
                    same, start, many = np.unique(row[order], return_index=True, return_counts=True)
                    seen[same] += many
                    self.weights[same] += rate * np.add.reduceat(error[order], start) / np.sqrt(10 * many * seen[same] ** 0.5)[:, None]


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text's buckets, what the held counts say of it, and its words whose counts must be looked up."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches):
            first, hashed = _tokens(batch.column("text"))
            many = known.counts(hashed)
            sums = np.concatenate(([0], np.cumsum(np.log10(many + 1.0))))
            held = np.concatenate(([0], np.cumsum(many > 0)))
            codes = known.buckets(hashed).astype("<u2")
            rest = hashed[many == 0].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("held_out"), pa.array(np.diff(first)),
                 pa.array(held[first[1:]] - held[first[:-1]]), pa.array(sums[first[1:]] - sums[first[:-1]]),
                 pa.ListArray.from_arrays(pa.array((first - held[first]).astype(np.int32)), pa.array(rest)),
                 pa.array([codes[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())],
                names=["doc_id", "held_out", "n_tokens", "n_held", "held_sum", "rest", "codes"])

    return documents.select("doc_id", "text", "held_out").mapInArrow(
        read, "doc_id long, held_out boolean, n_tokens long, n_held long, held_sum double, rest array<long>, codes binary")


def _joined_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in slices(batches, "codes"):
        parts = [np.frombuffer(c, "<u2") for c in batch.column("codes").to_pylist()]
        yield batch, np.concatenate(parts).astype(np.int64), np.concatenate(([0], np.cumsum([len(p) for p in parts])))


def train_model(encoded: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Model:
    """Train on all texts that are not held out, a part of them in each round.

    In a round every task starts from the same weights and follows the
    gradient over its texts; the new weights are the mean of what tasks
    found, by their numbers of tokens.
    """
    model, spark = Model(vocabulary.shares), encoded.sparkSession
    block = 256
    for number in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, tokens, seen = Model.__new__(Model), 0, np.zeros(SLOTS)
            own.weights = shared.value.weights.copy()
            for _, codes, first in _joined_codes(batches):
                own.learn(codes, first, seen)
                tokens += len(codes)
            change = ((own.weights - shared.value.weights) * tokens).reshape(-1, block * 32)
            yield from _changes({k: (tokens, v) for k, v in enumerate(change)} if tokens else {})

        part = encoded.filter(~F.col("held_out") & (F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == number)).select("codes")
        schema = "block int, tokens long, change binary"
        for row in part.mapInArrow(follow, schema).repartition("block").mapInArrow(_add_changes, schema).collect():
            at = row["block"] * block
            model.weights[at:at + block] += (np.frombuffer(row["change"], np.float64) / row["tokens"]).reshape(block, 32)
    return model


def _changes(held: dict[int, tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(held), pa.int32()), pa.array([n for n, _ in held.values()], pa.int64()),
         pa.array([v.astype(np.float64).tobytes() for _, v in held.values()], pa.binary())],
        names=["block", "tokens", "change"])


def _add_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            tokens, change = held.get(row["block"], (0, 0.0))
            held[row["block"]] = tokens + row["tokens"], change + np.frombuffer(row["change"], np.float64)
    yield from _changes(held)


def score_texts(documents: DataFrame) -> DataFrame:
    """Score each whole text by a model of the texts that are not ``held_out`` (a boolean column).

    base_score adds log10((c + 1) / (N + V + 1)) over a text's tokens, c being
    the token's count, N (train_tokens) all and V the distinct tokens of the
    texts learned from. score is the log10 probability of the text by the
    whole model. n_known counts tokens with c > 0. A null text counts as
    empty: its only token is the end. doc_id must be unique; extra columns
    are ignored.
    """
    counts = stored(count_words(documents.filter(~F.col("held_out"))), "word-counts")
    vocabulary = read_vocabulary(counts)
    encoded = stored(encode(documents, vocabulary), "encoded-texts")
    shared = documents.sparkSession.sparkContext.broadcast((train_model(encoded, vocabulary), np.log10(vocabulary.shares)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, shares = shared.value
        for batch, codes, first in _joined_codes(batches):
            sums = np.concatenate(([0], np.cumsum(model.log_shares(codes, first) - shares[codes])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sums[first[1:]] - sums[first[:-1]])],
                                             names=["doc_id", "gain"])

    looked_up = (encoded.select("doc_id", F.explode("rest").alias("word")).join(counts, "word")
                 .groupBy("doc_id").agg(F.count("*").alias("n_rest"), F.sum(F.log10(F.col("many") + 1)).alias("rest_sum")))
    size = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return (encoded.drop("rest", "codes").join(looked_up, "doc_id", "left")
            .join(encoded.select("doc_id", "codes").mapInArrow(score, "doc_id long, gain double"), "doc_id")
            .select("doc_id", "held_out", "n_tokens", (F.col("n_held") + F.coalesce("n_rest", F.lit(0))).alias("n_known"),
                    F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                    (F.col("held_sum") + F.coalesce("rest_sum", F.lit(0.0)) - F.col("n_tokens") * size).alias("base_score"), "gain")
            .withColumn("score", F.col("base_score") + F.col("gain")).drop("gain"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the whole documents table; a seventh of the documents, by their id, is held out from learning."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(documents.select("doc_id", "text", held_out.alias("held_out")))
