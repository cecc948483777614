"""Best-fit packing of tokenized documents into sequences of a fixed length.

How many pieces have which length is all that a packing depends on, so the
plan is made on that histogram: a linear program over configurations (sets of
lengths that share a sequence) is solved by multiplicative weights, with a
knapsack program that prices the next configuration, and rounded. Spark then
gives every piece its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimdesk.llm.stored import stored
from claimdesk.llm.words import slices, small_batches

SEQUENCE_LENGTH = 1024
END_OF_TEXT = 2
#: Configurations tried, at most; this also bounds the plan that tasks receive.
ROUNDS = 300
#: Strings of which a worker remembers the token ids.
REMEMBERED = 600_000

PIECES = "doc_id long, piece int, start long, length long, tokens binary"


#: How byte-level vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


class TextEncoder:
    """Token ids of texts, remembering those of strings seen before.

    ``ranks_file`` holds a byte-level vocabulary, one base64 token and its id
    a line. The tokenizer splits before a space, so what stands between two
    spaces is encoded on its own, and most such strings recur. A text in which
    a space touches other white space is encoded whole.
    """

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLIT_PATTERN,
                                           mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
        self._clear()

    def _clear(self) -> None:
        self._known: dict[str, int] = {}
        self._ids = np.zeros(1 << 20, np.uint32)
        self._ends = np.zeros(REMEMBERED + 1, np.int64)

    def _encode(self, strings: list[str]) -> list[list[int]]:
        plain, full = self._encoding.encode_ordinary, self._encoding.encode
        return [full(s, allowed_special="all") if "<|" in s else plain(s) for s in strings]

    def _learn(self, strings: list[str]) -> None:
        ids, k = self._encode(strings), len(self._known)
        ends = self._ends[k] + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
        if len(ids) and ends[-1] > len(self._ids):
            self._ids = np.concatenate((self._ids, np.zeros(max(len(self._ids), int(ends[-1])), np.uint32)))
        if len(ids):
            self._ids[self._ends[k]:ends[-1]] = np.fromiter(chain.from_iterable(ids), np.uint32, ends[-1] - self._ends[k])
        self._ends[k + 1:k + 1 + len(ids)] = ends
        self._known.update(zip(strings, range(k, k + len(ids)), strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids begin and end."""
        whole = pc.match_substring_regex(texts, r"\s |^ |^\s|[\s\x{85}\p{Z}] | [\s\x{85}\p{Z}]|\s$").to_numpy(zero_copy_only=False)
        parts = pc.split_pattern(texts, " ")
        coded = parts.flatten().dictionary_encode()
        first = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        # A text's first part has no space before it.
        codes = coded.indices.to_numpy().astype(np.int64) * 2 + 1
        codes[first[:-1]] -= 1
        needed, place = np.unique(codes, return_inverse=True)
        strings = coded.dictionary.to_pylist()
        names = [" " + strings[c >> 1] if c & 1 else strings[c >> 1] for c in needed.tolist()]
        if len(self._known) + len(names) > REMEMBERED or self._ends[len(self._known)] > 8 * REMEMBERED:
            self._clear()
        if len(names) > REMEMBERED:
            return self._join([np.array(ids, np.uint32) for ids in self._encode(texts.to_pylist())])
        self._learn([name for name in names if name not in self._known])
        at = np.fromiter((self._known[name] for name in names), np.int64, len(names))[place]
        size = self._ends[at + 1] - self._ends[at]
        ends = np.concatenate(([0], np.cumsum(size)))
        ids = self._ids[np.repeat(self._ends[at] - ends[:-1], size) + np.arange(ends[-1])]
        bounds = ends[first]
        if not whole.any():
            return ids, bounds
        apart = iter(self._encode(texts.filter(pa.array(whole)).to_pylist()))
        return self._join([np.array(next(apart), np.uint32) if alone else ids[a:b]
                           for alone, a, b in zip(whole, bounds[:-1], bounds[1:], strict=True)])

    @staticmethod
    def _join(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate(rows), np.concatenate(([0], np.cumsum([len(r) for r in rows])))


@lru_cache(maxsize=1)
def _encoder(ranks_file: str) -> TextEncoder:
    return TextEncoder(ranks_file)


def token_pieces(documents: DataFrame, ranks_file: str, length: int = SEQUENCE_LENGTH,
                 end_id: int = END_OF_TEXT) -> DataFrame:
    """Tokenize whole texts and cut those over ``length`` tokens.

    Each document's ids end with ``end_id``; a null text counts as empty. Only
    the first piece of a document may be shorter than ``length``. tokens holds
    the ids as little-endian unsigned 32-bit numbers. ``ranks_file`` must
    be readable on every executor.
    """
    small_batches(documents.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks_file)  # a worker keeps it between tasks
        for batch in slices(batches):
            ids, bounds = encoder.encode(pc.fill_null(batch.column("text"), ""))
            sizes = np.diff(bounds)
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            sizes = sizes + 1
            begins = np.concatenate(([0], np.cumsum(sizes)))
            number = -(-sizes // length)
            doc = np.repeat(np.arange(len(sizes)), number)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)
            end = sizes[doc] - (number[doc] - 1 - piece) * length
            start = np.maximum(end - length, 0)
            start[piece == 0] = 0
            edges = np.concatenate((begins[doc] + start, begins[-1:])) * 4
            tokens = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()).take(pa.array(doc)), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(end - start, pa.int64()), tokens.cast(pa.binary())],
                names=["doc_id", "piece", "start", "length", "tokens"])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def _best_configuration(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> Counter:
    """The lengths, repeats allowed, that fit together and are worth most: a knapsack by dynamic programming."""
    worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        fits = np.searchsorted(lengths, room, side="right")
        value = worth[room - lengths[:fits]] + prices[:fits]
        k = int(value.argmax())
        if value[k] > worth[room - 1]:
            worth[room], last[room] = value[k], k
        else:
            worth[room] = worth[room - 1]
    chosen, room = Counter(), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            chosen[int(lengths[last[room]])] += 1
            room -= int(lengths[last[room]])
    return chosen


def _fill_rest(left: Counter, capacity: int) -> Counter:
    """Configurations for what rounding leaves: longest first, each into the fullest sequence it fits."""
    made: Counter = Counter()
    while left:
        room, chosen, many = capacity, [], None
        for size in sorted(left, reverse=True):
            while size <= room and left[size] > chosen.count(size):
                chosen.append(size)
                room -= size
        need = Counter(chosen)
        many = min(left[size] // n for size, n in need.items())
        made[tuple(sorted(need.items()))] += many
        for size, n in need.items():
            left[size] -= n * many
            if not left[size]:
                del left[size]
    return made


def plan_configurations(histogram: dict[int, int], capacity: int = SEQUENCE_LENGTH,
                        rounds: int = ROUNDS) -> list[tuple[dict[int, int], int]]:
    """Configurations and how many sequences use each; together they hold every piece once.

    Solves the covering linear program over configurations: a length's price
    rises while it is covered less than others, and a knapsack finds the
    configuration of the highest price. Its solution is rounded down and what
    is left is filled longest first.
    """
    left = Counter({size: n for size, n in histogram.items() if n})
    plan: Counter = Counter()
    if left[capacity]:
        plan[((capacity, 1),)] = left.pop(capacity)
    while left and rounds:
        lengths = np.array(sorted(left))
        demand = np.array([left[size] for size in lengths.tolist()], float)
        covered = np.zeros(len(lengths))
        weights = lengths / capacity
        found: Counter = Counter()
        steps = min(rounds, 30 + 2 * len(lengths))
        rounds -= steps
        for _ in range(steps):
            chosen = _best_configuration(weights / weights.max(), lengths, capacity)
            at = np.searchsorted(lengths, list(chosen))
            uses = np.array(list(chosen.values()), float)
            amount = (demand[at] / uses).min()
            found[tuple(sorted(chosen.items()))] += amount
            covered[at] += uses * amount / demand[at]
            weights = lengths / capacity * np.exp(-(covered - covered.min()))
        scale = covered.min() if covered.min() > 0 else covered.max()
        before = left.total()
        for configuration, amount in found.most_common():
            many = min([int(amount / scale), *(left[size] // n for size, n in configuration)])
            if many:
                plan[configuration] += many
                for size, n in configuration:
                    left[size] -= n * many
        left = +left
        if left.total() > 0.9 * before:
            break
    plan += _fill_rest(left, capacity)
    return [(dict(configuration), many) for configuration, many in plan.items()]


class _Places:
    """Where the piece of a length and a rank (from 0) goes: its sequence and offset."""

    def __init__(self, plan: list[tuple[dict[int, int], int]]):
        rows, sequence, taken = [], 0, Counter()
        for configuration, many in plan:
            offset = 0
            for size, n in configuration.items():
                rows.append((size, taken[size], n, sequence, offset))
                taken[size] += n * many
                offset += size * n
            sequence += many
        rows.sort()
        self._table = np.array(rows, np.int64).reshape(-1, 5)
        self._shift = np.int64(1) << 48
        self._keys = self._table[:, 0] * self._shift + self._table[:, 1]

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = self._table[np.searchsorted(self._keys, length * self._shift + rank, side="right") - 1]
        turn, slot = np.divmod(rank - row[:, 1], row[:, 2])
        return row[:, 3] + turn, row[:, 4] + slot * length


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add sequence_id and offset to pieces, each with a key (doc_id, piece) and a length.

    The driver sees one count per length. Ranks are counted within small
    groups of a length and shifted by the groups before, so a length that a
    third of all pieces share is still ranked by many tasks.
    """
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(512))
    keyed = pieces.withColumn("part", group)
    parts = keyed.groupBy("length", "part").agg(F.count("*").alias("many"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("many").over(before), F.lit(0)))
    histogram = {r["length"]: r["many"] for r in parts.groupBy("length").agg(F.sum("many").alias("many")).collect()}
    places = _Places(plan_configurations(histogram, capacity))

    @F.pandas_udf(T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    ranked = keyed.withColumn("rank", F.row_number().over(
        Window.partitionBy("length", "part").orderBy("doc_id", "piece")))
    return (ranked.join(F.broadcast(parts.select("length", "part", "before")), ["length", "part"])
            .withColumn("place", place("length", F.col("before") + F.col("rank") - 1))
            .select(*pieces.columns, "place.sequence_id", "place.offset"))


def pack_documents(documents: DataFrame, ranks_file: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pieces of all documents with their tokens and place; see ``token_pieces`` and ``place_pieces``.

    Tokenized once: the pieces are stored in the shared work folder. doc_id
    must be unique. An empty input gives no rows; extra columns are ignored.
    """
    return place_pieces(stored(token_pieces(documents, ranks_file, length), "token-pieces"), length)


def packed_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence with its joined tokens; a sequence never exceeds the packing length."""
    return (packed.groupBy("sequence_id")
            .agg(F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "tokens"))).alias("parts"))
            .select("sequence_id", F.expr("aggregate(parts, X'', (whole, part) -> whole || part.tokens)").alias("tokens"),
                    F.transform("parts", lambda p: p["doc_id"]).alias("doc_ids")))


def default_ranks_file() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the whole documents table into sequences of 1024 tokens, with a checksum of each piece's ids."""
    pieces = token_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_ranks_file())
    sums = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return place_pieces(stored(sums, "piece-sums"))
