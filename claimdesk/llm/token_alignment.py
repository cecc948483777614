"""Cross-tokenizer alignment: which tokens of two tokenizers cover the same bytes of a text.

Tokens of the two tokenizers that overlap are linked, and linked tokens form
groups. Every token points to the token that overlaps it and reaches farthest
to the right; following pointers of pointers doubles the step each time, until
every token knows the last token of its group.

Both tokenizers always cut before a space that follows a visible character, so
no group reaches across such a place. Each worker therefore aligns a string
between two of them once and remembers it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimdesk.llm.packing import SPLIT_PATTERN
from claimdesk.llm.stored import stored
from claimdesk.llm.words import hashes, slices, small_batches, string_bytes

#: Ids are below this; a pair is stored as one number, the first id times this plus the second.
SHIFT = 1 << 20
#: So many of the most frequent id pairs are sent to all workers (16 bytes each); counts of the others are joined.
COMMON_PAIRS = 1 << 20
#: Strings whose alignment a worker remembers, and the links it remembers for them.
REMEMBERED = 800_000
REMEMBERED_LINKS = 8_000_000
_HELD_PAIRS = 4_000_000

# Pairs of bytes after which a space surely begins a new token, as a character other than white space ends there.
_VISIBLE = np.zeros((256, 256), bool)
_VISIBLE[:, 0x21:0x7F] = True
_VISIBLE[0x80:, 0x80:0xC0] = True
for _lead, _last in ((0xC2, [0x85, 0xA0]), (0x80, [*range(0x80, 0x8B), 0xA8, 0xA9, 0xAF]), (0x81, [0x9F]), (0x9A, [0x80])):
    _VISIBLE[_lead, _last] = False
_VISIBLE = _VISIBLE.ravel()


def _visible(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a visible character ends before each position; positions are at least 2."""
    return _VISIBLE[data[at - 2].astype(np.int64) * 256 + data[at - 1]]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _edges(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of both sides, the token of side a that ends its group.

    Both sides cover the same bytes; ``ends_a`` and ``ends_b`` tell where their
    tokens end. A token that ends where one of the other side ends is the last
    of its group.
    """
    n = len(ends_a)
    reach = np.searchsorted(ends_b, ends_a)
    last = ends_b[reach] == ends_a
    farthest = np.concatenate((np.where(last, np.arange(n), n + reach), np.searchsorted(ends_a, ends_b)))
    while True:
        doubled = farthest[farthest]
        if np.array_equal(doubled, farthest):
            return farthest[:n], farthest[n:]
        farthest = doubled


class _Vocabulary:
    """The bytes of every token id."""

    def __init__(self, tokens: list[bytes]):
        self.width = np.array([len(t) for t in tokens], np.int64)
        self._joined, self._at = np.frombuffer(b"".join(tokens), np.uint8), _edges(self.width)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self._joined[_ranges(self._at[ids], self.width[ids])]


class Aligner:
    """Aligns strings that begin with a space, and remembers them.

    ``ranks_file`` holds a byte-level vocabulary, one base64 token and its id a
    line; ``model_file`` is a SentencePiece model that puts a space in front.
    """

    def __init__(self, ranks_file: str, model_file: str):
        import sentencepiece
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bytes = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=model_file)
        by_id = {rank: token for token, rank in ranks.items()}
        self.a = _Vocabulary([by_id.get(k, b"") for k in range(max(by_id) + 1)])
        self.b = _Vocabulary([bytes([int(p[3:5], 16)]) if self._pieces.is_byte(k) else p.replace("▁", " ").encode()
                              for k, p in enumerate(map(self._pieces.id_to_piece, range(len(self._pieces))))])
        self._clear()

    def _clear(self) -> None:
        self._hashes, self._rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.counts = np.zeros((0, 4), np.int64)  # tokens of a and of b, groups, links
        self.whole = np.zeros(0, bool)            # whether both sides spell the string
        self.first = np.zeros(1, np.int64)        # where a string's links begin
        self.links = np.zeros(0, np.int64)
        self.groups = pa.array([], pa.string())

    def find(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The row that each string has in the arrays of this object; strings are known by 64-bit hashes."""
        if len(self.whole) > REMEMBERED or len(self.links) > REMEMBERED_LINKS:
            self._clear()
        hashed, sample, place = np.unique(hashes(data, at), return_index=True, return_inverse=True)
        new = ~np.isin(hashed, self._hashes, assume_unique=True)
        if new.any():
            sample = sample[new]
            # First those after which another string may follow without a change to their tokens.
            ended = (at[sample + 1] - at[sample] > 1) & _visible(data, np.maximum(at[sample + 1], 2))
            order = np.argsort(~ended, kind="stable")
            strings = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data))
            rows = len(self.whole) + np.argsort(order)
            self._learn(strings.take(pa.array(sample[order])).to_pylist(), int(ended.sum()))
            keys = np.concatenate((self._hashes, hashed[new]))
            order = np.argsort(keys)
            self._hashes, self._rows = keys[order], np.concatenate((self._rows, rows))[order]
        return self._rows[np.searchsorted(self._hashes, hashed)][place]

    def _byte_tokens(self, strings: list[str], ended: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many byte-level ids each string has, and all ids; the first ``ended`` strings are encoded in one go."""
        ids = self._bytes.encode_to_numpy("".join(strings[:ended]), disallowed_special=()).astype(np.int64)
        rest = list(map(self._bytes.encode_ordinary, strings[ended:]))
        number = np.diff(np.searchsorted(_edges(self.a.width[ids]), at[:ended + 1]))
        return (np.concatenate((number, np.fromiter(map(len, rest), np.int64, len(rest)))),
                np.concatenate((ids, np.fromiter(chain.from_iterable(rest), np.int64))))

    def _piece_tokens(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces; the model itself puts the first space, but none before an empty string."""
        space = [self._pieces.piece_to_id("▁")]
        lists = [ids or space for ids in self._pieces.encode([s[1:] for s in strings], num_threads=1)]
        return np.fromiter(map(len, lists), np.int64, len(lists)), np.fromiter(chain.from_iterable(lists), np.int64)

    def _learn(self, strings: list[str], ended: int) -> None:
        sides = []
        data, at = string_bytes(pa.array(strings, pa.large_string()))
        whole = np.ones(len(strings), bool)
        for vocabulary, (number, ids) in ((self.a, self._byte_tokens(strings, ended, at)), (self.b, self._piece_tokens(strings))):
            spelled, width = vocabulary.spell(ids), _edges(vocabulary.width[ids])[_edges(number)]
            if not np.array_equal(width, at) or not np.array_equal(spelled, data):
                whole &= [spelled[a:b].tobytes() == data[c:d].tobytes()
                          for a, b, c, d in zip(width[:-1], width[1:], at[:-1], at[1:], strict=True)]
            sides.append((vocabulary, number, ids))
        (n_a, a, ends_a), (n_b, b, ends_b) = (
            (np.where(whole, number, 0), kept, np.cumsum(vocabulary.width[kept]))
            for vocabulary, number, ids in sides for kept in [ids[np.repeat(whole, number)]])
        last_a, last_b = group_ends(ends_a, ends_b)
        # Groups in order, and where the tokens of each begin.
        closing = np.flatnonzero(last_a == np.arange(len(a)))
        begins_a = np.searchsorted(last_a, np.append(closing, len(a)))
        begins_b = np.searchsorted(last_b, np.append(closing, len(a)))
        n_groups = np.diff(np.searchsorted(closing, _edges(n_a)))
        # Tokens of b that overlap each token of a.
        low = np.searchsorted(ends_b, ends_a - self.a.width[a], side="right")
        many = np.searchsorted(ends_b, ends_a) - low + 1
        n_links = np.diff(_edges(many)[_edges(n_a)])

        def joined(values: pa.Array, begins: np.ndarray, mark: str) -> pa.Array:
            return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(begins), values), mark)

        text = pc.binary_join_element_wise(joined(pa.array(a).cast(pa.string()), begins_a, ","),
                                           joined(pa.array(b).cast(pa.string()), begins_b, ","), "|")
        self.counts = np.concatenate((self.counts, np.stack((n_a, n_b, n_groups, n_links), axis=1)))
        self.whole = np.concatenate((self.whole, whole))
        self.first = np.concatenate((self.first, self.first[-1] + np.cumsum(n_links)))
        self.links = np.concatenate((self.links, np.repeat(a, many) * SHIFT + b[_ranges(low, many)]))
        self.groups = pa.concat_arrays([self.groups, joined(text, _edges(n_groups), ";")])


@lru_cache(maxsize=1)
def _aligner(ranks_file: str, model_file: str) -> Aligner:
    return Aligner(ranks_file, model_file)


def _read(aligner: Aligner, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's strings begin, and the aligner's row of each; a text that a side does not spell has none."""
    texts = pc.fill_null(texts, "")
    spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    data, at = string_bytes(spaced)
    begins = data == ord(" ")
    begins[:2] = False
    spaces = np.flatnonzero(begins)
    begins[spaces] = _visible(data, spaces)
    begins[at[:-1][np.diff(at) > 0]] = True
    starts = np.flatnonzero(begins)
    rows = aligner.find(data, np.append(starts, len(data)))
    first = np.searchsorted(starts, at)
    spoiled = np.diff(_edges(~aligner.whole[rows])[first]) > 0
    number = np.diff(first)
    return _edges(np.where(spoiled, 0, number)), rows[~np.repeat(spoiled, number)]


def _text_pairs(aligner: Aligner, first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, id pair and number of links for the different id pairs of each text."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    strings, times = np.unique(text << 32 | rows, return_counts=True)
    text, rows = strings >> 32, strings & 0xFFFFFFFF
    many = aligner.counts[rows, 3]
    pairs = aligner.links[_ranges(aligner.first[rows], many)]
    text, times = np.repeat(text, many), np.repeat(times, many)
    keys = text * SHIFT**2 + pairs
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return *np.divmod(keys[new], SHIFT**2), np.add.reduceat(times, new) if len(new) else times


def pair_counts(documents: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """In how many documents each pair of ids is linked: pair, n."""
    def batches_of(pairs: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(n, pa.int64())], names=["pair", "n"])

    def merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        pairs, place = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
        return pairs, np.bincount(place, np.concatenate([n for _, n in held]), len(pairs)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(ranks_file, model_file)
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in slices(batches):
            _, pairs, _ = _text_pairs(aligner, *_read(aligner, batch.column("text")))
            held.append(np.unique(pairs, return_counts=True))
            if sum(len(p) for p, _ in held) > _HELD_PAIRS:
                held = [merged(held)]
                if len(held[0][0]) > _HELD_PAIRS // 2:
                    yield batches_of(*held.pop())
        if held:
            yield batches_of(*merged(held))

    return documents.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align_tokens(documents: DataFrame, ranks_file: str, model_file: str,
                 keep_groups: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """How the tokens of two tokenizers cover each whole text.

    Returns doc_id; n_a, n_b (tokens); groups, written ``a1,a2|b1;a3|b2,b3``
    with ids of both sides in order; n_groups; n_links (overlapping tokens);
    count_sum (over links, how many documents link the same two ids); and n_best
    (links that no other link of the same first id beats in that count).
    ``keep_groups`` turns the groups into what is stored of them, such as a
    checksum. Both tokenizers read one space and the text. A null or empty text
    has no tokens, nor has one that a tokenizer changes (U+2581 reads as a
    space). Repeated rows each count as a document; extra columns are ignored.
    Both files must be readable on every executor.
    """
    spark = documents.sparkSession
    small_batches(spark)
    totals = stored(pair_counts(documents, ranks_file, model_file), "pair-counts")
    best = totals.groupBy(F.expr(f"pair div {SHIFT}").alias("a")).agg(F.max("n").alias("most"))  # one row per token id
    totals = totals.withColumn("a", F.expr(f"pair div {SHIFT}")).join(F.broadcast(best), "a").select(
        "pair", "n", (F.col("n") == F.col("most")).alias("best"), F.floor(8 * F.log2("n")).alias("level"))
    sizes = sorted(((r["level"], r["count"]) for r in totals.groupBy("level").count().collect()), reverse=True)
    many = np.cumsum([n for _, n in sizes])
    common = int((many <= COMMON_PAIRS).sum())
    bound = sizes[common - 1][0] if common else 1 << 10
    top = totals.filter(F.col("level") >= bound).select("pair", "n", "best").toPandas().sort_values("pair")
    known = spark.sparkContext.broadcast((top["pair"].to_numpy(np.int64), top["n"].to_numpy(np.int64), top["best"].to_numpy(bool)))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(ranks_file, model_file)
        pairs_known, n_known, best_known = known.value
        for batch in slices(batches):
            first, rows = _read(aligner, batch.column("text"))
            size = len(first) - 1
            sums = np.concatenate((np.zeros((1, 4), np.int64), np.cumsum(aligner.counts[rows], axis=0)))[first]
            n_a, n_b, n_groups, n_links = np.diff(sums, axis=0).T
            groups = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(first), aligner.groups.take(pa.array(rows))), ";")
            text, pairs, times = _text_pairs(aligner, first, rows)
            at = np.minimum(np.searchsorted(pairs_known, pairs), max(len(pairs_known) - 1, 0))
            found = pairs_known[at] == pairs if len(pairs_known) else np.zeros(len(pairs), bool)
            at, seen = at[found], np.zeros((2, size), np.int64)
            np.add.at(seen[0], text[found], times[found] * best_known[at])
            np.add.at(seen[1], text[found], times[found] * n_known[at])
            begins = pa.array(np.searchsorted(text[~found], np.arange(size + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *map(pa.array, (n_a, n_b, n_groups, n_links, *seen)),
                 groups, pa.ListArray.from_arrays(begins, pa.array(pairs[~found])),
                 pa.ListArray.from_arrays(begins, pa.array(times[~found].astype(np.int64)))],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "rare", "times"])

    aligned = documents.select("doc_id", "text").mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string, "
               "rare array<long>, times array<long>")
    aligned = stored(aligned.withColumn("groups", keep_groups(F.col("groups")))
                     .withColumn("row", F.monotonically_increasing_id()), "aligned")
    if common == len(sizes):
        return aligned.drop("rare", "times", "row")
    rare = (aligned.select("row", F.explode(F.arrays_zip("rare", "times")).alias("link"))
            .select("row", F.col("link.rare").alias("pair"), "link.times")
            .join(totals.filter(F.col("level") < bound), "pair")
            .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                                F.sum(F.col("times") * F.col("n")).alias("more_sum")))
    return (aligned.join(rare, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links",
                    (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
                    (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups"))


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of a byte-level and a SentencePiece vocabulary over the documents table, groups as checksums."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"),
                           lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          F.col("groups").alias("groups_sha256"))
