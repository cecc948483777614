"""Sampled segmentations of texts into the pieces of a SentencePiece vocabulary.

A text's pieces form a lattice. Its probabilities are summed from the front
(forward filtering) and a path is then drawn from the back (backward
sampling). The draws depend on the row's key alone, so a text gets the same
segmentation in every run, and any segmentation decodes to the same text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimdesk.llm.words import growing_windows, mix, slices, small_batches, string_bytes, windows

SPACE = "▁"  # stands for a space in the vocabulary
_TABLE = 1 << 20


class PieceLattice:
    """Samples pieces for many strings at once.

    A piece's weight falls with its place in the vocabulary's merge order, as
    word frequencies do; ``evenness`` below 1 makes rare segmentations likelier.
    A character that is no piece is spelled in bytes.
    """

    def __init__(self, model_file: str, evenness: float = 0.5):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.bytes_of: list[bytes] = []
        pieces = []
        self._byte_ids = np.zeros(256, np.int32)
        for k in range(size):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                self._byte_ids[int(piece[3:-1], 16)] = k
                self.bytes_of.append(bytes([int(piece[3:-1], 16)]))
            elif model.is_control(k) or model.is_unknown(k):
                self.bytes_of.append(b"")
            else:
                self.bytes_of.append(piece.replace(SPACE, " ").encode())
                pieces.append((piece.replace(SPACE, " "), k, -evenness * np.log(10 - model.get_score(k))))
        self._fallback = -evenness * np.log(10 + 2 * size)
        self._by_length = []
        for n in sorted({len(p) for p, _, _ in pieces}):
            same = [p for p in pieces if len(p[0]) == n]
            points = np.array([[ord(c) for c in p] for p, _, _ in same], np.uint64)
            keys = np.array([windows(row, n)[0] for row in points])
            order = keys.argsort()
            seen = np.zeros(_TABLE, bool)
            seen[keys & np.uint64(_TABLE - 1)] = True
            self._by_length.append((n, keys[order], np.array([k for _, k, _ in same], np.int32)[order],
                                    np.array([w for _, _, w in same])[order], seen))
        self._lengths = np.array([len(b) for b in self.bytes_of])
        self._starts = np.concatenate(([0], np.cumsum(self._lengths)))
        self._joined = np.frombuffer(b"".join(self.bytes_of), np.uint8)

    def _edges(self, points: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, ...]:
        """Begin, end, id and weight of every piece found; id -1 stands for a character in bytes."""
        begin, end, ids, weight = [], [], [], []
        single = np.zeros(len(points), bool)
        pieces = {n: rest for n, *rest in self._by_length}
        for n, hashed in enumerate(growing_windows(points, max(pieces)), 1):
            if n not in pieces:
                continue
            keys, piece, weights, seen = pieces[n]
            at = np.flatnonzero(seen[hashed & np.uint64(_TABLE - 1)] & (unit[:len(unit) - n + 1] == unit[n - 1:]))
            place = np.minimum(np.searchsorted(keys, hashed[at]), len(keys) - 1)
            hit = keys[place] == hashed[at]
            at, place = at[hit], place[hit]
            if n == 1:
                single[at] = True
            begin.append(at)
            end.append(at + n)
            ids.append(piece[place])
            weight.append(weights[place])
        rest = np.flatnonzero(~single)
        begin.append(rest)
        end.append(rest + 1)
        ids.append(np.full(len(rest), -1, np.int32))
        weight.append(np.full(len(rest), self._fallback))
        return tuple(map(np.concatenate, (begin, end, ids, weight)))

    def sample(self, strings: list[str], which: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each draw of strings[which[i]] by seeds[i]: where its ids begin, and all ids."""
        joined = "".join(strings)
        # A literal stand-in character must not become a space when decoded, so it is spelled in bytes.
        points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        unit = np.repeat(np.arange(len(strings)), sizes)
        base = np.concatenate(([0], np.cumsum(sizes)))
        begin, end, ids, weight = self._edges(points, unit)
        # Node p of unit u lies at base[u] + u + p, so that units share no node.
        source, target = begin + unit[begin], end + unit[begin]
        order = np.argsort(target, kind="stable")
        source, target, ids, weight, begin = source[order], target[order], ids[order], weight[order], begin[order]
        total = np.full(base[-1] + len(strings), -np.inf)
        total[base[:-1] + np.arange(len(strings))] = 0
        depth = target - (base[unit[begin]] + unit[begin])
        by_depth = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")  # narrow keys sort faster
        cuts = np.flatnonzero(np.diff(depth[by_depth])) + 1
        for edges in np.split(by_depth, cuts):
            value = total[source[edges]] + weight[edges]
            first = np.concatenate(([0], np.flatnonzero(np.diff(target[edges])) + 1))
            total[target[edges[first]]] = np.logaddexp.reduceat(value, first)
        share = np.exp(total[source] + weight - total[target])
        sums = np.cumsum(share)
        first = np.concatenate(([0], np.flatnonzero(np.diff(target)) + 1))
        last = np.concatenate((first[1:], [len(target)])) - 1
        number = np.repeat(np.arange(len(first)), last - first + 1)
        bound = number + np.minimum(sums - (sums[first] - share[first])[number], 1)
        bound[last] = np.arange(len(first)) + 1
        node_number = np.full(len(total), -1, np.int64)
        node_number[target[first]] = np.arange(len(first))

        node = node_number[base[which + 1] + which]
        live, steps, count = np.flatnonzero(node >= 0), [], np.zeros(len(which), np.int64)
        while len(live):
            draw = mix(seeds[live] + np.uint64(0x9E3779B97F4A7C15) * (count[live] + 1).astype(np.uint64))
            edge = np.searchsorted(bound, node[live] + (draw >> np.uint64(12)) / float(1 << 52), side="right")
            edge = np.minimum(edge, last[node[live]])
            steps.append((live, edge))
            count[live] += 1
            node[live] = node_number[source[edge]]
            live = live[node[live] >= 0]
        ends = np.cumsum(count)
        path = np.empty(ends[-1] if len(ends) else 0, np.int64)
        for k, (rows, edge) in enumerate(steps):
            path[ends[rows] - 1 - k] = edge
        starts = np.concatenate(([0], ends))
        chosen = ids[path]
        if (chosen >= 0).all():
            return starts, chosen
        spelled = {int(e): self._byte_ids[list(joined[begin[e]].encode())] for e in np.unique(path[chosen < 0])}
        width = np.ones(len(path), np.int64)
        width[chosen < 0] = [len(spelled[e]) for e in path[chosen < 0].tolist()]
        moved = np.concatenate(([0], np.cumsum(width)))
        out = np.repeat(chosen, width)
        for k in np.flatnonzero(chosen < 0):
            out[moved[k]:moved[k + 1]] = spelled[int(path[k])]
        return moved[starts], out

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that ids stand for, and where each id's bytes begin."""
        width = self._lengths[ids]
        ends = np.concatenate(([0], np.cumsum(width)))
        return self._joined[np.repeat(self._starts[ids] - ends[:-1], width) + np.arange(ends[-1])], ends


@lru_cache(maxsize=1)
def lattice(model_file: str) -> PieceLattice:
    return PieceLattice(model_file)


def _units(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Where each text's units begin, and all units: texts, with one space in front, cut before each run of spaces.

    Pieces have spaces only in front, so none reaches across such a cut. An
    empty text has no units.
    """
    spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    data, at = string_bytes(spaced)
    begins = data == ord(" ")
    begins[1:] &= data[:-1] != ord(" ")
    begins[at[:-1][np.diff(at) > 0]] = True
    starts = np.flatnonzero(begins)
    offsets = np.append(starts, len(data)).astype(np.int32)
    return np.searchsorted(starts, at), pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data))


def encode_texts(model: PieceLattice, texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's ids begin, and all ids; a text is read with one space in front, an empty one has no ids."""
    first, units = _units(texts)
    if not first[-1]:
        return first, np.zeros(0, np.int32)
    coded, number = units.dictionary_encode(), np.diff(first)
    place = np.arange(first[-1]) - np.repeat(first[:-1], number)
    seeds = mix(np.repeat(mix(keys.astype(np.int64).view(np.uint64)), number) + place.astype(np.uint64))
    starts, ids = model.sample(coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64), seeds)
    return starts[first], ids


def sample_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """Piece ids of each whole text, drawn by its doc_id.

    lossless tells whether decoding the ids gives back the very text. A null
    or empty text has no ids. Rows with equal doc_id and text get equal ids;
    extra columns are ignored. ``model_file`` must be readable on every
    executor.
    """
    small_batches(documents.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = lattice(model_file)
        for batch in slices(batches):
            texts = pc.fill_null(batch.column("text"), "")
            keys = batch.column("doc_id").cast(pa.int64())
            starts, ids = encode_texts(model, texts, keys.to_numpy())
            data, at = model.decode(ids)
            want, bounds = string_bytes(texts)
            same = [bytes(data[at[a] + 1:at[b]]) == bytes(want[c:d]) for a, b, c, d in
                    zip(starts[:-1], starts[1:], bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [keys, pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids.astype(np.int32))),
                 pa.array(same)], names=["doc_id", "piece_ids", "lossless"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, piece_ids array<int>, lossless boolean")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """The text of each row of piece_ids; bytes that form no character are replaced."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = lattice(model_file)
        for batch in batches:
            texts = [None if ids is None else b"".join(model.bytes_of[k] for k in ids)[1:].decode(errors="replace")
                     for ids in batch.column("piece_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(texts, pa.string())],
                                             names=["doc_id", "text"])

    return encoded.select("doc_id", "piece_ids").mapInArrow(decode, "doc_id long, text string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every text in the documents table."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sample_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"), model_file)
    return encoded.withColumn("n_pieces", F.size("piece_ids"))
