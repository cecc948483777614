"""Packing and sampled pieces: exact round trips."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from claimdesk.llm import packing, piece_sampling
from tests.llm.rows import ODD, documents, prose

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [*ODD, "a  b\n c", " it's <|endoftext|> here ", *(prose(k, 5 * k) for k in range(60))]


def test_packing_keeps_every_token(spark):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    packed = packing.pack_documents(documents(spark, TEXTS), packing.default_ranks_file()).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        parts[r.doc_id].append((r.piece, r.start, np.frombuffer(r.tokens, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, text in enumerate(TEXTS):
        pieces = sorted(parts[10 + k])
        assert [t for _, _, ids in pieces for t in ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(len(ids) == 1024 for _, _, ids in pieces[1:])
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= math.ceil(sum(r.length for r in packed) / 1024) + 1
    whole = packing.packed_sequences(spark.createDataFrame(packed)).collect()
    assert sum(len(r.tokens) for r in whole) == 4 * sum(r.length for r in packed)
    assert packing.pack_documents(documents(spark, ["a"]).limit(0), packing.default_ranks_file()).count() == 0


def test_plans_hold_every_piece_once():
    for seed, most in ((1, 1024), (2, 40), (3, 900)):
        sizes = np.random.default_rng(seed).integers(1, most + 1, 4000)
        plan = packing.plan_configurations(Counter(sizes.tolist()), 1024, 60)
        held: Counter = Counter()
        for configuration, many in plan:
            assert sum(size * n for size, n in configuration.items()) <= 1024
            held.update({size: n * many for size, n in configuration.items()})
        assert held == Counter(sizes.tolist())
    assert packing.plan_configurations({}) == []


def test_sampled_pieces_decode_to_the_text(spark):
    model = os.path.join(FOLDER, "piece_bpe_32k.model")
    docs = documents(spark, TEXTS)
    first = piece_sampling.sample_pieces(docs, model)
    ids = {r.doc_id: r.piece_ids for r in first.collect()}
    assert first.filter("NOT lossless").count() == 0
    assert ids == {r.doc_id: r.piece_ids for r in piece_sampling.sample_pieces(docs.repartition(7), model).collect()}
    assert ids[20] != ids[21]  # equal texts under different keys
    assert {r.doc_id: r.text for r in piece_sampling.decode_pieces(first, model).collect()} == {
        10 + k: text or "" for k, text in enumerate(TEXTS)}
