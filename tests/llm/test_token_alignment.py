"""Alignment of two tokenizers against a plain model that reads whole texts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from claimdesk.llm import token_alignment
from claimdesk.llm.token_alignment import align_tokens, group_ends
from tests.llm.rows import ODD, documents, prose

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")

# Texts made up to bring white space, other scripts and names of special tokens together.
TEXTS = [*ODD, " two  spaces", "line\n  indented\n\n b", "a  b 　 c  d", "川の流れは絶えずして 海へ", "<|endoftext|> </s> <0x41>",
         "don't we'll 3.14 ,,  !! ", "tail ", "\x00 nul", "👩‍👩‍👧 family", " ", "Straße naïve Łódź", prose(5, 400)]


def expected(texts: list[str | None]) -> list[tuple]:
    """One row per text from the tokenizers' own output for the whole text."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in letters} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in letters)}
    rows = []
    for text in texts:
        a = b = []
        if text:
            a = [(t, bytes(byte_of[c] for c in first.id_to_token(t))) for t in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(t, bytes([int(p[3:5], 16)]) if second.is_byte(t) else p.replace("▁", " ").encode())
                 for t in second.encode(text) for p in [second.id_to_piece(t)]]
            if any(b"".join(s for _, s in side) != (" " + text).encode() for side in (a, b)):
                a = b = []
        spans = []
        for side in (a, b):
            ends = np.cumsum([len(s) for _, s in side]).tolist()
            spans.append([(t, end - len(s), end) for (t, s), end in zip(side, ends, strict=True)])
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [[[t for t, _, e in side if low < e <= high] for side in spans] for low, high in zip([0, *cuts], cuts)]
        links = [(x, y) for x, s, e in spans[0] for y, t, u in spans[1] if s < u and t < e]
        rows.append((len(a), len(b), groups, links))
    counts = Counter(pair for *_, links in rows for pair in set(links))
    most: dict[int, int] = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    return [(n_a, n_b, len(groups), len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links),
             ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)) for n_a, n_b, groups, links in rows]


@pytest.mark.parametrize("common", [token_alignment.COMMON_PAIRS, 40, 0])
def test_alignment_equals_whole_texts(spark, monkeypatch, common):
    """With any number of pairs sent to all workers; the counts of the others are joined."""
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    got = align_tokens(documents(spark, TEXTS), *FILES).orderBy("doc_id").collect()
    for text, row, want in zip(TEXTS, got, expected(TEXTS), strict=True):
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum, row.groups) == want, text


def test_no_documents(spark):
    assert align_tokens(documents(spark, ["x"]).limit(0), *FILES).count() == 0


def test_pointers_reach_the_end_of_long_chains():
    # Tokens of two bytes, shifted by one byte against each other, form a single group.
    a, b = np.arange(2, 2001, 2), np.append(np.arange(1, 2000, 2), 2000)
    for ends in group_ends(a, b):
        assert (ends == len(a) - 1).all()
