"""Exact and near duplicates against plain models."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from claimdesk.llm.components import connected_components
from claimdesk.llm.exact_copies import exact_copies, keep_first_copies
from claimdesk.llm.similar_texts import _pack_prefixes, keep_one_of_similar, prefix_lists, similar_texts
from tests.llm.rows import ODD, documents, prose


def even(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_copies(spark):
    texts = [*ODD, "same\nwords here", "", prose(1, 80) + " "]
    docs = documents(spark, texts)
    for content_hash in (lambda t: F.unhex(F.md5(t)), lambda t: F.lit(b"0")):  # the second makes every hash collide
        got = {r.doc_id: r for r in exact_copies(docs, content_hash).collect()}
        assert len(got) == len(texts)
        for k, text in enumerate(texts):
            same = [10 + j for j, other in enumerate(texts) if even(other) == even(text)]
            row = got[10 + k]
            assert (row.keep_id, row.group_size, row.kept) == (same[0], len(same), same[0] == 10 + k)
            assert row.text_sha256 == hashlib.sha256(even(text).encode()).hexdigest()
    assert keep_first_copies(docs).columns == docs.columns
    assert exact_copies(docs.limit(0)).count() == 0


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def components(texts: list[str | None]) -> list[int]:
    sets, label = [shingle_set(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return label


def test_similar_texts_equal_all_pairs(spark):
    texts: list[str | None] = list(ODD)
    for seed in range(20, 32):  # chains of edits: neighbours link, ends need not
        words = prose(seed, 100 + seed).split()
        for step in range(6):
            texts.append(" ".join(words))
            words[7 + 13 * step] = f"edit{step}"
            words = words[:len(words) - step]
    passage = prose(99, 60)
    texts += [passage + " " + prose(200 + k, 8 * k) for k in range(12)]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in similar_texts(docs).collect()}
    assert [got[10 + k].component_id - 10 for k in range(len(texts))] == components(texts)
    assert all(got[10 + k].n_shingles == len(shingle_set(t)) for k, t in enumerate(texts))
    kept = keep_one_of_similar(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(components(texts)))


def prefixes(number: int, common: int) -> list[tuple[int, int, int, list[int]]]:
    """Made-up doc_id, size, group and prefix; every third document repeats the one before it."""
    pick, rows = random.Random(5), []
    for k in range(number):
        if k % 3 == 2:
            rows.append((7 * k, *rows[-1][1:]))
            continue
        found = {pick.randrange(common) for _ in range(3)} | {pick.getrandbits(63) for _ in range(90)}
        rows.append((7 * k, 400 + pick.randrange(200), pick.getrandbits(63), sorted(found)))
    return rows


def test_prefix_lists_hold_every_group_of_a_common_element(spark):
    rows = prefixes(600, 300)
    model, got = defaultdict(dict), defaultdict(set)
    for doc_id, n, group, prefix in reversed(rows):
        for at, element in enumerate(prefix):
            model[element][group] = (doc_id, n, at)
    table = spark.createDataFrame(rows, "doc_id long, n_shingles long, group_key long, prefix array<long>").repartition(5)
    for r in prefix_lists(table).collect():
        got[r.token].add((r.leader, r.n, r.at, r.head))
    band = lambda n: math.floor(math.log(n, 1.25))
    wanted = [{(*x, min(y[0] for y in groups.values() if band(y[1]) == band(x[1]))) for x in groups.values()}
              for groups in model.values() if len(groups) > 1]
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, wanted))


def test_prefix_elements_travel_packed():
    rows = prefixes(6000, 3000)
    columns = zip(("doc_id", "n_shingles", "group_key", "prefix"), zip(*rows), strict=True)
    batch = pa.RecordBatch.from_pydict({name: list(values) for name, values in columns})
    packed = list(_pack_prefixes(iter([batch])))
    moved = sum(len(x) for p in packed for x in p.column("packed").to_pylist())
    elements = sum(len(prefix) for doc_id, *_, prefix in rows if doc_id // 7 % 3 != 2)
    assert sum(sum(p.column("number").to_pylist()) for p in packed) == elements
    assert moved < 15 * elements


def test_similar_texts_of_an_empty_table(spark):
    assert similar_texts(documents(spark, ["a"]).limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    order = [(k * 37) % 101 for k in range(101)]
    links = spark.createDataFrame([*zip(order, order[1:]), (500, 400), (400, 500), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(101), 0), 400: 400, 500: 400}
