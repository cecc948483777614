"""Near duplicates: documents whose five-word shingles overlap by 80 percent, found by a grouped prefix join.

Two sets can only be that similar if they share one of their first elements in
any common order, so only these prefixes are compared. Documents with the same
prefix and size form one group and are compared as one; pairs of groups are
filtered, expanded to their members and verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimdesk.llm.components import connected_components
from claimdesk.llm.stored import stored
from claimdesk.llm.words import mix, slices, small_batches, windows, words

SHINGLE = 5
#: Documents link when PERCENT of their union is shared.
PERCENT = 80
#: Counters of how often shingles occur; they only decide the order of shingles, never a result.
COUNTERS = 1 << 20
_BLOCK = 1 << 12
#: Bytes that whole sets keep of each shingle's hash: enough that two sets hardly ever share one by chance.
_HASH_BYTES = 5
#: Prefix elements travel in so many buckets, of which a task holds one in memory, and are packed about so many at a time.
BUCKETS = 1 << 12
_PACKED = 1 << 20
#: Columns of a packed prefix element and the bytes kept of each.
_ELEMENT = {"token": 4, "group": 4, "leader": 8, "n": 4, "at": 4}
#: Slots of the filter that keeps texts from being read in full for nothing.
WANTED_SLOTS = 1 << 22


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's shingles begin, and a hash of every shingle.

    A text of fewer words than a shingle has its whole word sequence as one;
    a text without words has none.
    """
    found = words(texts, lower=True)
    hashed, counts = found.hashes(), found.counts
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    number = np.where(counts >= SHINGLE, counts - SHINGLE + 1, (counts > 0).astype(counts.dtype))
    first = np.concatenate(([0], np.cumsum(number)))
    out = np.zeros(first[-1], np.uint64)
    if len(hashed) >= SHINGLE:
        rows = found.rows
        whole = rows[:len(rows) - SHINGLE + 1] == rows[SHINGLE - 1:]
        long_ = np.repeat(counts >= SHINGLE, number)
        out[long_] = windows(hashed, SHINGLE)[whole]
    for row in short:
        out[first[row]] = windows(hashed[found.first[row]:found.first[row + 1]], int(counts[row]))[0]
    return first, out


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, np.int64)
    for batch in slices(batches):
        total += np.bincount(shingles(batch.column("text"))[1] & np.uint64(COUNTERS - 1), minlength=COUNTERS)
    yield from _blocks(dict(enumerate(total.reshape(-1, _BLOCK))))


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            held[block] = held.get(block, 0) + _block(counts)
    yield from _blocks(held)


def _blocks(held: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    full = {k: v for k, v in held.items() if v.any()}
    yield pa.RecordBatch.from_arrays([pa.array(list(full), pa.int32()),
                                      pa.array([pa.compress(v.astype(np.int64), "zstd", asbytes=True) for v in full.values()], pa.binary())],
                                     names=["block", "counts"])


def _block(counts: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(counts, 8 * _BLOCK, "zstd", asbytes=True), np.int64)


def shingle_levels(documents: DataFrame) -> np.ndarray:
    """A level from 0 to 63 for each counter: the more often its shingles occur in all documents, the higher.

    Each task sends one table of counters of fixed size, and the driver gets
    their sum.
    """
    schema = "block int, counts binary"
    parts = documents.select("text").mapInArrow(_count_shingles, schema)
    rows = parts.repartition("block").mapInArrow(_add_blocks, schema).collect()
    total = np.zeros((COUNTERS // _BLOCK, _BLOCK), np.int64)
    for row in rows:
        total[row["block"]] += _block(row["counts"])
    total = total.ravel()
    return np.minimum(4 * np.log2(1 + total / max(1.0, total.mean())), 63).astype(np.uint64)


def _ordered_set(hashed: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The distinct shingles of one text, rare ones first; all texts share this order."""
    return np.unique((levels[hashed & np.uint64(COUNTERS - 1)] << np.uint64(58)) | (hashed >> np.uint64(6)))


def _parity(ordered: np.ndarray) -> bytes:
    """For one to two slots a shingle, whether an odd number of shingles falls there."""
    slots = max(64, 1 << int(len(ordered) - 1).bit_length())
    return np.packbits(np.bincount(ordered & np.uint64(slots - 1), minlength=slots) & 1, bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """At least so many shingles are in just one of two sets, by their parities."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    if len(x) < len(y):
        x, y = y, x
    while len(x) > len(y):
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def _shared(spark: SparkSession, value):
    return spark.sparkContext.broadcast(value)


def shingle_sets(documents: DataFrame, levels: np.ndarray) -> DataFrame:
    """Size, prefix, parities and keys of each document's shingle set."""
    held = _shared(documents.sparkSession, levels)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            first, hashed = shingles(batch.column("text"))
            rows: list[tuple] = []
            for a, b in zip(first[:-1], first[1:], strict=True):
                ordered = _ordered_set(hashed[a:b], held.value)
                n = len(ordered)
                if not n:
                    rows.append((0, None, None, np.zeros(0, np.int64), b""))
                    continue
                prefix = ordered[:n - -(-PERCENT * n // 100) + 1]
                other = mix(ordered)
                key = np.array([other.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(other + np.uint64(n)))]).tobytes()
                group = int(mix(np.array([mix(prefix).sum(dtype=np.uint64) + np.uint64(n)]))[:1].view(np.int64)[0])
                rows.append((n, key, group, prefix.view(np.int64), _parity(ordered)))
            size, key, group, prefix, parity = zip(*rows, strict=True)
            ends = np.concatenate(([0], np.cumsum([len(p) for p in prefix]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(size, pa.int64()), pa.array(key, pa.binary()),
                 pa.array(group, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(prefix))),
                 pa.array(parity, pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "group_key", "prefix", "parity"])

    return documents.select("doc_id", "text").mapInArrow(
        sets, "doc_id long, n_shingles long, set_key binary, group_key long, prefix array<long>, parity binary")


def _pack_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefix elements of many documents, those of one bucket packed into one row."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(len(b.column("prefix").flatten()) for b in held) >= _PACKED:
            yield _buckets(pa.Table.from_batches(held))
            held = []
    if held:
        yield _buckets(pa.Table.from_batches(held))


def _buckets(sets: pa.Table) -> pa.RecordBatch:
    # Of documents with the same prefix and size the first is enough.
    sets = sets.sort_by("doc_id")
    first = np.sort(np.unique(sets["group_key"].to_numpy(), return_index=True)[1])
    sets = sets.take(pa.array(first)).combine_chunks()
    lengths = pc.list_value_length(sets["prefix"]).to_numpy()
    token = mix(pc.list_flatten(sets["prefix"]).to_numpy().view(np.uint64))
    bucket = (token >> np.uint64(32)) % np.uint64(BUCKETS)
    order = np.argsort(bucket, kind="stable")
    row = np.repeat(np.arange(len(lengths)), lengths)[order]
    starts = np.searchsorted(bucket[order], np.arange(BUCKETS + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(starts))
    leader = sets["doc_id"].to_numpy()[row]
    steps = np.diff(leader, prepend=0)
    steps[starts[full]] = leader[starts[full]]
    at = order - (np.cumsum(lengths) - lengths)[row]
    columns = {"token": token[order], "group": sets["group_key"].to_numpy()[row], "leader": steps,
               "n": sets["n_shingles"].to_numpy()[row], "at": at}
    # Bytes of equal weight lie side by side, so that the many zeros among them vanish.
    table = np.concatenate([columns[c].astype("<i8").view(np.uint8).reshape(-1, 8)[:, :wide].T
                            for c, wide in _ELEMENT.items()])
    packed = [pa.compress(np.ascontiguousarray(table[:, starts[k]:starts[k + 1]]), "zstd", asbytes=True) for k in full]
    return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(np.diff(starts)[full], pa.int32()),
                                       pa.array(packed, pa.binary())], names=["bucket", "number", "packed"])


def _unpack(packed: pa.Table) -> dict[str, np.ndarray]:
    """The columns of packed elements; the bucket is made part of the token."""
    lengths, width = packed["number"].to_numpy(), sum(_ELEMENT.values())
    table = np.concatenate([np.frombuffer(pa.decompress(data, width * number, "zstd", asbytes=True), np.uint8).reshape(width, -1)
                            for number, data in zip(lengths.tolist(), packed["packed"].to_pylist(), strict=True)], axis=1)
    columns, done = {}, 0
    for name, wide in _ELEMENT.items():
        values = np.zeros((table.shape[1], 8), np.uint8)
        values[:, :wide] = table[done:done + wide].T
        columns[name], done = values.view("<i8").ravel(), done + wide
    sums = np.concatenate(([0], np.cumsum(columns["leader"])))
    columns["leader"] = sums[1:] - np.repeat(sums[np.cumsum(lengths) - lengths], lengths)
    columns["token"] += np.repeat(packed["bucket"].to_numpy().astype(np.int64) << 32, lengths)
    return columns


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row of sorted columns differs from the one before; the first does."""
    out = np.ones(len(columns[0]), bool)
    out[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return out


def _common_elements(packed: pa.Table) -> pa.RecordBatch:
    """The elements of whole buckets that several groups have."""
    columns = _unpack(packed)

    def keep(which: np.ndarray) -> None:
        columns.update({name: values[which] for name, values in columns.items()})

    def repeated() -> np.ndarray:
        new = np.append(_changes(columns["token"]), True)
        return ~(new[:-1] & new[1:])

    keep(np.argsort(columns["token"]))
    keep(repeated())
    keep(np.lexsort([columns[c] for c in ("leader", "n", "group", "token")]))
    keep(_changes(columns["token"], columns["group"], columns["n"]))
    keep(repeated())
    columns["band"] = np.floor(np.log(columns["n"]) / np.log(100 / PERCENT))
    keep(np.lexsort([columns[c] for c in ("leader", "band", "token")]))
    new = _changes(columns["token"], columns["band"])
    columns["head"] = columns["leader"][new][np.cumsum(new) - 1]
    return pa.RecordBatch.from_pydict({c: columns[c] for c in ("token", "leader", "n", "at", "head")})


def _common_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by bucket; the last bucket of a batch may go on in the next."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        bucket = batch.column("bucket").to_numpy()
        last = int(np.searchsorted(bucket, bucket[-1]))
        if held and (last or held[-1].column("bucket")[-1].as_py() != bucket[0]):
            yield _common_elements(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        elif last:
            yield _common_elements(pa.Table.from_batches([batch.slice(0, last)]))
        held.append(batch.slice(last))
    if held:
        yield _common_elements(pa.Table.from_batches(held))


def prefix_lists(full: DataFrame) -> DataFrame:
    """For each prefix element that several groups have, these groups, each by its smallest doc_id.

    A group are the documents with the same prefix and size. Most elements are
    found in one group only and end here, so they travel packed, and a task
    looks at one bucket of them at a time. Sizes in one band always fit; head
    is the first group of a band and stands for it.
    """
    return (full.select("doc_id", "n_shingles", "group_key", "prefix")
            .mapInArrow(_pack_prefixes, "bucket int, number int, packed binary")
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_common_by_bucket, "token long, leader long, n long, at long, head long"))


def _short_hashes(hashed: np.ndarray) -> bytes:
    return np.unique(hashed).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES].tobytes()


def _whole_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The whole shingle sets of wanted documents, and of a few more that share a slot with one."""
    spark = documents.sparkSession
    slots = wanted.select((F.col("doc_id") % WANTED_SLOTS).cast("int").alias("slot")).distinct().toPandas()["slot"]
    flags = np.zeros(WANTED_SLOTS, bool)
    flags[slots.to_numpy() % WANTED_SLOTS] = True
    held = _shared(spark, np.packbits(flags))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = np.unpackbits(held.value).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(keep[np.fmod(batch.column("doc_id").to_numpy(), WANTED_SLOTS)]))
            for part in slices(iter([batch])):
                first, hashed = shingles(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()),
                     pa.array([_short_hashes(hashed[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())], names=["doc_id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles binary")


@F.pandas_udf(T.BooleanType())
def _may_link(n_a: pd.Series, parity_a: pd.Series, n_b: pd.Series, parity_b: pd.Series) -> pd.Series:
    least = np.array([least_difference(x, y) for x, y in zip(parity_a, parity_b, strict=True)], np.int64)
    total = n_a.to_numpy() + n_b.to_numpy()
    # shared = (total - difference) / 2 and union = (total + difference) / 2
    return pd.Series(100 * (total - least) >= PERCENT * (total + least))


@F.pandas_udf(T.BooleanType())
def _links(a: pd.Series, b: pd.Series) -> pd.Series:
    out = []
    for x, y in zip(a, b, strict=True):
        total = (len(x) + len(y)) // _HASH_BYTES
        wide = np.zeros((total, 8), np.uint8)
        wide[:, :_HASH_BYTES] = np.frombuffer(x + y, np.uint8).reshape(-1, _HASH_BYTES)
        both = np.sort(wide.view("<u8").ravel())
        shared = int((both[1:] == both[:-1]).sum())
        out.append(100 * shared >= PERCENT * (total - shared))
    return pd.Series(out, dtype=bool)


def _verify(pairs: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) that link: first by their parities, then by their whole sets."""
    pairs = stored(pairs, "pairs")
    # Only what is in a pair is worth moving to it.
    paired = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    side = sets.select("doc_id", "n_shingles", "parity").join(paired, "doc_id", "left_semi")
    likely = stored(pairs.join(side.toDF("a", "n_a", "parity_a"), "a").join(side.toDF("b", "n_b", "parity_b"), "b")
                    .filter(_may_link("n_a", "parity_a", "n_b", "parity_b")).select("a", "b"), "likely-pairs")
    whole = _whole_sets(documents, likely.select(F.explode(F.array("a", "b")).alias("doc_id")))
    whole = stored(whole, "whole-sets")
    return stored(likely.join(whole.toDF("a", "set_a"), "a").join(whole.toDF("b", "set_b"), "b")
                  .filter(_links("set_a", "set_b")).select("a", "b"), "linked-pairs")


def _sizes_fit(a: str, b: str):
    return F.expr(f"100 * least({a}, {b}) >= {PERCENT} * greatest({a}, {b})")


def similar_texts(documents: DataFrame) -> DataFrame:
    """One row per document with its number of distinct shingles and its component.

    component_id is the smallest doc_id reachable by links, itself included.
    Null texts and texts without words have no shingles and no links. Equal
    sets count as one node. Each document is first compared with the first of
    its size in every prefix list; what this connects needs no further
    comparison, so a large group of copies costs few pairs per copy. All other
    pairs with a common prefix element are then compared, so no link between
    components is missed.
    doc_id must be unique; extra columns are ignored.
    """
    small_batches(documents.sparkSession)
    sets = stored(shingle_sets(documents, shingle_levels(documents)), "shingle-sets")
    full = sets.filter("n_shingles > 0")
    nodes = stored(full.groupBy("set_key", "n_shingles", "group_key").agg(F.min("doc_id").alias("node")), "nodes")
    groups = nodes.groupBy("group_key").agg(F.min("node").alias("leader"))

    lists = stored(prefix_lists(full), "prefix-lists")
    inside = Window.partitionBy("group_key").orderBy("node")
    neighbours = (lists.filter("head < leader").select(F.col("head").alias("a"), F.col("leader").alias("b"))
                  .union(nodes.select(F.first("node").over(inside).alias("a"), F.col("node").alias("b")).filter("a < b"))
                  .distinct())
    links = _verify(neighbours, sets, documents)
    found = connected_components(links)

    # Pairs of groups that are not yet connected throughout.
    members = stored(nodes.join(found, "node", "left").join(groups, "group_key")
                     .select("leader", "node", F.coalesce("component", "node").alias("component")), "members")
    spread = members.groupBy("leader").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = stored(lists.select("token", "leader", "n", "at").join(spread, "leader"), "placed-lists")
    open_ = placed.groupBy("token").agg(F.min("low").alias("l"), F.max("high").alias("h")).filter("l < h").select("token")
    placed = placed.join(open_, "token", "left_semi")
    left, right = (placed.select("token", *(F.col(c).alias(f"{c}_{side}") for c in ("leader", "n", "at", "low", "high")))
                   for side in ("a", "b"))
    # At their first common element, what follows in the smaller set must suffice for the link.
    enough = F.expr(f"(100 + {PERCENT}) * least(n_a - at_a, n_b - at_b) >= {PERCENT} * (n_a + n_b)")
    pairs = (left.join(right, "token").filter("leader_a < leader_b AND (least(low_a, low_b) < greatest(high_a, high_b))")
             .filter(_sizes_fit("n_a", "n_b")).filter(enough).select("leader_a", "leader_b")
             .union(spread.filter("low < high").select(F.col("leader").alias("leader_a"), F.col("leader").alias("leader_b")))
             .distinct())
    rest = (pairs.join(members.toDF("leader_a", "a", "component_a"), "leader_a")
            .join(members.toDF("leader_b", "b", "component_b"), "leader_b")
            .filter("component_a <> component_b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = links.union(_verify(rest, sets, documents))
    found = connected_components(links)

    classes = nodes.join(found, "node", "left").select(
        "set_key", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    return (sets.select("doc_id", "n_shingles", "set_key").join(classes, ["set_key", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_similar(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates of a document with a smaller doc_id, all columns as they were."""
    kept = similar_texts(documents).filter("doc_id = component_id").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi")


def document_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates over the whole documents table."""
    return similar_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
