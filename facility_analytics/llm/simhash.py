"""Near-duplicate documents by SimHash, linked through BK-trees.

A fingerprint has 64 bits; bit ``i`` is set when it is set in over half of the XXH64 hashes of the
document's word shingles. Two fingerprints are linked when they differ in at most ``max_bits`` bits,
and the connected components of those links are the groups.

Fingerprints are cut into ``max_bits + 2`` blocks. Two linked ones agree in at least two blocks, so
each fingerprint goes to one bucket per pair of blocks, and every link shows up in some bucket.
A bucket is searched with a BK-tree: children hang off their parent by integer Hamming distance, and
a search with radius r follows only edges within r of the distance to the parent. Large buckets
are split into shards, and every pair of shards is searched as a bucket of bounded size.
A bucket gives only links that connect its groups (at most one a fingerprint), never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facility_analytics.llm.components import smallest_reachable
from facility_analytics.llm.memory import giving_back

#: Fingerprints in one shard of a bucket; a tree holds two shards at most.
SHARD = 4096
#: Searches that go through the trees together; bounds the memory of a search.
STEP = 64


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text: A-Z lower-cased, words split at ASCII white space, seed 42; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        octets = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, shingle_words: int = 4) -> Column:
    """The fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("long")
    @giving_back
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="uint64").astype("int64")

    return of(text)


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of a[i] and b[i]; a label is the smallest row of its group."""
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
    return label


def group_buckets(bucket: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For each row the first row of its group; rows of a bucket stand together.

    Builds one BK-tree per bucket, all of them level by level, and searches them with every row. A
    subtree whose rows are all in the searching row's group already is not entered.
    """
    n, rows = len(prints), np.arange(len(prints))
    first = np.r_[True, bucket[1:] != bucket[:-1]]
    root = np.maximum.accumulate(np.where(first, rows, 0))

    at, parent, slot, levels = root.copy(), np.zeros(n, np.int64), np.full(n, -1), []
    waiting = rows[~first]
    while waiting.size:
        distance = np.bitwise_count(prints[waiting] ^ prints[at[waiting]]).astype(np.int64)
        slots, new, place = np.unique(at[waiting] * 65 + distance, return_index=True, return_inverse=True)
        child = waiting[new]
        parent[child], slot[child] = at[child], slots
        at[waiting] = child[place]
        levels.append(child)
        waiting = np.delete(waiting, new)

    children = np.argsort(slot, kind="stable")[int(first.sum()) :]
    slots = slot[children]
    label = rows.copy()
    rank = rows - root
    for start in range(0, int(rank.max(initial=0)) + 1, STEP):
        low, high = label.copy(), label.copy()
        for level in reversed(levels):
            np.minimum.at(low, parent[level], low[level])
            np.maximum.at(high, parent[level], high[level])
        query = rows[(rank >= start) & (rank < start + STEP)]
        node, near = root[query], []
        while query.size:
            open_ = (low[node] != high[node]) | (low[node] != label[query])
            query, node = query[open_], node[open_]
            distance = np.bitwise_count(prints[query] ^ prints[node]).astype(np.int64)
            hit = distance <= radius
            near.append((query[hit], node[hit]))
            begin = np.searchsorted(slots, node * 65 + np.maximum(distance - radius, 0))
            end = np.searchsorted(slots, node * 65 + np.minimum(distance + radius, 64), side="right")
            width = end - begin
            step = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
            query, node = np.repeat(query, width), children[np.repeat(begin, width) + step]
        label = _merge(label, *(np.concatenate(side) for side in zip(*near)))
    return label


def _bucket_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links of buckets that arrive one after another; the last bucket of a batch may go on in the next."""
    held = np.empty((0, 3), np.int64)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        label = group_buckets(rows[:, 0], rows[:, 1].view(np.uint64), radius)
        linked = label != np.arange(len(rows))
        return pa.RecordBatch.from_arrays([pa.array(rows[linked, 2]), pa.array(rows[label[linked], 2])], ["a", "b"])

    for batch in batches:
        held = np.concatenate([held, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)])
        last = np.searchsorted(held[:, 0], held[-1, 0]) if len(held) else 0
        if last:
            yield links(np.ascontiguousarray(held[:last].T).T)
            held = held[last:]
    if len(held):
        yield links(np.ascontiguousarray(held.T).T)


def near_links(prints: DataFrame, max_bits: int = 4, shard: int = SHARD) -> DataFrame:
    """Links (a, b) between nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` has one row (node, print) per distinct fingerprint. The links connect what all pairs
    within the distance would connect.
    """
    cuts = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in (x | y for x, y in combinations(masks, 2))]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    keyed = prints.select(F.explode(keys).alias("key"), "print", "node")
    shared = keyed.groupBy("key").count().where("count > 1")
    shards = F.ceil(F.col("count") / shard)
    own = F.pmod(F.xxhash64("print"), shards)
    pair = F.transform(F.sequence(F.lit(0), shards - 1), lambda s: F.xxhash64("key", F.least(s, own), F.greatest(s, own)))
    buckets = keyed.join(shared, "key").select(F.explode(pair).alias("bucket"), "print", "node")
    return (
        buckets.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(lambda batches: _bucket_links(batches, max_bits), "a long, b long")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links reach. Null and blank texts have fingerprint zero.
    Repeated rows stay. A row without doc_id gets the group of its fingerprint, if other documents
    have it, and links no others.
    """
    prints = docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("print")).checkpoint()
    nodes = prints.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("node"))
    groups = smallest_reachable(near_links(nodes, max_bits))
    classes = nodes.join(groups, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group: that with the smallest doc_id. Rows without an id stay."""
    dropped = near_duplicates(docs, shingle_words, max_bits).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
