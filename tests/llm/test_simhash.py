"""SimHash groups against a comparison of all pairs, on small made-up texts."""

import random

import numpy as np
import pytest
import xxhash

from facility_analytics.llm import simhash


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    """Smallest id reachable, by comparing all pairs until nothing changes."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_trees_find_the_groups_of_all_pairs():
    rng = random.Random(5)
    seeds = [rng.getrandbits(64) for _ in range(12)]
    prints = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for s in seeds for _ in range(40)}
    prints = np.array(sorted(prints, key=lambda _: rng.random()), np.uint64)
    bucket = np.repeat([3, 4], [150, len(prints) - 150])
    label = simhash.group_buckets(bucket, prints, 4)
    for part in (range(150), range(150, len(prints))):
        want = plain_groups({i: int(prints[i]) for i in part}, 4)
        assert {i: label[i] for i in part} == want


@pytest.mark.parametrize("shard", [simhash.SHARD, 7])
def test_links_over_buckets_and_shards(spark, shard):
    rng = random.Random(7)
    seeds = [rng.getrandbits(64) for _ in range(5)]
    prints = {i: s ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for i, s in enumerate(seeds * 12)}
    prints = {v: k for k, v in prints.items()}
    nodes = spark.createDataFrame([(k, v - (1 << 64) if v >> 63 else v) for v, k in prints.items()], "node long, print long")
    found = {r.node: r.component for r in simhash.smallest_reachable(simhash.near_links(nodes, 4, shard)).collect()}
    want = plain_groups({k: v for v, k in prints.items()}, 4)
    assert {k: found.get(k, k) for k in want} == want


def test_documents(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(200)) for _ in range(4)]
    texts = [None, "", " \n\t", "One", "one", "one two", *base]
    texts += [t.replace(" ", "\n", 3).upper() for t in base] + [t + " end" for t in base] + ["é " * 5, "x" * 300_000]
    docs = spark.createDataFrame([(i, t, "print", "node") for i, t in enumerate(texts)] + [(None, "one", "", "")],
                                 "doc_id long, text string, print string, node string")
    found = simhash.near_duplicates(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    want = plain_groups(prints, 4)
    assert len(found) == len(texts) + 1
    assert {(r.doc_id, int(r.fingerprint, 16), r.component_id) for r in found if r.doc_id is not None} == {
        (i, prints[i], want[i]) for i in prints
    }
    assert [r.component_id for r in found if r.doc_id is None] == [want[3]]
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(want.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
