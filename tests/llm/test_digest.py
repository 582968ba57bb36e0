"""Digests: entropy against plain counting, independence of neighbours, likeness of edited copies."""

import hashlib
import math
import random
from collections import Counter

import numpy as np

from facility_analytics.llm import digest


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(words))


def test_levels_equal_plain_entropy():
    data = np.frombuffer(prose(random.Random(1), 60).encode() + b"a" * 50, np.uint8)
    for start, level in enumerate(digest._levels(data)):
        counts = Counter(data[start : start + digest.WINDOW].tolist()).values()
        assert abs(level - 4 * sum(c * math.log2(c) for c in counts)) <= 1.1


def test_likeness():
    rng = random.Random(2)
    texts = [prose(rng, n) for n in (30, 100, 400, 3000)]
    ranks = digest.level_ranks(np.arange(digest.LEVELS))
    alone = [digest.digests([t], ranks)[0] for t in texts]
    assert alone == digest.digests(texts, ranks) == digest.digests(texts[::-1], ranks)[::-1]
    for text, print_ in zip(texts, alone):
        half = digest.digests([text[: len(text) // 2] + prose(rng, len(text))[: len(text) // 2]], ranks)[0]
        other = digest.digests([prose(rng, len(text) // 6)], ranks)[0]
        assert digest.likeness(print_, print_) == 1
        assert 0.25 < digest.likeness(print_, half) < 0.8
        assert digest.likeness(print_, other) < 0.1
    assert digest.digests([None, "", "a"], ranks)[:2] == ["", ""] and digest.likeness("", alone[0]) == 0


def test_edited_copies(spark):
    rng = random.Random(3)
    texts = [None, "", "é", "éüß", "x" * 9000] + [prose(rng, rng.randint(1, 300)) for _ in range(60)]
    ids = rng.sample(range(10_000), len(texts))
    docs = spark.createDataFrame([(i, t, "") for i, t in zip(ids, texts)], "doc_id long, text string, part string")
    rows = {r.doc_id: r for r in digest.compare_edited(docs).collect()}
    order = sorted(zip(ids, (t or "" for t in texts)))
    assert len(rows) == len(texts)
    for (doc_id, text), (after, next_) in zip(order, order[1:] + order[:1]):
        r, half = rows[doc_id], len(text) // 2
        edited = text[: len(text) - half] + next_[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.near_next == digest.likeness(r.fingerprint, rows[after].fingerprint)
        assert r.near_edited == digest.likeness(r.fingerprint, r.edited_fingerprint)
    same = docs.limit(1).union(docs.limit(1)).union(spark.createDataFrame([(None, "a", "")], docs.schema))
    assert digest.compare_edited(same).count() == 3
    assert digest.compare_edited(docs.limit(0)).count() == 0
