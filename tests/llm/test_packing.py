"""Packing: ids equal the tokenizer's, every id lands once, windows are full and tight."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from facility_analytics.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tree_takes_the_tightest_window():
    rng = random.Random(1)
    lengths = [rng.randint(1, 50) for _ in range(400)]
    rooms, want = [], {}
    for i in sorted(range(400), key=lambda i: -lengths[i]):
        fits = [r for r in rooms if r >= lengths[i]]
        room = min(fits) if fits else 50
        if fits:
            rooms.remove(room)
        rooms.append(room - lengths[i])
        want[i] = 50 - room
    place, offset, windows = packing.best_fit(lengths, 50)
    assert windows == len(rooms) == len(set(place))
    assert offset == [want[i] for i in range(400)]


def test_pieces(spark):
    rng = random.Random(2)
    words = ["The", "isn't", "naïve", "ǅungla", "étude", "x²", "１２", "12.5%", "ΟΔΟΣ", "--", "日本語", "\x1c", "a b", "I'LL", "ﬁ"]
    texts = [None, "", "  \n", "<|endoftext|> a", "z" * 5000]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "a b", 1), (1, "", 1)], "doc_id long, text string, length int")
    rows = packing.pack(docs, FILE, window=64).collect()
    tokenizer = Tokenizer.from_file(FILE)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) // 4
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert len(by_doc[1]) == 2
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r.start)[-1 if i == 1 else 0 :]
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in pieces] == list(range(0, len(ids), 64)) and pieces[0].doc_tokens == len(ids)
    for pieces in by_sequence.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64
    assert packing.pack(docs.limit(0), FILE).count() == 0
