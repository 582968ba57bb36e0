"""Quality facts against plain counting, and verdicts that do not depend on the order of the rules."""

import random

from facility_analytics.llm import quality


def plain_repeats(words):
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_repeated_words():
    rng = random.Random(4)
    for _ in range(200):
        words = rng.choices("abcd", k=rng.randint(0, 25))
        assert quality.repeated_words(words) == plain_repeats(words)
    assert quality.repeated_lines("a\n a\na\n\n\n \na") == 2


def test_verdicts(spark):
    rng = random.Random(6)
    prose = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(80)) for _ in range(40)]
    junk = [p.upper() for p in prose[:8]] + [p.replace(" ", " | ") for p in prose[8:16]] + [p.replace(" ", "!! ") for p in prose[16:20]]
    bare = [None, "", "\n\n", "few words", "again " * 90, "é é " * 60]
    texts = prose + junk + bare
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] * 2, "doc_id long, text string, n_words int")
    rows = quality.judge(docs).collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        words = text.encode().split()
        assert (r.n_words, r.word_chars) == (len(words), sum(len(w.decode()) for w in words))
        assert r.n_repeat_words == plain_repeats(words)
        assert r.base_failed == (len(words) < 50 or r.n_repeat_words > 0.5 * len(words))
        assert r.kept == (r.doc_id < len(prose))
    backwards = quality.judge(docs, quality.RULES[::-1])
    assert sorted(map(tuple, backwards.collect())) == sorted(map(tuple, rows))
    assert quality.judge(docs.limit(0)).count() == 0
