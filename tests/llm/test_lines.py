"""Line deduplication against a plain search for shared runs, on small made-up texts."""

import random

from facility_analytics.llm import lines


def cut(later, earlier, least):
    return lines.without(later, [(a, b) for _, a, b in lines.common_passages([later], [earlier], least)])


def test_alignment():
    rng = random.Random(1)
    for _ in range(500):
        a, b = (rng.choices("abcdefgh", k=rng.randint(0, 12)) for _ in range(2))
        pairs = lines.aligned(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < x and j < y for (i, j), (x, y) in zip(pairs, pairs[1:]))
    assert lines.aligned("xabcy", "zabcw") == [(1, 1), (2, 2), (3, 3)]
    assert cut("x\naaaaaaaa\nbbbbbbbb\ncccccccc\ny", "z\naaaaaaaa\nbbbbbbbb\ncccccccc\nw", 26) == "x\ny"
    assert cut("x\naaaaaaaa\nbbbbbbbb\ncccccccc\ny", "z\naaaaaaaa\nbbbbbbbb\ncccccccc\nw", 27)[2:-2] == "aaaaaaaa\nbbbbbbbb\ncccccccc"


def test_every_shared_passage_goes():
    """Each word of a shared run of 12 characters and more is cut, with repeats and in any order."""
    rng = random.Random(3)
    for _ in range(2000):
        a, b = (" ".join(rng.choices(["a", "bb", "ccc", "dddd", "eeeee", "中文"], k=rng.randint(1, 25))) for _ in range(2))
        spans = lines.joined([(x, y) for _, x, y in lines.common_passages([a], [b], 12)])
        edges = [i for i in range(len(a) + 1) if i in (0, len(a)) or " " in a[i - 1 : i + 1] or max(a[i - 1 : i + 1]) > "z"]
        ends = {i for i in range(len(b) + 1) if i in (0, len(b)) or " " in b[i - 1 : i + 1] or max(b[i - 1 : i + 1]) > "z"}
        want = set()
        for x in edges:
            for y in edges:
                run = a[x:y]
                if y - x >= 12 and run == run.strip() and any(b.startswith(run, k) and k + y - x in ends for k in ends):
                    want |= set(range(x, y))
        assert {i for x, y in spans for i in range(x, y)} == want, (a, b)


def test_passages_inside_lines(spark):
    rng = random.Random(4)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    p, q = words(55), words(55)
    # The first document has one passage twice, and the later ones have the two in another order.
    texts = [f"{words(30)} {p} {words(9)} {q} {words(9)} {p} {words(5)}"]
    own = [(words(20), words(3), words(20)) for _ in range(20)]
    texts += [f"{a} {q} {b} {p} {c}" for a, b, c in own]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rest = {r.doc_id: r.text for r in lines.drop_shared_lines(docs).collect()}
    assert rest[0] == texts[0] and all(rest[i + 1] == " ".join(o) for i, o in enumerate(own[:20]))


def test_documents(spark):
    rng = random.Random(2)
    line = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(5))
    passage, long = "\n".join(line() for _ in range(6)), " ".join(line() for _ in range(6))
    own = [line() for _ in range(200)]
    texts = {i: f"{own[2 * i]}\n{passage if i % 3 == 0 else long if i % 3 == 1 else own[0]}\n\n{own[2 * i + 1]}" for i in range(1, 60)}
    texts |= {70: texts[3], 71: None, 72: "", 73: "\n" * 500, 74: "\n" * 500, 75: "x" * 200_000}
    rows = [(i, t, 0, "x") for i, t in texts.items()]
    docs = spark.createDataFrame(rows + rows[:1] + [(None, passage, 0, "x")], "doc_id long, text string, n_chars int, line string")
    found = lines.drop_shared_lines(docs)
    assert found.columns == docs.columns and found.count() == len(rows) + 2
    for r in found.collect():
        if r.doc_id is None:
            assert r.text == passage
        elif r.doc_id in (1, 3) or r.doc_id > 70 or r.doc_id % 3 == 2 and r.doc_id < 60:
            assert r.text == texts[r.doc_id]
        elif r.doc_id == 70:
            assert r.text == "" and r.n_chars == 0
        else:
            # The blank line after the passage belongs to the block.
            assert r.text == f"{own[2 * r.doc_id]}\n{own[2 * r.doc_id + 1]}"
    assert lines.drop_shared_lines(docs.limit(0)).count() == 0


def test_white_space():
    assert lines.without("a\n\nPP\n    b", [(3, 5)]) == "a\n\n    b"
    assert lines.without("a PP\n\nb", [(2, 4)]) == "a\n\nb"
    assert lines.without("a PP b", [(2, 4)]) == "a b"
    assert lines.without("PP b PP", [(0, 2), (5, 7)]) == "b"
    assert lines.without(" a ", []) == " a "
