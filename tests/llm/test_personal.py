"""Personal data: patterns against plain regular expressions, and repeats that only the random field finds.

All addresses and numbers here are made up for the test.
"""

import random
import re
import time

from facility_analytics.llm import personal as p

CARD = "4539578763621486"


def plain_spans(text):
    spans = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()]
        if 16 <= len(d) <= 19 and sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(d[::-1])) % 10 == 0:
            spans.append((2, *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((3, *m.span()))
    return spans


def test_patterns():
    rng = random.Random(1)
    parts = ["a.b@c.de", "@", "x@y", ".", "1.2.3.4", "256.1.1.1", CARD, "4539 5787 6362 1486", "+1 (555) 010-2030", "+", "-", " ", "0", "é", "12"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert p.base_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    start = time.process_time()
    for run in ("1", "a@", "+1", "1.", "a", "1 ", "(", "a."):
        p.all_spans(run * 200_000, p.base_spans(run * 200_000))
    assert time.process_time() - start < 60


def test_repeats():
    text = "call +1 (555) 010-2030 or 555 010 2030, mail jo.99@mail.example, jo.99 again, order 7654321; 555-010-2030"
    found = p.all_spans(text, p.base_spans(text))
    assert [text[a:b] for kind, a, b in found if kind == 3] == ["+1 (555) 010-2030", "555 010 2030", "555-010-2030"]
    assert [text[a:b] for kind, a, b in found if kind == 0] == ["jo.99@mail.example", "jo.99"]
    assert "7654321" in p.masked(text, found) and "2030" not in p.masked(text, found)


def test_many_repeats():
    for n in (3, 10, 1000):
        for first, short in (("+1 (555) 010-2030", "555 010 2030"), ("jo.99@mail.example", "jo.99")):
            for text in (f"{first}; " + f"{short}; " * n, f"{short}; " * n + first):
                found = p.all_spans(text, p.base_spans(text))
                assert len(found) == n + 1 and short not in p.masked(text, found)
    # The last number shares digits with the card only by way of the one before.
    text = f"{CARD}, 453957871234567, 1234567, " + "1234567, " * 20
    assert len(p.all_spans(text, p.base_spans(text))) == 23


def test_documents(spark):
    texts = [None, "", "nobody", f"é {CARD}; {CARD}", "+1 (555) 010-2030 " * 3000]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)] * 2, "doc_id long, text string, n_chars long, found string")
    rows = p.find_personal_data(docs.drop("found")).collect()
    assert len(rows) == 10
    assert {(r.doc_id, r.found.n_card, r.found.n_phone) for r in rows} == {(0, 0, 0), (1, 0, 0), (2, 0, 0), (3, 2, 0), (4, 0, 3000)}
    kept = p.mask_personal_data(docs)
    assert kept.columns == docs.columns
    assert {r.text for r in kept.collect() if r.doc_id != 4} == {None, "", "nobody", "é <card>; <card>"}
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in kept.collect())
    assert p.mask_personal_data(docs.limit(0)).count() == 0
