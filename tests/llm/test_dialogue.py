"""Conversation repair against trying all edits, with chunks of every size. The turns are made up."""

import random
import re
from functools import lru_cache
from hashlib import sha256
from itertools import product

import pytest

from facility_analytics.llm import dialogue

ROLES = ["user", "assistant", "system", "tool", None]
TEXTS = ["Yes.", "No!", "Cut off", " \n", "", None, "A question?\r\n"]


def first_faults(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        text = text or ""
        fault = "blank" if not text.strip(" \t\n\x0b\f\r") else "duplicate" if (role, text) in seen else None
        faults.append(fault or ("truncated" if text.strip(" \t\n\x0b\f\r")[-1] not in ".!?" else None))
        seen.add((role, text))
    return faults


@lru_cache(maxsize=None)
def all_ways(initials, faults):
    """(cost, audit, initials) of the cheapest way, trying every edit with up to two inserts at each place."""
    best = None
    inserts = ["", "u", "a", "ua", "au"]
    edits = []
    for initial, fault in zip(initials, faults):
        one = [(2, "D", "")]
        if fault not in ("blank", "duplicate"):
            more = 5 * (fault == "truncated")
            one += [(more, "K", initial), (1 + more, "R", "u"), (1 + more, "R", "a")]
        edits.append([(c + 5 * len(i), "I" * len(i) + e, i + out) for i in inserts for c, e, out in one])
    edits.append([(5 * len(i), "I" * len(i), i) for i in inserts])
    for way in product(*edits):
        written = "".join(w[2] for w in way)
        if re.fullmatch("(s?(ua)+)?", written):
            found = sum(w[0] for w in way), "".join(w[1] for w in way), written
            best = min(best or found, found)
    return best


def brute_force(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    faults = first_faults(turns)
    initials = [(role or "-")[0] if (role or "-")[0] in "sua" else "-" for _, role, _ in turns]
    cost, audit, _ = all_ways("".join(initials), tuple(faults))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    out, at, last = [], iter(turns), None
    for edit in audit:
        _, role, text = (None, None, None) if edit == "I" else next(at)
        if edit != "D":
            last = role if edit == "K" else "assistant" if last == "user" else "user"
            out.append(f"{last}:{text or ''}")
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, sha256("\n".join(out).encode()).hexdigest()


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(4)
    made = {i: [(rng.choice([*range(6), None]), rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randint(1, 4))] for i in range(300)}
    made = {i: [t for t in turns if t[1:] != (None, None)] for i, turns in made.items()}
    made[1000] = [(3, "user", "Same.")] * 4
    return {i: turns for i, turns in made.items() if turns}


@pytest.mark.parametrize("chunk", [1, 2, dialogue.CHUNK])
def test_equals_trying_all_edits(spark, conversations, chunk):
    rows = [(i, *t, "other") for i, turns in conversations.items() for t in turns] + [(2000, None, None, None, "other")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, letters string").repartition(3)
    got = {r.conv_id: tuple(r)[1:] for r in dialogue.report(dialogue.repair(turns, chunk)).collect()}
    assert got.pop(2000) == (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    assert got == {i: brute_force(turns) for i, turns in conversations.items()}


def test_passes_reach_the_first_chunk():
    rng = random.Random(2)
    for _ in range(300):
        letters = "".join(rng.choices("ssuuuaaaxdSUAX", k=rng.randint(1, 30)))
        whole = dialogue.search(letters, dialogue.END)
        cut = rng.randint(0, len(letters))
        true = dialogue.search(letters[cut:], dialogue.END)
        guess = dialogue.search(letters[:cut], dialogue.END)
        assert dialogue.search_again(letters[:cut], dialogue.END, guess, true) == whole


def test_repaired_turns(spark):
    rows = [
        (None, 1, "user", "Hello."), (None, 2, "user", "Hello."), (None, 2, "tool", "Hi!"),
        (5, 9, "assistant", "Good day."), (5, None, "system", "Be kind"),
    ]
    got = dialogue.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [tuple(r)[1:] for r in got if r.conv_id is None] == [
        (1, "user", "user", "Hello.", None, "K"),
        (2, "tool", "assistant", "Hi!", None, "R"),
        (2, "user", "user", "Hello.", "duplicate", "D"),
    ]
    assert [tuple(r)[1:] for r in got if r.conv_id == 5] == [
        (None, "system", "system", "Be kind", "truncated", "D"),
        (9, "assistant", "assistant", "Good day.", None, "D"),
    ]


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert dialogue.report(dialogue.repair(turns)).collect() == []
