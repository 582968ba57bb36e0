"""Repair of conversation structure by the cheapest edits, found by a parallel Viterbi search.

A repaired conversation is an optional system turn and then pairs of a user's and an assistant's turn. The
search state is the last role written; its cost vector says what the rest costs from each state. A conversation is
cut into chunks. Each first runs backwards as if the conversation ended after it. Then passes correct it: a
chunk whose follower begins with other costs runs again, only until its vector differs from the earlier one by a
constant, as all costs before that place then differ by it too. When no chunk changes, the vectors of all chunks
fit together, and one walk forward along them reads off the edits.

Only a letter for each turn takes part in the search. Texts are shuffled once, for the walk.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from math import inf

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Last role written: none, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a user's or assistant's turn that fits each state, and that turn's role.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
#: Where a turn leads from each state if it keeps its role.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Turns of a conversation that are searched in one piece.
CHUNK = 1 << 15
BLANKS = " \t\n\x0b\f\r"
#: Characters of a text that order turns of the same number and role; its digest decides the rest.
HEAD = 64
ORDER = ["turn", "role", "head", "digest"]
EDITS = "conv_id long, turn long, was string, role string, text string, fault string, edit string"
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)

Costs = tuple[float, ...]


def with_inserts(costs: Iterable[float]) -> Costs:
    """Costs from each state if turns may be inserted first."""
    start, system, user, assistant = costs
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(start, INSERT + user), min(system, INSERT + user), user, assistant


#: A conversation may end before its first turn and after an assistant's.
END = with_inserts((0, inf, inf, 0))


@lru_cache(maxsize=100_000)
def choices(letter: str, state: int, after: Costs) -> tuple[tuple[str, float, int], ...]:
    """What may become of a turn, without inserts: edit, cost of it and the rest, and next state, by the edits' initials."""
    found = [("D", DELETE + after[state], state)]
    if letter != "d":
        extra = TRUNCATED * letter.isupper()
        if (then := KEPT.get(letter.lower(), {}).get(state)) is not None:
            found.append(("K", extra + after[then], then))
        found.append(("R", extra + REROLE + after[NEXT[state]], NEXT[state]))
    return tuple(found)


@lru_cache(maxsize=100_000)
def before(letter: str, after: Costs) -> Costs:
    """Costs from each state before a turn, given those after it."""
    return with_inserts(min(cost for _, cost, _ in choices(letter, state, after)) for state in range(4))


def lowered(costs: Iterable[float]) -> Costs:
    """Costs less their least, which equal those of a vector that differs by a constant."""
    costs = tuple(costs)
    return tuple(c - min(costs) for c in costs)


def search(letters: str, after: Costs) -> Costs:
    """Costs before a chunk, given those after it."""
    for letter in reversed(letters):
        after = before(letter, lowered(after))
    return lowered(after)


def search_again(letters: str, was_after: Costs, was_before: Costs, after: Costs) -> Costs:
    """As ``search``, but only to the place from which the earlier search holds as well."""
    for letter in reversed(letters):
        if lowered(was_after) == lowered(after):
            return was_before
        was_after, after = before(letter, lowered(was_after)), before(letter, lowered(after))
    return lowered(after)


def walk(letters: str, after: Costs, state: int) -> tuple[list[str], int]:
    """The cheapest edits of a chunk from a state, of equal ones the first by their initials, and the state they lead to.

    There is one string for each turn: an I for each turn inserted before it, and then its own edit.
    """
    costs = [after]
    for letter in reversed(letters):
        costs.append(before(letter, lowered(costs[-1])))
    edits = []
    for letter, here, then in zip(letters, costs[:0:-1], costs[-2::-1]):
        inserted = ""
        while True:
            able = [(edit, to) for edit, cost, to in choices(letter, state, lowered(then)) if cost == here[state]]
            if INSERT + here[NEXT[state]] == here[state] and not (able and able[0][0] == "D"):
                able = [("I", NEXT[state])]
            edit, state = able[0]
            inserted += edit
            if edit != "I":
                break
        edits.append(inserted)
    return edits, state


def _sound(turns: DataFrame) -> DataFrame:
    """All rows with the columns that order a conversation's turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"),
        (F.col("role").isNull() & F.col("text").isNull()).alias("none"),
    )
    digest = F.unhex(F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    return turns.withColumns({"head": F.left("text", F.lit(HEAD)), "digest": digest})


def _letter(first: Column) -> Column:
    """d for a turn that must go; else the role's initial, or x for another role, in upper case if truncated."""
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin(*KEPT), initial).otherwise("x")
    return F.when((end == "") | ~first, "d").when(end.isin(".", "!", "?"), initial).otherwise(F.upper(initial))


def searched_chunks(turns: DataFrame, chunk: int) -> DataFrame:
    """Each chunk's letters, the costs after it and the place of its first turn in the order."""
    # The last column parts equal turns, so that any number of copies spreads over tasks.
    light = turns.where("not none").select(
        "conv_id", *ORDER, _letter(F.lit(True)).alias("letter"), F.monotonically_increasing_id().alias("copy")
    )
    keys = ["conv_id", *ORDER, "copy"]
    light = light.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    firsts = light.groupBy("conv_id", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    letter = F.when(F.col("first"), F.col("letter")).otherwise("d")
    chunks = light.join(firsts, "place", "left").groupBy("conv_id", F.floor(F.col("place") / chunk).alias("chunk")).agg(
        F.min(F.struct("place", *ORDER)).alias("begins"),
        F.concat_ws("", F.transform(F.sort_array(F.collect_list(F.struct("place", letter.alias("letter")))), lambda t: t.letter)).alias("letters"),
    )

    @F.pandas_udf("array<double>")
    def searched(letters: pd.Series, was_after: pd.Series, was_before: pd.Series, after: pd.Series) -> pd.Series:
        rows = zip(letters, was_after, was_before, map(tuple, after))
        return pd.Series([search(l, a) if w is None else search_again(l, tuple(w), tuple(b), a) for l, w, b, a in rows], dtype=object)

    end = F.array(*map(F.lit, map(float, END)))
    none = F.lit(None).cast("array<double>")
    chunks = chunks.withColumn("after", end).withColumn("before", searched("letters", none, none, end)).checkpoint()
    following = F.coalesce(F.lead("before").over(Window.partitionBy("conv_id").orderBy("chunk")), end)
    while True:
        passed = chunks.withColumn("following", following)
        if passed.where("following <> after").isEmpty():
            return chunks
        again = searched("letters", "after", "before", "following")
        chunks = passed.select("conv_id", "chunk", "begins", "letters", F.col("following").alias("after"), again.alias("before")).checkpoint()


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns with their edits, from each conversation's chunks and turns in order."""
    schema = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in (c.split() for c in EDITS.split(", "))])
    conversation, state, chunks, edits, out = [], START, deque(), deque(), []

    def insert() -> tuple:
        nonlocal state
        state = NEXT[state]
        return (*conversation, None, None, ROLES[state], "", None, "I")

    for batch in batches:
        for row in batch.to_pylist():
            if conversation != [row["conv_id"]]:
                while state in (SYSTEM, USER):
                    out.append(insert())
                conversation, state = [row["conv_id"]], START
            if row["none"]:
                out.append((*conversation, *[None] * 6))
            elif row["letters"] is not None:
                chunks.append((row["letters"], tuple(row["after"])))
            else:
                if not edits:
                    letters, after = chunks.popleft()
                    edits.extend(zip(letters, walk(letters, after, state)[0]))
                letter, edit = edits.popleft()
                out += [insert() for _ in edit[:-1]]
                role = row["role"]
                if edit[-1] == "R":
                    state = NEXT[state]
                    role = ROLES[state]
                elif edit[-1] == "K":
                    state = KEPT[letter.lower()][state]
                fault = "blank" if not row["text"].strip(BLANKS) else "duplicate" if letter == "d" else "truncated" if letter.isupper() else None
                out.append((*conversation, row["turn"], row["role"], role, row["text"], fault, edit[-1]))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)] if out else [pa.array([], f.type) for f in schema], schema=schema)
        out = []
    while state in (SYSTEM, USER):
        out.append(insert())
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def repair(turns: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Every turn (conv_id, turn, role, text) with its edit, and the turns to insert, conversation by conversation in order.

    ``edit`` is K (kept), R (another role), D (deleted) or I (inserted), ``role`` the role after it and ``was``
    that before. ``fault`` is the first that a turn has: blank; duplicate, if role and text stand earlier in the
    conversation; truncated, if it doesn't end with ``.``, ``!`` or ``?``. The edits cost least in all, and of
    equal ones their initials come first. A conversation is ordered by turn, null first; turns of the same number
    by role and text. Null roles and texts count as empty. A row with neither only names its conversation, and
    stays without an edit. Rows without conv_id are one conversation. Other columns are dropped.
    """
    turns = _sound(turns)
    chunks = searched_chunks(turns, chunk).select("conv_id", *(f"begins.{c}" for c in ORDER), "chunk", "letters", "after")
    both = chunks.unionByName(turns.select("conv_id", *ORDER, "text", "none"), allowMissingColumns=True)
    both = both.withColumn("none", F.coalesce("none", F.lit(False)))
    # A chunk stands before its first turn.
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER, F.col("chunk").asc_nulls_last())
    return both.select("conv_id", "turn", "role", "text", "none", "letters", "after").mapInArrow(_edited, EDITS)


class _Report:
    """Figures of one conversation, whose edited turns come one by one."""

    def __init__(self, conversation: int | None):
        self.conversation, self.turns, self.audit, self.cost, self.illegal = conversation, [], [], 0, 0
        self.faults = dict.fromkeys(["blank", "duplicate", "truncated"], 0)
        self.last, self.written, self.digest = None, False, sha256()

    def add(self, row: dict) -> None:
        edit, fault = row["edit"], row["fault"]
        if edit is None:
            return
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            if self.last is not None:
                self.illegal += self.last + row["was"][:1] not in ("su", "ua", "au")
            self.last = row["was"][:1]
            if (turn := row["turn"]) is not None:
                first, _, distinct = self.turns or (turn, None, 0)
                self.turns = first, turn, distinct + (not self.turns or turn != self.turns[1])
        if edit != "D":
            self.digest.update(f"{'\n' * self.written}{row['role']}:{row['text']}".encode())
            self.written = True

    def row(self) -> tuple:
        first, last, distinct = self.turns or (0, -1, 0)
        figures = last - first + 1 - distinct, *self.faults.values(), self.illegal, self.cost
        return self.conversation, *figures, "".join(self.audit), self.digest.hexdigest()


def report(edits: DataFrame) -> DataFrame:
    """One row per conversation of what ``repair`` returns, in its order: faults found, edits made and their cost.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles don't follow each other. The digest is
    that of the repaired turns, written ``role:text`` and joined by line breaks.
    """
    names = [c.split()[0] for c in REPORT.split(", ")]

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if now is None or row["conv_id"] != now.conversation:
                    done += [now.row()] if now else []
                    now = _Report(row["conv_id"])
                now.add(row)
            if done:
                yield as_batch(done)
        if now:
            yield as_batch([now.row()])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 7 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return edits.mapInArrow(reported, REPORT)
