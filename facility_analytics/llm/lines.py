"""Remove passages that an earlier document has already, by pairwise patience diff.

A passage counts from ``least_chars`` characters on, and may begin and end inside a line. Each word starts
a run: itself and as many following words as make a passage. The text itself decides which runs are looked
up: those at the beginnings of lines, and the least hash among the runs that begin within half a passage.
So a copied block of lines is always looked up, and so is any copy one and a half passages and a word long.
A document is compared with the first document (by doc_id) that holds one of these runs, so a passage in n
documents costs n comparisons however common it is. The comparison aligns the runs that both documents have
once; every other run of the later document is matched with its first place in the earlier one, so neither
repeats nor another order hide a copy.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facility_analytics.llm.memory import give_back, giving_back

#: About 20 words.
LEAST_CHARS = 120
#: Bits of the filter for runs that occur more than once, and where a hash's three bit numbers begin. If the
#: filter fills up, more rows are shuffled, with the same result.
FILTER_BITS, SHIFTS = 1 << 27, (0, 18, 36)
BASE = 0xD1342543DE82EF95

Runs = tuple[np.ndarray, np.ndarray, np.ndarray]  # starts, ends, hashes


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of BASE and of its inverse, modulo 2**64."""
    bases = BASE, pow(BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full((1 << bits) - 1, b, np.uint64)]) for b in bases)


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Of every code point: 0 within words, 1 for white space, 2 if a word of its own; and its value in hashes."""
    codes = np.arange(0x110000, dtype=np.uint64)
    space = (codes <= 32) | (codes == 0xA0) | (codes == 0x3000)
    alone = (codes >= 0x2E80) & (codes < 0xA4D0) | (codes >= 0x20000)
    return np.where(space, 1, 2 * alone).astype(np.uint8), _mixed(codes + np.uint64(1))


def runs_of(text: str, least: int) -> tuple[Runs, Runs]:
    """The shortest runs of whole words with ``least`` characters: from each word on, and up to each word.

    Words end at white space; Chinese and Japanese characters are words of their own.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kinds, values = _characters()
    kind = kinds[codes]
    edge, word = np.r_[True, (kind[:-1] | kind[1:]) > 0, True], kind != 1
    starts, ends = np.flatnonzero(word & edge[:-1]), np.flatnonzero(word & edge[1:]) + 1
    powers, inverse = _powers(max(len(codes), 1 << 17).bit_length())
    sums = np.r_[np.uint64(0), np.cumsum(values[codes] * powers[: len(codes)])]

    def hashed(a: np.ndarray, b: np.ndarray) -> Runs:
        return a, b, _mixed((sums[b] - sums[a]) * inverse[a])

    last = np.searchsorted(ends, starts + least)
    whole = last < len(ends)
    first = np.searchsorted(starts, ends - least, "right") - 1
    return hashed(starts[whole], ends[last[whole]]), hashed(starts[first[first >= 0]], ends[first >= 0])


def _looked_up(text: str, runs: Runs, least: int) -> np.ndarray:
    """Hashes of the runs to look up: at the beginnings of lines, and the least of each half passage."""
    starts, _, hashes = runs
    if not len(starts):
        return hashes
    end = np.searchsorted(starts, starts + least // 2)
    width, size, level = end - np.arange(len(starts)), 1, hashes
    least_hash = np.empty_like(hashes)
    while True:
        some = np.flatnonzero((width >= size) & (width < 2 * size))
        least_hash[some] = np.minimum(level[some], level[end[some] - size])
        if 2 * size > width.max():
            break
        level, size = np.minimum(level[:-size], level[size:]), 2 * size
    lines = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 10)
    at_line = np.searchsorted(starts, np.r_[0, lines])
    changes = np.r_[True, least_hash[1:] != least_hash[:-1]]
    return np.unique(np.r_[least_hash[changes], hashes[at_line[at_line < len(starts)]]])


def _anchors(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Longest series of items, in both orders, that both sides have exactly once."""
    in_a, in_b = Counter(a), Counter(b)
    at = {line: j for j, line in enumerate(b) if in_b[line] == 1}
    pairs = [(i, at[line]) for i, line in enumerate(a) if in_a[line] == 1 and line in at]
    tails, ends, before = [], [], []
    for k, (_, j) in enumerate(pairs):
        place = bisect_left(tails, j)
        tails[place : place + 1], ends[place : place + 1] = [j], [k]
        before.append(ends[place - 1] if place else -1)
    series, k = [], ends[-1] if ends else -1
    while k >= 0:
        series.append(pairs[k])
        k = before[k]
    return series[::-1]


def aligned(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Pairs of equal items that a patience diff aligns."""
    found, parts = [], [(0, len(a), 0, len(b))]
    while parts:
        i, i_end, j, j_end = parts.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            found.append((i_end, j_end))
        if i < i_end and j < j_end and (series := _anchors(a[i:i_end], b[j:j_end])):
            cuts = [(i, j), *((i + x, j + y) for x, y in series), (i_end, j_end)]
            parts += [(x, x_end, y, y_end) for (x, y), (x_end, y_end) in zip(cuts, cuts[1:])]
    return sorted(found)


def matched(later: np.ndarray, earlier: np.ndarray) -> dict[int, int]:
    """For each item of ``later`` that ``earlier`` has, its place there: the aligned one, or else the first."""
    at, there = np.flatnonzero(np.isin(later, earlier)), np.flatnonzero(np.isin(earlier, later))
    a, b = later[at].tolist(), earlier[there].tolist()
    first = dict(zip(reversed(b), reversed(range(len(b)))))
    places = dict(enumerate(map(first.get, a))) | dict(aligned(a, b))
    return {int(at[i]): int(there[j]) for i, j in places.items()}


def _runs_of_parts(parts: Sequence[str], least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(part, start, end, hash) of all runs from a word on, then of all runs up to a word."""
    for runs in zip(*(runs_of(part, least) for part in parts)):
        numbers = np.repeat(np.arange(len(parts)), [len(starts) for starts, _, _ in runs])
        yield numbers, *map(np.concatenate, zip(*runs))


def common_passages(later: Sequence[str], earlier: Sequence[str], least: int) -> list[tuple[int, int, int]]:
    """(part, start, end) of runs in parts of a text that the parts of an earlier one have; together they cover all copies."""
    found = []
    for (part, a, a_end, hashes), (other, b, b_end, others) in zip(_runs_of_parts(later, least), _runs_of_parts(earlier, least)):
        for i, j in matched(hashes, others).items():
            if later[part[i]][a[i] : a_end[i]] == earlier[other[j]][b[j] : b_end[j]]:
                found.append((int(part[i]), int(a[i]), int(a_end[i])))
    return found


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, with those that touch made one."""
    whole = []
    for start, end in sorted(spans):
        if whole and start <= whole[-1][1]:
            whole[-1] = whole[-1][0], max(end, whole[-1][1])
        else:
            whole.append((start, end))
    return whole


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the spans. White space is left on one side of each: a line break before it, or what follows."""
    rest, done, part = [], 0, ""
    for start, end in [*joined(spans), (len(text), len(text))]:
        part = text[done:start]
        if done and part.strip():
            body = part.lstrip()
            after = part[: len(part) - len(body)]
            stem = rest[-1].rstrip() if rest else ""
            before = rest[-1][len(stem) :] if rest else "\n"
            if "\n" in before:
                # The line that moves up keeps its own indentation.
                if "\n" in after:
                    before = before[: before.rindex("\n") + 1]
                after = after.rpartition("\n")[2] if "\n" in after else ""
            elif after:
                before = ""
            rest[-1:] = [stem + before] if rest else []
            part = after + body
        if part.strip() or not spans:
            rest.append(part)
        done = end
    return "".join(rest) if part.strip() or not spans else "".join(rest).rstrip()


def _rows(docs: DataFrame, least: int) -> DataFrame:
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("mark"), "text")
    return rows.where("doc_id is not null and length(text) >= " + str(least))


def _repeated(docs: DataFrame, least: int) -> np.ndarray:
    """A bit map of the looked-up runs that occur more than once; it may hold others too."""

    def looked_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [np.empty(0, np.uint64)]
            for text in frame["text"]:
                runs, _ = runs_of(text, least)
                found.append(_looked_up(text, runs, least))
            yield pd.DataFrame({"run": np.concatenate(found).view(np.int64)})
            give_back()

    runs = _rows(docs, least).select("text").mapInPandas(looked_up, "run long")
    numbers = [F.pmod(F.shiftrightunsigned("run", shift), F.lit(FILTER_BITS)) + 1 for shift in SHIFTS]
    bits = runs.groupBy("run").count().where("count > 1").select(F.explode(F.array(*numbers)).alias("bit"))
    parts = bits.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    filled = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for part, bits in parts.collect():
        filled[part - 1] = np.frombuffer(bits, np.uint8)
    return filled.ravel()


def _shared(docs: DataFrame, least: int) -> DataFrame:
    """(doc_id, mark, runs, starts, parts): runs that may occur elsewhere, and the parts of the text around them."""
    filled = _repeated(docs, least)

    def shared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, mark, text in frame.itertuples(index=False):
                runs, _ = runs_of(text, least)
                chosen = np.arange(len(runs[2]))
                for shift in SHIFTS:
                    bit = (runs[2][chosen] >> np.uint64(shift)) & np.uint64(FILTER_BITS - 1)
                    chosen = chosen[(filled[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1]
                if len(chosen):
                    # A passage goes on for less than its least size beyond the runs looked up; parts are cut at words.
                    starts, ends, _ = runs
                    a = starts[np.searchsorted(starts, starts[chosen] - least)]
                    b = np.r_[ends, len(text)][np.searchsorted(ends, ends[chosen] + least)]
                    spans = joined(list(zip(a.tolist(), b.tolist())))
                    hashes = np.unique(runs[2][chosen]).view(np.int64)
                    rows.append((doc_id, mark, hashes, [x for x, _ in spans], [text[x:y] for x, y in spans]))
            yield pd.DataFrame(rows, columns=["doc_id", "mark", "runs", "starts", "parts"])
            give_back()

    schema = "doc_id long, mark long, runs array<long>, starts array<long>, parts array<string>"
    return _rows(docs, least).mapInPandas(shared, schema)


def shared_passages(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """(doc_id, mark, dropped): starts and ends of the passages that an earlier document has, where there are any.

    ``mark`` is the text's hash, which tells rows with the same doc_id apart.
    """
    shared = _shared(docs, least_chars).dropDuplicates(["doc_id", "mark"]).checkpoint()
    doc = F.struct("doc_id", "mark")
    runs = shared.select(doc.alias("doc"), F.explode("runs").alias("run"))
    first = runs.groupBy("run").agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1")
    pairs = runs.join(first, "run").where("doc <> first").select("doc", "first").distinct()
    pairs = pairs.join(shared.select(doc.alias("doc"), "starts", "parts"), "doc")
    pairs = pairs.join(shared.select(doc.alias("first"), F.col("parts").alias("earlier")), "first")

    @F.pandas_udf("array<struct<start: long, end: long>>")
    @giving_back
    def common(starts: pd.Series, parts: pd.Series, earlier: pd.Series) -> pd.Series:
        rows = []
        for at, later, other in zip(starts, parts, earlier):
            found = [(int(at[i]) + a, int(at[i]) + b) for i, a, b in common_passages(later, other, least_chars)]
            rows.append([{"start": a, "end": b} for a, b in joined(found)])
        return pd.Series(rows, dtype=object)

    dropped = pairs.select("doc.*", F.explode(common("starts", "parts", "earlier")).alias("span"))
    return dropped.groupBy("doc_id", "mark").agg(F.collect_set("span").alias("dropped"))


def drop_shared_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``docs`` with ``text`` rid of passages that an earlier document has, and ``n_chars`` counted anew if there.

    No row is dropped: of a copy an empty text stays. Null texts, rows without a doc_id and repeats
    within a document stay as they are; exact repeats of a row are not earlier documents.
    """
    dropped = shared_passages(docs, least_chars)

    @F.pandas_udf("string")
    @giving_back
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        rows = zip(texts, spans)
        return pd.Series([t if s is None else without(t, [(x["start"], x["end"]) for x in s]) for t, s in rows], dtype=object)

    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long"), F.xxhash64("text").alias("mark"))
    rows = rows.join(dropped, ["doc_id", "mark"], "left").withColumn("rest", cut("row.text", "dropped"))
    counted = F.char_length("rest")
    columns = {"text": F.col("rest")} | ({"n_chars": counted.cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return rows.select(*(columns.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
