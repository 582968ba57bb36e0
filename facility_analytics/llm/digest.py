"""Similarity digests of whole texts, from improbable byte windows.

A text is seen as all its windows of 16 bytes. How often each entropy occurs among all windows of the
corpus ranks them: the rarer the entropy, the more telling the window. A window that is the most
telling of enough spans around it becomes a feature. Features go, in order of appearance, into Bloom
filters that are chained: when one is full, the next begins. Two digests are compared by the bits
their filters share, less those shared by chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes in a window, and windows in a span.
WINDOW = SPAN = 16
#: Spans that a window must win to become a feature.
WINS = 6
#: Bits in a filter, features it takes, bits set per feature.
BITS, FEATURES, HASHES = 2048, 128, 5
#: Texts are measured together until they have so many bytes.
BLOCK = 1 << 18
#: Sums of c*log2(c) over the byte counts c of a window, in quarters: 0 if all bytes differ, 256 if all are equal.
LEVELS = 4 * WINDOW * 4 + 1
#: Windows of few different bytes (under about one bit of entropy) say nothing about a text.
DULL = LEVELS * 4 // 5
_COUNT = np.arange(WINDOW + 1)
_WEIGHT = np.round(1000 * _COUNT * np.log2(np.maximum(_COUNT, 1))).astype(np.int64)
_GAIN = np.diff(_WEIGHT)


def _levels(data: np.ndarray) -> np.ndarray:
    """The entropy level of the window that starts at each byte but the last ones."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for k in range(1, WINDOW):
        same = (data[k:] == data[:-k]).view(np.uint8)
        before[k:] += same
        after[:-k] += same
    total = np.empty(len(data) - WINDOW + 1, np.int64)
    total[0] = _WEIGHT[np.bincount(data[:WINDOW])].sum()
    total[1:] = _GAIN[before[WINDOW:]] - _GAIN[after[:-WINDOW]]
    return np.cumsum(total) // 250


def _blocks(texts: list[bytes]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, list[int]]]:
    """Texts joined into blocks: bytes, levels, which windows lie within a text, and where texts start.

    The gap between texts is longer than a window and a span, so no text affects another.
    """
    gap, i = bytes(WINDOW + SPAN), 0
    while i < len(texts):
        starts, inside, parts, size = [], [], [gap], len(gap)
        while i < len(texts) and (size < BLOCK or len(parts) == 1):
            starts.append(size)
            parts += [texts[i], gap]
            inside.append((size, size + len(texts[i]) - WINDOW + 1))
            size += len(texts[i]) + len(gap)
            i += 1
        data = b"".join(parts)
        levels = _levels(np.frombuffer(data, np.uint8))
        within = np.zeros(len(levels), bool)
        for start, end in inside:
            within[start : max(start, end)] = True
        yield data, levels, within, starts


def level_counts(docs: DataFrame) -> np.ndarray:
    """How many windows of the whole corpus have each entropy level; a table of fixed size."""

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(LEVELS, np.int64)
        for frame in frames:
            for _, levels, within, _ in _blocks([(t or "").encode() for t in frame["text"]]):
                total += np.bincount(levels[within], minlength=LEVELS)
        yield pd.DataFrame({"level": np.flatnonzero(total), "n": total[total > 0]})

    found = docs.select("text").mapInPandas(counted, "level int, n long").groupBy("level").agg(F.sum("n").alias("n"))
    counts = np.zeros(LEVELS, np.int64)
    for row in found.collect():
        counts[row.level] = row.n
    return counts


def level_ranks(counts: np.ndarray) -> np.ndarray:
    """Rank of each level, rarest first; dull levels come last."""
    order = np.lexsort((np.arange(LEVELS), counts, np.arange(LEVELS) >= DULL))
    ranks = np.empty(LEVELS, np.int64)
    ranks[order] = np.arange(LEVELS)
    return ranks


def digests(texts: list[str | None], ranks: np.ndarray) -> list[str]:
    """One digest per text: its filters in hexadecimal. A text under a window's length is one feature."""
    encoded = [(t or "").encode() for t in texts]
    out = []
    for data, levels, within, starts in _blocks(encoded):
        place = np.arange(len(levels))
        key = np.where(within, ranks[levels], LEVELS) << 40 | place
        width = 1
        while width < SPAN:
            key = np.minimum(key[:-width], key[width:])
            width *= 2
        wins = np.bincount(key & (1 << 40) - 1, minlength=len(levels))
        chosen = np.flatnonzero(within & (wins >= WINS))
        ends = np.searchsorted(chosen, starts[1:] + [len(data)])
        for start, begin, end in zip(starts, np.r_[0, ends[:-1]], ends):
            length = len(encoded[len(out)])
            parts = [data[p : p + WINDOW] for p in chosen[begin:end].tolist()]
            if not parts and length:
                parts = [data[start : start + length]]
            out.append(_filters(list(dict.fromkeys(map(xxhash.xxh64_intdigest, parts)))))
    return out


def _filters(features: list[int]) -> str:
    hashes = np.array(features, np.uint64)
    filters = np.zeros((-(-len(hashes) // FEATURES), BITS), bool)
    for k in range(HASHES):
        filters[np.arange(len(hashes)) // FEATURES, (hashes >> np.uint64(11 * k)) % np.uint64(BITS)] = True
    return np.packbits(filters).tobytes().hex()


def likeness(a: str, b: str) -> float:
    """0 to 1: the mean, over the shorter digest's filters, of the best overlap with the other's."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    few, many = sorted((np.frombuffer(bytes.fromhex(x), np.uint8).reshape(-1, BITS // 8) for x in (a, b)), key=len)
    many_ones = np.bitwise_count(many).sum(axis=1, dtype=np.int64)
    scores = []
    for one in few:
        ones = int(np.bitwise_count(one).sum(dtype=np.int64))
        shared = np.bitwise_count(one & many).sum(axis=1, dtype=np.int64)
        chance = ones * many_ones / BITS
        most = np.minimum(ones, many_ones)
        scores.append(((shared - chance) / np.maximum(most - chance, 1)).max())
    return float(np.clip(np.mean(scores), 0, 1))


def in_order(docs: DataFrame) -> tuple[DataFrame, Window]:
    """``docs`` (doc_id, text) so that each row can see the next one by doc_id, and the window for it.

    Rows are cut into ranges of doc_id, as many as there are shuffle partitions. Each range also gets a
    copy, marked ``copied``, of the next range's first row; after the last range comes the first one.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 1 / (4 * ranges)) if ranges > 1 else []
    cuts = F.array(*(F.lit(int(c)) for c in sorted(set(cuts)))).cast("array<long>")
    part = F.coalesce(F.size(F.filter(cuts, lambda c: c <= F.col("doc_id"))), F.lit(0))
    rows = docs.select("doc_id", "text", part.alias("part"), F.lit(False).alias("copied"))
    first = sorted((r.part, r.first.doc_id) for r in rows.groupBy("part").agg(F.min(F.struct("doc_id")).alias("first")).collect())
    before = [(first[i - 1][0], doc_id) for i, (_, doc_id) in enumerate(first)]
    goes = F.coalesce(*(F.when(F.col("doc_id").eqNullSafe(d), p) for p, d in before)) if before else F.lit(None).cast("int")
    heads = docs.where(F.col("doc_id").isin([d for _, d in before if d is not None]) | F.col("doc_id").isNull())
    heads = heads.select("doc_id", "text", goes.alias("part"), F.lit(True).alias("copied")).where("part is not null")
    return rows.union(heads), Window.partitionBy("part").orderBy("copied", "doc_id", F.xxhash64("text"))


def compare_edited(docs: DataFrame) -> DataFrame:
    """Digests of every document (doc_id, text) and of an edited copy, and how alike they are.

    The edited copy has its second half (rounded down) replaced by as much of the next document's
    beginning. Null texts count as empty, two empty texts as equal. Rows without a doc_id come first,
    and repeated ids follow one another. A single document is its own next one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows, order = in_order(docs)
    ranks = level_ranks(level_counts(docs))

    @F.pandas_udf("edited_sha256: string, fingerprint: string, edited_fingerprint: string, near_edited: double, near_next: double")
    def compared(texts: pd.Series, after: pd.Series) -> pd.DataFrame:
        edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, after)]
        # Most next texts are texts of the batch too.
        distinct = list(dict.fromkeys([*texts, *after, *edited]))
        of = dict(zip(distinct, digests(distinct, ranks)))
        rows = [
            (hashlib.sha256(e.encode()).hexdigest(), of[t], of[e], likeness(of[t], of[e]), likeness(of[t], of[n]))
            for t, n, e in zip(texts, after, edited)
        ]
        return pd.DataFrame(rows, columns=["edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    rows = rows.withColumn("next", F.coalesce(F.lead("text").over(order), F.lit(""))).where("not copied")
    rows = rows.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), compared("text", "next").alias("compared"))
    return rows.select("doc_id", "n_chars", "compared.*")
