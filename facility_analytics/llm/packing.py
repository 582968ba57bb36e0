"""Pack tokenised documents into fixed windows: best-fit decreasing over a segment tree.

Each document gets an end token. One longer than the window is first cut into full windows; every
remainder, longest first, goes to the open window with the tightest fitting room. Documents are packed
in the task that tokenises them, one Arrow batch at a time, so nothing is shuffled and memory is bounded
by a batch. Each batch leaves at most a few windows partly filled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facility_analytics.llm.memory import give_back

#: Words and parts of words whose ids a worker remembers; it starts anew when there are more.
WORDS, PARTS = 400_000, 600_000
LATIN = "a-zß-öø-ÿ"
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordEncoder:
    """Token ids of whole texts for a tokenizer that splits at white space and never joins across it.

    The ids of each word are remembered, as little-endian unsigned 32-bit bytes. Words of Latin
    letters, digits and ASCII marks go straight to the merge model; others take the full tokenizer, and so do
    words that hold a special token.
    """

    plain = re.compile(f"[!-~{LATIN}À-ÖØ-Þ]+")
    parts = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LATIN}]+|[0-9]|[^{LATIN}0-9]+")

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        tokens = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, tokens)) or "(?!)")
        shown = sorted(pre_tokenizers.ByteLevel.alphabet())
        hidden = [b for b in range(256) if chr(b) not in shown]
        self.letters = {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def piece(self, piece: str) -> bytes:
        if (ids := self.pieces.get(piece)) is None:
            tokens = self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))
            ids = self.pieces[piece] = np.array([t.id for t in tokens], "<u4").tobytes()
        return ids

    def word(self, word: str) -> bytes:
        if self.plain.fullmatch(word) and not self.special.search(word):
            return b"".join(map(self.piece, self.parts.findall(word.lower())))
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        words = text.encode().split()
        if len(self.words) > WORDS:
            self.words = {}
        if len(self.pieces) > PARTS:
            self.pieces = {}
        for word in set(words).difference(self.words):
            self.words[word] = self.word(word.decode())
        return b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=1)
def encoder_for(tokenizer_file: str) -> WordEncoder:
    """One encoder per worker process, so that its later tasks know the words of its earlier ones."""
    return WordEncoder(tokenizer_file)


class OpenWindows:
    """Open windows by remaining room, in a segment tree that finds the tightest one that fits."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, room: int, window: int) -> None:
        self.at[room].append(window)
        self._count(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """(room, window) of the open window with the least room of at least ``need``."""
        node = self.leaves + need
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.at[room].pop()

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += change
            node >>= 1


def best_fit(lengths: Iterable[int], window: int) -> tuple[list[int], list[int], int]:
    """Window and offset of each piece of at most ``window`` tokens, and the number of windows."""
    lengths = list(lengths)
    place, offset, windows, open_ = [0] * len(lengths), [0] * len(lengths), 0, OpenWindows(window)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = open_.take(lengths[i])
        if found is None:
            found = window, windows
            windows += 1
        room, place[i] = found
        offset[i] = window - room
        open_.add(room - lengths[i], place[i])
    return place, offset, windows


def pack(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document (doc_id, text): its ids, and its sequence and offset there.

    ``ids`` are little-endian unsigned 32-bit integers, ``start`` counts the document's ids before the
    piece, ``doc_tokens`` all of them with the end token. Null and empty texts have the end token only.
    Repeated rows are packed as often as they occur. Sequence ids are unique, not dense.
    """

    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, end = encoder_for(tokenizer_file), np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 36
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = encoder.encode(text or "") + end
                total = len(ids) // 4
                rows += [
                    (doc_id, start, min(window, total - start), ids[4 * start : 4 * (start + window)], total)
                    for start in range(0, total, window)
                ]
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"])
            place, out["offset"], windows = best_fit(out["length"], window)
            out["sequence_id"] = np.array(place, np.int64) + sequence
            sequence += windows
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out
            give_back()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(packed, PIECES)
