"""Byte-pair encoding and decoding of whole texts over an index of pair positions.

A batch's different words are laid end to end as bytes. The index maps each pair that some merge joins to all
its positions there. Merges then apply by ascending rank, each to all its positions at once, and the pairs that
arise beside a joined pair go into the lists of their own merges. A merge never waits for a later one, so each
word ends as if it had been merged alone. The ids equal those of the tokenizer that the file is for.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from facility_analytics.llm.memory import give_back

#: Different words of a batch that are indexed together; more are done in turns.
WORDS_AT_ONCE = 150_000
#: Tokens whose pairs are looked up at once.
SLICE = 1 << 19
#: Texts of a batch that are held as Python strings at once.
ROWS_AT_ONCE = 1000
#: How byte-level tokenizers cut a text into words.
WORD = regex.compile(r" ?\p{L}++| ?\p{N}++|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")
#: Stand for the border between two words, and for a place that was joined to the one before.
BORDER, JOINED = -1, -2


def byte_letters() -> dict[str, int]:
    """The letters by which tokenizer files write bytes: visible Latin-1 signs stand for themselves."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = sorted(set(range(256)).difference(shown))
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PairMerges:
    """Encoder and decoder compiled from a byte-level tokenizer file."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        ids = spec["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        letters = byte_letters()
        self.byte_ids = np.zeros(256, np.int32)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        self.left, self.right, self.whole = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs]).T
        ranks = np.arange(len(pairs))
        made = dict(zip(self.whole.tolist(), ranks.tolist()))
        if len(made) < len(pairs) or any(made.get(part, -1) > r for r in ranks.tolist() for part in (self.left[r], self.right[r])):
            raise ValueError("merges must come after those that make their parts, and each make a token of its own")
        self.size = max(ids.values()) + 1
        codes = self.left * self.size + self.right
        order = np.argsort(codes)
        self.codes, self.ranks = np.append(codes[order], np.iinfo(np.int64).max), np.append(ranks[order], -1).astype(np.int32)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.text_of = {i: bytes(letters[c] for c in token) for token, i in ids.items() if token not in self.added}
        self.text_of |= {i: token.encode() for token, i in self.added.items()}

    def words(self, text: str) -> Iterable[str | bytes]:
        """The words of a text in order; tokens that were added to the vocabulary stand apart, as bytes."""
        if self.cut is None or not self.cut.search(text):
            return WORD.findall(text)
        parts = self.cut.split(text)
        return chain.from_iterable([part.encode()] if i % 2 else WORD.findall(part) for i, part in enumerate(parts))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge that joins each pair, -1 where there is none."""
        codes = np.where((left >= 0) & (right >= 0), left.astype(np.int64) * self.size + right, -1)
        found = np.searchsorted(self.codes, codes)
        return np.where(self.codes[found] == codes, self.ranks[found], np.int32(-1))

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, as little-endian unsigned 32-bit integers."""
        text = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words))) + np.arange(1, len(words) + 1)
        token = np.full(len(text) + len(words) + 1, BORDER, np.int32)
        inside = np.ones(len(token), bool)
        inside[0] = inside[ends] = False
        token[inside] = self.byte_ids[text]
        after, before = np.arange(1, len(token) + 1, dtype=np.int32), np.arange(-1, len(token) - 1, dtype=np.int32)

        # In slices, as whole pairs take several times the room of the tokens.
        cuts = range(0, len(token) - 1, SLICE)
        ranks = np.concatenate([self.rank(token[:-1][i : i + SLICE], token[1:][i : i + SLICE]) for i in cuts])
        places = np.flatnonzero(ranks >= 0).astype(np.int32)
        places = places[np.argsort(ranks[places], kind="stable")]
        starts = np.searchsorted(ranks[places], np.arange(len(self.whole) + 1))
        del ranks
        arisen: dict[int, list[int]] = defaultdict(list)
        for rank, (left, right, whole) in enumerate(zip(self.left.tolist(), self.right.tolist(), self.whole.tolist())):
            at = places[starts[rank] : starts[rank + 1]]
            if rank in arisen:
                at = np.concatenate([at, np.array(arisen.pop(rank), np.int32)])
            if not len(at):
                continue
            if left == right:
                at = np.unique(at)
            then = after[at]
            fits = (token[at] == left) & (token[then] == right)
            at, then = at[fits], then[fits]
            if left == right and len(at) > 1:
                # In a row of equal tokens every second pair is free to join.
                new_row = np.append(True, at[1:] != then[:-1])
                number = np.arange(len(at))
                free = (number - np.maximum.accumulate(np.where(new_row, number, 0))) % 2 == 0
                at, then = at[free], then[free]
            if not len(at):
                continue
            beyond, ahead = after[then], before[at]
            token[at], token[then] = whole, JOINED
            after[at], before[beyond] = beyond, at
            new = np.concatenate([self.rank(token[ahead], token[at]), self.rank(token[at], token[beyond])])
            fits = new >= 0
            for r, place in zip(new[fits].tolist(), np.concatenate([ahead, at])[fits].tolist()):
                arisen[r].append(place)

        stays = token >= 0
        ids = token[stays].astype("<u4").tobytes()
        upto = [0, *(4 * np.cumsum(stays)[ends]).tolist()]
        return [ids[a:b] for a, b in zip(upto, upto[1:])]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers."""
        out, waiting = [], []

        def write() -> None:
            if not numbers:
                out.extend(b"" for _ in waiting)
                return
            known = self.merge([w.encode() for w in numbers if isinstance(w, str)])
            at = iter(known)
            ids = [next(at) if isinstance(w, str) else self.added[w.decode()].to_bytes(4, "little") for w in numbers]
            out.extend(b"".join(map(ids.__getitem__, text.tolist())) for text in waiting)

        numbers = defaultdict(count().__next__)
        for text in texts:
            waiting.append(np.fromiter(map(numbers.__getitem__, self.words(text)), np.int32))
            if len(numbers) > WORDS_AT_ONCE:
                write()
                waiting, numbers = [], defaultdict(count().__next__)
        write()
        return out

    def decode(self, ids: bytes) -> str:
        """The text of some ids; bytes that are no UTF-8 become the replacement character."""
        return b"".join(map(self.text_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def merges_for(tokenizer_file: str) -> PairMerges:
    """One compiled file per worker process."""
    return PairMerges(tokenizer_file)


def _with_column(docs: DataFrame, source: str, name: str, kind: str, fill: Callable[[Iterable], Iterable]) -> DataFrame:
    """``docs`` and a column made from another, both read and written in slices of a batch."""
    docs = docs.drop(name)
    kinds = {"binary": (BinaryType(), pa.binary()), "string": (StringType(), pa.string())}

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slices = [batch.slice(at, ROWS_AT_ONCE) for at in range(0, batch.num_rows, ROWS_AT_ONCE)]
            values = iter(fill(value for part in slices for value in part.column(source).to_pylist()))
            for part in slices:
                yield part.append_column(name, pa.array(islice(values, len(part)), kinds[kind][1]))
            give_back()

    return docs.mapInArrow(filled, StructType([*docs.schema.fields, StructField(name, kinds[kind][0])]))


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with the token ids of its column text in ``token_ids``; null and empty texts have none.

    Other columns stay as they are; one of that name is replaced.
    """
    return _with_column(docs, "text", "token_ids", "binary", lambda texts: merges_for(tokenizer_file).encode(t or "" for t in texts))


def decode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with the text of its column token_ids in ``decoded``; null ids give an empty text."""
    return _with_column(docs, "token_ids", "decoded", "string", lambda ids: (merges_for(tokenizer_file).decode(i or b"") for i in ids))
