"""SentencePiece encoding and decoding as a shortest path through a finite-state transducer.

The transducer reads a normalised text and writes piece ids. Its parts are the normaliser (``▁`` reads as
a blank, one blank goes in front), an arc for each piece at no cost, and an arc for each UTF-8 byte at cost 1.
Its states are the last piece written. A merge model joins pieces in a fixed order, so two pieces may
stand side by side only if no earlier merge would have crossed their border; the other arcs are left out.
The path of least cost through the arcs that fit an input is then exactly the merge model's encoding.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words and neighbouring pieces that a worker remembers; it starts anew when there are more.
REMEMBERED = 500_000
#: How piece files write a blank.
BLANK = "▁"


class PieceTransducer:
    """Encoder and decoder compiled from the pieces and scores of a merge (BPE) model with byte fallback."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: dict[int, int], control: set[int]):
        self.byte_ids = byte_ids
        value = {i: b for b, i in byte_ids.items()}
        pieces = [p.replace(BLANK, " ") for p in pieces]
        self.output = [
            b"" if i in control else bytes([value[i]]) if i in value else p.encode()
            for i, p in enumerate(pieces)
        ]
        self.rank = {p: -scores[i] for i, p in enumerate(pieces) if i not in control and i not in value}
        self.written = {"": b""} | {p: i.to_bytes(4, "little") for i, p in enumerate(pieces) if p in self.rank}
        #: How each piece is merged: its last merge's two parts, None for a single character.
        self.parts: dict[str, tuple[str, str] | None] = {}
        self.edges: tuple[dict, dict] = {}, {}
        for piece in sorted(self.rank, key=len):
            self._derive(piece)
        #: For each beginning of a piece the longest piece in it, and for each piece the next shorter one in it.
        self.begins, self.shorter = {}, {}
        for piece in sorted(self.parts, key=len):
            within = ""
            for end in range(1, len(piece)):
                within = self.begins.setdefault(piece[:end], within)
            self.begins[piece], self.shorter[piece] = piece, within
        if any(" " in p.lstrip(" ") or "\n" in p for p in self.parts):
            raise ValueError("pieces that go on after a blank or hold a line break are not supported")
        # A text is cut at blanks, and between a letter and a mark that follows no letter in any piece.
        marks = {p for p in self.parts if len(p) == 1 and not p.isalnum() and not p.isspace()}
        marks -= {b for p in self.parts for a, b in zip(p, p[1:]) if a.isalpha()}
        letters = f" *[^\\W\\d_]++(?=[{re.escape(''.join(sorted(marks)))}])|" if marks else ""
        self.segment = re.compile(letters + " *[^ \n]+| +|\n")
        self.beside: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, model_file: str) -> PieceTransducer:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in ids]
        return cls(
            pieces,
            [model.get_score(i) for i in ids],
            {int(pieces[i][3:-1], 16): i for i in ids if model.is_byte(i)},
            {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)},
        )

    def _derive(self, piece: str) -> None:
        """Find the last merge of a piece; pieces that other merges prevent are left out."""
        if len(piece) == 1:
            self.parts[piece] = None
            return
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in self.parts and right in self.parts and self._apart(left, right, self.rank[piece]):
                self.parts[piece] = left, right
                return

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """What stands at the piece's left (0) or right (1) edge as it grows, with the rank that ends it."""
        if (grown := self.edges[side].get(piece)) is None:
            grown, whole, ends = [], piece, math.inf
            while piece:
                grown.append((piece, ends))
                ends = self.rank.get(piece, math.inf)
                piece = (self.parts.get(piece) or ("", ""))[side]
            grown = self.edges[side][whole] = grown[::-1]
        return grown

    def _apart(self, left: str, right: str, until: float = math.inf) -> bool:
        """Whether no merge ranked before ``until`` joins something across the border of two pieces."""
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            joined = self.rank.get(x + y, math.inf)
            # Of equal merges the leftmost comes first.
            if joined < min(until, x_ends) and joined <= y_ends:
                return False
            if x_ends == y_ends == math.inf:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def path(self, text: str) -> bytes:
        """Ids along the least-cost path for one segment of a normalised text.

        Every character of a piece is a piece too, so the least cost is reached by taking byte arcs only at
        characters that are none. Elsewhere the longest arc goes first. Only one path leads to each
        place, so a place from which none goes on is not entered again.
        """
        begins, shorter, beside = self.begins, self.shorter, self.beside
        taken, closed, at, size = [""], set(), 0, len(text)
        while at < size:
            before, piece = taken[-1], None
            for end in range(at + 1, size + 1):
                if (longer := begins.get(text[at:end])) is None:
                    break
                piece = longer
            if piece is None:
                piece = text[at]
                self.written[piece] = b"".join(self.byte_ids[b].to_bytes(4, "little") for b in piece.encode())
            elif before:
                while piece:
                    if (apart := beside.get((before, piece))) is None:
                        apart = beside[before, piece] = self._apart(before, piece)
                    if apart and at + len(piece) not in closed:
                        break
                    piece = shorter[piece]
            else:
                while at + len(piece) in closed:
                    piece = shorter[piece]
            if piece:
                taken.append(piece)
                at += len(piece)
            else:
                closed.add(at)
                at -= len(taken.pop())
        return b"".join(map(self.written.__getitem__, taken))

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        segments = self.segment.findall(" " + text.replace(BLANK, " "))
        for memory in (self.known, self.beside):
            if len(memory) > REMEMBERED:
                memory.clear()
        for segment in set(segments).difference(self.known):
            self.known[segment] = self.path(segment)
        return b"".join(map(self.known.__getitem__, segments))

    def decode(self, ids: bytes) -> str:
        text = b"".join(map(self.output.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=1)
def transducer_for(model_file: str) -> PieceTransducer:
    """One transducer per worker process, so that its later tasks know the words of its earlier ones."""
    return PieceTransducer.from_file(model_file)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` (with a column text) and its ``piece_ids``; null texts have none."""

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        transducer = transducer_for(model_file)
        return pd.Series([transducer.encode(t or "") for t in texts], dtype=object)

    return docs.withColumn("piece_ids", encoded("text"))


def decode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` (with a column piece_ids) and its ``decoded`` text."""

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        transducer = transducer_for(model_file)
        return pd.Series([transducer.decode(i or b"") for i in ids], dtype=object)

    return docs.withColumn("decoded", decoded("piece_ids"))
