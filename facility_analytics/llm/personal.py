"""Personal data in texts: fixed patterns, and a skip-chain random field for what they miss.

The patterns find e-mail and IP addresses, card and phone numbers. The field then labels every other
number and handle of the document. Its nodes are those candidates and the found spans; neighbours in
the text are linked, and so are distant ones that repeat: the same handle, or numbers that share their
last seven or first eight digits. Each repeat is linked to the found span that it leads back to, so a
value that occurs n times has n links, and no number of repeats outweighs the found span. Loopy message
passing spreads the labels along the links: a phone number written without its country code is found,
however often, if it stands in full elsewhere.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facility_analytics.llm.memory import give_back

KINDS = ("email", "ip", "card", "phone")
#: Labels of the field: no personal data, then the kinds.
OTHER = 0

LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: All that can belong to an address or number of digits.
DIGITS = re.compile(r"[0-9+][0-9+().\x20-]+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"[(+]?[0-9](?:[().\x20-]{0,2}[0-9])+")
HANDLE = re.compile(r"[A-Za-z0-9._%+-]+")

#: Log potentials. A found span keeps its label; a candidate leans to OTHER by as much as one link
#: to a certain span outweighs, and less so than a repeat.
CERTAIN, LEAN, NEIGHBOUR, REPEAT = np.inf, 1.5, 0.1, 4.0
ROUNDS = 8

Span = tuple[int, int, int]  # kind (index of KINDS), start, end


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and then start; linear in the text's length."""
    emails, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            emails.append((0, start, done))
        at = text.find("@", max(at + 1, done))
    ips, cards, phones = [], [], []
    for run in DIGITS.finditer(text):
        area = run.span()
        for m in IP.finditer(text, *area):
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                ips.append((1, *m.span()))
        for m in CARD.finditer(text, *area):
            if m.end() - m.start() >= 16 and 16 <= len(d := digits_of(m[0])) <= 19 and luhn(d):
                cards.append((2, *m.span()))
        for m in PHONE.finditer(text, *area):
            if 8 <= len(digits_of(m[0])) <= 15:
                phones.append((3, *m.span()))
    return emails + ips + cards + phones


def _candidates(text: str, found: list[Span]) -> list[tuple[int, int]]:
    """Numbers of seven digits and more, and handles of found addresses, outside the found spans."""
    spots = [m.span() for run in DIGITS.finditer(text) for m in NUMBER.finditer(text, max(run.start() - 1, 0), run.end())]
    spots = [(a, b) for a, b in spots if b - a >= 7 and 7 <= len(digits_of(text[a:b])) <= 19]
    handles = {text[a:b].partition("@")[0].lower() for kind, a, b in found if kind == 0}
    handles = {h for h in handles if len(h) >= 4 and not h.isalpha()}
    if handles:
        spots += [(m.start(), m.start() + len(h)) for m in HANDLE.finditer(text) if (h := m[0].rstrip(".").lower()) in handles]
    free, taken, done = [], sorted((a, b) for _, a, b in found), 0
    i = 0
    for a, b in sorted(set(spots)):
        while i < len(taken) and taken[i][1] <= a:
            i += 1
        if a >= done and (i == len(taken) or taken[i][0] >= b):
            free.append((a, b))
            done = b
    return free


def _keys(value: str, kind: int | None) -> list[str]:
    """What a repeat of the value shares with it."""
    if kind == 0 or not value[-1:].isdigit() or re.search("[A-Za-z]", value):
        return ["@" + value.partition("@")[0].lower()]
    digits = digits_of(value)
    return ["." + digits] if kind == 1 else ["<" + digits[-7:]] + [">" + digits[:8]] * (len(digits) >= 12)


def _sources(keys: list[list[str]], certain: list[int]) -> dict[str, int]:
    """The certain node that each key leads back to, over any number of repeats; ``keys`` are the nodes' keys."""
    holders = defaultdict(list)
    for i, own in enumerate(keys):
        for key in own:
            holders[key].append(i)
    sources, queue = {}, [(i, i) for i in certain]
    for i, source in queue:
        for key in keys[i]:
            if key not in sources:
                sources[key] = source
                queue += [(j, source) for j in holders[key]]
    return sources


def label_nodes(unary: np.ndarray, links: list[tuple[int, int, float]]) -> np.ndarray:
    """Most likely label of each node by loopy max-product passing; a link rewards equal labels.

    ``unary`` holds log potentials (nodes x labels), ``links`` (node, node, reward).
    """
    if not links:
        return unary.argmax(axis=1)
    a, b, reward = (np.array(x) for x in zip(*links))
    source, target, reward = np.r_[a, b], np.r_[b, a], np.r_[reward, reward][:, None]
    back = np.r_[np.arange(len(a)) + len(a), np.arange(len(a))]
    message = np.zeros((len(source), unary.shape[1]))
    for _ in range(ROUNDS):
        belief = unary.copy()
        np.add.at(belief, target, message)
        sent = belief[source] - message[back]
        message = np.maximum(sent + reward, sent.max(axis=1, keepdims=True))
        message -= message.max(axis=1, keepdims=True)
    belief = unary.copy()
    np.add.at(belief, target, message)
    return belief.argmax(axis=1)


def all_spans(text: str, found: list[Span]) -> list[Span]:
    """The found spans and those that the random field adds, by kind and then start."""
    free = _candidates(text, found) if found else []
    if not free:
        return found
    nodes = sorted([(a, b, kind) for kind, a, b in found] + [(a, b, None) for a, b in free], key=lambda n: n[:2])
    unary = np.zeros((len(nodes), len(KINDS) + 1))
    links = [(i, i + 1, NEIGHBOUR) for i in range(len(nodes) - 1)]
    keys = [_keys(text[a:b], kind) for a, b, kind in nodes]
    sources = _sources(keys, [i for i, (_, _, kind) in enumerate(nodes) if kind is not None])
    for i, (_, _, kind) in enumerate(nodes):
        if kind is None:
            unary[i, OTHER] = LEAN
            links += [(sources[key], i, REPEAT) for key in keys[i] if key in sources]
        else:
            unary[i, np.arange(len(KINDS) + 1) != kind + 1] = -CERTAIN
    labels = label_nodes(unary, links)
    added = [(int(k) - 1, a, b) for (a, b, kind), k in zip(nodes, labels) if kind is None and k != OTHER]
    return sorted(found + added)


def written(spans: list[Span]) -> str:
    """Spans as kind:start:end, joined by commas; positions count code points."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans count once."""
    parts, done = [], 0
    for start, end, kind in sorted((start, -end, kind) for kind, start, end in spans):
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, -end)
    return "".join(parts) + text[done:]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` (with a column text) and ``found``: counts per kind, base_sha256, spans and masked text.

    The counts and the SHA-256 are of the spans that the fixed patterns find. Null texts count as
    empty, and stay null when masked.
    """
    counts = ", ".join(f"n_{kind}: long" for kind in KINDS)

    @F.pandas_udf(f"struct<{counts}, base_sha256: string, spans: string, masked: string>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                base = base_spans(text or "")
                spans = all_spans(text or "", base)
                kinds = [kind for kind, _, _ in base]
                digest = hashlib.sha256(written(base).encode()).hexdigest()
                rows.append((*map(kinds.count, range(4)), digest, written(spans), masked(text, spans) if spans else text))
            yield pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "masked"])
            give_back()

    return docs.withColumn("found", found("text"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind, and ``n_chars`` counted anew if there."""
    rest = {"n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    found = find_personal_data(docs.select("text", F.struct(*docs.columns).alias("row")))
    kept = [F.col("found.masked").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return found.select(*kept).withColumns(rest)
