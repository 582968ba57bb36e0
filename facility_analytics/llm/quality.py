"""Quality rules as a short-circuit cascade.

Every document's base facts are measured. The further rules then run one after another until one
rejects the document. A sample gives each rule's cost and share of rejections, and the rule with the
most rejections per second comes first. The order changes the running time only, never a verdict.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = re.compile(r"[#*$%&|<>]")
REPEATED_WORDS = 3
FACTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Page:
    """A text with its words (split at ASCII white space), shared by the rules."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.words = [w.decode() for w in self.text.encode().split()]


def repeated_words(words: list[str]) -> int:
    """Words inside a window of three words that occurs twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, total = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + REPEATED_WORDS - max(i, covered)
            covered = i + REPEATED_WORDS
    return total


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    return len(lines) - len(set(lines))


def base_facts(page: Page) -> tuple[int, int, int, int, int]:
    """The numbers that FACTS names."""
    return (
        len(page.words),
        sum(map(len, page.words)),
        len(SYMBOLS.findall(page.text)),
        repeated_lines(page.text),
        repeated_words(page.words),
    )


def base_failed(facts: Sequence[int]) -> bool:
    """Fewer than 50 words, or over half of them in repeated windows."""
    return facts[0] < 50 or 100 * facts[4] > 50 * facts[0]


#: A rule sees the page and its base facts and tells whether it rejects the document.
Rule = Callable[[Page, Sequence[int]], bool]


def many_symbols(page: Page, facts: Sequence[int]) -> bool:
    """More than one markup or currency sign for each eight words: tables and decorated text."""
    return 8 * facts[2] > facts[0]


def odd_word_length(page: Page, facts: Sequence[int]) -> bool:
    """Words of under 2 or over 20 characters on average."""
    return not 2 * facts[0] <= facts[1] <= 20 * facts[0]


def many_repeated_lines(page: Page, facts: Sequence[int]) -> bool:
    """Over half of the lines repeat an earlier one."""
    return 2 * facts[3] > page.text.count("\n") + 1


def shouting(page: Page, facts: Sequence[int]) -> bool:
    """Over half of the words of two letters and more are in capitals."""
    return 2 * sum(len(w) > 1 and w.isupper() for w in page.words) > facts[0]


def exclaiming(page: Page, facts: Sequence[int]) -> bool:
    """More than one exclamation mark for each two words."""
    return 2 * page.text.count("!") > facts[0]


def few_letters(page: Page, facts: Sequence[int]) -> bool:
    """Under half of the words hold a letter."""
    return 2 * sum(any(map(str.isalpha, w)) for w in page.words) < facts[0]


RULES: tuple[Rule, ...] = (many_symbols, odd_word_length, many_repeated_lines, shouting, exclaiming, few_letters)


def order_rules(texts: Sequence[str | None], rules: Sequence[Rule]) -> list[Rule]:
    """Rules by rejections per second over the sampled texts, best first."""
    pages = [Page(t) for t in texts]
    facts = [base_facts(p) for p in pages]
    passed = [(p, f) for p, f in zip(pages, facts) if not base_failed(f)]

    def gain(rule: Rule) -> float:
        start = time.perf_counter()
        rejected = sum(rule(p, f) for p, f in passed)
        return rejected / (time.perf_counter() - start + 1e-9)

    return sorted(rules, key=gain, reverse=True)


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, sampled: int = 400) -> DataFrame:
    """Base facts and verdict for every row of ``docs`` (doc_id, text).

    Null and empty texts have no words and fail the base rules. Repeated rows each get a verdict. The
    rules are ordered on ``sampled`` documents at most.
    """
    sample = docs.select("text").sample(0.05, seed=1).limit(sampled)
    ordered = order_rules([r.text for r in sample.collect()], rules)

    @F.pandas_udf(", ".join([*(f"{name} long" for name in FACTS), "base_failed boolean", "kept boolean"]))
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for page in map(Page, texts):
                facts = base_facts(page)
                failed = base_failed(facts)
                rows.append((*facts, failed, not failed and not any(rule(page, facts) for rule in ordered)))
            yield pd.DataFrame(rows, columns=[*FACTS, "base_failed", "kept"])

    return docs.select("doc_id", judged("text").alias("judged")).select("doc_id", "judged.*")
