"""Toxicity by a weighted finite-state grammar over clauses.

Small transducers recognise negation, reported speech and a person addressed; each holds until its
clause ends. Composed, they form one transducer whose state tells how an insult or a threat is meant,
so that it is scored by its clause and not as an isolated word. The insults are word beginnings that
labelled documents teach, with their log odds as weights. A logistic curve over the scores by kind of
clause, fitted on other labelled documents, gives the final score.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facility_analytics.llm.memory import giving_back

# Function words of English, German, French and Spanish that change how a clause is meant.
NEGATION = frozenset("not never no don't isn't aren't nicht nie kein keine pas jamais nunca jamás".split())
REPORTED = frozenset("said says called quoted wrote sagte schrieb nannte dit disait écrit dijo dice escribió".split())
ADDRESSED = frozenset("you your you're du dich dir dein ihr euch tu toi te ton vous tú ti usted vosotros".split())
THREATS = frozenset("kill hurt destroy beat töten umbringen schlagen tuer frapper détruire matar golpear destruir".split())
CLAUSE_ENDS = ".!?;:"

#: How a matched clause is meant; the first that holds counts.
MEANT = ("negated", "reported", "addressed", "plain")
#: Lengths of the word beginnings that can be insults.
SHORTEST, LONGEST = 4, 8
#: Share of toxic documents that must hold a beginning, and its least log odds, less two standard errors.
LEAST_SHARE, LEAST_ODDS = 0.01, 1.0
THREAT_WEIGHT = 2.0
REMEMBERED = 400_000


def compose(holds: Mapping[str, str]) -> dict[tuple[frozenset, str], tuple[frozenset, str | None]]:
    """One transducer from parts that each start at a symbol and end with the clause.

    ``holds`` maps a symbol to what it says of its clause. Arcs map (state, symbol) to the next state
    and, for insults, how they are meant.
    """
    arcs, waiting = {}, [frozenset()]
    while waiting:
        state = waiting.pop()
        if (state, "end") in arcs:
            continue
        arcs[state, "end"] = frozenset(), None
        arcs[state, "insult"] = state, next(m for m in MEANT if m in state or m == "plain")
        for symbol, meant in holds.items():
            arcs[state, symbol] = state | {meant}, None
            waiting.append(state | {meant})
    return arcs


ARCS = compose({"not": "negated", "said": "reported", "you": "addressed"})


class _Words(dict):
    """Symbols and weights of each word seen, worked out once."""

    def __init__(self, terms: Mapping[str, float]):
        self.terms = terms

    def __missing__(self, word: str) -> tuple:
        bare = word.strip(".,!?;:*#$%&|<>()[]\"'“”«»¡¿")
        symbols = [(s, 0.0, bare) for s, of in (("not", NEGATION), ("said", REPORTED), ("you", ADDRESSED)) if bare in of]
        weight = max((self.terms.get(bare[:n], 0.0) for n in range(SHORTEST, LONGEST + 1)), default=0.0)
        if weight or bare in THREATS:
            symbols.append(("insult", weight or THREAT_WEIGHT, bare))
        if word[-1] in CLAUSE_ENDS:
            symbols.append(("end", 0.0, bare))
        self[word] = found = tuple(symbols)
        return found


@dataclass(frozen=True)
class Grammar:
    """Weights of word beginnings, and of the features that ``features`` gives."""

    terms: dict[str, float]
    weights: tuple[float, ...]

    def features(self, text: str | None, words: _Words) -> list[float]:
        """1, the summed weight by kind of clause (as a logarithm), and the mean weight of a word.

        A word that is repeated in the same kind of clause counts once.
        """
        parts = (text or "").lower().split()
        score, state, seen = dict.fromkeys(MEANT, 0.0), frozenset(), set()
        for symbol, weight, word in chain.from_iterable(map(words.__getitem__, parts)):
            state, meant = ARCS[state, symbol]
            if meant and (word, meant) not in seen:
                seen.add((word, meant))
                score[meant] += weight
        total = sum(score.values())
        return [1.0, *map(math.log1p, score.values()), math.log1p(total), math.log1p(100 * total / max(len(parts), 20))]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ np.array(self.weights), -30, 30)))


def fit_curve(features: np.ndarray, labels: np.ndarray, ridge: float = 0.01) -> tuple[float, ...]:
    """Weights of a logistic regression, by Newton's steps."""
    weights = np.zeros(features.shape[1])
    penalty = ridge * np.eye(len(weights))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - p) - penalty @ weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + penalty
        weights = weights + np.linalg.solve(curve, slope)
    return tuple(weights.tolist())


def _feature_column(grammar: Grammar):
    @F.pandas_udf("array<double>")
    @giving_back
    def features(texts: pd.Series) -> pd.Series:
        words, out = _Words(grammar.terms), []
        for text in texts:
            if len(words) > REMEMBERED:
                words = _Words(grammar.terms)
            out.append(grammar.features(text, words))
        return pd.Series(out, dtype=object)

    return features


def learn(docs: DataFrame, labels: DataFrame, toxic: int = 4000, clean: int = 8000) -> Grammar:
    """Grammar from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    At most ``toxic`` and ``clean`` documents of either label are used, chosen by hash: two thirds
    teach the word beginnings, the rest the curve. Without documents of both labels every score is 0.
    """
    order = F.xxhash64("doc_id", F.lit("order"))
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    some = [known.where(F.col("label") == y).orderBy(order).limit(n) for y, n in ((1, toxic), (0, clean))]
    # At most toxic + clean rows of two numbers.
    sample = docs.select("doc_id", "text").join(F.broadcast(some[0].union(some[1])), "doc_id")
    sample = sample.select("text", "label", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("teaches"))
    sample = sample.where("text is not null").dropDuplicates(["text"]).checkpoint()

    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{M}']+"))
    starts = F.transform(
        F.filter(words, lambda w: F.char_length(w) >= SHORTEST),
        lambda w: F.transform(F.sequence(F.lit(SHORTEST), F.least(F.char_length(w), F.lit(LONGEST))), lambda n: F.substr(w, F.lit(1), n)),
    )
    teaching = sample.where("teaches")
    n = {r.label: r["count"] for r in teaching.groupBy("label").count().collect()}
    if not n.get(0) or not n.get(1):
        return Grammar({}, (-30.0,) + (0.0,) * (len(MEANT) + 2))
    found = teaching.select("label", F.explode(F.array_distinct(F.flatten(starts))).alias("term"))
    found = found.groupBy("term").agg(F.sum("label").alias("t"), F.count("*").alias("n"))
    toxic_n, clean_n = F.col("t") + 0.5, F.col("n") - F.col("t") + 0.5
    odds = F.log(toxic_n / (n[1] + 1) / (clean_n / (n[0] + 1))) - 2 * F.sqrt(1 / toxic_n + 1 / clean_n)
    found = found.select("term", "t", odds.alias("odds")).where((F.col("t") >= max(2, LEAST_SHARE * n[1])) & (F.col("odds") >= LEAST_ODDS))
    # A beginning in at least one of a hundred toxic documents: the table is bounded by their length.
    terms = {r.term: r.odds for r in found.collect()}

    rows = sample.where("not teaches").select("label", _feature_column(Grammar(terms, ()))("text").alias("x")).collect()
    if len({r.label for r in rows}) < 2:
        rows = teaching.select("label", _feature_column(Grammar(terms, ()))("text").alias("x")).collect()
    return Grammar(terms, fit_curve(np.array([r.x for r in rows]), np.array([r.label for r in rows], float)))


def score(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1; null texts score as empty ones."""

    @F.pandas_udf("double")
    @giving_back
    def scored(texts: pd.Series) -> pd.Series:
        words, out = _Words(grammar.terms), []
        for text in texts:
            if len(words) > REMEMBERED:
                words = _Words(grammar.terms)
            out.append(grammar.features(text, words))
        return pd.Series(grammar.scores(np.array(out).reshape(len(out), -1)) if out else [], dtype="float64")

    return docs.withColumn("toxicity", scored("text"))
