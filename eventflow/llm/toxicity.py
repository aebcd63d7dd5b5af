"""Scoring texts for toxicity by weak supervision.

Words, word beginnings and a few patterns whose presence goes with toxic
labels become voters: each votes that a text is toxic, or abstains.  A
generative model of the votes estimates how often each voter fires on toxic
and on clean texts, and how far voters repeat each other; a voter's say is
divided among those it goes along with.  Given labels only count as one voter.  Its posterior labels
train a linear classifier over many more features, which scores every text.

The model is fitted on a bounded sample of labelled rows (``Settings``); the
scores cover all rows and whole texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Container, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Patterns that count as features, by name.
PATTERNS = {
    "*shouting": re.compile(r"(?:\b[^\W\d_a-zà-ÿ]{4,}\b\W+){3}"),
    "*bangs": re.compile(r"!{2,}"),
    "*masked": re.compile(r"\b[^\W\d_]+[*#@$%]+[^\W\d_]+\b"),
}
#: Lengths of the word beginnings that count as features.
BEGINNINGS = (4, 5, 6, 7)
#: Tokens whose features a worker keeps; beyond it, it starts anew.
KEPT_TOKENS = 300_000
#: Texts whose features are held as Python strings at a time.
AT_ONCE = 500
EDGES = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())


@dataclass(frozen=True)
class Settings:
    toxic_rows: int = 4000  # labelled rows of each class used to fit, at most
    clean_rows: int = 12_000
    voters: int = 60
    features: int = 600
    least_texts: int = 5  # sampled toxic texts that must hold a feature


def word_features(token: str) -> list[str]:
    word = token.strip(EDGES).lower()
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)] if word else []


def counted(text: str, features: Callable[[str], Iterable[str]], names: Container[str] | None = None) -> set[str]:
    """The features of ``text``; a word beginning that occurs again is one more feature, marked by a plus."""
    counts: Counter[str] = Counter()
    for token, n in Counter(text.split()).items():
        for feature in features(token):
            counts[feature] += n
    found = {f for f in counts if names is None or f in names}
    found |= {f + "+" for f, n in counts.items() if n > 1 and f[-1] == "-" and (names is None or f + "+" in names)}
    return found | {n for n, p in PATTERNS.items() if (names is None or n in names) and p.search(text)}


def features_of(text: Column) -> Column:
    """The features (array<string>) that ``text`` holds."""

    @F.arrow_udf("array<string>")
    def run(texts: pa.Array) -> pa.Array:
        return found_features(texts)

    return run(text)


def found_features(texts: pa.Array) -> pa.ListArray:
    kind = pa.list_(pa.string())
    parts = (texts[at:at + AT_ONCE].to_pylist() for at in range(0, len(texts), AT_ONCE))
    return pa.concat_arrays([pa.array([], kind), *(pa.array([sorted(counted(t or "", word_features)) for t in part], kind) for part in parts)])


class Model:
    """Weights of features, and the bias."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self._tokens: dict[str, tuple[str, ...]] = {}

    def _known(self, token: str) -> tuple[str, ...]:
        hits = self._tokens.get(token)
        if hits is None:
            hits = tuple(f for f in word_features(token) if f in self.weights or f + "+" in self.weights)
            self._tokens[token] = hits
        return hits

    def score(self, text: str | None) -> float:
        if len(self._tokens) > KEPT_TOKENS:
            self._tokens.clear()
        found = counted(text or "", self._known, self.weights)
        return 1 / (1 + math.exp(-self.bias - sum(self.weights[f] for f in sorted(found))))

    def column(self, text: Column) -> Column:
        """The score of ``text``, 0 to 1; a null text counts as empty."""

        @F.arrow_udf("double")
        def run(texts: pa.Array) -> pa.Array:
            return pa.array([self.score(t) for t in texts.to_pylist()], pa.float64())

        return run(text)


def choose_voters(x: np.ndarray, toxic: np.ndarray, settings: Settings) -> list[int]:
    """Features that together mark most toxic rows, each adding rows that those before it miss."""
    chosen, open_rows = [], np.ones(len(x), bool)
    while len(chosen) < settings.voters:
        gain = toxic[open_rows] @ x[open_rows] - (1 - toxic[open_rows]) @ x[open_rows]
        best = int(np.argmax(gain))
        if gain[best] < settings.least_texts:
            break
        chosen.append(best)
        open_rows &= x[:, best] == 0
    return chosen


def label_model(votes: np.ndarray, given: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior chance that each row is toxic, from 0/1 ``votes`` and its ``given`` label.

    Expectation-maximization over how often each voter fires on either class.
    The given label is one more voter, which is mostly but not always right.
    Voters' correlations within a class, estimated in each round, set how much
    of a say each has.
    """
    posterior = np.where(given == 1, 0.99, 0.01)
    for _ in range(rounds):
        rates, together = [], np.eye(votes.shape[1])
        for p in (posterior, 1 - posterior):
            rate = np.clip((p @ votes + 0.1) / (p.sum() + 1), 1e-5, 1 - 1e-5)
            centred = (votes - rate) * np.sqrt(p)[:, None]
            spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
            together = np.maximum(together, np.clip(centred.T @ centred / np.outer(spread, spread), 0, 1))
            rates.append(rate)
        say = 1 / (together**2).sum(axis=1)
        right = np.clip((posterior @ given + (1 - posterior) @ (1 - given)) / len(given), 0.8, 0.98)
        prior = np.clip(posterior.mean(), 0.001, 0.999)
        fires, silent = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        odds = np.log(prior / (1 - prior)) + votes @ (say * fires) + (1 - votes) @ (say * silent)
        odds += (2 * given - 1) * np.log(right / (1 - right))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def linear_classifier(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression of chances ``y`` on ``x`` by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-5:
            break
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Model:
    """A model fitted on ``docs`` (``doc_id``, ``text``) that have a label (``doc_id``, ``toxic``: 0 or 1).

    Uses the labels with the smallest hashes of each class, up to the settings'
    numbers.  A document with several labels is toxic if one says so; other
    values of ``toxic`` are left out.  Without toxic or without clean rows, all
    texts score about 0 or 1.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    some = lambda value, most: known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    chosen = F.broadcast(some(1, settings.toxic_rows).union(some(0, settings.clean_rows)))  # at most as many rows as the settings say
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("toxic", features_of(F.col("text")).alias("features")).persist()
    totals = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not totals.get(1) or not totals.get(0):
        sample.unpersist()
        return Model({}, -50.0 if not totals.get(1) else 50.0)
    n_with = lambda value: F.count_if(F.col("toxic") == value)
    counts = sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(n_with(1).alias("toxic"), n_with(0).alias("clean"))
    # How sure it is that toxic texts hold the feature more often: log odds by their standard error.
    odds = F.log((F.col("toxic") + 0.5) / (totals[1] + 1)) - F.log((F.col("clean") + 0.5) / (totals[0] + 1))
    sure = odds / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    best = counts.where((F.col("toxic") >= settings.least_texts) & (odds > 1.5)).orderBy(sure.desc(), "feature").limit(settings.features)
    names = [r["feature"] for r in best.collect()]
    index = F.array_intersect("features", F.array(*map(F.lit, names)))
    held, toxic = zip(*sample.select(index, "toxic").collect())
    sample.unpersist()
    if not names:
        return Model({}, -50.0)
    at = {f: i for i, f in enumerate(names)}
    x = np.zeros((len(held), len(names)))
    for row, found in enumerate(held):
        x[row, [at[f] for f in found]] = 1
    toxic = np.array(toxic)
    posterior = label_model(x[:, choose_voters(x, toxic, settings)], toxic)
    weights, bias = linear_classifier(x, posterior)
    return Model(dict(zip(names, weights.tolist())), bias)
