"""Toxicity scores from a classifier of words that ignores which group a text speaks about.

A plain classifier learns that texts naming a group are more often toxic and then flags neutral
mentions. Here every training text that names a group has a counterfactual twin in which the name
is swapped for that of another group, and training penalises the squared difference between the two
scores. Insults keep their weight; names of groups lose theirs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.text import map_slices

# Terms of one line name groups of the same kind and are swapped for each other.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "natives"),
    ("disabled", "healthy"),
)

_LETTERS = re.compile(r"[^\W\d_]+")
_NO_TERMS = frozenset()  # one for all words without a term


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the presence of words and word beginnings, and a constant; a few kilobytes."""

    weights: dict[str, float]
    constant: float


class _KnownTerms(dict):
    """Word -> those of its terms that are in a vocabulary, remembered within a bound."""

    LIMIT = 200_000

    def __init__(self, vocabulary):
        super().__init__()
        self._vocabulary = frozenset(vocabulary)
        self._single = self._vocabulary | {term[:-1] for term in vocabulary if term.endswith("**")}

    def __missing__(self, word: str) -> frozenset[str]:
        if len(self) >= self.LIMIT:
            self.clear()
        found = self[word] = self._single.intersection(_word_terms(word)) or _NO_TERMS
        return found

    def of(self, text: str | None) -> list[str]:
        found = _with_repeated(chain.from_iterable(map(self.__getitem__, _distinct_words(text))))
        return sorted(self._vocabulary.intersection(found))


def _sigmoid(value):
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def _word_terms(word: str) -> list[str]:
    """The word and, marked by a star, its beginnings: insults are often inflected or compounded."""
    return [word, *(f"{word[:length]}*" for length in range(4, min(len(word), 8) + 1))]


def _distinct_words(text: str | None) -> set[str]:
    return set(_LETTERS.findall((text or "").lower()))


def _with_repeated(terms: Iterable[str]) -> list[str]:
    """The distinct terms; two stars mark a beginning that three or more different words share."""
    counts = Counter(terms)
    return [*counts, *(f"{term}*" for term, n in counts.items() if n >= 3 and term.endswith("*"))]


def _terms(text: str | None) -> list[str]:
    return _with_repeated(term for word in _distinct_words(text) for term in _word_terms(word))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    sample_rows: int = 20_000,
    max_terms: int = 300,
    fairness: float = 10.0,
) -> ToxicityModel:
    """Learn from ``docs`` whose ``doc_id`` has a 0/1 ``toxic`` value in ``labels``.

    About ``sample_rows`` labelled documents, chosen by a hash of the id, are used at most, copies
    of a text once. Words count only if one in 200 of these has them and their presence depends on
    the label (chi-square of 20 or more), and at most ``max_terms`` of them, the most dependent first. A document with several labels is toxic
    if any says so; null labels and labels without a document are left out. Without labelled
    documents every score is 0.5; with one class only, all scores are close to that class.
    """
    truth = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    total = truth.count()
    share = min(1.0, sample_rows / max(total, 1))
    chosen = truth.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = (
        docs.select("doc_id", "text").join(chosen, "doc_id")
        .select("text", F.col("toxic").cast("int"), F.xxhash64("text").alias("copy"))
        .dropDuplicates(["copy", "toxic"]).select("text", "toxic")
    )

    identities = {term: group for group in identity_terms for term in group}

    def count(part: pa.RecordBatch) -> dict:
        seen, toxic = Counter(), Counter()
        for text, label in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
            found = [*_terms(text), ""]
            seen.update(found)
            if label:
                toxic.update(found)
        return {"term": list(seen), "n": list(seen.values()), "toxic": [toxic[term] for term in seen]}

    counts = map_slices(sample, count, "term string, n long, toxic long").groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    everything = counts.filter(F.col("term") == "").first()
    if everything is None:
        return ToxicityModel({}, 0.0)
    n, toxic = everything["n"], everything["toxic"]
    expected = F.col("n") * toxic / n
    dependence = F.pow(F.col("toxic") - expected, 2) / (expected * (1 - F.col("n") / n) * (1 - toxic / n) + 1e-9)
    common = F.col("n") >= max(5, n / 200)
    picked = (
        counts.filter((F.col("term") != "") & common & (dependence >= 20))
        .orderBy(dependence.desc(), "term").limit(max_terms).select("term").collect()
    )
    vocabulary = sorted({row["term"] for row in picked} | identities.keys())

    def features(part: pa.RecordBatch) -> dict:
        place, known = {term: i for i, term in enumerate(vocabulary)}, _KnownTerms(vocabulary)
        found = [[place[term] for term in known.of(text)] for text in part.column("text").to_pylist()]
        return {"terms": found, "toxic": part.column("toxic")}

    # Texts reduced to the same few words need one row with a count.
    rows = map_slices(sample, features, "terms array<int>, toxic int").groupBy("terms", "toxic").count().collect()
    return _train(vocabulary, identities, rows, fairness)


def _train(vocabulary: list[str], identities: dict, rows: list, fairness: float) -> ToxicityModel:
    place = {term: i for i, term in enumerate(vocabulary)}
    rows = sorted(rows, key=lambda row: (row["terms"], row["toxic"]))
    x = np.zeros((len(rows), len(vocabulary)))
    twins = []  # difference between a text's features and those of its counterfactual
    for i, row in enumerate(rows):
        x[i, row["terms"]] = 1
        for term in (vocabulary[t] for t in row["terms"]):
            for other in identities.get(term, ()):
                if other != term and place[other] not in row["terms"]:
                    change = np.zeros(len(vocabulary))
                    change[place[term]], change[place[other]] = 1, -1
                    twins.append(change * np.sqrt(row["count"]))
    y = np.array([row["toxic"] for row in rows], float)
    count = np.array([row["count"] for row in rows], float)
    total = count.sum()
    ridge = np.eye(len(vocabulary)) * 1.0
    if twins:
        swaps = np.array(twins)
        ridge += fairness * swaps.T @ swaps
    weights, constant = np.zeros(len(vocabulary)), float(np.log((count @ y + 0.5) / (total - count @ y + 0.5)))
    for _ in range(25):  # Newton's method; the penalties are quadratic
        score = _sigmoid(x @ weights + constant)
        spread = count * np.maximum(score * (1 - score), 1e-6)
        inner = np.block([
            [x.T @ (x * spread[:, None]) + ridge, (x.T @ spread)[:, None]],
            [(spread @ x)[None, :], np.array([[spread.sum() + 1e-6]])],
        ])
        slope = np.append(x.T @ (count * (score - y)) + ridge @ weights, count @ (score - y))
        step = np.linalg.solve(inner, slope)
        weights, constant = weights - step[:-1], constant - step[-1]
        if np.abs(step).max() < 1e-8:
            break
    return ToxicityModel({t: float(w) for t, w in zip(vocabulary, weights) if abs(w) > 1e-9}, float(constant))


def toxicity_score(model: ToxicityModel) -> Callable[[str], Column]:
    """A function for a text column: the score from 0 to 1, higher if likelier toxic; null is empty."""
    known = _KnownTerms(model.weights)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        totals = [sum(map(model.weights.__getitem__, known.of(text))) for text in texts]
        return pd.Series(_sigmoid(model.constant + np.array(totals, float)))

    return score
