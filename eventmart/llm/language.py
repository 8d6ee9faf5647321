"""Language identification by rank-order profiles of character n-grams.

Each language is known by its most frequent one- to three-letter sequences in order of frequency. A
document's own most frequent sequences are compared with every profile: each counts by how many
places its rank is out, or by the full profile length if the language lacks it.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.text import map_slices

UNKNOWN = "und"
_SPACE = 32


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages in order of name, all their n-grams in order, and each one's rank by language."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    length: int

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language at the least distance and how clearly it leads, from 0 to 1."""
        values, counts = np.unique(letter_grams(text), return_counts=True)
        if not len(values) or not self.languages:
            return UNKNOWN, 0.0
        own = values[np.lexsort((values, -counts))[:self.length]]
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == own, self.ranks[:, at], -1)
        out = np.where(ranks < 0, self.length, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(np.argmin(out))
        rest = np.delete(out, best)
        other = rest.min() if len(rest) else len(own) * self.length
        return self.languages[best], float((other - out[best]) / other) if other else 0.0


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether a code point is a letter or a mark that belongs to one."""
    return np.array([unicodedata.category(chr(i))[0] in "LM" for i in range(0x110000)])


def letter_grams(text: str | None) -> np.ndarray:
    """All sequences of one to three letters within words as numbers; a word's ends count as a space."""
    points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), "<u4")
    points = np.where(_letters()[points], points, _SPACE).astype(np.uint64)
    points = points[np.append(True, (points[1:] != _SPACE) | (points[:-1] != _SPACE))]
    if len(points) < 3:
        return np.empty(0, np.uint64)
    shift = np.uint64(21)
    pairs = (points[:-1] << shift) | points[1:]
    triples = (pairs[:-1] << shift) | points[2:]
    return np.concatenate([points[points != _SPACE], pairs, triples[points[1:-1] != _SPACE]])


def learn_profiles(docs: DataFrame, length: int = 400, sample_rows: int = 3_000) -> LanguageProfiles:
    """Profiles of each non-null ``lang`` in ``docs`` from about ``sample_rows`` documents of it at most.

    The documents are chosen by a hash of the id. Null and empty texts add nothing.
    """
    known = docs.filter(F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    shares = known.groupBy("lang").agg(F.least(F.lit(1.0), sample_rows / F.count("*")).alias("share"))
    sample = known.join(shares, "lang").filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000
    )

    def count(part: pa.RecordBatch) -> dict:
        by_language: dict[str, list] = {}
        for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
            by_language.setdefault(lang, []).append(letter_grams(text))
        out = {"lang": [], "gram": [], "n": []}
        for lang, found in by_language.items():
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            out["lang"] += [lang] * len(values)
            out["gram"] += values.astype(np.int64).tolist()
            out["n"] += counts.tolist()
        return out

    counts = map_slices(sample.select("lang", "text"), count, "lang string, gram long, n long").groupBy(
        "lang", "gram"
    ).agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(by_count)).filter(F.col("rank") <= length).collect()
    languages = tuple(sorted({row["lang"] for row in top}))
    grams = np.array(sorted({row["gram"] for row in top}), np.int64)
    ranks = np.full((len(languages), len(grams)), -1, np.int32)
    for row in top:
        ranks[languages.index(row["lang"]), np.searchsorted(grams, row["gram"])] = row["rank"] - 1
    return LanguageProfiles(languages, grams.astype(np.uint64), ranks, length)


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row.

    Texts that are null or hold no letter get ``und`` and score 0. Equal distances go to the
    language whose name comes first.
    """

    def work(part: pa.RecordBatch) -> dict:
        found = [profiles.predict(text) for text in part.column("text").to_pylist()]
        return {"doc_id": part.column("doc_id"), "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

    return map_slices(docs.select("doc_id", "text"), work, "doc_id long, lang_pred string, score double")
