"""Log-probabilities of whole documents under a recurrent language model and under word counts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.recurrent import END, OTHER, RecurrentModel
from eventmart.llm.text import hash_words, keyed_documents, slices
from eventmart.session import materialize

# The most frequent words, so many at most, travel to all tasks (16 bytes each); the others are joined.
SENT_WORDS = 500_000
GATHERED = 4_000_000
# Each task trains a copy of the model, for which it needs enough texts.
TASK_DOCUMENTS = 600
# Texts are dealt to so many rounds. Copies are averaged after each.
ROUNDS = 2

_SCORED = """doc_id long, row_key long, n_tokens long, known long, counts double, words double, others long,
    model double, rare array<long>"""


def _hashes(text: str | None) -> np.ndarray:
    return hash_words((text or "").encode().lower().split()).astype(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and its ``count`` over all texts; letters A-Z count as a-z."""

    def emit(parts: list[np.ndarray]) -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts.astype(np.int64))], names=["word", "count"])

    def count(batches):
        parts, size = [], 0
        for part in slices(batches):
            for text in part.column("text").to_pylist():
                parts.append(_hashes(text))
                size += len(parts[-1])
            if size > GATHERED:
                yield emit(parts)
                parts, size = [], 0
        if parts:
            yield emit(parts)

    return docs.select("text").mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: int) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def _train(model: RecurrentModel, training: DataFrame, texts: int, ids: Callable[[np.ndarray], np.ndarray]) -> None:
    """Fit the model to all texts: in each round every task trains a copy on its share, and the copies are averaged."""
    context = training.sparkSession.sparkContext
    rounds = ROUNDS if texts > ROUNDS * TASK_DOCUMENTS else 1
    for turn in range(rounds if texts else 0):
        mine = F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds)) == turn
        shares = training.filter(mine).select("text").coalesce(max(1, texts // rounds // TASK_DOCUMENTS))
        start = context.broadcast((model, model.learnt()))

        def learn(batches):
            model, learnt = start.value
            model.resume(learnt)
            parts, size, total = [], 0, 0
            for part in slices(batches):
                for text in part.column("text").to_pylist():
                    parts.append(ids(_hashes(text)))
                    size += len(parts[-1])
                if size > GATHERED:
                    model.train(parts)
                    parts, size, total = [], 0, total + size
            if parts:
                model.train(parts)
            total += size
            if total:
                yield pa.RecordBatch.from_pydict({"tokens": [total], "learnt": [(model.learnt() * total).tobytes()]})

        found = shares.mapInArrow(learn, "tokens long, learnt binary").rdd.map(
            lambda row: (row["tokens"], np.frombuffer(row["learnt"]))
        ).treeReduce(lambda one, other: (one[0] + other[0], one[1] + other[1]))
        model.resume(found[1] / found[0])


def _most_frequent(counted: DataFrame, most: int) -> DataFrame:
    """The words from the least count on that ``most`` words at most reach, by the size of the counts."""
    size = F.floor(F.log2("count") * 16)
    left, least = most, None
    for row in counted.groupBy(size.alias("size")).agg(F.count("*").alias("n"), F.min("count").alias("least")).orderBy(F.desc("size")).collect():
        left -= row["n"]
        if left < 0:
            break
        least = row["least"]
    return counted.filter(F.col("count") >= least) if least else counted.limit(0)


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for every row.

    Tokens are the words between ASCII white space and one end; null texts have just the end. The base
    score is that of independent words with counts from all of ``training``, plus one. ``score`` is the
    recurrent model's, whose vocabulary are the most frequent words; another word has the probability
    of its kind times that of its count among them. The model is fitted to all of ``training``.
    Repeated rows have equal results.
    """
    counted = materialize(count_words(training), "word-counts")
    texts = training.count()
    totals = counted.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    tokens, different = totals["n"] + texts, totals["v"] + (texts > 0)
    model = RecurrentModel()
    top = counted.orderBy(F.desc("count"), "word").limit(model.classes ** 2 - 2).toPandas()
    frequent = pd.concat([top, _most_frequent(counted, SENT_WORDS).toPandas()]).drop_duplicates("word")
    order = np.argsort(frequent["word"].to_numpy(), kind="stable")
    keys, values = frequent["word"].to_numpy()[order], frequent["count"].to_numpy()[order]

    chosen = top["word"].to_numpy()
    by_word = np.argsort(chosen, kind="stable")
    vocabulary, places = chosen[by_word], by_word + 2
    # What words outside the vocabulary share, one never seen included.
    outside = tokens - texts - int(top["count"].sum()) + different - (texts > 0) - len(chosen) + 1

    def ids(hashes: np.ndarray) -> np.ndarray:
        return np.append(_lookup(vocabulary, places, hashes, OTHER), END)

    _train(model, training, texts, ids)
    sent = docs.sparkSession.sparkContext.broadcast((model, keys, values))

    def score(batches):
        model, keys, values = sent.value
        for batch in batches:
            hashes = [_hashes(text) for text in batch.column("text").to_pylist()]
            tokens = [ids(found) for found in hashes]
            rows = {"known": [], "counts": [], "words": [], "others": [], "rare": []}
            for found, token in zip(hashes, tokens):
                count = _lookup(keys, values, found, 0)
                logs = np.log10(count + 1.0)
                other = token[:-1] == OTHER
                rows["known"].append(int((count > 0).sum()) + (texts > 0))
                rows["counts"].append(float(logs.sum() + np.log10(texts + 1)))
                rows["words"].append(float(logs[other].sum()))
                rows["others"].append(int(other.sum()))
                rows["rare"].append(found[count == 0])
            columns = [batch.column("doc_id"), batch.column("row_key"), pa.array([len(t) for t in tokens], pa.int64()),
                       pa.array(rows["known"], pa.int64()), pa.array(rows["counts"], pa.float64()),
                       pa.array(rows["words"], pa.float64()), pa.array(rows["others"], pa.int64()),
                       pa.array(model.score(tokens)), pa.array(rows["rare"], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                columns, names=["doc_id", "row_key", "n_tokens", "known", "counts", "words", "others", "model", "rare"]
            )

    scored = materialize(keyed_documents(docs).mapInArrow(score, _SCORED), "scored-documents")
    # Rare words are outside the vocabulary, unless all words are sent.
    rare = scored.dropDuplicates(["row_key"]).select("row_key", F.explode("rare").alias("word")).join(counted, "word").groupBy("row_key").agg(
        F.count("*").alias("rare_known"), F.sum(F.log10(F.col("count") + 1)).alias("rare_counts")
    )
    more = F.coalesce("rare_counts", F.lit(0.0))
    return scored.join(rare, "row_key", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("counts") + more - F.col("n_tokens") * F.log10(F.lit(float(tokens + different + 1)))).alias("base_score"),
        (F.col("model") + F.col("words") + more - F.col("others") * F.log10(F.lit(float(outside)))).alias("score"),
    )
