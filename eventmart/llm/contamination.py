"""Finds benchmark passages in documents, also with some words replaced.

Spaced seeds: a mask over a few consecutive words keeps some of them and ignores the rest. The hash
of the kept words is the same in the benchmark and in a document if only ignored words differ. The
masks here keep every choice of two from four blocks, so that whatever two words of a stretch are
replaced, one mask still matches. Equal hashes are joined, and the texts around each match are then
compared word by word.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.text import hash_words, keyed_documents, map_slices, scramble
from eventmart.session import materialize

BLOCK = 3
SPAN = 4 * BLOCK
MASKS = tuple(tuple(b * BLOCK + i for b in kept for i in range(BLOCK)) for kept in combinations(range(4), 2))
# A match needs this many words in a row, of which at most MISSES differ.
STRETCH = 13
MISSES = 2
# Up to so many different seeds (eight bytes each), tasks get the benchmark's seeds beforehand and
# send on matching ones only. Beyond it, the join alone finds them.
SENT_SEEDS = 2_000_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PLAIN = bytes.maketrans(b"""!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~""", b" " * 32)


def plain_word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words without regard to case and ASCII punctuation."""
    return hash_words((text or "").lower().encode().translate(_PLAIN).split())


def seeds(hashes: np.ndarray) -> np.ndarray:
    """One row for each mask, with its hash at every place."""
    count = max(len(hashes) - SPAN + 1, 0)
    out = np.zeros((len(MASKS), count), np.uint64)
    for number, mask in enumerate(MASKS):
        total = np.full(count, number + 1, np.uint64)
        for place in mask:
            total = total * _FACTOR + hashes[place:place + count]
        out[number] = scramble(total)
    return out


def best_stretch(document: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """Start in the document, length and equal words of the longest match at one alignment."""
    start, stop = max(shift, 0), min(shift + len(item), len(document))
    equal = document[start:stop] == item[start - shift:stop - shift]
    if len(equal) < STRETCH:
        return None
    total = np.append(0, np.cumsum(equal))
    good = np.flatnonzero(total[STRETCH:] - total[:-STRETCH] >= STRETCH - MISSES)
    if not len(good):
        return None
    runs = np.split(good, np.flatnonzero(np.diff(good) > STRETCH) + 1)
    low, high = max(((run[0], run[-1] + STRETCH) for run in runs), key=lambda run: (run[1] - run[0], -run[0]))
    return int(start + low), int(high - low), int(equal[low:high].sum())


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that share a stretch of text.

    Columns: ``doc_id``, ``row_key``, ``item_id``, ``start`` (word of the document), ``n_words`` and
    ``n_equal`` of the longest stretch. It has 13 words or more, and in any 13 in a row at most two
    differ. Case and ASCII punctuation don't count. Items of fewer words match nothing, and neither
    do null texts. Repeated rows of either table count once; several texts under one id are all searched.
    """
    items = benchmark.select("item_id", "text").distinct()

    def index(part: pa.RecordBatch) -> dict:
        out = {"item_id": [], "item": [], "seed": [], "place": []}
        for id_, text in zip(part.column("item_id").to_pylist(), part.column("text").to_pylist()):
            hashes = plain_word_hashes(text)
            found = seeds(hashes)
            out["seed"] += found.astype(np.int64).ravel().tolist()
            out["place"] += list(range(found.shape[1])) * len(MASKS)
            out["item_id"] += [id_] * found.size
            out["item"] += [hashes.tobytes()] * found.size
        return out

    indexed = materialize(
        map_slices(items, index, "item_id long, item binary, seed long, place int"), "benchmark-seeds"
    )
    known = indexed.select("seed").distinct()
    sent = None
    if known.count() <= SENT_SEEDS:
        sent = np.sort(np.array([row["seed"] for row in known.collect()], np.int64).astype(np.uint64))

    def probe(part: pa.RecordBatch) -> dict:
        slots = np.zeros(1 << 22, bool)
        if sent is not None:
            slots[sent >> np.uint64(42)] = True
        out = {"doc_id": [], "row_key": [], "words": [], "seeds": [], "places": []}
        rows = zip(*(part.column(name).to_pylist() for name in ("doc_id", "row_key", "text")))
        for id_, key, text in rows:
            hashes = plain_word_hashes(text)
            found = seeds(hashes)
            at = np.nonzero(slots[found >> np.uint64(42)] if sent is not None else np.ones(found.shape, bool))
            values = found[at]
            if sent is not None and len(values):
                chosen = sent[np.minimum(np.searchsorted(sent, values), len(sent) - 1)] == values
                values, at = values[chosen], (at[0][chosen], at[1][chosen])
            if len(values):
                out["doc_id"].append(id_)
                out["row_key"].append(key)
                out["words"].append(hashes.tobytes())
                out["seeds"].append(values.astype(np.int64))
                out["places"].append(at[1].astype(np.int32))
        return out

    probed = materialize(map_slices(
        keyed_documents(docs), probe,
        "doc_id long, row_key long, words binary, seeds array<long>, places array<int>",
    ).dropDuplicates(["row_key"]), "document-seeds")
    pairs = (
        probed.select("row_key", F.explode(F.arrays_zip("seeds", "places")).alias("hit"))
        .select("row_key", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("at"))
        .join(indexed, "seed")
        .select("row_key", "item_id", F.xxhash64("item").alias("item_key"), (F.col("at") - F.col("place")).alias("shift"))
        .distinct()
    )
    texts = indexed.select("item_id", F.xxhash64("item").alias("item_key"), "item").distinct()

    def verify(part: pa.RecordBatch) -> dict:
        columns = {name: part.column(name).to_pylist() for name in ("doc_id", "row_key", "item_id", "shift")}
        best = [
            best_stretch(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), shift)
            for a, b, shift in zip(part.column("words").to_pylist(), part.column("item").to_pylist(), columns["shift"])
        ]
        kept = [i for i, found in enumerate(best) if found]
        out = {name: [columns[name][i] for i in kept] for name in ("doc_id", "row_key", "item_id")}
        return out | {name: [best[i][k] for i in kept] for k, name in enumerate(("start", "n_words", "n_equal"))}

    compared = map_slices(
        pairs.join(probed.select("doc_id", "row_key", "words"), "row_key")
        .join(texts.drop("item_id"), "item_key").select("doc_id", "row_key", "item_id", "shift", "words", "item"),
        verify, "doc_id long, row_key long, item_id long, start int, n_words int, n_equal int",
    )
    return compared.groupBy("doc_id", "row_key", "item_id").agg(
        F.max(F.struct("n_equal", "n_words", (-F.col("start")).alias("start"))).alias("best")
    ).select("doc_id", "row_key", "item_id", (-F.col("best.start")).alias("start"), "best.n_words", "best.n_equal")
