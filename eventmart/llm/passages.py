"""Removal of passages that already occurred earlier, word for word.

Every document is an index of fixed blocks: its words cut into runs of half the passage length, side
by side. All windows of that length, at every word, probe the index. A repeated passage always
contains a whole block of each of its occurrences, so both of them get a hit there. Around the hits,
all windows of full passage length are then compared exactly, and neighbouring repeats join up to
maximal ones. The first occurrence in order of document id and place stays.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventmart.llm.exchange import Holdings, ask, groups
from eventmart.llm.text import hash_words, keyed_documents, map_slices, window_hashes, words


def _places(packed: list[bytes] | None) -> np.ndarray:
    return np.frombuffer(b"".join(packed or []), np.uint32).astype(np.int64)


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` places lie in a window of ``length`` from one of ``starts``."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, total), -1)
    return np.cumsum(change[:-1]) > 0


def _settle_blocks(block: int):
    """Shared: values held at several places, once at least as a block of the index."""

    def settle(held: Holdings) -> tuple[np.ndarray, np.ndarray]:
        group = groups(held)
        blocks = held.places % block == 0
        shared = (np.bincount(group) > 1) & (np.bincount(group, blocks) > 0)
        asking = ~shared[group]
        at = np.flatnonzero(blocks & shared[group])
        asking[at[np.unique(group[at], return_index=True)[1]]] = True  # one of the blocks speaks for all
        return shared[group], asking

    return settle


def _settle_first(held: Holdings) -> tuple[np.ndarray, np.ndarray]:
    """Shared: windows that are not the first with their value; the first asks on."""
    group = groups(held)
    first = np.unique(group, return_index=True)[1][group]
    key, id_ = held.keys[held.owner], held.ids[held.owner]
    same = (key == key[first]) & (id_ == id_[first]) & (held.places == held.places[first])
    return ~same, first == np.arange(len(group))


def remove_repeated_passages(docs: DataFrame, length: int = 50, also: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``row_key``, ``text``, ``kept``, ``n_words`` and ``n_removed`` for every row, and its columns ``also``.

    A word goes if it lies in ``length`` (an even number) consecutive words that also start earlier:
    in a document with a smaller id or earlier in the same one. Passages are judged on the texts as
    given. ``kept`` joins the remaining words by one space. Words are what stands between ASCII white
    space. Null texts have none. Rows that repeat id and text count as one document and have the
    same result; different texts under one id are ordered by a hash; documents without an id come last.
    """
    if length < 2 or length % 2:
        raise ValueError("length must be an even number of words")
    block = length // 2
    # One exchange of the texts serves both joins below, as both take all columns.
    documents = keyed_documents(docs, also)

    def probes(row: dict) -> tuple[np.ndarray, np.ndarray]:
        found = words(row["text"])
        values = window_hashes(hash_words(found), block) if len(found) >= length else np.empty(0, np.uint64)
        return values, np.arange(len(values))

    def windows(row: dict) -> tuple[np.ndarray, np.ndarray]:
        values = window_hashes(hash_words(words(row["text"])), length)
        hits = _places([row["hits"]])
        near = covered(np.maximum(hits - block, 0), block + 1, len(values) + length)[:len(values)]
        return values[near], np.flatnonzero(near)

    def cut(part: pa.RecordBatch) -> dict:
        out = {"kept": [], "n_words": [], "n_removed": []}
        for text, repeats in zip(part.column("text").to_pylist(), part.column("repeats").to_pylist()):
            found = words(text)
            gone = covered(_places(repeats and [repeats]), length, len(found))
            out["kept"].append(b" ".join(w for w, g in zip(found, gone.tolist()) if not g) if repeats else b" ".join(found))
            out["n_words"].append(len(found))
            out["n_removed"].append(int(gone.sum()))
        out["kept"] = [kept.decode() for kept in out["kept"]]
        return out | {name: part.column(name) for name in ("doc_id", "row_key", "text", *also)}

    hits = ask(documents, probes, _settle_blocks(block), exact=False)
    near = documents.join(hits.withColumnRenamed("places", "hits"), "row_key")
    repeats = ask(near, windows, _settle_first, exact=True)
    marked = documents.join(repeats.withColumnRenamed("places", "repeats"), "row_key", "left")
    more = "".join(f", {name} {docs.schema[name].dataType.simpleString()}" for name in also)
    return map_slices(
        marked, cut, f"doc_id long, row_key long, text string, kept string, n_words long, n_removed long{more}"
    )
