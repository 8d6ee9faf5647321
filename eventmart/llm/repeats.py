"""Byte strings that occur more than once, from suffix arrays with a tree of common prefixes.

A suffix array puts equal beginnings side by side. Scanning it with a stack gives the tree of common
prefixes: each interval holds all places that share a string of some length. An interval whose places
are preceded by different bytes is a maximal repeat, with all of its occurrences; the others lie
within a longer one.

One array over all texts would need all of them together. But equal strings of the wanted length hold
the same least hash of short strings at the same offset, and the bytes after it. Only texts around such
anchors that occur elsewhere are of interest; those with the same bytes after the anchor meet in one
task and get an array of their own. Identical surroundings travel once for each task.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.exchange import Holdings, ask, bucket_bits, groups
from eventmart.llm.passages import _places
from eventmart.llm.text import keyed_documents, map_slices, scramble, slices

SHORT = 16
_SENT_BYTES = 32_000_000
_SEGMENTS = "bucket int, core long, text binary, starts int, keys binary, places binary"
_FOUND = "row_key long, places binary, lengths binary"


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse modulo 2 to the 64th."""
    factor, out = 0x9E3779B97F4A7C15, []
    for base in (factor, pow(factor, -1, 1 << 64)):
        powers = np.full(count + 1, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every string of ``length`` bytes, and a hash of the half ``length`` after each place."""
    half, count = length // 2, len(text) - length + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    up, down = _powers(len(text))
    total = np.append(np.uint64(0), np.cumsum((np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * up[:-1]))

    def hashes(size: int) -> np.ndarray:
        return scramble((total[size:] - total[:-size]) * down[:len(total) - size])

    short = hashes(SHORT)[:count + half - 1]
    ranked = (short & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(short), dtype=np.uint64)
    padded = np.full(-(-len(ranked) // half) * half + half, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(ranked)] = ranked
    blocks = padded.reshape(-1, half)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:count], ahead[half - 1:half - 1 + count])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64), hashes(half)


def _common(a: bytes, b: bytes, low: int) -> int:
    """Length of the common prefix of two strings, or 0 if it is shorter than ``low``."""
    if a[:low] != b[:low]:
        return 0
    high = min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle] == b[:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def maximal_repeats(texts: list[tuple[bytes, int]], length: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
    """Suffix array and maximal repeats of ``length`` bytes or more.

    ``texts`` are pairs of bytes and the number of places, from the first on, at which strings may
    start. The array lists (text, place) in order of the suffixes that occur twice; each repeat is
    (length, first, last) with the range of the array that holds all its occurrences.
    """
    windows = Counter(xxhash.xxh3_128_digest(text[i:i + length]) for text, starts in texts for i in range(starts))
    array = [
        (text[i:], number, i) for number, (text, starts) in enumerate(texts) for i in range(starts)
        if windows[xxhash.xxh3_128_digest(text[i:i + length])] > 1
    ]
    array.sort()
    # The byte before a suffix; -1 for texts' first places, -2 where several differ.
    before = [texts[number][0][i - 1] if i else -1 for _, number, i in array]
    found, stack = [], [(0, 0, -2)]
    for at in range(1, len(array) + 1):
        common = _common(array[at - 1][0], array[at][0], length) if at < len(array) else 0
        first, left = at - 1, before[at - 1]
        while stack[-1][0] > common:
            depth, first, seen = stack.pop()
            left = left if left == seen != -1 else -2
            if left == -2:
                found.append((depth, first, at - 1))
        if stack[-1][0] < common:
            stack.append((common, first, left))
        elif common:
            depth, start, seen = stack.pop()
            stack.append((depth, start, left if left == seen != -1 else -2))
    return [(number, i) for _, number, i in array], found


def _settle(held: Holdings) -> tuple[np.ndarray, np.ndarray]:
    group = groups(held)
    return np.bincount(group)[group] > 1, np.append(True, group[1:] != group[:-1]) if len(group) else group > 0


def find_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``row_key``, and packed ``places`` and ``lengths`` of strings that also start elsewhere.

    Together they cover every byte of every string of ``length`` bytes (even, 64 at least) that starts
    at two places or more, in one or several texts. Texts are UTF-8 bytes; none in null or short ones.
    """
    documents = keyed_documents(docs)
    bits = bucket_bits(docs.sparkSession)

    def cores(row: dict) -> tuple[np.ndarray, np.ndarray]:
        anchor, after = anchors(row["text"].encode(), length)
        places = np.unique(anchor)
        return after[places], places

    def send(batches):
        held: dict[tuple, list] = {}
        size = 0
        for part in slices(batches, 200):
            for row in part.to_pylist():
                text = row["text"].encode()
                anchor, after = anchors(text, length)
                wanted = np.isin(anchor, _places([row["hits"]]))
                first = np.flatnonzero(wanted & np.append(True, anchor[1:] != anchor[:-1]))
                ends = np.append(np.flatnonzero(np.diff(anchor)) + 1, len(anchor))
                for start, end in zip(first.tolist(), ends[np.searchsorted(ends, first, side="right")].tolist()):
                    segment = text[start:end - 1 + length]
                    holders = held.setdefault((int(after[anchor[start]]), segment, end - start), [])
                    size += 0 if holders else len(segment)
                    holders.append((row["row_key"], start))
            if size > _SENT_BYTES:
                yield pack(held)
                held, size = {}, 0
        if held:
            yield pack(held)

    def pack(held: dict) -> pa.RecordBatch:
        order = sorted(held)
        return pa.RecordBatch.from_pydict({
            "bucket": pa.array([core >> (64 - bits) for core, _, _ in order], pa.int32()),
            "core": pa.array(np.array([core for core, _, _ in order], np.uint64).astype(np.int64)),
            "text": pa.array([text for _, text, _ in order], pa.binary()),
            "starts": pa.array([starts for _, _, starts in order], pa.int32()),
            "keys": pa.array([np.array([k for k, _ in held[o]], np.int64).tobytes() for o in order], pa.binary()),
            "places": pa.array([np.array([p for _, p in held[o]], np.uint32).tobytes() for o in order], pa.binary()),
        })

    def compare(table: pa.Table) -> pa.Table:
        by_core: dict[int, dict] = {}
        for row in table.to_pylist():
            holders = by_core.setdefault(row["core"], {}).setdefault((row["text"], row["starts"]), [])
            holders += zip(np.frombuffer(row["keys"], np.int64).tolist(), np.frombuffer(row["places"], np.uint32).tolist())
        out: dict[int, list] = {}
        for texts in by_core.values():
            holders = [set(found) for found in texts.values()]
            spans = [[(0, len(text))] if len(held) > 1 else [] for (text, _), held in zip(texts, holders)]
            if len(texts) > 1:
                array, repeats = maximal_repeats(list(texts), length)
                longest = np.zeros(len(array), np.int64)
                for depth, first, last in sorted(repeats):
                    longest[first:last + 1] = depth
                for (number, place), size in zip(array, longest.tolist()):
                    if size and len(holders[number]) == 1:
                        spans[number].append((place, size))
            for held, found in zip(holders, spans):
                for key, start in held if found else ():
                    out.setdefault(key, []).extend((start + place, size) for place, size in found)
        packed = [np.array(found, np.uint32) for found in out.values()]
        return pa.table({
            "row_key": pa.array(list(out), pa.int64()),
            "places": pa.array([found[:, 0].tobytes() for found in packed], pa.binary()),
            "lengths": pa.array([found[:, 1].tobytes() for found in packed], pa.binary()),
        })

    hits = ask(documents, cores, _settle, exact=False).withColumnRenamed("places", "hits")
    near = documents.dropDuplicates(["row_key"]).join(hits, "row_key")
    return near.mapInArrow(send, _SEGMENTS).groupBy("bucket").applyInArrow(compare, _FOUND)


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary) for every row.

    All bytes in strings of ``length`` bytes that also start elsewhere go, first occurrences too.
    Repeated rows count as one document and have equal results.
    """
    found = find_repeats(docs, length).groupBy("row_key").agg(
        F.collect_list("places").alias("places"), F.collect_list("lengths").alias("lengths")
    )

    def cut(part: pa.RecordBatch) -> dict:
        out = {"doc_id": part.column("doc_id"), "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for text, places, lengths in zip(*(part.column(c).to_pylist() for c in ("text", "places", "lengths"))):
            data = np.frombuffer(text.encode(), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            start, size = _places(places), _places(lengths)
            np.add.at(change, start, 1)
            np.add.at(change, start + size, -1)
            gone = np.cumsum(change)[:-1] > 0
            out["n_bytes"].append(len(data))
            out["n_removed"].append(int(gone.sum()))
            out["n_spans"].append(int((gone & ~np.append(False, gone[:-1])).sum()) if len(gone) else 0)
            out["kept"].append(data[~gone].tobytes())
        return out

    return map_slices(
        keyed_documents(docs).join(found, "row_key", "left"), cut,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary",
    )
