"""Packed exchange of hash values: documents ask which of their values occur elsewhere.

Text operators compare hundreds of millions of word windows. One row for each would cost far more
than the 64-bit hash it holds, so tasks send arrays: one row per bucket of hash values, with the
documents' keys, the number of values of each, and the values. A bucket sees all holders of its
values and answers in the same way, one row for each set of documents. Values that many documents of one
task share are settled there, and only one holder asks on, so that a value found in a third of all documents
stays small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventmart.llm.text import slices

# Values that a task gathers before it sends them on; bounds memory, not results.
GATHERED = 750_000

ASKS = "bucket int, settled boolean, keys binary, ids binary, counts binary, values binary, places binary"
ANSWERS = "target int, keys binary, counts binary, places binary"

_ARROW = pa.schema([
    ("bucket", pa.int32()), ("settled", pa.bool_()), ("keys", pa.binary()), ("ids", pa.binary()),
    ("counts", pa.binary()), ("values", pa.binary()), ("places", pa.binary()),
])


@dataclass
class Holdings:
    """Values with the place of each in its document; ``owner`` points into ``keys`` and ``ids``."""

    keys: np.ndarray  # row_key of each document
    ids: np.ndarray  # doc_id of each document, the largest number for null
    owner: np.ndarray
    values: np.ndarray
    places: np.ndarray

    def take(self, chosen: np.ndarray) -> Holdings:
        return Holdings(self.keys, self.ids, self.owner[chosen], self.values[chosen], self.places[chosen])

    def sorted_by_value(self) -> Holdings:
        """Equal values together, in order of document id, key and place."""
        rank = np.empty(len(self.keys), np.int64)
        rank[np.lexsort((self.keys, self.ids))] = np.arange(len(self.keys))
        rank = rank[self.owner]
        by_document = self if (rank[1:] >= rank[:-1]).all() else self.take(np.argsort(rank, kind="stable"))
        return by_document.take(np.argsort(by_document.values, kind="stable"))

    def by_owner(self) -> Holdings:
        """In order of document and place."""
        by_place = self.take(np.argsort(self.places, kind="stable"))
        return by_place.take(np.argsort(by_place.owner, kind="stable"))


def groups(held: Holdings) -> np.ndarray:
    """The number of the group of equal values that each of the sorted holdings is in."""
    return np.cumsum(np.append(0, held.values[1:] != held.values[:-1])) if len(held.values) else held.owner


def bucket_bits(spark: SparkSession) -> int:
    """As many buckets as shuffle partitions, rounded up to a power of two, and 16 at least."""
    return max(4, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())


# Given holdings sorted by value: which are shared, and which have to ask on beyond this task.
Settle = Callable[[Holdings], tuple[np.ndarray, np.ndarray]]


def _pack_places(places: np.ndarray, starts: np.ndarray) -> bytes:
    """Ascending places of each document as steps, low bytes first, of which compression leaves little."""
    steps = np.diff(places, prepend=0)
    steps[starts] = places[starts]
    return np.ascontiguousarray(steps.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unpack_places(packed: bytes, counts: np.ndarray) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)
    reached, starts = np.cumsum(steps), np.cumsum(counts, dtype=np.int64) - counts
    return reached - np.repeat(reached[starts] - steps[starts], counts)


def _pack(bucket: int, settled: bool, found: Holdings, bits: int, exact: bool) -> list:
    found = found.by_owner()
    owners, starts = np.unique(found.owner, return_index=True)
    counts = np.diff(np.append(starts, len(found.owner))).astype(np.uint32)
    # Values of a bucket agree in their first bits; the next 32 are enough where errors do no harm.
    values = found.values if exact else ((found.values << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
    return [bucket, settled, found.keys[owners].tobytes(), found.ids[owners].tobytes(), counts.tobytes(),
            b"" if settled else values.tobytes(), _pack_places(found.places, starts)]


def _numbers(packed: bytes, count: int, kinds: dict[int, type]) -> np.ndarray:
    return np.frombuffer(packed, kinds[len(packed) // count])


def _unpack(rows: list[dict]) -> Holdings:
    keys = np.concatenate([np.frombuffer(row["keys"], np.int64) for row in rows])
    counts = [np.frombuffer(row["counts"], np.uint32) for row in rows]
    totals = [int(count.sum()) for count in counts]
    return Holdings(
        keys,
        np.concatenate([np.frombuffer(row["ids"], np.int64) for row in rows]),
        np.repeat(np.arange(len(keys)), np.concatenate(counts)),
        np.concatenate([
            _numbers(row["values"], total, {0: np.uint64, 4: np.uint32, 8: np.uint64})
            for row, total in zip(rows, totals)
        ]),
        np.concatenate([_unpack_places(row["places"], count) for row, count in zip(rows, counts)]),
    )


def _send(gathered: list[tuple], settle: Settle, bits: int, exact: bool) -> pa.RecordBatch:
    gathered.sort(key=lambda holding: holding[:2])
    held = Holdings(
        np.array([key for _, key, _, _ in gathered], np.int64),
        np.array([id_ for id_, _, _, _ in gathered], np.int64),
        np.repeat(np.arange(len(gathered)), [len(values) for _, _, values, _ in gathered]),
        np.concatenate([values for _, _, values, _ in gathered]),
        np.concatenate([places for _, _, _, places in gathered]),
    ).sorted_by_value()
    shared, asking = settle(held)
    rows = []
    if shared.any():
        known = held.take(shared)
        rows.append(_pack(int(known.keys[0]) % (1 << bits), True, known, bits, exact))
    asks = held.take(asking)
    cuts = np.searchsorted(asks.values >> np.uint64(64 - bits), np.arange((1 << bits) + 1))
    for bucket, (low, high) in enumerate(zip(cuts, cuts[1:])):
        if high > low:
            rows.append(_pack(bucket, False, asks.take(np.arange(low, high)), bits, exact))
    return pa.RecordBatch.from_pylist([dict(zip(_ARROW.names, row)) for row in rows], schema=_ARROW)


def ask(documents: DataFrame, values_of: Callable[[dict], tuple], settle: Settle, exact: bool) -> DataFrame:
    """``row_key`` and ``places`` (packed unsigned 32-bit integers) of the shared values of documents.

    ``values_of`` turns a row of ``documents``, which has ``row_key`` and ``doc_id``, into unsigned
    64-bit hash values and their places in ascending order. ``settle`` decides within a task and
    again within a bucket, where nobody is left to ask. Without ``exact``, about one value in
    thousands may be taken for shared by mistake. Documents without a shared value have no row.
    """
    bits = bucket_bits(documents.sparkSession)
    last = np.iinfo(np.int64).max  # documents without an id come last

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for part in slices(batches, 200):
            for row in part.to_pylist():
                values, places = values_of(row)
                if len(values):
                    id_ = last if row["doc_id"] is None else row["doc_id"]
                    gathered.append((id_, row["row_key"], values, places))
                    size += len(values)
                if size >= GATHERED:
                    yield _send(gathered, settle, bits, exact)
                    gathered, size = [], 0
        if gathered:
            yield _send(gathered, settle, bits, exact)

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        found = [_unpack([row]) for row in rows if row["settled"]]
        asked = [row for row in rows if not row["settled"]]
        if asked:
            held = _unpack(asked).sorted_by_value()
            found.append(held.take(settle(held)[0]))
        keys = np.concatenate([held.keys[held.owner] for held in found])
        places = np.concatenate([held.places for held in found])
        target = keys & ((1 << bits) - 1)
        out = {"target": [], "keys": [], "counts": [], "places": []}
        order = np.lexsort((places, keys, target))
        cuts = np.flatnonzero(np.diff(target[order], prepend=-1))
        for mine in np.split(order, cuts[1:]) if len(order) else []:
            documents, starts = np.unique(keys[mine], return_index=True)
            out["target"].append(int(target[mine[0]]))
            out["keys"].append(documents.tobytes())
            out["counts"].append(np.diff(np.append(starts, len(mine))).astype(np.uint32).tobytes())
            out["places"].append(_pack_places(places[mine], starts))
        return pa.table({
            "target": pa.array(out["target"], pa.int32()), **{c: pa.array(out[c], pa.binary()) for c in ("keys", "counts", "places")}
        })

    def gather(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        counts = [np.frombuffer(row["counts"], np.uint32) for row in rows]
        keys = np.concatenate([np.repeat(np.frombuffer(row["keys"], np.int64), count) for row, count in zip(rows, counts)])
        places = np.concatenate([_unpack_places(row["places"], count) for row, count in zip(rows, counts)])
        order = np.lexsort((places, keys))
        places = places[order].astype(np.uint32)
        documents, starts = np.unique(keys[order], return_index=True)
        ends = [*starts[1:], len(places)]
        return pa.table({
            "row_key": documents, "places": pa.array([places[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
        })

    answers = documents.mapInArrow(send, ASKS).groupBy("bucket").applyInArrow(answer, ANSWERS)
    return answers.groupBy("target").applyInArrow(gather, "row_key long, places binary")
