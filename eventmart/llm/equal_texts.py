"""Exact duplicates: new documents are looked up in a minimal perfect hash over all known texts.

A minimal perfect hash sends n known digests to the n slots of an array, one each, and stores no keys:
every level tries all digests that are left, keeps a bit for each place that exactly one of them took,
and passes the others on. Each slot holds the whole digest and the document that stays for it. Texts
that were never seen land on some slot too, so a lookup only counts if all bytes of the digest agree.
What is not found is new, and is grouped among the new documents alone.

The slots are dealt to shards of a bounded size. Copies are counted within each task before anything is
shuffled, so that a text held by a third of all documents costs one row a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.text import scramble
from eventmart.session import materialize

# Different texts in a shard, about 10 MB.
SHARD = 200_000
# Texts that more than one in so many rows hold; there are at most as many of them.
HOT = 1000

_GROUPS = "digest binary, keep_id long, n long"
_LAST = np.iinfo(np.int64).max  # stands for a missing id
_INDEX = "shard int, levels array<binary>, digests binary, winners binary, sizes binary"


def text_digest(column: str) -> Column:
    """SHA-256 of a text with every run of ASCII white space as one space; null counts as empty."""
    text = F.regexp_replace(F.coalesce(column, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(text.cast("binary"), 256))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    halves = np.ascontiguousarray(digests[:, :16]).view(np.uint64)
    return scramble(halves[:, 0] + scramble(halves[:, 1] + np.uint64(level))) % np.uint64(size)


def perfect_hash(digests: np.ndarray) -> list[np.ndarray]:
    """The levels of a minimal perfect hash over different digests (rows of 32 bytes)."""
    levels = []
    while len(digests):
        size = -(-len(digests) // 4) * 8  # twice as many places as digests, in whole bytes
        places = _places(digests, len(levels), size)
        levels.append(np.bincount(places.astype(np.int64), minlength=size) == 1)
        digests = digests[~levels[-1][places]]
    return levels


def find_slots(levels: list[np.ndarray], digests: np.ndarray) -> np.ndarray:
    """The slot of every digest that the hash was built from, and -1 or any slot for others."""
    slots, left, before = np.full(len(digests), -1), np.arange(len(digests)), 0
    for level, taken in enumerate(levels):
        places = _places(digests[left], level, len(taken))
        hit = taken[places]
        slots[left[hit]] = before + np.cumsum(taken)[places[hit]] - 1
        before += int(taken.sum())
        left = left[~hit]
    return slots


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")


def count_copies(digests: DataFrame) -> DataFrame:
    """``digest``, ``keep_id`` (the smallest id, null if there is none) and ``n`` rows of each text."""
    return digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n"))


def build_index(known: DataFrame, shards: int) -> DataFrame:
    """A table of perfect hashes with their slots, one row a shard, from the counts of known texts."""

    def build(key: tuple, table: pa.Table) -> pa.Table:
        digests = _matrix(table.column("digest"))
        levels = perfect_hash(digests)
        order = np.argsort(find_slots(levels, digests))
        ids = table.column("keep_id").fill_null(_LAST).to_numpy()
        return pa.table({
            "shard": pa.array([key[0].as_py()], pa.int32()),
            "levels": pa.array([[np.packbits(level).tobytes() for level in levels]], pa.list_(pa.binary())),
            "digests": [digests[order].tobytes()],
            "winners": [ids[order].tobytes()],
            "sizes": [table.column("n").to_numpy()[order].tobytes()],
        })

    return known.withColumn("shard", _shard(shards)).groupBy("shard").applyInArrow(build, _INDEX)


def look_up(new: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Counts of all texts, known and new: ``digest``, ``keep_id`` and ``n``.

    A new text that the index holds joins its slot; the smaller id stays. ``shards`` is the number the
    index was built with.
    """

    def resolve(asked: pa.Table, shard: pa.Table) -> pa.Table:
        digests = _matrix(asked.column("digest"))
        ids, sizes = asked.column("keep_id").fill_null(_LAST).to_numpy(), asked.column("n").to_numpy()
        if shard.num_rows:
            row = shard.to_pylist()[0]
            slots = np.frombuffer(row["digests"], np.uint8).reshape(-1, 32)
            winners, held = (np.frombuffer(row[name], np.int64).copy() for name in ("winners", "sizes"))
            levels = [np.unpackbits(np.frombuffer(level, np.uint8)).astype(bool) for level in row["levels"]]
            slot = find_slots(levels, digests)
            member = (slot >= 0) & (slots[slot] == digests).all(axis=1)
            winners[slot[member]] = np.minimum(winners[slot[member]], ids[member])
            held[slot[member]] += sizes[member]
            digests = np.concatenate([slots, digests[~member]])
            ids, sizes = np.append(winners, ids[~member]), np.append(held, sizes[~member])
        return pa.table({
            "digest": pa.array([row.tobytes() for row in digests], pa.binary()),
            "keep_id": pa.array(ids, pa.int64(), mask=ids == _LAST), "n": pa.array(sizes, pa.int64()),
        })

    asked = new.withColumn("shard", _shard(shards)).groupBy("shard")
    return asked.cogroup(index.groupBy("shard")).applyInArrow(resolve, _GROUPS)


def group_equal_texts(docs: DataFrame, known: Column) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size`` and ``digest`` for every row of ``docs``.

    Texts are equal if they agree after every run of ASCII white space became one space; null counts as
    empty. ``keep_id`` is the smallest id among equal texts, null if none has one, and ``group_size``
    their number of rows. Rows that repeat an id and a text count each, with equal results. Rows for
    which ``known`` holds are the history that the others are looked up in; results do not depend on it.
    """
    rows = materialize(docs.select(
        "doc_id", F.coalesce(known, F.lit(False)).alias("known"), text_digest("text").alias("digest")
    ), "text-digests")
    total = rows.count()
    shards = -(-total // SHARD) or 1
    index = build_index(count_copies(rows.filter("known")), shards)
    counted = materialize(
        look_up(count_copies(rows.filter("not known")), index, shards).filter("n > 1"), "equal-texts"
    )
    rows = rows.drop("known")
    # A text that many rows hold would put them all into one task of a shuffled join.
    is_hot = F.col("n") * HOT > total
    hot = F.broadcast(counted.filter(is_hot))
    others = rows.join(hot, "digest", "left_anti").join(counted.filter(~is_hot), "digest", "left")
    return rows.join(hot, "digest").unionByName(others).select(
        "doc_id", F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"), "digest",
    )
