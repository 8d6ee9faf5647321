"""Groups of near copies by bottom-k sketches, confirmed on whole shingle sets.

One hash function orders all shingles; the least values of a document are its sketch. Documents that
keep a common value meet in the inverted list of that value. Of its values each document is listed
under the rarest only: sketches of similar sets overlap so much that they still meet, while texts
that merely share a common phrase do not. An entry keeps its rank, rarest first. Where two sets meet
first, all that they share ranks no earlier, so that ranks and sizes rule out most pairs of sets that
are alike but not similar enough.

Comparing all members of a list with each other would be quadratic. Instead all first meet one leader
of their list. A pair's similarity is first estimated from the union of its sketches and then computed
on the whole sets. Links join groups, and lists that lie in one group are done; the others go on with
other leaders as long as many sets find a group. Then those outside the largest group of their list
meet all sets of other groups in it. Two sets meet in the first list that they share, and only those that
their whole sketches leave in doubt are compared on whole sets.

Sketches are samples, so their bounds can rule out a link: one whose similarity is just the threshold with
a chance of up to 1.5 in 10,000, more similar ones far less often. A group is split only if all links
between its parts are lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.exchange import Holdings, ask, bucket_bits, groups
from eventmart.llm.text import hash_words, keyed_documents, map_slices, window_hashes
from eventmart.operators.components import linked_nodes
from eventmart.session import materialize, release, scratch_path

SKETCH = 160
# How many standard deviations below its expected value the overlap of two sketches may fall.
CERTAIN = 4.5
# Pairs are first judged by so many values; estimates this far under the threshold are final. By the
# binomial distribution that happens to 1.5 of 10,000 pairs that are just similar enough.
ESTIMATE = 32
MARGIN = 0.28
# What is known of a set that others are compared with.
_LEADER = ("component", "set_id", "n", "rank", "short")


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted 63-bit hashes of the distinct shingles; a shorter text is one shingle, an empty one none."""
    hashes = hash_words((text or "").encode().lower().split())
    if not len(hashes):
        return np.empty(0, np.int64)
    return np.unique(window_hashes(hashes, min(size, len(hashes))) >> np.uint64(1)).astype(np.int64)


def _settle(held: Holdings) -> tuple[np.ndarray, np.ndarray]:
    """Shared: values with several holders; one of them asks on."""
    group = groups(held)
    shared = np.bincount(group)[group] > 1
    return shared, np.append(True, group[1:] != group[:-1]) if len(group) else shared


def _lists(sets: DataFrame, threshold: float) -> DataFrame:
    """``value``, ``set_id`` and ``rank``: each set under its rarest values, if others have them too."""

    def kept(row: dict) -> tuple[np.ndarray, np.ndarray]:
        values = np.array(row["sketch"], np.uint64)
        return values << np.uint64(1), np.arange(len(values))

    asked = ask(sets.select("doc_id", F.col("set_id").alias("row_key"), "sketch"), kept, _settle, exact=False)
    places = asked.withColumnRenamed("row_key", "set_id")

    def shared(part: pa.RecordBatch) -> dict:
        out = {"set_id": [], "held": [], "value": []}
        for id_, values, packed in zip(*(part.column(c).to_pylist() for c in ("set_id", "sketch", "places"))):
            found = np.unique(np.frombuffer(packed, np.uint32))
            out["set_id"] += [id_] * len(found)
            out["held"] += [len(values)] * len(found)
            out["value"] += np.array(values, np.int64)[found].tolist()
        return out

    rows = materialize(map_slices(
        sets.join(places, "set_id").select("set_id", "sketch", "places"), shared, "set_id long, held int, value long"
    ), "sketch-values")
    counted = rows.join(rows.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1"), "value")
    own = Window.partitionBy("set_id")
    rank = F.col("held") - F.count("*").over(own) + F.row_number().over(own.orderBy("n", "value"))
    # What similar sets have in common at least: exactly known if both sketches are whole sets.
    overlap = F.when(F.col("held") <= threshold * SKETCH, F.ceil(F.col("held") * threshold)).otherwise(
        int(threshold * SKETCH - CERTAIN * (SKETCH * threshold * (1 - threshold)) ** 0.5)
    )
    lists = counted.withColumn("rank", rank).filter(F.col("rank") <= F.col("held") - overlap + 1).select("value", "set_id", "rank")
    lists = materialize(lists, "sketch-lists")
    return lists.join(lists.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1").select("value"), "value")


def _least_common(size: Column, other: Column, percent: int) -> Column:
    """How many values the sketches of similar sets of these sizes share at least."""
    larger = F.greatest(size, other)
    exact = F.floor(((size + other) * percent + 99 + percent) / (100 + percent))
    part = (size + other) * percent / (larger * (100 + percent))
    sampled = F.floor(part * SKETCH - F.sqrt(part * (1 - part) * SKETCH) * CERTAIN)
    return F.when(larger <= SKETCH, exact).otherwise(sampled)


def _early_enough(rank: Column, size: Column, other: Column, percent: int) -> Column:
    """Whether the values from ``rank`` on suffice for what similar sets of these sizes share."""
    return rank <= F.least(size, F.lit(SKETCH)) - _least_common(size, other, percent) + 1


def _may_be_similar(sketch: str, size: str, other: str, other_size: str, percent: int) -> Column:
    """Whether sizes and the union of two short sketches leave a chance that two sets are similar."""
    union = F.slice(F.array_sort(F.array_union(sketch, other)), 1, ESTIMATE)
    estimate = F.size(F.array_intersect(F.array_intersect(sketch, other), union)) / F.size(union)
    sizes = F.least(size, other_size) * 100 >= F.greatest(size, other_size) * percent
    return sizes & (estimate >= percent / 100 - MARGIN)


def _meet(leading: DataFrame, percent: int) -> tuple[DataFrame, Column]:
    """``leading`` with its columns renamed, and which sets of its lists may be linked with it by their ranks."""
    names = [name for name in leading.columns if name != "value"]
    leading = leading.select(F.col("value").alias("led"), *[F.col(name).alias(f"leader_{name}") for name in names])
    fits = (
        (F.col("value") == F.col("led"))
        & (F.col("component") != F.col("leader_component"))
        & _early_enough(F.col("rank"), F.col("n"), F.col("leader_n"), percent)
        & _early_enough(F.col("leader_rank"), F.col("leader_n"), F.col("n"), percent)
    )
    return leading, fits


def _remaining(active: DataFrame, listed: DataFrame, percent: int) -> DataFrame:
    """``set_id`` and ``leader_set_id``: pairs of different groups that share a list and may be similar.

    Values are ranked in one order for all sets, so if the first list that two sets share comes too late for
    a link, so do the others.
    """
    shared = active.groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "value"))).getField("value").alias("shared")
    )
    # Comparing sketches costs far more than their size suggests, so that small inputs are spread as well.
    active = active.select("value", "size", "component", "set_id", "n", "rank").join(
        listed.select("set_id", "sketch"), "set_id"
    ).join(shared, "set_id").repartition(1 << bucket_bits(active.sparkSession), "value")
    largest = active.groupBy("value").agg(F.max(F.struct("size", "component")).getField("component").alias("largest"))
    leading, fits = _meet(active.join(largest, "value").filter(F.col("component") != F.col("largest")), percent)
    once = (F.col("component") == F.col("leader_largest")) | (F.col("set_id") < F.col("leader_set_id"))
    first = F.get(F.array_intersect("shared", "leader_shared"), F.lit(0)) == F.col("value")
    common = F.size(F.array_intersect("sketch", "leader_sketch"))
    similar = common >= _least_common(F.col("n"), F.col("leader_n"), percent)
    return active.join(leading, fits & once & first & similar).select("set_id", "leader_set_id")


def _similar(pairs: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets' intersection is ``percent`` of their union at least."""

    def side(frame: DataFrame, name: str, column: str) -> DataFrame:
        return frame.select(F.col("set_id").alias(name), F.col(column).alias(f"{column}_{name}"))

    def confirm(part: pa.RecordBatch) -> dict:
        # Sets can be long, so that only one pair at a time is turned into arrays.
        rows = zip(*(part.column(name) for name in ("a", "b", "shingles_a", "shingles_b")))
        linked = []
        for a, b, *sets in rows:
            a, b, (left, right) = a.as_py(), b.as_py(), (np.frombuffer(held.as_buffer(), np.int64) for held in sets)
            common = len(np.intersect1d(left, right, assume_unique=True))
            if 100 * common >= percent * (len(left) + len(right) - common):
                linked.append((a, b))
        return {"a": [a for a, _ in linked], "b": [b for _, b in linked]}

    compared = pairs.join(side(whole, "a", "shingles"), "a").join(side(whole, "b", "shingles"), "b")
    return map_slices(compared.select("a", "b", "shingles_a", "shingles_b"), confirm, "a long, b long")


def group_near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``row_key``, ``n_shingles``, ``component_id`` and ``first_key`` for every row.

    Two documents are linked if the intersection of their sets of distinct ``shingle``-word runs is
    ``percent`` of the union at least. Letters A-Z count as a-z; words are what stands between ASCII
    white space; a text of fewer words is one shingle. Null texts and texts without words are
    linked with nothing. ``component_id`` is the smallest id that links lead to, and ``first_key``
    the ``row_key`` of the document that represents the group: that id's, the smallest key of several.
    Repeated rows have equal results. Groups without any id have a null ``component_id``.
    """
    documents = keyed_documents(docs)

    def sketch(part: pa.RecordBatch) -> dict:
        found = [shingle_set(text, shingle) for text in part.column("text").to_pylist()]
        return {
            "doc_id": part.column("doc_id"), "row_key": part.column("row_key"), "n_shingles": [len(s) for s in found],
            "set_id": [xxhash.xxh3_64_intdigest(s.tobytes()) >> 1 if len(s) else None for s in found],
            "sketch": [s[:SKETCH] for s in found],
        }

    sketches = scratch_path(docs.sparkSession, "sketches")
    map_slices(
        documents, sketch, "doc_id long, row_key long, n_shingles long, set_id long, sketch array<long>"
    ).write.parquet(sketches)
    sketched = docs.sparkSession.read.parquet(sketches)
    # Documents with equal sets are one from here on.
    sets = sketched.filter(F.col("set_id").isNotNull()).groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"), F.first("sketch").alias("sketch"),
        F.first("n_shingles").alias("n"),
    )
    lists = materialize(_lists(sets, percent / 100), "shared-lists")
    members = lists.select("set_id").distinct()

    def whole_sets(part: pa.RecordBatch) -> dict:
        found = [shingle_set(text, shingle).tobytes() for text in part.column("text").to_pylist()]
        return {"set_id": part.column("set_id"), "shingles": found}

    listed = sets.join(members, "set_id").select("set_id", "row_key", "sketch", "n")
    listed = materialize(listed, "listed-sets")
    sketched = materialize(sketched.drop("sketch"), "shingle-counts")
    release(sketched, sketches)  # most sketches are of texts without a near copy
    whole = materialize(map_slices(
        documents.join(listed.select("set_id", "row_key"), "row_key").dropDuplicates(["row_key"])
        .select("set_id", "text"), whole_sets, "set_id long, shingles binary",
    ), "whole-sets")

    links = None
    short = F.slice("sketch", 1, ESTIMATE).alias("short")
    labels = listed.select("set_id", "n", short, F.col("set_id").alias("component"))
    joining, turn = True, 0
    while True:
        sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
        active = lists.join(labels.join(sizes, "component"), "set_id")
        open_lists = active.groupBy("value").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.min("n").alias("least"), F.max("n").alias("most"),
        ).filter("low < high").drop("low", "high")
        # Similar sets share the fewest values if their sizes differ most, so the ends of a list's sizes decide.
        size = F.col("n")
        smallest = F.greatest("least", F.ceil(size * percent / 100))
        largest = F.least("most", F.floor(size * 100 / percent))
        useful = _early_enough(F.col("rank"), size, smallest, percent) | _early_enough(F.col("rank"), size, largest, percent)
        active = materialize(active.join(open_lists, "value").filter(useful).drop("least", "most"), "open-lists")
        if active.isEmpty():
            break
        turn += 1
        if joining:
            late = ~_early_enough(F.col("rank"), F.col("n"), F.col("n"), percent)  # meets few others here
            first = F.struct((-F.col("size")).alias("size"), late.alias("late"), F.xxhash64("set_id", F.lit(turn)), *_LEADER)
            leading, fits = _meet(
                active.groupBy("value").agg(F.min(first).alias("leader")).select("value", "leader.*"), percent
            )
            met = active.join(leading, fits & _may_be_similar("short", "n", "leader_short", "leader_n", percent))
            met = met.groupBy("set_id").agg(
                F.min(F.struct("leader_size", "leader_set_id")).getField("leader_set_id").alias("leader_set_id")
            )
        else:
            met = _remaining(active, listed, percent)
        pairs = met.select(
            F.least("set_id", "leader_set_id").alias("a"), F.greatest("set_id", "leader_set_id").alias("b")
        ).distinct()
        found = materialize(_similar(pairs, whole, percent), "similar-sets")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            linked = linked_nodes(links)
            labels = materialize(labels.drop("component").join(
                linked.withColumnRenamed("node", "set_id"), "set_id", "left"
            ).select("set_id", "n", "short", F.coalesce("component", "set_id").alias("component")), "set-groups")
        if not joining:
            break
        joining = found.count() * 20 > active.select("set_id").distinct().count()

    grouped = sketched.join(labels, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    first = grouped.filter(F.col("set_id").isNotNull()).groupBy("component").agg(
        F.min("doc_id").alias("component_id"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).getField("row_key").alias("first_key"),
    )
    alone = F.col("set_id").isNull()
    return grouped.join(first, "component", "left").select(
        "doc_id", "row_key", "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(alone, F.col("row_key")).otherwise(F.col("first_key")).alias("first_key"),
    )
