"""Approximate nearest neighbours by cosine, from a neighbour graph.

NN-descent rests on one observation: a neighbour of a neighbour is likely a neighbour. Trees of random
cuts give every vector some first neighbours. Then, round by round, all vectors that are linked to the
same one are introduced to each other, and each keeps the best it has met, until few links change. A
query walks the finished graph greedily: it looks at the neighbours of the best vectors found so far
until none gets closer.

Every round moves links with their vectors through joins and aggregations keyed by vector id. They are
dealt to groups of a bounded size, whose number grows with the links. The links around a popular vector
are cut into blocks, and every two blocks meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.text import map_slices
from eventmart.session import materialize

LINKS = "a long, b long, score double"
# Links in a block around a popular vector; up to two blocks meet at once.
BLOCK = 200
LEAF = 200
# Links to one vector that a search follows backwards.
BACKWARD = 100
# Vectors in a tree of random cuts, and ends of links in a group of a round.
TREE = 2000
GROUP = 50_000
# Rounds end when a smaller share of the links is new.
SETTLED = 0.01


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that have a direction; one row for each id."""
    vector = F.col(vector_column).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        table.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
        .filter(F.col("id").isNotNull() & sound & F.exists("vector", lambda x: x != 0)).dropDuplicates(["id"])
    )


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal length as a matrix of unit vectors."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1).astype(np.float64)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _cosines(unit: np.ndarray) -> np.ndarray:
    """All cosines, without the last digits, which differ from one product to another."""
    return np.round(unit @ unit.T, 12)


def _closest(ids: np.ndarray, unit: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``count`` of a batch for each of its members."""
    scores = _cosines(unit)
    scores[ids[:, None] == ids[None, :]] = -2
    count = min(count, len(ids) - 1)
    best = np.argpartition(-scores, count - 1, axis=1)[:, :count] if count else np.empty((len(ids), 0), int)
    found = np.take_along_axis(scores, best, 1).ravel()
    kept = found > -2
    return np.repeat(ids, count)[kept], ids[best].ravel()[kept], found[kept]


def _links(found: list[tuple]) -> pa.RecordBatch:
    columns = [np.concatenate(parts) for parts in zip(*found)] if found else [np.empty(0)] * 3
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0].astype(np.int64)), pa.array(columns[1].astype(np.int64)), pa.array(columns[2].astype(float))],
        names=["a", "b", "score"],
    )


def _first_links(vectors: DataFrame, seed: int, count: int, trees: int) -> DataFrame:
    """Neighbours within the leaves of trees of random cuts, each over one range of the vectors."""

    def leaves(batches):
        random = np.random.default_rng(seed)
        for batch in batches:
            ids, unit = batch.column("id").to_numpy(), _matrix(batch.column("vector"))
            waiting, found = [np.arange(len(ids))], []
            while waiting:
                rows = waiting.pop()
                if len(rows) > LEAF:
                    order = np.argsort(unit[rows] @ random.normal(size=unit.shape[1]), kind="stable")
                    waiting += np.array_split(rows[order], 2)
                elif len(rows) > 1:
                    found.append(_closest(ids[rows], unit[rows], count))
            yield _links(found)

    size = F.size("vector")
    cut = np.random.default_rng(seed).normal(size=4096).tolist()
    along = F.aggregate(
        F.zip_with("vector", F.slice(F.array(*map(F.lit, cut[:64])), F.lit(1), size), lambda x, y: x * F.coalesce(y, F.lit(0.0))),
        F.lit(0.0), lambda total, x: total + x,
    ) / F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    # In order, equal vectors by a hash, so that batches and leaves of different trees hold different vectors.
    order = (along, F.xxhash64("id", F.lit(seed)))
    return vectors.repartitionByRange(trees, *order).sortWithinPartitions(*order).mapInArrow(leaves, LINKS)


def _keep_best(links: DataFrame, count: int) -> DataFrame:
    """The closest ``count`` links of each vector, the smaller ids among equals; ``fresh`` if found just now."""
    once = links.groupBy("a", "b").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh"))
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "b", "fresh"))), 1, count)
    return once.groupBy("a").agg(best.alias("best")).select("a", F.explode("best").alias("link")).select(
        "a", F.col("link.b").alias("b"), (-F.col("link.far")).alias("score"), F.col("link.fresh").alias("fresh")
    )


def _meetings(graph: DataFrame) -> DataFrame:
    """``id``, ``fresh``, and the ``around``, ``low`` and ``high`` that it shares with those it is to meet.

    Both ends of a link meet around each other, unless no link there is fresh.
    """
    near = graph.select(F.col("b").alias("id"), F.col("a").alias("around"), "fresh").union(
        graph.select(F.col("a").alias("id"), F.col("b").alias("around"), "fresh")
    ).groupBy("around", "id").agg(F.max("fresh").alias("fresh"))
    blocks = F.when(F.count("*") > 2 * BLOCK, F.ceil(F.count("*") / BLOCK)).otherwise(1).cast("int")
    sizes = near.groupBy("around").agg(blocks.alias("blocks"), F.max("fresh").alias("any")).filter("any").drop("any")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.expr("explode(if(blocks = 1, array(0), array_remove(sequence(0, blocks - 1), own)))")
    return near.join(sizes, "around").withColumn("own", own).select("id", "fresh", "around", "own", others.alias("other")).select(
        "id", "fresh", "around", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )


def _introduce(table: pa.Table, count: int) -> pa.Table:
    """Links between vectors that meet, if one of them is fresh there and they may be among the best."""
    table = table.sort_by([(name, "ascending") for name in ("around", "low", "high", "id")])
    ids, fresh, least = (table.column(name).to_numpy() for name in ("id", "fresh", "least"))
    keys = np.stack([table.column(name).to_numpy() for name in ("around", "low", "high")])
    unit, found = _matrix(table.column("vector")), []
    edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), len(ids)]
    for start, stop in zip(edges, edges[1:]):
        part = slice(start, stop)
        scores = _cosines(unit[part])
        scores[(scores < least[part, None]) | ~(fresh[part, None] | fresh[None, part])] = -3
        np.fill_diagonal(scores, -3)
        # No more than the best of one meeting can stay, the smaller ids among equals.
        best = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        kept = np.take_along_axis(scores, best, 1)
        one, at = np.nonzero(kept > -3)
        found.append((ids[part][one], ids[part][best[one, at]], kept[one, at]))
    return pa.Table.from_batches([_links(found)])


def neighbour_graph(vectors: DataFrame, count: int = 24) -> DataFrame:
    """Links ``a`` -> ``b`` with ``score`` (cosine): about the ``count`` nearest of every vector.

    ``vectors`` comes from :func:`usable_vectors`; all must have the same length.
    """
    size = vectors.count()
    # Single precision halves what travels; the largest component becomes 1, so that none overflows.
    largest = F.array_max(F.transform("vector", F.abs))
    light = vectors.select("id", F.transform("vector", lambda x: x / largest).cast("array<float>").alias("vector"))
    first = _first_links(light, 1, count, max(1, size // TREE))
    for seed in (2, 3):
        first = first.union(_first_links(light, seed, count, max(1, size // TREE)))
    graph = materialize(_keep_best(first.withColumn("fresh", F.lit(True)), count), "neighbours")
    groups = max(1, 2 * count * size // GROUP)
    while graph.filter("fresh").count() > SETTLED * count * size:
        least = graph.groupBy("a").agg(F.when(F.count("*") < count, -2.0).otherwise(F.min("score")).alias("least"))
        known = light.join(least, F.col("id") == F.col("a"), "left").select("id", "vector", F.coalesce("least", F.lit(-2.0)).alias("least"))
        met = _meetings(graph).join(known, "id").withColumn(
            "part", F.pmod(F.xxhash64("around", "low", "high"), F.lit(groups))
        ).groupBy("part").applyInArrow(lambda table: _introduce(table, count), LINKS)
        graph = materialize(_keep_best(
            graph.withColumn("fresh", F.lit(False)).union(met.withColumn("fresh", F.lit(True))), count
        ), "neighbours")
    return graph


def search_graph(graph: DataFrame, vectors: DataFrame, queries: DataFrame, nearest: int, beam: int = 200) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the nearest vectors of each query.

    ``queries`` are rows of ``vectors``, whose own links are the start. Each step follows the links, in
    both directions, of the ``beam`` best vectors that were not followed yet, until no query finds a
    better one. Of the links that lead to a popular vector, the closest ``BACKWARD`` are followed back, so
    that a step's rows grow with the queries alone. Each query keeps one row: its best vectors, and the ids
    it has seen. Scores are cosines in double precision; equal ones are ranked by id.
    """
    closest = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("score"), "a"))
    backward = graph.withColumn("place", closest).filter(F.col("place") <= BACKWARD)
    both = materialize(graph.select("a", "b").union(backward.select("b", "a")).distinct(), "graph-links")
    asked = queries.select(F.col("id").alias("query_id"), F.col("vector").alias("query"))

    def cosine(part: pa.RecordBatch) -> dict:
        left, right = (
            part.column(name).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1) for name in ("query", "vector")
        )
        norms = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
        return {"query_id": part.column("query_id"), "id": part.column("id"), "score": (left * right).sum(axis=1) / norms}

    state = asked.select(
        "query_id", F.array().cast("array<struct<far:double,id:bigint,followed:boolean>>").alias("best"),
        F.array("query_id").alias("seen"),
    )
    ahead = asked.select("query_id", F.col("query_id").alias("id"))
    while not ahead.isEmpty():
        linked = ahead.join(both, F.col("id") == F.col("a")).groupBy("query_id").agg(F.collect_set("b").alias("linked"))
        new = linked.join(state, "query_id").select("query_id", F.explode(F.array_except("linked", "seen")).alias("id"))
        scored = map_slices(
            new.join(vectors, "id").join(asked, "query_id").select("query_id", "id", "query", "vector"),
            cosine, "query_id long, id long, score double",
        )
        found = scored.groupBy("query_id").agg(F.collect_list(
            F.struct((-F.col("score")).alias("far"), "id", F.lit(False).alias("followed"))
        ).alias("found"))
        followed = F.transform("best", lambda x: F.struct(x.far.alias("far"), x.id.alias("id"), F.lit(True).alias("followed")))
        more = F.coalesce("found", F.array().cast("array<struct<far:double,id:bigint,followed:boolean>>"))
        state = materialize(state.join(found, "query_id", "left").select(
            "query_id", F.slice(F.sort_array(F.concat(followed, more)), 1, beam).alias("best"),
            F.concat("seen", F.transform(more, lambda x: x.id)).alias("seen"),
        ), "best-vectors")
        ahead = state.select("query_id", F.explode(F.filter("best", lambda x: ~x.followed)).alias("next")).select(
            "query_id", F.col("next.id").alias("id")
        )
    return state.select("query_id", F.posexplode(F.slice("best", 1, nearest)).alias("at", "found")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("found.id").alias("vec_id"), (-F.col("found.far")).alias("score")
    )
