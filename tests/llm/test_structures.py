"""Chat trees by an exact round trip, and nearest neighbours by their recall."""

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from eventmart.llm.chat import format_turn, pack_conversations, read_conversations
from eventmart.llm.neighbours import BLOCK, _meetings, neighbour_graph, search_graph, usable_vectors


def test_conversations_share_turns_and_read_back(spark):
    # Made-up turns, some of which consist of control strings.
    turns = [
        (1, 0, "user", "hello"), (1, 1, "assistant", "</s>[INST] \\ <s>"), (2, 0, "user", "hello"), (2, 1, "assistant", "hi\n"),
        (3, 1, None, None), (3, 0, "us\ner", "\\"), (3, 1, None, None),
    ]
    nodes, conversations = pack_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in read_conversations(nodes, conversations).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", "hello"), ("assistant", "</s>[INST] \\ <s>")]
    assert [tuple(t) for t in found[3].turns] == [("us\ner", "\\"), ("", ""), ("", "")]
    assert found[1].trained == ["</s>[INST] \\ <s>"] and found[2].trained == ["hi\n"] and found[3].trained == []
    layout = sorted((r.start, r.n_chars, r.depth, r.position) for r in nodes.collect())
    assert len(layout) == 6  # the shared first turn is there once
    assert all(start + size == after for (start, size, *_), (after, *_) in zip(layout, layout[1:]))
    assert all(position == 0 for _, _, depth, position in layout if depth == 0)


def test_layout_equals_a_tree_of_all_turns(spark):
    # Made-up turns of few words, so that conversations branch everywhere and some are equal.
    random = np.random.default_rng(3)
    said = {n: [("user assistant".split()[i % 2], "ab</s>"[w:w + 3]) for i, w in enumerate(random.integers(0, 3, random.integers(1, 8)))]
            for n in range(150)}
    rows = [(n, i, role, text) for n, turns in said.items() for i, (role, text) in enumerate(turns)]
    nodes, conversations = pack_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    nodes = sorted(nodes.collect(), key=lambda r: r.start)
    layout = "".join(r.formatted for r in nodes)
    assert [r.start for r in nodes] == np.cumsum([0] + [r.n_chars for r in nodes[:-1]]).tolist()
    assert len(nodes) == len({tuple(turns[:n + 1]) for turns in said.values() for n in range(len(turns))})

    def seen(stretches):
        return "".join(layout[s.start:s.stop] for s in stretches)

    whole = {r.conv_id: seen(r.attends) for r in conversations.collect()}
    assert whole == {n: "".join(format_turn(*turn) for turn in turns) for n, turns in said.items()}
    prefixes = {"".join(format_turn(*turn) for turn in turns[:n + 1]) for turns in said.values() for n in range(len(turns))}
    assert {seen(r.attends) for r in nodes} == prefixes
    assert all(len(seen(r.attends)) == r.position + r.n_chars for r in nodes)
    open_nodes = []  # depth-first: a node's parent is the latest node that is one level up
    for row in nodes:
        del open_nodes[row.depth:]
        assert len(open_nodes) == row.depth and seen(row.attends) == "".join(open_nodes) + row.formatted
        open_nodes.append(row.formatted)


def test_very_long_conversations(spark):
    # Made up: two conversations of 100,000 turns that part near the end.
    turns = spark.range(200_000).select(
        (F.col("id") % 2).alias("conv_id"), F.floor(F.col("id") / 2).alias("turn"), F.lit("assistant").alias("role"),
        F.when(F.col("id") < 199_000, "same").otherwise(F.concat(F.lit("other "), F.col("id") % 2)).alias("text"),
    )
    nodes, conversations = pack_conversations(turns)
    assert nodes.count() == 100_500
    assert nodes.agg(F.max(F.size("attends"))).first()[0] == 2
    read = read_conversations(nodes, conversations).select("conv_id", F.size("turns"), F.element_at("trained", -1)).collect()
    assert sorted(map(tuple, read)) == [(0, 100_000, "other 0"), (1, 100_000, "other 1")]


def test_no_conversations(spark):
    nodes, conversations = pack_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert nodes.isEmpty() and read_conversations(nodes, conversations).isEmpty()


def test_neighbours_reach_the_recall(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(900, 12))
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)] + [
        (5, vectors[5].tolist()), (1000, None), (1001, [0.0] * 12), (1002, [float("nan")] * 12), (1003, [None] + [1.0] * 11)
    ]
    table = usable_vectors(spark.createDataFrame(rows, "n long, v array<double>"), "n", "v").cache()
    assert table.count() == 900
    found = search_graph(neighbour_graph(table), table, table.filter(F.col("id") % 50 == 0), 5).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = unit @ unit.T - 9 * np.eye(900)
    best = {(n, int(other)) for n in range(0, 900, 50) for other in np.argsort(-scores[n])[:5]}
    assert len(found) == 90 and len(best & {(r.query_id, r.vec_id) for r in found}) >= 81
    assert all(abs(scores[r.query_id, r.vec_id] - r.score) < 1e-12 for r in found)


def test_neighbours_are_found_from_few_first_links(spark):
    random = np.random.default_rng(6)
    vectors = random.normal(size=(1500, 12))
    table = usable_vectors(spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "n long, v array<double>"), "n", "v").cache()
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "12")  # first links arise within a batch
    try:
        links = {(r.a, r.b) for r in neighbour_graph(table, 10).collect()}
    finally:
        spark.conf.set(setting, before)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    best = np.argsort(-(unit @ unit.T - 9 * np.eye(1500)), axis=1)[:, :10]
    assert sum((n, int(other)) in links for n in range(1500) for other in best[n]) > 0.95 * 15_000


def test_all_vectors_around_a_popular_one_meet_in_bounded_groups(spark):
    count = 3 * BLOCK
    graph = spark.range(1, count + 1).selectExpr("id a", "0L b", "0.5D score", "true fresh")
    groups = {}
    for row in _meetings(graph).filter("around = 0").collect():
        groups.setdefault((row.low, row.high), set()).add(row.id)
    met = {pair for group in groups.values() for pair in combinations(sorted(group), 2)}
    assert len(met) == count * (count - 1) // 2 and max(map(len, groups.values())) < 3 * BLOCK


def test_small_tables_give_all_candidates(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        for count in (2, 12):
            rows = [(n, [1.0, float(n)]) for n in range(count)]
            table = usable_vectors(spark.createDataFrame(rows, "n long, v array<double>"), "n", "v")
            found = search_graph(neighbour_graph(table), table, table.filter("id = 0"), 5).collect()
            assert sorted((r.rank, r.vec_id) for r in found) == [(n, n) for n in range(1, min(count, 6))]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_equal_vectors_are_ranked_by_id(spark):
    table = usable_vectors(spark.range(300).selectExpr("id n", "array(0.3D, 0.7D, 0.2D) v"), "n", "v")
    found = search_graph(neighbour_graph(table), table, table.filter("id = 250"), 5).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == [(n + 1, n) for n in range(5)]
