"""Connected components of long chains, stars and separate pieces."""

from eventmart.operators.components import connected_components, linked_nodes


def test_long_chain_is_one_group(spark):
    links = [(f"P{n:03}", f"C{n + side:03}") for n in range(170) for side in (0, 1)] + [("Q", "Z1"), ("Q", "Z2"), ("R", "Y")]
    groups = connected_components(spark.createDataFrame(links, "policy string, customer string"), "policy", "customer")
    found = {row.customer: row.component for row in groups.collect()}
    assert len(found) == 174
    assert {found[f"C{n:03}"] for n in range(171)} == {"C000"}
    assert (found["Z1"], found["Z2"], found["Y"]) == ("Z1", "Z1", "Y")


def test_nulls_and_loops_link_nothing(spark):
    edges = spark.createDataFrame([(1, 1), (2, None), (5, 4), (4, 5)], "a long, b long")
    assert [tuple(row) for row in linked_nodes(edges).collect()] == [(5, 4)]
