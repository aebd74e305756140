"""Connected components of small graphs."""

from solum.operators.components import connected_components


def test_connected_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100, 140)] + [(7, 9), (9, 7), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, 7: 7, 9: 7}


def test_components_of_named_nodes(spark):
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("B", "x"), ("é", "z")], "a string, b string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "B": "B", "x": "B", "z": "z", "é": "z"}
