"""Connected components and tree closures against brute force."""

import random

import pytest

from relata.operators import components, hierarchy


def _brute_components(edges, vertices):
    label = {v: v for v in vertices}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            for v in (a, b):
                if label[v] != low:
                    label[v], changed = low, True
    return label


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_brute_force(spark, seed):
    rng = random.Random(seed)
    # A long chain (many rounds) plus random edges.
    edges = [(i, i + 1) for i in range(0, 30)] + [(rng.randint(40, 200), rng.randint(40, 200)) for _ in range(120)]
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["vertex"]: r["component"] for r in components.connected_components(df).collect()}
    vertices = {v for e in edges for v in e}
    assert got == _brute_components(edges, vertices)


def test_star_edges_link_to_smallest(spark):
    df = spark.createDataFrame([(5, "x"), (3, "x"), (9, "x"), (4, None), (7, "y")], "id bigint, k string")
    assert sorted(tuple(r) for r in components.star_edges(df, "id", ["k"]).collect()) == [(3, 5), (3, 9)]


def test_tree_closure_depth_and_roots(spark):
    nodes = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 2), (5, None), (6, 99)], "id int, parent int")
    closure = hierarchy.ancestors(nodes, "id", "parent")
    pairs = {(r["node"], r["ancestor"], r["distance"]) for r in closure.collect()}
    assert (3, 1, 2) in pairs and (4, 2, 1) in pairs and (5, 5, 0) in pairs
    info = {r["node"]: (r["depth"], r["root"]) for r in hierarchy.depths_and_roots(nodes, "id", "parent", closure).collect()}
    assert info[3] == (2, 1) and info[1] == (0, 1) and info[5] == (0, 5)
    assert info[6] == (None, None)


def test_tree_cycle_fails(spark):
    nodes = spark.createDataFrame([(1, 2), (2, 1)], "id int, parent int")
    with pytest.raises(Exception):
        hierarchy.ancestors(nodes, "id", "parent").collect()


def test_long_chain_is_one_component(spark):
    edges = spark.range(1, 3000).selectExpr("id AS src", "id + 1 AS dst")
    got = components.connected_components(edges)
    assert got.count() == 3000 and got.select("component").distinct().collect() == [(1,)]


def test_tree_of_many_levels(spark):
    nodes = spark.range(300).selectExpr("id", "CASE WHEN id > 0 THEN id - 1 END AS parent")
    deepest = hierarchy.ancestors(nodes, "id", "parent").filter("node = 299")
    assert {(r.ancestor, r.distance) for r in deepest.collect()} == {(i, 299 - i) for i in range(300)}


def test_cycle_is_reported(spark):
    nodes = spark.createDataFrame([(1, 2), (2, 1)], "id int, parent int")
    with pytest.raises(hierarchy.CycleError):
        hierarchy.ancestors(nodes, "id", "parent")
