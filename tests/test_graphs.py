"""Test the iterative graph algorithms against sequential reference implementations on chains, hubs and random graphs."""

from itertools import pairwise
from random import Random

from tests.building import make_df
from tests.comparing import assert_rows_equal
from townledger import graphs
from townledger.records.link_review import greedy_matching
from townledger.records.pensions import resolve_hubs


def test_resolve_hubs_finds_roots_of_long_chain_and_random_forest(spark):
    rng = Random(1)
    forests = {
        "chain": {node: node + 1 if node < 300 else None for node in range(301)},
        "random": {
            node: rng.randrange(node) if node % 17 else None for node in range(200)
        },
    }
    expected = []
    for name, parents in forests.items():
        for node in parents:
            root, hops = node, 0
            while parents[root] is not None:
                root, hops = parents[root], hops + 1
            expected.append((name, node, root, hops))
    rows = [
        (name, *edge) for name, parents in forests.items() for edge in parents.items()
    ]
    assert_rows_equal(
        resolve_hubs(
            make_df(spark, "period string, cod_inss int, next_code int", rows)
        ),
        expected,
    )


def test_connected_components_of_chains_hub_and_random_graph(spark):
    rng = Random(2)
    edge_lists = {
        "ordered chain": list(pairwise(range(300))),
        "shuffled chain": list(pairwise(rng.sample(range(300), 300))),
        "hub": [(500, node) for node in range(100)],
        "random": [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
        + [(7, 7)],
    }
    expected = []
    for name, edges in edge_lists.items():
        component_by_node = {node: {node} for edge in edges for node in edge}
        for left, right in edges:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node |= dict.fromkeys(merged, merged)
        expected += [
            (name, node, min(members))
            for node, members in component_by_node.items()
            if node != min(members)
        ]
    rows = [(name, *edge) for name, edges in edge_lists.items() for edge in edges]
    assert_rows_equal(
        graphs.connected_components(
            make_df(spark, "graph string, node int, neighbour int", rows), ["graph"]
        ),
        expected,
    )


def test_greedy_matching_equals_sequential_reference(spark):
    rng = Random(3)
    chain_edges = [(100 + step // 2, 100 + (step + 1) // 2) for step in range(8)]
    ordered_edges = (
        list(dict.fromkeys((rng.randrange(25), rng.randrange(25)) for _ in range(120)))
        + chain_edges
    )
    pairs = [(*pair, priority) for priority, pair in enumerate(ordered_edges)]
    expected = []
    for pair in pairs:
        if all(pair[0] != matched[0] and pair[1] != matched[1] for matched in expected):
            expected.append(pair)
    assert_rows_equal(
        greedy_matching(
            make_df(spark, "a int, b int, priority int", pairs), ["a"], ["b"]
        ),
        expected,
    )
