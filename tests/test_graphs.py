"""Test graph algorithms against brute-force references on random graphs and worst-case topologies."""

from collections import Counter, defaultdict
from functools import cache
from random import Random

from modelyard import scratch
from modelyard.operators import graphs
from modelyard.operators.dependencies import dependency_levels
from tests.support import to_multiset, create_df


def random_edges(seed, n_nodes, n_edges):
    rng = Random(seed)
    return [
        (str(rng.randrange(n_nodes)), str(rng.randrange(n_nodes)))
        for _ in range(n_edges)
    ]


def chain_edges(length):
    return [(f"{node:03d}", f"{node + 1:03d}") for node in range(length)]


SHALLOW_GRAPHS = {
    "sparse": random_edges(1, 24, 20),
    "dense": random_edges(2, 10, 25),
    "linked cycles": [tuple(edge) for edge in "ab ba bc cd de ed ef fg gf ag".split()],
}
ALL_GRAPHS = {
    **SHALLOW_GRAPHS,
    "chain": chain_edges(70),
    "ring": [*chain_edges(20), ("020", "000")],
    "ladder": [
        (f"{level}{source}", f"{level + 1}{target}")
        for level in range(12)
        for source in "ab"
        for target in "ab"
    ],
}


def create_edges_df(spark, named_graphs):
    rows = [
        (name, *edge)
        for name, edges in named_graphs.items()
        for edge in [*edges, ("x", None), ("y", "y")]
    ]
    return create_df(spark, "graph string, source string, target string", rows)


def reference_shortest_paths(edges):
    """Return ``{(source, target): (hops, n_paths)}`` using breadth-first search."""
    edges, paths = set(edges), {}
    for source in {source for source, _ in edges}:
        visited, frontier, hops = {source}, {source: 1}, 0
        while frontier:
            next_frontier, hops = Counter(), hops + 1
            for node, target in edges:
                if node in frontier and target not in visited:
                    next_frontier[target] += frontier[node]
            paths.update(
                {
                    (source, target): (hops, n_paths)
                    for target, n_paths in next_frontier.items()
                }
            )
            visited = visited | set(next_frontier)
            frontier = next_frontier
    return paths


def reference_component_levels(edges):
    paths = reference_shortest_paths(edges)
    nodes = {node for pair in paths for node in pair}

    @cache
    def get_component(node):
        return frozenset(
            {
                node,
                *(
                    other
                    for other in nodes
                    if (node, other) in paths and (other, node) in paths
                ),
            }
        )

    @cache
    def get_level(component):
        return max(
            (
                get_level(get_component(target)) + 1
                for source, target in edges
                if source in component and target not in component
            ),
            default=0,
        )

    return {(get_component(node), get_level(get_component(node))) for node in nodes}


def group_nodes_by_label(labelled_nodes):
    """Group nodes by label and return a set of ``(nodes, *label[1:])`` tuples."""
    nodes_by_label = defaultdict(set)
    for node, *label in labelled_nodes:
        nodes_by_label[tuple(label)].add(node)
    return {(frozenset(nodes), *label[1:]) for label, nodes in nodes_by_label.items()}


def test_shortest_path_lengths_and_counts_match_reference(spark):
    expected = [
        (name, *pair, *stats)
        for name, edges in ALL_GRAPHS.items()
        for pair, stats in reference_shortest_paths(edges).items()
    ]
    assert to_multiset(
        graphs.shortest_paths(
            create_edges_df(spark, ALL_GRAPHS), ["graph"], count_paths=True
        )
    ) == to_multiset(expected)


def test_connected_components_match_reference(spark):
    components_df = graphs.connected_components(
        create_edges_df(spark, ALL_GRAPHS), ["graph"]
    ).select("node", "component", "graph")
    undirected_graphs = {
        name: [*edges, *(edge[::-1] for edge in edges)]
        for name, edges in ALL_GRAPHS.items()
    }
    expected = {
        (component, name)
        for name, edges in undirected_graphs.items()
        for component, _ in reference_component_levels(edges)
    }
    assert group_nodes_by_label(components_df.collect()) == expected


def test_finds_roots_of_forest(spark):
    edges_df = create_df(
        spark,
        "source string, target string",
        [*chain_edges(9), ("leaf", "004"), ("a", "b")],
    )
    assert to_multiset(graphs.find_roots(edges_df, []).select("target")) == {
        ("009",): 10,
        ("b",): 1,
    }


def test_dependency_levels_match_reference(spark):
    named_graphs = {
        **ALL_GRAPHS,
        **{f"small {seed}": random_edges(seed, 8, seed % 17) for seed in range(200)},
    }
    named_graphs["wide"] = [
        (str(source), str(target)) for source in range(7) for target in range(source)
    ]
    levels_df = dependency_levels(create_edges_df(spark, named_graphs), ["graph"])
    expected = {
        (*component_level, name)
        for name, edges in named_graphs.items()
        for component_level in reference_component_levels(edges)
    }
    assert (
        group_nodes_by_label(
            levels_df.select("node", "cycle", "level", "graph").collect()
        )
        == expected
    )


def test_deep_chain_converges_in_few_steps(spark, monkeypatch):
    calls, original_measured = [], scratch.measured
    monkeypatch.setattr(
        scratch, "measured", lambda *args: calls.append(1) or original_measured(*args)
    )
    levels_df = dependency_levels(
        spark.range(1_000).selectExpr("id + 1 AS source", "id AS target"), []
    )
    assert to_multiset(levels_df.select("node", "cycle", "level")) == to_multiset(
        (node, node, node) for node in range(1_001)
    )
    assert len(calls) < 150


def test_dependency_levels_of_acyclic_star_graph(spark):
    levels_df = dependency_levels(
        create_df(
            spark, "source string, target string", [("fact", "a"), ("fact", "b")]
        ),
        [],
    )
    assert to_multiset(levels_df.select("node", "cycle", "level")) == to_multiset(
        [("fact", "fact", 1), ("a", "a", 0), ("b", "b", 0)]
    )
