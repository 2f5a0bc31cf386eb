"""Tests comparing the graph algorithms with brute-force results on small random graphs and extreme topologies."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from bestiary.operators import graphs
from tests.helpers import row_multiset, make_df, collect_tuples


def generate_random_edges(seed, acyclic=False):
    """Generate 40 disjoint eight-node graphs and two long paths, one with an external entry edge into every node."""
    rng = random.Random(seed)
    ids = rng.sample(range(-(10**6), 10**6), 360)
    edges = {
        *pairwise(ids[320:340]),
        *pairwise(ids[340:350]),
        *zip(ids[350:], ids[340:350]),
    }
    # Self-loops keep these entry nodes from being roots, although no other node reaches them.
    edges |= (
        set() if acyclic else {(entry_node, entry_node) for entry_node in ids[351:]}
    )
    for offset in range(0, 320, 8):
        for _ in range(rng.randint(2, 12)):
            src, dst = (
                sorted(rng.sample(range(8), 2))
                if acyclic
                else rng.choices(range(8), k=2)
            )
            edges.add((ids[offset + src], ids[offset + dst]))
    return sorted(edges)


def build_adjacency_list(edges):
    children = defaultdict(list)
    for src, dst in edges:
        children[src].append(dst)
    return children


def shortest_path_lengths(start, edges):
    """Return the length of the shortest non-empty path from `start` to each reachable node."""
    children, distances, frontier, depth = build_adjacency_list(edges), {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {child for parent in frontier for child in children[parent]} - set(
            distances
        )
        distances |= dict.fromkeys(frontier, depth)
    return distances


def get_nodes(edges):
    return {node for edge in edges for node in edge}


def get_roots(edges):
    return {src for src, _ in edges} - {dst for _, dst in edges}


def make_edges_df(spark, edges):
    return make_df(spark, "src bigint, dst bigint", list(edges))


def count_walks_from(spark, start_counts, edges):
    start_counts = make_df(
        spark, "node bigint, walks bigint", list(start_counts.items())
    )
    return graphs.count_walks(start_counts, make_edges_df(spark, edges))


def test_counts_walks_per_depth_with_parallel_edges(spark):
    edges = generate_random_edges(1, acyclic=True)
    edges += edges[::7]
    start_counts = frontier = Counter(dict.fromkeys(get_roots(edges), 2))
    expected = []
    children = build_adjacency_list(edges)
    for depth in range(len(edges)):
        expected += [(node, depth, walks) for node, walks in frontier.items()]
        frontier = Counter(
            child for node in frontier.elements() for child in children[node]
        )
    assert row_multiset(count_walks_from(spark, start_counts, edges)) == row_multiset(
        expected
    )


def test_counts_exponentially_many_walks_without_enumerating_them(spark):
    edges = [(src, src + 1) for src in range(9)] * 200
    walk_counts = {
        node: count
        for node, _, count in collect_tuples(count_walks_from(spark, {0: 1}, edges))
    }
    assert walk_counts[8] == 200**8
    assert walk_counts[9] is None


@pytest.mark.parametrize(
    "links",
    [
        [(1, 2), (2, 2)],
        [(1, 2), (2, 3), (3, 2)],
        [*pairwise(range(1, 13)), (12, 6)],
        [(1, 9), (1, 8), (9, 8), (8, 7), (7, 9), (7, 2), (2, 3), (3, 2)],
    ],
    ids=["self-loop", "pair", "long", "entered twice"],
)
def test_reachable_cycle_raises_cycle_error(spark, links):
    with pytest.raises(graphs.CycleError):
        count_walks_from(spark, {1: 1}, links)


def test_reachable_nodes(spark):
    edges = generate_random_edges(2)
    roots = get_roots(edges)
    expected = roots.union(*(shortest_path_lengths(root, edges) for root in roots))
    reachable_df = graphs.find_reachable_nodes(
        make_df(spark, "node bigint", [(root,) for root in roots]),
        make_edges_df(spark, edges),
    )
    assert row_multiset(reachable_df) == row_multiset([(node,) for node in expected])


def test_root_to_leaf_paths_do_not_revisit_nodes(spark):
    edges = generate_random_edges(3)
    children = build_adjacency_list(edges)

    def extend_path(path):
        if not children[path[-1]]:
            yield path
        for child in children[path[-1]]:
            if child not in path:
                yield from extend_path((*path, child))

    labels = {node: f"n{node}" for node in get_nodes(edges) if node % 3}
    expected = [
        (path, tuple(map(labels.get, path)))
        for root in get_roots(edges)
        for path in extend_path((root,))
    ]
    labels_df = make_df(spark, "node bigint, label string", list(labels.items()))
    actual = collect_tuples(
        graphs.root_to_leaf_paths(make_edges_df(spark, edges), labels_df)
    )
    assert row_multiset(
        [(tuple(path), tuple(path_labels)) for path, path_labels in actual]
    ) == row_multiset(expected)


def test_transitive_closure_returns_shortest_path_lengths(spark):
    edges = generate_random_edges(4)
    expected = [
        (src, dst, n)
        for src in get_nodes(edges)
        for dst, n in shortest_path_lengths(src, edges).items()
        if src != dst
    ]
    assert row_multiset(
        graphs.transitive_closure(make_edges_df(spark, edges))
    ) == row_multiset(expected)


def test_connected_components_ignore_edge_direction(spark):
    edges = generate_random_edges(5)
    undirected_edges = edges + [(dst, src) for src, dst in edges]
    nodes_by_component = defaultdict(list)
    for node, component in collect_tuples(
        graphs.connected_components(make_edges_df(spark, edges))
    ):
        nodes_by_component[component].append(node)
    expected = {
        tuple(sorted(shortest_path_lengths(node, undirected_edges)))
        for node in get_nodes(edges)
    }
    assert row_multiset(
        [tuple(sorted(nodes)) for nodes in nodes_by_component.values()]
    ) == row_multiset(list(expected))


def test_traversals_scale_to_long_path_graph(spark):
    edges_df = spark.range(20_000).selectExpr("id AS src", "id + 1 AS dst")
    start_df = make_df(spark, "node bigint, walks bigint", [(7, 1)])
    assert row_multiset(graphs.count_walks(start_df, edges_df)) == row_multiset(
        [(node, node - 7, 1) for node in range(7, 20_001)]
    )
    assert graphs.find_reachable_nodes(start_df, edges_df).count() == 20_001 - 7
    paths_df = graphs.root_to_leaf_paths(
        edges_df.filter("src < 700"), make_df(spark, "node bigint, label string", [])
    )
    assert collect_tuples(paths_df.select("nodes")) == [(list(range(701)),)]


@pytest.mark.parametrize("length", [3, 4, 5, 6, 24, 25, 26])
def test_counts_walks_for_path_lengths_near_iteration_boundaries(spark, length):
    edges = [*pairwise(range(length + 1)), (-1, -2), (-2, -1)]
    assert row_multiset(count_walks_from(spark, {0: 1}, edges)) == row_multiset(
        [(node, node, 1) for node in range(length + 1)]
    )


def test_long_path_graph_is_single_component(spark):
    edges_df = spark.range(20_000).selectExpr("id AS src", "id + 1 AS dst")
    assert collect_tuples(
        graphs.connected_components(edges_df)
        .groupBy("component")
        .count()
        .select("count")
    ) == [(20_001,)]


@pytest.mark.parametrize("seed", [6, 7])
def test_cycle_detection_excludes_nodes_between_cycles(spark, seed):
    edges = generate_random_edges(seed)
    expected = [
        (node,)
        for node in get_nodes(edges)
        if node in shortest_path_lengths(node, edges)
    ]
    assert row_multiset(
        graphs.find_cycle_nodes(make_edges_df(spark, edges))
    ) == row_multiset(expected)
