"""Algorithms on a directed graph, represented as a DataFrame of non-null edges (`src`, `dst`).

There is no depth limit. Each algorithm iterates joins until convergence and writes its state to the shared
checkpoint directory after every pass, which truncates the query plan and tolerates executor loss.
Each pass covers several hops, since planning and checkpointing cost more than a hop over a small frontier.
`edges` is read in every pass, so materialize it unless it is a simple table scan.
Traversals skip one pass if `edges` has a `to_junction` column, indicating whether `dst` is a start node or
has other incoming edges.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.operators.joins import join_on_values, look_up, union_all
from bestiary.sources.scratch import materialize, materialize_with_metrics

HOPS_PER_PASS = 4
_NEXT_HOP_COLUMNS = ("dst AS node", "depth + steps AS depth")


class CycleError(ValueError):
    """Raised when a traversal reaches a cycle and would not terminate."""


def count_walks(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (node, depth, walks), the number of walks that reach each node in exactly `depth` edges.

    `start_nodes` has one row (node, walks) per start node. Duplicate edges are counted separately. Walks
    are counted rather than enumerated, so paths that diverge and rejoin cause no row explosion. Counts
    that overflow 64 bits are null. Raises `CycleError` if a walk reaches a cycle.

    Cycle detection follows Brent's algorithm: each walk stores a visited node as a marker, reset after
    1, 2, 4, ... passes, and returning to that node indicates a cycle. When walks merge, the smallest
    marker is kept, which is guaranteed to propagate all the way around its cycle.
    """
    compressed_edges = _compress_paths(start_nodes, edges)
    junction_edges = compressed_edges.filter("to_junction")
    total_walks = F.expr("if(count(walks) = count(*), try_sum(walks), NULL) AS walks")

    frontier = start_nodes.selectExpr("node", "0L AS depth", "walks")
    visits = [frontier]
    for pass_no in count(1):
        if pass_no.bit_count() == 1:
            frontier = frontier.withColumn("passed", F.col("node"))
        levels = []
        for hop in range(1, HOPS_PER_PASS + 1):
            next_hop_groups = _expand_frontier(frontier, junction_edges).groupBy(
                *map(F.expr, _NEXT_HOP_COLUMNS)
            )
            frontier = next_hop_groups.agg(total_walks, F.expr("min(passed) AS passed"))
            levels.append(frontier.selectExpr("*", f"{hop} AS hop"))
        reached, frontier_size, cycle_node = materialize_with_metrics(
            union_all(levels),
            f"count_if(hop = {HOPS_PER_PASS})",
            "min(if(node = passed, node, NULL))",
        )
        visits.append(reached.select("node", "depth", "walks"))
        frontier = reached.filter(f"hop = {HOPS_PER_PASS}")
        if not frontier_size:
            break
        if cycle_node is not None:
            raise CycleError(
                f"Node {cycle_node} lies on a cycle that a starting node reaches."
            )

    junction_counts = union_all(visits).groupBy("node", "depth").agg(total_walks)
    non_junction_counts = _expand_frontier(
        junction_counts, compressed_edges.filter("NOT to_junction")
    ).selectExpr(*_NEXT_HOP_COLUMNS, "walks")
    return junction_counts.unionByName(non_junction_counts)


def find_reachable_nodes(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row (node) per node reachable from `start_nodes`, including the start nodes themselves."""
    frontier = start_nodes.select("node").distinct()
    compressed_edges = _compress_paths(frontier, edges)
    junction_edges = compressed_edges.filter("to_junction")

    visited = frontier.filter("false")
    while True:
        levels = [frontier.selectExpr("node", "0 AS hop")]
        for hop in range(1, HOPS_PER_PASS + 1):
            frontier = (
                _expand_frontier(frontier, junction_edges)
                .selectExpr("dst AS node")
                .distinct()
            )
            levels.append(frontier.selectExpr("node", f"{hop} AS hop"))
        min_hops = union_all(levels).groupBy("node").agg(F.expr("min(hop) AS hop"))
        new_nodes, frontier_size = materialize_with_metrics(
            min_hops.join(visited, "node", "left_anti"),
            f"count_if(hop = {HOPS_PER_PASS})",
        )
        visited = visited.unionByName(new_nodes.select("node"))
        frontier = new_nodes.filter(f"hop = {HOPS_PER_PASS}").select("node")
        if not frontier_size:
            return visited.unionByName(
                _expand_frontier(
                    visited, compressed_edges.filter("NOT to_junction")
                ).selectExpr("dst AS node")
            )


def root_to_leaf_paths(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (nodes, labels) for every path from a root node to a leaf node.

    Paths never revisit a node, so cyclic graphs are supported. `edges` must be distinct. `labels` must
    have at most one row (node, label) per node; unlabelled nodes get a null label.
    """
    labelled_edges = materialize(
        look_up(edges, labels.selectExpr("node AS dst", "label"), "dst")
    )
    parents = labelled_edges.selectExpr("src AS node").distinct()
    roots = parents.join(
        labelled_edges.selectExpr("dst AS node").distinct(), "node", "left_anti"
    )
    segments = _compress_paths(
        roots,
        labelled_edges.selectExpr(
            "src", "dst", "array(struct(dst AS node, label)) AS trail"
        ),
    )
    segments = look_up(
        segments, parents.selectExpr("node AS dst", "true AS leads_on"), "dst"
    )
    segments = materialize(segments.filter("to_junction OR leads_on IS NULL"))

    paths = roots.join(labels, "node", "left").selectExpr(
        "node", "array(struct(node, label)) AS path"
    )
    completed_paths = []
    while True:
        leaf_paths = []
        for _ in range(HOPS_PER_PASS):
            extensions = _expand_frontier(paths, segments).filter(
                "NOT array_contains(path.node, dst)"
            )
            extended_paths = extensions.selectExpr(
                "dst AS node",
                "concat(path, trail) AS path",
                "leads_on IS NULL AS at_leaf",
            )
            leaf_paths.append(extended_paths.filter("at_leaf"))
            paths = extended_paths.filter("NOT at_leaf")
        paths, num_active_paths = materialize_with_metrics(
            union_all([*leaf_paths, paths]), "count_if(NOT at_leaf)"
        )
        completed_paths.append(
            paths.filter("at_leaf").selectExpr(
                "path.node AS nodes", "path.label AS labels"
            )
        )
        paths = paths.filter("NOT at_leaf")
        if not num_active_paths:
            return union_all(completed_paths)


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return (src, dst, steps) with the shortest path length from each node to every other node it can reach.

    `edges` must be distinct. Each pass doubles the maximum distance covered by extending only the pairs
    at exactly that distance. In a tree, this generates each pair only once.
    """
    closure = frontier = edges.filter("src <> dst").selectExpr(
        "src", "dst", "1L AS steps"
    )
    for pass_no in count(1):
        extensions = closure.selectExpr("src AS via", "dst", "steps AS more_steps")
        candidate_pairs = (
            join_on_values(
                frontier.withColumnRenamed("dst", "via"), extensions, ["via"]
            )
            .filter("src <> dst")
            .groupBy("src", "dst")
            .agg(F.expr("min(steps + more_steps) AS steps"))
        )
        new_pairs, frontier_size = materialize_with_metrics(
            candidate_pairs.join(closure, ["src", "dst"], "left_anti"),
            f"count_if(steps = {2**pass_no})",
        )
        closure = closure.unionByName(new_pairs)
        frontier = new_pairs.filter(f"steps = {2**pass_no}")
        if not frontier_size:
            return closure


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every edge endpoint, ignoring direction. `component` is a representative node.

    Uses randomised contraction: each node is merged into the nearby node with the lowest hash, and only
    edges between different contracted nodes are kept for the next pass. Small components converge in one
    pass, and even a long chain needs only a logarithmic number of passes.
    """
    contractions = []
    while not contractions or not edges.isEmpty():
        neighbours = edges.selectExpr(
            "stack(4, src, dst, dst, src, src, src, dst, dst) AS (src, dst)"
        )
        min_hash_expr = f"min_by(label, xxhash64(label, {len(contractions)})) AS label"
        labels = materialize(
            _propagate_labels(
                neighbours.selectExpr("dst", "src AS label"),
                neighbours,
                [min_hash_expr],
            )
        )
        contractions.append(labels)
        crossing_edges = _label_endpoints(edges, labels).filter(
            "src_label <> dst_label"
        )
        edges = materialize(
            crossing_edges.selectExpr("src_label AS src", "dst_label AS dst").distinct()
        )

    components = contractions.pop()
    while contractions:
        final_labels = components.selectExpr("node AS label", "label AS final")
        components = look_up(contractions.pop(), final_labels, "label").selectExpr(
            "node", "coalesce(final, label) AS label"
        )
    return components.withColumnRenamed("label", "component")


def find_cycle_nodes(edges: DataFrame) -> DataFrame:
    """Return one row (node) per node that is part of a cycle.

    Each node is labelled with its minimum ancestor and minimum descendant. All nodes in a cycle share
    both labels, so edges whose endpoints differ are dropped. If the two labels are the same node, the
    edge is on a cycle through that node. The few remaining edges are rechecked in the next iteration.
    """
    cycle_edges = edges.filter("false")
    while not edges.isEmpty():
        candidate_edges = _with_min_reachable_labels(edges).filter(
            "src_label = dst_label"
        )
        cycle_edges = cycle_edges.unionByName(
            candidate_edges.filter("src_label.above = src_label.below").select(
                "src", "dst"
            )
        )
        edges = candidate_edges.filter("src_label.above <> src_label.below").select(
            "src", "dst"
        )
    return cycle_edges.selectExpr("src AS node").distinct()


def _compress_paths(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend each edge upstream until its `src` is a junction, adding `steps` and `to_junction` columns.

    A junction is a start node or a node whose in-degree is not 1. Every other node has a single parent,
    so a forest of any depth is flattened to one level, and traversals only need to visit junctions.
    If there is a `trail` array column, it is concatenated along the path.

    Uses pointer jumping: each pass multiplies the distance covered, and the row count never grows.
    Edges downstream of a cycle that has no junction are unreachable and are dropped.
    """
    column_updates = {
        "src": F.expr("coalesce(up.src, src)"),
        "steps": F.expr("coalesce(up.steps, 0) + steps"),
    }
    if "trail" in edges.columns:
        column_updates["trail"] = F.expr("coalesce(concat(up.trail, trail), trail)")

    pending = _with_junctions(start_nodes, edges).selectExpr("*", "1L AS steps")
    resolved = []
    for pass_no in count(1):
        ancestor_pointers = union_all([*resolved, pending]).filter("NOT to_junction")
        ancestor_pointers = ancestor_pointers.selectExpr(
            "dst AS src", f"struct({', '.join(column_updates)}) AS up"
        )
        for _ in range(HOPS_PER_PASS):
            pending = (
                join_on_values(pending, ancestor_pointers, ["src"], "left")
                .withColumns(column_updates)
                .drop("up")
            )
        max_steps = (HOPS_PER_PASS + 1) ** pass_no
        pending, num_boundary_edges = materialize_with_metrics(
            pending, f"count_if(steps = {max_steps - 1})"
        )
        resolved.append(pending.filter(f"steps < {max_steps}"))
        # Any reachable edge that is still pending has an upstream edge that resolved at exactly `max_steps - 1`.
        if not num_boundary_edges:
            return union_all(resolved)
        pending = pending.filter(f"steps = {max_steps}")


def _with_junctions(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    if "to_junction" in edges.columns:
        return edges
    # Add 2 to each start node's in-degree so that it is always a junction.
    incoming = edges.selectExpr("dst", "1 AS ways").unionByName(
        start_nodes.selectExpr("node AS dst", "2 AS ways")
    )
    non_junctions = (
        incoming.groupBy("dst").agg(F.expr("sum(ways) AS ways")).filter("ways = 1")
    )
    return materialize(
        look_up(edges, non_junctions, "dst").selectExpr(
            *edges.columns, "ways IS NULL AS to_junction"
        )
    )


def _with_min_reachable_labels(edges: DataFrame) -> DataFrame:
    """Label each edge endpoint with its minimum ancestor (`above`) and descendant (`below`), including itself."""
    propagation_edges = edges.selectExpr(
        "stack(4, src, dst, true, false, dst, src, false, true, src, src, true, true, dst, dst, true, true)"
        " AS (src, dst, downwards, upwards)"
    )
    min_label_exprs = [
        "min(if(downwards, above, NULL)) AS above",
        "min(if(upwards, below, NULL)) AS below",
    ]
    messages = propagation_edges.selectExpr("*", "src AS above", "src AS below")
    while True:
        labels = _propagate_labels(messages, propagation_edges, min_label_exprs)
        labelled_edges = materialize(
            _label_endpoints(
                edges, labels.selectExpr("node", "struct(above, below) AS label")
            )
        )
        if labelled_edges.filter(
            "src_label.above < dst_label.above OR dst_label.below < src_label.below"
        ).isEmpty():
            return labelled_edges
        endpoints = labelled_edges.selectExpr(
            "stack(2, src, src_label, dst, dst_label) AS (node, label)"
        )
        messages = _expand_frontier(
            endpoints.selectExpr("node", "label.*").distinct(), propagation_edges
        )


def _propagate_labels(
    messages: DataFrame, edges: DataFrame, agg_exprs: Sequence[str]
) -> DataFrame:
    """Run one pass of label propagation and return one row per node.

    At each hop, every node aggregates its incoming messages with `agg_exprs`. `messages` holds the edges
    with the labels of their source nodes. `edges` must include a self-loop for every node.
    """
    for _ in range(HOPS_PER_PASS):
        labels = messages.groupBy(F.expr("dst AS node")).agg(*map(F.expr, agg_exprs))
        messages = _expand_frontier(labels, edges)
    return labels


def _expand_frontier(
    frontier: DataFrame, edges: DataFrame, how: str = "inner"
) -> DataFrame:
    return join_on_values(
        frontier.withColumnRenamed("node", "src"), edges, ["src"], how
    )


def _label_endpoints(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = join_on_values(
            edges,
            labels.selectExpr(f"node AS {endpoint}", f"label AS {endpoint}_label"),
            [endpoint],
        )
    return edges
