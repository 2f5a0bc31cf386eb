"""Connected components over verified edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.operators.graphs import connected_components
from bestiary.operators.joins import look_up
from bestiary.sources.scratch import materialize, temporary_results


class DisjointSets:
    """Union-find, in which the root of a set is its smallest member."""

    def __init__(self):
        self.parents: dict[int, int] = {}

    def root(self, node: int) -> int:
        """Return the smallest member of the set containing `node`."""
        parents = self.parents
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    def unite(self, node_a: int, node_b: int) -> None:
        """Merge the sets containing the two nodes."""
        smaller_root, larger_root = sorted((self.root(node_a), self.root(node_b)))
        self.parents[larger_root] = smaller_root


def compute_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each endpoint in `edges` (src, dst), where `component` is a node id.

    `edges` should be materialized. Edge contraction is distributed even for small inputs, so no task
    holds an entire component.
    """
    with temporary_results() as keep:
        return keep(connected_components(edges))


def update_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Incrementally update `components` with additional `edges`, whose endpoints may be new nodes.

    Each existing component is contracted to a single node, so its edges are not traversed again.
    """
    for endpoint in ("src", "dst"):
        labeled_edges = look_up(
            edges, components.withColumnRenamed("node", endpoint), endpoint
        )
        edges = labeled_edges.withColumn(
            endpoint, F.coalesce("component", endpoint)
        ).drop("component")
    merged = compute_components(materialize(edges.distinct()))
    relabeled = look_up(
        components,
        merged.selectExpr("node AS component", "component AS merged"),
        "component",
    )
    new_nodes = merged.join(components, "node", "left_anti")
    return materialize(
        relabeled.selectExpr(
            "node", "coalesce(merged, component) AS component"
        ).unionByName(new_nodes)
    )
