"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005), implemented with Spark sorts.

Each tree sorts the signatures starting from a different offset, so a subtree is a contiguous range of
rows with a common prefix. A *root* is such a bucket at the minimum prefix depth; with high probability,
similar sets share a root in at least one tree. Rows are range-partitioned, so no single task has to
hold an entire skewed bucket.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.llm.arrays import byte_matrix
from bestiary.operators.joins import join_on_values

# Signature digits reserved for the start of each tree's prefix. Longer prefixes extend into the next trees' digits.
_OWN_DIGITS = 8
_MISS_PROBABILITY = 1e-5
_MAX_STD_DEVIATIONS = 4.5
_NEIGHBOURS_SCHEMA = "root binary, crowd bigint, node bigint, depth bigint, neighbour bigint, leader bigint"


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters for finding sets with a Jaccard similarity of at least `percent` percent.

    A node's *region* in a tree is the deepest subtree containing it, up to `max_depth`, with at least
    `region_size` nodes, falling back to its root. `tile_rows` bounds how many signatures a task compares at once.
    """

    percent: int = 80
    trees: int = 32
    max_depth: int = 15
    region_size: int = 8
    tile_rows: int = 1024

    @property
    def digits(self) -> int:
        """The length of a signature."""
        return self.trees * _OWN_DIGITS

    @property
    def root_depth(self) -> int:
        """The maximum depth at which a pair at the similarity threshold almost certainly collides in some tree."""
        depths = range(1, min(_OWN_DIGITS, self.max_depth) + 1)
        valid = (
            depth
            for depth in depths
            if (1 - (self.percent / 100) ** depth) ** self.trees <= _MISS_PROBABILITY
        )
        return max(valid, default=1)


def find_neighbours(forest: LshForest, nodes: DataFrame) -> DataFrame:
    """Given `nodes` (node, signature), return one row per node and tree where it may share a `root` with another.

    `neighbour` is the node with the longest common prefix, `depth` is that prefix's length, and `leader` is
    the smallest node id in the region. `neighbour` and `leader` are the node itself if no other node in its
    sorted batch shares the root. `crowd` is the number of nodes with that root in the batch.
    """
    prefix_expr = f"substring(concat(signature, signature), tree * {_OWN_DIGITS} + 1, {forest.max_depth})"
    tree_nodes = nodes.selectExpr(
        "node", "signature", f"explode(sequence(0, {forest.trees - 1})) AS tree"
    )
    labels = tree_nodes.selectExpr(
        f"concat(unhex(hex(tree)), {prefix_expr}) AS label", "node"
    )
    sorted_labels = labels.repartitionByRange("label", "node").sortWithinPartitions(
        "label", "node"
    )
    return sorted_labels.mapInArrow(
        partial(_scan_sorted_labels, forest), _NEIGHBOURS_SCHEMA
    )


def nearest_pairs(neighbours: DataFrame) -> DataFrame:
    """Return (src, dst) pairs linking each node to its nearest neighbour across trees, smallest leader and hub.

    Among nodes with the same largest root, the hub is the one with the highest total bucket size across
    all trees. In a cluster of edited copies this is the original, as the copies are more similar to it
    than to each other.
    """
    node_stats = neighbours.groupBy("node").agg(
        F.expr("max(struct(depth, neighbour)).neighbour AS closest"),
        F.expr("min(leader) AS leader"),
        F.expr("max(struct(crowd, root)).root AS home"),
        F.expr("sum(crowd) AS company"),
    )
    hubs = node_stats.groupBy("home").agg(
        F.expr("max(struct(company, node)).node AS hub")
    )
    pairs = join_on_values(node_stats, hubs, ["home"]).selectExpr(
        "node", "explode(array(closest, leader, hub)) AS other"
    )
    pairs = pairs.filter("node <> other")
    return pairs.selectExpr(
        "least(node, other) AS src", "greatest(node, other) AS dst"
    ).distinct()


def find_unresolved_members(
    forest: LshForest, neighbours: DataFrame, components: DataFrame
) -> DataFrame:
    """Return (root, node, component, ...) for roots whose nodes still span multiple connected `components`.

    A root is flagged as `crowded` if it has more than `forest.region_size` nodes.
    """
    members = neighbours.select("root", "node").join(components, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    component_sizes = members.groupBy("root", "component").count().groupBy("root")
    root_stats = component_sizes.agg(
        F.expr("sum(count) AS total"),
        F.expr("max(struct(count, component)) AS largest"),
    )
    unresolved_roots = root_stats.filter("total > largest.count").selectExpr(
        "root",
        "largest.component AS largest",
        f"total > {forest.region_size} AS crowded",
        f"ceil((total - largest.count) / {forest.tile_rows}) AS height",
        f"ceil(total / {forest.tile_rows}) AS width",
    )
    return join_on_values(members, unresolved_roots, ["root"])


def remaining_candidate_pairs(
    forest: LshForest, members: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return all potentially similar (src, dst) pairs of unresolved `members` that share a root but not a component.

    `nodes` provides each set's `size`, `signature`, `parity` bitmap and `private` count (elements found in
    no other set of a `crowded` root). The last two give exact upper bounds on the overlap: private counts
    prune large buckets that share only a template, and bitmaps prune pairs just below the threshold.
    Nodes in a root's largest component are never used as queries, so an already connected cluster of
    near-duplicates costs at most one comparison per member for each node outside it.
    """
    enriched = members.join(nodes, "node").withColumn(
        "sharable", F.expr("size - if(crowded, coalesce(private, 0), 0)")
    )
    eligible = enriched.filter(f"100 * sharable >= {forest.percent} * size")

    def member_expr(is_query: str) -> str:
        flags = f"{is_query} AS asks, component = largest AS settled"
        return f"struct({flags}, node, component, size, sharable, signature, parity) AS member"

    queries = eligible.filter("component <> largest").selectExpr(
        "root",
        "pmod(xxhash64(node), height) AS y",
        "explode(sequence(0, width - 1)) AS x",
        member_expr("true"),
    )
    candidates = eligible.selectExpr(
        "root",
        "explode(sequence(0, height - 1)) AS y",
        "pmod(xxhash64(node), width) AS x",
        member_expr("false"),
    )
    tiles = (
        queries.unionByName(candidates)
        .groupBy("root", "y", "x")
        .agg(F.expr("collect_list(member) AS members"))
    )
    return tiles.select("root", "members").mapInArrow(
        partial(_scan_tiles, forest), "src bigint, dst bigint"
    )


def _scan_sorted_labels(
    forest: LshForest, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    root_depth = forest.root_depth
    for batch in filter(len, batches):
        labels, nodes = (
            byte_matrix(batch["label"], forest.max_depth + 1),
            batch["node"].to_numpy(),
        )
        # Longest common prefix (LCP) length of adjacent labels, excluding the first byte, which is the tree id.
        lcp = (
            np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1) - 1
        )
        prev_lcp = np.insert(lcp, 0, -1)
        next_lcp = np.append(lcp, -1)
        depths = np.maximum(prev_lcp, next_lcp)
        neighbour_offsets = np.where(
            depths < root_depth, 0, np.where(prev_lcp >= next_lcp, -1, 1)
        )
        # Always keep the first and last rows, which may share a root with rows in another batch.
        rows = np.union1d(np.flatnonzero(neighbour_offsets), [0, len(nodes) - 1])
        bucket_sizes = np.diff(
            np.flatnonzero(prev_lcp[rows] < root_depth), append=len(rows)
        )
        yield pa.record_batch(
            {
                "root": [root.tobytes() for root in labels[rows, : root_depth + 1]],
                "crowd": np.repeat(bucket_sizes, bucket_sizes),
                "node": nodes[rows],
                "depth": depths[rows],
                "neighbour": nodes[rows + neighbour_offsets[rows]],
                "leader": _find_region_leaders(forest, nodes[rows], prev_lcp[rows]),
            }
        )


def _find_region_leaders(
    forest: LshForest, nodes: np.ndarray, prev_lcp: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's region, descending while subtrees meet the minimum size."""
    leaders, min_size = nodes, 1
    for depth in range(forest.root_depth, forest.max_depth + 1):
        starts = np.flatnonzero(prev_lcp < depth)
        sizes = np.diff(starts, append=len(nodes))
        min_node_ids = np.repeat(np.minimum.reduceat(nodes, starts), sizes)
        leaders = np.where(np.repeat(sizes >= min_size, sizes), min_node_ids, leaders)
        min_size = forest.region_size
    return leaders


def _scan_tiles(
    forest: LshForest, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for root, members in zip(batch["root"].to_pylist(), batch["members"]):
            if pairs := list(_Tile(forest, root[0], members.values).plausible_pairs()):
                yield pa.record_batch(list(np.sort(pairs, axis=1).T), ["src", "dst"])


class _Tile:
    """One block of pairwise comparisons for a root in `tree`, holding query rows (`asks`) and candidate rows."""

    def __init__(self, forest: LshForest, tree: int, members: pa.StructArray):
        *scalar_fields, signatures, parities = members.flatten()
        columns = (column.to_numpy(zero_copy_only=False) for column in scalar_fields)
        (
            self.asks,
            self.settled,
            self.nodes,
            self.components,
            self.sizes,
            self.sharable,
        ) = columns
        self.forest = forest
        self.tree = tree
        self.signatures = byte_matrix(signatures, forest.digits)
        self.bitmaps = [
            np.frombuffer(parity, np.uint64) for parity in parities.to_pylist()
        ]
        self.lengths = np.array([len(bitmap) for bitmap in self.bitmaps])
        self._folds: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def plausible_pairs(self) -> Iterator[tuple[int, int]]:
        percent = self.forest.percent
        for row in np.flatnonzero(self.asks):
            max_overlap = np.minimum(self.sharable, self.sharable[row])
            total = self.sizes + self.sizes[row]
            eligible = (self.components != self.components[row]) & (
                self.settled | (self.nodes > self.nodes[row])
            )
            candidates = np.flatnonzero(
                ~self.asks
                & eligible
                & (100 * max_overlap >= percent * (total - max_overlap))
            )
            if len(candidates := self._alike(row, candidates)):
                mask = (100 + percent) * self._least_difference(row, candidates) <= (
                    100 - percent
                ) * total[candidates]
                yield from (
                    (self.nodes[row], candidate)
                    for candidate in self.nodes[candidates[mask]]
                )

    def _alike(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Filter `candidates` by signature similarity to `row`, skipping any that share its root in an earlier tree."""
        forest = self.forest
        jaccard = self.forest.percent / 100
        min_matches = (
            forest.digits * jaccard
            - _MAX_STD_DEVIATIONS * (forest.digits * jaccard * (1 - jaccard)) ** 0.5
        )
        matches = self.signatures[candidates] == self.signatures[row]
        is_similar = (
            np.bitwise_count(matches.view(np.uint64)).sum(axis=1) >= min_matches
        )
        shared_roots = (
            matches[is_similar]
            .reshape(-1, forest.trees, _OWN_DIGITS)[:, :, : forest.root_depth]
            .all(axis=2)
        )
        return candidates[is_similar][shared_roots.argmax(axis=1) == self.tree]

    def _least_difference(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return a bitmap-based lower bound on the symmetric difference size between `row` and each candidate."""
        differences = np.zeros(len(candidates), np.int64)
        min_lengths = np.minimum(self.lengths[candidates], self.lengths[row])
        comparable = (
            np.maximum(self.lengths[candidates], self.lengths[row]) <= 2 * min_lengths
        )
        for length in set(min_lengths[comparable].tolist()):
            (matrix, indices), mask = self._folded(length), comparable & (
                min_lengths == length
            )
            differences[mask] = np.bitwise_count(
                matrix[indices[candidates[mask]]] ^ matrix[indices[row]]
            ).sum(axis=1)
        return differences

    def _folded(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """XOR-fold the bitmaps of `length` or `2 * length` words to `length` words.

        Returns the matrix of folded bitmaps and each member's row index in it.
        """
        if length not in self._folds:
            foldable = (self.lengths == length) | (self.lengths == 2 * length)
            rows = [
                np.bitwise_xor.reduce(self.bitmaps[row].reshape(-1, length))
                for row in np.flatnonzero(foldable)
            ]
            self._folds[length] = np.array(rows), np.cumsum(foldable) - 1
        return self._folds[length]
