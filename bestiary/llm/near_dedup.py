"""Near-duplicate detection: LSH forest candidates, verified on full shingle sets and grouped into connected components.

Documents with identical shingle sets share one node. The first pass compares each node with its nearest
neighbours in the forest, which connects a cluster of any size with a few edges per member. The second pass
considers every still-unconnected pair that shares a forest root, so the neighbour count does not limit recall.
"""

from collections.abc import Iterable, Iterator
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from bestiary.llm.arrays import split_batches
from bestiary.llm.components import DisjointSets, compute_components, update_components
from bestiary.llm.frames import (
    broadcast_if_small,
    select_hashed_texts,
    filter_kept_documents,
)
from bestiary.llm.lsh_forest import (
    LshForest,
    find_neighbours,
    nearest_pairs,
    remaining_candidate_pairs,
    find_unresolved_members,
)
from bestiary.llm.shingles import (
    are_similar,
    parity_bitmap,
    permutations,
    shingle_sets,
    signature,
)
from bestiary.operators.joins import join_on_values
from bestiary.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_results,
)

_SKETCH_SCHEMA = (
    "doc_id bigint, text_hash bigint, size bigint, set_digest binary, signature binary"
)
_BYTES_PER_GROUP = 8 << 20


def mark_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    forest: LshForest = LshForest(),
    seed: int = 0,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept, text_hash) for every row of `docs`.

    Two documents match if the Jaccard similarity of their full shingle sets is at least `forest.percent`
    percent (inclusive). `component_id` is the smallest id in the connected component, and that document is
    `kept`. Every match is verified; a pair exactly at the threshold is missed about once in 100,000.

    Null, empty and blank texts match nothing. Every row counts as a document, including duplicate rows and
    rows that share an id. Null ids sort last, so a row with a null id is kept only if its component has no
    non-null id, in which case `component_id` is null. Empty input produces empty output.
    """
    texts = select_hashed_texts(docs)
    multipliers = permutations(forest.digits, seed)
    sketches = materialize(
        texts.mapInArrow(
            lambda batches: _compute_sketches(batches, shingle_words, multipliers),
            _SKETCH_SCHEMA,
        )
    )

    with temporary_results() as retain_result:
        representative = F.expr(
            "min(struct(doc_id IS NULL, doc_id, text_hash)) AS first"
        )
        distinct_sets = (
            sketches.filter("size > 0")
            .groupBy("set_digest", "size", "signature")
            .agg(representative)
        )
        nodes = materialize(
            distinct_sets.withColumn("node", F.monotonically_increasing_id())
        )
        components = _find_duplicate_components(nodes, texts, shingle_words, forest)
        connected_nodes = nodes.join(components, "node")
        min_doc_ids = connected_nodes.groupBy("component").agg(
            F.expr("min(first.doc_id) AS name")
        )
        node_labels = join_on_values(components, min_doc_ids, ["component"])
        component_ids = retain_result(
            nodes.join(node_labels, "node", "left").selectExpr(
                "set_digest", "nvl(name, first.doc_id) AS name"
            )
        )

    marked = join_on_values(sketches, component_ids, ["set_digest"], "left")
    marked = marked.withColumn("component_id", F.coalesce("name", "doc_id"))
    return marked.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
        "text_hash",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` that `mark_near_duplicates` keeps, with all columns. Duplicate rows appear once."""
    return filter_kept_documents(docs, mark_near_duplicates(docs, **options))


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], width: int, multipliers: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = list(shingle_sets(batch["text"], width))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "size": [len(shingles) for shingles in sets],
                "set_digest": [
                    xxh3_128_digest(shingles.tobytes()) for shingles in sets
                ],
                "signature": [signature(shingles, multipliers) for shingles in sets],
            }
        )


def _find_duplicate_components(
    nodes: DataFrame, texts: DataFrame, width: int, forest: LshForest
) -> DataFrame:
    """Return (node, component) for the `nodes` that have at least one near duplicate."""
    neighbours = materialize(find_neighbours(forest, nodes))
    representatives = nodes.select("node", "first.doc_id", "first.text_hash")
    candidate_docs = representatives.join(neighbours.select("node").distinct(), "node")
    candidate_texts = join_on_values(
        texts, broadcast_if_small(candidate_docs), ["doc_id", "text_hash"]
    )
    sets = _FullShingleSets(
        candidate_texts.select("node", "text").distinct(), width, forest.percent
    )

    components = compute_components(sets.confirm(nearest_pairs(neighbours)))
    unresolved = materialize(find_unresolved_members(forest, neighbours, components))
    node_features = nodes.join(sets.parities(), "node").join(
        sets.private_counts(unresolved.filter("crowded")), "node", "left"
    )
    new_edges = sets.confirm(
        remaining_candidate_pairs(forest, unresolved, materialize(node_features))
    )
    return (
        components if new_edges.isEmpty() else update_components(components, new_edges)
    )


class _FullShingleSets:
    """Materialized (node, text) rows of nodes with neighbours, for steps that need full shingle sets."""

    def __init__(self, texts: DataFrame, width: int, percent: int):
        self.texts, self.count, self.bytes = materialize_with_metrics(
            texts, "count(*)", "sum(octet_length(text))"
        )
        self.width, self.percent = width, percent

    def confirm(self, candidates: DataFrame) -> DataFrame:
        """Verify `candidates` (src, dst) and return a subset of the similar pairs that preserves their connectivity.

        Nodes are hash-partitioned into blocks, and all pairs between two blocks go to the same group. Each text
        is shuffled once to each group that needs it, regardless of how many pairs it appears in there.
        """
        width, percent = self.width, self.percent
        pairs, pair_count = materialize_with_metrics(candidates, "count(*)")
        if not pair_count:
            return pairs
        num_partitions = int(
            pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        size_in_groups = self.bytes / _BYTES_PER_GROUP
        num_blocks = max(ceil(4 * size_in_groups), 2 * isqrt(num_partitions))
        num_groups = max(
            ceil(min(2 * pair_count / self.count, 2 * num_blocks) * size_in_groups),
            num_partitions,
        )
        block_pair_hash = f"xxhash64(pmod(xxhash64(src), {num_blocks}), pmod(xxhash64(dst), {num_blocks}))"
        grouped_pairs = pairs.selectExpr(
            "src", "dst", f"pmod({block_pair_hash}, {num_groups}) AS group_no"
        )
        group_nodes = grouped_pairs.selectExpr(
            "group_no AS needed_by", "explode(array(src, dst)) AS node"
        ).distinct()

        def verify_pairs(group_pairs: pa.Table, group_texts: pa.Table) -> pa.Table:
            sets = {}
            union_find = DisjointSets()
            keep_mask = []
            for batch in group_texts.to_batches():
                sets.update(
                    zip(batch["node"].to_pylist(), shingle_sets(batch["text"], width))
                )
            for src, dst in zip(
                group_pairs["src"].to_pylist(), group_pairs["dst"].to_pylist()
            ):
                should_merge = union_find.root(src) != union_find.root(
                    dst
                ) and are_similar(sets[src], sets[dst], percent)
                keep_mask.append(should_merge)
                if should_merge:
                    union_find.unite(src, dst)
            return group_pairs.select(["src", "dst"]).filter(keep_mask)

        cogrouped = grouped_pairs.groupBy("group_no").cogroup(
            group_nodes.join(self.texts, "node").groupBy("needed_by")
        )
        return materialize(
            cogrouped.applyInArrow(verify_pairs, "src bigint, dst bigint")
        )

    def parities(self) -> DataFrame:
        """Return (node, parity) with the parity bitmap of each node's shingle set."""
        width = self.width

        def compute_bitmaps(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                bitmaps = list(map(parity_bitmap, shingle_sets(batch["text"], width)))
                yield pa.record_batch({"node": batch["node"], "parity": bitmaps})

        return self.texts.mapInArrow(compute_bitmaps, "node bigint, parity binary")

    def private_counts(self, nodes: DataFrame) -> DataFrame:
        """Return (node, private), counting the shingles unique to each node within `nodes`. Zero counts are omitted."""
        width = self.width

        def emit_shingle_owners(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                sets = list(shingle_sets(batch["text"], width))
                owners = np.repeat(
                    batch["node"].to_numpy(), [len(shingles) for shingles in sets]
                )
                shingles, first_indices, counts = np.unique(
                    np.concatenate(sets), return_index=True, return_counts=True
                )
                sole_owners = pa.array(owners[first_indices], mask=counts > 1)
                yield pa.record_batch(
                    {"shingle": shingles.view(np.int64), "node": sole_owners}
                )

        texts = self.texts.join(nodes.select("node").distinct(), "node", "left_semi")
        by_shingle = texts.mapInArrow(
            emit_shingle_owners, "shingle bigint, node bigint"
        ).groupBy("shingle")
        unshared_shingles = by_shingle.agg(
            F.expr("if(count(*) = 1, min(node), NULL) AS node")
        ).filter("node IS NOT NULL")
        return unshared_shingles.groupBy("node").agg(F.expr("count(*) AS private"))
