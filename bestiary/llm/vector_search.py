"""Exact top-k inner product search over M-trees stored as one DataFrame row per page.

Vectors are distributed evenly across shards regardless of their values, and one tree is built per shard.
Each block of queries is run against every tree, and the per-shard results are merged into a global top k.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bestiary.llm import mtree
from bestiary.llm.arrays import positions_within_segments
from bestiary.sources.scratch import materialize, materialize_with_metrics

_PAGE_SCHEMA = (
    "shard bigint, page_no bigint, is_leaf boolean, targets array<bigint>, vectors array<bigint>,"
    " lifts array<double>, radii array<double>, parent_distances array<double>"
)
_ENTRY_FIELDS = ("targets", "vectors", "lifts", "radii", "parent_distances")


@dataclass(frozen=True)
class VectorIndex:
    """A sharded M-tree index: the pages of all trees, the shard count and the vector dimension."""

    pages: DataFrame
    shards: int
    dimension: int


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantize each `embedding` with floor(`scale` * x) and return (vec_id, vector).

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"
    )
    vector = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * float(scale))
    )
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def build_index(
    vectors: DataFrame, *, shard_rows: int = 16_384, page_capacity: int = 128
) -> VectorIndex:
    """Build an index over `vectors` (vec_id, vector of integers), keeping duplicate rows.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are
    zero-padded to the length of the longest.
    """
    if page_capacity < 2:
        raise ValueError(f"page_capacity must be at least 2, not {page_capacity}.")
    with_row_ids = _filter_valid_vectors(vectors).withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    with_row_ids, num_vectors, dimension = materialize_with_metrics(
        with_row_ids, "count(*)", "greatest(max(size(vector)), 1)"
    )
    num_shards = max(ceil(num_vectors / shard_rows), 1)

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        pages = mtree.build(
            shard["vec_id"].to_numpy(),
            _to_matrix(shard["vector"], dimension),
            page_capacity,
        )
        columns = {
            "shard": [shard["shard"][0].as_py()] * len(pages),
            "page_no": np.arange(len(pages)),
        }
        columns["is_leaf"] = [page.is_leaf for page in pages]
        return pa.table(
            columns
            | {
                name: [getattr(page, name).ravel() for page in pages]
                for name in _ENTRY_FIELDS
            }
        )

    sharded = with_row_ids.selectExpr(
        f"pmod(xxhash64(row_no), {num_shards}) AS shard", "vec_id", "vector"
    )
    return VectorIndex(
        materialize(
            sharded.groupBy("shard").applyInArrow(build_shard_tree, _PAGE_SCHEMA)
        ),
        num_shards,
        dimension,
    )


def top_k(
    index: VectorIndex, queries: DataFrame, k: int, *, block_rows: int = 4_096
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the `k` highest inner products of each query (vec_id, vector).

    Ties are broken by the smaller id, and indexed rows with the query's own id are excluded. A query gets
    fewer than `k` results only if the index has too few rows. Nulls and vector lengths are handled as in
    `build_index`. Queries are deduplicated by id, keeping the greatest vector. The result is empty if
    either the index or `queries` is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}.")
    unique_queries, num_queries = materialize_with_metrics(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.expr("max(vector) AS vector")),
        "count(*)",
    )
    num_blocks = max(ceil(num_queries / block_rows), 1)
    dimension = index.dimension

    def search_shard(tree: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [np.empty(0, np.int64)] * 3
        if len(tree) and len(query_block):
            vectors = _to_matrix(query_block["vector"], dimension)
            results = mtree.BestFirstSearch(
                _deserialize_pages(tree, dimension),
                query_block["vec_id"].to_numpy(),
                vectors,
                k,
            ).run()
        return pa.table(list(results), ["query_id", "vec_id", "score"])

    replicated_pages = index.pages.selectExpr(
        "*", f"explode(sequence(0L, {num_blocks - 1})) AS block"
    )
    replicated_queries = unique_queries.selectExpr(
        "*",
        f"explode(sequence(0L, {index.shards - 1})) AS shard",
        f"pmod(xxhash64(vec_id), {num_blocks}) AS block",
    )
    cogrouped = replicated_pages.groupBy("shard", "block").cogroup(
        replicated_queries.groupBy("shard", "block")
    )
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _to_matrix(vectors: pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to `dimension` columns.

    Truncation doesn't affect scores, since the extra components would only be multiplied by zeros.
    """
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), max(dimension, lengths.max())), np.int64)
    matrix[
        np.repeat(np.arange(len(list_array)), lengths),
        positions_within_segments(lengths),
    ] = list_array.flatten().to_numpy()
    return matrix[:, :dimension]


def _deserialize_pages(tree: pa.Table, dimension: int) -> list[mtree.Page]:
    pages = []
    for row_index in np.argsort(tree["page_no"].to_numpy()):
        entries = {
            name: tree[name][row_index].values.to_numpy() for name in _ENTRY_FIELDS
        }
        entries["vectors"] = entries["vectors"].reshape(-1, dimension)
        pages.append(mtree.Page(tree["is_leaf"][row_index].as_py(), **entries))
    return pages
