import numpy as np
import pytest

from bestiary.llm import mtree, queries
from bestiary.llm.vector_search import build_index, quantize, top_k
from tests.helpers import row_multiset
from tests.llm.corpus import run_sql, with_conflicting_columns


def brute_force_knn(ids, vectors, query_indices, k):
    results = []
    for i in query_indices:
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in zip(ids.tolist(), (vectors @ vectors[i]).tolist())
        )
        neighbours = [
            (vec_id, -neg_score) for neg_score, vec_id in ranked if vec_id != ids[i]
        ]
        results += [
            (ids[i], rank, *neighbour)
            for rank, neighbour in enumerate(neighbours[:k], 1)
        ]
    return results


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    )


def test_nearest_vectors_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    expected = run_sql(
        queries.NEAREST_VECTORS_SQL,
        embeddings=queries.read_table(spark, data_dir, "embeddings"),
    )
    assert row_multiset(queries.nearest_vectors(spark, data_dir)) == row_multiset(
        expected
    )


@pytest.mark.parametrize(
    "spread", [2, 100, 2**29], ids=["many ties", "usual", "beyond floats"]
)
@pytest.mark.parametrize("capacity", [2, 16])
def test_mtree_search_matches_brute_force(spread, capacity):
    rng = np.random.default_rng(spread)
    ids = rng.permutation(900)
    vectors = rng.integers(-spread, spread, (900, 3))
    vectors[:300] = vectors[0]
    query_indices = np.arange(0, 900, 30)
    result = mtree.BestFirstSearch(
        mtree.build(ids, vectors, capacity),
        ids[query_indices],
        vectors[query_indices],
        7,
    ).run()
    assert list(zip(*result)) == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_knn(
            ids, vectors, query_indices, 7
        )
    ]


def test_precomputed_distances_prune_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(100, 32))
    centres *= 1_000 / np.linalg.norm(centres, axis=1, keepdims=True)
    vectors = (
        centres[rng.integers(100, size=10_000)] + rng.normal(0, 5, (10_000, 32))
    ).astype(np.int64)
    ids = np.arange(len(vectors))
    search = mtree.BestFirstSearch(
        mtree.build(ids, vectors, 128), ids[:200], vectors[:200], 10
    )
    search.run()
    assert search.computed < 0.2 * 200 * len(vectors)


def test_top_k_matches_brute_force_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    ids = np.arange(600)
    vectors = rng.integers(-4, 5, (600, 4))
    vectors[::3] = vectors[0]
    quantized_df = quantize(
        embeddings(spark, list(zip(ids.tolist(), vectors.astype(float).tolist()))), 1
    )
    index = build_index(quantized_df, shard_rows=100, page_capacity=8)
    neighbours_df = top_k(
        index, quantized_df.filter("vec_id % 20 = 0"), 5, block_rows=8
    )
    assert row_multiset(neighbours_df) == row_multiset(
        brute_force_knn(ids, vectors, range(0, 600, 20), 5)
    )


def test_top_k_handles_edge_case_rows(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan")]),
        (8, [float("-inf"), 1.0]),
        (None, [9.0, 9.0]),
    ]
    rows = [
        (0, [1.0, -0.1]),
        (1, [2.0]),
        (1, [2.0]),
        (2, []),
        (3, [0.0, 1.0, 7.0]),
        *invalid_rows,
    ]
    quantized_df = quantize(embeddings(spark, rows), 2)
    neighbours_df = top_k(
        build_index(quantized_df), quantized_df.filter("vec_id IN (0, 5, 7)"), 20
    )
    assert row_multiset(neighbours_df) == row_multiset(
        [(0, 1, 1, 8), (0, 2, 1, 8), (0, 3, 2, 0), (0, 4, 3, -2)]
    )


def test_empty_input_returns_no_rows(spark):
    non_empty_df, empty_df = (
        quantize(embeddings(spark, rows), 1) for rows in ([(1, [1.0])], [])
    )
    assert (
        top_k(build_index(empty_df), non_empty_df, 3).isEmpty()
        and top_k(build_index(non_empty_df), empty_df, 3).isEmpty()
    )
