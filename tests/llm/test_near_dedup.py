import random
from collections import defaultdict

from bestiary.llm import queries
from bestiary.llm.components import compute_components, update_components
from bestiary.llm.lsh_forest import LshForest, find_neighbours
from bestiary.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from tests.helpers import row_multiset, make_df, collect_tuples
from tests.llm.corpus import documents, generate_text, words

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]
EDGE_SCHEMA = "src bigint, dst bigint"


def brute_force_dedup(rows, shingle_size):
    def get_shingles(text):
        tokens = (text or "").encode().lower().split()
        return {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, 1))
        } - {()}

    shingles = {doc_id: get_shingles(text) for doc_id, text in sorted(rows)}
    adjacency = defaultdict(list)
    component_ids = {}
    for doc_id, left in shingles.items():
        for other_id, right in shingles.items():
            overlap = (
                len(left & right)
                if doc_id < other_id
                and 0.8 * len(left) <= len(right) <= len(left) / 0.8
                else 0
            )
            if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
                adjacency[doc_id].append(other_id)
                adjacency[other_id].append(doc_id)
    for doc_id in shingles:
        stack = [doc_id]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = doc_id
                stack += adjacency[node]
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id in shingles
    ]


def test_near_duplicates_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = collect_tuples(
        queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    assert row_multiset(queries.near_duplicates(spark, data_dir)) == row_multiset(
        brute_force_dedup(rows, 4)
    )


def test_matches_brute_force_on_dense_clusters_chains_and_threshold_pairs(spark):
    rng = random.Random(0)
    original = words(150, 1)
    chain_words = words(400, 2)
    template = words(60, 3)

    def make_variant(num_edits):
        positions = rng.sample(range(len(original)), num_edits)
        return [
            str(rng.random()) if i in positions else word
            for i, word in enumerate(original)
        ]

    star = [original, *(make_variant(rng.randint(1, 5)) for _ in range(300))]
    chain = [chain_words[start : start + 100] for start in range(0, 300, 10)]
    templated = [template + words(rng.randint(4, 25), seed) for seed in range(100, 250)]
    at_threshold = [words(104, 4)[:length] for length in (104, 84)] + [
        words(104, 5)[:length] for length in (104, 83)
    ]
    texts = [" ".join(tokens) for tokens in star + chain + templated + at_threshold]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    marked_df = mark_near_duplicates(
        documents(spark, rows), forest=LshForest(tile_rows=40)
    )
    assert row_multiset(marked_df.select(RESULT_COLUMNS)) == row_multiset(
        brute_force_dedup(rows, 5)
    )


def test_deduplicates_edge_case_rows(spark):
    long_text = generate_text(100_000, 0)
    cases = [
        ((1, None), (0, 1)),
        ((2, ""), (0, 2)),
        ((3, " \t\n"), (0, 3)),
        ((4, "Two  words"), (1, 4)),
        ((4, "Two  words"), (1, 4)),
        ((5, "two\nWORDS "), (1, 4)),
        ((None, "two words"), (1, 4)),
        ((6, "words two"), (1, 6)),
        ((None, "nameless"), (1, None)),
        ((7, long_text), (99_996, 7)),
        ((8, f"one more {long_text}"), (99_998, 7)),
        (
            (9, f"{long_text[:300_000]} {generate_text(50_000, 1)}"),
            (len(long_text[:300_000].split()) + 49_996, 9),
        ),
    ]
    docs = documents(spark, [row for row, _ in cases])
    marked_df = mark_near_duplicates(docs).select(RESULT_COLUMNS)
    assert row_multiset(marked_df) == row_multiset(
        [
            (doc_id, n_shingles, component_id, doc_id == component_id)
            for (doc_id, _), (n_shingles, component_id) in cases
        ]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df.select("doc_id")) == row_multiset(
        [(doc_id,) for doc_id in (1, 2, 3, 4, 6, None, 7, 9)]
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(documents(spark, [])).isEmpty()


def test_dense_lsh_region_is_deeper_than_sparse_region(spark):
    forest = LshForest(percent=1, trees=1, max_depth=4, region_size=3)
    labels = {1: b"azzz", 5: b"abca", 6: b"abcb", 7: b"abcc", 8: b"kaaa", 9: b"kzzz"}
    nodes_df = spark.createDataFrame(
        [(node, label * 2) for node, label in labels.items()],
        "node bigint, signature binary",
    )
    neighbours_df = find_neighbours(forest, nodes_df).select("node", "depth", "leader")
    assert row_multiset(neighbours_df) == row_multiset(
        [(1, 1, 1), (5, 3, 5), (6, 3, 5), (7, 3, 5), (8, 1, 8), (9, 1, 8)]
    )


def test_each_path_forms_one_connected_component(spark):
    component_ids = dict(
        collect_tuples(
            compute_components(
                make_df(spark, EDGE_SCHEMA, [(node + 3, node) for node in range(57)])
            )
        )
    )
    assert len(set(component_ids.values())) == 3
    assert {node: component_id % 3 for node, component_id in component_ids.items()} == {
        node: node % 3 for node in range(60)
    }


def test_new_edges_merge_components_and_add_nodes(spark):
    components_df = make_df(
        spark,
        "node bigint, component bigint",
        [(1, 2), (2, 2), (3, 3), (4, 3), (5, 6), (6, 6)],
    )
    members = defaultdict(list)
    for node, component_id in sorted(
        collect_tuples(
            update_components(
                components_df,
                make_df(spark, EDGE_SCHEMA, [(1, 7), (7, 4), (1, 2), (8, 9)]),
            )
        )
    ):
        members[component_id].append(node)
    assert sorted(members.values()) == [[1, 2, 3, 4, 7], [5, 6], [8, 9]]
    assert all(component_id in nodes for component_id, nodes in members.items())
