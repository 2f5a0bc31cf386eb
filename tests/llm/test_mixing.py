from collections import Counter, defaultdict
from math import gcd

import pytest
from pyspark.sql import functions as F

from bestiary.llm import frames, mixing, queries
from tests.helpers import row_multiset, make_df, collect_tuples
from tests.llm.corpus import documents, generate_text


def expected_targets(sizes):
    """Allocate the word budget by weight, capping each source at two epochs and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def check_mix(result, input_rows):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in input_rows:
        sizes[source] += len((text or "").encode().split())
    targets = expected_targets(sizes)
    assert row_multiset([row[:2] for row in result]) == row_multiset(
        [(doc_id, len((text or "").encode().split())) for doc_id, text, _ in input_rows]
    )
    for _, size, source_size, target, word_count, source in result:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        epochs = target / max(source_size, 1)
        assert int(epochs) * size <= word_count <= min(int(epochs) + 1, 2) * size
        sampled_words[source] += word_count
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_source_mix_query_meets_all_targets(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = collect_tuples(
        queries.read_table(spark, data_dir, "documents").select(
            "doc_id", "text", "source"
        )
    )
    check_mix(collect_tuples(queries.source_mix(spark, data_dir)), rows)


def test_edge_case_mix_is_independent_of_partitioning(spark):
    rows = [
        *((doc_id, generate_text(30, doc_id), "hot") for doc_id in range(100, 400)),
        *[
            (1, None, "Empty"),
            (2, " \t", "Empty"),
            (3, "no\xa0break here", "é"),
            (4, generate_text(50_000, 0), "long"),
        ],
        *[
            (None, generate_text(9, 1), None),
            (5, "twice over", None),
            (5, "twice over", None),
            (6, "a b", "\U0001f600"),
        ],
    ]
    docs = documents(
        spark, [(doc_id, text, None, source) for doc_id, text, source in rows]
    )
    columns = ["doc_id", "size", "source_size", "target", "taken", "source"]
    result, repartitioned_result = (
        collect_tuples(queries.standard_mix(df).select(columns))
        for df in (docs, docs.repartition(5))
    )
    check_mix(result, rows)
    assert row_multiset(result) == row_multiset(repartitioned_result)


def test_slots_are_full_and_every_prefix_matches_target_proportions(spark):
    sizes_df = mixing.compute_document_sizes(
        documents(
            spark,
            [
                (doc_id, generate_text(35, doc_id), None, "abc"[doc_id % 3])
                for doc_id in range(300)
            ],
        )
    )
    weights_df = make_df(
        spark, "source string, weight double", [("a", 6.0), ("b", 3.0), ("c", 1.0)]
    )
    targets_df = mixing.source_targets(sizes_df, weights_df, budget=1, max_epochs=2)
    spans_df = mixing.schedule_mix(sizes_df, targets_df, block_size=10).select(
        "slot", "slot_offset", "length", "source"
    )
    slot_lengths = Counter()
    slot_sources = defaultdict(set)
    for slot, offset, length, source in sorted(collect_tuples(spans_df)):
        assert offset == slot_lengths[slot]
        slot_lengths[slot] += length
        slot_sources[slot].add(source)
    assert slot_lengths == dict.fromkeys(range(1_050), 10)
    slots_per_source = Counter()
    for slot, (source,) in slot_sources.items():
        slots_per_source[source] += 1
        assert all(
            abs(slots_per_source[name] - share * (slot + 1)) < 4
            for name, share in zip("abc", (0.6, 0.3, 0.1))
        )


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_resampling_matches_sample_counts_despite_hash_collisions(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(mixing, "_content_key", lambda: F.lit(0).alias("content_key"))
    docs = documents(
        spark, [(1, "taken twice"), (2, "never taken"), (None, "taken once")]
    )
    allocations_df = make_df(
        spark,
        "doc_id bigint, size bigint, taken bigint",
        [(1, 2, 4), (2, 2, 0), (None, 2, 2)],
    )
    resampled_df = mixing.resample_documents(
        docs, allocations_df.withColumn("content_key", F.lit(0))
    )
    assert resampled_df.columns == docs.columns
    assert row_multiset(resampled_df.select("doc_id")) == row_multiset(
        [(1,), (1,), (None,)]
    )


def test_lattice_step_is_coprime_and_approximates_golden_ratio():
    assert all(
        gcd(mixing.lattice_step(num_points), num_points) == 1
        for num_points in [*range(1, 100), 10**12]
    )
    assert mixing.lattice_step(987) == 610


def test_empty_input_returns_no_rows(spark):
    assert queries.standard_mix(documents(spark, [])).isEmpty()
