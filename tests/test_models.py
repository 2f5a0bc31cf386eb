"""Test the models against NumPy reference results and held-out data."""

import random
from collections import Counter

import numpy as np
import pytest

from bestiary.plans import models
from bestiary.plans.marts import MAIN_STATS
from bestiary.queries import models as queries
from bestiary.queries.sql_views import statement
from bestiary.tables import DETAILS, MOVES, STATS, TYPES
from tests.awkward import awkward_catalogue
from tests.helpers import (
    make_df,
    march_utc,
    run_sql,
    collect_tuples,
    write_input_tables,
)

MAIN_STAT_COLUMNS_SQL = ", ".join(MAIN_STATS)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "awkward"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "awkward":
        return write_input_tables(
            tmp_path_factory.mktemp("awkward"), awkward_catalogue()
        )
    return str(data_root / request.param)


def make_stats_df(spark, values_by_id):
    rows = [
        (creature_id, name, value, 0, march_utc(1))
        for creature_id, values in values_by_id.items()
        for name, value in zip(MAIN_STATS.values(), values)
    ]
    return make_df(spark, STATS, rows)


def distances_to_group_means(profiles, clusters):
    """Return each profile's distance to its assigned centroid and to the nearest centroid."""
    labels, cluster_indices = np.unique(clusters, return_inverse=True)
    centroids = np.array([profiles[clusters == label].mean(axis=0) for label in labels])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    return distances[np.arange(len(profiles)), cluster_indices], distances.min(axis=1)


def test_archetypes_converge_and_beat_highest_stat_baseline(spark, data_dir):
    all_positive = " AND ".join(f"{stat} > 0" for stat in MAIN_STATS)
    sql = statement(
        f"SELECT creature_id, {MAIN_STAT_COLUMNS_SQL} FROM pivoted_stats WHERE creature_id IS NOT NULL AND {all_positive}"
    )
    stats = {
        creature_id: values
        for creature_id, *values in collect_tuples(run_sql(sql, data_dir))
    }
    ids, clusters, distances = zip(
        *collect_tuples(queries.stat_archetypes(spark, data_dir))
    )
    assert sorted(ids) == sorted(stats)
    assert set(clusters) == set(range(6))

    profiles = np.array(
        [np.array(stats[creature_id]) / sum(stats[creature_id]) for creature_id in ids]
    )
    assigned_distances, nearest_distances = distances_to_group_means(
        profiles, np.array(clusters)
    )
    baseline_distances, _ = distances_to_group_means(profiles, profiles.argmax(axis=1))
    assert distances == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= nearest_distances + 1e-12) >= 0.99
    assert np.sum(assigned_distances**2) <= np.sum(baseline_distances**2)


def test_creatures_with_proportional_stats_share_an_archetype(spark):
    stats_df = make_stats_df(
        spark,
        {
            scale: [scale * ratio for ratio in (1, 2, 3, 4, 5, 7)]
            for scale in (1, 3, 11)
        },
    )
    _, clusters, distances = zip(*collect_tuples(models.stat_archetypes(stats_df)))
    assert len(set(clusters)) == 1
    assert distances == pytest.approx([0, 0, 0], abs=1e-12)


def test_imputed_experience_matches_least_squares_fit(spark, data_dir):
    sql = statement(f"""
        SELECT creature_id, base_experience, 1, {MAIN_STAT_COLUMNS_SQL} FROM pivoted_stats JOIN current_details USING (creature_id)
        WHERE list_count([{MAIN_STAT_COLUMNS_SQL}]) = 6
    """)
    creatures = {
        key: (actual, features)
        for key, actual, *features in collect_tuples(run_sql(sql, data_dir))
    }
    targets, design_matrix = zip(
        *(sample for sample in creatures.values() if sample[0] is not None)
    )
    weights, _, rank, _ = np.linalg.lstsq(
        np.array(design_matrix, float), np.array(targets, float)
    )

    rows = collect_tuples(queries.impute_base_experience(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(creatures)
    for key, actual, predicted, imputed in rows:
        assert actual == creatures[key][0]
        assert imputed == (predicted if actual is None else actual)
        # A rank-deficient fit has multiple solutions, which are only guaranteed to agree on the training rows.
        if rank == 7 or actual is not None:
            assert predicted == pytest.approx(
                np.dot(creatures[key][1], weights), rel=1e-9
            )


def test_imputation_handles_collinear_and_constant_stats(spark):
    stats_df = make_stats_df(
        spark, {key: [key, 2 * key, 5, 5, key + 1, 10**9 + key] for key in range(1, 6)}
    )
    details_df = make_df(
        spark,
        DETAILS,
        [
            (key, 0, 0, 3 * key if key < 5 else None, "", march_utc(1))
            for key in range(1, 6)
        ],
    )
    imputed = dict(
        collect_tuples(
            models.impute_base_experience(details_df, stats_df).select(
                "creature_id", "filled_experience"
            )
        )
    )
    assert imputed == pytest.approx({key: 3 * key for key in range(1, 6)})


def test_imputation_returns_null_without_training_labels(spark):
    details_df = make_df(spark, DETAILS, [(1, 0, 0, None, "", march_utc(1))])
    assert collect_tuples(
        models.impute_base_experience(details_df, make_stats_df(spark, {1: [9] * 6}))
    ) == [(1, None, None, None)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_type_prediction_beats_majority_class_baseline_on_test_split(
    spark, data_root, scale
):
    rows = collect_tuples(queries.predict_primary_type(spark, str(data_root / scale)))
    [(majority_class, _)] = Counter(
        actual for _, split, actual, _ in rows if split == "train"
    ).most_common(1)
    held_out = [
        (actual, predicted) for _, split, actual, predicted in rows if split == "test"
    ]
    errors = sum(actual != predicted for actual, predicted in held_out)
    assert errors <= 0.4 * sum(actual != majority_class for actual, _ in held_out)


def test_predicts_a_training_label_for_every_creature_with_moves(spark, data_dir):
    sql = statement("""
        SELECT creature_id, primary_type, list(DISTINCT move_name)
        FROM creature_moves LEFT JOIN slotted_types USING (creature_id)
        WHERE creature_id IS NOT NULL AND move_name IS NOT NULL GROUP BY ALL
    """)
    creatures = {
        key: (actual, frozenset(moves))
        for key, actual, moves in collect_tuples(run_sql(sql, data_dir))
    }
    rows = collect_tuples(queries.predict_primary_type(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(creatures)
    training_labels = {actual for _, split, actual, _ in rows if split == "train"}
    prediction_by_moves = {}
    for key, split, actual, predicted in rows:
        assert actual == creatures[key][0]
        assert split == (
            "unlabelled" if actual is None else "train" if key % 5 else "test"
        )
        assert predicted in training_labels
        assert prediction_by_moves.setdefault(creatures[key][1], predicted) == predicted


def test_type_prediction_supports_many_classes(spark):
    keys = range(5_000)
    types_df = make_df(
        spark, TYPES, [(key, f"type-{key // 5}", 1, march_utc(1)) for key in keys]
    )
    moves_df = make_df(
        spark, MOVES, [(key, f"move-{key // 5}", None, 0, march_utc(1)) for key in keys]
    )
    held_out_df = models.predict_primary_type(types_df, moves_df).filter(
        "split_name = 'test'"
    )
    assert collect_tuples(
        held_out_df.selectExpr("count(*)", "count_if(predicted_type = primary_type)")
    ) == [(1_000, 1_000)]


@pytest.mark.parametrize(
    ("labelled", "expected"), [([5, 10], None), ([1, 5, 10], "type-1")]
)
def test_held_out_labels_do_not_leak_into_training(spark, labelled, expected):
    rng = random.Random(0)
    moves_df = make_df(
        spark,
        MOVES,
        [(key, rng.choice("ab"), None, 0, march_utc(1)) for key in range(12)],
    )
    types_df = make_df(
        spark, TYPES, [(key, f"type-{key}", 1, march_utc(1)) for key in labelled]
    )
    assert (
        collect_tuples(
            models.predict_primary_type(types_df, moves_df).select("predicted_type")
        )
        == [(expected,)] * 12
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.stat_archetypes,
        queries.impute_base_experience,
        queries.predict_primary_type,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_input_tables(tmp_path, {})).isEmpty()
