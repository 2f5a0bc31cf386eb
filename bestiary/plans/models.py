"""Models trained on the catalogue. Training data and models that grow with it are not collected to the driver."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.operators.joins import join_on_values
from bestiary.plans.marts import MAIN_STATS, pivot_stats, pivot_type_slots
from bestiary.sources.scratch import materialize, materialize_with_metrics

# Column names of the six main stats.
MAIN_STAT_COLUMNS = list(MAIN_STATS)

# Clustering has converged once at most this fraction of creatures would be reassigned.
CONVERGENCE_THRESHOLD = 0.001

# Log-probabilities are summed as fixed-point integers, so that the result doesn't depend on row order.
_LOG_SCALE_FACTOR = 10**9
# One in this many labelled creatures is held out to evaluate the classifier.
HOLDOUT_MODULUS = 5


def stat_archetypes(stats: DataFrame) -> DataFrame:
    """Cluster stat profiles into six archetypes with k-means, returning (creature_id, archetype, distance).

    A profile is a creature's six main stats normalized by their sum, so creatures with the same
    proportions cluster together. Lloyd's algorithm is initialized by grouping on the highest stat:
    a deterministic baseline that iterations can only improve, whereas random initialization often
    merges two archetypes. It runs until convergence, with no iteration limit.
    """
    valid_condition = " AND ".join(
        ["creature_id IS NOT NULL", *(f"{stat} > 0" for stat in MAIN_STAT_COLUMNS)]
    )
    normalized_stats = (
        f"{stat} / (0D + {' + '.join(MAIN_STAT_COLUMNS)}) AS {stat}"
        for stat in MAIN_STAT_COLUMNS
    )
    profiles = materialize(
        pivot_stats(stats)
        .filter(valid_condition)
        .selectExpr("creature_id", *normalized_stats)
    )

    cluster_sql = f"int(array_position(array({', '.join(MAIN_STAT_COLUMNS)}), greatest({', '.join(MAIN_STAT_COLUMNS)})) - 1)"
    centroids, _ = _recompute_centroids(profiles, cluster_sql, cluster_sql)
    seen_assignments = set()
    while cluster_sql not in seen_assignments:
        seen_assignments.add(cluster_sql)
        new_cluster_sql = _nearest_centroid_sql(
            _reseed_empty_cluster(profiles, cluster_sql, centroids)
        )
        new_centroids, reassigned_fraction = _recompute_centroids(
            profiles, new_cluster_sql, cluster_sql
        )
        if reassigned_fraction <= CONVERGENCE_THRESHOLD and len(new_centroids) <= len(
            centroids
        ):
            break
        cluster_sql = new_cluster_sql
        centroids = new_centroids
    else:
        raise ArithmeticError("The archetypes go round in circles instead of settling.")

    clustered = profiles.selectExpr("*", f"{cluster_sql} AS archetype")
    return clustered.selectExpr(
        "creature_id",
        "archetype",
        f"sqrt({_squared_distances_sql(centroids)}[archetype]) AS distance",
    )


def impute_base_experience(details: DataFrame, stats: DataFrame) -> DataFrame:
    """Predict base experience by least-squares regression on the six main stats, and impute null values."""
    experience = details.select("creature_id", "base_experience")
    creatures = materialize(
        pivot_stats(stats)
        .dropna(subset=MAIN_STAT_COLUMNS)
        .join(experience, "creature_id")
    )
    prediction_sql = _fit_least_squares(
        creatures.filter("base_experience IS NOT NULL"),
        MAIN_STAT_COLUMNS,
        "base_experience",
    )
    predictions = creatures.selectExpr(
        "creature_id", "base_experience", f"{prediction_sql} AS predicted_experience"
    )
    return predictions.selectExpr(
        "*",
        "coalesce(double(base_experience), predicted_experience) AS filled_experience",
    )


def predict_primary_type(types: DataFrame, moves: DataFrame) -> DataFrame:
    """Predict the primary type of every creature that has a move, using naive Bayes on its moves.

    `split_name` is 'train' for the training set, 'test' for the holdout set, and 'unlabelled' for
    creatures without a primary type, where the prediction is only a suggestion. The model is a table of
    counts, so it scales to any number of types and moves. A creature's candidate types are those seen in
    training with at least one of its moves; if there are none, it falls back to the most frequent type.
    """
    valid_moves = moves.filter("creature_id IS NOT NULL AND move_name IS NOT NULL")
    split_sql = (
        f"CASE WHEN primary_type IS NULL THEN 'unlabelled' WHEN creature_id % {HOLDOUT_MODULUS} = 0 THEN 'test'"
        " ELSE 'train' END AS split_name"
    )
    move_sets = valid_moves.groupBy("creature_id").agg(
        F.expr("collect_set(move_name) AS moves")
    )
    labelled = move_sets.join(pivot_type_slots(types), "creature_id", "left")
    creatures = materialize(
        labelled.selectExpr("creature_id", split_sql, "primary_type", "moves")
    )

    train = creatures.filter("split_name = 'train'").withColumnRenamed(
        "primary_type", "candidate"
    )
    class_counts = train.groupBy("candidate").agg(
        F.expr("count(*) AS members"), F.expr("sum(size(moves)) AS uses")
    )
    class_counts, majority_class = materialize_with_metrics(
        class_counts, "min(struct(-members, candidate)).candidate"
    )
    feature_counts = materialize(
        train.selectExpr("candidate", "explode(moves) AS move")
        .groupBy("move", "candidate")
        .count()
    )
    vocabulary_size = feature_counts.select("move").distinct().count()

    features = creatures.selectExpr(
        "creature_id", "size(moves) AS move_count", "explode(moves) AS move"
    )
    weights = feature_counts.selectExpr(
        "move", "candidate", f"bigint(ln(count + 1) * {_LOG_SCALE_FACTOR}) AS weight"
    )
    weight_sums = (
        join_on_values(features, weights, ["move"])
        .groupBy("creature_id", "move_count", "candidate")
        .sum("weight")
    )
    score_sql = f"ln(members) + `sum(weight)` / {_LOG_SCALE_FACTOR} - move_count * ln(uses + {vocabulary_size})"
    grouped_candidates = join_on_values(
        weight_sums, class_counts, ["candidate"]
    ).groupBy("creature_id")
    top_candidates = grouped_candidates.agg(
        F.expr(f"max(struct({score_sql}, candidate)).candidate AS likeliest")
    )
    predicted_type = F.coalesce("likeliest", F.lit(majority_class)).alias(
        "predicted_type"
    )
    return creatures.join(top_candidates, "creature_id", "left").select(
        "creature_id", "split_name", "primary_type", predicted_type
    )


def _recompute_centroids(
    profiles: DataFrame, cluster_sql: str, previous_cluster_sql: str
) -> tuple[dict[int, list[float]], float]:
    """Return each cluster's centroid and the fraction of creatures whose cluster assignment changed."""
    clusters = (
        profiles.selectExpr(
            "*", f"{cluster_sql} AS archetype", f"{previous_cluster_sql} AS earlier"
        )
        .groupBy("archetype")
        .agg(
            F.expr(
                f"array({', '.join(f'avg({stat})' for stat in MAIN_STAT_COLUMNS)}) AS mean"
            ),
            F.expr("count(*) AS size"),
            F.expr("count_if(archetype <> earlier) AS moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in clusters) / max(
        1, sum(row.size for row in clusters)
    )
    return {row.archetype: row.mean for row in clusters}, reassigned_fraction


def _reseed_empty_cluster(
    profiles: DataFrame, cluster_sql: str, centroids: dict[int, list[float]]
) -> dict[int, list[float]]:
    """Return `centroids`, reseeding one empty cluster, if any, with the profile farthest from its centroid."""
    empty_clusters = [
        archetype
        for archetype in range(len(MAIN_STAT_COLUMNS))
        if archetype not in centroids
    ]
    if not empty_clusters:
        return centroids
    candidates = profiles.selectExpr(
        *MAIN_STAT_COLUMNS,
        f"{_squared_distances_sql(centroids)}[{cluster_sql}] AS misfit",
    ).filter("misfit > 1e-18")
    farthest = candidates.orderBy(F.desc("misfit"), *MAIN_STAT_COLUMNS).first()
    return (
        {**centroids, empty_clusters[0]: [farthest[stat] for stat in MAIN_STAT_COLUMNS]}
        if farthest
        else centroids
    )


def _squared_distances_sql(centroids: Mapping[int, Sequence[float]]) -> str:
    """Build SQL for an array of a profile's squared distances to each centroid, with null for missing ones."""

    def squared_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow({stat} - {value!r}D, 2)"
            for stat, value in zip(MAIN_STAT_COLUMNS, centroid)
        )

    distances = (
        (
            squared_distance_sql(centroids[archetype])
            if archetype in centroids
            else "double(NULL)"
        )
        for archetype in range(len(MAIN_STAT_COLUMNS))
    )
    return f"array({', '.join(distances)})"


def _nearest_centroid_sql(centroids: Mapping[int, Sequence[float]]) -> str:
    distances_sql = _squared_distances_sql(centroids)
    return f"int(array_position({distances_sql}, array_min({distances_sql})) - 1)"


def _fit_least_squares(df: DataFrame, features: Sequence[str], target: str) -> str:
    """Fit ordinary least squares and return SQL that predicts `target`, or SQL null if `df` is empty.

    The covariances are computed in a single aggregation. Taking the minimum-norm solution gives a best
    fit even when features are constant or collinear.
    """
    columns = [*features, target]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    means, covariances = df.selectExpr(
        f"array({', '.join(f'avg({column})' for column in columns)})",
        f"array({', '.join(f'covar_pop({columns[i]}, {columns[j]})' for i, j in pairs)})",
    ).first()
    if means[-1] is None:
        return "double(NULL)"
    cov_matrix = np.zeros((len(columns), len(columns)))
    for (i, j), covariance in zip(pairs, covariances):
        cov_matrix[i, j] = cov_matrix[j, i] = covariance
    # Standardize so that a single tolerance distinguishes collinear features from small-scale ones.
    stddevs = np.sqrt(np.diag(cov_matrix)[:-1])
    stddevs[stddevs == 0] = 1
    scaled_coefs, *_ = np.linalg.lstsq(
        cov_matrix[:-1, :-1] / np.outer(stddevs, stddevs),
        cov_matrix[:-1, -1] / stddevs,
        rcond=1e-12,
    )
    coefs = (scaled_coefs / stddevs).tolist()
    terms = (
        f"({coef!r}D) * ({name} - ({mean!r}D))"
        for name, coef, mean in zip(features, coefs, means)
    )
    return " + ".join([f"({means[-1]!r}D)", *terms])
