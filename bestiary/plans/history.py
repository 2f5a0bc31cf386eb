"""Change tracking, point-in-time snapshots and compaction for the bronze history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.functions.times import instant
from bestiary.operators.joins import join_on_values, semi_join
from bestiary.operators.latest import latest_per_key
from bestiary.operators.ranking import with_position
from bestiary.operators.streaks import compute_streaks
from bestiary.plans.documents import creature_fields, flatten_creatures
from bestiary.plans.marts import pivot_stats
from bestiary.plans.responses import RECENCY_COLUMNS, parse_usable
from bestiary.sources.scratch import materialize
from bestiary.tables import MOVES, STATS

_CHANGE_KIND = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind"


def stat_versions(stats_history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per stat change, valid from its first observation until the next version."""
    observations = latest_per_key(
        stats_history, [*STATS.key, "fetched_at"], STATS.values
    )
    return compute_streaks(
        observations, STATS.key, "fetched_at", STATS.values
    ).selectExpr(
        *STATS.key,
        "streak_no AS version_no",
        *STATS.values,
        "first_at AS valid_from",
        "next_at AS valid_to",
        "observations",
    )


def stats_as_of(stats_history: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return a snapshot of the stats mart as of each timestamp, in a single pass over the history."""
    version = F.struct("fetched_at", "base_stat")
    snapshot_exprs = [
        F.struct(
            as_of.alias("as_of"),
            F.max(F.when(F.col("fetched_at") <= as_of, version)).alias("newest"),
        )
        for as_of in map(instant, set(timestamps))
    ]
    per_stat = stats_history.groupBy(*STATS.key).agg(
        F.array(*snapshot_exprs).alias("states")
    )
    snapshots = per_stat.selectExpr(*STATS.key, "inline(states)").filter(
        "newest IS NOT NULL"
    )
    return pivot_stats(snapshots.selectExpr("*", "newest.base_stat"), "as_of")


def index_changes(index_history: DataFrame) -> DataFrame:
    """Return the creatures added, removed or changed in each index run, relative to the previous run."""
    runs = with_position(
        index_history.select("fetched_at").distinct(), ["fetched_at"], "run_no"
    )
    run_pairs = runs.join(
        runs.selectExpr("fetched_at AS earlier", "run_no + 1 AS run_no"), "run_no"
    )
    # Each run is the new side of one comparison and the old side of the next.
    comparison_sides = materialize(
        run_pairs.selectExpr(
            "fetched_at AS later",
            "stack(2, fetched_at, true, earlier, false) AS (run, is_new)",
        )
    )
    entries = index_history.filter("creature_id IS NOT NULL").withColumnRenamed(
        "fetched_at", "run"
    )
    compared = (
        join_on_values(entries, comparison_sides, ["run"])
        .groupBy("later", "creature_id")
        .agg(
            F.expr("max(if(is_new, NULL, struct(creature_name, url))) AS old"),
            F.expr("max(if(is_new, struct(creature_name, url), NULL)) AS new"),
        )
    )
    return compared.filter("NOT (old <=> new)").selectExpr(
        "later AS fetched_at",
        "creature_id",
        _CHANGE_KIND,
        "old.creature_name AS old_name",
        "new.creature_name AS new_name",
        "old.url AS old_url",
        "new.url AS new_url",
    )


def landed_stat_changes(responses: DataFrame, stats: DataFrame) -> DataFrame:
    """Diff the latest landed document of each loaded creature against its current `stats`."""
    creatures = parse_usable(responses, "creature", creature_fields(STATS)).selectExpr(
        "doc.id", "*"
    )
    latest = latest_per_key(
        creatures.filter("id IS NOT NULL"), ["id"], [*RECENCY_COLUMNS, "doc"]
    )
    latest = materialize(
        latest.join(stats.selectExpr("creature_id AS id").distinct(), "id", "left_semi")
    )

    landed = flatten_creatures(
        latest.withColumnRenamed("received_at", "fetched_at"), STATS
    )
    stored = semi_join(stats, latest.selectExpr("id AS creature_id"))
    combined = landed.selectExpr(*STATS.key, "base_stat", "true AS is_new").unionByName(
        stored.selectExpr(*STATS.key, "base_stat", "false AS is_new")
    )
    compared = (
        combined.filter("stat_name IS NOT NULL")
        .groupBy(*STATS.key)
        .agg(
            F.expr("max(if(is_new, NULL, struct(base_stat))) AS old"),
            F.expr("max(if(is_new, struct(base_stat), NULL)) AS new"),
        )
    )
    return compared.filter("NOT (old <=> new)").selectExpr(
        *STATS.key,
        _CHANGE_KIND,
        "old.base_stat AS stored_value",
        "new.base_stat AS landed_value",
    )


def compact_moves(moves: DataFrame) -> DataFrame:
    """Deduplicate the moves history and drop fetches identical to both the previous and the next fetch.

    The first and last observation of each move set are retained, so silver is unaffected. Fetches are
    compared by row count and an incrementally aggregated 128-bit fingerprint, so a fetch's rows
    never need to be collected in a single task.
    """
    deduplicated = moves.select(*MOVES.columns).distinct()
    # Spark's hash functions skip nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(
        f"{name}, {name} IS NULL" for name in MOVES.key if name != "creature_id"
    )
    fingerprints = deduplicated.groupBy("creature_id", "fetched_at").agg(
        F.expr("count(*) AS size"),
        F.expr(f"bit_xor(xxhash64(1, {hash_inputs})) AS upper_half"),
        F.expr(f"bit_xor(xxhash64(2, {hash_inputs})) AS lower_half"),
    )
    streaks = compute_streaks(
        fingerprints,
        ["creature_id"],
        "fetched_at",
        ["size", "upper_half", "lower_half"],
    )
    retained_fetches = streaks.selectExpr(
        "creature_id", "explode(array(first_at, last_at)) AS fetched_at"
    )
    return join_on_values(
        deduplicated, retained_fetches, ["creature_id", "fetched_at"], "left_semi"
    )


def count_rows_and_fetches(history: DataFrame) -> DataFrame:
    """Return (creature_id, row_count, fetch_count) for each creature in `history`."""
    fetches = history.groupBy("creature_id", "fetched_at").count()
    return fetches.groupBy("creature_id").agg(
        F.expr("sum(count) AS row_count"), F.expr("count(*) AS fetch_count")
    )
