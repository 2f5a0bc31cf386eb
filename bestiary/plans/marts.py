"""The two creature-grain marts and their building blocks. Inputs are current (silver) rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.tables import COMPLETE, STATS_PIVOT

# The six main stats, mapped from mart column name to API stat name.
MAIN_STATS = {
    "hp": "hp",
    "attack": "attack",
    "defense": "defense",
    "special_attack": "special-attack",
    "special_defense": "special-defense",
    "speed": "speed",
}


def compute_stat_totals(stats: DataFrame) -> DataFrame:
    """Return (creature_id, bst), where the base stat total includes all stats, not just the main six."""
    return stats.groupBy("creature_id").agg(F.expr("sum(base_stat) AS bst"))


def pivot_stats(stats: DataFrame, *extra_keys: str) -> DataFrame:
    """Pivot to one row per creature, with a column per main stat and `bst`, the total of all stats."""
    stat_columns = (
        F.expr(f"max(if(stat_name = '{name}', base_stat, NULL)) AS {col}")
        for col, name in MAIN_STATS.items()
    )
    return stats.groupBy(*extra_keys, "creature_id").agg(
        *stat_columns, F.expr("sum(base_stat) AS bst")
    )


def compute_stat_column(stats_history: DataFrame, column: str) -> DataFrame:
    """Compute a single stats mart column directly from the history, using one shuffle instead of two."""
    latest_sql = f"max(if(stat_name = '{MAIN_STATS[column]}', struct(fetched_at, base_stat), NULL))"
    return stats_history.groupBy("creature_id").agg(
        F.expr(f"{latest_sql}.base_stat AS {column}")
    )


def pivot_type_slots(types: DataFrame) -> DataFrame:
    """Return (creature_id, primary_type, secondary_type), taking the max name when types share a slot."""
    return types.groupBy("creature_id").agg(
        F.expr("max(if(slot = 1, type_name, NULL)) AS primary_type"),
        F.expr("max(if(slot = 2, type_name, NULL)) AS secondary_type"),
    )


def join_creature_attributes(
    creatures: DataFrame, *attribute_dfs: DataFrame
) -> DataFrame:
    """Left join each of `attribute_dfs` to `creatures`. All inputs must be unique on `creature_id`.

    Each input is already partitioned by an aggregation on the join key, so the joins add no shuffle.
    """
    for attribute_df in attribute_dfs:
        creatures = creatures.join(attribute_df, "creature_id", "left")
    return creatures


def complete(
    species: DataFrame, details: DataFrame, stats: DataFrame, types: DataFrame
) -> DataFrame:
    """Build the wide mart: one row per species with its appearance, size, two types and stat total."""
    measurements = details.select("creature_id", "height", "weight", "base_experience")
    return join_creature_attributes(
        species, measurements, pivot_type_slots(types), compute_stat_totals(stats)
    ).selectExpr(*COMPLETE.columns)


def stats_pivot(stats: DataFrame, species: DataFrame) -> DataFrame:
    """Build the stats mart: one row per creature with stats, including those without a species row."""
    return join_creature_attributes(
        pivot_stats(stats), species.select("creature_id", "species_name")
    ).selectExpr(*STATS_PIVOT.columns)
