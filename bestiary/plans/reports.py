"""Reports on the marts. Each reads only the mart columns it references."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.operators.joins import join_on_values, look_up
from bestiary.operators.ranking import (
    top_n_per_group,
    top_ranks_per_group,
    with_global_ranks,
)
from bestiary.plans.marts import MAIN_STATS, compute_stat_totals, pivot_type_slots

RANKED_STATS = ("speed", "attack", "defense", "bst")


def get_top_creatures(mart: DataFrame, measure: str, k: int = 10) -> DataFrame:
    """Return the top `k` creatures by descending `measure`, with nulls last and ties broken by lowest id."""
    candidates = mart.select("creature_id", "species_name", measure)
    return candidates.orderBy(F.desc_nulls_last(measure), "creature_id").limit(k)


def get_top_totals_by_type(complete: DataFrame, n: int = 3) -> DataFrame:
    """Return all species with one of the `n` highest stat totals for their primary type."""
    columns = ["creature_id", "species_name", "primary_type", "bst"]
    return top_ranks_per_group(
        complete.select(*columns), "primary_type", "bst", n, "ranking"
    )


def get_top_species_by_generation(complete: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` species by stat total in each generation, with ties broken by lowest id."""
    species = complete.select("creature_id", "species_name", "generation", "bst")
    return top_n_per_group(
        species, "generation", [F.desc_nulls_last("bst"), "creature_id"], n, "rn"
    )


def filter_quadruple_weaknesses(weakness_matrix: DataFrame) -> DataFrame:
    """Return (creature_id, attacker) where the multiplier is exactly 4, excluding higher values such as 8."""
    return weakness_matrix.filter("final_damage_multiplier = 4").select(
        "creature_id", "attacker"
    )


def quadruple_weakness(weakness_matrix: DataFrame, complete: DataFrame) -> DataFrame:
    """Return 4x weaknesses with the species name, excluding creatures without a species row."""
    return (
        filter_quadruple_weaknesses(weakness_matrix)
        .join(complete, "creature_id")
        .select("creature_id", "species_name", "attacker")
    )


def avg_stats_by_generation(stats_pivot: DataFrame, complete: DataFrame) -> DataFrame:
    """For each generation, count the creatures with stats and average each main stat and the total."""
    creatures = stats_pivot.join(
        complete.select("creature_id", "generation"), "creature_id"
    )
    means = (
        F.expr(f"avg({column}) AS avg_{column}") for column in (*MAIN_STATS, "bst")
    )
    return creatures.groupBy("generation").agg(
        F.expr("count(*) AS creature_count"), *means
    )


def type_distribution(complete: DataFrame) -> DataFrame:
    """Count species per primary type, including null."""
    return complete.groupBy("primary_type").agg(F.expr("count(*) AS creature_count"))


def generation_type_cube(complete: DataFrame) -> DataFrame:
    """Cube species counts and stat totals by generation and primary type; `grain` separates subtotals from nulls."""
    return (
        complete.cube("generation", "primary_type")
        .agg(
            F.expr(
                "elt(int(grouping_id()) + 1, 'both', 'generation', 'primary_type', 'all') AS grain"
            ),
            F.expr("count(*) AS creature_count"),
            F.expr("avg(bst) AS avg_bst"),
            F.expr("max(bst) AS max_bst"),
        )
        .select(
            "grain",
            "generation",
            "primary_type",
            "creature_count",
            "avg_bst",
            "max_bst",
        )
    )


def stat_rankings(stats_pivot: DataFrame) -> DataFrame:
    """Return each creature's global rank by speed, attack, defense and stat total."""
    ranked = with_global_ranks(
        stats_pivot.select("creature_id", *RANKED_STATS), RANKED_STATS
    )
    return ranked.select(
        "creature_id",
        *(name for stat in RANKED_STATS for name in (stat, f"{stat}_rank")),
    )


def get_distinct_moves(moves: DataFrame) -> DataFrame:
    """Return distinct non-null (creature_id, move_name) pairs, regardless of how or when a move is learned."""
    return moves.select("creature_id", "move_name").dropna().distinct()


def top_moves_by_type(types: DataFrame, moves: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` most common moves per primary type, with the fraction of its creatures that learn each."""
    creature_types = pivot_type_slots(types).filter(
        "creature_id IS NOT NULL AND primary_type IS NOT NULL"
    )
    type_counts = creature_types.groupBy("primary_type").agg(
        F.expr("count(*) AS type_size")
    )
    learner_counts = (
        join_on_values(get_distinct_moves(moves), creature_types, ["creature_id"])
        .groupBy("primary_type", "move_name")
        .agg(F.expr("count(*) AS learner_count"))
    )
    top_moves = top_n_per_group(
        learner_counts,
        "primary_type",
        [F.desc("learner_count"), "move_name"],
        n,
        "place",
    )
    return top_moves.join(type_counts, "primary_type").selectExpr(
        "primary_type",
        "place",
        "move_name",
        "learner_count",
        "learner_count / type_size AS learner_share",
    )


def ability_usage(abilities: DataFrame, stats: DataFrame) -> DataFrame:
    """Return the creature count, hidden-ability count and average stat total for each ability."""
    abilities_with_bst = look_up(
        abilities.filter("creature_id IS NOT NULL"),
        compute_stat_totals(stats),
        "creature_id",
    )
    return abilities_with_bst.groupBy("ability_name").agg(
        F.expr("count(*) AS creature_count"),
        F.expr("count_if(is_hidden) AS hidden_count"),
        F.expr("avg(bst) AS avg_bst"),
    )
