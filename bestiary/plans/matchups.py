"""Type matchup analyses.

Billions of creatures share a few hundred typings (type combinations), so the expensive part of each
analysis is computed once per distinct typing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.operators.joins import join_on_values, look_up
from bestiary.operators.ranking import top_n_per_group
from bestiary.plans.type_chart import TypeChart


def damage_factors(types: DataFrame, relations: DataFrame) -> DataFrame:
    """Return (creature_id, attacker, type_name, factor) for each per-type damage factor other than 1.

    Both inputs are current rows.
    """
    factors = relations.filter("damage_multiplier <> 1").selectExpr(
        "source_type AS attacker",
        "target_type AS type_name",
        "damage_multiplier AS factor",
    )
    return join_on_values(types, factors, ["type_name"]).select(
        "creature_id", "attacker", "type_name", "factor"
    )


def defensive_profiles(types: DataFrame, chart: TypeChart) -> DataFrame:
    """Return each creature's weak, neutral, resistant and immune counts, and its most effective attacker."""
    creatures = chart.typings(types)
    profiles = (
        chart.with_multipliers(creatures.select("typing").distinct())
        .groupBy("typing")
        .agg(
            F.expr("count_if(multiplier > 1) AS weak_count"),
            F.expr("count_if(multiplier = 1) AS neutral_count"),
            F.expr("count_if(multiplier < 1 AND multiplier <> 0) AS resist_count"),
            F.expr("count_if(multiplier = 0) AS immune_count"),
            F.expr("min_by(attacker, struct(-multiplier, attacker)) AS worst_attacker"),
            F.expr("max(multiplier) AS worst_multiplier"),
        )
    )
    count_columns = ["weak_count", "neutral_count", "resist_count", "immune_count"]
    return (
        look_up(creatures, profiles, "typing").drop("typing").fillna(0, count_columns)
    )


def attacker_pair_coverage(types: DataFrame, chart: TypeChart) -> DataFrame:
    """For each attacker pair, count the creatures weak to either, weak to both, and resistant to both."""
    creatures = chart.typings(types.filter("creature_id IS NOT NULL")).selectExpr(
        "typing", "1L AS creatures"
    )
    # A zero-count placeholder row keeps every pair in the output when there are no creatures.
    placeholder = types.sparkSession.sql(
        "SELECT CAST(array() AS array<string>) AS typing, 0L AS creatures"
    )
    typing_counts = (
        creatures.unionByName(placeholder)
        .groupBy("typing")
        .agg(F.expr("sum(creatures) AS creatures"))
    )

    first = chart.with_multipliers(typing_counts).withColumnsRenamed(
        {"attacker": "first_attacker", "multiplier": "first"}
    )
    pairs = chart.with_multipliers(first).withColumnsRenamed(
        {"attacker": "second_attacker", "multiplier": "second"}
    )
    return (
        pairs.filter("first_attacker < second_attacker")
        .groupBy("first_attacker", "second_attacker")
        .agg(
            F.expr("sum(if(first > 1 OR second > 1, creatures, 0)) AS covered_count"),
            F.expr("sum(if(first > 1 AND second > 1, creatures, 0)) AS both_count"),
            F.expr("sum(if(first < 1 AND second < 1, creatures, 0)) AS resisted_count"),
        )
    )


def best_counters(
    types: DataFrame, complete: DataFrame, chart: TypeChart, n: int = 3
) -> DataFrame:
    """Return each creature's top `n` counters, ranked by their primary type's multiplier, then stat total.

    Species with the same primary type share a multiplier, so only the top `n` + 1 per type are candidates,
    which avoids a cross join of creatures. The extra candidate allows for excluding the target itself.
    """
    species = complete.filter(
        "primary_type IS NOT NULL AND bst IS NOT NULL"
    ).selectExpr(
        "creature_id AS counter_id", "primary_type AS attacker", "bst AS counter_bst"
    )
    bst_order = [F.desc("counter_bst"), "counter_id"]
    candidates = top_n_per_group(species, "attacker", bst_order, n + 1, "seed").drop(
        "seed"
    )

    targets = chart.typings(types.filter("creature_id IS NOT NULL"))
    matchups = join_on_values(
        chart.with_multipliers(targets.select("typing").distinct()),
        candidates,
        ["attacker"],
    )
    top_by_typing = (
        top_n_per_group(
            matchups, "typing", [F.desc("multiplier"), *bst_order], n + 1, "seed"
        )
        .groupBy("typing")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(seed, counter_id, attacker, counter_bst, multiplier))) AS best"
            )
        )
    )
    counters_sql = (
        f"slice(filter(best, counter -> counter.counter_id <> creature_id), 1, {n})"
    )
    ranked = look_up(targets, top_by_typing, "typing").selectExpr(
        "creature_id", f"posexplode({counters_sql}) AS (pos, counter)"
    )
    return ranked.selectExpr(
        "creature_id",
        "pos + 1L AS place",
        "counter.counter_id",
        "counter.attacker AS counter_type",
        "counter.counter_bst",
        "counter.multiplier",
    )
