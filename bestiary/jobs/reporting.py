"""Reports computed from a warehouse's stored silver tables and marts."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from bestiary.plans import (
    estimates,
    evolution,
    history,
    matchups,
    models,
    quality,
    reports,
)
from bestiary.plans.type_chart import TypeChart
from bestiary.sources.warehouse import Warehouse
from bestiary.tables import (
    ABILITIES,
    BRONZE_TABLES,
    CHAINS,
    CHILD_TABLES,
    COMPLETE,
    DETAILS,
    EVOLUTION,
    GOLD_TABLES,
    INDEX,
    MOVE_SKETCHES,
    MOVES,
    RELATIONS,
    SPECIES,
    STATS,
    STATS_PIVOT,
    TYPES,
    WEAKNESS_MATRIX,
    Table,
)

Reader = Callable[[Table], DataFrame]


def _load_type_chart(read: Reader) -> TypeChart:
    return TypeChart(read(RELATIONS.silver))


def _read_tables(read: Reader, *tables: Table) -> dict[Table, DataFrame]:
    return {table: read(table) for table in tables}


REPORTS: dict[str, Callable[[Reader], DataFrame]] = {
    "top_ten_bst": lambda read: reports.get_top_creatures(read(COMPLETE), "bst"),
    "top_ten_attack": lambda read: reports.get_top_creatures(
        read(STATS_PIVOT), "attack"
    ),
    "top_ten_speed": lambda read: reports.get_top_creatures(read(STATS_PIVOT), "speed"),
    "top_ten_defense": lambda read: reports.get_top_creatures(
        read(STATS_PIVOT), "defense"
    ),
    "top_three_by_type": lambda read: reports.get_top_totals_by_type(read(COMPLETE)),
    "top_five_by_generation": lambda read: reports.get_top_species_by_generation(
        read(COMPLETE)
    ),
    "avg_stats_by_generation": lambda read: reports.avg_stats_by_generation(
        read(STATS_PIVOT), read(COMPLETE)
    ),
    "type_distribution": lambda read: reports.type_distribution(read(COMPLETE)),
    "generation_type_cube": lambda read: reports.generation_type_cube(read(COMPLETE)),
    "stat_rankings": lambda read: reports.stat_rankings(read(STATS_PIVOT)),
    "top_moves_by_type": lambda read: reports.top_moves_by_type(
        read(TYPES.silver), read(MOVES.silver)
    ),
    "ability_usage": lambda read: reports.ability_usage(
        read(ABILITIES.silver), read(STATS.silver)
    ),
    "quadruple_weakness": lambda read: reports.quadruple_weakness(
        read(WEAKNESS_MATRIX), read(COMPLETE)
    ),
    "damage_factors": lambda read: matchups.damage_factors(
        read(TYPES.silver), read(RELATIONS.silver)
    ),
    "defensive_profiles": lambda read: matchups.defensive_profiles(
        read(TYPES.silver), _load_type_chart(read)
    ),
    "attacker_pair_coverage": lambda read: matchups.attacker_pair_coverage(
        read(TYPES.silver), _load_type_chart(read)
    ),
    "best_counters": lambda read: matchups.best_counters(
        read(TYPES.silver), read(COMPLETE), _load_type_chart(read)
    ),
    "hierarchy_roots": lambda read: evolution.base_forms(
        read(CHAINS.silver), read(SPECIES.silver)
    ),
    "chain_strings": lambda read: evolution.chain_strings(read(EVOLUTION)),
    "chain_summaries": lambda read: evolution.chain_summaries(
        read(EVOLUTION), read(COMPLETE)
    ),
    "evolution_stat_gains": lambda read: evolution.stat_gains(
        read(CHAINS.silver), read(STATS.silver)
    ),
    "moves_gained_by_evolution": lambda read: evolution.move_changes(
        read(CHAINS.silver), read(MOVES.silver)
    ),
    "evolution_paths": lambda read: evolution.paths(
        read(CHAINS.silver), read(SPECIES.silver)
    ),
    "evolution_closure": lambda read: evolution.closure(read(CHAINS.silver)),
    "evolution_families": lambda read: evolution.families(
        read(CHAINS.silver), read(SPECIES.silver)
    ),
    "unreachable_creatures": lambda read: evolution.unreachable(read(CHAINS.silver)),
    "stat_change_history": lambda read: history.stat_versions(read(STATS)),
    "index_run_changes": lambda read: history.index_changes(read(INDEX)),
    "stale_silver_rows": lambda read: quality.find_stale_items(
        _read_tables(read, *CHILD_TABLES)
    ),
    "version_conflicts": lambda read: quality.version_conflicts(
        _read_tables(read, DETAILS, SPECIES, TYPES, STATS, ABILITIES)
    ),
    "silver_quality_report": lambda read: quality.find_violations(
        *(read(table.silver) for table in (SPECIES, DETAILS, STATS, TYPES, RELATIONS))
    ),
    "daily_volumes": lambda read: quality.daily_volumes(
        _read_tables(read, *BRONZE_TABLES)
    ),
    "mart_totals": lambda read: quality.mart_totals(_read_tables(read, *GOLD_TABLES)),
    "approx_stat_quantiles": lambda read: estimates.stat_quantiles(
        read(STATS.silver), read(SPECIES.silver)
    ),
    "approx_move_learners": lambda read: estimates.estimate_move_learners(
        read(MOVE_SKETCHES)
    ),
    "approx_hot_creatures": lambda read: estimates.find_hot_creatures(read(MOVES)),
    "stat_archetypes": lambda read: models.stat_archetypes(read(STATS.silver)),
    "impute_base_experience": lambda read: models.impute_base_experience(
        read(DETAILS.silver), read(STATS.silver)
    ),
    "predict_primary_type": lambda read: models.predict_primary_type(
        read(TYPES.silver), read(MOVES.silver)
    ),
}


def report(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the report `name` from `REPORTS`, as of the warehouse's last rebuild or update."""
    return REPORTS[name](warehouse.read)
