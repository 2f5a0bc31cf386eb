"""Test the marts and reports against hand-computed results for a small catalogue."""

import pytest

from bestiary import TableFolder, Warehouse
from bestiary.jobs.layers import rebuild_gold, rebuild_silver
from bestiary.jobs.reporting import report
from bestiary.operators.graphs import CycleError
from bestiary.plans import evolution, matchups
from bestiary.plans.silver import current
from bestiary.plans.type_chart import TypeChart
from bestiary.tables import (
    CHAINS,
    COMPLETE,
    EVOLUTION,
    RELATIONS,
    SPECIES,
    STATS,
    STATS_PIVOT,
    TYPES,
    WEAKNESS_MATRIX,
)
from tests.awkward import awkward_catalogue
from tests.helpers import (
    row_multiset,
    make_df,
    march_utc,
    collect_tuples,
    write_input_tables,
)

FIRST, LATER = march_utc(1), march_utc(2)
NAMES = {1: "ash", 2: "birch", 3: "cedar", 4: "dune", 5: "ember", 6: "fjord", 7: "gale"}
TYPINGS = {
    1: "leaf",
    2: "leaf bug",
    3: "leaf wave",
    4: "rock",
    5: "leaf wing",
    6: "leaf",
    8: "leaf bug",
}
STAT_VALUES = {
    1: {"hp": 10, "attack": 10, "speed": 30},
    2: {"hp": 30, "attack": 40, "speed": 20},
    3: {"hp": 40, "attack": 30, "speed": 20},
    4: {"hp": 10, "attack": 20, "luck": 5},
    5: {
        "hp": 10,
        "attack": 25,
        "defense": 4,
        "special-attack": 5,
        "special-defense": 6,
        "speed": 25,
    },
    6: {"hp": 5, "attack": 5, "speed": 40},
    8: {"hp": 50, "attack": 50, "speed": 50},
}
DAMAGE = {
    "fire": {"leaf": 0.5, "bug": 2.0, "wave": 0.5, "rock": 0.5},
    "quake": {"wing": 0.0, "leaf": 0.5, "bug": 0.5},
    "void": {"none": 1.0},
}


def species_row(species_id, name, fetched_at):
    return (
        species_id,
        name,
        None,
        None,
        None,
        None,
        "g1" if species_id <= 3 else "g2",
        fetched_at,
    )


CATALOGUE = {
    SPECIES: [
        species_row(1, "ash-old", FIRST),
        *(species_row(key, name, LATER) for key, name in NAMES.items()),
    ],
    TYPES: [
        *(
            (key, name, slot, FIRST)
            for key, names in TYPINGS.items()
            for slot, name in enumerate(names.split(), 1)
        ),
        (4, "bug", 1, LATER),
    ],
    STATS: [
        *(
            (key, name, value, 0, FIRST)
            for key, stats in STAT_VALUES.items()
            for name, value in stats.items()
        ),
        (1, "hp", 20, 0, LATER),
    ],
    RELATIONS: [
        *(
            (source, target, factor, FIRST)
            for source, row in DAMAGE.items()
            for target, factor in row.items()
        ),
        ("fire", "leaf", 2.0, LATER),
    ],
    CHAINS: [
        (*edge, None, None, FIRST)
        for edge in [(1, 1, 2), (1, 2, 3), (2, 4, 5), (2, 4, 6)]
    ],
}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    folder = TableFolder(
        spark, write_input_tables(tmp_path_factory.mktemp("catalogue"), CATALOGUE)
    )
    warehouse = Warehouse.scratch(spark, history=folder)
    rebuild_silver(warehouse)
    rebuild_gold(warehouse)
    return warehouse


def test_wide_mart_has_one_row_per_species(built):
    assert row_multiset(
        built.read(COMPLETE).select(
            "species_name", "primary_type", "secondary_type", "bst"
        )
    ) == row_multiset(
        [
            ("ash", "leaf", None, 60),
            ("birch", "leaf", "bug", 90),
            ("cedar", "leaf", "wave", 90),
            ("dune", "rock", None, 35),
            ("ember", "leaf", "wing", 75),
            ("fjord", "leaf", None, 50),
            ("gale", None, None, None),
        ]
    )


def test_stats_mart_covers_creatures_with_stats_and_total_includes_non_pivoted_stats(
    built,
):
    rows_by_id = {
        creature_id: values
        for creature_id, *values in collect_tuples(built.read(STATS_PIVOT))
    }
    assert set(rows_by_id) == set(STAT_VALUES)
    assert rows_by_id[4] == ["dune", 10, 20, None, None, None, None, 35]
    assert rows_by_id[5] == ["ember", 10, 25, 4, 5, 6, 25, 75]
    assert rows_by_id[8] == [None, 50, 50, None, None, None, 50, 150]


def test_weakness_matrix_is_dense(built):
    fire_and_quake = {
        1: (2, 0.5),
        2: (4, 0.25),
        3: (1, 0.5),
        4: (1, 0.5),
        5: (2, 0),
        6: (2, 0.5),
        8: (4, 0.25),
    }
    expected = [
        (creature_id, attacker, multiplier)
        for creature_id, multipliers in fire_and_quake.items()
        for attacker, multiplier in zip(DAMAGE, (*multipliers, 1))
    ]
    assert row_multiset(built.read(WEAKNESS_MATRIX)) == row_multiset(expected)


def test_root_with_two_edges_duplicates_chain_rows(built):
    linear_chain = [(1, 1, "ash", 0), (1, 2, "birch", 1), (1, 3, "cedar", 2)]
    branched_chain = [(2, 4, "dune", 0), (2, 5, "ember", 1), (2, 6, "fjord", 1)]
    assert row_multiset(built.read(EVOLUTION)) == row_multiset(
        linear_chain + branched_chain * 2
    )
    deduplicated_df = evolution.evolution_mart(
        built.read(CHAINS), built.read(SPECIES.silver), keep_repeats=False
    )
    assert row_multiset(deduplicated_df) == row_multiset(linear_chain + branched_chain)


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("top_ten_bst", [2, 3, 5, 1, 6, 4, 7]),
        ("top_ten_attack", [8, 2, 3, 5, 4, 1, 6]),
        ("top_ten_speed", [8, 6, 1, 5, 2, 3, 4]),
        ("top_ten_defense", [5, 1, 2, 3, 4, 6, 8]),
    ],
)
def test_top_ten_reports_are_ordered_with_nulls_last(built, name, ids):
    assert [row[:2] for row in collect_tuples(report(built, name))] == [
        (key, NAMES.get(key)) for key in ids
    ]


def test_type_ranking_keeps_ties_and_generation_ranking_breaks_ties(built):
    by_type = dict(
        collect_tuples(
            report(built, "top_three_by_type").select("species_name", "ranking")
        )
    )
    assert by_type == {
        "birch": 1,
        "cedar": 1,
        "ember": 2,
        "ash": 3,
        "dune": 1,
        "gale": 1,
    }
    by_generation = dict(
        collect_tuples(
            report(built, "top_five_by_generation").select("species_name", "rn")
        )
    )
    assert by_generation == {
        "birch": 1,
        "cedar": 2,
        "ash": 3,
        "ember": 1,
        "fjord": 2,
        "dune": 3,
        "gale": 4,
    }


def test_quadruple_weakness_excludes_creatures_without_species(built):
    assert collect_tuples(report(built, "quadruple_weakness")) == [(2, "birch", "fire")]


def test_chain_strings_list_names_in_stage_order(built):
    assert dict(collect_tuples(report(built, "chain_strings"))) == {
        1: "ash -> birch -> cedar",
        2: "dune -> dune -> ember -> ember -> fjord -> fjord",
    }


def make_chains_df(spark, *edges):
    return make_df(spark, CHAINS, [(1, *edge, None, None, FIRST) for edge in edges])


@pytest.fixture
def no_species(spark):
    return make_df(spark, SPECIES, [])


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 2), (2, 3), (2, 4)], [(1, 0), (2, 1), (3, 2), (4, 2)]),
        ([(1, None), (None, 3)], [(1, 0), (None, 1)]),
        ([(None, 2), (2, 3)], []),
        ([(None, None), (1, None)], [(None, 0), (1, 0), (None, 1)]),
        ([(1, 2), (2, 1)], []),
    ],
    ids=[
        "fork below the root",
        "null child",
        "null parent",
        "no known child",
        "cycle without a root",
    ],
)
def test_evolution_stage_edge_cases(spark, no_species, pairs, expected):
    mart_df = evolution.evolution_mart(make_chains_df(spark, *pairs), no_species)
    assert row_multiset(mart_df.select("creature_id", "stage")) == row_multiset(
        expected
    )


def test_cycle_reachable_from_root_raises(spark, no_species):
    with pytest.raises(CycleError):
        evolution.evolution_mart(
            make_chains_df(spark, (1, 2), (2, 3), (3, 2)), no_species
        )


def test_chain_string_is_null_without_species_names(spark, no_species):
    assert collect_tuples(
        evolution.chain_strings(
            evolution.stages_with_names(make_chains_df(spark, (1, 2)), no_species)
        )
    ) == [(1, None)]


def test_duplicates_exceeding_block_size_are_all_emitted(spark, no_species):
    middle_ids = range(1, 151)
    chains_df = make_chains_df(
        spark, *((0, key) for key in middle_ids), *((key, 999) for key in middle_ids)
    )
    assert (
        evolution.evolution_mart(chains_df, no_species)
        .filter("creature_id = 999")
        .count()
        == 150 * 150
    )


def test_high_fan_out_root_duplicates_are_balanced_across_partitions(spark, no_species):
    mart_df = evolution.evolution_mart(
        make_chains_df(spark, *((0, key) for key in range(1, 5_001))), no_species
    )
    row_counts = [
        count
        for _, count in collect_tuples(
            mart_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert sum(row_counts) == 5_000 + 5_000**2
    assert len(row_counts) == 8 and max(row_counts) < 0.2 * sum(row_counts)


@pytest.mark.parametrize("max_inline_cells", [100, 1])
def test_multiplier_products_are_rounded_half_up(spark, max_inline_cells):
    cells = [
        (source, target, factor, FIRST)
        for source, factor in [("up", 2.0), ("down", 0.5)]
        for target in "abc"
    ]
    types_df = make_df(
        spark, TYPES, [(1, name, 1, FIRST) for name in [*"abcc", None, "unknown"]]
    )
    matrix_df = TypeChart(
        make_df(spark, RELATIONS, cells), max_inline_cells
    ).weakness_matrix(types_df)
    assert row_multiset(matrix_df) == row_multiset([(1, "up", 8.0), (1, "down", 0.13)])


def test_type_chart_join_fallback_matches_inline_results(spark, tmp_path, built):
    folder = TableFolder(spark, write_input_tables(tmp_path, awkward_catalogue()))
    types_df = folder.read(TYPES)
    relations_df = current(folder, RELATIONS)
    inline = TypeChart(relations_df)
    joined = TypeChart(relations_df, max_inline_cells=3)
    assert row_multiset(joined.weakness_matrix(types_df)) == row_multiset(
        inline.weakness_matrix(types_df)
    )
    for analysis in (matchups.defensive_profiles, matchups.attacker_pair_coverage):
        assert row_multiset(analysis(types_df, joined)) == row_multiset(
            analysis(types_df, inline)
        )
    complete_df = built.read(COMPLETE)
    assert row_multiset(
        matchups.best_counters(types_df, complete_df, joined)
    ) == row_multiset(matchups.best_counters(types_df, complete_df, inline))
