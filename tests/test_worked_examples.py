"""Test queries against hand-calculated results, using data with ties, null IDs and boundary timestamps."""

import pytest

from bestiary.plans.marts import MAIN_STATS
from bestiary.queries import available
from bestiary.tables import (
    ABILITIES,
    CHAINS,
    DETAILS,
    DOCUMENT_RESPONSES,
    INDEX,
    MOVES,
    RELATIONS,
    SPECIES,
    STATS,
    TYPES,
)
from tests.helpers import (
    row_multiset,
    creature,
    march_utc,
    node,
    response,
    write_input_tables,
)

OLD, NEW = march_utc(1), march_utc(2)


def species(species_id, name, generation, timestamp=OLD):
    return species_id, name, None, None, None, None, generation, timestamp


# Creatures 1 and 2 tie on a stat total of 80. Creature 3 has only null values, 4 only a species, and 5 no species.
CATALOGUE = {
    SPECIES: [
        species(1, "sprout", "g0"),
        species(1, "ash", "g1", NEW),
        species(2, "birch", "g1"),
        species(3, "birch", None),
        species(4, "dune", "g2"),
    ],
    DETAILS: [
        *((1, height, 1, 1, "{}", OLD) for height in (1, 2)),
        *((creature_id, 1, 1, 1, "{}", NEW) for creature_id in (1, 1, 2, 5, None)),
        (2, 1, 1, 1, "{ }", NEW),
    ],
    TYPES: [
        (1, "bug", 1, NEW),
        *(
            (creature_id, name, 1, OLD)
            for creature_id, name in [
                (1, "leaf"),
                (2, "fire"),
                (3, None),
                (5, "wave"),
                (None, "leaf"),
            ]
        ),
    ],
    STATS: [
        *((1, name, 10, 0, OLD) for name in MAIN_STATS.values()),
        *((1, "hp", value, 0, NEW) for value in (20, 30, None)),
        (2, "hp", 50, 0, OLD),
        (2, "luck", 30, 0, OLD),
        (3, "hp", None, 0, OLD),
        (None, "hp", 99, 0, OLD),
    ],
    ABILITIES: [
        (1, "grit", False, 1, OLD),
        (1, "grit", True, 3, OLD),
        (2, "grit", None, 1, OLD),
        (3, None, True, 3, OLD),
        (None, "grit", True, 3, OLD),
    ],
    MOVES: [
        *((1, name, "growth", 1, OLD) for name in [*"abcdef", None]),
        (1, "f", "tutor", 0, OLD),
        *(
            (creature_id, name, "growth", 1, OLD)
            for creature_id, name in [(2, "a"), (2, "z"), (None, "a")]
        ),
    ],
    CHAINS: [
        (7, 1, 2, 5, "growth", OLD),
        (7, 1, 2, 9, None, OLD),
        (7, 1, 3, None, "stone", OLD),
        (7, 2, None, None, None, OLD),
        (8, 4, 4, None, None, OLD),
    ],
    RELATIONS: [
        *(
            ("fire", target, factor, OLD)
            for target, factor in [("leaf", 0.5), ("leaf", 2.0), ("bug", 2.0)]
        ),
        *(("fire", target, 0.5, OLD) for target in ("fire", "wave")),
        *(
            ("leaf", target, factor, OLD)
            for target, factor in [("fire", 0.5), ("wave", 2.0), ("bug", 0.0)]
        ),
        ("wave", "none", 1.0, OLD),
    ],
    INDEX: [
        *(
            (creature_id, name, "u", OLD)
            for creature_id, name in [(1, "a"), (2, None), (3, "c"), (None, "x")]
        ),
        *(
            (creature_id, name, "u", NEW)
            for creature_id, name in [(1, "a"), (1, "b"), (2, None)]
        ),
        *(
            (creature_id, name, "u", march_utc(3))
            for creature_id, name in [(1, "b"), (2, None), (3, "c")]
        ),
    ],
    DOCUMENT_RESPONSES: [
        response(1, "creature", "/creature/2/", creature(2, stats={"hp": 1})),
        response(
            2, "creature", "/v2/creature/2/", creature(2, stats={"hp": 51, "speed": 4})
        ),
        response(3, "creature", "/creature/3/", creature(3, stats={"hp": None})),
        response(4, "creature", "/creature/5/", creature(5)),
        response(
            5, "species", "/species/6", {"id": 60, "name": "fern", "habitat": None}
        ),
        response(6, "species", "/species/7", {"name": "failed"}, 500),
        response(
            7,
            "evolution-chain",
            "/evolution-chain/9/",
            {"chain": node(" ASH", node("dune"), node("elm"))},
        ),
    ],
}
EXPECTED = {
    "avg_stats_by_generation": [
        ("g1", 2, 40.0, *[10.0] * 5, 80.0),
        (None, 1, *[None] * 7),
    ],
    "type_distribution": [("leaf", 1), ("fire", 1), (None, 2)],
    "generation_type_cube": [
        ("both", "g1", "leaf", 1, 80.0, 80),
        ("both", "g1", "fire", 1, 80.0, 80),
        ("both", "g2", None, 1, None, None),
        ("both", None, None, 1, None, None),
        ("generation", "g1", None, 2, 80.0, 80),
        ("generation", "g2", None, 1, None, None),
        ("generation", None, None, 1, None, None),
        ("primary_type", None, "leaf", 1, 80.0, 80),
        ("primary_type", None, "fire", 1, 80.0, 80),
        ("primary_type", None, None, 2, None, None),
        ("all", None, None, 4, 80.0, 80),
    ],
    "top_moves_by_type": [
        *(("leaf", rank, name, 1, 1.0) for rank, name in enumerate("abcde", 1)),
        *(("fire", rank, name, 1, 1.0) for rank, name in enumerate("az", 1)),
    ],
    "ability_usage": [("grit", 2, 1, 80.0), (None, 1, 1, None)],
    "chain_summaries": [(7, 3, 1, 2, 1, 80)],
    "evolution_stat_gains": [
        (7, 1, 2, 9, None, 80, 80, 0),
        (7, 1, 3, None, "stone", 80, None, None),
        (8, 4, 4, None, None, None, None, None),
    ],
    "moves_gained_by_evolution": [(1, 2, 1, 1, 5), (1, 3, 0, 0, 6), (4, 4, 0, 0, 0)],
    "hierarchy_roots": [(7, 1, "ash", 2)],
    "index_run_changes": [
        (NEW, 1, "changed", "a", "b", "u", "u"),
        (NEW, 3, "removed", "c", None, "u", None),
        (march_utc(3), 3, "added", None, "c", None, "u"),
    ],
    "landed_stat_changes": [
        (2, "hp", "changed", 50, 51),
        (2, "luck", "removed", 30, None),
        (2, "speed", "added", None, 4),
    ],
    "flatten_species": [(6, "fern", None, None, None, "", None, march_utc(30))],
    "unresolved_chain_names": [(" ASH", 2, 1), ("elm", 1, None)],
    "stale_silver_rows": [
        ("creature_types", 1, "leaf", OLD, NEW),
        *(
            ("creature_stats", 1, name, OLD, NEW)
            for name in MAIN_STATS.values()
            if name != "hp"
        ),
    ],
    "version_conflicts": [
        ("creature_details", 2, None, NEW, 2),
        ("creature_stats", 1, "hp", NEW, 3),
        ("creature_abilities", 1, "grit", OLD, 2),
    ],
    "silver_quality_report": [
        (rule, creature_id)
        for rule, creature_ids in {
            "no_species": [5],
            "no_details": [3, 4],
            "missing_stat": [2, 5],
            "slot_clash": [1],
            "unknown_type": [1, 3],
            "shared_name": [2, 3],
        }.items()
        for creature_id in creature_ids
    ],
    "damage_factors": [
        (1, "fire", "leaf", 2.0),
        (1, "fire", "bug", 2.0),
        (1, "leaf", "bug", 0.0),
        (2, "fire", "fire", 0.5),
        (2, "leaf", "fire", 0.5),
        (5, "fire", "wave", 0.5),
        (5, "leaf", "wave", 2.0),
        (None, "fire", "leaf", 2.0),
    ],
    "defensive_profiles": [
        (1, 1, 1, 0, 1, "fire", 4.0),
        (2, 0, 1, 2, 0, "wave", 1.0),
        (3, 0, 3, 0, 0, "fire", 1.0),
        (5, 1, 1, 1, 0, "leaf", 2.0),
        (None, 1, 2, 0, 0, "fire", 2.0),
    ],
    "attacker_pair_coverage": [
        ("fire", "leaf", 2, 0, 1),
        ("fire", "wave", 1, 0, 0),
        ("leaf", "wave", 1, 0, 0),
    ],
    "best_counters": [
        (1, 1, 2, "fire", 80, 4.0),
        (2, 1, 1, "leaf", 80, 0.5),
        (3, 1, 1, "leaf", 80, 1.0),
        (3, 2, 2, "fire", 80, 1.0),
        (5, 1, 1, "leaf", 80, 2.0),
        (5, 2, 2, "fire", 80, 0.5),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("worked"), CATALOGUE)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, data_dir, name):
    assert row_multiset(available()[name](spark, data_dir)) == row_multiset(
        EXPECTED[name]
    )


def test_snapshot_includes_only_rows_at_or_before_cutoff(spark, tmp_path):
    stats = [
        (None, "hp", 1, 0, march_utc(15)),
        (None, "hp", 2, 0, march_utc(15)),
        (None, "luck", 5, 0, march_utc(22, seconds=1)),
    ]
    snapshots_df = available()["stats_pivot_as_of"](
        spark, write_input_tables(tmp_path, {STATS: stats})
    )
    assert row_multiset(snapshots_df) == row_multiset(
        [
            (march_utc(day), None, 2, *[None] * 5, bst)
            for day, bst in [(15, 2), (22, 2), (29, 7)]
        ]
    )


def test_creature_with_exactly_one_percent_of_rows_is_hot_key(spark, tmp_path):
    row_counts = {1: 986, 2: 10, 3: 4, None: 500}
    moves = [
        (creature_id, "lash", None, 0, OLD)
        for creature_id, count in row_counts.items()
        for _ in range(count)
    ]
    hot_keys_df = available()["approx_hot_creatures"](
        spark, write_input_tables(tmp_path, {MOVES: moves})
    )
    assert row_multiset(hot_keys_df) == row_multiset([(1, 986, 1_000), (2, 10, 1_000)])
