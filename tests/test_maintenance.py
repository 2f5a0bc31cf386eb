"""Tests for table contents after incremental updates, repairs, compaction and exports."""

import json

import pytest
from pyspark.sql import functions as F

from bestiary import TableFolder, Warehouse
from bestiary.functions.times import instant
from bestiary.jobs import exports, maintenance
from bestiary.jobs.incremental import (
    merge_into_silver,
    update_layers,
    update_move_sketches,
)
from bestiary.jobs.ingest import Loader
from bestiary.jobs.layers import rebuild_gold, rebuild_silver
from bestiary.plans.estimates import estimate_move_learners
from bestiary.plans.silver import current
from bestiary.sources.api import RecordedApi
from bestiary.tables import (
    CHAINS,
    DETAILS,
    DOCUMENT_RESPONSES,
    GOLD_TABLES,
    INDEX,
    MOVE_SKETCHES,
    MOVES,
    SILVER_TABLES,
    SPECIES,
    STATS,
    TYPES,
    VERSIONED_TABLES,
)
from tests.awkward import awkward_catalogue
from tests.helpers import (
    row_multiset,
    creature,
    list_data_files,
    make_df,
    march_utc,
    node,
    response,
    list_partitions,
    collect_tuples,
    write_input_tables,
)


@pytest.mark.parametrize(
    "since", [march_utc(22), march_utc(8)], ids=["same relations", "new relations"]
)
def test_incremental_update_matches_full_rebuild(spark, warehouse, tmp_path, since):
    folder = TableFolder(
        spark, write_input_tables(tmp_path / "export", awkward_catalogue())
    )
    is_before_cutoff = F.col("fetched_at") < instant(since)
    warehouse.append_all(
        {
            table: folder.read(table).filter(is_before_cutoff)
            for table in VERSIONED_TABLES
        }
    )
    rebuilt_warehouse = Warehouse.scratch(spark, history=folder)
    for target_warehouse in (warehouse, rebuilt_warehouse):
        rebuild_silver(target_warehouse)
        rebuild_gold(target_warehouse)

    warehouse.append_all(
        {
            table: folder.read(table).filter(~is_before_cutoff)
            for table in VERSIONED_TABLES
        }
    )
    update_layers(warehouse, since)
    for table in (*SILVER_TABLES, *GOLD_TABLES):
        assert row_multiset(warehouse.read(table)) == row_multiset(
            rebuilt_warehouse.read(table)
        ), table


def test_sketch_update_recomputes_only_partitions_with_new_moves(spark, warehouse):
    def append_moves(*fetches):
        warehouse.append(
            MOVES,
            make_df(
                spark,
                MOVES,
                [
                    (creature_id, "lash", None, 0, fetched_at)
                    for creature_id, fetched_at in fetches
                ],
            ),
        )

    append_moves((1, march_utc(1)), (2, march_utc(2)))
    update_move_sketches(warehouse)
    first_day_files = {
        file for file in list_data_files(warehouse, MOVE_SKETCHES) if "03-01" in file
    }
    append_moves((1, march_utc(2, 12)), (3, march_utc(3)))
    update_move_sketches(warehouse, march_utc(2, 12))
    assert collect_tuples(estimate_move_learners(warehouse.read(MOVE_SKETCHES))) == [
        ("lash", 4, 3)
    ]
    assert first_day_files and first_day_files <= list_data_files(
        warehouse, MOVE_SKETCHES
    )


def test_replay_is_idempotent_and_preserves_original_id_and_fetch_time(
    spark, warehouse
):
    mismatched_id_json = json.dumps(creature(99, abilities=[]))
    # The truncated document is synthetic test data.
    fetches = [
        (1, mismatched_id_json, march_utc(3)),
        (1, "[]", march_utc(3)),
        (2, mismatched_id_json[:-1], march_utc(4)),
        (None, mismatched_id_json, march_utc(4)),
    ]
    warehouse.append(
        DETAILS,
        make_df(
            spark,
            DETAILS,
            [
                (creature_id, 0, 0, 0, body, fetched_at)
                for creature_id, body, fetched_at in fetches
            ],
        ),
    )
    warehouse.append(TYPES, make_df(spark, TYPES, [(1, "kept", 1, march_utc(3))]))
    warehouse.append(STATS, make_df(spark, STATS, [(1, "hp", 5, 0, march_utc(2))]))

    restored_df = maintenance.replay_raw_documents(warehouse)
    assert row_multiset(restored_df) == row_multiset(
        [("creature_stats", 1, march_utc(3), 1), ("creature_moves", 1, march_utc(3), 2)]
    )
    assert maintenance.replay_raw_documents(warehouse).isEmpty()
    assert row_multiset(warehouse.read(TYPES)) == row_multiset(
        [(1, "kept", 1, march_utc(3))]
    )
    assert row_multiset(warehouse.read(STATS)) == row_multiset(
        [(1, "hp", 5, 0, march_utc(2)), (1, "hp", 10, 0, march_utc(3))]
    )
    assert list_partitions(warehouse, MOVES) == {"2025-03-03"}


def test_repair_replaces_only_reloaded_chains(spark, tmp_path):
    def make_edge(chain_id, parent_id, child_id, fetched_at=march_utc(2)):
        return chain_id, parent_id, child_id, None, None, fetched_at

    valid_edge = make_edge(2, 5, 6)
    edge_without_doc = make_edge(3, 7, None)
    mismatched_id_doc = {"id": 50, "chain": node("ash", node("birch"), node("birch"))}
    tables = {
        INDEX: [(2, "birch", "url", march_utc(1))],
        SPECIES: [(1, "ash", *[None] * 5, march_utc(1))],
        CHAINS: [
            make_edge(1, 1, None),
            make_edge(1, 1, 8, march_utc(3)),
            valid_edge,
            edge_without_doc,
            make_edge(4, None, 9, march_utc(4)),
        ],
        DOCUMENT_RESPONSES: [
            response(1, "species", "/species/2", {"name": "birch"}),
            response(2, "evolution-chain", "/evolution-chain/1/", mismatched_id_doc),
            response(
                3,
                "evolution-chain",
                "/evolution-chain/4/",
                {"id": 4, "chain": node("alone")},
            ),
        ],
    }
    folder = TableFolder(spark, write_input_tables(tmp_path, tables))
    warehouse = Warehouse.scratch(spark, history=folder)
    rebuild_silver(warehouse, [CHAINS])
    repaired_edge = make_edge(1, 1, 2, march_utc(31))
    for _ in range(2):
        assert row_multiset(
            maintenance.repair_chain_endpoints(
                Loader(warehouse, RecordedApi(folder), march_utc(31))
            )
        ) == {repaired_edge: 2}
        assert row_multiset(warehouse.read(CHAINS.silver)) == row_multiset(
            [repaired_edge, valid_edge, edge_without_doc]
        )
    rebuild_silver(warehouse, [CHAINS])
    assert row_multiset(warehouse.read(CHAINS.silver)) == row_multiset(
        [repaired_edge, valid_edge, edge_without_doc]
    )
    merge_into_silver(warehouse, CHAINS, folder.read(CHAINS))
    assert row_multiset(warehouse.read(CHAINS.silver)) == row_multiset(
        [repaired_edge, valid_edge, edge_without_doc]
    )


def test_compaction_keeps_first_and_last_of_consecutive_identical_snapshots(
    spark, warehouse
):
    # The same value in a different column counts as a different move.
    base_moves = [("a", None, 0), ("b", "growth", 1)]
    changed_moves = [(None, "a", 0), ("b", "growth", 1)]
    moves_by_day = dict(
        enumerate(
            [
                base_moves,
                base_moves,
                base_moves,
                base_moves,
                changed_moves,
                base_moves,
                base_moves,
                base_moves,
            ],
            1,
        )
    )
    rows = [
        (creature_id, *move, march_utc(day))
        for creature_id in (1, None)
        for day, moves in moves_by_day.items()
        for move in moves
    ]
    warehouse.append(MOVES, make_df(spark, MOVES, rows + rows[::3]))
    silver_before = row_multiset(current(warehouse, MOVES))
    for _ in range(2):
        maintenance.compact_moves(warehouse)
        assert row_multiset(warehouse.read(MOVES)) == row_multiset(
            [row for row in rows if row[-1].day in (1, 4, 5, 6, 8)]
        )
    assert len(list_partitions(warehouse, MOVES)) == 5
    assert row_multiset(current(warehouse, MOVES)) == silver_before


def test_export_overwrites_previous_output_and_preserves_nulls(spark, warehouse):
    types_df = make_df(
        spark, TYPES, [(2, "b", None, march_utc(1)), (2, None, 1, march_utc(1))]
    )
    for creature_id in (1, 2):
        species_df = make_df(
            spark, SPECIES, [(creature_id, "two\nlines", *[None] * 5, march_utc(1))]
        )
        exports.export_creatures(
            warehouse, species_df, types_df, make_df(spark, STATS, [])
        )
    [(creature_id, document, type_count, stat_count)] = collect_tuples(
        exports.read_export(warehouse)
    )
    assert (creature_id, type_count, stat_count) == (2, 2, 0)
    assert json.loads(document) == {
        "id": 2,
        "name": "two\nlines",
        "generation": None,
        "types": [{"name": None, "slot": 1}, {"name": "b", "slot": None}],
        "stats": [],
    }
