"""Tests for refreshes, relation changes and rollbacks across layers, including failure recovery and idempotency."""

import json

import pytest

from bestiary import TableFolder, Warehouse
from bestiary.functions.urls import API_ROOT
from bestiary.jobs import corrections
from bestiary.jobs.ingest import Loader
from bestiary.jobs.layers import import_history, rebuild_gold, rebuild_silver
from bestiary.plans import documents
from bestiary.sources.api import RecordedApi
from bestiary.tables import (
    DETAIL_TABLES,
    DETAILS,
    DOCUMENT_RESPONSES,
    RELATIONS,
    STATS,
    STATS_PIVOT,
    TYPE_RESPONSES,
    TYPES,
    WEAKNESS_MATRIX,
)
from tests.helpers import (
    row_multiset,
    creature,
    make_df,
    march_utc,
    response,
    collect_tuples,
    write_input_tables,
)

NOW = march_utc(31)


def test_refresh_appends_only_documents_changed_since_last_fetch(spark, warehouse):
    def make_responses_df(*fetches):
        rows = [
            response(response_id, "creature", "/any", doc, received_at=march_utc(day))
            for response_id, (doc, day) in fetches
        ]
        return make_df(spark, DOCUMENT_RESPONSES, rows)

    loaded_docs = [
        creature(1, moves=["a", "b"]),
        creature(2, moves=["a", "b"]),
        creature(3),
        creature(4, abilities=[]),
    ]
    history_df = make_responses_df(
        *enumerate([(creature(2, moves=["a"]), 1), *((doc, 2) for doc in loaded_docs)])
    )
    warehouse.append_all(
        {table: documents.backfill(history_df, table) for table in DETAIL_TABLES}
    )

    reordered = json.dumps(creature(1, moves=["b", "a"]), indent=1)
    fewer_moves = creature(2, moves=["a"])
    without_moves = creature(3, moves=[])
    partially_loaded = creature(4, types=["fire"])
    responses_df = make_responses_df(
        *enumerate(
            (doc, 30)
            for doc in (reordered, fewer_moves, without_moves, partially_loaded)
        )
    )
    appended_df = corrections.refresh_changed_details(warehouse, responses_df, NOW)
    assert collect_tuples(appended_df) == [
        (2, 1, False, False, False, False, True, 1, 1, 1, 2, NOW)
    ]
    assert collect_tuples(warehouse.read_since(DETAILS, NOW)) == [
        (2, 7, 70, 60, json.dumps(fewer_moves), NOW)
    ]
    assert corrections.refresh_changed_details(warehouse, responses_df, NOW).isEmpty()


def test_relation_changes_propagate_to_mart_after_failed_run(
    spark, tmp_path, monkeypatch
):
    existing_rows = [
        ("fire", "leaf", 2.0, march_utc(1)),
        ("fire", "wave", 0.5, march_utc(1)),
        ("ice", "leaf", 2.0, march_utc(1)),
    ]
    damage_relations = {
        "half_damage_to": [{"name": "wave"}, {"name": "rock"}, {}],
        "no_damage_to": [{"name": "rock"}],
    }
    tables = {
        RELATIONS: existing_rows,
        TYPES: [
            (1, "leaf", 1, march_utc(1)),
            (None, "rock", 1, march_utc(1)),
            (3, "wave", 1, march_utc(1)),
        ],
        TYPE_RESPONSES: [
            response(
                1,
                "type-list",
                "/type",
                {"results": [{"name": "fire", "url": f"{API_ROOT}/type/1/"}]},
            ),
            response(2, "type", "/type/1/", {"damage_relations": damage_relations}),
        ],
    }
    warehouse = Warehouse.scratch(
        spark, history=TableFolder(spark, write_input_tables(tmp_path, tables))
    )
    rebuild_silver(warehouse, [RELATIONS, TYPES])
    rebuild_gold(warehouse, [WEAKNESS_MATRIX])
    loader = Loader(warehouse, RecordedApi(warehouse.history), NOW)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "merge", stop)
        corrections.propagate_type_changes(loader)

    assert row_multiset(corrections.propagate_type_changes(loader)) == row_multiset(
        [(1, "fire", 2.0, 1.0), (None, "fire", 1.0, 0.5)]
    )
    assert row_multiset(warehouse.read(RELATIONS)) == row_multiset(
        [*existing_rows, ("fire", "leaf", 1.0, NOW), ("fire", "rock", 0.5, NOW)]
    )
    assert row_multiset(
        warehouse.read(WEAKNESS_MATRIX).filter("creature_id = 1")
    ) == row_multiset([(1, "fire", 1.0), (1, "ice", 2.0)])


def test_rollback_recovers_from_failures_without_data_loss(
    spark, warehouse, tmp_path, monkeypatch
):
    start, end = march_utc(2), march_utc(3, 12)
    bad_rows = [
        (1, "hp", 99, 0, start),
        (1, "hp", 99, 0, start),
        (2, "hp", 5, 0, march_utc(3, 12, microseconds=-1)),
    ]
    good_rows = [
        (1, "hp", 10, 0, march_utc(2, microseconds=-1)),
        (3, "hp", 7, 0, end),
        (3, "hp", 7, 0, end),
    ]
    import_history(
        warehouse,
        TableFolder(
            spark,
            write_input_tables(tmp_path / "export", {STATS: bad_rows + good_rows}),
        ),
        [STATS],
    )
    rebuild_silver(warehouse)
    rebuild_gold(warehouse, [STATS_PIVOT])
    for failing_method in ("rewrite", "replace_keys"):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(warehouse, failing_method, stop)
            corrections.roll_back(warehouse, start, end)

    corrections.roll_back(warehouse, start, end)
    assert row_multiset(warehouse.read(STATS.withdrawn)) == row_multiset(bad_rows)
    assert row_multiset(warehouse.read(STATS)) == row_multiset(good_rows)
    assert row_multiset(warehouse.read(STATS.silver)) == row_multiset(good_rows[:2])
    assert row_multiset(
        warehouse.read(STATS_PIVOT).select("creature_id", "hp")
    ) == row_multiset([(1, 10), (3, 7)])


def stop(*_):
    raise OSError("stopped for the test")
