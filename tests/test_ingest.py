"""Tests for the output and rerun behavior of the ingestion jobs."""

import json

import pytest

from bestiary import TableFolder
from bestiary.functions.urls import API_ROOT
from bestiary.jobs import landing
from bestiary.jobs.full_run import run_warehouse
from bestiary.jobs.ingest import Loader
from bestiary.jobs.run_log import RunLog
from bestiary.plans.responses import HttpError
from bestiary.sources.api import RecordedApi
from bestiary.tables import (
    ABILITIES,
    CHAINS,
    COMPLETE,
    DETAILS,
    DOCUMENT_RESPONSES,
    EVOLUTION,
    INDEX,
    INDEX_RESPONSES,
    MOVES,
    QUARANTINE,
    REJECTS,
    RELATIONS,
    SPECIES,
    STATS,
    TYPE_RESPONSES,
    TYPES,
    WEAKNESS_MATRIX,
)
from tests.helpers import (
    row_multiset,
    creature,
    list_data_files,
    march_utc,
    node,
    response,
    list_partitions,
    collect_tuples,
    write_input_tables,
)

NOW, LATER = march_utc(31), march_utc(31, 1)


def listing(kind, *keys):
    return {
        "results": [
            {"name": str(key), "url": f"{API_ROOT}/{kind}/{key}/"} for key in keys
        ]
    }


def species(name):
    return {
        "id": 0,
        "name": name,
        "evolution_chain": {"url": f"{API_ROOT}/evolution-chain/7/"},
    }


# Creature 1 is complete, 2 has no abilities, 3 has only failed responses, and 4 has no response.
RECORDED_RESPONSES = {
    INDEX_RESPONSES: [
        response(
            1, "creature-list", "/creature/?offset=0", listing("creature", 1, 2, 3, 4)
        ),
        response(
            2, "creature-list", "/creature/?offset=4", listing("creature", 5), 503
        ),
    ],
    DOCUMENT_RESPONSES: [
        response(1, "creature", "/creature/1/", creature(1)),
        response(
            2, "creature", "/creature/2/", creature(2, abilities=[], moves=["gust"])
        ),
        response(3, "creature", "/creature/3/", creature(3), 500),
        response(3, "creature", "/creature/3/", creature(3), 500),
        response(4, "creature", "/creature/3/", ""),
        response(5, "creature", "/creature/unlisted/", None, 404),
        response(6, "species", "/species/1", species("ash")),
        response(7, "species", "/species/2", species("birch")),
        response(
            8,
            "evolution-chain",
            "/evolution-chain/7/",
            {"id": 7, "chain": node("ash", node("birch", level=9))},
        ),
    ],
    TYPE_RESPONSES: [
        response(1, "type-list", "/type", listing("type", "fire", "fire", "void")),
        response(
            2,
            "type",
            "/type/fire/",
            {"damage_relations": {"double_damage_to": [{"name": "leaf"}]}},
        ),
        response(3, "type", "/type/void/", {}),
    ],
}


@pytest.fixture(scope="module")
def api(spark, tmp_path_factory):
    return RecordedApi(
        TableFolder(
            spark,
            write_input_tables(
                tmp_path_factory.mktemp("recording"), RECORDED_RESPONSES
            ),
        )
    )


@pytest.fixture
def loader(warehouse, api):
    loader_with_index = Loader(warehouse, api, NOW)
    loader_with_index.load_index()
    return loader_with_index


def test_each_index_load_appends_full_listing(loader, warehouse, api):
    Loader(warehouse, api, LATER).load_index()
    index_df = warehouse.read(INDEX).select("creature_id", "fetched_at")
    assert row_multiset(index_df) == row_multiset(
        [
            (creature_id, fetched_at)
            for creature_id in (1, 2, 3, 4)
            for fetched_at in (NOW, LATER)
        ]
    )


def test_strict_load_raises_before_writing_to_bronze(warehouse, api):
    with pytest.raises(HttpError, match="503"):
        Loader(warehouse, api, NOW, strict=True).load_index()
    assert warehouse.read(INDEX).isEmpty()


def test_load_details_populates_five_tables_and_records_rejects(loader, warehouse):
    loaded_df = loader.load_details()
    assert row_multiset(
        loaded_df.select("index_id", "ability_rows", "move_rows")
    ) == row_multiset([(1, 1, 2), (2, 0, 2)])
    assert (1, 7, 70, 60, json.dumps(creature(1)), NOW) in row_multiset(
        warehouse.read(DETAILS)
    )
    assert row_multiset(warehouse.read(TYPES)) == row_multiset(
        [(1, "leaf", 1, NOW), (2, "leaf", 1, NOW)]
    )
    assert row_multiset(warehouse.read(STATS)) == row_multiset(
        [(1, "hp", 10, 0, NOW), (2, "hp", 10, 0, NOW)]
    )
    assert row_multiset(warehouse.read(ABILITIES)) == row_multiset(
        [(1, "grit", False, 1, NOW)]
    )
    assert row_multiset(warehouse.read(MOVES)) == row_multiset(
        [(1, "lash", "growth", 3, NOW), (2, "gust", "growth", 3, NOW)] * 2
    )
    assert list_partitions(warehouse, MOVES) == {"2025-03-31"}
    assert row_multiset(
        warehouse.read(REJECTS).select("job", "response_id", "reason")
    ) == row_multiset(
        [
            ("index", 2, "http_error"),
            ("details", 3, "http_error"),
            ("details", 4, "empty_body"),
        ]
    )


def test_details_rerun_loads_only_creatures_missing_from_a_table(
    loader, warehouse, api
):
    assert collect_tuples(loader.load_details(max_keys=1).select("index_id")) == [(1,)]
    for _ in range(2):
        assert collect_tuples(
            Loader(warehouse, api, LATER).load_details().select("index_id")
        ) == [(2,)]
    assert warehouse.read(REJECTS).filter("job = 'details'").count() == 2


@pytest.mark.parametrize("batch_size", [1, 3, 100])
def test_drain_details_attempts_each_creature_once_for_any_batch_size(
    loader, warehouse, batch_size
):
    remaining_df = loader.drain_details(batch_size).drop("url")
    assert row_multiset(remaining_df) == row_multiset(
        [(2, "incomplete", 1), (3, "failed", 5), (4, "no_response", 5)]
    )
    assert row_multiset(warehouse.read(DETAILS).select("creature_id")) == row_multiset(
        [(1,), (2,)]
    )


def test_species_relation_and_chain_loads_are_idempotent(loader, warehouse):
    chain_url = f"{API_ROOT}/evolution-chain/7/"
    expected = {
        SPECIES: [
            (creature_id, name, chain_url, None, None, "", None, NOW)
            for creature_id, name in [(1, "ash"), (2, "birch")]
        ],
        RELATIONS: [("fire", "leaf", 2.0, NOW), ("void", "none", 1.0, NOW)],
        CHAINS: [(7, 1, 2, 9, "growth", NOW)],
    }
    for table, load in zip(
        expected, [loader.load_species, loader.load_relations, loader.load_chains]
    ):
        assert (
            row_multiset(load())
            == row_multiset(warehouse.read(table))
            == row_multiset(expected[table])
        )
        files = list_data_files(warehouse, table)
        assert load().isEmpty()
        assert list_data_files(warehouse, table) == files


def test_full_run_stops_on_failure_and_resumes_from_failed_step(warehouse, api):
    class FailingSpeciesApi(RecordedApi):
        def get(self, kind, requests):
            if kind == "species":
                raise OSError("stopped for the test")
            return super().get(kind, requests)

    with pytest.raises(OSError):
        run_warehouse(warehouse, FailingSpeciesApi(api.recording), NOW)
    assert RunLog(warehouse, NOW).status("species") == "failed: stopped for the test"
    assert warehouse.read(RELATIONS).isEmpty()

    assert run_warehouse(warehouse, api, NOW) == [
        "species",
        "relations",
        "chains",
        "silver",
        "gold",
    ]
    assert run_warehouse(warehouse, api, NOW) == []
    assert (warehouse.read(INDEX).count(), warehouse.read(DETAILS).count()) == (4, 2)
    assert row_multiset(
        warehouse.read(COMPLETE).select("species_name", "bst")
    ) == row_multiset([("ash", 10), ("birch", 10)])
    assert row_multiset(warehouse.read(EVOLUTION)) == row_multiset(
        [(7, 1, "ash", 0), (7, 2, "birch", 1)]
    )
    assert (2, "fire", 2.0) in row_multiset(warehouse.read(WEAKNESS_MATRIX))


def test_strict_quarantine_writes_bodies_before_raising(warehouse, api):
    with pytest.raises(HttpError):
        landing.quarantine(
            warehouse,
            {DOCUMENT_RESPONSES: api.recording.read(DOCUMENT_RESPONSES)},
            strict=True,
        )
    quarantined_df = warehouse.read(QUARANTINE).select("response_id", "body")
    assert row_multiset(quarantined_df) == row_multiset(
        [(3, json.dumps(creature(3))), (4, ""), (5, None)]
    )


def test_file_load_quarantines_corrupt_lines(spark, warehouse, tmp_path):
    valid_line = '{"id": 1, "extra": null}'
    # Synthetic test lines that are deliberately corrupt.
    corrupt_lines = ['{"id": 2', "[]", "null", f"{valid_line} {valid_line}"]
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump/part.jsonl").write_text(
        "\n".join([valid_line, "", " \t", *corrupt_lines, valid_line])
    )
    landing.load_creature_files(
        warehouse, str(tmp_path / "dump"), str(tmp_path / "aside"), NOW
    )
    assert row_multiset(warehouse.read(DETAILS)) == row_multiset(
        [(1, None, None, None, valid_line, NOW)] * 2
    )
    assert row_multiset(spark.read.text(str(tmp_path / "aside"))) == row_multiset(
        [(line,) for line in corrupt_lines]
    )
