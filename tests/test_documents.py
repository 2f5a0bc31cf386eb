"""Tests for validating API responses and parsing documents into rows."""

import json

import pytest
from pyspark.sql import functions as F

from bestiary.plans import documents, responses
from bestiary.plans.chain_trees import chain_edges, chain_nodes
from bestiary.queries.documents import flatten_chain_trees
from bestiary.queries.loads import ingest_chains
from bestiary.tables import ABILITIES, DOCUMENT_RESPONSES, MOVES, SPECIES, STATS, TYPES
from tests.helpers import (
    row_multiset,
    creature,
    make_df,
    march_utc,
    node,
    response,
    collect_tuples,
    write_input_tables,
)

NOW = march_utc(30)


def make_bodies_df(spark, *docs):
    rows = [(doc if isinstance(doc, str) else json.dumps(doc), NOW) for doc in docs]
    return make_df(spark, "body string, fetched_at timestamp", rows)


def test_invalid_responses_get_first_matching_reject_reason(spark):
    # The malformed bodies are synthetic test data.
    expected = {
        (None, "{}"): "no_answer",
        (203, "{}"): "http_error",
        (404, None): "http_error",
        (200, None): "empty_body",
        (200, " \t\r\n"): "empty_body",
        (200, "\f"): "bad_document",
        (200, "null"): "bad_document",
        (200, "{}"): None,
    }
    validated_df = responses.with_reject_reason(
        make_df(spark, "http_status int, body string", list(expected))
    )
    assert {
        (status, body): reason for status, body, reason in collect_tuples(validated_df)
    } == expected


def test_selects_latest_usable_response_as_document(spark):
    raw_responses = [
        response(9, "creature", "/a", {"v": "old"}, received_at=march_utc(29)),
        response(2, "creature", "/a", {"v": "tied"}),
        response(3, "creature", "/a", {"v": "newest"}),
        response(4, "creature", "/a", {"v": "failed"}, 500, march_utc(31)),
        response(5, "creature", "/b", None, 404),
        response(6, "creature", "/b", None, None, march_utc(31)),
    ]
    validated_df = responses.with_reject_reason(
        make_df(spark, DOCUMENT_RESPONSES, raw_responses)
    )
    assert collect_tuples(responses.documents(validated_df).select("body")) == [
        ('{"v": "newest"}',)
    ]
    assert row_multiset(
        responses.select_best_responses(validated_df).select("response_id", "usable")
    ) == row_multiset([(3, True), (6, False)])


def test_backfill_deduplicates_responses_but_keeps_null_and_duplicate_items(spark):
    sparse_doc = {
        "types": [{}, None],
        "stats": None,
        "moves": [{"version_group_details": [{}]}, {"move": {"name": "x"}}],
    }
    complete_response = response(1, "creature", "/1", creature(1))
    other_responses = [
        response(2, "creature", "/2", sparse_doc),
        response(3, "species", "/3", creature(3)),
    ]
    responses_df = make_df(
        spark,
        DOCUMENT_RESPONSES,
        [complete_response, complete_response, *other_responses],
    )
    expected = {
        TYPES: [(1, "leaf", 1), (None, None, None), (None, None, None)],
        STATS: [(1, "hp", 10, 0)],
        ABILITIES: [(1, "grit", False, 1)],
        MOVES: [
            (1, "lash", "growth", 3),
            (1, "lash", "growth", 3),
            (None, None, None, None),
        ],
    }
    for table, rows in expected.items():
        assert row_multiset(documents.backfill(responses_df, table)) == row_multiset(
            [(*row, NOW) for row in rows]
        )


def test_only_missing_habitat_defaults_to_empty_string(spark):
    docs_df = make_bodies_df(
        spark, {"id": 9}, {"habitat": None, "shape": None}, {"habitat": {"name": "fen"}}
    )
    species_df = documents.species_rows(
        documents.parse_documents(docs_df, documents.SPECIES_FIELDS).withColumn(
            "creature_id", F.lit(1)
        )
    )
    assert collect_tuples(species_df.select("creature_id", "shape", "habitat")) == [
        (1, None, ""),
        (1, None, ""),
        (1, None, "fen"),
    ]


@pytest.mark.parametrize(
    ("lists", "expected"),
    [
        (None, [("none", 1.0)]),
        ({"no_damage_to": [], "double_damage_from": [{"name": "a"}]}, [("none", 1.0)]),
        (
            {"double_damage_to": [{"name": "a"}], "no_damage_to": [{"name": "a"}]},
            [("a", 2.0), ("a", 0.0)],
        ),
        ({"half_damage_to": [{}]}, [(None, 0.5)]),
    ],
)
def test_extracts_damage_relations_or_placeholder_row(spark, lists, expected):
    docs_df = documents.parse_documents(
        make_bodies_df(spark, {"damage_relations": lists}), documents.TYPE_FIELDS
    )
    relations_df = documents.relation_rows(
        docs_df.withColumn("source_type", F.lit("fire"))
    )
    assert row_multiset(relations_df) == row_multiset(
        [("fire", *relation, NOW) for relation in expected]
    )


def test_chain_nodes_include_parent_depth_and_first_evolution_detail(spark):
    multi_detail_node = {
        **node("c", node("d")),
        "evolution_details": [{"min_level": 7}, {"trigger": {"name": "stone"}}],
    }
    docs_df = make_bodies_df(
        spark,
        {"id": 1, "chain": node("a", node("b", level=5), multi_detail_node)},
        {"id": 2},
        {"chain": None},
    )
    assert row_multiset(chain_nodes(docs_df.select("body"))) == row_multiset(
        [
            (1, "a", None, 0, 2, None, None),
            (1, "b", "a", 1, 0, 5, "growth"),
            (1, "c", "a", 1, 1, 7, None),
            (1, "d", "c", 2, 0, None, None),
        ]
    )


@pytest.mark.parametrize("length", [1, 60, 499, 500, 501, 1500, 10_000])
def test_parses_chain_of_any_depth_without_truncation(spark, length):
    json_prefix = "".join(
        f'{{"species": {{"name": "n{depth}"}}, "evolves_to": ['
        for depth in range(length)
    )
    nodes_df = chain_nodes(
        make_bodies_df(spark, f'{{"chain": {json_prefix}{"]}" * length}, "id": 4}}')
    )
    expected = [
        (4, f"n{depth}", f"n{depth - 1}" if depth else None, depth)
        for depth in range(length)
    ]
    assert row_multiset(
        nodes_df.select("document_id", "species_name", "parent_name", "depth")
    ) == row_multiset(expected)


def test_flattens_and_ingests_deep_chain_without_truncation(spark, tmp_path):
    length = 10_000
    json_prefix = "".join(
        f'{{"species": {{"name": "n{depth}"}}, "evolves_to": ['
        for depth in range(length)
    )
    chain_response = response(
        1,
        "evolution-chain",
        "/evolution-chain/4/",
        f'{{"id": 4, "chain": {json_prefix}{"]}" * length}}}',
    )
    species_rows = [
        (creature_id, f"n{creature_id}", chain_response[2], *[None] * 4, march_utc(1))
        for creature_id in range(length)
    ]
    data_dir = write_input_tables(
        tmp_path, {DOCUMENT_RESPONSES: [chain_response], SPECIES: species_rows}
    )
    assert sorted(
        collect_tuples(flatten_chain_trees(spark, data_dir).select("depth"))
    ) == [(depth,) for depth in range(length)]
    edges_df = ingest_chains(spark, data_dir).select("from_creature", "to_creature")
    assert sorted(collect_tuples(edges_df)) == [
        (creature_id, creature_id + 1) for creature_id in range(length - 1)
    ]


def test_species_names_resolve_by_latest_fetch_then_highest_id(spark):
    name_history = [
        (9, "a", 1),
        (1, "a", 2),
        (2, "a", 2),
        (3, "old", 1),
        (3, "new", 2),
        (4, None, 1),
    ]
    species_df = make_df(
        spark,
        SPECIES,
        [
            (creature_id, name, *[None] * 5, march_utc(day))
            for creature_id, name, day in name_history
        ],
    )
    docs_df = make_bodies_df(
        spark,
        {"chain": node("a", node("old", node("A")), node(None))},
        {"chain": node("a")},
    )
    edges_df = chain_edges(chain_nodes(docs_df), species_df)
    assert row_multiset(
        edges_df.select("from_creature", "to_creature")
    ) == row_multiset([(2, 3), (3, None), (2, None)])
