import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bestiary.llm import frames, golomb, queries
from bestiary.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    screen_duplicate_candidates,
    verify_duplicate_candidates,
)
from tests.helpers import row_multiset, make_df, collect_tuples
from tests.llm.corpus import documents, write_tables, generate_text, run_sql

LONG_TEXT = generate_text(200_000, 0)
EDGE_CASE_ROWS = [
    *[(1, "Same"), (2, "sAME"), (2, "sAME"), (None, "same"), (3, "same ")],
    *[(4, None), (5, ""), (6, "É"), (7, "é"), (None, "nameless")],
    *[(8, LONG_TEXT), (9, LONG_TEXT.upper()), (10, f"{LONG_TEXT}.")],
    *((key, "hot") for key in range(100, 400)),
]


@settings(max_examples=200)
@given(st.lists(st.integers(0, 2**40 - 1), min_size=1))
def test_golomb_encoding_round_trips(numbers):
    values = np.sort(numbers)
    assert (
        golomb.decode(golomb.encode(values, 2**40), len(values), 2**40).tolist()
        == values.tolist()
    )


def test_encoded_fingerprint_size_is_close_to_spare_bits():
    values = np.sort(np.random.default_rng(0).integers(10_000 << 10, size=10_000))
    assert 8 * len(golomb.encode(values, 10_000 << 10)) / len(values) < 12


@pytest.mark.parametrize(
    "rows", [None, EDGE_CASE_ROWS, []], ids=["generated", "odd", "empty"]
)
def test_exact_duplicates_matches_reference_sql(spark, data_root, tmp_path, rows):
    data_dir = (
        str(data_root / "sf0.01")
        if rows is None
        else write_tables(tmp_path, documents=documents(spark, rows))
    )
    expected = run_sql(
        queries.EXACT_DUPLICATES_SQL,
        documents=queries.read_table(spark, data_dir, "documents"),
    )
    assert row_multiset(queries.exact_duplicates(spark, data_dir)) == row_multiset(
        expected
    )


def test_candidate_screening_has_few_false_positives(spark):
    docs_df = spark.range(0, 3_000, 1, 20).selectExpr(
        "id AS doc_id", "string(id % 2900) AS text"
    )
    assert (
        200
        <= screen_duplicate_candidates(docs_df, spare_bits=10, owner_load=100)
        .filter("suspect_text IS NOT NULL")
        .count()
        < 220
    )


def test_resolves_fingerprint_collisions_by_byte_comparison(spark):
    marked_df = mark_exact_duplicates(
        documents(spark, [(key, str(key)) for key in range(300)]), spare_bits=0
    )
    assert collect_tuples(marked_df.select("group_size", "kept").distinct()) == [
        (1, True)
    ]


def test_resolves_digest_collisions_by_byte_comparison(spark):
    docs_df = make_df(
        spark, "doc_id bigint, text string", [(1, "one"), (2, "other"), (3, "one")]
    )
    # Give every row the same fake digest to force a collision.
    candidates_df = docs_df.selectExpr(
        "doc_id",
        "doc_id AS row_no",
        "0L AS text_hash",
        "X'00' AS digest",
        "binary(text) AS suspect_text",
    )
    verified_df = verify_duplicate_candidates(candidates_df).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    assert row_multiset(verified_df) == row_multiset(
        [(1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True)]
    )


def test_duplicate_flag_join_excludes_candidate_text(spark, capsys):
    mark_exact_duplicates(
        documents(spark, [(key, "hot") for key in range(30)])
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "Join" in plan and "suspect_text" not in plan


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_keeps_one_row_per_group_with_all_columns(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert row_multiset(deduped_df.select("doc_id")) == row_multiset(
        [(key,) for key in (2, 3, 5, 6, 7, None, 9, 10, 399)]
    )
