"""Test the generic operators against pure-Python reference implementations on random rows."""

from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bestiary.operators.joins import look_up, semi_join, missing_from_any, anti_join
from bestiary.operators.latest import latest_per_key
from bestiary.operators.ranking import (
    with_batch_number,
    top_n_per_group,
    top_ranks_per_group,
    with_global_ranks,
)
from bestiary.operators.streaks import compute_streaks
from tests.helpers import row_multiset, configured, make_df, march_utc

small_ints = st.none() | st.integers(0, 2)
full_range_ints = st.none() | st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1)
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def row_lists(*column_strategies):
    return st.lists(st.tuples(*column_strategies), min_size=30, max_size=80)


def nulls_lowest(values):
    return [(value is not None, value or 0) for value in values]


@given(rows=row_lists(small_ints, small_ints, full_range_ints))
def test_latest_per_key_returns_whole_row_regardless_of_order_and_duplicates(
    spark, rows
):
    expected = [
        max((row for row in rows if row[0] == key), key=nulls_lowest)
        for key in {row[0] for row in rows}
    ]
    shuffled_df = make_df(
        spark, "key bigint, version bigint, value bigint", rows * 2
    ).repartition(3)
    latest_df = latest_per_key(shuffled_df, ["key"], ["version", "value"])
    assert row_multiset(latest_df) == row_multiset(expected)
    assert row_multiset(
        latest_per_key(latest_df, ["key"], ["version", "value"])
    ) == row_multiset(expected)


def test_null_keys_match_in_semi_and_anti_joins_but_not_in_lookups(spark):
    df = make_df(spark, "key bigint", [(1,), (1,), (2,), (None,)])
    lookup_df = make_df(
        spark, "key bigint, name string", [(1, "one"), (None, "nothing")]
    )
    keys_df = lookup_df.select("key").union(lookup_df.select("key"))
    assert row_multiset(semi_join(df, keys_df)) == row_multiset([(1,), (1,), (None,)])
    assert row_multiset(anti_join(df, keys_df)) == row_multiset([(2,)])
    assert row_multiset(look_up(df, lookup_df, "key")) == row_multiset(
        [(1, "one"), (1, "one"), (2, None), (None, None)]
    )


def test_key_absent_from_any_target_is_flagged_missing(spark):
    def make_keys_df(*values):
        return make_df(spark, "key bigint", [(value,) for value in values])

    missing_df = missing_from_any(
        make_keys_df(1, 2, 3, None),
        {"no_a": make_keys_df(1, 1, 2, None), "no_b": make_keys_df(1, None)},
        ["key"],
    )
    assert row_multiset(missing_df) == row_multiset(
        [(2, False, True), (3, True, True), (None, True, True)]
    )


@given(rows=row_lists(small_ints, full_range_ints))
def test_group_rankings(spark, rows):
    rows = [(row_id, *row) for row_id, row in enumerate(rows)]
    expected_top_n, expected_top_ranks = [], []
    for group in {row[1] for row in rows}:
        group_rows = sorted(
            (row for row in rows if row[1] == group),
            key=lambda row: nulls_lowest(row[2:]),
            reverse=True,
        )
        values = list(dict.fromkeys(row[2] for row in group_rows))[:2]
        expected_top_n += [
            (*row, row_number) for row_number, row in enumerate(group_rows[:2], 1)
        ]
        expected_top_ranks += [
            (*row, values.index(row[2]) + 1) for row in group_rows if row[2] in values
        ]

    df = make_df(spark, "id bigint, team bigint, value bigint", rows)
    assert row_multiset(
        top_n_per_group(df, "team", [F.desc("value"), "id"], 2, "place")
    ) == row_multiset(expected_top_n)
    assert row_multiset(
        top_ranks_per_group(df, "team", "value", 2, "rank")
    ) == row_multiset(expected_top_ranks)


@given(rows=row_lists(full_range_ints, small_ints))
def test_global_rank_is_one_plus_count_of_greater_values(spark, rows):
    def rank(value, column):
        return (
            None
            if value is None
            else 1
            + sum(row[column] is not None and row[column] > value for row in rows)
        )

    with configured(spark, NO_PARTITION_COALESCING):
        ranked_df = with_global_ranks(
            make_df(spark, "a bigint, b bigint", rows), ["a", "b"]
        )
        assert row_multiset(ranked_df) == row_multiset(
            [(a, b, rank(a, 0), rank(b, 1)) for a, b in rows]
        )


@given(
    keys=st.sets(st.integers(-(2**63), 2**63 - 1), min_size=40), size=st.integers(1, 9)
)
def test_batches_are_full_and_in_key_order(spark, keys, size):
    with configured(spark, NO_PARTITION_COALESCING):
        batched_df = with_batch_number(
            make_df(spark, "key bigint", [(key,) for key in keys]), "key", size
        )
        assert row_multiset(batched_df) == row_multiset(
            [(key, index // size + 1) for index, key in enumerate(sorted(keys))]
        )


def test_zero_batch_size_raises(spark):
    with pytest.raises(ValueError, match="batch_size"):
        with_batch_number(spark.range(3), "id", 0)


@given(
    observed=st.dictionaries(
        st.tuples(small_ints, st.integers(0, 40)), st.none() | st.just(1), min_size=40
    )
)
def test_streaks_are_merged_across_hour_boundaries(spark, observed):
    rows = [
        (key, march_utc(1, minutes=10 * tick), value)
        for (key, tick), value in observed.items()
    ]
    expected = []
    for key in {row[0] for row in rows}:
        timeline = sorted(
            (row for row in rows if row[0] == key), key=lambda row: row[1]
        )
        streaks = [
            (value, [row[1] for row in group])
            for value, group in groupby(timeline, key=lambda row: row[2])
        ]
        next_starts = [timestamps[0] for _, timestamps in streaks[1:]] + [None]
        for streak_number, ((value, timestamps), next_start) in enumerate(
            zip(streaks, next_starts), 1
        ):
            expected.append(
                (
                    key,
                    streak_number,
                    value,
                    timestamps[0],
                    timestamps[-1],
                    next_start,
                    len(timestamps),
                )
            )

    observations_df = make_df(spark, "key bigint, at timestamp, value bigint", rows)
    assert row_multiset(
        compute_streaks(observations_df, ["key"], "at", ["value"])
    ) == row_multiset(expected)
