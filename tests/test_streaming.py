"""Test the streaming jobs one input file at a time, with restarts between and during micro-batches."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from bestiary import TableFolder, Warehouse
from bestiary.plans import documents
from bestiary.plans.type_chart import TypeChart
from bestiary.streaming import ingest, monitors, upserts
from bestiary.streaming.feeds import read_file_stream, replay, start
from bestiary.tables import (
    DETAIL_TABLES,
    DETAILS,
    DOCUMENT_RESPONSES,
    FETCH_HEALTH,
    INDEX,
    MOVE_SIGHTINGS,
    MOVES,
    QUADRUPLE_WEAKNESSES,
    REJECTS,
    RELATIONS,
    RESPONSE_LOG,
    SPECIES,
    STATS,
    STATS_PIVOT,
    TYPES,
)
from tests.helpers import (
    row_multiset,
    creature,
    make_df,
    march_utc,
    response,
    collect_tuples,
    write_parquet_file,
)


class FileFeed:
    """A file stream source backed by a directory that tests write Parquet files to."""

    def __init__(self, spark, folder, table):
        self.folder = folder / table.name
        self.table = table
        self.numbers = count()
        self.folder.mkdir()
        self.stream = read_file_stream(
            spark, str(self.folder), table, files_per_batch=1
        )

    def drop(self, *rows):
        write_parquet_file(
            self.folder / f"{next(self.numbers)}.parquet", self.table, rows
        )


class FailAfterWriteWarehouse(Warehouse):
    """A warehouse that fails after writing to the given table, before Spark commits the micro-batch."""

    def __init__(self, warehouse, table):
        super().__init__(warehouse.spark, warehouse.location)
        self.fatal = str(table)

    def _register(self, table):
        super()._register(table)
        if str(table) == self.fatal:
            raise OSError("stopped for the test")


def test_replay_delivers_each_row_once_across_multiple_batches(
    spark, warehouse, data_root
):
    folder = TableFolder(spark, data_root / "sf0.001")
    batches = []
    query = start(
        replay(folder, TYPES),
        warehouse,
        "test",
        lambda df: batches.append(collect_tuples(df)),
        None,
    )
    query.awaitTermination()
    assert len(batches) == 3
    assert row_multiset([row for batch in batches for row in batch]) == row_multiset(
        folder.read(TYPES)
    )


def test_details_are_loaded_exactly_once_after_partial_write(
    spark, warehouse, tmp_path
):
    class PartialWriteWarehouse(Warehouse):
        def append(self, table, df):
            if table.name != STATS.name:
                super().append(table, df.limit(1) if table.name == MOVES.name else df)
            if table.name == MOVES.name:
                raise OSError("stopped for the test")

    first = response(1, "creature", "/1", creature(1))
    refetched = response(2, "creature", "/1", creature(1))
    failed = response(3, "creature", "/2", creature(2), 500)
    later = response(4, "creature", "/3", creature(None), received_at=march_utc(31))
    feed = FileFeed(spark, tmp_path, DOCUMENT_RESPONSES)
    feed.drop(first, first, response(5, "species", "/4", {"id": 4}))
    ingest.load_details(feed.stream, warehouse).awaitTermination()
    feed.drop(refetched, failed, first)
    with pytest.raises(StreamingQueryException):
        ingest.load_details(
            feed.stream, PartialWriteWarehouse(spark, warehouse.location)
        ).awaitTermination()
    feed.drop(later, failed, refetched)
    ingest.load_details(feed.stream, warehouse).awaitTermination()

    responses_df = make_df(spark, DOCUMENT_RESPONSES, [first, refetched, failed, later])
    for table in DETAIL_TABLES:
        assert row_multiset(warehouse.read(table)) == row_multiset(
            documents.backfill(responses_df, table)
        ), table
    assert collect_tuples(warehouse.read(REJECTS).select("response_id", "reason")) == [
        (3, "http_error")
    ]


def test_late_arriving_row_does_not_overwrite_newer_row(spark, warehouse, tmp_path):
    versions = [(1, "z", 1), (1, "a", 2), (2, "b", 1)]
    old_row, new_row, other_row = [
        (key, name, *[None] * 5, march_utc(day)) for key, name, day in versions
    ]
    feed = FileFeed(spark, tmp_path, SPECIES)
    feed.drop(new_row)
    upserts.follow_silver(feed.stream, warehouse, SPECIES).awaitTermination()
    feed.drop(old_row, other_row)
    with pytest.raises(StreamingQueryException):
        upserts.follow_silver(
            feed.stream, FailAfterWriteWarehouse(warehouse, SPECIES.silver), SPECIES
        ).awaitTermination()
    upserts.follow_silver(feed.stream, warehouse, SPECIES).awaitTermination()
    assert row_multiset(warehouse.read(SPECIES.silver)) == row_multiset(
        [new_row, other_row]
    )


def test_move_sightings_track_earliest_and_latest_timestamps(
    spark, warehouse, tmp_path
):
    feed = FileFeed(spark, tmp_path, MOVES)
    for day in (5, 9, 2):
        feed.drop((None, "lash", None, 0, march_utc(day)))
    with pytest.raises(StreamingQueryException):
        upserts.follow_move_sightings(
            feed.stream, FailAfterWriteWarehouse(warehouse, MOVE_SIGHTINGS)
        ).awaitTermination()
    upserts.follow_move_sightings(feed.stream, warehouse).awaitTermination()
    assert collect_tuples(warehouse.read(MOVE_SIGHTINGS)) == [
        (None, "lash", None, 0, march_utc(2), march_utc(9))
    ]


def test_newer_stat_updates_total_after_failure_and_restart(spark, warehouse, tmp_path):
    feed = FileFeed(spark, tmp_path, STATS)
    species_df = make_df(spark, SPECIES, [(1, "ash", *[None] * 5, march_utc(1))])

    def run_stream(target_warehouse):
        upserts.start_stats_pivot_stream(
            feed.stream, target_warehouse, species_df
        ).awaitTermination()
        return collect_tuples(
            warehouse.read(STATS_PIVOT).select("species_name", "hp", "bst")
        )

    feed.drop((1, "hp", 50, 0, march_utc(2)), (1, "luck", 5, 0, march_utc(2)))
    assert run_stream(warehouse) == [("ash", 50, 55)]
    feed.drop((1, "hp", 20, 0, march_utc(3)), (1, "luck", 99, 0, march_utc(1)))
    with pytest.raises(StreamingQueryException):
        run_stream(FailAfterWriteWarehouse(warehouse, "ops.stats_pivot_state"))
    assert run_stream(warehouse) == [("ash", 20, 25)]


def test_mart_stream_bootstraps_from_existing_silver_rows(spark, warehouse, tmp_path):
    warehouse.replace(
        STATS.silver,
        make_df(
            spark,
            STATS,
            [(1, "hp", 50, 0, march_utc(1)), (2, "hp", 7, 0, march_utc(1))],
        ),
    )
    feed = FileFeed(spark, tmp_path, STATS)
    feed.drop((1, "speed", 5, 0, march_utc(2)))
    upserts.start_stats_pivot_stream(
        feed.stream, warehouse, make_df(spark, SPECIES, [])
    ).awaitTermination()
    assert dict(
        collect_tuples(warehouse.read(STATS_PIVOT).select("creature_id", "bst"))
    ) == {1: 55, 2: 7}


def test_adding_resistant_type_retracts_quadruple_weakness(spark, warehouse, tmp_path):
    cells = [("fire", "leaf", 2.0), ("fire", "bug", 2.0), ("fire", "wave", 0.5)]
    chart = TypeChart(
        make_df(spark, RELATIONS, [(*cell, march_utc(1)) for cell in cells])
    )
    feed = FileFeed(spark, tmp_path, TYPES)
    for type_name, expected in [
        ("leaf", []),
        ("bug", [(1, "fire")]),
        ("bug", [(1, "fire")]),
        ("wave", []),
    ]:
        feed.drop((1, type_name, 1, march_utc(1)), (None, type_name, 1, march_utc(1)))
        upserts.start_quadruple_weaknesses_stream(
            feed.stream, warehouse, chart
        ).awaitTermination()
        assert collect_tuples(warehouse.read(QUADRUPLE_WEAKNESSES)) == expected


def test_fetch_health_counts_each_response_once_after_failure_and_restart(
    spark, warehouse, tmp_path
):
    ok_response = response(1, "species", "/1", "é", 200, march_utc(30, 1))
    feed = FileFeed(spark, tmp_path, DOCUMENT_RESPONSES)
    feed.drop(
        ok_response,
        ok_response,
        response(2, "species", "/2", None, None, march_utc(31)),
    )
    monitors.follow_fetch_health(feed.stream, warehouse).awaitTermination()
    feed.drop(
        ok_response,
        response(3, "species", "/3", "x", 404, march_utc(30, 2, microseconds=-1)),
    )
    with pytest.raises(StreamingQueryException):
        monitors.follow_fetch_health(
            feed.stream, FailAfterWriteWarehouse(warehouse, RESPONSE_LOG)
        ).awaitTermination()
    monitors.follow_fetch_health(feed.stream, warehouse).awaitTermination()
    assert row_multiset(warehouse.read(FETCH_HEALTH)) == row_multiset(
        [
            (march_utc(30, 1), "species", 2, 1, 1, 0, 3),
            (march_utc(31), "species", 1, 0, 0, 1, 0),
        ]
    )


def test_load_lag_handles_details_arriving_before_index_row(spark, warehouse, tmp_path):
    index_feed = FileFeed(spark, tmp_path, INDEX)
    details_feed = FileFeed(spark, tmp_path, DETAILS)
    loaded_at = march_utc(2, seconds=-1.5)
    details_feed.drop((1, 0, 0, 0, "{}", loaded_at), (9, 0, 0, 0, "{}", loaded_at))
    monitors.follow_load_lag(
        index_feed.stream, details_feed.stream, warehouse
    ).awaitTermination()
    assert monitors.read_load_lag(warehouse).isEmpty()
    index_feed.drop(
        (1, "ash", "url", march_utc(2)),
        (1, "ash", "url", march_utc(9)),
        (2, "birch", "url", march_utc(9)),
    )
    monitors.follow_load_lag(
        index_feed.stream, details_feed.stream, warehouse
    ).awaitTermination()
    assert row_multiset(monitors.read_load_lag(warehouse)) == row_multiset(
        [(1, march_utc(2), loaded_at, -1.5), (2, march_utc(9), None, None)]
    )
