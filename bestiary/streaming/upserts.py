"""Streaming upserts from bronze into silver tables and marts."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bestiary.jobs.incremental import merge_into_silver
from bestiary.operators.joins import semi_join
from bestiary.plans import marts, reports
from bestiary.plans.type_chart import TypeChart
from bestiary.sources.scratch import materialize
from bestiary.sources.warehouse import Warehouse
from bestiary.streaming.feeds import start
from bestiary.tables import (
    MOVE_SIGHTINGS,
    QUADRUPLE_WEAKNESSES,
    STATS,
    STATS_PIVOT,
    TYPES,
    Partitioning,
    Table,
)


def follow_silver(
    rows: DataFrame, warehouse: Warehouse, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of rows from the history table `table` into its silver table."""
    return start(
        rows,
        warehouse,
        str(table.silver),
        partial(merge_into_silver, warehouse, table),
        interval,
    )


def follow_move_sightings(
    moves: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Track the first and last fetch time for each (creature, move, learn method, level) key."""
    sightings_df = moves.withColumn("first_fetched_at", F.col("fetched_at"))
    return start(
        sightings_df,
        warehouse,
        str(MOVE_SIGHTINGS),
        partial(warehouse.merge, MOVE_SIGHTINGS),
        interval,
    )


def start_stats_pivot_stream(
    stats_df: DataFrame,
    warehouse: Warehouse,
    species_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the stats mart, using a startup snapshot of the current names in `species_df`."""
    names_df = materialize(species_df.select("creature_id", "species_name"))
    return _start_mart_stream(
        stats_df,
        warehouse,
        STATS,
        STATS_PIVOT,
        lambda df: marts.stats_pivot(df, names_df),
        interval,
    )


def start_quadruple_weaknesses_stream(
    types_df: DataFrame,
    warehouse: Warehouse,
    chart: TypeChart,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the quadruple weaknesses mart. Adding a type to a creature can remove an existing row."""

    def build_weaknesses(rows: DataFrame) -> DataFrame:
        return reports.filter_quadruple_weaknesses(
            chart.weakness_matrix(rows.filter("creature_id IS NOT NULL"))
        )

    return _start_mart_stream(
        types_df, warehouse, TYPES, QUADRUPLE_WEAKNESSES, build_weaknesses, interval
    )


def _start_mart_stream(
    rows: DataFrame,
    warehouse: Warehouse,
    table: Table,
    mart: Table,
    build_mart: Callable[[DataFrame], DataFrame],
    interval: str | None,
) -> StreamingQuery:
    """Merge each batch into the mart's own state table, then upsert the mart rows of the affected creatures.

    The state table is partitioned by creature bucket, so a batch only reads the buckets it affects. The silver
    table is merged in first on every startup, so the mart retains data from batch loads.
    """
    state_table = replace(
        table,
        layer="ops",
        name=f"{mart.name}_state",
        partitioning=Partitioning.CREATURE,
    )

    def process_batch(batch_df: DataFrame) -> None:
        warehouse.merge(state_table, batch_df)
        keys_df = materialize(batch_df.select("creature_id").distinct())
        affected_df = semi_join(
            warehouse.read(state_table, warehouse.partitions_of(state_table, keys_df)),
            keys_df,
        )
        warehouse.replace_keys(mart, keys_df, build_mart(affected_df))

    if warehouse.exists(table.silver):
        process_batch(warehouse.read(table.silver))
    return start(rows, warehouse, str(mart), process_batch, interval)
