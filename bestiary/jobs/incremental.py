"""Incrementally update the stored silver and gold tables. All updates are idempotent."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from bestiary.jobs.layers import (
    MARTS,
    rebuild_gold,
    filter_active_history,
    stored_silver,
)
from bestiary.operators.joins import semi_join, union_all
from bestiary.plans.estimates import move_sketches
from bestiary.plans.silver import get_mart_input
from bestiary.sources.scratch import materialize, temporary_results
from bestiary.sources.warehouse import Warehouse
from bestiary.tables import (
    CHAINS,
    COMPLETE,
    DETAILS,
    EVOLUTION,
    MOVE_SKETCHES,
    MOVES,
    RELATIONS,
    SPECIES,
    STATS,
    STATS_PIVOT,
    TYPES,
    VERSIONED_TABLES,
    WEAKNESS_MATRIX,
    Table,
)

# Inputs where a new row affects only that creature's rows in the mart.
PER_CREATURE_INPUTS = {
    WEAKNESS_MATRIX: (TYPES,),
    COMPLETE: (SPECIES, DETAILS, STATS, TYPES),
    STATS_PIVOT: (STATS, SPECIES),
}
# Inputs where a new row requires a full rebuild of the mart.
GLOBAL_INPUTS = {WEAKNESS_MATRIX: (RELATIONS,), EVOLUTION: (CHAINS, SPECIES)}


def merge_into_silver(warehouse: Warehouse, table: Table, batch: DataFrame) -> None:
    """Upsert new rows of the history `table` into its silver table, without reading older history.

    A stored row is replaced only by one with higher precedence, so late, duplicate and out-of-order batches are safe.
    """
    warehouse.merge(table.silver, filter_active_history(warehouse, table, batch))


def update_complete(warehouse: Warehouse, since: datetime) -> DataFrame:
    """Upsert creatures with bronze rows fetched at or after `since` into the wide mart, and return their ids.

    Their rows are built from their full history, so no silver table is needed.
    """
    affected_ids = _distinct_creature_ids(
        warehouse.read_since(table, since) for table in PER_CREATURE_INPUTS[COMPLETE]
    )
    mart_rows = MARTS[COMPLETE](
        lambda table: get_mart_input(
            semi_join(warehouse.read(table), affected_ids), table
        )
    )
    warehouse.replace_keys(COMPLETE, affected_ids, mart_rows)
    return affected_ids


def update_layers(warehouse: Warehouse, since: datetime) -> None:
    """Update silver and gold to match a full rebuild, assuming they already reflect all rows before `since`."""
    batches = filter_non_empty(
        {table: warehouse.read_since(table, since) for table in VERSIONED_TABLES}
    )
    warehouse.run_together(
        partial(merge_into_silver, warehouse, table, batch)
        for table, batch in batches.items()
    )
    update_marts(warehouse, batches)


def filter_non_empty(batches: Mapping[Table, DataFrame]) -> dict[Table, DataFrame]:
    """Return only the non-empty batches."""
    return {table: batch for table, batch in batches.items() if not batch.isEmpty()}


def update_marts(warehouse: Warehouse, batches: Mapping[Table, DataFrame]) -> None:
    """Sync the marts with silver after the history rows in `batches` were inserted or deleted."""

    def update_mart(mart: Table) -> None:
        creature_batches = [
            batches[table]
            for table in PER_CREATURE_INPUTS.get(mart, ())
            if table in batches
        ]
        if batches.keys() & GLOBAL_INPUTS.get(mart, ()) or (
            creature_batches and not warehouse.exists(mart)
        ):
            rebuild_gold(warehouse, [mart])
        elif creature_batches:
            with temporary_results():
                upsert_from_silver(
                    warehouse, mart, _distinct_creature_ids(creature_batches)
                )

    warehouse.run_together(partial(update_mart, mart) for mart in MARTS)


def upsert_from_silver(
    warehouse: Warehouse, mart: Table, creature_ids: DataFrame
) -> None:
    """Recompute the rows of `mart` for `creature_ids`, a DataFrame of distinct ids that is read several times."""

    def read_silver(table: Table) -> DataFrame:
        df = stored_silver(warehouse, table)
        return semi_join(df, creature_ids) if table in PER_CREATURE_INPUTS[mart] else df

    warehouse.replace_keys(mart, creature_ids, MARTS[mart](read_silver))


def update_move_sketches(warehouse: Warehouse, since: datetime | None = None) -> None:
    """Rebuild sketches only for days with moves fetched at or after `since`, or for all days if it is None."""
    if since is None:
        warehouse.replace(MOVE_SKETCHES, move_sketches(warehouse.read(MOVES)))
    else:
        rebuild_daily_sketches(
            warehouse,
            warehouse.partitions_of(MOVES, warehouse.read_since(MOVES, since)),
        )


def rebuild_daily_sketches(warehouse: Warehouse, partitions: Sequence[str]) -> None:
    """Rebuild the move sketches for the given date partitions."""
    warehouse.rewrite(
        MOVE_SKETCHES, move_sketches(warehouse.read(MOVES, partitions)), partitions
    )


def _distinct_creature_ids(batches: Iterable[DataFrame]) -> DataFrame:
    return materialize(
        union_all(batch.select("creature_id") for batch in batches).distinct()
    )
