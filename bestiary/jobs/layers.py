"""Jobs that create the warehouse layers and rebuild silver and gold from their upstream layer.

Rebuilds never depend on their own output. An interrupted job leaves the old table readable and is safe to rerun.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from bestiary.plans import marts
from bestiary.plans.evolution import evolution_mart
from bestiary.plans.silver import get_current_rows, drop_superseded_edges
from bestiary.plans.type_chart import TypeChart
from bestiary.sources.files import SharedPath
from bestiary.sources.folder import TableFolder
from bestiary.sources.scratch import temporary_results
from bestiary.sources.warehouse import Warehouse
from bestiary.tables import (
    BRONZE_TABLES,
    CHAIN_RELOADS,
    CHAINS,
    COMPLETE,
    DETAILS,
    EVOLUTION,
    GOLD_TABLES,
    RELATIONS,
    SPECIES,
    STATS,
    STATS_PIVOT,
    TYPES,
    VERSIONED_TABLES,
    WEAKNESS_MATRIX,
    Table,
)

LAYERS = ("bronze", "silver", "gold")

# Mart builders. Each takes a function that returns the current rows of a history table.
MARTS: dict[Table, Callable[[Callable[[Table], DataFrame]], DataFrame]] = {
    WEAKNESS_MATRIX: lambda silver: TypeChart(silver(RELATIONS)).weakness_matrix(
        silver(TYPES)
    ),
    COMPLETE: lambda silver: marts.complete(
        silver(SPECIES), silver(DETAILS), silver(STATS), silver(TYPES)
    ),
    EVOLUTION: lambda silver: evolution_mart(silver(CHAINS), silver(SPECIES)),
    STATS_PIVOT: lambda silver: marts.stats_pivot(silver(STATS), silver(SPECIES)),
}


def create_layers(warehouse: Warehouse) -> None:
    """Create the three layers and the nine bronze tables if they do not exist."""
    warehouse.create_layers(LAYERS)
    warehouse.create(BRONZE_TABLES)


def import_history(
    warehouse: Warehouse, export: TableFolder, tables: Iterable[Table] = BRONZE_TABLES
) -> None:
    """Append every row of an exported history to bronze, unchanged and partitioned by fetch date.

    Each export location is imported only once per table, so an interrupted import is safe to rerun.
    """
    source = str(SharedPath(warehouse.spark, export.location))
    warehouse.run_together(
        partial(warehouse.import_once, table, export.read(table), source)
        for table in tables
    )


def filter_active_history(
    warehouse: Warehouse, table: Table, history_df: DataFrame
) -> DataFrame:
    """Return the history rows of `table` that feed silver, excluding chain edges superseded by a repair."""
    if table == CHAINS and warehouse.exists(CHAIN_RELOADS):
        return drop_superseded_edges(history_df, warehouse.read(CHAIN_RELOADS))
    return history_df


def rebuild_silver(
    warehouse: Warehouse, tables: Iterable[Table] = VERSIONED_TABLES
) -> None:
    """Overwrite each silver table with the current rows of its history table."""

    def rebuild(table: Table) -> None:
        warehouse.replace(
            table.silver,
            get_current_rows(
                filter_active_history(warehouse, table, warehouse.read(table)), table
            ),
        )

    warehouse.create_layers(["silver"])
    warehouse.run_together(partial(rebuild, table) for table in tables)


def stored_silver(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read the silver table for the history `table`. Raise if it was never built, to avoid silently empty marts."""
    if not warehouse.exists(table.silver):
        raise LookupError(f"{table.silver} has not been built yet.")
    return warehouse.read(table.silver)


def rebuild_gold(warehouse: Warehouse, tables: Iterable[Table] = GOLD_TABLES) -> None:
    """Rebuild the marts from the stored silver tables. Marts are independent, so they are built concurrently."""

    def rebuild(mart: Table) -> None:
        with temporary_results():
            warehouse.replace(mart, MARTS[mart](partial(stored_silver, warehouse)))

    warehouse.create_layers(["gold"])
    warehouse.run_together(partial(rebuild, mart) for mart in tables)
