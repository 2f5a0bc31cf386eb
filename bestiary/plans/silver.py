"""The current state of a history table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.operators.joins import look_up
from bestiary.operators.latest import latest_per_key
from bestiary.sources.folder import TableFolder
from bestiary.sources.warehouse import Warehouse
from bestiary.tables import Table


def get_current_rows(history: DataFrame, table: Table, *columns: str) -> DataFrame:
    """Return the latest row per key, breaking ties by the greatest values in column order, nulls lowest.

    Keys are never deleted: a key missing from later fetches keeps its last row. If `columns` is given,
    only the key and those columns are returned. Columns after the last requested one are pruned,
    since they can't affect the result.
    """
    value_columns = table.values
    if columns:
        value_columns = value_columns[: max(map(value_columns.index, columns)) + 1]
    latest = latest_per_key(history, table.key, ["fetched_at", *value_columns])
    return (
        latest.selectExpr(*table.key, *columns)
        if columns
        else latest.selectExpr(*table.columns)
    )


def current(source: TableFolder | Warehouse, table: Table, *columns: str) -> DataFrame:
    """Read the table's history from `source` and apply `get_current_rows`."""
    return get_current_rows(source.read(table), table, *columns)


def get_mart_input(history: DataFrame, table: Table) -> DataFrame:
    """Return the current rows without `raw_json`, which is most of the data volume and unused by the marts."""
    return get_current_rows(
        history, table, *(name for name in table.values if name != "raw_json")
    )


def drop_superseded_edges(edges: DataFrame, reloads: DataFrame) -> DataFrame:
    """Drop `edges` older than their chain's latest entry in `reloads` (chain_id, fetched_at)."""
    latest_reloads = reloads.groupBy("chain_id").agg(
        F.expr("max(fetched_at) AS reloaded_at")
    )
    return (
        look_up(edges, latest_reloads, "chain_id")
        .filter("fetched_at >= coalesce(reloaded_at, fetched_at)")
        .drop("reloaded_at")
    )
