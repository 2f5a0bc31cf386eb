"""Pipeline runs on a stored copy of the history: bootstrap, end-to-end run and failure recovery."""

import uuid
from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.times import instant
from bestiary.jobs.full_run import run_warehouse
from bestiary.jobs.ingest import Loader
from bestiary.jobs.layers import create_layers, import_history
from bestiary.jobs.run_log import RunLog
from bestiary.plans.marts import join_creature_attributes
from bestiary.plans.quality import daily_volumes, count_rows_per_fetch
from bestiary.queries import gold, loads
from bestiary.queries.sandbox import RUN_TIME
from bestiary.queries.sql_views import with_appended_rows
from bestiary.sources.api import RecordedApi
from bestiary.sources.folder import TableFolder
from bestiary.sources.warehouse import Warehouse
from bestiary.tables import (
    BRONZE_TABLES,
    COMPLETE,
    DETAIL_TABLES,
    EVOLUTION,
    INDEX,
    STATS,
    STATS_PIVOT,
    WEAKNESS_MATRIX,
    Table,
)


def bronze_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the layers and tables in the catalog, import the history and return its daily volumes."""
    prefix = f"bestiary_{uuid.uuid4().hex[:12]}_"
    warehouse = Warehouse.scratch(spark, catalog_prefix=prefix)
    create_layers(warehouse)
    import_history(warehouse, TableFolder(spark, data_dir))
    return daily_volumes(
        {table: spark.table(f"{prefix}{table}") for table in BRONZE_TABLES}
    )


BRONZE_BOOTSTRAP_SQL = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, (fetched_at AT TIME ZONE 'UTC')::DATE AS fetched_date,
           count(*) AS row_count, count(DISTINCT fetched_at) AS run_count
    FROM {table.name} GROUP BY ALL""" for table in BRONZE_TABLES)


def warehouse_full_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run all five loads, rebuild silver and gold, and return the wide mart with one metric from each other mart."""
    folder = TableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    import_history(warehouse, folder)
    run_warehouse(warehouse, RecordedApi(folder), run_time)
    worst_multiplier = F.expr("max(final_damage_multiplier) AS worst_multiplier")
    return join_creature_attributes(
        warehouse.read(COMPLETE),
        warehouse.read(STATS_PIVOT).select("creature_id", "speed"),
        warehouse.read(WEAKNESS_MATRIX).groupBy("creature_id").agg(worst_multiplier),
        warehouse.read(EVOLUTION)
        .groupBy("creature_id")
        .agg(F.expr("min(stage) AS stage")),
    )


_MART_OVERVIEW = f"""
    SELECT wide.*, speed, worst_multiplier, stage
    FROM ({gold.GOLD_COMPLETE_SQL}) AS wide
    LEFT JOIN ({gold.GOLD_STATS_PIVOT_SQL}) USING (creature_id)
    LEFT JOIN (
        SELECT creature_id, max(final_damage_multiplier) AS worst_multiplier
        FROM ({gold.GOLD_WEAKNESS_MATRIX_SQL}) GROUP BY ALL) USING (creature_id)
    LEFT JOIN (
        SELECT creature_id, min(stage) AS stage FROM ({gold.GOLD_EVOLUTION_SQL}) GROUP BY ALL) USING (creature_id)
"""
WAREHOUSE_FULL_RUN_SQL = with_appended_rows(
    {"creature_index": loads.INGEST_INDEX_SQL},
    with_appended_rows(
        {
            **loads.APPENDED_DETAILS_SQL,
            "creature_species": loads.INGEST_SPECIES_SQL,
            "type_relations": loads.INGEST_RELATIONS_SQL,
        },
        with_appended_rows(
            {"evolution_chains": loads.INGEST_CHAINS_SQL}, _MART_OVERVIEW
        ),
    ),
)


class SimulatedOutageError(OSError):
    """Raised to simulate a write failure when testing recovery."""


class _WarehouseWithOutage(Warehouse):
    """A warehouse that fails on appends to the stats table."""

    def append(self, table: Table, rows: DataFrame) -> None:
        if table == STATS:
            raise SimulatedOutageError(f"{table} is out of service for the drill.")
        super().append(table, rows)


def ingest_details_restart(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Simulate a details load that fails after writing two of its five tables, then retry it an hour later.

    The first run is logged as failed, and the retry relies only on the stored tables. Returns the
    number of rows appended by both runs, per table, creature and run.
    """
    folder = TableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    import_history(warehouse, folder, [INDEX, *DETAIL_TABLES])
    api = RecordedApi(folder)
    retry_time = run_time + timedelta(hours=1)
    failing_warehouse = _WarehouseWithOutage(
        spark, warehouse.location, parallel_writes=1
    )
    with suppress(SimulatedOutageError):
        RunLog(warehouse, run_time).run_once(
            "details", Loader(failing_warehouse, api, run_time).load_details
        )
    RunLog(warehouse, retry_time).run_once(
        "details", Loader(warehouse, api, retry_time).load_details
    )

    is_from_either_run = F.col("fetched_at").isin(
        instant(run_time), instant(retry_time)
    )
    return count_rows_per_fetch(
        {
            table: warehouse.read_since(table, run_time).filter(is_from_either_run)
            for table in DETAIL_TABLES
        }
    )


def _appended_counts_sql(appended_sql: dict[str, str], delay: str) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, creature_id, fetched_at + INTERVAL '{delay}' AS fetched_at,
               count(*) AS row_count
        FROM ({rows_sql}) GROUP BY ALL""" for table, rows_sql in appended_sql.items())


_APPENDED_BEFORE_OUTAGE = {
    table: loads.APPENDED_DETAILS_SQL[table]
    for table in ("creature_details", "creature_types")
}
INGEST_DETAILS_RESTART_SQL = f"""
    {_appended_counts_sql(_APPENDED_BEFORE_OUTAGE, "0 hours")}
    UNION ALL
    FROM ({with_appended_rows(_APPENDED_BEFORE_OUTAGE, _appended_counts_sql(loads.APPENDED_DETAILS_SQL, "1 hour"))})
"""
