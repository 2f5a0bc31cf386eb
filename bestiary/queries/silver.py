"""Silver layer rebuilds. Each query returns the data it wrote."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.jobs.layers import rebuild_silver
from bestiary.plans.quality import compute_silver_totals
from bestiary.queries.sandbox import create_sandbox_warehouse
from bestiary.queries.sql_views import statement
from bestiary.tables import (
    ABILITIES,
    CHAINS,
    DETAILS,
    MOVES,
    RELATIONS,
    SPECIES,
    STATS,
    TYPES,
    VERSIONED_TABLES,
    Table,
)


def silver_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current size, experience and raw document for each creature."""
    return _rebuild_silver_table(spark, data_dir, DETAILS)


SILVER_DETAILS_SQL = statement("FROM current_details")


def silver_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row per creature and type. Types removed upstream are retained, so two can share a slot."""
    return _rebuild_silver_table(spark, data_dir, TYPES)


SILVER_TYPES_SQL = statement("FROM current_types")


def silver_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row per creature and stat, without filtering by stat name."""
    return _rebuild_silver_table(spark, data_dir, STATS)


SILVER_STATS_SQL = statement("FROM current_stats")


def silver_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row per creature and ability."""
    return _rebuild_silver_table(spark, data_dir, ABILITIES)


SILVER_ABILITIES_SQL = statement("FROM current_abilities")


def silver_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per creature, move, learn method and level, with its latest fetch time."""
    return _rebuild_silver_table(spark, data_dir, MOVES)


SILVER_MOVES_SQL = statement("FROM current_moves")


def silver_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current species row for each creature."""
    return _rebuild_silver_table(spark, data_dir, SPECIES)


SILVER_SPECIES_SQL = statement("FROM current_species")


def silver_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each evolution edge, including null endpoints and cycles."""
    return _rebuild_silver_table(spark, data_dir, CHAINS)


SILVER_CHAINS_SQL = statement("FROM current_chains")


def silver_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current damage multiplier for each type pair that has one."""
    return _rebuild_silver_table(spark, data_dir, RELATIONS)


SILVER_RELATIONS_SQL = statement("FROM current_relations")


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all eight silver tables and return a summary with bronze and silver row counts per table."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    rebuild_silver(warehouse)
    bronze = {table: warehouse.history.read(table) for table in VERSIONED_TABLES}
    return compute_silver_totals(
        bronze, {table: warehouse.read(table.silver) for table in VERSIONED_TABLES}
    )


SILVER_REFRESH_SQL = statement(" UNION ALL ".join(f"""
        SELECT '{table.name}' AS table_name, (SELECT count(*) FROM {table.name}) AS bronze_rows,
               count(*) AS silver_rows, count(DISTINCT (fetched_at AT TIME ZONE 'UTC')::DATE) AS day_count,
               min(fetched_at) AS oldest_fetched_at, max(fetched_at) AS newest_fetched_at
        FROM current_{table.name.split("_")[1]}""" for table in VERSIONED_TABLES))


def _rebuild_silver_table(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    warehouse = create_sandbox_warehouse(spark, data_dir)
    rebuild_silver(warehouse, [table])
    return warehouse.read(table.silver)
