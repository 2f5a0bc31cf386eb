"""Queries that rebuild the gold marts and return what was written."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.jobs.layers import MARTS, rebuild_gold, rebuild_silver
from bestiary.plans.quality import mart_totals
from bestiary.plans.silver import get_mart_input
from bestiary.queries.sandbox import create_sandbox_warehouse
from bestiary.queries.sql_views import statement
from bestiary.sources.folder import TableFolder
from bestiary.sources.warehouse import Warehouse
from bestiary.tables import (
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
    WEAKNESS_MATRIX,
    Table,
)


def gold_weakness_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weakness mart: the damage multiplier of each attacking type against each creature."""
    return _build_mart_from_history(spark, data_dir, WEAKNESS_MATRIX)


GOLD_WEAKNESS_MATRIX_SQL = statement(
    "SELECT creature_id, attacker, multiplier AS final_damage_multiplier FROM damage_taken"
)


def gold_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one wide row per species with its appearance, size, two types and stat total."""
    return _build_mart_from_history(spark, data_dir, COMPLETE)


GOLD_COMPLETE_SQL = statement("FROM wide_species")


def gold_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the evolution mart: the stage and name of each creature reachable from a root, one row per path."""
    return _build_mart_from_history(spark, data_dir, EVOLUTION)


GOLD_EVOLUTION_SQL = statement("""
    SELECT chain_id, creature_id, species_name, stage FROM walked_stages LEFT JOIN current_species USING (creature_id)
""")


def gold_stats_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot stats to one row per creature, with a column for each main stat and the total of all its stats."""
    return _build_mart_from_history(spark, data_dir, STATS_PIVOT)


GOLD_STATS_PIVOT_SQL = statement("FROM named_stats")


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize silver, rebuild all four marts from it, and return their control totals."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    rebuild_silver(warehouse, [DETAILS, STATS, SPECIES, TYPES, CHAINS, RELATIONS])
    rebuild_gold(warehouse)
    return mart_totals({mart: warehouse.read(mart) for mart in GOLD_TABLES})


GOLD_REFRESH_SQL = " UNION ALL ".join(
    f"""
    SELECT '{mart}' AS mart, count(*) AS row_count, count(DISTINCT creature_id) AS creature_count,
           coalesce(sum({column}), 0)::DOUBLE AS control_total
    FROM ({mart_sql})"""
    for mart, column, mart_sql in [
        (
            "gold_weakness_matrix",
            "final_damage_multiplier::DECIMAL(38, 2)",
            GOLD_WEAKNESS_MATRIX_SQL,
        ),
        ("gold_complete", "bst", GOLD_COMPLETE_SQL),
        ("gold_evolution", "stage", GOLD_EVOLUTION_SQL),
        ("gold_stats_pivot", "bst", GOLD_STATS_PIVOT_SQL),
    ]
)


def _build_mart_from_history(
    spark: SparkSession, data_dir: str, mart: Table
) -> DataFrame:
    """Build a mart, deriving current rows on the fly: materializing silver isn't worth the cost for one mart."""
    folder = TableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        mart, MARTS[mart](lambda table: get_mart_input(folder.read(table), table))
    )
    return warehouse.read(mart)
