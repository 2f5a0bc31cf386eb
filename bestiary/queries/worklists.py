"""Queries for the resources that the ingestion jobs have yet to fetch."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.operators.ranking import with_batch_number
from bestiary.plans import worklists
from bestiary.queries.sql_views import statement
from bestiary.sources.folder import TableFolder
from bestiary.tables import CHAINS, DETAIL_TABLES, INDEX, SPECIES


def pending_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indexed creatures missing from any of the five detail tables, with the URL to fetch."""
    folder = TableFolder(spark, data_dir)
    detail_dfs = {table: folder.read(table) for table in DETAIL_TABLES}
    return worklists.missing_details(
        worklists.get_latest_urls(folder.read(INDEX)), detail_dfs
    )


PENDING_DETAILS_SQL = statement("""
    SELECT * FROM (
        SELECT creature_id, url,
            NOT EXISTS (FROM creature_details WHERE creature_id = listed.creature_id) AS missing_details,
            NOT EXISTS (FROM creature_types WHERE creature_id = listed.creature_id) AS missing_types,
            NOT EXISTS (FROM creature_stats WHERE creature_id = listed.creature_id) AS missing_stats,
            NOT EXISTS (FROM creature_abilities WHERE creature_id = listed.creature_id) AS missing_abilities,
            NOT EXISTS (FROM creature_moves WHERE creature_id = listed.creature_id) AS missing_moves
        FROM current_index AS listed)
    WHERE true IN (missing_details, missing_types, missing_stats, missing_abilities, missing_moves)
""")


def pending_species_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 5
) -> DataFrame:
    """Return all indexed creatures without a species record, split into numbered batches in ID order."""
    folder = TableFolder(spark, data_dir)
    return with_batch_number(
        worklists.find_missing_species(folder.read(INDEX), folder.read(SPECIES)),
        "creature_id",
        batch_size,
    )


PENDING_SPECIES_BATCHES_SQL = """
    SELECT creature_id, 'https://api.example.test/species/' || creature_id AS url,
           (row_number() OVER (ORDER BY creature_id) + 4) // 5 AS batch_no
    FROM (SELECT creature_id FROM creature_index EXCEPT SELECT creature_id FROM creature_species)
    WHERE creature_id IS NOT NULL
"""


def pending_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return evolution chain URLs with no loaded edges and the number of species that reference each."""
    folder = TableFolder(spark, data_dir)
    return worklists.find_missing_chains(folder.read(SPECIES), folder.read(CHAINS))


PENDING_CHAINS_SQL = """
    SELECT evolution_chain_url AS url, count(DISTINCT creature_id) AS species_count
    FROM creature_species
    ANTI JOIN evolution_chains ON evolution_chain_url = 'https://api.example.test/evolution-chain/' || chain_id || '/'
    GROUP BY ALL
"""
