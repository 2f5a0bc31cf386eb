"""Queries that flatten all landed documents into rows, to backfill or validate the history."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.plans import documents, responses
from bestiary.plans.chain_trees import chain_edges, chain_nodes, unresolved_names
from bestiary.queries.loads import INGEST_INDEX_SQL
from bestiary.queries.sql_views import (
    SPECIES_COLUMNS,
    shred_documents_sql,
    statement,
    tree_edges_sql,
    tree_nodes_sql,
)
from bestiary.sources.folder import TableFolder
from bestiary.tables import (
    ABILITIES,
    CHAINS,
    DETAILS,
    DOCUMENT_RESPONSES,
    INDEX_RESPONSES,
    MOVES,
    SPECIES,
    STATS,
    TYPES,
)

_RECEIVED_ROWS = shred_documents_sql("received_creatures")
_LANDED_TREES = "(SELECT (doc ->> 'id')::BIGINT AS chain_id, doc FROM chain_documents)"


def index_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows an index load would append from the current API listing, without writing anything."""
    pages_df = responses.documents(
        responses.with_reject_reason(TableFolder(spark, data_dir).read(INDEX_RESPONSES))
    )
    return documents.index_rows(
        documents.parse_documents(pages_df, documents.LISTING_FIELDS)
    )


INDEX_SCAN_SQL = f"SELECT creature_id, creature_name, url FROM ({INGEST_INDEX_SQL})"


def extract_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a details row, including the raw document, from each usable creature response."""
    return documents.backfill(_read_document_responses(spark, data_dir), DETAILS)


EXTRACT_DETAILS_SQL = statement(_RECEIVED_ROWS["creature_details"])


def shred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract type rows from each usable creature response."""
    return documents.backfill(_read_document_responses(spark, data_dir), TYPES)


SHRED_TYPES_SQL = statement(_RECEIVED_ROWS["creature_types"])


def shred_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract stat rows from each usable creature response."""
    return documents.backfill(_read_document_responses(spark, data_dir), STATS)


SHRED_STATS_SQL = statement(_RECEIVED_ROWS["creature_stats"])


def shred_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ability rows from each usable creature response."""
    return documents.backfill(_read_document_responses(spark, data_dir), ABILITIES)


SHRED_ABILITIES_SQL = statement(_RECEIVED_ROWS["creature_abilities"])


def shred_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per move and game edition from each usable creature response."""
    return documents.backfill(_read_document_responses(spark, data_dir), MOVES)


SHRED_MOVES_SQL = statement(_RECEIVED_ROWS["creature_moves"])


def flatten_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each usable species response into a row keyed by the requested id."""
    return documents.backfill_species(_read_document_responses(spark, data_dir))


FLATTEN_SPECIES_SQL = statement(f"""
    SELECT try_cast(regexp_extract(url, '(^|/)([0-9]+)$', 2) AS BIGINT) AS creature_id, {SPECIES_COLUMNS},
           received_at AS fetched_at
    FROM usable_document_responses WHERE resource_kind = 'species' AND creature_id IS NOT NULL
""")


def flatten_chain_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each chain's latest landed tree into one row per node, with its parent and depth."""
    trees_df = _read_document_responses(spark, data_dir).filter(
        "resource_kind = 'evolution-chain'"
    )
    latest_df = responses.documents(responses.with_reject_reason(trees_df))
    return chain_nodes(latest_df.select("body")).withColumnRenamed(
        "document_id", "chain_id"
    )


FLATTEN_CHAIN_TREES_SQL = statement(tree_nodes_sql(_LANDED_TREES))


def tree_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the current edges between creature ids from all landed trees, whether or not they were loaded."""
    edges_df = chain_edges(
        flatten_chain_trees(spark, data_dir), TableFolder(spark, data_dir).read(SPECIES)
    )
    return edges_df.select(*CHAINS.key, *CHAINS.values)


TREE_TO_EDGES_SQL = statement(
    f"SELECT * EXCLUDE (fetched_at) FROM ({tree_edges_sql(_LANDED_TREES)})"
)


def unresolved_chain_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names in landed trees that match no species and so break edges, with the likely species for each."""
    return unresolved_names(
        flatten_chain_trees(spark, data_dir), TableFolder(spark, data_dir).read(SPECIES)
    )


UNRESOLVED_CHAIN_NAMES_SQL = f"""
    WITH edges AS (FROM ({FLATTEN_CHAIN_TREES_SQL}) WHERE depth > 0),
    unknown AS (
        SELECT species_name, count(*) AS null_ends
        FROM (SELECT unnest([parent_name, species_name]) AS species_name FROM edges)
        ANTI JOIN creature_species USING (species_name)
        WHERE species_name IS NOT NULL GROUP BY ALL)
    SELECT unknown.species_name, null_ends,
           first(creature_id ORDER BY fetched_at DESC, creature_id DESC) AS likely_creature_id
    FROM unknown
    LEFT JOIN creature_species AS known ON lower(trim(known.species_name)) = lower(trim(unknown.species_name))
    GROUP BY ALL
"""


def _read_document_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).read(DOCUMENT_RESPONSES)
