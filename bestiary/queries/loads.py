"""Bronze ingestion queries, run against the folder's history and landed responses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bestiary.queries.sandbox import RUN_TIME, create_sandbox_loader
from bestiary.queries.sql_views import (
    SPECIES_COLUMNS,
    with_appended_rows,
    shred_documents_sql,
    statement,
    tree_edges_sql,
)
from bestiary.queries.worklists import (
    PENDING_CHAINS_SQL,
    PENDING_DETAILS_SQL,
    PENDING_SPECIES_BATCHES_SQL,
)


def ingest_index(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Append the full creature listing to the index and return the appended rows."""
    return create_sandbox_loader(spark, data_dir, run_time).load_index()


INGEST_INDEX_SQL = statement("""
    SELECT try_cast(regexp_extract(item ->> 'url', '(^|/)([0-9]+)/[^/]*$', 2) AS BIGINT) AS creature_id,
           item ->> 'name' AS creature_name, item ->> 'url' AS url, (FROM load_run) AS fetched_at
    FROM (SELECT unnest(json_extract(doc, '$.results[*]')) AS item FROM index_pages)
""")


def ingest_details(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load creatures missing from any detail table into all five, and return a load summary per creature."""
    return create_sandbox_loader(spark, data_dir, run_time).load_details()


PENDING_DOCUMENTS_SQL = statement(f"""
    SELECT creature_id AS index_id, url, doc, (FROM load_run) AS fetched_at
    FROM ({PENDING_DETAILS_SQL}) JOIN url_documents USING (url)
""")
APPENDED_DETAILS_SQL = shred_documents_sql(f"({PENDING_DOCUMENTS_SQL})")
INGEST_DETAILS_SQL = f"""
    SELECT index_id, url, (doc ->> 'id')::BIGINT AS creature_id, (doc ->> 'height')::BIGINT AS height,
           (doc ->> 'weight')::BIGINT AS weight, (doc ->> 'base_experience')::BIGINT AS base_experience,
           len(json_extract(doc, '$.types[*]')) AS type_rows, len(json_extract(doc, '$.stats[*]')) AS stat_rows,
           len(json_extract(doc, '$.abilities[*]')) AS ability_rows,
           len(json_extract(doc, '$.moves[*].version_group_details[*]')) AS move_rows, fetched_at
    FROM ({PENDING_DOCUMENTS_SQL})
"""


def ingest_details_drain(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    batch_size: int | None = None,
) -> DataFrame:
    """Load pending creatures in batches and return those still pending, with the reason for each."""
    return create_sandbox_loader(spark, data_dir, run_time).drain_details(batch_size)


INGEST_DETAILS_DRAIN_SQL = statement(f"""
    SELECT creature_id, url,
           CASE WHEN url IN (SELECT url FROM url_documents) THEN 'incomplete'
                WHEN url IN (SELECT url FROM document_responses) THEN 'failed'
                ELSE 'no_response' END AS reason,
           missing_details::BIGINT + missing_types::BIGINT + missing_stats::BIGINT + missing_abilities::BIGINT
               + missing_moves::BIGINT AS missing_tables
    FROM ({with_appended_rows(APPENDED_DETAILS_SQL, PENDING_DETAILS_SQL)})
""")


def ingest_species(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load missing species for indexed creatures and return the appended rows."""
    return create_sandbox_loader(spark, data_dir, run_time).load_species()


INGEST_SPECIES_SQL = statement(f"""
    SELECT creature_id, {SPECIES_COLUMNS}, (FROM load_run) AS fetched_at
    FROM ({PENDING_SPECIES_BATCHES_SQL}) JOIN url_documents USING (url)
""")


def ingest_relations(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load damage relations for listed types that have none, and return the appended rows."""
    return create_sandbox_loader(spark, data_dir, run_time).load_relations()


INGEST_RELATIONS_SQL = statement("""
    WITH listed AS (
        SELECT item ->> 'name' AS source_type, max(item ->> 'url') AS url
        FROM (SELECT unnest(json_extract(doc, '$.results[*]')) AS item FROM type_pages) GROUP BY ALL
    ), fetched AS (
        SELECT source_type, doc -> 'damage_relations' AS lists FROM listed JOIN type_documents USING (url)
        WHERE source_type IS NOT NULL AND source_type NOT IN (SELECT source_type FROM type_relations)
    ), cells (source_type, item, multiplier) AS (
        SELECT source_type, unnest(json_extract(lists, '$.double_damage_to[*]')), 2.0 FROM fetched
        UNION ALL SELECT source_type, unnest(json_extract(lists, '$.half_damage_to[*]')), 0.5 FROM fetched
        UNION ALL SELECT source_type, unnest(json_extract(lists, '$.no_damage_to[*]')), 0.0 FROM fetched
    )
    SELECT *, (FROM load_run) AS fetched_at FROM (
        SELECT source_type, item ->> 'name' AS target_type, multiplier::DOUBLE AS damage_multiplier FROM cells
        UNION ALL SELECT source_type, 'none', 1.0 FROM fetched ANTI JOIN cells USING (source_type))
""")


def ingest_chains(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load chains that are referenced by a species but have no edges, and return the appended edges."""
    return create_sandbox_loader(spark, data_dir, run_time).load_chains()


INGEST_CHAINS_SQL = statement(
    tree_edges_sql(
        f"""(
        SELECT (doc ->> 'id')::BIGINT AS chain_id, doc FROM ({PENDING_CHAINS_SQL}) JOIN url_documents USING (url))"""
    )
)
