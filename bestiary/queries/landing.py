"""Queries that land API responses and quarantine the unusable ones."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.jobs import landing
from bestiary.plans.worklists import get_latest_urls
from bestiary.queries.sql_views import statement
from bestiary.queries.worklists import pending_details
from bestiary.sources.api import Api, LiveApi, RecordedApi
from bestiary.sources.folder import TableFolder
from bestiary.sources.warehouse import Warehouse
from bestiary.tables import ANSWERS, INDEX, QUARANTINE, RESPONSE_TABLES


def fetch_documents(
    spark: SparkSession, data_dir: str, api: Api | None = None
) -> DataFrame:
    """Land one response per indexed creature, using the folder's recorded responses by default."""
    folder = TableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    landing.land_creature_responses(
        warehouse, api or RecordedApi(folder), get_latest_urls(folder.read(INDEX))
    )
    return warehouse.read(ANSWERS).drop("received_at")


FETCH_DOCUMENTS_SQL = statement("""
    SELECT creature_id, url, response_id, http_status, body, coalesce(usable, false) AS usable
    FROM current_index
    LEFT JOIN (
        SELECT * FROM (
            SELECT *, response_id IN (SELECT response_id FROM usable_document_responses) AS usable
            FROM document_responses)
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY usable DESC, received_at DESC, response_id DESC) = 1
    ) USING (url)
""")


def fetch_documents_live(
    spark: SparkSession, data_dir: str, api: Api | None = None
) -> DataFrame:
    """Fetch every pending creature over HTTP from the executors, and land the response status and body.

    If the API is unreachable, every creature is landed with a null status.
    """
    warehouse = Warehouse.scratch(spark)
    landing.land_creature_responses(
        warehouse, api or LiveApi(spark), pending_details(spark, data_dir)
    )
    return warehouse.read(ANSWERS).select(
        "creature_id", "url", "http_status", "body", "usable"
    )


def quarantine_responses(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine all unusable landed responses and return each with its reject reason."""
    folder = TableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    landing.quarantine(
        warehouse, {table: folder.read(table) for table in RESPONSE_TABLES}, strict
    )
    return warehouse.read(QUARANTINE).select(
        "table_name", "response_id", "url", "http_status", "reason", "recovered"
    )


QUARANTINE_RESPONSES_SQL = statement(
    " UNION ALL ".join(
        rf"""
        SELECT DISTINCT '{table.name}' AS table_name, response_id, url, http_status,
               CASE WHEN http_status IS NULL THEN 'no_answer'
                    WHEN http_status <> 200 THEN 'http_error'
                    WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty_body'
                    ELSE 'bad_document' END AS reason,
               url IN (SELECT url FROM usable_{table.name}) AS recovered
        FROM {table.name} ANTI JOIN usable_{table.name} USING (response_id)"""
        for table in RESPONSE_TABLES
    )
)
