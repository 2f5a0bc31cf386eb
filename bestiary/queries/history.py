"""Change history and point-in-time queries over the catalogue."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from bestiary.plans import history
from bestiary.plans.silver import current
from bestiary.queries.sql_views import PIVOT_COLUMNS, shred_documents_sql, statement
from bestiary.sources.folder import TableFolder
from bestiary.tables import DOCUMENT_RESPONSES, INDEX, STATS

WEEK_ENDS = tuple(datetime(2025, 3, day, tzinfo=UTC) for day in (8, 15, 22, 29))


def stat_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stats history as SCD Type 2 versions with validity intervals, one per value change."""
    return history.stat_versions(TableFolder(spark, data_dir).read(STATS))


STAT_CHANGE_HISTORY_SQL = """
    WITH observed AS (
        FROM creature_stats QUALIFY row_number() OVER (
            PARTITION BY creature_id, stat_name, fetched_at
            ORDER BY base_stat DESC NULLS LAST, effort DESC NULLS LAST) = 1
    ), flagged AS (
        SELECT *, row_number() OVER w = 1 OR base_stat IS DISTINCT FROM lag(base_stat) OVER w
                  OR effort IS DISTINCT FROM lag(effort) OVER w AS changed
        FROM observed WINDOW w AS (PARTITION BY creature_id, stat_name ORDER BY fetched_at)
    ), numbered AS (
        SELECT *, count(*) FILTER (changed) OVER (PARTITION BY creature_id, stat_name ORDER BY fetched_at) AS version_no
        FROM flagged)
    SELECT creature_id, stat_name, version_no, base_stat, effort, min(fetched_at) AS valid_from,
           lead(min(fetched_at)) OVER (PARTITION BY creature_id, stat_name ORDER BY version_no) AS valid_to,
           count(*) AS observations
    FROM numbered GROUP BY creature_id, stat_name, version_no, base_stat, effort
"""


def stats_pivot_as_of(
    spark: SparkSession, data_dir: str, as_of_times: Sequence[datetime] = WEEK_ENDS
) -> DataFrame:
    """Return a point-in-time snapshot of the stats mart for each of `as_of_times`."""
    return history.stats_as_of(TableFolder(spark, data_dir).read(STATS), as_of_times)


STATS_PIVOT_AS_OF_SQL = " UNION ALL ".join(f"""
    SELECT TIMESTAMPTZ '{as_of}' AS as_of, creature_id, {PIVOT_COLUMNS}
    FROM (
        FROM creature_stats WHERE fetched_at <= TIMESTAMPTZ '{as_of}'
        QUALIFY row_number() OVER (
            PARTITION BY creature_id, stat_name ORDER BY fetched_at DESC, base_stat DESC NULLS LAST) = 1)
    GROUP BY creature_id""" for as_of in WEEK_ENDS)


def index_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creatures that were added, removed, renamed or given a new URL in each index run."""
    return history.index_changes(TableFolder(spark, data_dir).read(INDEX))


INDEX_RUN_CHANGES_SQL = """
    WITH steps AS (
        SELECT fetched_at AS later, lag(fetched_at) OVER (ORDER BY fetched_at) AS earlier
        FROM (SELECT DISTINCT fetched_at FROM creature_index) QUALIFY earlier IS NOT NULL
    ), listed AS (
        FROM creature_index WHERE creature_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY fetched_at, creature_id ORDER BY creature_name DESC NULLS LAST, url DESC NULLS LAST) = 1)
    SELECT later AS fetched_at, creature_id,
           CASE WHEN old.fetched_at IS NULL THEN 'added' WHEN new.fetched_at IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind,
           old.creature_name AS old_name, new.creature_name AS new_name, old.url AS old_url, new.url AS new_url
    FROM (FROM listed JOIN steps ON fetched_at = earlier) AS old
    FULL JOIN (FROM listed JOIN steps ON fetched_at = later) AS new USING (later, creature_id)
    WHERE change_kind <> 'changed' OR old_name IS DISTINCT FROM new_name OR old_url IS DISTINCT FROM new_url
"""


def landed_stat_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect upstream stat changes for already loaded creatures, which the loads never refetch."""
    folder = TableFolder(spark, data_dir)
    return history.landed_stat_changes(
        folder.read(DOCUMENT_RESPONSES), current(folder, STATS, "base_stat")
    )


LANDED_STAT_CHANGES_SQL = statement(f"""
    WITH newest AS (
        SELECT *, (doc ->> 'id')::BIGINT AS id FROM received_creatures
        WHERE id IN (SELECT creature_id FROM creature_stats)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC) = 1
    ), landed AS (
        SELECT creature_id, stat_name, max(base_stat) AS landed_value, true AS is_landed
        FROM ({shred_documents_sql("newest")["creature_stats"]}) GROUP BY ALL
    ), stored AS (
        SELECT creature_id, stat_name, base_stat AS stored_value, true AS is_stored
        FROM current_stats WHERE creature_id IN (SELECT id FROM newest))
    SELECT creature_id, stat_name,
           CASE WHEN is_stored IS NULL THEN 'added' WHEN is_landed IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind,
           stored_value, landed_value
    FROM landed FULL JOIN stored USING (creature_id, stat_name)
    WHERE stat_name IS NOT NULL AND (change_kind <> 'changed' OR stored_value IS DISTINCT FROM landed_value)
""")
