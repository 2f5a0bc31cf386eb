"""Streaming queries run over a replay of the input tables. Each returns its final output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.plans.quality import count_rows_per_fetch
from bestiary.plans.silver import current
from bestiary.plans.type_chart import TypeChart
from bestiary.queries.sql_views import statement
from bestiary.sources.folder import TableFolder
from bestiary.sources.warehouse import Warehouse
from bestiary.streaming import ingest, monitors, upserts
from bestiary.streaming.feeds import replay
from bestiary.tables import (
    DETAIL_TABLES,
    DETAILS,
    DOCUMENT_RESPONSES,
    FETCH_HEALTH,
    INDEX,
    MOVE_SIGHTINGS,
    MOVES,
    QUADRUPLE_WEAKNESSES,
    RELATIONS,
    SPECIES,
    STATS,
    STATS_PIVOT,
    TYPES,
)


def stream_ingest_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream creature responses into five empty bronze tables and return the row counts per fetch."""
    folder = TableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    ingest.load_details(
        replay(folder, DOCUMENT_RESPONSES), warehouse
    ).awaitTermination()
    row_counts_df = count_rows_per_fetch(
        {table: warehouse.read(table) for table in DETAIL_TABLES}
    )
    columns = zip(
        DETAIL_TABLES,
        ("detail_rows", "type_rows", "stat_rows", "ability_rows", "move_rows"),
    )
    count_exprs = (
        f"sum(if(table_name = '{table.name}', row_count, 0)) AS {column}"
        for table, column in columns
    )
    return row_counts_df.groupBy("creature_id", "fetched_at").agg(
        *map(F.expr, count_exprs)
    )


STREAM_INGEST_DETAILS_SQL = statement("""
    SELECT (doc ->> 'id')::BIGINT AS creature_id, fetched_at, count(*) AS detail_rows,
           sum(len(json_extract(doc, '$.types[*]')))::BIGINT AS type_rows,
           sum(len(json_extract(doc, '$.stats[*]')))::BIGINT AS stat_rows,
           sum(len(json_extract(doc, '$.abilities[*]')))::BIGINT AS ability_rows,
           sum(len(json_extract(doc, '$.moves[*].version_group_details[*]')))::BIGINT AS move_rows
    FROM received_creatures GROUP BY ALL
""")


def stream_silver_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze rows into the silver species table as they arrive."""
    folder = TableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    upserts.follow_silver(
        replay(folder, SPECIES), warehouse, SPECIES
    ).awaitTermination()
    return warehouse.read(SPECIES.silver)


STREAM_SILVER_SPECIES_SQL = statement("FROM current_species")


def stream_silver_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain each creature's distinct moves with their first and last fetch timestamps."""
    folder = TableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    upserts.follow_move_sightings(replay(folder, MOVES), warehouse).awaitTermination()
    return warehouse.read(MOVE_SIGHTINGS)


STREAM_SILVER_MOVES_SQL = """
    SELECT creature_id, move_name, learn_method, level_learned_at,
           min(fetched_at) AS first_fetched_at, max(fetched_at) AS fetched_at
    FROM creature_moves GROUP BY ALL
"""


def stream_stats_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stats mart as stat rows arrive, recomputing the total when a newer value is received."""
    folder = TableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    species_df = current(folder, SPECIES, "species_name")
    upserts.start_stats_pivot_stream(
        replay(folder, STATS), warehouse, species_df
    ).awaitTermination()
    return warehouse.read(STATS_PIVOT)


STREAM_STATS_PIVOT_SQL = statement("FROM named_stats")


def stream_quadruple_weakness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the quadruple (4x) weaknesses table as type rows arrive."""
    folder = TableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    chart = TypeChart(current(folder, RELATIONS))
    upserts.start_quadruple_weaknesses_stream(
        replay(folder, TYPES), warehouse, chart
    ).awaitTermination()
    return warehouse.read(QUADRUPLE_WEAKNESSES)


STREAM_QUADRUPLE_WEAKNESS_SQL = statement(
    "SELECT creature_id, attacker FROM damage_taken WHERE multiplier = 4 AND creature_id IS NOT NULL"
)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update request, failure and byte counts per hour and resource kind as responses arrive."""
    folder = TableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    monitors.follow_fetch_health(
        replay(folder, DOCUMENT_RESPONSES), warehouse
    ).awaitTermination()
    return warehouse.read(FETCH_HEALTH)


STREAM_FETCH_HEALTH_SQL = """
    SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, resource_kind,
           count(*) AS response_count, count(*) FILTER (http_status = 200) AS ok_count,
           count(*) FILTER (http_status <> 200) AS error_count, count(*) FILTER (http_status IS NULL) AS timeout_count,
           coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
    FROM (SELECT DISTINCT * FROM document_responses) GROUP BY ALL
"""


def stream_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each creature's first index time and detail load lag from the index and details streams."""
    folder = TableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    monitors.follow_load_lag(
        replay(folder, INDEX), replay(folder, DETAILS), warehouse
    ).awaitTermination()
    return monitors.read_load_lag(warehouse)


STREAM_LOAD_LAG_SQL = """
    SELECT creature_id, first_indexed_at, first_loaded_at,
           (epoch_us(first_loaded_at) - epoch_us(first_indexed_at)) / 1e6 AS lag_seconds
    FROM (SELECT creature_id, min(fetched_at) AS first_indexed_at FROM creature_index GROUP BY ALL)
    LEFT JOIN (SELECT creature_id, min(fetched_at) AS first_loaded_at FROM creature_details GROUP BY ALL)
        USING (creature_id)
    WHERE creature_id IS NOT NULL
"""
