"""Table maintenance without a full rebuild: upserts, repairs, compaction and export."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.times import instant
from bestiary.jobs import exports, maintenance
from bestiary.jobs.incremental import merge_into_silver, update_complete
from bestiary.jobs.layers import MARTS, rebuild_silver
from bestiary.operators.joins import join_on_values
from bestiary.plans.history import count_rows_and_fetches
from bestiary.plans.silver import current, get_current_rows, get_mart_input
from bestiary.queries.loads import INGEST_SPECIES_SQL
from bestiary.queries.sandbox import (
    RUN_TIME,
    create_sandbox_loader,
    create_sandbox_warehouse,
)
from bestiary.queries.sql_views import with_appended_rows, statement, tree_edges_sql
from bestiary.sources.folder import TableFolder
from bestiary.sources.scratch import materialize
from bestiary.sources.warehouse import Warehouse
from bestiary.tables import CHAINS, COMPLETE, MOVES, SPECIES, STATS, TYPES


def silver_stats_merge(
    spark: SparkSession,
    data_dir: str,
    late_from: datetime = datetime(2025, 3, 15, tzinfo=UTC),
    late_until: datetime = datetime(2025, 3, 22, tzinfo=UTC),
) -> DataFrame:
    """Write silver stats as of `late_from`, then merge the newest rows followed by the late-arriving ones.

    Returns the final table, with an `outcome` column comparing each key to the initial snapshot.
    """
    history = TableFolder(spark, data_dir).read(STATS)
    warehouse = Warehouse.scratch(spark)
    is_early = F.col("fetched_at") < instant(late_from)
    is_recent = F.col("fetched_at") >= instant(late_until)
    initial_snapshot = materialize(get_current_rows(history.filter(is_early), STATS))
    warehouse.replace(STATS.silver, initial_snapshot)
    merge_into_silver(warehouse, STATS, history.filter(is_recent))
    merge_into_silver(warehouse, STATS, history.filter(~is_early & ~is_recent))

    baseline = initial_snapshot.selectExpr(
        *STATS.key, "struct(base_stat, effort) AS old_values", "fetched_at AS old_time"
    )
    outcome_expr = """
        CASE WHEN old_time IS NULL THEN 'inserted'
             WHEN NOT (old_values <=> struct(base_stat, effort)) THEN 'updated'
             WHEN old_time <> fetched_at THEN 'refreshed'
             ELSE 'untouched' END AS outcome"""
    return join_on_values(
        warehouse.read(STATS.silver), baseline, STATS.key, "left"
    ).selectExpr(*STATS.columns, outcome_expr)


SILVER_STATS_MERGE_SQL = statement(f"""
    WITH early AS (FROM creature_stats WHERE fetched_at < TIMESTAMPTZ '2025-03-15 00:00:00+00'),
    first_stored AS (WITH creature_stats AS (FROM early) FROM ({statement("FROM current_stats")}))
    SELECT final.*,
           CASE WHEN first.fetched_at IS NULL THEN 'inserted'
                WHEN first.base_stat IS DISTINCT FROM final.base_stat OR first.effort IS DISTINCT FROM final.effort
                    THEN 'updated'
                WHEN first.fetched_at <> final.fetched_at THEN 'refreshed'
                ELSE 'untouched' END AS outcome
    FROM current_stats AS final
    LEFT JOIN first_stored AS first
        ON first.creature_id IS NOT DISTINCT FROM final.creature_id
        AND first.stat_name IS NOT DISTINCT FROM final.stat_name
""")


def gold_complete_incremental(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2025, 3, 26, tzinfo=UTC),
) -> DataFrame:
    """Build the wide mart from rows before `since`, then upsert creatures fetched from then on, flagged `touched`."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    is_before_cutoff = F.col("fetched_at") < instant(since)
    warehouse.replace(
        COMPLETE,
        MARTS[COMPLETE](
            lambda table: get_mart_input(
                warehouse.read(table).filter(is_before_cutoff), table
            )
        ),
    )
    upserted_ids = update_complete(warehouse, since).withColumn("touched", F.lit(True))
    return (
        warehouse.read(COMPLETE)
        .join(upserted_ids, "creature_id", "left")
        .fillna({"touched": False})
    )


GOLD_COMPLETE_INCREMENTAL_SQL = statement("""
    WITH sightings AS (
        SELECT creature_id, fetched_at FROM creature_species
        UNION ALL SELECT creature_id, fetched_at FROM creature_details
        UNION ALL SELECT creature_id, fetched_at FROM creature_stats
        UNION ALL SELECT creature_id, fetched_at FROM creature_types)
    SELECT *, EXISTS (
        FROM sightings WHERE creature_id = wide.creature_id AND fetched_at >= TIMESTAMPTZ '2025-03-26 00:00:00+00'
    ) AS touched
    FROM wide_species AS wide
""")


def bronze_moves_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate rows and redundant fetches from the moves history; return before/after counts per creature."""
    moves = TableFolder(spark, data_dir).read(MOVES)
    warehouse = Warehouse.scratch(spark)
    maintenance.compact_moves(warehouse, moves)
    counts_before = count_rows_and_fetches(moves).toDF(
        "creature_id", "rows_before", "fetches_before"
    )
    counts_after = count_rows_and_fetches(warehouse.read(MOVES)).toDF(
        "creature_id", "rows_after", "fetches_after"
    )
    counts = join_on_values(counts_before, counts_after, ["creature_id"])
    return counts.select(
        "creature_id", "rows_before", "rows_after", "fetches_before", "fetches_after"
    )


BRONZE_MOVES_COMPACTION_SQL = """
    WITH fetches AS (
        SELECT creature_id, fetched_at, count(*) AS row_count,
               list_sort(list(DISTINCT to_json([move_name, learn_method, level_learned_at::VARCHAR])::VARCHAR)) AS items
        FROM creature_moves GROUP BY ALL
    ), compared AS (
        SELECT *, items IS DISTINCT FROM lag(items) OVER w OR items IS DISTINCT FROM lead(items) OVER w AS kept
        FROM fetches WINDOW w AS (PARTITION BY creature_id ORDER BY fetched_at))
    SELECT creature_id, sum(row_count)::BIGINT AS rows_before, (sum(len(items)) FILTER (kept))::BIGINT AS rows_after,
           count(*) AS fetches_before, count(*) FILTER (kept) AS fetches_after
    FROM compared GROUP BY ALL
"""


def replay_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay raw documents to backfill rows missed by failed loads; return the restored row count per fetch."""
    return maintenance.replay_raw_documents(create_sandbox_warehouse(spark, data_dir))


REPLAY_RAW_DOCUMENTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, creature_id, fetched_at,
           len(json_extract(CASE WHEN json_valid(doc) THEN doc END, '{json_path}')) AS restored_rows
    FROM (SELECT creature_id, fetched_at, max(raw_json) AS doc FROM creature_details GROUP BY ALL)
    ANTI JOIN {table} USING (creature_id, fetched_at)
    WHERE creature_id IS NOT NULL AND restored_rows > 0"""
    for table, json_path in {
        "creature_types": "$.types[*]",
        "creature_stats": "$.stats[*]",
        "creature_abilities": "$.abilities[*]",
        "creature_moves": "$.moves[*].version_group_details[*]",
    }.items()
)


def repair_chain_ends(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Reload chains with null endpoints after loading their species, and return the new edges."""
    loader = create_sandbox_loader(spark, data_dir, run_time)
    rebuild_silver(loader.warehouse, [CHAINS])
    return maintenance.repair_chain_endpoints(loader)


REPAIR_CHAIN_ENDS_SQL = with_appended_rows(
    {"creature_species": INGEST_SPECIES_SQL},
    statement(
        tree_edges_sql(
            """(
            SELECT chain_id, doc
            FROM (SELECT DISTINCT chain_id FROM evolution_chains WHERE from_creature IS NULL OR to_creature IS NULL)
            JOIN url_documents ON url = 'https://api.example.test/evolution-chain/' || chain_id || '/')"""
        )
    ),
)


def export_creature_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one nested JSON document per species and return the contents of the exported files."""
    folder = TableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    exports.export_creatures(
        warehouse,
        current(folder, SPECIES),
        current(folder, TYPES),
        current(folder, STATS),
    )
    return exports.read_export(warehouse)


EXPORT_CREATURE_DOCUMENTS_SQL = statement("""
    WITH type_lists AS (
        SELECT creature_id, list({name: type_name, slot: slot} ORDER BY type_name NULLS FIRST) AS types
        FROM current_types GROUP BY ALL
    ), stat_lists AS (
        SELECT creature_id,
               list({name: stat_name, base_stat: base_stat, effort: effort} ORDER BY stat_name NULLS FIRST) AS stats
        FROM current_stats GROUP BY ALL)
    SELECT creature_id,
           to_json({id: creature_id, name: species_name, generation: generation,
                    types: coalesce(types, []), stats: coalesce(stats, [])})::VARCHAR AS document,
           coalesce(len(types), 0) AS type_count, coalesce(len(stats), 0) AS stat_count
    FROM current_species LEFT JOIN type_lists USING (creature_id) LEFT JOIN stat_lists USING (creature_id)
""")
