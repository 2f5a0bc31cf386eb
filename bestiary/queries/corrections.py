"""Incremental layer updates, propagation of upstream changes, and rollback of bad loads."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.times import instant
from bestiary.jobs import corrections
from bestiary.jobs.incremental import update_layers
from bestiary.jobs.layers import import_history, rebuild_gold, rebuild_silver
from bestiary.operators.joins import union_all
from bestiary.plans.differences import CHANGED_FLAGS, row_changes
from bestiary.plans.quality import mart_totals
from bestiary.plans.silver import get_current_rows
from bestiary.queries import gold
from bestiary.queries.sandbox import (
    RUN_TIME,
    create_sandbox_loader,
    create_sandbox_warehouse,
)
from bestiary.queries.sql_views import (
    with_appended_rows,
    shred_documents_sql,
    statement,
)
from bestiary.sources.folder import TableFolder
from bestiary.sources.warehouse import Warehouse
from bestiary.tables import (
    DOCUMENT_RESPONSES,
    GOLD_TABLES,
    RELATIONS,
    SILVER_TABLES,
    TYPES,
    VERSIONED_TABLES,
    WEAKNESS_MATRIX,
    Table,
)

_DERIVED_TABLES = (*SILVER_TABLES, *GOLD_TABLES)
_CONTENT_SQL = {
    **{
        table.label: statement(f"FROM {table.label.replace('silver', 'current')}")
        for table in SILVER_TABLES
    },
    "gold_weakness_matrix": gold.GOLD_WEAKNESS_MATRIX_SQL,
    "gold_complete": gold.GOLD_COMPLETE_SQL,
    "gold_evolution": gold.GOLD_EVOLUTION_SQL,
    "gold_stats_pivot": gold.GOLD_STATS_PIVOT_SQL,
}


def _content_sql(table: Table, condition: str = "true") -> str:
    """Return SQL that builds a silver table or mart from the history rows matching `condition`."""
    filter_ctes = ", ".join(
        f"some_{src.name} AS (FROM {src.name} WHERE {condition})"
        for src in VERSIONED_TABLES
    )
    alias_ctes = ", ".join(
        f"{src.name} AS (FROM some_{src.name})" for src in VERSIONED_TABLES
    )
    return f"WITH {filter_ctes} FROM (WITH {alias_ctes} FROM ({_CONTENT_SQL[table.label]}))"


def warehouse_incremental_update(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2025, 3, 26, tzinfo=UTC),
) -> DataFrame:
    """Build silver and gold from the history before `since`, then update them incrementally.

    Returns the number of rows added and removed per table.
    """
    warehouse = create_sandbox_warehouse(spark, data_dir)

    def write_silver_baseline(table: Table) -> None:
        baseline_df = warehouse.read(table).filter(F.col("fetched_at") < instant(since))
        warehouse.replace(table.silver, get_current_rows(baseline_df, table))

    warehouse.run_together(
        partial(write_silver_baseline, table) for table in VERSIONED_TABLES
    )
    rebuild_gold(warehouse)
    before_dfs = {table: warehouse.read(table) for table in _DERIVED_TABLES}
    update_layers(warehouse, since)

    sum_exprs = [
        f"coalesce(sum(rows_{name}), 0) AS rows_{name}"
        for name in ("before", "after", "added", "removed")
    ]
    report_df = union_all(
        row_changes(before_df, warehouse.read(table)).selectExpr(
            f"'{table.label}' AS table_name", *sum_exprs
        )
        for table, before_df in before_dfs.items()
    )
    totals_df = mart_totals({mart: warehouse.read(mart) for mart in GOLD_TABLES})
    return report_df.join(
        totals_df.selectExpr("mart AS table_name", "control_total"),
        "table_name",
        "left",
    )


WAREHOUSE_INCREMENTAL_UPDATE_SQL = "SELECT report.*, control_total FROM ({}) AS report LEFT JOIN ({}) ON {}".format(
    " UNION ALL ".join(
        f"""(
        WITH earlier AS ({_content_sql(table, "fetched_at < TIMESTAMPTZ '2025-03-26 00:00:00+00'")}),
        later AS ({_content_sql(table)})
        SELECT '{table.label}' AS table_name,
               (SELECT count(*) FROM earlier) AS rows_before, (SELECT count(*) FROM later) AS rows_after,
               (SELECT count(*) FROM (FROM later EXCEPT ALL FROM earlier)) AS rows_added,
               (SELECT count(*) FROM (FROM earlier EXCEPT ALL FROM later)) AS rows_removed)"""
        for table in _DERIVED_TABLES
    ),
    gold.GOLD_REFRESH_SQL,
    "mart = table_name",
)


def refresh_changed_details(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Append landed documents for loaded creatures that changed since their last fetch, and return the changes."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    return corrections.refresh_changed_details(
        warehouse, warehouse.history.read(DOCUMENT_RESPONSES), run_time
    )


def _comparison_join_sql(table: Table) -> str:
    columns = [
        name
        for name in table.columns
        if name not in ("creature_id", "raw_json", "fetched_at")
    ]
    items_expr = f"list_sort(list(DISTINCT to_json(struct_pack({', '.join(columns)}))::VARCHAR)) AS items"
    return f"""
        JOIN (
            SELECT creature_id,
                   offered.items IS NOT NULL AND offered.items <> last_fetch.items AS {CHANGED_FLAGS[table]},
                   coalesce(row_count, 0) AS {table.name}_rows
            FROM (
                SELECT creature_id, {items_expr}
                FROM (FROM {table.name} QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY creature_id))
                GROUP BY creature_id) AS last_fetch
            LEFT JOIN (
                SELECT creature_id, {items_expr}, count(*) AS row_count FROM ({shred_documents_sql("newest")[table.name]})
                GROUP BY creature_id) AS offered USING (creature_id)
        ) USING (creature_id)"""


REFRESH_CHANGED_DETAILS_SQL = statement(f"""
    WITH newest AS (
        SELECT response_id, doc, fetched_at FROM received_creatures
        QUALIFY row_number() OVER (PARTITION BY (doc ->> 'id')::BIGINT ORDER BY fetched_at DESC, response_id DESC) = 1)
    SELECT creature_id, response_id, {", ".join(CHANGED_FLAGS.values())},
           creature_types_rows AS type_rows, creature_stats_rows AS stat_rows, creature_abilities_rows AS ability_rows,
           creature_moves_rows AS move_rows, (FROM load_run) AS fetched_at
    FROM (SELECT (doc ->> 'id')::BIGINT AS creature_id, response_id FROM newest)
    {"".join(map(_comparison_join_sql, CHANGED_FLAGS))}
    WHERE {" OR ".join(CHANGED_FLAGS.values())}
""")


def propagate_type_changes(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Propagate relation changes for loaded types to the weakness mart and return the changed matchups."""
    loader = create_sandbox_loader(spark, data_dir, run_time)
    rebuild_silver(loader.warehouse, [RELATIONS, TYPES])
    rebuild_gold(loader.warehouse, [WEAKNESS_MATRIX])
    return corrections.propagate_type_changes(loader)


_CHANGED_RELATIONS_SQL = statement("""
    WITH listed AS (
        SELECT item ->> 'name' AS source_type, max(item ->> 'url') AS url
        FROM (SELECT unnest(json_extract(doc, '$.results[*]')) AS item FROM type_pages) GROUP BY ALL
    ), fetched AS (
        SELECT source_type, doc -> 'damage_relations' AS lists FROM listed JOIN type_documents USING (url)
        WHERE source_type IN (SELECT source_type FROM type_relations)
    ), cells (source_type, item, multiplier) AS (
        SELECT source_type, unnest(json_extract(lists, '$.double_damage_to[*]')), 2.0 FROM fetched
        UNION ALL SELECT source_type, unnest(json_extract(lists, '$.half_damage_to[*]')), 0.5 FROM fetched
        UNION ALL SELECT source_type, unnest(json_extract(lists, '$.no_damage_to[*]')), 0.0 FROM fetched
    ), landed AS (
        SELECT source_type, item ->> 'name' AS target_type, max(multiplier)::DOUBLE AS multiplier
        FROM cells GROUP BY ALL
    )
    SELECT source_type, target_type, coalesce(multiplier, 1), (FROM load_run)
    FROM landed
    FULL JOIN (FROM current_relations SEMI JOIN fetched USING (source_type)) USING (source_type, target_type)
    WHERE target_type IS NOT NULL AND coalesce(multiplier, 1) <> coalesce(damage_multiplier, 1)
""")
PROPAGATE_TYPE_CHANGES_SQL = f"""
    SELECT earlier.creature_id, earlier.attacker,
           earlier.final_damage_multiplier AS old_multiplier, later.final_damage_multiplier AS new_multiplier
    FROM ({gold.GOLD_WEAKNESS_MATRIX_SQL}) AS earlier
    JOIN ({with_appended_rows({"type_relations": _CHANGED_RELATIONS_SQL}, gold.GOLD_WEAKNESS_MATRIX_SQL)}) AS later
        ON later.creature_id IS NOT DISTINCT FROM earlier.creature_id AND later.attacker = earlier.attacker
    WHERE old_multiplier <> new_multiplier
"""


def rollback_load_runs(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 20, tzinfo=UTC),
    end: datetime = datetime(2025, 3, 22, 12, tzinfo=UTC),
) -> DataFrame:
    """Build all layers, then roll back the loads between `start` and `end`.

    Returns the number of rows added and removed per table and creature.
    """
    warehouse = Warehouse.scratch(spark)
    import_history(warehouse, TableFolder(spark, data_dir))
    rebuild_silver(warehouse)
    rebuild_gold(warehouse)
    before_dfs = {table: warehouse.read(table) for table in _DERIVED_TABLES}
    corrections.roll_back(warehouse, start, end)

    def diff_table(table: Table) -> DataFrame:
        id_expr = (
            "creature_id"
            if "creature_id" in table.columns
            else "bigint(NULL) AS creature_id"
        )
        changed_df = row_changes(before_dfs[table], warehouse.read(table)).filter(
            "rows_before <> rows_after"
        )
        return changed_df.selectExpr(
            f"'{table.label}' AS table_name", id_expr, "rows_added", "rows_removed"
        )

    by_creature = union_all(map(diff_table, _DERIVED_TABLES)).groupBy(
        "table_name", "creature_id"
    )
    return by_creature.agg(
        F.expr("sum(rows_added) AS rows_added"),
        F.expr("sum(rows_removed) AS rows_removed"),
    )


_OUTSIDE_PERIOD_FILTER = "fetched_at < TIMESTAMPTZ '2025-03-20 00:00:00+00' OR fetched_at >= TIMESTAMPTZ '2025-03-22 12:00:00+00'"
ROLLBACK_LOAD_RUNS_SQL = " UNION ALL ".join(f"""(
    WITH earlier AS ({_content_sql(table)}), later AS ({_content_sql(table, _OUTSIDE_PERIOD_FILTER)})
    SELECT '{table.label}' AS table_name,
           {"creature_id" if "creature_id" in table.columns else "NULL::BIGINT"} AS creature_id,
           count(*) FILTER (gained) AS rows_added, count(*) FILTER (NOT gained) AS rows_removed
    FROM (
        SELECT *, true AS gained FROM (FROM later EXCEPT ALL FROM earlier)
        UNION ALL SELECT *, false FROM (FROM earlier EXCEPT ALL FROM later))
    GROUP BY 1, 2)""" for table in _DERIVED_TABLES)
