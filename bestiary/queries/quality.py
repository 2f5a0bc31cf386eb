"""Data quality checks for the silver layer."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.plans import quality
from bestiary.plans.silver import current
from bestiary.queries.sql_views import statement
from bestiary.sources.folder import TableFolder
from bestiary.sources.warehouse import Warehouse
from bestiary.tables import (
    ABILITIES,
    CHILD_TABLES,
    DETAILS,
    RELATIONS,
    SPECIES,
    STATS,
    TYPES,
    VIOLATIONS,
)


def stale_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find types, stats, abilities and moves that remain in silver but are missing from the latest fetch."""
    folder = TableFolder(spark, data_dir)
    return quality.find_stale_items(
        {table: folder.read(table) for table in CHILD_TABLES}
    )


STALE_SILVER_ROWS_SQL = " UNION ALL ".join(f"""(
    SELECT '{table.name}' AS table_name, creature_id, {table.key[1]} AS item_name, max(fetched_at) AS last_seen_at,
           max(max(fetched_at)) OVER (PARTITION BY creature_id) AS latest_fetch_at
    FROM {table.name} WHERE creature_id IS NOT NULL GROUP BY creature_id, item_name
    QUALIFY last_seen_at < latest_fetch_at)""" for table in CHILD_TABLES)


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting latest versions, where a tie-breaker determines the current row."""
    folder = TableFolder(spark, data_dir)
    tables = (DETAILS, SPECIES, TYPES, STATS, ABILITIES)
    return quality.version_conflicts({table: folder.read(table) for table in tables})


VERSION_CONFLICTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, creature_id, {item_expr} AS item_name, fetched_at, count(*) AS version_count
    FROM (SELECT DISTINCT * FROM {table} QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY creature_id, {item_expr}))
    GROUP BY ALL HAVING count(*) > 1"""
    for table, item_expr in {
        "creature_details": "NULL::VARCHAR",
        "creature_species": "NULL::VARCHAR",
        "creature_types": "type_name",
        "creature_stats": "stat_name",
        "creature_abilities": "ability_name",
    }.items()
)


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run cross-table checks on the current rows, then write and return each creature's rule violations."""
    folder = TableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    violations = quality.find_violations(
        current(folder, SPECIES, "species_name"),
        folder.read(DETAILS),
        current(folder, STATS, "base_stat"),
        current(folder, TYPES),
        folder.read(RELATIONS),
    )
    warehouse.replace(VIOLATIONS, violations)
    return warehouse.read(VIOLATIONS)


SILVER_QUALITY_REPORT_SQL = statement("""
    SELECT * FROM (
        SELECT 'no_species' AS rule_name, creature_id FROM current_details ANTI JOIN current_species USING (creature_id)
        UNION SELECT 'no_details', creature_id FROM current_species ANTI JOIN current_details USING (creature_id)
        UNION SELECT 'missing_stat', creature_id FROM current_details LEFT JOIN pivoted_stats USING (creature_id)
            WHERE list_count([hp, attack, defense, special_attack, special_defense, speed]) < 6
        UNION SELECT 'slot_clash', creature_id FROM current_types
            GROUP BY creature_id HAVING count(slot) > count(DISTINCT slot)
        UNION SELECT 'unknown_type', creature_id FROM current_types ANTI JOIN type_relations ON source_type = type_name
        UNION (SELECT 'shared_name', creature_id FROM current_species
            QUALIFY count(species_name) OVER (PARTITION BY species_name) > 1))
    WHERE creature_id IS NOT NULL
""")
