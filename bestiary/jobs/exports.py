"""Export the current state for consumers outside the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.plans.marts import join_creature_attributes
from bestiary.sources.json_lines import read_json_lines, write_json_lines
from bestiary.sources.warehouse import Warehouse


def export_path(warehouse: Warehouse) -> str:
    """Return the export folder. It is inside the warehouse, so overwriting it cannot delete unrelated files."""
    return f"{warehouse.location}/exports/creatures"


def export_creatures(
    warehouse: Warehouse, species: DataFrame, types: DataFrame, stats: DataFrame
) -> None:
    """Overwrite the export with one JSON line per species, nesting its current types and stats.

    Array elements are sorted by name and null fields are included, so the output is deterministic.
    """
    nested_types = _collect_sorted_structs(types, "types", "type_name AS name, slot")
    nested_stats = _collect_sorted_structs(
        stats, "stats", "stat_name AS name, base_stat, effort"
    )
    document = F.expr(
        "struct(creature_id AS id, species_name AS name, generation,"
        " coalesce(types, array()) AS types, coalesce(stats, array()) AS stats)"
    )
    json_text = F.to_json(document, {"ignoreNullFields": "false"})
    lines = join_creature_attributes(species, nested_types, nested_stats).select(
        json_text.alias("text")
    )
    write_json_lines(lines, "text", export_path(warehouse), "overwrite")


def read_export(warehouse: Warehouse) -> DataFrame:
    """Return (creature_id, document, type_count, stat_count) for each exported document."""
    fields_ddl = (
        "id bigint, types array<struct<name string>>, stats array<struct<name string>>"
    )
    return read_json_lines(
        warehouse.spark, export_path(warehouse), fields_ddl
    ).selectExpr(
        "doc.id AS creature_id",
        "body AS document",
        "bigint(array_size(doc.types)) AS type_count",
        "bigint(array_size(doc.stats)) AS stat_count",
    )


def _collect_sorted_structs(df: DataFrame, alias: str, fields_sql: str) -> DataFrame:
    return df.groupBy("creature_id").agg(
        F.expr(f"sort_array(collect_list(struct({fields_sql}))) AS {alias}")
    )
