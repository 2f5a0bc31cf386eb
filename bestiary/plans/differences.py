"""Change detection between landed documents and stored rows, and between two snapshots of a table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.operators.joins import semi_join, union_all
from bestiary.operators.latest import latest_per_key
from bestiary.plans import documents
from bestiary.plans.responses import RECENCY_COLUMNS, parse_usable
from bestiary.tables import ABILITIES, DETAILS, MOVES, RELATIONS, STATS, TYPES, Table

CHANGED_FLAGS = {
    DETAILS: "details_changed",
    TYPES: "types_changed",
    STATS: "stats_changed",
    ABILITIES: "abilities_changed",
    MOVES: "moves_changed",
}


def latest_creature_documents(responses: DataFrame) -> DataFrame:
    """Return the latest usable (response_id, body, doc) per creature, keyed by the id in the body, not the URL."""
    parsed = parse_usable(responses, "creature", "id bigint").selectExpr(
        "doc.id AS creature_id", *RECENCY_COLUMNS, "body"
    )
    latest = latest_per_key(
        parsed.filter("creature_id IS NOT NULL"),
        ["creature_id"],
        [*RECENCY_COLUMNS, "body"],
    )
    return documents.parse_documents(
        latest.select("response_id", "body"), documents.creature_fields(*CHANGED_FLAGS)
    )


def changed_creatures(
    creatures: DataFrame, history: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return `creature_id` and a change flag per table for changed creatures present in every `history` table.

    A table is flagged if the document produces rows for it and they differ, as a set, from the creature's
    latest stored fetch. Both steps are aggregations, so creatures with many fetches are reduced map-side.
    """

    def detect_changes(table: Table, stored: DataFrame) -> DataFrame:
        compare_cols = [
            name for name in table.columns if name not in ("raw_json", "fetched_at")
        ]
        landed = documents.flatten_creatures(creatures, table).selectExpr(
            *compare_cols, "timestamp(NULL) AS fetched_at"
        )
        grouped = (
            semi_join(stored.select(*compare_cols, "fetched_at"), ids)
            .unionByName(landed)
            .groupBy(*compare_cols)
        )
        row_status = grouped.agg(
            F.expr("max(fetched_at) AS last_seen"),
            F.expr("bool_or(fetched_at IS NULL) AS offered"),
        )
        has_added = "bool_or(last_seen IS NULL) OR min(if(offered, last_seen, NULL)) < max(last_seen)"
        has_removed = "max(if(offered, NULL, last_seen)) <=> max(last_seen)"
        creature_status = row_status.groupBy("creature_id").agg(
            F.expr("count(last_seen) > 0 AS loaded"),
            F.expr(f"bool_or(offered) AND ({has_added} OR {has_removed}) AS changed"),
        )
        return creature_status.filter("loaded").selectExpr(
            "creature_id", f"'{CHANGED_FLAGS[table]}' AS flag", "changed"
        )

    ids = creatures.selectExpr("doc.id AS creature_id")
    flag_names = [CHANGED_FLAGS[table] for table in history]
    flags = (
        F.expr(f"bool_or(changed AND flag = '{name}') AS {name}") for name in flag_names
    )
    by_creature = union_all(
        detect_changes(table, stored) for table, stored in history.items()
    ).groupBy("creature_id")
    flagged = by_creature.agg(*flags, F.expr("count(*) AS tables"))
    return flagged.filter(
        f"tables = {len(history)} AND ({' OR '.join(flag_names)})"
    ).drop("tables")


def changed_relations(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the (source_type, target_type, damage_multiplier) rows that changed for the `landed` source types.

    A missing relation defaults to 1 on either side, so a removed relation is returned as 1. If a target has
    several landed multipliers, the maximum is used. Landed placeholders and null targets are ignored.
    """
    valid = landed.filter(
        f"target_type IS NOT NULL AND damage_multiplier <> {documents.PLACEHOLDER_MULTIPLIER}D"
    )
    existing = semi_join(stored, landed.select("source_type")).selectExpr(
        *RELATIONS.key, "damage_multiplier AS old"
    )
    combined = existing.unionByName(
        valid.selectExpr(*RELATIONS.key, "damage_multiplier AS new"),
        allowMissingColumns=True,
    )
    compared = combined.groupBy(*RELATIONS.key).agg(
        F.expr("coalesce(max(new), 1D) AS damage_multiplier"),
        F.expr("coalesce(max(old), 1D) AS old"),
    )
    return compared.filter("damage_multiplier <> old").drop("old")


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row of two snapshots with `rows_before`, `rows_after`, `rows_added` and `rows_removed`."""
    combined = before.selectExpr("*", "true AS is_old").unionByName(
        after.selectExpr("*", "false AS is_old")
    )
    counts = F.expr("count_if(is_old) AS rows_before"), F.expr(
        "count_if(NOT is_old) AS rows_after"
    )
    return (
        combined.groupBy(*before.columns)
        .agg(*counts)
        .selectExpr(
            "*",
            "greatest(rows_after - rows_before, 0) AS rows_added",
            "greatest(rows_before - rows_after, 0) AS rows_removed",
        )
    )
