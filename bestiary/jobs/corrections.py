"""Propagate upstream changes and roll back bad loads across the layers. Each job is safe to rerun."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.functions.times import instant
from bestiary.jobs.incremental import (
    merge_into_silver,
    rebuild_daily_sketches,
    update_marts,
    upsert_from_silver,
    filter_non_empty,
)
from bestiary.jobs.ingest import Loader
from bestiary.jobs.layers import filter_active_history, stored_silver
from bestiary.operators.joins import join_on_values, semi_join
from bestiary.plans import differences, documents
from bestiary.plans.silver import get_current_rows
from bestiary.sources.scratch import materialize, temporary_results
from bestiary.sources.warehouse import Warehouse
from bestiary.tables import (
    BRONZE_TABLES,
    CHAIN_RELOADS,
    CHAINS,
    DETAIL_TABLES,
    MOVE_SKETCHES,
    MOVES,
    RELATIONS,
    TYPES,
    VERSIONED_TABLES,
    WEAKNESS_MATRIX,
    Table,
)


def refresh_changed_details(
    warehouse: Warehouse, responses: DataFrame, run_time: datetime
) -> DataFrame:
    """Append each loaded creature's latest landed document to all five detail tables, if it has changed.

    Returns one row per appended document, with per-table change flags and row counts. The change set is
    materialized before the first write. After an interruption, a rerun appends the documents that still differ.
    """
    latest_documents = differences.latest_creature_documents(responses)
    creatures = materialize(
        latest_documents.withColumn("fetched_at", instant(run_time))
    )
    history = {table: warehouse.read(table) for table in DETAIL_TABLES}
    change_flags = materialize(differences.changed_creatures(creatures, history))
    changed = creatures.join(change_flags, F.expr("doc.id = creature_id"))
    warehouse.append_all(
        {
            table: documents.flatten_creatures(changed.drop("creature_id"), table)
            for table in DETAIL_TABLES
        }
    )
    return changed.select(
        "creature_id",
        "response_id",
        *differences.CHANGED_FLAGS.values(),
        *documents.child_row_counts(),
        "fetched_at"
    )


def propagate_type_changes(loader: Loader) -> DataFrame:
    """Load the changed damage relations and propagate them to silver and the weakness mart.

    Only creatures of a type whose relations changed are recomputed. Returns (creature_id, attacker,
    old_multiplier, new_multiplier) for the multipliers that this call changed. After an interruption,
    rerun with the same run time.
    """
    warehouse = loader.warehouse
    loader.load_changed_relations()
    changes = warehouse.read_since(RELATIONS, loader.run_time)
    merge_into_silver(warehouse, RELATIONS, changes)

    affected_creatures = semi_join(
        stored_silver(warehouse, TYPES), changes.selectExpr("target_type AS type_name")
    )
    affected_creatures = materialize(
        affected_creatures.select("creature_id").distinct()
    )

    def read_multipliers(alias: str) -> DataFrame:
        return semi_join(
            warehouse.read(WEAKNESS_MATRIX), affected_creatures
        ).withColumnRenamed("final_damage_multiplier", alias)

    old_multipliers = materialize(read_multipliers("old_multiplier"))
    upsert_from_silver(warehouse, WEAKNESS_MATRIX, affected_creatures)
    comparison = join_on_values(
        old_multipliers, read_multipliers("new_multiplier"), WEAKNESS_MATRIX.key
    )
    return comparison.filter("old_multiplier <> new_multiplier")


def roll_back(warehouse: Warehouse, start: datetime, end: datetime) -> None:
    """Roll back the rows fetched in [`start`, `end`) across all layers, preserving later loads.

    The rows are archived in the `withdrawn` layer, and only the bronze date partitions in the range are
    rewritten. Silver and gold are recomputed for the keys in the archived rows, so a rerun processes the
    same keys. Tables maintained only by a stream are not corrected.
    """
    in_period = (F.col("fetched_at") >= instant(start)) & (
        F.col("fetched_at") < instant(end)
    )

    def read_period(table: Table) -> DataFrame:
        return warehouse.read_since(table, start).filter(in_period)

    def archive_and_delete(table: Table) -> None:
        warehouse.recover(table)
        period_rows = read_period(table)
        if period_rows.isEmpty():
            return
        # An interrupted run may already have archived some or all of these rows.
        warehouse.append(
            table.withdrawn, period_rows.exceptAll(read_period(table.withdrawn))
        )
        if table.partitioning:
            partitions = warehouse.partitions_of(table, period_rows)
            warehouse.rewrite(
                table, warehouse.read(table, partitions).filter(~in_period), partitions
            )
        else:
            warehouse.replace(table, warehouse.read(table).filter(~in_period))

    def recompute_silver(table: Table, keys: DataFrame) -> None:
        history = filter_active_history(
            warehouse, table, semi_join(warehouse.read(table), keys)
        )
        warehouse.replace_keys(table.silver, keys, get_current_rows(history, table))

    def get_affected_keys(table: Table) -> DataFrame:
        """Return the creature, chain or type keys of the rolled-back rows.

        Includes chains whose reload was rolled back, since their older edges become active again.
        """
        keys = read_period(table.withdrawn).select(table.key[0])
        if table == CHAINS:
            keys = keys.unionByName(
                read_period(CHAIN_RELOADS.withdrawn).select("chain_id")
            )
        return materialize(keys.distinct())

    warehouse.run_together(
        partial(archive_and_delete, table) for table in (*BRONZE_TABLES, CHAIN_RELOADS)
    )
    with temporary_results():
        tables_with_silver = [
            table for table in VERSIONED_TABLES if warehouse.exists(table.silver)
        ]
        affected_keys = filter_non_empty(
            dict(
                zip(
                    tables_with_silver,
                    warehouse.run_together(
                        partial(get_affected_keys, table)
                        for table in tables_with_silver
                    ),
                )
            )
        )
        warehouse.run_together(
            partial(recompute_silver, table, keys)
            for table, keys in affected_keys.items()
        )
        update_marts(warehouse, affected_keys)
    if warehouse.exists(MOVE_SKETCHES):
        rebuild_daily_sketches(
            warehouse, warehouse.partitions_of(MOVES, read_period(MOVES.withdrawn))
        )
