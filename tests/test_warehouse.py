"""Test warehouse storage: partition layout, overwrites, upserts and recovery."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bestiary import TableFolder, Warehouse
from bestiary.functions.times import instant
from bestiary.jobs.incremental import merge_into_silver
from bestiary.jobs.layers import create_layers, import_history, rebuild_gold
from bestiary.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_results,
)
from bestiary.sources.warehouse import IncompleteRewriteError
from bestiary.tables import LOAD_LAG, QUADRUPLE_WEAKNESSES, RELATIONS, TYPES
from tests.helpers import (
    row_multiset,
    configured,
    list_data_files,
    make_df,
    march_utc,
    list_partitions,
    write_input_tables,
)

SILVER = TYPES.silver
ROWS = [
    (1, "leaf", 1, march_utc(2, microseconds=-1)),
    (2, "fire", 1, march_utc(2)),
    (None, None, None, march_utc(3)),
]


def test_rows_are_partitioned_by_utc_date(spark, warehouse):
    warehouse.append(TYPES, make_df(spark, TYPES, ROWS))
    warehouse.append(TYPES, make_df(spark, TYPES, ROWS[:1]))
    assert list_partitions(warehouse, TYPES) == {
        "2025-03-01",
        "2025-03-02",
        "2025-03-03",
    }
    assert row_multiset(warehouse.read(TYPES)) == row_multiset(ROWS + ROWS[:1])
    assert row_multiset(warehouse.read(TYPES, ["2025-03-02"])) == row_multiset(
        ROWS[1:2]
    )
    assert row_multiset(warehouse.read_since(TYPES, march_utc(2))) == row_multiset(
        ROWS[1:]
    )


def test_date_filtered_reads_prune_partitions(spark, warehouse):
    warehouse.append(TYPES, make_df(spark, TYPES, ROWS))
    for file in Path(warehouse.path(TYPES).removeprefix("file:")).glob(
        "fetched_date=2025-03-01/*.parquet"
    ):
        file.write_text("deliberately corrupted for the test")
    assert row_multiset(
        warehouse.read(TYPES, ["2025-03-02", "2025-03-03"])
    ) == row_multiset(ROWS[1:])
    assert row_multiset(warehouse.read_since(TYPES, march_utc(2))) == row_multiset(
        ROWS[1:]
    )


def test_missing_table_reads_as_empty_with_declared_schema(warehouse):
    assert dict(warehouse.read(TYPES).dtypes) == TYPES.types
    assert warehouse.read(TYPES).isEmpty()


def test_create_layers_is_idempotent_and_catalog_reflects_writes(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "it's here", catalog_prefix="listed_")
    create_layers(warehouse)
    assert spark.catalog.databaseExists("listed_gold")
    assert dict(spark.table("listed_bronze.type_relations").dtypes) == RELATIONS.types
    warehouse.append(TYPES, make_df(spark, TYPES, ROWS))
    create_layers(warehouse)
    assert row_multiset(
        spark.table("listed_bronze.creature_types").drop("fetched_date")
    ) == row_multiset(ROWS)
    for rows in (ROWS, ROWS[:1]):
        warehouse.replace(SILVER, make_df(spark, TYPES, rows))
        assert spark.table("listed_silver.creature_types").count() == len(rows)


def test_replace_drops_stale_partitions_even_in_dynamic_overwrite_mode(
    spark, warehouse
):
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        warehouse.replace(SILVER, make_df(spark, TYPES, ROWS))
        warehouse.replace(SILVER, make_df(spark, TYPES, ROWS[:1]))
    assert list_partitions(warehouse, SILVER) == {"2025-03-01"}


def test_external_history_allows_appends_but_source_stays_read_only(spark, tmp_path):
    folder = TableFolder(spark, write_input_tables(tmp_path / "export", {TYPES: ROWS}))
    warehouse = Warehouse(spark, tmp_path / "own", history=folder)
    warehouse.append(TYPES, make_df(spark, TYPES, ROWS[:1]))
    assert row_multiset(warehouse.read(TYPES)) == row_multiset(ROWS + ROWS[:1])
    assert row_multiset(folder.read(TYPES)) == row_multiset(ROWS)
    with pytest.raises(ValueError, match="read-only"):
        warehouse.replace(TYPES, make_df(spark, TYPES, []))


def test_merge_moves_keys_between_partitions_without_rewriting_files(spark, warehouse):
    warehouse.replace(SILVER, make_df(spark, TYPES, ROWS))
    files_before = list_data_files(warehouse, SILVER)
    newer = (None, None, 2, march_utc(5))
    late = (1, "leaf", 9, march_utc(1))
    for _ in range(2):
        merge_into_silver(warehouse, TYPES, make_df(spark, TYPES, [newer, late]))
        assert row_multiset(warehouse.read(SILVER)) == row_multiset([*ROWS[:2], newer])
    assert files_before <= list_data_files(warehouse, SILVER)
    assert row_multiset(
        warehouse.read(SILVER, ["2025-03-03", "2025-03-05"])
    ) == row_multiset([newer])


def test_sparse_merge_into_large_table_has_low_write_amplification(spark, warehouse):
    def get_stored_bytes():
        return sum(
            file.stat().st_size
            for file in Path(warehouse.location.removeprefix("file:")).rglob(
                "*.parquet"
            )
        )

    def make_types_df(step, day):
        exprs = (
            "id AS creature_id",
            "'leaf' AS type_name",
            f"xxhash64(id, {day}) AS slot",
        )
        return (
            spark.range(0, 500_000, step)
            .selectExpr(*exprs)
            .withColumn("fetched_at", instant(march_utc(day)))
        )

    warehouse.replace(SILVER, make_types_df(1, 1))
    bytes_before = get_stored_bytes()
    merge_into_silver(warehouse, TYPES, make_types_df(5_000, 2))
    assert get_stored_bytes() - bytes_before < 20_000 < bytes_before / 100
    assert (
        warehouse.read(SILVER).count(),
        warehouse.read_since(SILVER, march_utc(2)).count(),
    ) == (500_000, 100)


def test_accumulated_change_files_are_compacted(spark, warehouse):
    rows = [(key, march_utc(1), None, None) for key in range(9)]
    for row in rows:
        warehouse.merge(LOAD_LAG, make_df(spark, LOAD_LAG, [row]))
    assert not any("_changes" in file for file in list_data_files(warehouse, LOAD_LAG))
    # Reopening with a different bucket count must not change which bucket a key maps to.
    reopened = Warehouse(spark, warehouse.location, buckets=7)
    assert row_multiset(
        reopened.read(
            LOAD_LAG, reopened.partitions_of(LOAD_LAG, make_df(spark, LOAD_LAG, rows))
        )
    ) == row_multiset(rows)


def test_catalog_table_reflects_merges_and_replacements_in_order(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, catalog_prefix="changed_")
    newer, older, oldest = [(1, "leaf", day, march_utc(day)) for day in (9, 5, 1)]
    warehouse.replace(SILVER, make_df(spark, TYPES, ROWS))
    warehouse.merge(SILVER, make_df(spark, TYPES, [newer]))
    for row in (older, oldest):
        warehouse.replace_keys(
            SILVER,
            make_df(spark, "creature_id bigint", [(1,), (None,)]),
            make_df(spark, TYPES, [row]),
        )
        assert row_multiset(
            spark.table("changed_silver.creature_types").drop("fetched_date")
        ) == row_multiset([row, ROWS[1]])
    warehouse.merge(SILVER, make_df(spark, TYPES, [older]))
    assert row_multiset(
        spark.table("changed_silver.creature_types").drop("fetched_date")
    ) == row_multiset([older, ROWS[1]])


def test_replace_keys_inserts_and_deletes_without_rewriting_files(spark, warehouse):
    table = QUADRUPLE_WEAKNESSES
    rows = [(key, "fire") for key in range(10_000)]
    warehouse.replace(table, make_df(spark, table, rows))
    files_before = list_data_files(warehouse, table)
    warehouse.replace_keys(
        table,
        make_df(spark, "creature_id bigint", [(0,), (1,)]),
        make_df(spark, table, [(1, "ice")]),
    )
    assert row_multiset(warehouse.read(table)) == row_multiset([(1, "ice"), *rows[2:]])
    assert files_before < list_data_files(warehouse, table)


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(SILVER, make_df(spark, TYPES, ROWS))
    failing_df = warehouse.read(SILVER).withColumn(
        "slot", F.raise_error("type_name").cast("bigint")
    )
    for write in (
        warehouse.replace,
        warehouse.merge,
        lambda *args: warehouse.rewrite(*args, ["2025-03-02"]),
    ):
        with pytest.raises(PySparkException):
            write(SILVER, failing_df)
        assert row_multiset(warehouse.read(SILVER)) == row_multiset(ROWS)


def test_truncated_state_file_falls_back_to_previous_version(spark, warehouse):
    for rows in (ROWS, ROWS[:1]):
        warehouse.replace(SILVER, make_df(spark, TYPES, rows))
    latest_state_file = warehouse._state_file(SILVER, 2)
    latest_state_file.write_text(latest_state_file.read_text()[:-5])
    assert row_multiset(warehouse.read(SILVER)) == row_multiset(ROWS)


def test_rebuild_gold_raises_when_silver_is_not_built(warehouse):
    with pytest.raises(LookupError, match="not been built"):
        rebuild_gold(warehouse)


def test_import_history_is_idempotent(spark, warehouse, tmp_path):
    export = TableFolder(
        spark, write_input_tables(tmp_path / "export", {TYPES: ROWS * 2})
    )
    warehouse.append(TYPES, make_df(spark, TYPES, ROWS[:1]))
    for _ in range(2):
        import_history(warehouse, export, [TYPES])
        assert row_multiset(warehouse.read(TYPES)) == row_multiset(ROWS * 2 + ROWS[:1])


def test_recover_completes_interrupted_partition_rewrite(spark, warehouse, monkeypatch):
    warehouse.append(TYPES, make_df(spark, TYPES, ROWS))
    partitions = ["2025-03-02", "2025-03-03"]

    def delete_partition_and_fail(*_):
        for file in Path(warehouse.path(TYPES).removeprefix("file:")).glob(
            "fetched_date=2025-03-02/*.parquet"
        ):
            file.unlink()
        raise OSError("stopped for the test")

    monkeypatch.setattr(warehouse, "_save", delete_partition_and_fail)
    with pytest.raises(OSError):
        warehouse.rewrite(
            TYPES,
            warehouse.read(TYPES, partitions).filter("creature_id = 2"),
            partitions,
        )

    restarted = Warehouse(spark, warehouse.location)
    with pytest.raises(IncompleteRewriteError):
        restarted.read(TYPES)
    restarted.recover(TYPES)
    assert row_multiset(restarted.read(TYPES)) == row_multiset(ROWS[:2])


def test_append_all_completes_other_writes_before_raising(spark, warehouse):
    failing_df = make_df(spark, TYPES, ROWS).withColumn(
        "slot", F.raise_error("type_name")
    )
    with pytest.raises(PySparkException):
        warehouse.append_all({SILVER: failing_df, TYPES: make_df(spark, TYPES, ROWS)})
    assert row_multiset(warehouse.read(TYPES)) == row_multiset(ROWS)


def test_scratch_warehouse_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Warehouse.scratch(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_materialized_results_are_stable_and_stored_in_checkpoint_dir(spark):
    materialized_df = materialize(
        spark.range(3).select(F.current_timestamp().alias("now"))
    )
    assert row_multiset(materialized_df) == row_multiset(materialized_df.select("*"))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with temporary_results():
        files = [
            Path(file.removeprefix("file://"))
            for file in materialize(spark.range(3)).inputFiles()
        ]
        assert all(
            file.is_relative_to(checkpoint_dir.removeprefix("file:")) and file.exists()
            for file in files
        )
    assert files and not any(file.exists() for file in files)
    assert materialized_df.count() == 3


def test_materialize_collects_metrics_and_retained_results_survive_cleanup(spark):
    with temporary_results() as retain:
        df, row_count, max_id = materialize_with_metrics(
            spark.range(4), "count(*)", "max(id)"
        )
        assert materialize_with_metrics(df.filter("false"), "count(*)", "max(id)")[
            1:
        ] == (0, None)
        retained_df = retain(df)
    assert (row_count, max_id, retained_df.count()) == (4, 3, 4)
