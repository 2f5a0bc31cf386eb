"""The layered warehouse: Parquet tables at `LOCATION/LAYER/NAME`.

Each table alternates between two data directories. A new version is written to the inactive one and then
committed through a small state file, so an interrupted write leaves the table unchanged. Upserts only add
their batch as a pending change (see `changes`). A DataFrame read from a table stays valid until that table
has been replaced or compacted twice. Each table supports a single writer at a time.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import replace
from datetime import datetime
from functools import partial
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.times import as_utc, instant, utc_day_sql
from bestiary.operators.joins import union_all
from bestiary.sources.catalog import register_folder, register_schema, register_view
from bestiary.sources.changes import (
    TableState,
    apply_changes_sql,
    change_schema,
    merge_by_key_sql,
)
from bestiary.sources.files import SharedPath, WorkFolder
from bestiary.sources.folder import TableFolder
from bestiary.sources.scratch import create_scratch_folder
from bestiary.tables import Partitioning, Table

# Loads process IDs in order, so contiguous ID ranges share a bucket and a batch of new creatures
# touches few buckets. A warehouse with more buckets has larger batches, so it uses wider ranges.
_BUCKET_ID_RANGE_SIZE = 128
# The size of pending changes is checked every few batches. Compaction runs once they reach this fraction of
# the table's bytes, which keeps its cost proportional to theirs, or once the batch count reaches the limit.
_WEIGH_EVERY = 8
_COMPACT_AT_SHARE = 0.2
_MOST_CHANGES = 1_000
_CHANGE_BATCHES_DIR = "_changes/batches"


class IncompleteRewriteError(RuntimeError):
    """Raised when reading a table whose partition rewrite is in progress or was interrupted."""


class Warehouse:
    """Reads and writes tables according to their `Table` definitions.

    `history` mounts an existing read-only export as the oldest part of the bronze layer, without
    copying it: bronze reads return its rows followed by any rows appended to this warehouse.
    `catalog_prefix` also registers the tables in the Spark catalog as `<prefix><layer>.<name>`.
    `buckets` is the number of buckets for tables partitioned by creature. It is fixed
    on first use and defaults to the cluster's parallelism.
    `parallel_writes` is the maximum number of tables that one job writes concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        *,
        history: TableFolder | None = None,
        catalog_prefix: str | None = None,
        buckets: int | None = None,
        parallel_writes: int = 8,
    ):
        self.spark = spark
        self.location = str(SharedPath(spark, str(location)))
        self.history = history
        self.catalog_prefix = catalog_prefix
        self.parallel_writes = parallel_writes
        self._wanted_buckets = buckets
        self._settings_lock = Lock()

    @classmethod
    def scratch(cls, spark: SparkSession, **options) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint directory, deleted when the application exits."""
        return cls(spark, str(create_scratch_folder(spark, "warehouse")), **options)

    def path(self, table: Table) -> str:
        """Return the active data directory of `table`."""
        return f"{self._home(table)}/{self._state(table).folder}"

    def exists(self, table: Table) -> bool:
        """Return whether `table` has been created or written to."""
        return SharedPath(self.spark, self.path(table)).exists()

    def create_layers(self, layers: Iterable[str]) -> None:
        """Create the layers if they don't exist."""
        for layer in layers:
            SharedPath(self.spark, f"{self.location}/{layer}").make_folder()
            if self.catalog_prefix is not None:
                register_schema(
                    self.spark,
                    f"{self.catalog_prefix}{layer}",
                    f"{self.location}/{layer}",
                )

    def create(self, tables: Iterable[Table]) -> None:
        """Create the tables and their layers if they don't exist, preserving existing data."""
        for table in tables:
            SharedPath(self.spark, self.path(table)).make_folder()
            self._register(table)

    def read(self, table: Table, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read `table`, optionally limited to `partitions`. A missing table returns an empty DataFrame."""
        return self._scan(table, partitions).selectExpr(*table.columns)

    def read_since(self, table: Table, start_time: datetime) -> DataFrame:
        """Read the rows fetched at or after `start_time`, pruning earlier day partitions."""
        df = self._scan(table).filter(F.col(table.time_column) >= instant(start_time))
        if table.partitioning is Partitioning.DAY:
            df = df.filter(F.col(Partitioning.DAY.column) >= as_utc(start_time).date())
        return df.selectExpr(*table.columns)

    def partitions_of(self, table: Table, rows: DataFrame) -> list[str]:
        """Return the distinct partitions (days or buckets) of `table` that `rows` belong to."""
        return sorted(
            str(value)
            for (value,) in rows.selectExpr(self._partition(table)).distinct().collect()
        )

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append `rows` to `table`. A batch spans few days, so it is written without a shuffle."""
        self.compact(table)
        self._save(
            table, self._conform(table, rows).write.mode("append"), self.path(table)
        )
        self._register(table)

    def import_once(self, table: Table, rows: DataFrame, source: str) -> None:
        """Atomically add `rows` unless `source` has already been imported. Existing rows are rewritten."""
        self.recover(table)
        if source not in (imports := self._state(table).imports):
            combined_df = self._conform(table, self.read(table).unionByName(rows))
            self._switch_to(table, combined_df, imports=(*imports, source))

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Atomically overwrite `table` with `rows`, which may be derived from the table itself."""
        self.recover(table)
        self._switch_to(table, self._cluster(table, rows))

    def merge(self, table: Table, batch_df: DataFrame) -> None:
        """Upsert `batch_df` by the table's merge rule without reading the table. Late and replayed batches are safe."""
        self._add_change(
            table,
            batch_df.sparkSession.sql(
                merge_by_key_sql(table, "{batch}"), batch=batch_df
            ),
        )

    def replace_keys(self, table: Table, keys_df: DataFrame, rows: DataFrame) -> None:
        """Replace the rows matching `keys_df` with `rows` without reading `table`. Keys with no rows are deleted."""
        self._add_change(table, rows, keys_df)

    def compact(self, table: Table) -> None:
        """Merge any pending changes into the base data of `table`, so reads are plain scans again."""
        self.recover(table)
        if self._state(table).changes:
            self.replace(table, self.read(table))

    def rewrite(self, table: Table, rows: DataFrame, partitions: Sequence[str]) -> None:
        """Overwrite `partitions` with `rows`, which may be derived from `table`. Other partitions are unchanged.

        Such rows can't be recomputed from partially overwritten partitions, so they are first staged
        and recorded in a manifest. This lets `recover` complete the rewrite after an interruption.
        """
        self._require_own(table)
        self.compact(table)
        staging = WorkFolder(self.spark, f"{self.location}/_rewrites", str(table))
        try:
            self._cluster(table, rows).write.parquet(f"{staging}/rows")
        except Exception:
            staging.remove()
            raise
        self._pending(table).write_text(
            json.dumps({"rows": f"{staging}/rows", "partitions": partitions})
        )
        self.recover(table)
        staging.remove()

    def recover(self, table: Table) -> None:
        """Complete a pending rewrite of `table`, if any. Files staged by an earlier run are left in place."""
        if not (manifest_json := self._pending(table).read_text()):
            return
        manifest = json.loads(manifest_json)
        path = self.path(table)
        staged_df = self.spark.read.schema(table.stored_schema).parquet(
            manifest["rows"]
        )
        self._save(
            table,
            staged_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ),
            path,
        )
        # Dynamic partition overwrite only replaces partitions that receive rows, so clear the rest explicitly.
        for empty_partition in set(manifest["partitions"]).difference(
            self.partitions_of(table, staged_df)
        ):
            self._empty(table).write.mode("overwrite").parquet(
                f"{path}/{table.partitioning.column}={empty_partition}"
            )
        self._pending(table).write_text("")
        self._register(table)

    def append_all(self, batches: Mapping[Table, DataFrame]) -> None:
        """Append to several tables, raising if any write fails."""
        self.run_together(
            partial(self.append, table, df) for table, df in batches.items()
        )

    def run_together(self, writes: Iterable[Callable[[], object]]) -> list:
        """Run writes to different tables concurrently, so straggler tasks don't leave the cluster idle.

        Waits for all writes, then returns their results or raises the first failure. With `parallel_writes=1`
        they run sequentially and stop at the first failure.
        """
        if self.parallel_writes == 1:
            return [write() for write in writes]
        with ThreadPoolExecutor(self.parallel_writes) as pool:
            inherit_properties = inheritable_thread_target(self.spark)
            futures = [
                pool.submit(copy_context().run, inherit_properties(write))
                for write in writes
            ]
        return [future.result() for future in futures]

    def _scan(self, table: Table, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read `table` with pending changes applied, including its partition column."""
        if self._pending(table).read_text():
            raise IncompleteRewriteError(
                f"{table} has a pending rewrite; run its job again or call recover()."
            )

        def filter_partitions(df: DataFrame) -> DataFrame:
            if partitions is None:
                return df
            values = F.lit(list(partitions)).cast(
                f"array<{table.partitioning.data_type}>"
            )
            return df.filter(F.array_contains(values, F.col(table.partitioning.column)))

        state = self._state(table)
        path = f"{self._home(table)}/{state.folder}"
        source_dfs = (
            [self._conform(table, self.history.read(table))]
            if self._adopts(table)
            else []
        )
        if SharedPath(self.spark, path).exists():
            source_dfs.append(self.spark.read.schema(table.stored_schema).parquet(path))
        df = union_all(source_dfs or [self._conform(table, self._empty(table))])
        if state.changes:
            # Only buckets can be pruned before merging: a key's bucket is fixed, but a newer row can change its day.
            base_df = (
                filter_partitions(df)
                if table.partitioning is Partitioning.CREATURE
                else df
            )
            changes_df = self.spark.read.schema(change_schema(table)).parquet(
                f"{path}/{_CHANGE_BATCHES_DIR}"
            )
            query = apply_changes_sql(
                table, state, "{stored}", "{changes}", self._partition(table)
            )
            df = self.spark.sql(query, stored=base_df, changes=changes_df)
        return filter_partitions(df)

    def _switch_to(self, table: Table, rows: DataFrame, **state_updates) -> None:
        self._require_own(table)
        state = self._state(table)
        self._fill(table, rows, f"{self._home(table)}/{state.spare_folder}")
        self._commit(
            table,
            replace(
                state,
                folder=state.spare_folder,
                changes=0,
                replaced_key=(),
                **state_updates,
            ),
        )

    def _add_change(
        self, table: Table, rows: DataFrame, replaced_keys_df: DataFrame | None = None
    ) -> None:
        key_columns = (
            () if replaced_keys_df is None else tuple(replaced_keys_df.columns)
        )
        self._require_own(table)
        self.recover(table)
        if not self.exists(table):
            self.replace(table, rows)
            return
        if self._state(table).replaced_key != key_columns:
            self.compact(table)
        state, path = self._state(table), self.path(table)
        batch_df = self._cluster(table, rows).withColumn("is_removal", F.lit(False))
        if key_columns:
            batch_df = batch_df.unionByName(
                replaced_keys_df.withColumn("is_removal", F.lit(True)),
                allowMissingColumns=True,
            )
        self._fill(
            table, batch_df, f"{path}/{_CHANGE_BATCHES_DIR}/change_no={state.changes}"
        )
        pending_count = state.changes + 1
        self._commit(
            table, replace(state, changes=pending_count, replaced_key=key_columns)
        )
        if pending_count % _WEIGH_EVERY == 0:
            size_ratio = (
                SharedPath(self.spark, f"{path}/{_CHANGE_BATCHES_DIR}").size()
                / SharedPath(self.spark, path).size()
            )
            if size_ratio >= _COMPACT_AT_SHARE or pending_count >= _MOST_CHANGES:
                self.compact(table)

    def _state(self, table: Table) -> TableState:
        states = (
            TableState.from_text(self._state_file(table, commit).read_text())
            for commit in (0, 1)
        )
        return max(states, key=lambda state: state.commit)

    def _commit(self, table: Table, state: TableState) -> None:
        """Commit `state`. Commits alternate between two files, so a partial write leaves the previous state active."""
        state = replace(state, commit=state.commit + 1)
        self._state_file(table, state.commit).write_text(state.to_text())
        self._register(table)

    def _state_file(self, table: Table, commit: int) -> SharedPath:
        return SharedPath(self.spark, f"{self._home(table)}/state-{commit % 2}.json")

    def _home(self, table: Table) -> str:
        return f"{self.location}/{table.layer}/{table.name}"

    def _empty(self, table: Table) -> DataFrame:
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in table.types.items()
        )
        return self.spark.sql(f"SELECT {null_columns} WHERE false")

    def _conform(self, table: Table, rows: DataFrame) -> DataFrame:
        """Cast `rows` to the table's declared schema and add the partition column, if any."""
        rows = rows.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in table.types.items()
            )
        )
        partition_expr = self._partition(table)
        return (
            rows.selectExpr("*", f"{partition_expr} AS {table.partitioning.column}")
            if partition_expr
            else rows
        )

    def _cluster(self, table: Table, rows: DataFrame) -> DataFrame:
        """Conform `rows` and rebalance by partition for well-sized files. Large partitions are split across tasks."""
        rows = self._conform(table, rows)
        return (
            rows.hint("rebalance", table.partitioning.column)
            if table.partitioning
            else rows
        )

    def _partition(self, table: Table) -> str | None:
        """Return the SQL expression for a row's partition value, or None if `table` is unpartitioned."""
        if table.partitioning is Partitioning.CREATURE:
            num_buckets = self._buckets()
            return f"int(pmod(xxhash64(creature_id div {num_buckets * _BUCKET_ID_RANGE_SIZE}), {num_buckets}))"
        return utc_day_sql(table.time_column) if table.partitioning else None

    def _buckets(self) -> int:
        with self._settings_lock:
            setting_file = SharedPath(self.spark, f"{self.location}/_settings/buckets")
            num_buckets = setting_file.read_text()
            if not num_buckets:
                num_buckets = str(
                    self._wanted_buckets or self.spark.sparkContext.defaultParallelism
                )
                setting_file.write_text(num_buckets)
            return int(num_buckets)

    def _fill(self, table: Table, rows: DataFrame, path: str) -> None:
        """Overwrite the directory at `path` with `rows`. The committed table state must not reference it yet."""
        self._save(
            table,
            rows.write.mode("overwrite").option("partitionOverwriteMode", "static"),
            path,
        )

    def _save(self, table: Table, writer: DataFrameWriter, path: str) -> None:
        writer.parquet(path, partitionBy=table.partition_columns)

    def _register(self, table: Table) -> None:
        """Register `table` as a view over its active directory, so version switches are atomic for SQL users too."""
        if self.catalog_prefix is None:
            return
        self.create_layers([table.layer])
        state, path = self._state(table), self.path(table)
        view_name = f"`{self.catalog_prefix}{table.layer}`.{table.name}"
        base_table = f"{view_name}__{state.folder}"
        changes_table = f"{view_name}__{state.folder}_changes"
        register_folder(
            self.spark, base_table, table.stored_schema, table.partition_columns, path
        )
        query = f"SELECT * FROM {base_table}"
        if state.changes:
            partition_columns = ["change_no", *table.partition_columns]
            register_folder(
                self.spark,
                changes_table,
                change_schema(table),
                partition_columns,
                f"{path}/{_CHANGE_BATCHES_DIR}",
            )
            query = apply_changes_sql(
                table, state, base_table, changes_table, self._partition(table)
            )
        register_view(self.spark, view_name, query)

    def _pending(self, table: Table) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/_rewrites/{table}.json")

    def _adopts(self, table: Table) -> bool:
        return self.history is not None and table.layer == "bronze"

    def _require_own(self, table: Table) -> None:
        if self._adopts(table):
            raise ValueError(
                f"{table} includes an adopted read-only history and can only be appended to."
            )
