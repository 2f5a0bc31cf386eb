"""Scratch warehouses backed by a folder of tables, for queries that write data."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from bestiary.jobs.ingest import Loader
from bestiary.sources.api import RecordedApi
from bestiary.sources.folder import TableFolder
from bestiary.sources.warehouse import Warehouse

# Loads default to a fixed timestamp so that results are reproducible.
RUN_TIME = datetime(2025, 4, 1, tzinfo=UTC)


def create_sandbox_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse that uses the folder's history as its initial bronze layer, without copying it."""
    return Warehouse.scratch(spark, history=TableFolder(spark, data_dir))


def create_sandbox_loader(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> Loader:
    """Create a loader that ingests the folder's recorded API responses into a sandbox warehouse."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    return Loader(warehouse, RecordedApi(warehouse.history), run_time)
