"""Catalog registration so SQL users can query the warehouse by layer and name. No entry manages data files."""

from collections.abc import Sequence

from pyspark.sql import SparkSession


def register_schema(spark: SparkSession, schema: str, path: str) -> None:
    """Create a schema located at `path` if it doesn't already exist."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION {_quote_literal(path)}")


def register_folder(
    spark: SparkSession,
    name: str,
    schema_ddl: str,
    partition_columns: Sequence[str],
    path: str,
) -> None:
    """Register the directory at `path` as the external table `name` and sync its partitions."""
    partitioned_by = (
        f"PARTITIONED BY ({', '.join(partition_columns)})" if partition_columns else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet {partitioned_by} LOCATION {_quote_literal(path)}"
    )
    spark.sql(
        f"REPAIR TABLE {name} SYNC PARTITIONS"
        if partition_columns
        else f"REFRESH TABLE {name}"
    )


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace the view `name`, defined by `query`."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
