"""Helpers for building test inputs and collecting results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from bestiary.functions.urls import API_ROOT
from bestiary.tables import BRONZE_TABLES, RESPONSE_TABLES

INPUT_TABLES = (*RESPONSE_TABLES, *BRONZE_TABLES)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def march_utc(day, hours=0, **timedelta_kwargs):
    """Return a UTC timestamp in March 2025."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(
        days=day - 1, hours=hours, **timedelta_kwargs
    )


def response(response_id, kind, path, body, status=200, received_at=march_utc(30)):
    """Build a response table row, serializing a dict body as JSON."""
    text = json.dumps(body) if isinstance(body, dict) else body
    return response_id, kind, API_ROOT + path, status, text, received_at


def creature(
    creature_id, types=("leaf",), stats=None, abilities=("grit",), moves=("lash",)
):
    """Build a creature document with every move listed for two version groups."""
    version_group = {"level_learned_at": 3, "move_learn_method": {"name": "growth"}}
    stats = {"hp": 10} if stats is None else stats
    return {
        "id": creature_id,
        "height": 7,
        "weight": 70,
        "base_experience": 60,
        "types": [
            {"slot": slot, "type": {"name": name}} for slot, name in enumerate(types, 1)
        ],
        "stats": [
            {"base_stat": value, "effort": 0, "stat": {"name": name}}
            for name, value in stats.items()
        ],
        "abilities": [
            {"is_hidden": False, "slot": 1, "ability": {"name": name}}
            for name in abilities
        ],
        "moves": [
            {
                "move": {"name": name},
                "version_group_details": [version_group, version_group],
            }
            for name in moves
        ],
    }


def node(name, *children, level=None):
    """Build an evolution tree node."""
    details = (
        [] if level is None else [{"min_level": level, "trigger": {"name": "growth"}}]
    )
    return {
        "species": {"name": name},
        "evolution_details": details,
        "evolves_to": list(children),
    }


def make_arrow_table(schema, rows):
    arrow_schema = pa.schema(
        [
            (name, ARROW_TYPES[data_type])
            for name, data_type in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples; `schema` is a DDL string or a `Table`."""
    return spark.createDataFrame(
        make_arrow_table(getattr(schema, "schema", schema), rows)
    )


def write_parquet_file(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table.schema, rows), path)


def write_input_tables(path, rows_by_table):
    """Write all input tables under `path` and return it. Tables missing from `rows_by_table` are written empty."""
    for table in INPUT_TABLES:
        write_parquet_file(
            f"{path}/{table.name}.parquet", table, rows_by_table.get(table, [])
        )
    return str(path)


def collect_tuples(result):
    """Collect a DataFrame or Arrow table as a list of tuples, preserving row order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def row_multiset(result):
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(result if isinstance(result, list) else collect_tuples(result))


def run_sql(sql, data_dir):
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def list_data_files(warehouse, table):
    """Return a stored table's Parquet file paths, relative to its directory."""
    table_dir = Path(warehouse.path(table).removeprefix("file:"))
    return {str(path.relative_to(table_dir)) for path in table_dir.rglob("*.parquet")}


def list_partitions(warehouse, table):
    return {
        file.split("/")[0].split("=")[1] for file in list_data_files(warehouse, table)
    }


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
