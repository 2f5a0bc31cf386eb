"""Run the warehouse's jobs, streams and reports from the command line."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bestiary import queries
from bestiary.jobs import corrections, incremental, layers, maintenance
from bestiary.jobs.exports import export_creatures
from bestiary.jobs.full_run import run_warehouse
from bestiary.jobs.ingest import Loader
from bestiary.jobs.landing import load_creature_files, quarantine
from bestiary.jobs.reporting import REPORTS, report
from bestiary.plans.type_chart import TypeChart
from bestiary.session import build_session
from bestiary.sources.api import LiveApi, RecordedApi
from bestiary.sources.folder import TableFolder
from bestiary.sources.warehouse import Warehouse
from bestiary.streaming import ingest, monitors, upserts
from bestiary.streaming.feeds import read_file_stream
from bestiary.tables import (
    ALL_TABLES,
    DETAILS,
    DOCUMENT_RESPONSES,
    INDEX,
    MOVES,
    RELATIONS,
    RESPONSE_TABLES,
    SPECIES,
    STATS,
    TYPES,
)


def _start_stats_pivot_stream(
    stats: DataFrame, warehouse: Warehouse, interval: str | None
) -> StreamingQuery:
    return upserts.start_stats_pivot_stream(
        stats, warehouse, warehouse.read(SPECIES.silver), interval
    )


def _start_weaknesses_stream(
    types: DataFrame, warehouse: Warehouse, interval: str | None
) -> StreamingQuery:
    return upserts.start_quadruple_weaknesses_stream(
        types, warehouse, TypeChart(warehouse.read(RELATIONS.silver)), interval
    )


# Maps each stream name to its input tables and start function.
STREAMS = {
    "details": ([DOCUMENT_RESPONSES], ingest.load_details),
    "silver-species": ([SPECIES], partial(upserts.follow_silver, table=SPECIES)),
    "move-sightings": ([MOVES], upserts.follow_move_sightings),
    "stats-pivot": ([STATS], _start_stats_pivot_stream),
    "weaknesses": ([TYPES], _start_weaknesses_stream),
    "fetch-health": ([DOCUMENT_RESPONSES], monitors.follow_fetch_health),
    "load-lag": ([INDEX, DETAILS], monitors.follow_load_lag),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result, if any, or write it as Parquet to `--output`."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("bestiary").setLevel(logging.INFO)
    result = args.command(SparkSession.getActiveSession() or build_session(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=60)


def _setup(spark: SparkSession, args: Namespace) -> None:
    """Create any missing layers and bronze tables, and optionally import historical data."""
    warehouse = _create_warehouse(spark, args)
    layers.create_layers(warehouse)
    if args.history:
        layers.import_history(warehouse, TableFolder(spark, args.history))


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run the five loads and rebuild silver and gold; the same --run-time resumes an interrupted run."""
    loader = _create_loader(spark, args)
    run_warehouse(loader.warehouse, loader.api, loader.run_time, loader.strict)


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one load into bronze."""
    loader = _create_loader(spark, args)
    unlimited_loads = {"index": loader.load_index, "chains": loader.load_chains}
    key_limited_loads = {
        "details": loader.load_details,
        "species": loader.load_species,
        "relations": loader.load_relations,
    }
    return (
        unlimited_loads[args.what]()
        if args.what in unlimited_loads
        else key_limited_loads[args.what](args.max_keys)
    )


def _drain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load all pending creatures in batches, and list those that stay pending."""
    return _create_loader(spark, args).drain_details(args.batch_size)


def _load_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a folder of JSON-lines creature documents into bronze details."""
    return load_creature_files(
        _create_warehouse(spark, args), args.folder, args.quarantine, args.run_time
    )


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Rebuild ops.quarantine from a folder of landed responses."""
    folder = TableFolder(spark, args.folder)
    quarantine(
        _create_warehouse(spark, args),
        {table: folder.read(table) for table in RESPONSE_TABLES},
        args.strict,
    )


def _silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the silver layer from bronze."""
    layers.rebuild_silver(_create_warehouse(spark, args))


def _gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the marts from silver."""
    layers.rebuild_gold(_create_warehouse(spark, args))


def _update(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update silver and gold from the bronze rows fetched at or after --since."""
    incremental.update_layers(_create_warehouse(spark, args), args.since)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append changed documents for previously loaded creatures from a folder of landed responses."""
    responses = TableFolder(spark, args.folder).read(DOCUMENT_RESPONSES)
    return corrections.refresh_changed_details(
        _create_warehouse(spark, args), responses, args.run_time
    )


def _retype(spark: SparkSession, args: Namespace) -> DataFrame:
    """Propagate changed damage relations through bronze and silver to the weakness mart."""
    return corrections.propagate_type_changes(_create_loader(spark, args))


def _rollback(spark: SparkSession, args: Namespace) -> None:
    """Roll back the loads in a time range across all layers, archiving their rows in the withdrawn layer."""
    corrections.roll_back(_create_warehouse(spark, args), args.start, args.end)


def _sketch(spark: SparkSession, args: Namespace) -> None:
    """Store the daily move sketches used by the approx_move_learners report."""
    incremental.update_move_sketches(_create_warehouse(spark, args), args.since)


def _replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replay the stored documents to backfill rows missed by failed loads."""
    return maintenance.replay_raw_documents(_create_warehouse(spark, args))


def _repair_chains(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reload the chains that have edges with null endpoints."""
    return maintenance.repair_chain_endpoints(_create_loader(spark, args))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Drop duplicate rows and redundant refetches from the moves history."""
    maintenance.compact_moves(_create_warehouse(spark, args))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Replace the warehouse's folder exports/creatures by one JSON document per species."""
    warehouse = _create_warehouse(spark, args)
    species, types, stats = (
        warehouse.read(table.silver) for table in (SPECIES, TYPES, STATS)
    )
    export_creatures(warehouse, species, types, stats)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Update tables by streaming the Parquet files that arrive in the FOLDER/NAME.parquet folders."""
    folder = TableFolder(spark, args.folder)
    warehouse = _create_warehouse(spark, args)
    input_tables, start_stream = STREAMS[args.what]
    streams = (
        read_file_stream(spark, folder.path(table), table) for table in input_tables
    )
    start_stream(*streams, warehouse, interval=args.interval).awaitTermination()


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report against the stored tables."""
    return report(_create_warehouse(spark, args), args.name)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over the stored tables, using qualified names such as gold.complete."""
    warehouse = Warehouse(
        spark, args.warehouse, catalog_prefix=args.catalog_prefix or ""
    )
    warehouse.create(filter(warehouse.exists, ALL_TABLES))
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a folder of tables, without a warehouse."""
    return queries.available()[args.name](spark, args.data)


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, catalog_prefix=args.catalog_prefix)


def _create_loader(spark: SparkSession, args: Namespace) -> Loader:
    if args.recording:
        api = RecordedApi(TableFolder(spark, args.recording))
    else:
        api = LiveApi(spark, args.api, connections=args.connections)
    return Loader(_create_warehouse(spark, args), api, args.run_time, args.strict)


def _build_parser() -> ArgumentParser:
    warehouse_options = ArgumentParser(add_help=False)
    warehouse_options.add_argument(
        "--warehouse", required=True, help="the warehouse's location"
    )
    warehouse_options.add_argument(
        "--catalog-prefix",
        help="also list written tables in the catalog, as PREFIXlayer.name",
    )

    run_time_options = ArgumentParser(add_help=False)
    run_time_options.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now",
    )

    loader_options = ArgumentParser(
        add_help=False, parents=[warehouse_options, run_time_options]
    )
    source_group = loader_options.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--api", help="the root URL of the live API")
    source_group.add_argument(
        "--recording", help="a folder of landed responses to replay"
    )
    loader_options.add_argument(
        "--connections", type=int, help="the most requests at a time"
    )
    loader_options.add_argument(
        "--strict", action="store_true", help="fail on an HTTP error status"
    )

    output_options = ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", help="a new folder to write the whole result to"
    )
    output_options.add_argument(
        "--show", type=int, default=20, help="the number of rows to print otherwise"
    )

    parser = ArgumentParser(prog="bestiary", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("setup", _setup, warehouse_options).add_argument(
        "--history", help="a folder of history tables to append"
    )
    add_command("run", _run, loader_options)
    load_parser = add_command("load", _load, loader_options, output_options)
    load_parser.add_argument(
        "what", choices=["index", "details", "species", "relations", "chains"]
    )
    load_parser.add_argument(
        "--max-keys",
        type=int,
        help="request only this many details, species or relations",
    )
    add_command("drain", _drain, loader_options, output_options).add_argument(
        "--batch-size", type=int
    )
    load_files_parser = add_command(
        "load-files", _load_files, warehouse_options, run_time_options, output_options
    )
    load_files_parser.add_argument("folder")
    load_files_parser.add_argument(
        "--quarantine", required=True, help="the folder that corrupt lines are added to"
    )
    quarantine_parser = add_command("quarantine", _quarantine, warehouse_options)
    quarantine_parser.add_argument("folder")
    quarantine_parser.add_argument(
        "--strict", action="store_true", help="fail on an HTTP error status"
    )
    add_command("silver", _silver, warehouse_options)
    add_command("gold", _gold, warehouse_options)
    add_command("update", _update, warehouse_options).add_argument(
        "--since", type=datetime.fromisoformat, required=True
    )
    add_command(
        "refresh", _refresh, warehouse_options, run_time_options, output_options
    ).add_argument("folder")
    add_command("retype", _retype, loader_options, output_options)
    rollback_parser = add_command("rollback", _rollback, warehouse_options)
    rollback_parser.add_argument(
        "--start",
        type=datetime.fromisoformat,
        required=True,
        help="the first instant to withdraw",
    )
    rollback_parser.add_argument(
        "--end",
        type=datetime.fromisoformat,
        required=True,
        help="the first instant to keep",
    )
    add_command("sketch", _sketch, warehouse_options).add_argument(
        "--since", type=datetime.fromisoformat, help="default: all days"
    )
    add_command("replay", _replay, warehouse_options, output_options)
    add_command("repair-chains", _repair_chains, loader_options, output_options)
    add_command("compact", _compact, warehouse_options)
    add_command("export", _export, warehouse_options)
    stream_parser = add_command("stream", _stream, warehouse_options)
    stream_parser.add_argument("what", choices=STREAMS)
    stream_parser.add_argument("folder")
    stream_parser.add_argument(
        "--interval",
        help="such as '1 minute'; by default it ends when no input is left",
    )
    add_command("report", _report, warehouse_options, output_options).add_argument(
        "name", choices=REPORTS
    )
    add_command("sql", _sql, warehouse_options, output_options).add_argument(
        "statement"
    )
    query_parser = add_command("query", _query, output_options)
    query_parser.add_argument("name", choices=sorted(queries.available()))
    query_parser.add_argument(
        "--data", required=True, help="a folder with the tables as NAME.parquet"
    )
    return parser
