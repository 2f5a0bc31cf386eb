"""Streaming sources and the shared foreachBatch query runner."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bestiary.sources.folder import TableFolder
from bestiary.sources.scratch import create_scratch_folder, temporary_results
from bestiary.sources.warehouse import Warehouse
from bestiary.tables import Table


def read_file_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int = 1_000
) -> DataFrame:
    """Read the Parquet files arriving in the directory `path` as a stream."""
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay(folder: TableFolder, table: Table, num_batches: int = 3) -> DataFrame:
    """Replay a stored table as a stream of approximately `num_batches` micro-batches.

    The file source consumes whole files, so a table with too few is first split into more, preserving row order.
    """
    df, path = folder.read(table), folder.path(table)
    row_count, file_count = df.selectExpr(
        "count(*)", "count(DISTINCT _metadata.file_path)"
    ).first()
    if file_count < max(num_batches, 2):
        path = f"{create_scratch_folder(folder.spark, 'feed')}/rows"
        df.write.option(
            "maxRecordsPerFile", math.ceil(row_count / num_batches)
        ).parquet(path)
        file_count = (
            folder.spark.read.schema(table.schema)
            .parquet(path)
            .select("_metadata.file_path")
            .distinct()
            .count()
        )
    return read_file_stream(
        folder.spark, path, table, max(math.ceil(file_count / num_batches), 1)
    )


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` on each micro-batch.

    The query triggers every `interval`; without one, it processes all available input and stops.
    The checkpoint is stored in the warehouse under `name`, so a restarted query resumes from it.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, _: int) -> None:
        with temporary_results():
            process_batch(batch_df)

    writer = stream_df.writeStream.foreachBatch(process_batch_with_cleanup)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.location}/_streams/{name}"
    ).start()
