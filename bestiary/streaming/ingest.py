"""Exactly-once streaming ingestion of creature responses into bronze.

The stream writes the same tables as the batch load, adding a `response_id` column that serves as the
deduplication key and that other readers ignore. Duplicates of a response share its timestamp, so
deduplication only scans the day partitions covered by the batch.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bestiary.functions.json_text import parse_object
from bestiary.jobs.landing import find_new_rejects
from bestiary.operators.joins import semi_join
from bestiary.plans import documents
from bestiary.plans.responses import with_reject_reason
from bestiary.sources.scratch import materialize
from bestiary.sources.warehouse import Warehouse
from bestiary.streaming.feeds import start
from bestiary.tables import DETAIL_TABLES, DETAILS, REJECTS, Table

JOB = "details_stream"


def load_details(
    responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Stream valid creature responses into the five detail tables, using `received_at` as `fetched_at`."""
    # Only the first batch after startup can be a replay of a partially written batch.
    maybe_replayed = True

    def process_batch(batch_df: DataFrame) -> None:
        nonlocal maybe_replayed
        append_responses(warehouse, batch_df, maybe_replayed)
        maybe_replayed = False

    return start(
        responses.filter("resource_kind = 'creature'"),
        warehouse,
        JOB,
        process_batch,
        interval,
    )


def append_responses(
    warehouse: Warehouse, batch_df: DataFrame, maybe_replayed: bool
) -> None:
    """Append a batch of creature responses, skipping rows that were already written.

    Normally a response in the details table has been written to all tables, so it is skipped before parsing.
    After an interrupted write, any table may hold any part of the batch, so each is compared row by row.
    """
    day_partitions = warehouse.partitions_of(REJECTS, batch_df)
    # Deduplication and the anti join both use response_id, so the bodies are shuffled only once.
    batch_df = batch_df.dropDuplicates(["response_id"])
    if not maybe_replayed:
        batch_df = batch_df.join(
            warehouse.read(_with_response_id(DETAILS), day_partitions),
            "response_id",
            "left_anti",
        )

    doc_col = F.when(
        F.expr("http_status = 200"),
        parse_object("body", documents.creature_fields(*DETAIL_TABLES)),
    )
    parsed_df = materialize(batch_df.withColumn("doc", doc_col))
    creatures_df = parsed_df.filter("doc IS NOT NULL").withColumnRenamed(
        "received_at", "fetched_at"
    )

    def get_new_rows(table: Table) -> DataFrame:
        df = documents.flatten_creatures(creatures_df, table, "response_id")
        if maybe_replayed and warehouse.exists(table):
            return df.exceptAll(
                semi_join(
                    warehouse.read(_with_response_id(table), day_partitions),
                    creatures_df.select("response_id"),
                )
            )
        return df

    rejects_df = find_new_rejects(
        warehouse,
        JOB,
        with_reject_reason(parsed_df.filter("doc IS NULL")),
        day_partitions,
    )
    warehouse.append_all(
        {
            REJECTS: rejects_df,
            **{
                _with_response_id(table): get_new_rows(table) for table in DETAIL_TABLES
            },
        }
    )


def _with_response_id(table: Table) -> Table:
    return replace(table, schema=f"{table.schema}, response_id bigint")
