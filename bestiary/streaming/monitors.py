"""Monitoring tables for API health and load lag."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bestiary.functions.times import utc_hour
from bestiary.operators.joins import semi_join
from bestiary.sources.scratch import materialize
from bestiary.sources.warehouse import Warehouse
from bestiary.streaming.feeds import start
from bestiary.tables import FETCH_HEALTH, LOAD_LAG, RESPONSE_LOG


def follow_fetch_health(
    responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain request, failure and byte counts per hour and resource kind, ignoring duplicate responses.

    Incrementing counters is not idempotent, so each response is logged once, without its body, and the hours
    affected by a batch are recomputed from the log.
    """

    def process_batch(batch_df: DataFrame) -> None:
        hours_df = materialize(_with_hour(batch_df).select("hour_start").distinct())
        day_partitions = warehouse.partitions_of(FETCH_HEALTH, hours_df)

        def read_logged_responses() -> DataFrame:
            return semi_join(
                _with_hour(warehouse.read(RESPONSE_LOG, day_partitions)), hours_df
            )

        warehouse.append(
            RESPONSE_LOG,
            batch_df.distinct().join(
                read_logged_responses(), "response_id", "left_anti"
            ),
        )
        warehouse.replace_keys(
            FETCH_HEALTH, hours_df, _aggregate_hourly_health(read_logged_responses())
        )

    log_df = responses.withColumn(
        "body_bytes", F.expr("coalesce(octet_length(body), 0L)")
    )
    return start(
        log_df.select(*RESPONSE_LOG.columns),
        warehouse,
        str(FETCH_HEALTH),
        process_batch,
        interval,
    )


def follow_load_lag(
    index: DataFrame,
    details: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Track when each creature was first indexed and first loaded; see `read_load_lag`.

    Uses a union rather than a stream-stream join: either side may arrive first, and the only state
    needed is two minimum timestamps per creature.
    """
    indexed_df = index.selectExpr("creature_id", "fetched_at AS first_indexed_at")
    loaded_df = details.selectExpr("creature_id", "fetched_at AS first_loaded_at")
    events_df = indexed_df.unionByName(loaded_df, allowMissingColumns=True).filter(
        "creature_id IS NOT NULL"
    )
    return start(
        events_df,
        warehouse,
        str(LOAD_LAG),
        partial(warehouse.merge, LOAD_LAG),
        interval,
    )


def read_load_lag(warehouse: Warehouse) -> DataFrame:
    """Return the stored load lag per creature, excluding creatures whose index row has not arrived yet."""
    return warehouse.read(LOAD_LAG).filter("first_indexed_at IS NOT NULL")


def _with_hour(responses: DataFrame) -> DataFrame:
    return responses.withColumn("hour_start", utc_hour("received_at"))


def _aggregate_hourly_health(log_df: DataFrame) -> DataFrame:
    return log_df.groupBy("hour_start", "resource_kind").agg(
        F.expr("count(*) AS response_count"),
        F.expr("count_if(http_status = 200) AS ok_count"),
        F.expr("count_if(http_status <> 200) AS error_count"),
        F.expr("count_if(http_status IS NULL) AS timeout_count"),
        F.expr("sum(body_bytes) AS body_bytes"),
    )
