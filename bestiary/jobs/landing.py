"""Jobs that land raw responses, quarantine invalid ones, and load documents from files."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.functions.times import instant
from bestiary.operators.joins import join_on_values, look_up, union_all
from bestiary.plans import documents, responses
from bestiary.sources.api import Api
from bestiary.sources.json_lines import read_json_lines, write_json_lines
from bestiary.sources.scratch import materialize, temporary_results
from bestiary.sources.warehouse import Warehouse
from bestiary.tables import ANSWERS, DETAILS, QUARANTINE, REJECTS, Table


def land_creature_responses(
    warehouse: Warehouse, api: Api, requests: DataFrame
) -> None:
    """Append one row per request (creature_id, url) to the landing table, including failed or missing responses."""
    with temporary_results():
        requests_df = materialize(requests.select("creature_id", "url"))
        responses_df = responses.select_best_responses(
            responses.with_reject_reason(api.get("creature", requests_df))
        )
        # Force a sort-merge join: bodies compress so well that their on-disk size could trigger a broadcast.
        warehouse.append(
            ANSWERS,
            look_up(requests_df, responses_df.hint("merge"), "url").fillna(
                {"usable": False}
            ),
        )


def find_new_rejects(
    warehouse: Warehouse,
    job: str,
    checked_df: DataFrame,
    days: Sequence[str] | None = None,
) -> DataFrame:
    """Return the unusable responses that `job` has not yet written to the rejects table on any of `days`."""
    rejected_df = (
        checked_df.filter("reason IS NOT NULL")
        .withColumn("job", F.lit(job))
        .selectExpr(*REJECTS.columns)
    )
    return rejected_df.distinct().join(
        warehouse.read(REJECTS, days), ["job", "response_id"], "left_anti"
    )


def quarantine(
    warehouse: Warehouse, landing_dfs: Mapping[Table, DataFrame], strict: bool = False
) -> None:
    """Rebuild the quarantine table from the distinct unusable responses, with their bodies and reject reasons.

    `recovered` indicates whether the same URL also has a usable response. With `strict`, an HTTP error
    status raises `HttpError` after the table is written.
    """
    responses_df = union_all(
        df.withColumn("table_name", F.lit(table.name))
        for table, df in landing_dfs.items()
    )
    rejected_body = F.expr("if(reason IS NULL, NULL, body)")
    with temporary_results():
        checked_df = materialize(
            responses.with_reject_reason(responses_df).withColumn("body", rejected_body)
        )
        usable_urls = (
            checked_df.filter("reason IS NULL")
            .selectExpr("table_name", "url", "true AS recovered")
            .distinct()
        )
        rejected_df = checked_df.filter("reason IS NOT NULL").distinct()
        rejected_df = join_on_values(
            rejected_df, usable_urls, ["table_name", "url"], "left"
        )
        warehouse.replace(QUARANTINE, rejected_df.fillna({"recovered": False}))
        if strict:
            responses.raise_on_http_error(checked_df)


def load_creature_files(
    warehouse: Warehouse, path: str, quarantine_path: str, run_time: datetime
) -> DataFrame:
    """Append a folder of creature documents to bronze details, and return the appended rows.

    Lines that are not well-formed JSON objects are appended to the folder `quarantine_path`.
    """
    lines_df = materialize(
        read_json_lines(warehouse.spark, path, documents.creature_fields(DETAILS))
    )
    write_json_lines(lines_df.filter("doc IS NULL"), "body", quarantine_path, "append")
    details_df = documents.flatten_creatures(
        lines_df.filter("doc IS NOT NULL").withColumn("fetched_at", instant(run_time)),
        DETAILS,
    )
    warehouse.append(DETAILS, details_df)
    return details_df
