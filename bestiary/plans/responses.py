"""Validation of API responses and deduplication by URL.

A response is usable if its status is 200 and its body is a single well-formed JSON object. A URL's
document is its latest usable response.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.functions.json_text import is_json_object, parse_object
from bestiary.operators.latest import latest_per_key
from bestiary.sources.http_client import NOT_REQUESTED

RECENCY_COLUMNS = ("received_at", "response_id")


class HttpError(RuntimeError):
    """Raised when a job in strict mode encounters a response with an error status."""


def with_reject_reason(responses: DataFrame) -> DataFrame:
    """Add a `reason` column with each response's rejection reason, or null if it is usable."""
    reason = (
        F.when(
            F.isnull("http_status") & (F.col("body") == NOT_REQUESTED), "not_requested"
        )
        .when(F.expr("http_status IS NULL"), "no_answer")
        .when(F.expr("http_status <> 200"), "http_error")
        .when(is_json_object("body"), None)
        .when(
            F.coalesce(F.btrim("body", F.lit(" \t\r\n")), F.lit("")) == "", "empty_body"
        )
        .otherwise("bad_document")
    )
    return responses.withColumn("reason", reason)


def raise_on_http_error(validated: DataFrame) -> None:
    """Raise `HttpError` if any response has an error status. Requires the `reason` column."""
    if (
        first_error := validated.filter("reason = 'http_error'")
        .select("url", "http_status")
        .first()
    ):
        raise HttpError(
            f"{first_error.url} answered with status {first_error.http_status}."
        )


def select_best_responses(validated: DataFrame) -> DataFrame:
    """Return each URL's latest usable response, falling back to its latest response, with a `usable` flag."""
    flagged = validated.withColumn("usable", F.isnull("reason"))
    return latest_per_key(
        flagged, ["url"], ["usable", *RECENCY_COLUMNS, "http_status", "body"]
    )


def documents(validated: DataFrame) -> DataFrame:
    """Return (url, body) of the latest usable response for each URL that has one."""
    return latest_per_key(
        validated.filter("reason IS NULL"), ["url"], [*RECENCY_COLUMNS, "body"]
    ).select("url", "body")


def parse_usable(responses: DataFrame, resource_kind: str, fields: str) -> DataFrame:
    """Return the usable responses of `resource_kind`, with the body parsed into the struct column `doc`.

    Duplicates are kept so that callers can deduplicate after projecting to fewer columns.
    """
    successful = responses.filter(
        (F.col("resource_kind") == resource_kind) & F.expr("http_status = 200")
    )
    # Filter by exploding an array of zero or one elements; a predicate would parse the body twice.
    return successful.withColumn(
        "doc", F.explode(F.array_compact(F.array(parse_object("body", fields))))
    )
