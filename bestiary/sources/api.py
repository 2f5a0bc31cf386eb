"""Live and recorded data sources that expose the catalogue's REST API responses as DataFrames."""

from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.json_text import parse_object
from bestiary.functions.urls import API_ROOT
from bestiary.operators.joins import semi_join, union_all
from bestiary.sources import http_client
from bestiary.sources.folder import TableFolder
from bestiary.sources.scratch import materialize
from bestiary.tables import DOCUMENT_RESPONSES, INDEX_RESPONSES, TYPE_RESPONSES

# Maps each resource kind to the table that stores its responses.
RESPONSE_TABLE_BY_KIND = {
    "creature-list": INDEX_RESPONSES,
    "creature": DOCUMENT_RESPONSES,
    "species": DOCUMENT_RESPONSES,
    "evolution-chain": DOCUMENT_RESPONSES,
    "type-list": TYPE_RESPONSES,
    "type": TYPE_RESPONSES,
}
LISTING_PATHS = {"creature-list": "creature/", "type-list": "type"}

# Serialize the client module with the tasks so executors don't need this package installed.
cloudpickle.register_pickle_by_value(http_client)


class IncompleteListingError(RuntimeError):
    """Raised when a non-final page of a live listing is invalid or incomplete, so items would be missing."""


class Api(Protocol):
    """Interface for fetching rows in the response schema. A URL may yield zero or more rows.

    Results are stable: re-evaluating a DataFrame returns the same rows without sending new requests.
    """

    root: str

    def listing(self, kind: str) -> DataFrame:
        """Return the responses for all pages of a listing."""

    def get(self, kind: str, requests_df: DataFrame) -> DataFrame:
        """Return the responses for the `url` column of `requests_df`."""


class RecordedApi:
    """Replays recorded responses from a directory of tables."""

    def __init__(self, recording: TableFolder, root: str = API_ROOT):
        self.recording = recording
        self.root = root

    def listing(self, kind: str) -> DataFrame:
        """Return the responses for all pages of a listing. The index table holds only these, so it isn't filtered."""
        table = RESPONSE_TABLE_BY_KIND[kind]
        responses_df = self.recording.read(table)
        return (
            responses_df
            if table is INDEX_RESPONSES
            else responses_df.filter(F.col("resource_kind") == kind)
        )

    def get(self, kind: str, requests_df: DataFrame) -> DataFrame:
        """Return all recorded responses whose URL exactly matches a requested URL."""
        return semi_join(
            self.recording.read(RESPONSE_TABLE_BY_KIND[kind]), requests_df.select("url")
        )


class LiveApi:
    """Fetches URLs on the executors, using at most `connections` concurrent connections.

    A retried task resends its requests, which is safe because GET is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str = API_ROOT,
        *,
        client: http_client.HttpClient = http_client.HttpClient(),
        connections: int | None = None,
        page_size: int = 5_000,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.client = client
        self.connections = connections or spark.sparkContext.defaultParallelism
        self.page_size = page_size

    def listing(self, kind: str) -> DataFrame:
        """Fetch all pages of a listing in batches that double in size.

        Pagination ends only on a valid page whose `next` is null, or that has no `next` and isn't full.
        The first page determines the effective page size, since the server may cap the requested limit.
        Raises `IncompleteListingError` instead of returning partial results.
        """
        prefix = f"{self.root}/{LISTING_PATHS[kind]}?limit={self.page_size}&offset="
        batches = []
        start_page = 0
        end_page = 1
        items_per_page = 1
        while True:
            urls_df = self.spark.range(start_page, end_page).select(
                F.concat(F.lit(prefix), F.col("id") * items_per_page).alias("url")
            )
            batches.append(self.get(kind, urls_df))
            last_offset, incomplete_offset, max_items = _summarize_pages(
                batches[-1], items_per_page
            )
            if incomplete_offset is not None and (
                last_offset is None or incomplete_offset < last_offset
            ):
                raise IncompleteListingError(
                    f"{prefix}{incomplete_offset} gave no usable, full page."
                )
            if last_offset is not None:
                return union_all(batches).filter(_offset() <= last_offset)
            start_page, end_page, items_per_page = (
                end_page,
                end_page * 2,
                items_per_page if start_page else max_items,
            )

    def get(self, kind: str, requests_df: DataFrame) -> DataFrame:
        """Fetch one response per distinct URL and materialize the results in the checkpoint directory."""
        urls_df = (
            requests_df.select("url")
            .filter("url IS NOT NULL")
            .distinct()
            .repartition(self.connections, "url")
        )
        responses_df = urls_df.mapInArrow(
            self.client.batch_fetcher(f"{self.root}/"), http_client.ANSWER_SCHEMA
        )
        metadata_columns = {
            "response_id": F.xxhash64("url", "received_at"),
            "resource_kind": F.lit(kind),
        }
        return materialize(
            responses_df.withColumns(metadata_columns).select(
                *DOCUMENT_RESPONSES.columns
            )
        )


def _offset() -> Column:
    return F.substring_index("url", "=", -1).cast("bigint")


def _summarize_pages(pages_df: DataFrame, items_per_page: int) -> Row:
    """Return (first terminal page offset, first offset with fewer than `items_per_page` items, max item count)."""
    page = F.when(
        F.expr("http_status = 200"),
        parse_object("body", "next string, results array<string>"),
    )
    parsed_df = pages_df.withColumn("page", page).withColumn(
        "items", F.expr("array_size(page.results)")
    )
    has_next_key = F.array_contains(F.json_object_keys("body"), "next")
    is_last = F.expr("items IS NOT NULL AND page.next IS NULL") & (
        has_next_key | (F.col("items") < items_per_page)
    )
    is_incomplete = F.expr(f"coalesce(items, 0) < {items_per_page}")
    return parsed_df.agg(
        F.min(F.when(is_last, _offset())),
        F.min(F.when(is_incomplete, _offset())),
        F.max("items"),
    ).first()
