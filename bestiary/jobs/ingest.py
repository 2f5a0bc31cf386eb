"""Ingest data from the API into bronze.

Each load finds the missing keys, requests them, and appends the rows parsed from valid responses.
Invalid responses go to the rejects table and their keys stay pending, so every load is safe to
rerun.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.functions.times import instant
from bestiary.jobs.landing import find_new_rejects
from bestiary.operators.joins import look_up, semi_join
from bestiary.operators.ranking import with_batch_number
from bestiary.plans import differences, documents, responses, worklists
from bestiary.plans.chain_trees import chain_edges, chain_nodes
from bestiary.plans.silver import get_current_rows
from bestiary.sources.api import Api
from bestiary.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
    temporary_results,
)
from bestiary.sources.warehouse import Warehouse
from bestiary.tables import (
    CHAINS,
    DETAIL_TABLES,
    INDEX,
    REJECTS,
    RELATIONS,
    SPECIES,
    Table,
)


@dataclass(frozen=True)
class Loader:
    """Load API data into bronze for one run, setting `fetched_at` to `run_time` on every appended row.

    With `strict`, an HTTP error status fails a load before it writes to bronze. The optional `max_keys`
    argument caps requests to a rate-limited API; by default a load processes all pending keys.
    """

    warehouse: Warehouse
    api: Api
    run_time: datetime
    strict: bool = False

    def load_index(self) -> DataFrame:
        """Append the full creature listing to the index, and return the appended rows."""
        checked_responses = responses.with_reject_reason(
            self.api.listing("creature-list")
        )
        return self._append(
            INDEX,
            "index",
            checked_responses,
            self._stamp(documents.index_rows(_parse_listing_pages(checked_responses))),
        )

    def pending_details(self) -> DataFrame:
        """Return the indexed creatures missing from any of the five detail tables, with their latest URL."""
        return worklists.missing_details(
            worklists.get_latest_urls(self.warehouse.read(INDEX)), self._detail_tables()
        )

    def load_details(self, max_keys: int | None = None) -> DataFrame:
        """Append each pending creature's document to all five detail tables, and return one row per creature.

        The five appends aren't atomic. If any fail, the error is raised and the next run reloads the
        creatures still missing from a table; the resulting rows are deduplicated in silver.
        """
        requests = materialize(
            _limit_requests(self.pending_details(), "creature_id", max_keys)
        )
        return self._append_details(requests, self._request("creature", requests))

    def drain_details(self, batch_size: int | None = None) -> DataFrame:
        """Load the pending creatures in batches, attempting each once, and return those still pending.

        `reason` is 'no_response', 'failed' (no valid response) or 'incomplete' (the document has an empty
        array or a mismatched id). The worklist is materialized first, so these creatures can't block the rest.
        `batch_size` defaults to half the worklist, rounded up.
        """
        pending = materialize(self.pending_details().select("creature_id", "url"))
        pending_count = pending.count()
        batch_size = (
            max(1, math.ceil(pending_count / 2)) if batch_size is None else batch_size
        )
        worklist = materialize(with_batch_number(pending, "creature_id", batch_size))
        outcomes_path = str(create_scratch_folder(self.warehouse.spark, "outcomes"))
        for batch_no in range(1, math.ceil(pending_count / batch_size) + 1):
            requests = worklist.filter(f"batch_no = {batch_no}")
            with temporary_results():
                checked_responses = self._request("creature", requests)
                self._append_details(requests, checked_responses)
                checked_responses.selectExpr(
                    "url", "reason IS NULL AS usable"
                ).write.mode("append").parquet(outcomes_path)

        attempts = self.warehouse.spark.read.schema(
            "url string, usable boolean"
        ).parquet(outcomes_path)
        outcomes = attempts.groupBy("url").agg(F.expr("bool_or(usable) AS loaded"))
        still_pending = look_up(
            worklists.missing_details(worklist, self._detail_tables()), outcomes, "url"
        )
        return still_pending.selectExpr(
            "creature_id",
            "url",
            "CASE WHEN loaded THEN 'incomplete' WHEN NOT loaded THEN 'failed' ELSE 'no_response' END AS reason",
            f"{' + '.join(f'bigint({flag})' for flag in worklists.MISSING_FLAGS.values())} AS missing_tables",
        )

    def load_species(self, max_keys: int | None = None) -> DataFrame:
        """Append the missing species of indexed creatures, and return the appended rows."""
        pending = worklists.find_missing_species(
            self.warehouse.read(INDEX), self.warehouse.read(SPECIES), self.api.root
        )
        checked_responses, species_docs = self._documents(
            "species", _limit_requests(pending, "creature_id", max_keys)
        )
        species = documents.species_rows(
            documents.parse_documents(species_docs, documents.SPECIES_FIELDS)
        )
        return self._append(SPECIES, "species", checked_responses, species)

    def load_relations(self, max_keys: int | None = None) -> DataFrame:
        """Append the damage relations of listed types that have none yet, and return the appended rows."""
        listing = responses.with_reject_reason(self.api.listing("type-list"))
        pending = worklists.find_missing_relations(
            documents.explode_listing_items(_parse_listing_pages(listing)),
            self.warehouse.read(RELATIONS),
        )
        checked_responses, type_docs = self._documents(
            "type", _limit_requests(pending, "source_type", max_keys)
        )
        relations = documents.relation_rows(
            documents.parse_documents(type_docs, documents.TYPE_FIELDS)
        )
        return self._append(
            RELATIONS, "relations", listing.unionByName(checked_responses), relations
        )

    def load_changed_relations(self) -> DataFrame:
        """Refetch the loaded types, append the multipliers that have changed, and return the appended rows."""
        listing = responses.with_reject_reason(self.api.listing("type-list"))
        stored_relations = get_current_rows(self.warehouse.read(RELATIONS), RELATIONS)
        loaded_types = semi_join(
            worklists.get_type_urls(
                documents.explode_listing_items(_parse_listing_pages(listing))
            ),
            stored_relations.select("source_type"),
        )
        checked_responses, type_docs = self._documents("type", loaded_types)
        fetched_relations = documents.relation_rows(
            documents.parse_documents(type_docs, documents.TYPE_FIELDS)
        )
        changes = self._stamp(
            differences.changed_relations(fetched_relations, stored_relations)
        )
        return self._append(
            RELATIONS, "relations", listing.unionByName(checked_responses), changes
        )

    def load_chains(self) -> DataFrame:
        """Append the edges of missing chains referenced by a species, and return the appended rows.

        Run this after the species load: an edge whose species is still missing gets a null endpoint.
        """
        pending = worklists.find_missing_chains(
            self.warehouse.read(SPECIES), self.warehouse.read(CHAINS), self.api.root
        )
        checked_responses, chain_docs = self._documents(
            "evolution-chain", pending.select("url")
        )
        return self._append_edges(
            checked_responses,
            chain_nodes(chain_docs).withColumnRenamed("document_id", "chain_id"),
        )

    def reload_chains(self, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Reload the chains in `requests` (chain_id, url), storing them under the requested ids.

        Returns (chain_id, fetched_at) for the chains with a valid response, and the appended rows.
        """
        checked_responses, chain_docs = self._documents("evolution-chain", requests)
        return materialize(
            chain_docs.select("chain_id", "fetched_at")
        ), self._append_edges(checked_responses, chain_nodes(chain_docs))

    def _documents(
        self, resource_type: str, requests: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Fetch `requests`; return all responses with reject reasons, and the successful requests with their bodies."""
        # Materialize the worklist first, because it is derived from the tables this load appends to.
        requests = materialize(requests)
        checked_responses = self._request(resource_type, requests)
        return checked_responses, self._with_documents(requests, checked_responses)

    def _request(self, resource_type: str, requests: DataFrame) -> DataFrame:
        return responses.with_reject_reason(self.api.get(resource_type, requests))

    def _prepare(
        self, job_name: str, checked_responses: DataFrame, df: DataFrame
    ) -> tuple[DataFrame, int]:
        """Materialize and count `df` while concurrently appending invalid responses to the rejects table."""
        df_and_count, _ = self.warehouse.run_together(
            [
                lambda: materialize_with_metrics(df, "count(*)"),
                lambda: self.warehouse.append(
                    REJECTS,
                    find_new_rejects(self.warehouse, job_name, checked_responses),
                ),
            ]
        )
        if self.strict:
            responses.raise_on_http_error(checked_responses)
        return df_and_count

    def _with_documents(
        self, requests: DataFrame, checked_responses: DataFrame
    ) -> DataFrame:
        """Return the requests that have a valid response, with the document `body` and `fetched_at`."""
        return self._stamp(
            look_up(requests, responses.documents(checked_responses), "url").filter(
                "body IS NOT NULL"
            )
        )

    def _stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumn("fetched_at", instant(self.run_time))

    def _append(
        self, table: Table, job_name: str, checked_responses: DataFrame, df: DataFrame
    ) -> DataFrame:
        df, row_count = self._prepare(
            job_name, checked_responses, df.selectExpr(*table.columns)
        )
        if row_count:
            self.warehouse.append(table, df)
        return df

    def _append_edges(
        self, checked_responses: DataFrame, nodes: DataFrame
    ) -> DataFrame:
        return self._append(
            CHAINS,
            "chains",
            checked_responses,
            chain_edges(nodes, self.warehouse.read(SPECIES)),
        )

    def _append_details(
        self, requests: DataFrame, checked_responses: DataFrame
    ) -> DataFrame:
        """Parse each document once and append to the five detail tables; each append reads only the columns it needs."""
        creature_docs = self._with_documents(
            requests.selectExpr("creature_id AS index_id", "url"), checked_responses
        )
        parsed_docs = documents.parse_documents(
            creature_docs, documents.creature_fields(*DETAIL_TABLES)
        )
        creatures, _ = self._prepare("details", checked_responses, parsed_docs)
        self.warehouse.append_all(
            {
                table: documents.flatten_creatures(creatures, table)
                for table in DETAIL_TABLES
            }
        )
        detail_columns = ["creature_id", "height", "weight", "base_experience"]
        return documents.detail_rows(creatures).select(
            "index_id",
            "url",
            *detail_columns,
            *documents.child_row_counts(),
            "fetched_at",
        )

    def _detail_tables(self) -> Mapping[Table, DataFrame]:
        return {table: self.warehouse.read(table) for table in DETAIL_TABLES}


def _parse_listing_pages(checked_responses: DataFrame) -> DataFrame:
    return documents.parse_documents(
        responses.documents(checked_responses), documents.LISTING_FIELDS
    )


def _limit_requests(
    requests: DataFrame, sort_key: str, max_keys: int | None
) -> DataFrame:
    return requests if max_keys is None else requests.orderBy(sort_key).limit(max_keys)
