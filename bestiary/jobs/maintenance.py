"""Jobs that repair gaps left by failed or early loads and compact the history from repeated loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.functions.json_text import parse_object
from bestiary.jobs.ingest import Loader
from bestiary.operators.joins import join_on_values, missing_from_any
from bestiary.operators.latest import latest_per_key
from bestiary.plans import documents, history
from bestiary.plans.quality import count_rows_per_fetch
from bestiary.plans.silver import get_current_rows
from bestiary.plans.worklists import MISSING_FLAGS, find_incomplete_chains
from bestiary.sources.scratch import materialize
from bestiary.sources.warehouse import Warehouse
from bestiary.tables import CHAIN_RELOADS, CHAINS, CHILD_TABLES, DETAILS, MOVES

FETCH_KEY = ("creature_id", "fetched_at")


def replay_raw_documents(warehouse: Warehouse) -> DataFrame:
    """Backfill fetches missing from the child tables using the raw documents in bronze details.

    Rows are appended with the id and timestamp of their original fetch, which makes the job
    idempotent. Returns the number of rows restored per table and fetch.
    """
    details_df = warehouse.read(DETAILS).filter("creature_id IS NOT NULL")
    child_dfs = {MISSING_FLAGS[table]: warehouse.read(table) for table in CHILD_TABLES}
    # Find gaps using keys alone, so that only the affected documents are compared and parsed.
    missing_df = materialize(
        missing_from_any(details_df.select(*FETCH_KEY).distinct(), child_dfs, FETCH_KEY)
    )
    deduplicated_df = latest_per_key(
        join_on_values(details_df, missing_df, FETCH_KEY),
        missing_df.columns,
        ["raw_json"],
    )
    doc = parse_object("raw_json", documents.creature_fields(*CHILD_TABLES))
    parsed_df = materialize(
        deduplicated_df.select(doc.alias("doc"), *missing_df.columns)
    )

    creatures_df = parsed_df.withColumn(
        "doc", F.col("doc").withField("id", F.col("creature_id"))
    ).drop("creature_id")
    restored_dfs = {
        table: documents.flatten_creatures(
            creatures_df.filter(MISSING_FLAGS[table]), table
        )
        for table in CHILD_TABLES
    }
    warehouse.append_all(restored_dfs)
    return count_rows_per_fetch(restored_dfs).withColumnRenamed(
        "row_count", "restored_rows"
    )


def repair_chain_endpoints(loader: Loader) -> DataFrame:
    """Load missing species, reload every chain with a null endpoint, and return the new edges.

    The new edges replace all silver edges of their chain and are also appended to bronze. The reload is
    recorded so that later silver rebuilds and updates use the new edges and exclude the superseded ones.
    """
    warehouse = loader.warehouse
    loader.load_species()
    reloaded_df, edges_df = loader.reload_chains(
        find_incomplete_chains(warehouse.read(CHAINS), loader.api.root)
    )
    warehouse.append(CHAIN_RELOADS, reloaded_df)
    warehouse.replace_keys(
        CHAINS.silver,
        reloaded_df.select("chain_id"),
        get_current_rows(edges_df, CHAINS),
    )
    return edges_df


def compact_moves(warehouse: Warehouse, moves: DataFrame | None = None) -> None:
    """Compact the stored moves history, or `moves` if given, and overwrite the table with the result.

    The old history is retained until the new one is fully written.
    """
    warehouse.recover(MOVES)
    warehouse.replace(
        MOVES, history.compact_moves(warehouse.read(MOVES) if moves is None else moves)
    )
