"""Worklists of known upstream resources that are not loaded yet. The tables themselves are the only state."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.functions.urls import API_ROOT, chain_url, species_url
from bestiary.operators.joins import missing_from_any
from bestiary.plans.silver import get_current_rows
from bestiary.tables import ABILITIES, DETAILS, INDEX, MOVES, STATS, TYPES, Table

MISSING_FLAGS = {
    DETAILS: "missing_details",
    TYPES: "missing_types",
    STATS: "missing_stats",
    ABILITIES: "missing_abilities",
    MOVES: "missing_moves",
}


def get_latest_urls(index: DataFrame) -> DataFrame:
    """Return (creature_id, url) with the latest URL of each indexed creature. Null ids form a single key."""
    return get_current_rows(index, INDEX, "url")


def missing_details(
    creatures: DataFrame, loaded_tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return the `creatures` missing from any of `loaded_tables`, with a flag column for each table."""
    targets = {MISSING_FLAGS[table]: df for table, df in loaded_tables.items()}
    return missing_from_any(creatures, targets, ["creature_id"])


def find_missing_species(
    index: DataFrame, species: DataFrame, api_root: str = API_ROOT
) -> DataFrame:
    """Return (creature_id, url) for indexed creatures without a species row."""
    indexed_ids = (
        index.filter("creature_id IS NOT NULL").select("creature_id").distinct()
    )
    missing_ids = indexed_ids.join(
        species.select("creature_id").distinct(), "creature_id", "left_anti"
    )
    return missing_ids.withColumn("url", species_url("creature_id", api_root))


def get_type_urls(listed_types: DataFrame) -> DataFrame:
    """Return (source_type, url) for each distinct non-null name in the type listing."""
    return (
        listed_types.filter("name IS NOT NULL")
        .groupBy(F.expr("name AS source_type"))
        .agg(F.expr("max(url) AS url"))
    )


def find_missing_relations(listed_types: DataFrame, relations: DataFrame) -> DataFrame:
    """Return (source_type, url) for listed types that don't yet appear as a source type in `relations`."""
    return get_type_urls(listed_types).join(
        relations.select("source_type").distinct(), "source_type", "left_anti"
    )


def find_missing_chains(
    species: DataFrame, chains: DataFrame, api_root: str = API_ROOT
) -> DataFrame:
    """Return (url, species_count) for chains referenced by any species version that have no loaded edges.

    A single-creature chain has no edges, so it is always reported as missing.
    """
    referenced_chains = species.groupBy(F.expr("evolution_chain_url AS url")).agg(
        F.expr("count(DISTINCT creature_id) AS species_count")
    )
    return referenced_chains.join(
        chains.select(chain_url("chain_id", api_root).alias("url")).distinct(),
        "url",
        "left_anti",
    )


def find_incomplete_chains(chains: DataFrame, api_root: str = API_ROOT) -> DataFrame:
    """Return (chain_id, url) for chains that were loaded while one of their species was still missing."""
    incomplete_ids = (
        chains.filter("from_creature IS NULL OR to_creature IS NULL")
        .select("chain_id")
        .distinct()
    )
    return incomplete_ids.withColumn("url", chain_url("chain_id", api_root))
