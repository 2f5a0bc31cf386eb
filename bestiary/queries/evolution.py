"""Queries over the evolution graph."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.plans import evolution, marts
from bestiary.plans.silver import current
from bestiary.queries.sql_views import statement
from bestiary.sources.folder import TableFolder
from bestiary.tables import CHAINS, MOVES, SPECIES, STATS


def hierarchy_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chain's base form and its branch count, which equals its row count in the mart."""
    folder = TableFolder(spark, data_dir)
    return evolution.base_forms(
        folder.read(CHAINS), current(folder, SPECIES, "species_name")
    )


HIERARCHY_ROOTS_SQL = statement("""
    SELECT chain_id, creature_id, species_name, count(*) AS branches
    FROM walked_stages LEFT JOIN current_species USING (creature_id) WHERE stage = 0 GROUP BY ALL
""")


def hierarchy_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evolution mart for display, deduplicated and sorted by chain, stage and creature."""
    folder = TableFolder(spark, data_dir)
    df = evolution.evolution_mart(
        folder.read(CHAINS),
        current(folder, SPECIES, "species_name"),
        keep_repeats=False,
    )
    return df.orderBy("chain_id", "stage", "creature_id")


HIERARCHY_DEPTH_SQL = statement("""
    SELECT DISTINCT chain_id, creature_id, species_name, stage
    FROM walked_stages LEFT JOIN current_species USING (creature_id) ORDER BY chain_id, stage, creature_id NULLS FIRST
""")


def chain_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each chain as an arrow-separated string of names in stage order."""
    folder = TableFolder(spark, data_dir)
    names_df = current(folder, SPECIES, "species_name")
    return evolution.chain_strings(
        evolution.stages_with_names(folder.read(CHAINS), names_df)
    )


CHAIN_STRINGS_SQL = statement("""
    SELECT chain_id, string_agg(species_name, ' -> ' ORDER BY stage, creature_id) AS evolution_chain
    FROM walked_stages LEFT JOIN current_species USING (creature_id) GROUP BY ALL
""")


def chain_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chain's size, depth, width and member with the highest stat total."""
    folder = TableFolder(spark, data_dir)
    ids_df = folder.read(SPECIES).select("creature_id").distinct()
    totals_df = marts.join_creature_attributes(
        ids_df, marts.compute_stat_totals(current(folder, STATS, "base_stat"))
    )
    return evolution.chain_summaries(
        evolution.compute_stages(folder.read(CHAINS)), totals_df
    )


CHAIN_SUMMARIES_SQL = statement("""
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY chain_id, stage) AS width
        FROM (SELECT DISTINCT * FROM walked_stages WHERE creature_id IS NOT NULL))
    SELECT chain_id, count(DISTINCT creature_id) AS creature_count, max(stage) AS max_stage, max(width) AS max_width,
           first(creature_id ORDER BY bst DESC NULLS LAST, creature_id) AS strongest_id, max(bst) AS strongest_bst
    FROM members LEFT JOIN (FROM pivoted_stats SEMI JOIN creature_species USING (creature_id)) USING (creature_id)
    GROUP BY ALL
""")


def evolution_stat_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in stat total along each evolution edge."""
    folder = TableFolder(spark, data_dir)
    return evolution.stat_gains(
        current(folder, CHAINS), current(folder, STATS, "base_stat")
    )


EVOLUTION_STAT_GAINS_SQL = statement("""
    SELECT chain_id, from_creature, to_creature, min_level, trigger_name,
           parent.bst AS from_bst, child.bst AS to_bst, child.bst - parent.bst AS bst_gain
    FROM current_chains
    LEFT JOIN pivoted_stats AS parent ON parent.creature_id = from_creature
    LEFT JOIN pivoted_stats AS child ON child.creature_id = to_creature
    WHERE from_creature IS NOT NULL AND to_creature IS NOT NULL
""")


def moves_gained_by_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the moves a creature keeps, gains and loses when it evolves."""
    folder = TableFolder(spark, data_dir)
    return evolution.move_changes(folder.read(CHAINS), folder.read(MOVES))


MOVES_GAINED_BY_EVOLUTION_SQL = statement("""
    WITH move_sets AS (
        SELECT creature_id, list(DISTINCT move_name) AS moves FROM creature_moves
        WHERE move_name IS NOT NULL GROUP BY ALL)
    SELECT from_creature, to_creature, coalesce(len(list_intersect(parent.moves, child.moves)), 0) AS kept_moves,
           coalesce(len(child.moves), 0) - kept_moves AS gained_moves,
           coalesce(len(parent.moves), 0) - kept_moves AS lost_moves
    FROM edge_links
    LEFT JOIN move_sets AS parent ON parent.creature_id = from_creature
    LEFT JOIN move_sets AS child ON child.creature_id = to_creature
""")


def evolution_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every evolution path from a base form to a final form, one per branch."""
    folder = TableFolder(spark, data_dir)
    return evolution.paths(
        folder.read(CHAINS), current(folder, SPECIES, "species_name")
    )


EVOLUTION_PATHS_SQL = statement("""
    WITH RECURSIVE paths AS (
        SELECT DISTINCT [from_creature] AS ids, coalesce(species_name, '?') AS name_path
        FROM edge_links LEFT JOIN current_species ON creature_id = from_creature
        WHERE from_creature NOT IN (SELECT to_creature FROM edge_links)
        UNION ALL
        SELECT list_append(ids, to_creature), name_path || ' -> ' || coalesce(species_name, '?')
        FROM paths
        JOIN edge_links ON from_creature = ids[-1] AND NOT list_contains(ids, to_creature)
        LEFT JOIN current_species ON creature_id = to_creature)
    SELECT array_to_string(ids, ' -> ') AS id_path, ids[1] AS root_id, ids[-1] AS leaf_id,
           len(ids) - 1 AS step_count, name_path
    FROM paths WHERE ids[-1] NOT IN (SELECT from_creature FROM edge_links)
""")


def evolution_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of the evolution graph, for ancestry lookups without recursion."""
    return evolution.closure(TableFolder(spark, data_dir).read(CHAINS))


EVOLUTION_CLOSURE_SQL = statement("""
    WITH RECURSIVE paths AS (
        SELECT DISTINCT [from_creature] AS ids FROM edge_links
        UNION ALL
        SELECT list_append(ids, to_creature)
        FROM paths JOIN edge_links ON from_creature = ids[-1] AND NOT list_contains(ids, to_creature))
    SELECT ids[1] AS ancestor_id, ids[-1] AS descendant_id, min(len(ids)) - 1 AS step_count
    FROM paths WHERE len(ids) > 1 GROUP BY ALL
""")


def evolution_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group creatures into families (connected components), merging renumbered or linked chains."""
    folder = TableFolder(spark, data_dir)
    return evolution.families(folder.read(CHAINS), folder.read(SPECIES))


EVOLUTION_FAMILIES_SQL = statement("""
    WITH RECURSIVE ends AS (
        SELECT chain_id, unnest([from_creature, to_creature]) AS creature_id FROM evolution_chains
    ), neighbours AS (
        FROM edge_links UNION SELECT to_creature, from_creature FROM edge_links
    ), kin AS (
        SELECT creature_id, creature_id AS relative
        FROM (SELECT creature_id FROM creature_species UNION SELECT creature_id FROM ends) WHERE creature_id IS NOT NULL
        UNION
        SELECT creature_id, to_creature FROM kin JOIN neighbours ON from_creature = relative)
    SELECT kin.creature_id, min(relative) AS family_id, count(DISTINCT relative) AS family_size,
           count(DISTINCT chain_id) AS chain_count
    FROM kin LEFT JOIN ends ON ends.creature_id = relative GROUP BY ALL
""")


def unreachable_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find creatures that have edges but are missing from the evolution mart, with the reason for each."""
    return evolution.unreachable(TableFolder(spark, data_dir).read(CHAINS))


UNREACHABLE_CREATURES_SQL = statement("""
    WITH RECURSIVE reach (ancestor, descendant) AS (
        FROM edge_links UNION SELECT ancestor, to_creature FROM reach JOIN edge_links ON from_creature = descendant
    ), children AS (
        SELECT DISTINCT to_creature AS creature_id FROM evolution_chains WHERE to_creature IS NOT NULL
    ), cyclic AS (
        SELECT ancestor FROM reach WHERE ancestor = descendant)
    SELECT creature_id,
           CASE WHEN creature_id IN (FROM cyclic) THEN 'on_cycle'
                WHEN creature_id IN (SELECT descendant FROM reach JOIN cyclic USING (ancestor)) THEN 'below_cycle'
                ELSE 'null_parent' END AS reason
    FROM children
    WHERE creature_id NOT IN (SELECT descendant FROM reach WHERE ancestor NOT IN (FROM children))
""")
