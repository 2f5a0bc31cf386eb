"""Build the evolution mart and analyse the evolution graph.

`chains` can be either the history or the current edges, since only distinct edges are used. The graph
should be a forest, but the data has null endpoints, multiple parents, cross-chain edges and cycles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.operators import graphs
from bestiary.operators.joins import join_on_values, look_up
from bestiary.plans.marts import compute_stat_totals
from bestiary.plans.reports import get_distinct_moves
from bestiary.sources.scratch import materialize, materialize_with_metrics
from bestiary.tables import CHAINS, EVOLUTION

PATH_SEPARATOR = " -> "
_COPIES_PER_BLOCK = 10_000
_CHECKED_COPIES = "coalesce(copies, raise_error('A creature is reached by more walks than can be listed.'))"


def links(chains: DataFrame) -> DataFrame:
    """Return the distinct (src, dst) edges with non-null endpoints, across all chains."""
    resolved = chains.filter("from_creature IS NOT NULL AND to_creature IS NOT NULL")
    return resolved.selectExpr("from_creature AS src", "to_creature AS dst").distinct()


def compute_stages(chains: DataFrame) -> DataFrame:
    """Return (chain_id, creature_id, stage, copies): the evolution mart with duplicates counted in `copies`.

    Each outgoing edge of a root emits that root at stage 0, so a root with two edges starts two walks.
    Each walk follows all outgoing edges, in any chain, and emits the destination at the next stage under
    that edge's chain. Raises `graphs.CycleError` if a cycle is reachable from a root.
    """
    edges, root_edges = _classify_edges(chains)
    start_nodes = (
        root_edges.filter("src IS NOT NULL")
        .groupBy(F.expr("src AS node"))
        .agg(F.expr("count(*) AS walks"))
    )
    walk_counts = graphs.count_walks(start_nodes, _non_leaf_links(edges, "to_junction"))

    traversed_edges = join_on_values(
        edges, walk_counts.withColumnRenamed("node", "src"), ["src"]
    )
    roots = root_edges.groupBy("chain_id", "src").count()
    return roots.selectExpr(
        "chain_id", "src AS creature_id", "0L AS stage", "count AS copies"
    ).unionByName(
        traversed_edges.selectExpr(
            "chain_id", "dst AS creature_id", "depth + 1 AS stage", "walks AS copies"
        )
    )


def base_forms(chains: DataFrame, species: DataFrame) -> DataFrame:
    """Return each chain's root creatures (those with no incoming edges), with their out-degree as `branches`."""
    _, root_edges = _classify_edges(chains)
    by_root = root_edges.groupBy("chain_id", F.expr("src AS creature_id"))
    enriched = look_up(
        by_root.agg(F.expr("count(*) AS branches")), species, "creature_id"
    )
    return enriched.select("chain_id", "creature_id", "species_name", "branches")


def stages_with_names(chains: DataFrame, species: DataFrame) -> DataFrame:
    """Return the output of `compute_stages` with each creature's current `species_name`."""
    return look_up(
        compute_stages(chains),
        species.select("creature_id", "species_name"),
        "creature_id",
    )


def evolution_mart(
    chains: DataFrame, species: DataFrame, keep_repeats: bool = True
) -> DataFrame:
    """Return the stage and name of every creature reachable from a root, either once per walk or deduplicated."""
    stages = stages_with_names(chains, species)
    if not keep_repeats:
        return stages.select(*EVOLUTION.columns).distinct()
    # Generate duplicates in blocks to bound the array size.
    blocks = stages.selectExpr(
        "*",
        f"explode(sequence(0L, {_CHECKED_COPIES} - 1, {_COPIES_PER_BLOCK}L)) AS done",
    )
    # Blocks are tiny until exploded, so set an explicit partition count to stop AQE from coalescing them.
    num_partitions = int(chains.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = blocks.repartition(
        num_partitions, "chain_id", "creature_id", "stage", "done"
    )
    exploded = blocks.selectExpr(
        "*", f"explode(sequence(1L, least(copies - done, {_COPIES_PER_BLOCK}L)))"
    )
    return exploded.select(*EVOLUTION.columns)


def chain_strings(evolution: DataFrame) -> DataFrame:
    """Concatenate each chain's names in stage order, separated by arrows. Skips nulls and keeps duplicates.

    `evolution` is the mart or `stages_with_names` output. A branching chain is listed in level order, not as a path.
    """
    if "copies" in evolution.columns:
        repeated_name = f"concat(species_name, repeat(concat('{PATH_SEPARATOR}', species_name), int({_CHECKED_COPIES} - 1)))"
        evolution = evolution.withColumn("species_name", F.expr(repeated_name))
    return evolution.groupBy("chain_id").agg(
        F.expr(
            f"listagg(species_name, '{PATH_SEPARATOR}') WITHIN GROUP (ORDER BY stage, creature_id) AS evolution_chain"
        )
    )


def chain_summaries(evolution: DataFrame, complete_mart: DataFrame) -> DataFrame:
    """Return each chain's size, depth, maximum width and strongest member, from the mart or `compute_stages` output."""
    members = (
        evolution.filter("creature_id IS NOT NULL")
        .select("chain_id", "creature_id", "stage")
        .distinct()
    )
    members = materialize(members)
    stage_metrics = (
        members.groupBy("chain_id", "stage")
        .count()
        .groupBy("chain_id")
        .agg(F.expr("max(stage) AS max_stage"), F.expr("max(count) AS max_width"))
    )
    member_metrics = (
        look_up(
            members.drop("stage").distinct(),
            complete_mart.select("creature_id", "bst"),
            "creature_id",
        )
        .groupBy("chain_id")
        .agg(
            F.expr("count(*) AS creature_count"),
            # Break ties by lowest id: bitwise NOT reverses the order and, unlike negation, can't overflow.
            F.expr("max_by(creature_id, struct(bst, ~creature_id)) AS strongest_id"),
            F.expr("max(bst) AS strongest_bst"),
        )
    )
    return member_metrics.join(stage_metrics, "chain_id").select(
        "chain_id",
        "creature_count",
        "max_stage",
        "max_width",
        "strongest_id",
        "strongest_bst",
    )


def stat_gains(current_chains: DataFrame, stats: DataFrame) -> DataFrame:
    """Return each current edge with non-null endpoints, with the stat totals before and after evolving."""
    edges = current_chains.filter(
        "from_creature IS NOT NULL AND to_creature IS NOT NULL"
    )
    totals = compute_stat_totals(stats)
    for endpoint in ("from", "to"):
        edges = look_up(
            edges,
            totals.toDF(f"{endpoint}_creature", f"{endpoint}_bst"),
            f"{endpoint}_creature",
        )
    return edges.selectExpr(
        *CHAINS.key,
        *CHAINS.values,
        "from_bst",
        "to_bst",
        "to_bst - from_bst AS bst_gain",
    )


def move_changes(chains: DataFrame, moves: DataFrame) -> DataFrame:
    """Count the moves kept, gained and lost along each evolution edge.

    Shared moves are probed from the endpoint with fewer moves, which avoids a join explosion
    (moves times edges) for a creature with many of both.
    """
    distinct_moves = materialize(get_distinct_moves(moves))
    move_counts = distinct_moves.groupBy("creature_id").count()
    edges = links(chains)
    for endpoint in ("src", "dst"):
        edges = look_up(
            edges, move_counts.toDF(endpoint, f"{endpoint}_moves"), endpoint
        )
    edges = materialize(edges.fillna(0, ["src_moves", "dst_moves"]))

    probes = edges.selectExpr(
        "src",
        "dst",
        "if(src_moves <= dst_moves, src, dst) AS creature_id",
        "if(src_moves <= dst_moves, dst, src) AS other",
    )
    candidates = join_on_values(probes, distinct_moves, ["creature_id"])
    shared = join_on_values(
        candidates,
        distinct_moves.toDF("other", "move_name"),
        ["other", "move_name"],
        "left_semi",
    )
    shared_counts = shared.groupBy("src", "dst").agg(F.expr("count(*) AS kept_moves"))
    return (
        edges.join(shared_counts, ["src", "dst"], "left")
        .fillna(0, ["kept_moves"])
        .selectExpr(
            "src AS from_creature",
            "dst AS to_creature",
            "kept_moves",
            "dst_moves - kept_moves AS gained_moves",
            "src_moves - kept_moves AS lost_moves",
        )
    )


def paths(chains: DataFrame, species: DataFrame) -> DataFrame:
    """Return every root-to-leaf evolution path, as ids and as names ('?' for an unknown name)."""
    labels = species.selectExpr("creature_id AS node", "species_name AS label")
    return graphs.root_to_leaf_paths(links(chains), labels).selectExpr(
        f"array_join(CAST(nodes AS array<string>), '{PATH_SEPARATOR}') AS id_path",
        "nodes[0] AS root_id",
        "element_at(nodes, -1) AS leaf_id",
        "size(nodes) - 1L AS step_count",
        f"array_join(labels, '{PATH_SEPARATOR}', '?') AS name_path",
    )


def closure(chains: DataFrame) -> DataFrame:
    """Return the transitive closure: every ancestor-descendant pair with its shortest path length."""
    return graphs.transitive_closure(materialize(links(chains))).toDF(
        "ancestor_id", "descendant_id", "step_count"
    )


def families(chains: DataFrame, species: DataFrame) -> DataFrame:
    """Assign each creature to a family, defined as its weakly connected component."""
    endpoints = chains.selectExpr(
        "explode(array_compact(array(from_creature, to_creature))) AS creature_id",
        "chain_id",
    )
    members = endpoints.unionByName(
        species.select("creature_id"), allowMissingColumns=True
    ).distinct()
    components = graphs.connected_components(materialize(links(chains))).toDF(
        "creature_id", "component"
    )
    members = look_up(members, components, "creature_id")
    members = materialize(
        members.withColumn("component", F.coalesce("component", "creature_id"))
    )
    family_metrics = members.groupBy("component").agg(
        F.expr("min(creature_id) AS family_id"),
        F.expr("count(DISTINCT creature_id) AS family_size"),
        F.expr("count(DISTINCT chain_id) AS chain_count"),
    )
    return look_up(
        members.drop("chain_id").distinct(), family_metrics, "component"
    ).drop("component")


def unreachable(chains: DataFrame) -> DataFrame:
    """Return the creatures that have edges but are not reachable from any root.

    `reason` is 'on_cycle', 'below_cycle', or 'null_parent' for descendants of an unresolved species.
    """
    edges = _classify_edges(chains)[0].filter("dst IS NOT NULL")
    reachable = graphs.find_reachable_nodes(
        edges.filter("from_root").selectExpr("src AS node"),
        _non_leaf_links(edges, "to_junction"),
    )
    edges = materialize(
        look_up(edges, reachable.selectExpr("node AS src", "true AS reached"), "src")
    )
    unreachable_nodes = (
        edges.groupBy(F.expr("dst AS node"))
        .agg(F.expr("count(reached) AS ways_in"))
        .filter("ways_in = 0")
    )

    unreachable_edges = edges.filter("reached IS NULL AND src IS NOT NULL")
    cycle_nodes = graphs.find_cycle_nodes(_non_leaf_links(unreachable_edges))
    cycle_descendants = graphs.find_reachable_nodes(
        cycle_nodes, unreachable_edges.select("src", "dst")
    )
    return (
        unreachable_nodes.join(
            cycle_nodes.selectExpr("node", "'on_cycle' AS on_cycle"), "node", "left"
        )
        .join(
            cycle_descendants.selectExpr("node", "'below_cycle' AS below_cycle"),
            "node",
            "left",
        )
        .selectExpr(
            "node AS creature_id",
            "coalesce(on_cycle, below_cycle, 'null_parent') AS reason",
        )
    )


def _classify_edges(chains: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct (chain_id, src, dst) edges and the subset whose source is a root.

    `leads_on` is true if `dst` has outgoing edges, and `to_junction` if it has multiple non-null parents.
    A null parent could be any of the children, so it counts as a root only if every `dst` is null.
    """
    edges = chains.selectExpr(
        "chain_id", "from_creature AS src", "to_creature AS dst"
    ).distinct()
    by_node = edges.selectExpr(
        "stack(2, src, NULL, dst, int(src IS NOT NULL)) AS (node, way_in)"
    ).groupBy("node")
    node_metrics = by_node.agg(
        F.expr("sum(way_in) AS ways_in"), F.expr("bool_or(way_in IS NULL) AS is_parent")
    )
    for endpoint in ("src", "dst"):
        edges = look_up(
            edges,
            node_metrics.toDF(endpoint, f"{endpoint}_ways_in", f"{endpoint}_is_parent"),
            endpoint,
        )
    flags = (
        "src_is_parent <=> true AND src_ways_in IS NULL AS from_root",
        "dst_is_parent <=> true AS leads_on",
        "dst_ways_in > 1 AS to_junction",
    )
    classified, dst_count = materialize_with_metrics(
        edges.selectExpr("chain_id", "src", "dst", *flags), "count(dst)"
    )
    return classified, classified.filter("from_root") if dst_count else classified


def _non_leaf_links(edges: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Drop null-source and leaf edges. Most edges end in a leaf, and iterative traversals don't need them."""
    return edges.filter("leads_on AND src IS NOT NULL").select(
        "src", "dst", *passthrough_cols
    )
