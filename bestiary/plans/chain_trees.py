"""Flatten arbitrarily nested evolution chain documents into nodes and edges."""

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from bestiary.functions import trees
from bestiary.functions.json_text import STRICT_JSON_OPTIONS
from bestiary.operators.joins import look_up
from bestiary.operators.latest import latest_per_key

_NODES_TYPE = pa.list_(
    pa.struct(
        {
            "species_name": pa.string(),
            "parent_name": pa.string(),
            "depth": pa.int64(),
            "child_count": pa.int64(),
            "min_level": pa.int64(),
            "trigger_name": pa.string(),
        }
    )
)

# Pickle the parser by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(trees)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def chain_nodes(documents: DataFrame) -> DataFrame:
    """Explode the chain in each `body` into one row per node, passing the other input columns through.

    Adds the document's id as `document_id`, the node's `species_name`, `parent_name`, `depth` and
    `child_count`, and the `min_level` and `trigger_name` of its first `evolution_details` entry.
    """

    @F.arrow_udf(from_arrow_type(_NODES_TYPE))
    def parse_nodes_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [list(_parse_nodes(body.as_py() or "{}")) for body in bodies], _NODES_TYPE
        )

    passthrough_cols = [name for name in documents.columns if name != "body"]
    document_id = F.from_json("body", "id bigint", STRICT_JSON_OPTIONS)["id"]
    parsed = documents.select(
        *passthrough_cols,
        document_id.alias("document_id"),
        parse_nodes_udf("body").alias("nodes")
    )
    # With a plain inline, Spark would infer an extra filter and evaluate the UDF twice per body.
    return parsed.select(
        *passthrough_cols, "document_id", F.inline_outer("nodes")
    ).where("depth IS NOT NULL")


def chain_edges(nodes: DataFrame, species_history: DataFrame) -> DataFrame:
    """Return one edge per non-root node, resolving `from_creature` and `to_creature` by species name.

    Historical names also match, since documents can lag behind a rename. If several species share a
    name, the latest fetch takes precedence, then the highest id. Unmatched names resolve to null.
    """
    species_ids = latest_per_key(
        species_history, ["species_name"], ["fetched_at", "creature_id"]
    )
    parents = species_ids.selectExpr(
        "species_name AS parent_name", "creature_id AS from_creature"
    )
    children = species_ids.selectExpr("species_name", "creature_id AS to_creature")
    return look_up(
        look_up(nodes.where("depth > 0"), parents, "parent_name"),
        children,
        "species_name",
    )


def unresolved_names(nodes: DataFrame, species_history: DataFrame) -> DataFrame:
    """Return the names that match no species, with the number of null edge endpoints each causes.

    `likely_creature_id` is the species whose name matches after trimming and lowercasing, if any.
    """
    by_name = nodes.where("species_name IS NOT NULL").groupBy("species_name")
    endpoint_counts = by_name.agg(
        F.expr("sum(child_count + if(depth > 0, 1, 0)) AS null_ends")
    ).where("null_ends > 0")
    unmatched = endpoint_counts.join(
        species_history.select("species_name").distinct(), "species_name", "left_anti"
    )
    normalized_name = F.expr("lower(trim(species_name))")
    candidates = latest_per_key(
        species_history.withColumn("folded", normalized_name),
        ["folded"],
        ["fetched_at", "creature_id"],
    )
    return look_up(
        unmatched.withColumn("folded", normalized_name), candidates, "folded"
    ).selectExpr("species_name", "null_ends", "creature_id AS likely_creature_id")


def _parse_nodes(body: str) -> Iterator[tuple]:
    nodes = trees.flatten(body, "chain", "evolves_to", ("species", "evolution_details"))
    names = [_extract_name(node.fields.get("species")) for node in nodes]
    for node, name in zip(nodes, names):
        details = node.fields.get("evolution_details")
        first_detail = (
            details[0]
            if isinstance(details, list) and details and isinstance(details[0], dict)
            else {}
        )
        level = first_detail.get("min_level")
        level = level if type(level) is int and -(2**63) <= level < 2**63 else None
        parent_name = None if node.parent is None else names[node.parent]
        yield name, parent_name, node.depth, node.child_count, level, _extract_name(
            first_detail.get("trigger")
        )


def _extract_name(resource: object) -> str | None:
    """Return an object's `name` field. As in Spark's JSON reader, non-string values are returned as JSON text."""
    name = resource.get("name") if isinstance(resource, dict) else None
    if name is None:
        return None
    text = (
        name
        if isinstance(name, str)
        else json.dumps(name, ensure_ascii=False, separators=(",", ":"))
    )
    return text.encode(errors="replace").decode()
