"""API document schemas and the transformations that flatten documents into bronze rows.

The row builders take a DataFrame with the parsed document in `doc` and, except for listings, the load
time in `fetched_at`. A missing field becomes null without dropping the row; a missing or empty array
produces no rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.functions.json_text import STRICT_JSON_OPTIONS
from bestiary.functions.urls import id_from_species_url, id_from_url
from bestiary.plans.responses import parse_usable
from bestiary.tables import ABILITIES, DETAILS, MOVES, STATS, TYPES, Table

NAME_STRUCT = "struct<name string>"

LISTING_FIELDS = "results array<struct<name string, url string>>"
SPECIES_FIELDS = (
    f"name string, evolution_chain struct<url string>, color {NAME_STRUCT}, shape {NAME_STRUCT}, habitat {NAME_STRUCT},"
    f" generation {NAME_STRUCT}"
)

# The subset of the creature document schema that each detail table needs.
CREATURE_PARTS = {
    DETAILS: "height bigint, weight bigint, base_experience bigint",
    TYPES: f"types array<struct<slot bigint, type {NAME_STRUCT}>>",
    STATS: f"stats array<struct<base_stat bigint, effort bigint, stat {NAME_STRUCT}>>",
    ABILITIES: f"abilities array<struct<is_hidden boolean, slot bigint, ability {NAME_STRUCT}>>",
    MOVES: (
        f"moves array<struct<move {NAME_STRUCT},"
        f" version_group_details array<struct<level_learned_at bigint, move_learn_method {NAME_STRUCT}>>>>"
    ),
}

# The damage multiplier for each relation array in a type document.
DAMAGE_LABELS = {"double_damage_to": 2.0, "half_damage_to": 0.5, "no_damage_to": 0.0}
# Values for the placeholder row that marks a type with no relations as loaded.
PLACEHOLDER_TARGET = "none"
PLACEHOLDER_MULTIPLIER = 1.0

TYPE_FIELDS = f"damage_relations struct<{', '.join(f'{label} array<{NAME_STRUCT}>' for label in DAMAGE_LABELS)}>"


def creature_fields(*tables: Table) -> str:
    """Return the creature document schema, pruned to the fields that `tables` need."""
    return ", ".join(["id bigint", *(CREATURE_PARTS[table] for table in tables)])


def parse_documents(documents: DataFrame, schema: str) -> DataFrame:
    """Parse `body`, which must be well-formed JSON, into the struct column `doc`."""
    return documents.withColumn("doc", F.from_json("body", schema, STRICT_JSON_OPTIONS))


def explode_listing_items(pages: DataFrame) -> DataFrame:
    """Explode listing pages into one (name, url) row per item."""
    return pages.selectExpr("inline(doc.results)")


def index_rows(pages: DataFrame) -> DataFrame:
    """Extract (creature_id, creature_name, url) from creature listing pages, parsing the id from each item's URL."""
    items = explode_listing_items(pages).withColumn("creature_id", id_from_url("url"))
    return items.selectExpr("creature_id", "name AS creature_name", "url")


def detail_rows(creatures: DataFrame) -> DataFrame:
    """Return one row per creature document, preserving the full body as `raw_json`."""
    return creatures.selectExpr(
        "doc.id AS creature_id",
        "doc.height",
        "doc.weight",
        "doc.base_experience",
        "body AS raw_json",
        "*",
    )


def type_rows(creatures: DataFrame) -> DataFrame:
    """Explode each creature document into one row per type."""
    return _explode_items(creatures, "types").selectExpr(
        "item.type.name AS type_name", "item.slot", "*"
    )


def stat_rows(creatures: DataFrame) -> DataFrame:
    """Explode each creature document into one row per stat."""
    return _explode_items(creatures, "stats").selectExpr(
        "item.stat.name AS stat_name", "item.base_stat", "item.effort", "*"
    )


def ability_rows(creatures: DataFrame) -> DataFrame:
    """Explode each creature document into one row per ability."""
    abilities = _explode_items(creatures, "abilities")
    return abilities.selectExpr(
        "item.ability.name AS ability_name", "item.is_hidden", "item.slot", "*"
    )


def move_rows(creatures: DataFrame) -> DataFrame:
    """Return one row per move and game edition. The edition isn't stored, so duplicate rows are expected."""
    moves = _explode_items(creatures, "moves").selectExpr(
        "item.move.name AS move_name", "*"
    )
    editions = moves.selectExpr("explode(item.version_group_details) AS edition", "*")
    return editions.selectExpr(
        "edition.move_learn_method.name AS learn_method",
        "edition.level_learned_at",
        "*",
    )


_CREATURE_ROW_BUILDERS = {
    DETAILS: detail_rows,
    TYPES: type_rows,
    STATS: stat_rows,
    ABILITIES: ability_rows,
    MOVES: move_rows,
}


def flatten_creatures(
    creatures: DataFrame, table: Table, *passthrough_cols: str
) -> DataFrame:
    """Flatten creature documents into rows for one detail table, keeping `passthrough_cols` from the input."""
    return _CREATURE_ROW_BUILDERS[table](creatures).selectExpr(
        *table.columns, *passthrough_cols
    )


def backfill(responses: DataFrame, table: Table) -> DataFrame:
    """Rebuild a detail table's history from all usable creature responses, using `received_at` as `fetched_at`.

    Responses are deduplicated after parsing, so only the fields this table needs are shuffled.
    """
    creatures = parse_usable(responses, "creature", creature_fields(table))
    required_cols = [
        "response_id",
        "received_at AS fetched_at",
        "doc",
        *(["body"] if table is DETAILS else []),
    ]
    return flatten_creatures(creatures.selectExpr(*required_cols).distinct(), table)


def backfill_species(responses: DataFrame) -> DataFrame:
    """Rebuild the species history from all usable species responses, keyed by the id in each URL."""
    species = parse_usable(responses, "species", SPECIES_FIELDS).withColumn(
        "creature_id", id_from_species_url("url")
    )
    deduplicated = species.selectExpr(
        "response_id", "creature_id", "received_at AS fetched_at", "doc"
    ).distinct()
    return species_rows(deduplicated.filter("creature_id IS NOT NULL"))


def child_row_counts() -> list[Column]:
    """Return expressions that count the rows the creature document in `doc` produces for each child table."""
    edition_count = "aggregate(doc.moves, 0L, (total, move) -> total + coalesce(array_size(move.version_group_details), 0))"
    count_exprs = {
        "type_rows": "array_size(doc.types)",
        "stat_rows": "array_size(doc.stats)",
        "ability_rows": "array_size(doc.abilities)",
        "move_rows": edition_count,
    }
    return [
        F.expr(f"coalesce({expr}, 0L) AS {name}") for name, expr in count_exprs.items()
    ]


def species_rows(species: DataFrame) -> DataFrame:
    """Return one row per species document, keyed by the requested `creature_id`. A null habitat defaults to ''."""
    return species.selectExpr(
        "creature_id",
        "doc.name AS species_name",
        "doc.evolution_chain.url AS evolution_chain_url",
        "doc.color.name AS color",
        "doc.shape.name AS shape",
        "coalesce(doc.habitat.name, '') AS habitat",
        "doc.generation.name AS generation",
        "fetched_at",
    )


def relation_rows(types: DataFrame) -> DataFrame:
    """Flatten type documents into sparse damage matrix entries, keyed by the requested `source_type`.

    A type with no relations gets one placeholder row; otherwise it would remain pending indefinitely.
    """
    relation_arrays = ", ".join(
        f"transform(doc.damage_relations.{label}, target -> struct(target.name AS target, {multiplier}D AS multiplier))"
        for label, multiplier in DAMAGE_LABELS.items()
    )
    relations = types.selectExpr(
        "source_type",
        f"inline_outer(flatten(array_compact(array({relation_arrays}))))",
        "fetched_at",
    )
    return relations.selectExpr(
        "source_type",
        f"if(multiplier IS NULL, '{PLACEHOLDER_TARGET}', target) AS target_type",
        f"coalesce(multiplier, {PLACEHOLDER_MULTIPLIER}D) AS damage_multiplier",
        "fetched_at",
    )


def _explode_items(creatures: DataFrame, array_field: str) -> DataFrame:
    return creatures.selectExpr("doc.id AS creature_id", "*").selectExpr(
        f"explode(doc.{array_field}) AS item", "*"
    )
