"""Definitions of all stored tables: layer, schema, business key and partitioning.

Schemas are declared here once and never inferred. A history table's column order is
also the tie-break order for versions of the same key.
"""

from dataclasses import dataclass, replace
from enum import Enum


class Partitioning(Enum):
    """A table's partitioning scheme; the value is the partition column and its type."""

    DAY = ("fetched_date", "date")
    CREATURE = ("creature_bucket", "int")

    def __init__(self, column: str, data_type: str):
        self.column = column
        self.data_type = data_type


@dataclass(frozen=True)
class Table:
    """A table definition.

    `schema` is Spark DDL with scalar columns only. Day partitions use the UTC date of `time_column`.
    `merged_by` holds the SQL aggregates that merge rows with the same key; if empty, the latest row is kept.
    """

    layer: str
    name: str
    schema: str
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    time_column: str = "fetched_at"
    merged_by: tuple[str, ...] = ()

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def types(self) -> dict[str, str]:
        """Column types by name, in schema order."""
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        """Column names in schema order."""
        return list(self.types)

    @property
    def values(self) -> list[str]:
        """The value columns: all columns except the business key and `time_column`."""
        return [
            name for name in self.columns if name not in (*self.key, self.time_column)
        ]

    @property
    def partition_columns(self) -> list[str]:
        """The partition column, if there is one."""
        return [self.partitioning.column] if self.partitioning else []

    @property
    def stored_schema(self) -> str:
        """The schema including the partition column."""
        if self.partitioning is None:
            return self.schema
        return (
            f"{self.schema}, {self.partitioning.column} {self.partitioning.data_type}"
        )

    @property
    def silver(self) -> "Table":
        """The current-state table built from this history table."""
        return replace(self, layer="silver")

    @property
    def withdrawn(self) -> "Table":
        """The archive table for rows removed from this table by rollbacks."""
        return replace(self, layer="withdrawn")

    @property
    def label(self) -> str:
        """The name in reports: `silver_moves` for silver.creature_moves, `gold_complete` for gold.complete."""
        return f"{self.layer}_{self.name.rpartition('_')[2] if self.layer == 'silver' else self.name}"


# Landing: raw REST API responses.

RESPONSE_SCHEMA = "response_id bigint, resource_kind string, url string, http_status int, body string, received_at timestamp"
INDEX_RESPONSES = Table("landing", "index_responses", RESPONSE_SCHEMA, ("response_id",))
DOCUMENT_RESPONSES = Table(
    "landing", "document_responses", RESPONSE_SCHEMA, ("response_id",)
)
TYPE_RESPONSES = Table("landing", "type_responses", RESPONSE_SCHEMA, ("response_id",))
RESPONSE_TABLES = (INDEX_RESPONSES, DOCUMENT_RESPONSES, TYPE_RESPONSES)

ANSWERS = Table(
    "landing",
    "creature_answers",
    "creature_id bigint, url string, response_id bigint, http_status int, body string, usable boolean,"
    " received_at timestamp",
)

# Bronze: append-only history, versioned by load timestamp.

INDEX = Table(
    "bronze",
    "creature_index",
    "creature_id bigint, creature_name string, url string, fetched_at timestamp",
    ("creature_id",),
)
DETAILS = Table(
    "bronze",
    "creature_details",
    "creature_id bigint, height bigint, weight bigint, base_experience bigint, raw_json string, fetched_at timestamp",
    ("creature_id",),
    Partitioning.DAY,
)
TYPES = Table(
    "bronze",
    "creature_types",
    "creature_id bigint, type_name string, slot bigint, fetched_at timestamp",
    ("creature_id", "type_name"),
    Partitioning.DAY,
)
STATS = Table(
    "bronze",
    "creature_stats",
    "creature_id bigint, stat_name string, base_stat bigint, effort bigint, fetched_at timestamp",
    ("creature_id", "stat_name"),
    Partitioning.DAY,
)
ABILITIES = Table(
    "bronze",
    "creature_abilities",
    "creature_id bigint, ability_name string, is_hidden boolean, slot bigint, fetched_at timestamp",
    ("creature_id", "ability_name"),
    Partitioning.DAY,
)
MOVES = Table(
    "bronze",
    "creature_moves",
    "creature_id bigint, move_name string, learn_method string, level_learned_at bigint, fetched_at timestamp",
    ("creature_id", "move_name", "learn_method", "level_learned_at"),
    Partitioning.DAY,
)
SPECIES = Table(
    "bronze",
    "creature_species",
    "creature_id bigint, species_name string, evolution_chain_url string, color string, shape string,"
    " habitat string, generation string, fetched_at timestamp",
    ("creature_id",),
    Partitioning.DAY,
)
CHAINS = Table(
    "bronze",
    "evolution_chains",
    "chain_id bigint, from_creature bigint, to_creature bigint, min_level bigint, trigger_name string,"
    " fetched_at timestamp",
    ("chain_id", "from_creature", "to_creature"),
    Partitioning.DAY,
)
RELATIONS = Table(
    "bronze",
    "type_relations",
    "source_type string, target_type string, damage_multiplier double, fetched_at timestamp",
    ("source_type", "target_type"),
)

CHILD_TABLES = (TYPES, STATS, ABILITIES, MOVES)
DETAIL_TABLES = (DETAILS, *CHILD_TABLES)
VERSIONED_TABLES = (*DETAIL_TABLES, SPECIES, CHAINS, RELATIONS)
BRONZE_TABLES = (INDEX, *VERSIONED_TABLES)

# Silver: the latest row per key.

SILVER_TABLES = tuple(table.silver for table in VERSIONED_TABLES)

MOVE_SIGHTINGS = Table(
    "silver",
    "move_sightings",
    "creature_id bigint, move_name string, learn_method string, level_learned_at bigint,"
    " first_fetched_at timestamp, fetched_at timestamp",
    MOVES.key,
    Partitioning.CREATURE,
    merged_by=(
        "min(first_fetched_at) AS first_fetched_at",
        "max(fetched_at) AS fetched_at",
    ),
)

# Gold: reporting marts.

WEAKNESS_MATRIX = Table(
    "gold",
    "weakness_matrix",
    "creature_id bigint, attacker string, final_damage_multiplier double",
    ("creature_id", "attacker"),
)
COMPLETE = Table(
    "gold",
    "complete",
    "creature_id bigint, species_name string, generation string, color string, shape string, habitat string,"
    " height bigint, weight bigint, base_experience bigint, primary_type string, secondary_type string, bst bigint",
    ("creature_id",),
)
EVOLUTION = Table(
    "gold",
    "evolution",
    "chain_id bigint, creature_id bigint, species_name string, stage bigint",
)
STATS_PIVOT = Table(
    "gold",
    "stats_pivot",
    "creature_id bigint, species_name string, hp bigint, attack bigint, defense bigint, special_attack bigint,"
    " special_defense bigint, speed bigint, bst bigint",
    ("creature_id",),
)
GOLD_TABLES = (WEAKNESS_MATRIX, COMPLETE, EVOLUTION, STATS_PIVOT)

QUADRUPLE_WEAKNESSES = Table(
    "gold",
    "quadruple_weaknesses",
    "creature_id bigint, attacker string",
    ("creature_id", "attacker"),
)
MOVE_SKETCHES = Table(
    "gold",
    "move_sketches",
    "move_name string, row_count bigint, learners binary, last_fetched_at timestamp",
    partitioning=Partitioning.DAY,
    time_column="last_fetched_at",
)

# Operations: rejected and quarantined records, and monitoring tables.

REJECTS = Table(
    "ops",
    "rejects",
    f"job string, {RESPONSE_SCHEMA}, reason string",
    ("job", "response_id"),
    Partitioning.DAY,
    time_column="received_at",
)
QUARANTINE = Table(
    "ops",
    "quarantine",
    f"table_name string, {RESPONSE_SCHEMA}, reason string, recovered boolean",
    ("table_name", "response_id"),
)
VIOLATIONS = Table(
    "ops",
    "quality_violations",
    "rule_name string, creature_id bigint",
    ("rule_name", "creature_id"),
)
RESPONSE_LOG = Table(
    "ops",
    "response_log",
    "response_id bigint, resource_kind string, http_status int, body_bytes bigint, received_at timestamp",
    ("response_id",),
    Partitioning.DAY,
    time_column="received_at",
)
FETCH_HEALTH = Table(
    "ops",
    "fetch_health",
    "hour_start timestamp, resource_kind string, response_count bigint, ok_count bigint, error_count bigint,"
    " timeout_count bigint, body_bytes bigint",
    ("hour_start", "resource_kind"),
    Partitioning.DAY,
    time_column="hour_start",
)
LOAD_LAG = Table(
    "ops",
    "load_lag",
    "creature_id bigint, first_indexed_at timestamp, first_loaded_at timestamp, lag_seconds double",
    ("creature_id",),
    Partitioning.CREATURE,
    merged_by=(
        "min(first_indexed_at) AS first_indexed_at",
        "min(first_loaded_at) AS first_loaded_at",
        "(unix_micros(min(first_loaded_at)) - unix_micros(min(first_indexed_at))) / 1e6 AS lag_seconds",
    ),
)
CHAIN_RELOADS = Table(
    "ops", "chain_reloads", "chain_id bigint, fetched_at timestamp", ("chain_id",)
)

ALL_TABLES = (
    ANSWERS,
    *BRONZE_TABLES,
    *SILVER_TABLES,
    MOVE_SIGHTINGS,
    *GOLD_TABLES,
    QUADRUPLE_WEAKNESSES,
    MOVE_SKETCHES,
    REJECTS,
    QUARANTINE,
    VIOLATIONS,
    RESPONSE_LOG,
    FETCH_HEALTH,
    LOAD_LAG,
    CHAIN_RELOADS,
    *(table.withdrawn for table in BRONZE_TABLES),
)
