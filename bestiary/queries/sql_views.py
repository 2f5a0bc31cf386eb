"""Shared DuckDB views for the queries' SQL statements, written for readability rather than performance."""

import re

PIVOT_COLUMNS = """
    max(base_stat) FILTER (stat_name = 'hp') AS hp,
    max(base_stat) FILTER (stat_name = 'attack') AS attack,
    max(base_stat) FILTER (stat_name = 'defense') AS defense,
    max(base_stat) FILTER (stat_name = 'special-attack') AS special_attack,
    max(base_stat) FILTER (stat_name = 'special-defense') AS special_defense,
    max(base_stat) FILTER (stat_name = 'speed') AS speed,
    sum(base_stat)::BIGINT AS bst"""
SPECIES_COLUMNS = """
    doc ->> 'name' AS species_name, doc ->> '$.evolution_chain.url' AS evolution_chain_url,
    doc ->> '$.color.name' AS color, doc ->> '$.shape.name' AS shape,
    coalesce(doc ->> '$.habitat.name', '') AS habitat, doc ->> '$.generation.name' AS generation"""


def _current_rows_sql(table: str, key: str, tie_breakers: str = "") -> str:
    order_by = ", ".join(
        f"{column} DESC NULLS LAST" for column in ["fetched_at", *tie_breakers.split()]
    )
    return f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


def _usable_responses_sql(table: str) -> str:
    return f"""
        SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc
        FROM {table} WHERE http_status = 200 AND json_type(doc) = 'OBJECT'"""


def _latest_per_url_sql(responses: str) -> str:
    return f"""
        SELECT url, doc FROM {responses}
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY received_at DESC, response_id DESC) = 1"""


def shred_documents_sql(documents: str) -> dict[str, str]:
    """Build SQL to extract each detail table's rows from a relation of creature documents (doc, fetched_at)."""

    def unnest_sql(array_field: str) -> str:
        return f"""(
            SELECT (doc ->> 'id')::BIGINT AS creature_id, unnest(json_extract(doc, '$.{array_field}[*]')) AS item, fetched_at
            FROM {documents})"""

    return {
        "creature_details": f"""
            SELECT (doc ->> 'id')::BIGINT AS creature_id, (doc ->> 'height')::BIGINT AS height,
                   (doc ->> 'weight')::BIGINT AS weight, (doc ->> 'base_experience')::BIGINT AS base_experience,
                   doc::VARCHAR AS raw_json, fetched_at
            FROM {documents}""",
        "creature_types": f"""
            SELECT creature_id, item ->> '$.type.name' AS type_name, (item ->> 'slot')::BIGINT AS slot, fetched_at
            FROM {unnest_sql("types")}""",
        "creature_stats": f"""
            SELECT creature_id, item ->> '$.stat.name' AS stat_name, (item ->> 'base_stat')::BIGINT AS base_stat,
                   (item ->> 'effort')::BIGINT AS effort, fetched_at
            FROM {unnest_sql("stats")}""",
        "creature_abilities": f"""
            SELECT creature_id, item ->> '$.ability.name' AS ability_name,
                   (item ->> 'is_hidden')::BOOLEAN AS is_hidden, (item ->> 'slot')::BIGINT AS slot, fetched_at
            FROM {unnest_sql("abilities")}""",
        "creature_moves": f"""
            SELECT creature_id, item ->> '$.move.name' AS move_name,
                   entry ->> '$.move_learn_method.name' AS learn_method,
                   (entry ->> 'level_learned_at')::BIGINT AS level_learned_at, fetched_at
            FROM (SELECT *, unnest(json_extract(item, '$.version_group_details[*]')) AS entry FROM {unnest_sql("moves")})""",
    }


# Listed in dependency order: a view may reference those defined above it.
VIEWS = {
    "load_run": "SELECT TIMESTAMPTZ '2025-04-01 00:00:00+00' AS fetched_at",
    "current_index": _current_rows_sql(
        "creature_index", "creature_id", "creature_name url"
    ),
    "current_details": _current_rows_sql(
        "creature_details", "creature_id", "height weight base_experience raw_json"
    ),
    "current_types": _current_rows_sql(
        "creature_types", "creature_id, type_name", "slot"
    ),
    "current_stats": _current_rows_sql(
        "creature_stats", "creature_id, stat_name", "base_stat effort"
    ),
    "current_abilities": _current_rows_sql(
        "creature_abilities", "creature_id, ability_name", "is_hidden slot"
    ),
    "current_moves": _current_rows_sql(
        "creature_moves", "creature_id, move_name, learn_method, level_learned_at"
    ),
    "current_species": _current_rows_sql(
        "creature_species",
        "creature_id",
        "species_name evolution_chain_url color shape habitat generation",
    ),
    "current_chains": _current_rows_sql(
        "evolution_chains",
        "chain_id, from_creature, to_creature",
        "min_level trigger_name",
    ),
    "current_relations": _current_rows_sql(
        "type_relations", "source_type, target_type", "damage_multiplier"
    ),
    "pivoted_stats": f"SELECT creature_id, {PIVOT_COLUMNS} FROM current_stats GROUP BY creature_id",
    "slotted_types": """
        SELECT creature_id, max(type_name) FILTER (slot = 1) AS primary_type,
               max(type_name) FILTER (slot = 2) AS secondary_type
        FROM current_types GROUP BY creature_id""",
    "wide_species": """
        SELECT creature_id, species_name, generation, color, shape, habitat, height, weight, base_experience,
               primary_type, secondary_type, bst
        FROM current_species
        LEFT JOIN current_details USING (creature_id)
        LEFT JOIN slotted_types USING (creature_id)
        LEFT JOIN pivoted_stats USING (creature_id)""",
    "named_stats": """
        SELECT creature_id, species_name, hp, attack, defense, special_attack, special_defense, speed, bst
        FROM pivoted_stats LEFT JOIN current_species USING (creature_id)""",
    "type_factors": """
        SELECT creature_id, type_name, attacker, coalesce(damage_multiplier, 1) AS factor
        FROM (
            SELECT creature_id, type_name, unnest((SELECT list(DISTINCT source_type) FROM type_relations)) AS attacker
            FROM current_types)
        LEFT JOIN current_relations ON source_type = attacker AND target_type = type_name""",
    "damage_taken": """
        SELECT creature_id, attacker, round(product(factor), 2) AS multiplier FROM type_factors GROUP BY ALL""",
    "edge_links": """
        SELECT DISTINCT from_creature, to_creature FROM evolution_chains
        WHERE from_creature IS NOT NULL AND to_creature IS NOT NULL""",
    "root_walks": """
        SELECT chain_id, [from_creature] AS walk FROM current_chains AS edge
        WHERE NOT EXISTS (
            SELECT 1 FROM evolution_chains AS other
            WHERE other.to_creature = coalesce(edge.from_creature, other.to_creature))
        UNION ALL
        SELECT edge.chain_id,
               if(list_contains(walk, to_creature), error('A root reaches a cycle.'), list_append(walk, to_creature))
        FROM root_walks JOIN current_chains AS edge ON from_creature = walk[-1]""",
    "walked_stages": "SELECT chain_id, walk[-1] AS creature_id, len(walk) - 1 AS stage FROM root_walks",
    "usable_index_responses": _usable_responses_sql("index_responses"),
    "usable_document_responses": _usable_responses_sql("document_responses"),
    "usable_type_responses": _usable_responses_sql("type_responses"),
    "index_pages": _latest_per_url_sql("usable_index_responses"),
    "url_documents": _latest_per_url_sql("usable_document_responses"),
    "chain_documents": _latest_per_url_sql(
        "usable_document_responses WHERE resource_kind = 'evolution-chain'"
    ),
    "type_documents": _latest_per_url_sql("usable_type_responses"),
    "type_pages": _latest_per_url_sql(
        "usable_type_responses WHERE resource_kind = 'type-list'"
    ),
    "received_creatures": """
        SELECT response_id, doc, received_at AS fetched_at FROM usable_document_responses
        WHERE resource_kind = 'creature'""",
    "ids_by_name": """
        SELECT species_name, creature_id FROM creature_species
        QUALIFY row_number() OVER (PARTITION BY species_name ORDER BY fetched_at DESC, creature_id DESC) = 1""",
}


def statement(query: str) -> str:
    """Return `query` as a complete statement, with the shared views it depends on prepended as CTEs."""
    required_views = {}
    for name, view_sql in reversed(VIEWS.items()):
        if re.search(rf"\b{name}\b", " ".join([query, *required_views.values()])):
            required_views[name] = view_sql
    ctes = ",\n".join(
        f"{name} AS ({view_sql})" for name, view_sql in reversed(required_views.items())
    )
    return f"WITH RECURSIVE {ctes}\nSELECT * FROM ({query})" if ctes else query


def with_appended_rows(appended_sql: dict[str, str], query: str) -> str:
    """Wrap the complete statement `query` in CTEs that union each table with its rows from `appended_sql`."""
    union_ctes = ",\n".join(
        f"grown_{table} AS (FROM {table} UNION ALL FROM ({rows_sql}))"
        for table, rows_sql in appended_sql.items()
    )
    alias_ctes = ", ".join(f"{table} AS (FROM grown_{table})" for table in appended_sql)
    return (
        f"WITH {union_ctes}\nSELECT * FROM (WITH {alias_ctes} SELECT * FROM ({query}))"
    )


def tree_nodes_sql(documents: str) -> str:
    """Build SQL to flatten a relation of chain documents (chain_id, doc) into one row per node."""
    return f"""
        WITH RECURSIVE nodes AS (
            SELECT chain_id, doc -> 'chain' AS node, NULL::VARCHAR AS parent_name, 0::BIGINT AS depth
            FROM {documents} WHERE json_type(doc, '$.chain') <> 'NULL'
            UNION ALL
            SELECT chain_id, unnest(json_extract(node, '$.evolves_to[*]')), node ->> '$.species.name', depth + 1
            FROM nodes)
        SELECT chain_id, node ->> '$.species.name' AS species_name, parent_name, depth,
               coalesce(json_array_length(node, '$.evolves_to'), 0)::BIGINT AS child_count,
               (node ->> '$.evolution_details[0].min_level')::BIGINT AS min_level,
               node ->> '$.evolution_details[0].trigger.name' AS trigger_name
        FROM nodes"""


def tree_edges_sql(documents: str) -> str:
    """Build SQL to extract the bronze edge rows from a relation of chain documents (chain_id, doc)."""
    return f"""
        SELECT chain_id, parent.creature_id AS from_creature, child.creature_id AS to_creature,
               min_level, trigger_name, (FROM load_run) AS fetched_at
        FROM ({tree_nodes_sql(documents)}) AS node
        LEFT JOIN ids_by_name AS parent ON parent.species_name = node.parent_name
        LEFT JOIN ids_by_name AS child ON child.species_name = node.species_name
        WHERE depth > 0"""
