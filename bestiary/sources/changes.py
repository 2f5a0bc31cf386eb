"""Merge-on-read support: small change batches stored alongside a table's base data and applied at read time.

An upsert therefore writes only its own batch. Each batch is a numbered directory partitioned like the table.
"""

import json
from dataclasses import asdict, dataclass, replace

from bestiary.tables import Table


@dataclass(frozen=True)
class TableState:
    """Table metadata as of commit number `commit`.

    `folder` holds the base data, and the first `changes` batches are pending. These replace all rows
    that match on `replaced_key`, or are merged using the table's merge rule if `replaced_key` is empty.
    `imports` lists the one-time imports already applied to the table.
    """

    commit: int = 0
    folder: str = "a"
    changes: int = 0
    replaced_key: tuple[str, ...] = ()
    imports: tuple[str, ...] = ()

    @property
    def spare_folder(self) -> str:
        """The inactive directory, where the next version is written while the current one stays readable."""
        return "b" if self.folder == "a" else "a"

    def to_text(self) -> str:
        """Serialize the state to JSON."""
        return json.dumps(asdict(self))

    @classmethod
    def from_text(cls, text: str) -> "TableState":
        """Parse a state from JSON, falling back to the initial state if `text` is empty or truncated."""
        try:
            fields = json.loads(text)
        except json.JSONDecodeError:
            return cls()
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in fields.items()
            }
        )


def change_schema(table: Table) -> str:
    """Return the change batch schema. A row with `is_removal` set is a tombstone for its key's earlier rows."""
    return replace(
        table, schema=f"{table.schema}, is_removal boolean, change_no int"
    ).stored_schema


def merge_by_key_sql(table: Table, relation: str) -> str:
    """Build SQL that reduces `relation` to one row per key using the table's idempotent, commutative merge rule."""
    key_list = ", ".join(table.key)
    if table.merged_by:
        return f"SELECT {key_list}, {', '.join(table.merged_by)} FROM {relation} GROUP BY {key_list}"
    latest_expr = (
        f"max(struct({', '.join([table.time_column, *table.values])})) AS newest"
    )
    return f"SELECT {key_list}, newest.* FROM (SELECT {key_list}, {latest_expr} FROM {relation} GROUP BY {key_list})"


def apply_changes_sql(
    table: Table, state: TableState, base: str, changes: str, partition_expr: str | None
) -> str:
    """Build SQL that applies pending `changes` to the `base` relation. `partition_expr` computes a row's partition.

    Base rows whose key appears in no batch pass through an anti join and are never aggregated.
    """
    key_columns = state.replaced_key or table.key
    column_list = ", ".join(table.columns)
    key_list = ", ".join(key_columns)
    join_condition = " AND ".join(f"old.{name} <=> new.{name}" for name in key_columns)
    pending_sql = f"(SELECT * FROM {changes} WHERE change_no < {state.changes})"
    changed_keys_join = f"(SELECT {key_list}, max(change_no) AS last_change FROM {pending_sql} GROUP BY {key_list}) AS new ON {join_condition}"
    if state.replaced_key:
        changed_sql = f"SELECT * FROM {pending_sql} AS old SEMI JOIN {changed_keys_join} AND change_no = last_change WHERE NOT is_removal"
    else:
        matched_sql = (
            f"SELECT {column_list} FROM {base} AS old SEMI JOIN {changed_keys_join}"
        )
        changed_sql = merge_by_key_sql(
            table, f"({matched_sql} UNION ALL SELECT {column_list} FROM {pending_sql})"
        )
    stored_partition, computed_partition = (
        (f", {table.partitioning.column}", f", {partition_expr}")
        if partition_expr
        else ("", "")
    )
    return (
        f"SELECT {column_list}{stored_partition} FROM {base} AS old ANTI JOIN {changed_keys_join}"
        f" UNION ALL SELECT {column_list}{computed_partition} FROM ({changed_sql})"
    )
