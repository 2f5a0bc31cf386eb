"""Join helpers for nullable or skewed keys, and detection of keys missing from tables.

No broadcast hints are used: Spark only broadcasts a side whose size it has measured. Otherwise
both sides are shuffled, and adaptive query execution (AQE) splits skewed partitions across tasks.
That requires each side to end in its own shuffle, which is not the case for an aggregate joined
on its grouping key. A null-safe join condition always produces the required plan shape.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def join_on_values(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the key columns from `left` only.

    AQE can split a skewed key on either side of an inner join, but only on the left for other join types.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def look_up(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join `rows` to `lookup`, which must be unique on `key`. Null or unmatched keys yield nulls."""
    return join_on_values(rows, lookup.filter(f"{key} IS NOT NULL"), [key], "left")


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that have a null-safe match in `keys_df` on all its columns."""
    return join_on_values(rows, keys_df.distinct(), keys_df.columns, "left_semi")


def anti_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that have no null-safe match in `keys_df` on all its columns."""
    return join_on_values(rows, keys_df.distinct(), keys_df.columns, "left_anti")


def missing_from_any(
    expected: DataFrame, targets: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `expected` (one per key) whose key is missing from at least one target.

    Adds a boolean column named after each target, true where that target lacks the key. Null keys count
    as missing from every target. All targets share one pre-aggregated shuffle of their key columns.
    """
    bitmasks = {name: 1 << position for position, name in enumerate(targets)}
    target_keys = union_all(
        df.selectExpr(*keys, f"{bitmasks[name]} AS _found")
        for name, df in targets.items()
    )
    found_keys = target_keys.groupBy(*keys).agg(F.expr("bit_or(_found) AS _found"))
    flags = (
        f"(coalesce(_found, 0) & {mask}) = 0 AS {name}"
        for name, mask in bitmasks.items()
    )
    return (
        expected.join(found_keys, list(keys), "left")
        .selectExpr(*expected.columns, *flags)
        .filter(" OR ".join(bitmasks))
    )
