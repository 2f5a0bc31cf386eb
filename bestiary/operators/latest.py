"""Deduplication to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return one row per key with the greatest `order_by` values, compared left to right with nulls lowest.

    Null keys are grouped like any other. An aggregate is used instead of a window so that map-side partial
    aggregation emits one row per key and task. Even a key with billions of versions shuffles very little data.
    """
    grouped = df.groupBy(*keys)
    if len(order_by) == 1:
        return grouped.agg(F.expr(f"max({order_by[0]}) AS {order_by[0]}"))
    return grouped.agg(
        F.expr(f"max(struct({', '.join(order_by)})) AS _latest")
    ).selectExpr(*keys, "_latest.*")
