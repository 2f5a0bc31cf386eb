"""Per-group and global ranking operators that avoid sorting a large group in a single task."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bestiary.operators.joins import join_on_values, look_up
from bestiary.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based row number in `rank_col`.

    Spark also applies the limit map-side, so each task shuffles at most `n` rows per group.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_col} <= {n}").withColumn(
        rank_col, F.expr(f"bigint({rank_col})")
    )


def top_ranks_per_group(
    df: DataFrame, group_col: str, measure: str, n: int, rank_col: str
) -> DataFrame:
    """Return all rows with one of their group's top `n` values, adding a dense rank. Nulls rank last.

    Only distinct values are ranked, so tied rows stay distributed across the cluster.
    """
    window = Window.partitionBy(group_col).orderBy(F.desc_nulls_last(measure))
    top_values = (
        df.select(group_col, measure)
        .distinct()
        .withColumn(rank_col, F.dense_rank().over(window))
    )
    top_values = top_values.filter(f"{rank_col} <= {n}").withColumn(
        rank_col, F.expr(f"bigint({rank_col})")
    )
    return join_on_values(df, top_values, [group_col, measure])


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    position_col: str,
    weight: str = "1",
) -> DataFrame:
    """Add the exclusive running total of `weight`, sorted by `order_by`. By default this is 0, 1, 2, ...

    Rows are range-partitioned and each partition is summed independently; only the partition totals are
    collected. The partitions are materialized because their sampled bounds would change on recomputation.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    totals = dict(partitioned.groupBy("_range").agg(F.expr(f"sum({weight})")).collect())
    offsets = list(
        accumulate(
            (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
        )
    )
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "_range")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.withColumn(
        position_col, offset + F.expr(f"sum({weight})").over(window) - F.expr(weight)
    ).drop("_range")


def with_batch_number(df: DataFrame, key: str, batch_size: int) -> DataFrame:
    """Add a 1-based `batch_no` that splits the rows into batches of `batch_size` in ascending key order."""
    if batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, not {batch_size}.")
    indexed = with_position(df, [key], "_position")
    return indexed.selectExpr(
        *df.columns, f"_position div {batch_size} + 1 AS batch_no"
    )


def with_global_ranks(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add `<measure>_rank` per measure: 1 plus the number of rows with a greater value, or null for a null value.

    Ranks are computed from a single histogram of all measures, so even a very frequent value takes only one row.
    """
    df = materialize(df)
    unpivoted = df.selectExpr(
        f"posexplode(array({', '.join(measures)})) AS (_measure, _value)"
    )
    histogram = unpivoted.groupBy("_measure", "_value").count()
    cumulative = with_position(
        histogram,
        ["_measure", F.desc_nulls_last("_value")],
        "_position",
        weight="count",
    )
    cumulative = materialize(cumulative)
    row_count = df.count()
    for index, measure in enumerate(measures):
        ranks = cumulative.filter(f"_measure = {index}").selectExpr(
            f"_value AS {measure}",
            f"_position - {index * row_count} + 1 AS {measure}_rank",
        )
        df = look_up(df, ranks, measure)
    return df
