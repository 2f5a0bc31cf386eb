"""Gaps-and-islands detection of consecutive equal observations, for keys with arbitrarily long histories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bestiary.functions.times import utc_hour
from bestiary.operators.joins import join_on_values
from bestiary.sources.scratch import materialize


def compute_streaks(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per interval in which a key's `value_cols` are unchanged, using null-safe equality.

    `df` must have one row per key and timestamp. The output has the key and value columns plus `streak_no`
    (1-based), `first_at`, `last_at`, `next_at` (the start of the next streak) and `observations`.

    No task processes a key's full history. Streaks are first computed within hourly buckets; then only
    the first and last segment of each hour are shuffled by key to be merged and numbered.
    """
    segments = materialize(_compute_hourly_streaks(df, keys, time_col, value_cols))
    is_boundary = "_piece = 1 OR next_at IS NULL"

    window = Window.partitionBy(*keys).orderBy("first_at")
    is_continuation = F.col("_value").eqNullSafe(F.lag("_value").over(window))
    streak_increment = (
        F.when(F.expr("_piece > 1"), F.expr("_piece - 1"))
        .when(is_continuation, 0)
        .otherwise(1)
    )
    boundaries = (
        segments.filter(is_boundary)
        .withColumns(
            {
                "_begun": streak_increment,
                "next_at": F.coalesce("next_at", F.lead("first_at").over(window)),
            }
        )
        .withColumn("streak_no", F.sum("_begun").over(window))
    )
    merged = boundaries.groupBy(*keys, "streak_no", "_value").agg(
        F.expr("min(first_at) AS first_at"),
        F.expr("max(last_at) AS last_at"),
        F.expr("max_by(next_at, first_at) AS next_at"),
        F.expr("sum(observations) AS observations"),
    )

    offsets = boundaries.filter("_piece > 2").selectExpr(
        *keys, "_hour", "streak_no - _piece AS _offset"
    )
    interior = join_on_values(
        segments.filter(f"NOT ({is_boundary})"), offsets, [*keys, "_hour"]
    )
    interior = interior.withColumn("streak_no", F.expr("_offset + _piece"))

    columns = [
        *keys,
        "streak_no",
        "_value.*",
        "first_at",
        "last_at",
        "next_at",
        "observations",
    ]
    return merged.selectExpr(*columns).unionByName(interior.selectExpr(*columns))


def _compute_hourly_streaks(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Compute the streaks within each hour, numbered by `_piece`. `next_at` is null for an hour's last streak."""
    hour_window = Window.partitionBy(*keys, "_hour")
    has_changed = ~F.col("_value").eqNullSafe(
        F.lag("_value").over(hour_window.orderBy(time_col))
    )
    return (
        df.withColumns({"_value": F.struct(*value_cols), "_hour": utc_hour(time_col)})
        .withColumn("_changed", has_changed)
        .withColumn(
            "_piece", F.count_if("_changed").over(hour_window.orderBy(time_col))
        )
        .groupBy(*keys, "_hour", "_piece", "_value")
        .agg(
            F.expr(f"min({time_col}) AS first_at"),
            F.expr(f"max({time_col}) AS last_at"),
            F.expr("count(*) AS observations"),
        )
        .withColumn("next_at", F.lead("first_at").over(hour_window.orderBy("_piece")))
    )
