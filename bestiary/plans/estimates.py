"""Single-pass, low-memory summary statistics for the largest tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.functions.times import utc_day
from bestiary.operators.joins import join_on_values

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# 2**13 registers: about 4 KB per sketch, with a standard error of 1.2%.
SKETCH_BITS = 13


def stat_quantiles(stats: DataFrame, species: DataFrame) -> DataFrame:
    """Return the count and approximate p50, p90 and p99 of current values per generation and stat."""
    generations = species.select("creature_id", "generation")
    stat_values = join_on_values(
        stats.filter("base_stat IS NOT NULL"), generations, ["creature_id"]
    )
    summary = stat_values.groupBy("generation", "stat_name").agg(
        F.expr("count(*) AS value_count"),
        F.expr(
            f"percentile_approx(base_stat, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS q"
        ),
    )
    return summary.selectExpr(
        "generation",
        "stat_name",
        "value_count",
        "q[0] AS p50",
        "q[1] AS p90",
        "q[2] AS p99",
    )


def move_sketches(moves: DataFrame) -> DataFrame:
    """Return the row count, a HyperLogLog sketch of learners and the latest fetch time per move and UTC day."""
    return (
        moves.groupBy("move_name", utc_day("fetched_at").alias("day"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"hll_sketch_agg(creature_id, {SKETCH_BITS}) AS learners"),
            F.expr("max(fetched_at) AS last_fetched_at"),
        )
        .drop("day")
    )


def estimate_move_learners(sketches: DataFrame) -> DataFrame:
    """Merge daily `sketches` into an exact row count and an approximate distinct learner count per move."""
    return sketches.groupBy("move_name").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(learners)) AS learner_estimate"),
    )


def find_hot_creatures(history: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the creatures that account for at least `min_percent` of the history rows with a non-null id.

    Rows from the same fetch are co-located, so map-side aggregation reduces the table to about one row
    per fetch. This is as cheap as a sketch and makes `row_estimate` exact.
    """
    counts = (
        history.filter("creature_id IS NOT NULL")
        .groupBy("creature_id")
        .agg(F.expr("count(*) AS row_estimate"))
    )
    total = counts.agg(F.sum("row_estimate")).scalar()
    return counts.withColumn("total_rows", total).filter(
        f"row_estimate * 100 >= total_rows * {min_percent}"
    )
