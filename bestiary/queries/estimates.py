"""Approximate aggregations over the largest tables."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.jobs.incremental import update_move_sketches
from bestiary.plans import estimates
from bestiary.plans.silver import current
from bestiary.queries.sandbox import create_sandbox_warehouse
from bestiary.sources.folder import TableFolder
from bestiary.tables import MOVE_SKETCHES, MOVES, SPECIES, STATS


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each stat per generation."""
    folder = TableFolder(spark, data_dir)
    return estimates.stat_quantiles(
        current(folder, STATS, "base_stat"), current(folder, SPECIES, "generation")
    )


def approx_move_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compact sketch per move and day, then use them to estimate how many creatures learn each move."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    update_move_sketches(warehouse)
    return estimates.estimate_move_learners(warehouse.read(MOVE_SKETCHES))


def approx_hot_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: creatures with at least 1% of the moves history, such as one refetched on every run."""
    return estimates.find_hot_creatures(TableFolder(spark, data_dir).read(MOVES))


APPROX_HOT_CREATURES_SQL = """
    SELECT creature_id, count(*) AS row_estimate, (SELECT count(creature_id) FROM creature_moves) AS total_rows
    FROM creature_moves WHERE creature_id IS NOT NULL
    GROUP BY creature_id HAVING count(*) * 100 >= (SELECT count(creature_id) FROM creature_moves)
"""
