"""ML models that cluster creatures or impute missing values."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.plans import models
from bestiary.plans.silver import current
from bestiary.sources.folder import TableFolder
from bestiary.tables import DETAILS, MOVES, STATS, TYPES


def stat_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster creatures into six archetypes by the distribution of their main stats."""
    return models.stat_archetypes(
        current(TableFolder(spark, data_dir), STATS, "base_stat")
    )


def impute_base_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute base experience missing from the API, using a model trained on the main stats."""
    folder = TableFolder(spark, data_dir)
    details = current(folder, DETAILS, "base_experience")
    stats = current(folder, STATS, "base_stat")
    return models.impute_base_experience(details, stats)


def predict_primary_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each creature's primary type from its moves, to suggest one where it is missing."""
    folder = TableFolder(spark, data_dir)
    return models.predict_primary_type(current(folder, TYPES), folder.read(MOVES))
