"""A read-only directory of tables, such as an export of historical data or raw responses."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.tables import Table


class TableFolder:
    """A directory of tables stored as `NAME.parquet`, each a single file or a directory of files."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def path(self, table: Table) -> str:
        """Return the path of `table`."""
        return f"{self.location}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read all rows of `table` using its declared schema."""
        return self.spark.read.schema(table.schema).parquet(self.path(table))
