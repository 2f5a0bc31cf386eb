"""Read and write JSON Lines directories as raw text, so documents aren't altered by re-serialization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.json_text import parse_object


def write_json_lines(
    df: DataFrame, column: str, path: str, mode: str = "errorifexists"
) -> None:
    """Write each value of `column` as one line. Line breaks become spaces, as JSON allows them only between tokens."""
    df.select(F.regexp_replace(column, r"[\r\n]", " ")).write.mode(mode).text(path)


def read_json_lines(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Return (body, doc) for each non-blank line. `doc` is null unless the line is a valid JSON object."""
    lines_df = spark.read.schema("body string").text(path)
    return lines_df.filter(F.btrim("body", F.lit(" \t")) != "").withColumn(
        "doc", parse_object("body", schema_ddl)
    )
