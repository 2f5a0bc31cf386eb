"""Build API URLs from ids and extract ids from URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

API_ROOT = "https://api.example.test"


def id_from_url(url: Column | str) -> Column:
    """Extract the id from the second-to-last path segment; null unless it is ASCII digits and fits a bigint."""
    segment = F.split_part(url, F.lit("/"), F.lit(-2))
    return F.when(segment.rlike(r"\A[0-9]+\z"), segment.try_cast("bigint"))


def id_from_species_url(url: Column | str) -> Column:
    """Extract the id from the last path segment of a species URL."""
    return id_from_url(F.concat(url, F.lit("/")))


def species_url(id_column: str, api_root: str = API_ROOT) -> Column:
    """Build the species URL for the creature id in `id_column`, without a trailing slash."""
    return F.concat(F.lit(f"{api_root}/species/"), F.col(id_column).cast("string"))


def chain_url(id_column: str, api_root: str = API_ROOT) -> Column:
    """Build the evolution chain URL for the chain id in `id_column`, with a trailing slash."""
    return F.concat(
        F.lit(f"{api_root}/evolution-chain/"),
        F.col(id_column).cast("string"),
        F.lit("/"),
    )
