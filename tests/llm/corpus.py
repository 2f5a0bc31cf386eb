"""Small test corpora. Every table has extra columns that collide with the operators' internal column names."""

import random

import duckdb
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
PAGE_SCHEMA = "page_id bigint, url string, html string"
CONFLICTING_COLUMNS = "row row_no text_hash size kept score count length start offset host rule draw chance content_key".split()


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text, lang, source) tuples, padding short rows with nulls."""
    return with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, [(*row, None, None)[:4] for row in rows])
    ).repartition(3)


def pages(spark, rows):
    return with_conflicting_columns(make_df(spark, PAGE_SCHEMA, rows)).repartition(3)


def write_tables(path, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def words(count, seed, letters="abcdefghijklmnopqrstuvwxyz"):
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def generate_text(count, seed, **options):
    return " ".join(words(count, seed, **options))


def run_sql(sql, **tables):
    """Run a DuckDB query against the given DataFrames."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()
