"""Run a ready-made corpus query and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from bestiary.llm import queries
from bestiary.session import build_session

QUERIES = (
    queries.page_texts,
    queries.document_languages,
    queries.packed_pieces,
    queries.exact_duplicates,
    queries.personal_data_spans,
    queries.nearest_vectors,
    queries.archived_pages,
    queries.source_mix,
    queries.url_verdicts,
    queries.near_duplicates,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query selected by the command-line arguments."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(prog="bestiary.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--data", required=True, help="a folder with the tables as NAME.parquet"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.query](
        SparkSession.getActiveSession() or build_session(), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
