"""Test each built-in query against the reference SQL defined in its module."""

import inspect
import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from bestiary.queries import available
from tests.awkward import awkward_catalogue
from tests.helpers import row_multiset, run_sql, collect_tuples, write_input_tables

ORDERED_QUERY_PREFIXES = ("top_ten", "hierarchy_depth")
JSON_COLUMNS = {"export_creature_documents": "document"}


def get_reference_sql(query):
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


QUERIES = {
    name: query for name, query in available().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    return {
        "generated": str(data_root / "sf0.01"),
        "awkward": write_input_tables(
            tmp_path_factory.mktemp("awkward"), awkward_catalogue()
        ),
        "empty": write_input_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since scheduling overhead dominates on small data."""

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def normalize_result(query_name, table):
    def normalize_value(column, value):
        if column == JSON_COLUMNS.get(query_name):
            return json.dumps(json.loads(value), sort_keys=True)
        return round(value, 9) if isinstance(value, float) else value

    rows = [
        tuple(map(normalize_value, table.column_names, row))
        for row in collect_tuples(table)
    ]
    return rows if query_name.startswith(ORDERED_QUERY_PREFIXES) else row_multiset(rows)


def kind_of(data_type):
    """Return a comparable type name, ignoring the engine-specific time zone of timestamps."""
    return "instant" if getattr(data_type, "tz", None) else str(data_type)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
def test_query_matches_reference_sql(results, folders, name, tables):
    expected = run_sql(get_reference_sql(QUERIES[name]), folders[tables])
    actual = results[name, tables].result()
    assert actual.column_names == expected.column_names
    assert list(map(kind_of, actual.schema.types)) == list(
        map(kind_of, expected.schema.types)
    )
    assert normalize_result(name, actual) == normalize_result(name, expected)
    assert tables == "empty" or actual.num_rows > 0
