"""End-to-end CLI tests against a warehouse built with CLI commands."""

import shutil

import pytest

from bestiary import Warehouse
from bestiary.cli import STREAMS, main
from bestiary.jobs.reporting import REPORTS
from bestiary.tables import QUADRUPLE_WEAKNESSES, SPECIES, STATS_PIVOT
from tests.helpers import row_multiset, run_sql, collect_tuples
from tests.test_queries import QUERIES, normalize_result, get_reference_sql


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def location(spark, data_dir, tmp_path_factory):
    warehouse_args = ["--warehouse", str(tmp_path_factory.mktemp("warehouse"))]
    for command in (["setup", "--history", data_dir], ["silver"], ["gold"], ["sketch"]):
        main([*command, *warehouse_args])
    return warehouse_args


@pytest.fixture
def result_of(spark, tmp_path_factory):
    def run_command(*command):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        main([*command, "--output", output_path])
        return spark.read.parquet(output_path).toArrow()

    return run_command


@pytest.mark.parametrize("name", REPORTS)
def test_reports_from_stored_tables_match_reference_sql(
    location, data_dir, result_of, name
):
    result = result_of("report", name, *location)
    assert result.num_rows > 0
    if name in QUERIES:
        assert normalize_result(name, result) == normalize_result(
            name, run_sql(get_reference_sql(QUERIES[name]), data_dir)
        )


def test_sql_command_resolves_layer_qualified_table_names(
    location, data_dir, result_of
):
    result = result_of(
        "sql", "SELECT count(*) AS species FROM gold.complete", *location
    )
    assert collect_tuples(result) == collect_tuples(
        run_sql("SELECT count(DISTINCT creature_id) FROM creature_species", data_dir)
    )


@pytest.mark.parametrize(
    ("name", "table", "query"),
    [
        ("silver-species", SPECIES.silver, "stream_silver_species"),
        ("stats-pivot", STATS_PIVOT, "stream_stats_pivot"),
        ("weaknesses", QUADRUPLE_WEAKNESSES, "stream_quadruple_weakness"),
    ],
)
def test_stream_command_ingests_files_from_input_directory(
    spark, location, data_dir, tmp_path, name, table, query
):
    for source in STREAMS[name][0]:
        (tmp_path / f"{source.name}.parquet").mkdir()
        shutil.copy(
            f"{data_dir}/{source.name}.parquet", tmp_path / f"{source.name}.parquet"
        )
    main(["stream", name, str(tmp_path), *location])
    assert row_multiset(Warehouse(spark, location[1]).read(table)) == row_multiset(
        run_sql(get_reference_sql(QUERIES[query]), data_dir)
    )


def test_query_command_runs_without_warehouse(spark, data_dir, capsys):
    main(["query", "top_ten_speed", "--data", data_dir])
    assert "species_name" in capsys.readouterr().out


def test_run_command_builds_new_warehouse_from_recording(
    spark, data_dir, result_of, tmp_path
):
    warehouse_args = ["--warehouse", str(tmp_path)]
    main(["run", "--recording", data_dir, "--run-time", "2025-04-01", *warehouse_args])
    assert result_of("report", "top_ten_bst", *warehouse_args).num_rows == 10
    assert (
        result_of("load", "species", "--recording", data_dir, *warehouse_args).num_rows
        == 0
    )
    assert result_of("replay", *warehouse_args).num_rows == 0
    main(["export", *warehouse_args])
    assert any((tmp_path / "exports/creatures").glob("*.txt"))
