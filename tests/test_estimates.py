"""Tests that approximate aggregates match exact results within their stated error bounds."""

import random
from bisect import bisect_left, bisect_right

import pytest

from bestiary.queries import estimates
from bestiary.queries.sql_views import statement
from bestiary.tables import MOVES, SPECIES, STATS
from tests.awkward import awkward_catalogue
from tests.helpers import march_utc, run_sql, collect_tuples, write_input_tables


def crowded_catalogue():
    """Build a dataset with groups large enough to force the sketches to approximate."""
    rng, ids = random.Random(0), range(30_000)
    return {
        SPECIES: [(creature_id, *[None] * 6, march_utc(1)) for creature_id in ids],
        STATS: [
            (creature_id, "hp", int(rng.lognormvariate(8, 2)), 0, march_utc(1))
            for creature_id in ids
        ],
        MOVES: [
            (rng.choice(ids), rng.choice("abc"), None, 0, march_utc(rng.randint(1, 5)))
            for _ in range(120_000)
        ],
    }


@pytest.fixture(scope="module", params=["generated", "awkward", "crowded", "empty"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "generated":
        return str(data_root / "sf0.01")
    build_tables = {
        "awkward": awkward_catalogue,
        "crowded": crowded_catalogue,
        "empty": dict,
    }[request.param]
    return write_input_tables(tmp_path_factory.mktemp(request.param), build_tables())


def test_approx_quantiles_are_input_values_within_one_percent_rank_error(
    spark, data_dir
):
    sql = statement("""
        SELECT generation, stat_name, list(base_stat ORDER BY base_stat)
        FROM current_stats JOIN current_species USING (creature_id) WHERE base_stat IS NOT NULL GROUP BY ALL
    """)
    groups = {
        (generation, stat): values
        for generation, stat, values in collect_tuples(run_sql(sql, data_dir))
    }
    rows = collect_tuples(estimates.approx_stat_quantiles(spark, data_dir))
    assert len(rows) == len(groups)
    for generation, stat, size, *quantiles in rows:
        values = groups[generation, stat]
        assert size == len(values)
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.01 * size + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * size <= max_rank + tolerance


def test_approx_distinct_learners_are_within_five_percent_across_days(spark, data_dir):
    sql = "SELECT move_name, count(*), count(DISTINCT creature_id) FROM creature_moves GROUP BY ALL"
    exact_counts = {
        move: counts for move, *counts in collect_tuples(run_sql(sql, data_dir))
    }
    rows = collect_tuples(estimates.approx_move_learners(spark, data_dir))
    assert len(rows) == len(exact_counts)
    for move, row_count, learner_count in rows:
        assert row_count == exact_counts[move][0]
        assert learner_count == pytest.approx(exact_counts[move][1], rel=0.05)
