"""Test the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from bestiary import TableFolder
from bestiary.operators.joins import look_up, semi_join
from bestiary.plans.silver import current
from bestiary.queries import available
from bestiary.tables import STATS
from tests.helpers import configured

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


def get_executed_plan(df):
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans_of(spark, data_root, monkeypatch):
    """Return a function that captures the plans of a query's result and writes, with auto-broadcast disabled."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **options):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **options)

    def capture_plans(query_name):
        with configured(spark, NO_BROADCASTS):
            result_plan = get_executed_plan(
                available()[query_name](spark, str(data_root / "sf0.001"))
            )
        return "\n".join([*plans, result_plan])

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return capture_plans


@pytest.mark.parametrize(
    "name",
    [
        "attacker_pair_coverage",
        "best_counters",
        "gold_evolution",
        "gold_weakness_matrix",
        "index_run_changes",
        "pending_species_batches",
        "stat_change_history",
        "stat_rankings",
        "top_three_by_type",
    ],
)
def test_plan_has_no_cross_join_forced_broadcast_single_partition_or_python_udf(
    plans_of, name
):
    assert (
        re.findall(
            r"Cartesian|NestedLoop|Broadcast|SinglePartition|EvalPython|InPandas",
            plans_of(name),
        )
        == []
    )


def test_chain_ingestion_uses_one_arrow_udf_and_no_cross_join_broadcast_or_single_partition(
    plans_of,
):
    plans = plans_of("ingest_chains")
    assert (
        re.findall(r"Cartesian|NestedLoop|Broadcast|SinglePartition|InPandas", plans)
        == []
    )
    assert re.findall(r"\w*EvalPython", plans) == ["ArrowEvalPython"]


@pytest.mark.parametrize(
    "join",
    [look_up, lambda left_df, right_df, key: semi_join(left_df, right_df.select(key))],
)
def test_skewed_partition_is_split_when_joined_to_an_aggregate(spark, join):
    skewed_df = spark.range(0, 150_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    counts_df = (
        spark.range(150_000).selectExpr("id div 2 AS key").groupBy("key").count()
    )
    with configured(spark, NO_BROADCASTS | SMALL_PARTITIONS):
        joined_df = join(skewed_df, counts_df, "key")
        joined_df.collect()
        assert "skew=true" in get_executed_plan(joined_df)


def test_history_is_partially_aggregated_before_its_only_shuffle(spark, data_root):
    plan = get_executed_plan(current(TableFolder(spark, data_root / "sf0.001"), STATS))
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan.partition("Exchange")[2]


def test_wide_mart_prunes_raw_json_column(plans_of):
    assert "raw_json" not in plans_of("gold_complete")


def test_window_group_limit_applies_before_shuffle(plans_of):
    assert re.search(
        r"WindowGroupLimit .*, 5, Partial", plans_of("top_five_by_generation")
    )


def test_backfill_pushes_down_filter_and_parses_json_once(plans_of):
    plan = plans_of("shred_types")
    assert "EqualTo(resource_kind,creature)" in plan
    assert plan.count("from_json(StructField(_framed_text") == 1
    assert "version_group_details" not in plan
