"""Data quality checks on the history and current state, and control totals for the stored layers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.functions.times import utc_day
from bestiary.operators.joins import join_on_values, semi_join, anti_join, union_all
from bestiary.operators.latest import latest_per_key
from bestiary.plans.marts import MAIN_STATS, pivot_stats
from bestiary.tables import COMPLETE, EVOLUTION, STATS_PIVOT, WEAKNESS_MATRIX, Table

# Control total expression for each mart. Multipliers are summed as whole hundredths, so that the total
# doesn't depend on row order.
CONTROL_TOTALS = {
    WEAKNESS_MATRIX: "sum(rint(final_damage_multiplier * 100)) / 100",
    COMPLETE: "sum(bst)",
    EVOLUTION: "sum(stage)",
    STATS_PIVOT: "sum(bst)",
}


def find_stale_items(histories: Mapping[Table, DataFrame]) -> DataFrame:
    """Return items that remain in silver but are missing from their creature's latest fetch."""
    item_fetches = union_all(
        df.selectExpr(*_item_key(table), "fetched_at")
        for table, df in histories.items()
    )
    items = (
        item_fetches.filter("creature_id IS NOT NULL")
        .groupBy("table_name", "creature_id", "item_name")
        .agg(F.expr("max(fetched_at) AS last_seen_at"))
    )
    latest_fetches = items.groupBy("table_name", "creature_id").agg(
        F.expr("max(last_seen_at) AS latest_fetch_at")
    )
    return join_on_values(items, latest_fetches, ["table_name", "creature_id"]).filter(
        "last_seen_at < latest_fetch_at"
    )


def version_conflicts(histories: Mapping[Table, DataFrame]) -> DataFrame:
    """Return keys with multiple distinct versions at their latest timestamp, which require a tie-break.

    A version exists at its key's latest timestamp if and only if that is also its own latest timestamp,
    so three aggregations are enough and no self-join of the history is needed.
    """

    def deduplicate_versions(table: Table, df: DataFrame) -> DataFrame:
        if "raw_json" in table.values:
            df = df.withColumn("raw_json", F.sha2("raw_json", 256))
        latest_per_version = latest_per_key(
            df, [*table.key, *table.values], ["fetched_at"]
        )
        return latest_per_version.selectExpr(*_item_key(table), "fetched_at")

    key = ["table_name", "creature_id", "item_name"]
    all_versions = union_all(
        deduplicate_versions(table, df) for table, df in histories.items()
    )
    version_counts = all_versions.groupBy(*key, "fetched_at").agg(
        F.expr("count(*) AS version_count")
    )
    return latest_per_key(version_counts, key, ["fetched_at", "version_count"]).filter(
        "version_count > 1"
    )


def find_violations(
    species: DataFrame,
    details: DataFrame,
    stats: DataFrame,
    types: DataFrame,
    relations: DataFrame,
) -> DataFrame:
    """Return (rule_name, creature_id) for creatures whose current rows violate a rule the marts rely on."""
    with_species = species.select("creature_id")
    with_details = details.select("creature_id").distinct()
    with_all_stats = pivot_stats(stats).dropna(subset=list(MAIN_STATS))
    attackers = relations.selectExpr("source_type AS type_name")
    duplicate_names = (
        species.filter("species_name IS NOT NULL")
        .groupBy("species_name")
        .count()
        .filter("count > 1")
    )
    duplicate_slots = (
        types.filter("slot IS NOT NULL")
        .groupBy("creature_id", "slot")
        .count()
        .filter("count > 1")
    )

    violations_by_rule = {
        "no_species": with_details.join(with_species, "creature_id", "left_anti"),
        "no_details": with_species.join(with_details, "creature_id", "left_anti"),
        "missing_stat": with_details.join(with_all_stats, "creature_id", "left_anti"),
        "slot_clash": duplicate_slots,
        "unknown_type": anti_join(types, attackers),
        "shared_name": semi_join(species, duplicate_names.drop("count")),
    }
    violations = union_all(
        df.selectExpr(f"'{rule}' AS rule_name", "creature_id")
        for rule, df in violations_by_rule.items()
    )
    return violations.filter("creature_id IS NOT NULL").distinct()


def daily_volumes(histories: Mapping[Table, DataFrame]) -> DataFrame:
    """Count rows and load runs per table and UTC day."""
    fetch_times = union_all(
        df.selectExpr(_label(table), "fetched_at") for table, df in histories.items()
    )
    runs = fetch_times.groupBy("table_name", "fetched_at").count()
    return runs.groupBy("table_name", utc_day("fetched_at").alias("fetched_date")).agg(
        F.expr("sum(count) AS row_count"), F.expr("count(*) AS run_count")
    )


def count_rows_per_fetch(histories: Mapping[Table, DataFrame]) -> DataFrame:
    """Count rows per table, creature and load run."""
    key = ("creature_id", "fetched_at")
    fetch_keys = union_all(
        df.selectExpr(_label(table), *key) for table, df in histories.items()
    )
    return fetch_keys.groupBy("table_name", *key).agg(F.expr("count(*) AS row_count"))


def compute_silver_totals(
    bronze: Mapping[Table, DataFrame], silver: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return each table's bronze and silver row counts, and the fetch time range of its silver rows."""
    spark = next(iter(bronze.values())).sparkSession
    # A zero-count placeholder row per table keeps empty tables in the report.
    table_names = ", ".join(f"'{table.name}'" for table in bronze)
    dfs = [
        spark.sql(
            f"SELECT explode(array({table_names})) AS table_name, 0 AS in_bronze, timestamp(NULL) AS kept_at"
        )
    ]
    for table, df in bronze.items():
        dfs.append(
            df.selectExpr(_label(table), "1 AS in_bronze", "timestamp(NULL) AS kept_at")
        )
        dfs.append(
            silver[table].selectExpr(
                _label(table), "0 AS in_bronze", "fetched_at AS kept_at"
            )
        )
    counts = F.expr("sum(in_bronze) AS in_bronze"), F.expr("count(kept_at) AS kept")
    runs = union_all(dfs).groupBy("table_name", "kept_at").agg(*counts)
    return runs.groupBy("table_name").agg(
        F.expr("sum(in_bronze) AS bronze_rows"),
        F.expr("sum(kept) AS silver_rows"),
        F.count_distinct(utc_day("kept_at")).alias("day_count"),
        F.expr("min(kept_at) AS oldest_fetched_at"),
        F.expr("max(kept_at) AS newest_fetched_at"),
    )


def mart_totals(marts: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each mart's row count, distinct creature count and control total, for reconciling builds."""
    return union_all(
        df.selectExpr(
            f"'{table.layer}_{table.name}' AS mart",
            "count(*) AS row_count",
            "count(DISTINCT creature_id) AS creature_count",
            f"double(coalesce({CONTROL_TOTALS[table]}, 0)) AS control_total",
        )
        for table, df in marts.items()
    )


def _label(table: Table) -> str:
    return f"'{table.name}' AS table_name"


def _item_key(table: Table) -> list[str]:
    """Return SQL for a key common to all creature tables: table name, creature id and item name (or null)."""
    item_sql = table.key[1] if len(table.key) > 1 else "string(NULL)"
    return [_label(table), "creature_id", f"{item_sql} AS item_name"]
