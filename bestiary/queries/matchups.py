"""Type weaknesses and advantages. Silver never deletes a type, so these queries can read the types history directly."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.plans import marts, matchups, reports
from bestiary.plans.silver import current
from bestiary.plans.type_chart import TypeChart
from bestiary.queries.sql_views import statement
from bestiary.sources.folder import TableFolder
from bestiary.tables import RELATIONS, SPECIES, STATS, TYPES


def quadruple_weakness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of species and attacking type whose combined damage multiplier is exactly four."""
    folder = TableFolder(spark, data_dir)
    matrix = _load_type_chart(folder).weakness_matrix(folder.read(TYPES))
    return reports.quadruple_weakness(matrix, current(folder, SPECIES, "species_name"))


QUADRUPLE_WEAKNESS_SQL = statement("""
    SELECT creature_id, species_name, attacker
    FROM damage_taken JOIN current_species USING (creature_id) WHERE multiplier = 4
""")


def damage_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the weakness matrix into the per-type factors that raise or lower each attacker's damage."""
    folder = TableFolder(spark, data_dir)
    return matchups.damage_factors(current(folder, TYPES), current(folder, RELATIONS))


DAMAGE_FACTORS_SQL = statement(
    "SELECT creature_id, attacker, type_name, factor FROM type_factors WHERE factor <> 1"
)


def defensive_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each creature's weaknesses, resistances and immunities, and find its most damaging attacker."""
    folder = TableFolder(spark, data_dir)
    return matchups.defensive_profiles(folder.read(TYPES), _load_type_chart(folder))


DEFENSIVE_PROFILES_SQL = statement("""
    SELECT typed.creature_id, count(*) FILTER (multiplier > 1) AS weak_count,
           count(*) FILTER (multiplier = 1) AS neutral_count,
           count(*) FILTER (multiplier < 1 AND multiplier <> 0) AS resist_count,
           count(*) FILTER (multiplier = 0) AS immune_count,
           first(attacker ORDER BY multiplier DESC, attacker) AS worst_attacker, max(multiplier) AS worst_multiplier
    FROM (SELECT DISTINCT creature_id FROM creature_types) AS typed
    LEFT JOIN damage_taken ON typed.creature_id IS NOT DISTINCT FROM damage_taken.creature_id
    GROUP BY ALL
""")


def attacker_pair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of attacking types, count the creatures weak to either, weak to both and resistant to both."""
    folder = TableFolder(spark, data_dir)
    return matchups.attacker_pair_coverage(folder.read(TYPES), _load_type_chart(folder))


ATTACKER_PAIR_COVERAGE_SQL = statement("""
    WITH pairs AS (
        SELECT DISTINCT one.source_type AS first_attacker, other.source_type AS second_attacker
        FROM type_relations AS one JOIN type_relations AS other ON one.source_type < other.source_type)
    SELECT first_attacker, second_attacker,
           count(*) FILTER (greatest(one.multiplier, other.multiplier) > 1) AS covered_count,
           count(*) FILTER (least(one.multiplier, other.multiplier) > 1) AS both_count,
           count(*) FILTER (greatest(one.multiplier, other.multiplier) < 1) AS resisted_count
    FROM pairs
    LEFT JOIN damage_taken AS one ON one.attacker = first_attacker AND one.creature_id IS NOT NULL
    LEFT JOIN damage_taken AS other ON other.attacker = second_attacker AND other.creature_id = one.creature_id
    GROUP BY ALL
""")


def best_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three counter species for each creature, ranked by type advantage, then stat total."""
    folder = TableFolder(spark, data_dir)
    species = marts.join_creature_attributes(
        folder.read(SPECIES).select("creature_id").distinct(),
        marts.pivot_type_slots(current(folder, TYPES)),
        marts.compute_stat_totals(current(folder, STATS, "base_stat")),
    )
    return matchups.best_counters(folder.read(TYPES), species, _load_type_chart(folder))


BEST_COUNTERS_SQL = statement("""
    WITH counters AS (
        SELECT creature_id AS counter_id, primary_type AS counter_type, bst AS counter_bst
        FROM current_species JOIN slotted_types USING (creature_id) JOIN pivoted_stats USING (creature_id)
        WHERE bst IS NOT NULL
    ), ranked AS (
        SELECT creature_id, max((multiplier, counter_bst, -counter_id::HUGEINT, counter_type), 3) AS best
        FROM damage_taken JOIN counters ON attacker = counter_type AND creature_id <> counter_id GROUP BY ALL)
    SELECT creature_id, place, (-duel[3])::BIGINT AS counter_id, duel[4] AS counter_type, duel[2] AS counter_bst,
           duel[1] AS multiplier
    FROM (SELECT creature_id, generate_subscripts(best, 1) AS place, unnest(best) AS duel FROM ranked)
""")


def _load_type_chart(folder: TableFolder) -> TypeChart:
    return TypeChart(current(folder, RELATIONS))
