"""Rankings and summaries computed directly from the history. Each query builds only the mart columns it needs."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.plans import marts, reports
from bestiary.plans.silver import current
from bestiary.queries.sql_views import statement
from bestiary.sources.folder import TableFolder
from bestiary.tables import ABILITIES, MOVES, SPECIES, STATS, TYPES


def _top_ten_sql(measure: str, from_clause: str) -> str:
    return statement(f"""
        SELECT creature_id, species_name, {measure} FROM {from_clause}
        ORDER BY {measure} DESC NULLS LAST, creature_id NULLS FIRST LIMIT 10
    """)


def top_ten_bst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten species with the highest base stat total."""
    folder = TableFolder(spark, data_dir)
    return reports.get_top_creatures(
        marts.join_creature_attributes(
            current(folder, SPECIES, "species_name"), _load_stat_totals(folder)
        ),
        "bst",
    )


TOP_TEN_BST_SQL = _top_ten_sql(
    "bst", "current_species LEFT JOIN pivoted_stats USING (creature_id)"
)


def top_ten_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten creatures with the highest attack."""
    return _top_ten_by_stat(TableFolder(spark, data_dir), "attack")


TOP_TEN_ATTACK_SQL = _top_ten_sql("attack", "named_stats")


def top_ten_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten creatures with the highest speed."""
    return _top_ten_by_stat(TableFolder(spark, data_dir), "speed")


TOP_TEN_SPEED_SQL = _top_ten_sql("speed", "named_stats")


def top_ten_defense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten creatures with the highest defense."""
    return _top_ten_by_stat(TableFolder(spark, data_dir), "defense")


TOP_TEN_DEFENSE_SQL = _top_ten_sql("defense", "named_stats")


def top_three_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the species with the three highest distinct stat totals per primary type, including ties."""
    folder = TableFolder(spark, data_dir)
    species = current(folder, SPECIES, "species_name")
    return reports.get_top_totals_by_type(
        marts.join_creature_attributes(
            species, _load_type_slots(folder), _load_stat_totals(folder)
        )
    )


TOP_THREE_BY_TYPE_SQL = statement("""
    SELECT creature_id, species_name, primary_type, bst,
           dense_rank() OVER (PARTITION BY primary_type ORDER BY bst DESC NULLS LAST) AS ranking
    FROM current_species LEFT JOIN slotted_types USING (creature_id) LEFT JOIN pivoted_stats USING (creature_id)
    QUALIFY ranking <= 3
""")


def top_five_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five species with the highest stat total in each generation."""
    folder = TableFolder(spark, data_dir)
    return reports.get_top_species_by_generation(
        marts.join_creature_attributes(
            current(folder, SPECIES), _load_stat_totals(folder)
        )
    )


TOP_FIVE_BY_GENERATION_SQL = statement("""
    SELECT creature_id, species_name, generation, bst,
           row_number() OVER (PARTITION BY generation ORDER BY bst DESC NULLS LAST, creature_id) AS rn
    FROM current_species LEFT JOIN pivoted_stats USING (creature_id)
    QUALIFY rn <= 5
""")


def avg_stats_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each stat and of the stat total per generation."""
    folder = TableFolder(spark, data_dir)
    pivoted_stats = marts.pivot_stats(current(folder, STATS, "base_stat"))
    return reports.avg_stats_by_generation(
        pivoted_stats, current(folder, SPECIES, "generation")
    )


AVG_STATS_BY_GENERATION_SQL = statement("""
    SELECT generation, count(*) AS creature_count, avg(hp) AS avg_hp, avg(attack) AS avg_attack,
           avg(defense) AS avg_defense, avg(special_attack) AS avg_special_attack,
           avg(special_defense) AS avg_special_defense, avg(speed) AS avg_speed, avg(bst) AS avg_bst
    FROM current_species JOIN pivoted_stats USING (creature_id) GROUP BY ALL
""")


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count species by primary type."""
    folder = TableFolder(spark, data_dir)
    return reports.type_distribution(
        marts.join_creature_attributes(
            folder.read(SPECIES).select("creature_id").distinct(),
            _load_type_slots(folder),
        )
    )


TYPE_DISTRIBUTION_SQL = statement("""
    SELECT primary_type, count(*) AS creature_count
    FROM current_species LEFT JOIN slotted_types USING (creature_id) GROUP BY ALL
""")


def generation_type_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate species counts and stat totals by generation and primary type, with all subtotals."""
    folder = TableFolder(spark, data_dir)
    species = current(folder, SPECIES, "generation")
    return reports.generation_type_cube(
        marts.join_creature_attributes(
            species, _load_type_slots(folder), _load_stat_totals(folder)
        )
    )


GENERATION_TYPE_CUBE_SQL = statement("""
    SELECT ['both', 'generation', 'primary_type', 'all'][grouping(generation, primary_type) + 1] AS grain,
           generation, primary_type, count(*) AS creature_count, avg(bst) AS avg_bst, max(bst) AS max_bst
    FROM current_species LEFT JOIN slotted_types USING (creature_id) LEFT JOIN pivoted_stats USING (creature_id)
    GROUP BY CUBE (generation, primary_type) HAVING count(*) > 0
""")


def stat_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all creatures by speed, attack, defense and stat total."""
    return reports.stat_rankings(
        marts.pivot_stats(current(TableFolder(spark, data_dir), STATS, "base_stat"))
    )


STAT_RANKINGS_SQL = statement("""
    SELECT creature_id,
           speed, if(speed IS NULL, NULL, rank() OVER (ORDER BY speed DESC NULLS LAST)) AS speed_rank,
           attack, if(attack IS NULL, NULL, rank() OVER (ORDER BY attack DESC NULLS LAST)) AS attack_rank,
           defense, if(defense IS NULL, NULL, rank() OVER (ORDER BY defense DESC NULLS LAST)) AS defense_rank,
           bst, if(bst IS NULL, NULL, rank() OVER (ORDER BY bst DESC NULLS LAST)) AS bst_rank
    FROM pivoted_stats
""")


def top_moves_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five moves learned by the most creatures of each primary type."""
    folder = TableFolder(spark, data_dir)
    return reports.top_moves_by_type(current(folder, TYPES), folder.read(MOVES))


TOP_MOVES_BY_TYPE_SQL = statement("""
    WITH typed AS (
        SELECT creature_id, primary_type, count(*) OVER (PARTITION BY primary_type) AS type_size
        FROM slotted_types WHERE creature_id IS NOT NULL AND primary_type IS NOT NULL
    ), learned AS (
        SELECT primary_type, type_size, move_name, count(DISTINCT creature_id) AS learner_count
        FROM typed JOIN creature_moves USING (creature_id) WHERE move_name IS NOT NULL GROUP BY ALL)
    SELECT primary_type, row_number() OVER (PARTITION BY primary_type ORDER BY learner_count DESC, move_name) AS place,
           move_name, learner_count, learner_count / type_size AS learner_share
    FROM learned QUALIFY place <= 5
""")


def ability_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the creature count, hidden count and average stat total for each ability."""
    folder = TableFolder(spark, data_dir)
    return reports.ability_usage(
        current(folder, ABILITIES, "is_hidden"), current(folder, STATS, "base_stat")
    )


ABILITY_USAGE_SQL = statement("""
    SELECT ability_name, count(*) AS creature_count, count(*) FILTER (is_hidden) AS hidden_count, avg(bst) AS avg_bst
    FROM current_abilities LEFT JOIN pivoted_stats USING (creature_id) WHERE creature_id IS NOT NULL GROUP BY ALL
""")


def _load_stat_totals(folder: TableFolder) -> DataFrame:
    return marts.compute_stat_totals(current(folder, STATS, "base_stat"))


def _load_type_slots(folder: TableFolder) -> DataFrame:
    return marts.pivot_type_slots(current(folder, TYPES))


def _top_ten_by_stat(folder: TableFolder, stat: str) -> DataFrame:
    creatures = marts.join_creature_attributes(
        marts.compute_stat_column(folder.read(STATS), stat),
        current(folder, SPECIES, "species_name"),
    )
    return reports.get_top_creatures(creatures, stat)
