"""Damage multipliers for each attacking type against each creature."""

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from bestiary.operators.joins import join_on_values, look_up
from bestiary.operators.ranking import with_position
from bestiary.sources.scratch import materialize

MAX_INLINE_CELLS = 10_000


class TypeChart:
    """A sparse matrix of current type relations, where missing cells default to 1.

    A creature's multiplier for an attacker is the product of the cells for its types, rounded half
    up to two decimals. It depends only on the creature's *typing*: the sorted set of its types that
    appear in the chart. A typing's length is therefore bounded by the number of defending types.

    A chart whose dense size is at most `max_inline_cells` is inlined in the plan as a literal and
    applied without a join or shuffle. A larger chart is joined instead, with the same result.
    """

    def __init__(self, relations: DataFrame, max_inline_cells: int = MAX_INLINE_CELLS):
        cells = relations.selectExpr(
            "source_type AS attacker", "target_type AS type_name", "damage_multiplier"
        )
        collected_cells = cells.limit(max_inline_cells + 1).collect()
        dense_size = len({cell.attacker for cell in collected_cells}) * len(
            {cell.type_name for cell in collected_cells}
        )
        self._cells = (
            _InlineCells(collected_cells)
            if dense_size <= max_inline_cells
            else _JoinedCells(cells)
        )

    def typings(self, types: DataFrame) -> DataFrame:
        """Return (creature_id, typing) for every creature in `types`, which may contain duplicates."""
        charted_types = self._cells.with_charted_type(
            types.select("creature_id", "type_name")
        )
        return charted_types.groupBy("creature_id").agg(
            F.expr("sort_array(collect_set(charted_type)) AS typing")
        )

    def with_multipliers(self, df: DataFrame) -> DataFrame:
        """Expand each row to one row per `attacker`, with its `multiplier`. Requires a `typing` column."""
        products = self._cells.with_products(df)
        return products.selectExpr(
            *df.columns, "attacker", "round(product, 2) AS multiplier"
        )

    def weakness_matrix(self, types: DataFrame) -> DataFrame:
        """Build the weakness mart: one row per attacker for each creature in `types`."""
        multipliers = self.with_multipliers(self.typings(types))
        return multipliers.selectExpr(
            "creature_id", "attacker", "multiplier AS final_damage_multiplier"
        )


class _InlineCells:
    """A small chart stored as one literal vector per defending type, with an entry for each attacker."""

    def __init__(self, cells: list[Row]):
        multipliers = {
            (cell.attacker, cell.type_name): cell.damage_multiplier for cell in cells
        }
        attackers = sorted({attacker for attacker, _ in multipliers})
        defenders = sorted({defender for _, defender in multipliers})
        vectors = {
            defender: [
                multipliers.get((attacker, defender), 1.0) for attacker in attackers
            ]
            for defender in defenders
        }
        self._attackers = _typed_literal(attackers, "array<string>")
        self._vectors = _typed_literal(vectors, "map<string, array<double>>")
        self._ones = _typed_literal([1.0] * len(attackers), "array<double>")

    def with_charted_type(self, types: DataFrame) -> DataFrame:
        type_name = F.col("type_name")
        return types.withColumn(
            "charted_type",
            F.when(F.map_contains_key(self._vectors, type_name), type_name),
        )

    def with_products(self, df: DataFrame) -> DataFrame:
        def multiply(products: Column, type_name: Column) -> Column:
            return F.zip_with(
                products,
                self._vectors[type_name],
                lambda product, factor: product * factor,
            )

        products = F.aggregate("typing", self._ones, multiply)
        return df.select(
            "*",
            F.inline(F.arrays_zip(self._attackers, products)).alias(
                "attacker", "product"
            ),
        )


class _JoinedCells:
    """A chart of any size stored as a DataFrame. Products are computed once per distinct typing."""

    def __init__(self, cells: DataFrame):
        self._cells = materialize(cells)
        self._attackers = with_position(
            self._cells.select("attacker").distinct(), ["attacker"], "attacker_no"
        )
        self._attacker_count = self._attackers.count()

    def with_charted_type(self, types: DataFrame) -> DataFrame:
        return look_up(
            types,
            self._cells.selectExpr("type_name", "type_name AS charted_type").distinct(),
            "type_name",
        )

    def with_products(self, df: DataFrame) -> DataFrame:
        exploded_typings = (
            df.select("typing")
            .distinct()
            .selectExpr("typing", "explode(typing) AS type_name")
        )
        factors = join_on_values(exploded_typings, self._cells, ["type_name"])
        products = factors.groupBy("typing", "attacker").agg(
            F.product("damage_multiplier").alias("product")
        )
        expanded = df.selectExpr(
            "*", f"explode(sequence(0L, {self._attacker_count - 1}L)) AS attacker_no"
        )
        with_attackers = look_up(expanded, self._attackers, "attacker_no")
        return join_on_values(
            with_attackers, products, ["typing", "attacker"], "left"
        ).withColumn("product", F.expr("coalesce(product, 1D)"))


def _typed_literal(value: list | dict, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)
