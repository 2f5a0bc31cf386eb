"""DataFrame helpers shared by the corpus operators. All use only built-in Spark operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bestiary.llm.arrays import SLICE_BYTES
from bestiary.operators.joins import join_on_values
from bestiary.sources.scratch import materialize_with_metrics

BROADCAST_BYTES = 32 << 20
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and add a broadcast hint if the estimated size is at most `BROADCAST_BYTES`.

    Larger inputs fall back to a shuffle join, with the same result. Columns must be scalars.
    """
    length_exprs = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    row_size_expr = " + ".join([f"{8 * (len(rows.columns) + 1)}L", *length_exprs])
    materialized_df, size = materialize_with_metrics(
        rows, f"coalesce(sum({row_size_expr}), 0)"
    )
    return F.broadcast(materialized_df) if size <= BROADCAST_BYTES else materialized_df


def deterministic_uniform(*columns: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on `columns`."""
    return F.pmod(F.xxhash64(*columns), F.lit(2**52)) / 2**52


def with_offset(
    rows: DataFrame,
    group_cols: Sequence[str],
    chunk_col: str,
    order_cols: Sequence[str],
    size: str,
) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `size` within each group, ordered by `chunk_col` and then `order_cols`.

    One window runs within each chunk and another over the chunk totals, so no task processes an entire group.
    """

    def exclusive_prefix_sum(
        partition_by: Sequence[str], order_by: Sequence[str], value_expr: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.expr(f"sum({value_expr})").over(window) - F.expr(value_expr)

    chunk_key = [*group_cols, chunk_col]
    totals = rows.groupBy(*chunk_key).agg(F.expr(f"sum({size}) AS total"))
    offsets = totals.select(
        *chunk_key,
        exclusive_prefix_sum(group_cols, [chunk_col], "total").alias("offset"),
    )
    return rows.join(offsets, chunk_key).withColumn(
        "offset", F.col("offset") + exclusive_prefix_sum(chunk_key, order_cols, size)
    )


def configure_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Set a small Arrow batch size on the session unless one is already configured, and return `rows` unchanged.

    Spark's default suits narrow rows. With text columns, its buffers use hundreds of megabytes of off-heap memory.
    """
    conf = rows.sparkSession.conf
    if conf.get(_BATCH_BYTES, None) is None:
        conf.set(_BATCH_BYTES, str(SLICE_BYTES))
    return rows


def select_hashed_texts(docs: DataFrame) -> DataFrame:
    """Select (doc_id, text, text_hash) after applying `configure_arrow_batch_size`.

    The hash distinguishes rows with duplicate or null ids.
    """
    columns = (
        "bigint(doc_id) AS doc_id",
        "string(text) AS text",
        "xxhash64(text) AS text_hash",
    )
    return configure_arrow_batch_size(docs).selectExpr(*columns)


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter `docs` by `keep_flags` (doc_id, text_hash, kept), retaining one copy of repeated rows."""
    join_key = ["doc_id", "text_hash"]
    counts_df = keep_flags.groupBy(*join_key).agg(
        F.expr("count(*) AS copies"), F.expr("bool_or(kept) AS kept")
    )
    affected_df, has_duplicates = materialize_with_metrics(
        counts_df.filter("copies > 1 OR NOT kept"), "bool_or(kept)"
    )
    rows = docs.selectExpr("struct(*) AS row", "doc_id", "xxhash64(text) AS text_hash")
    retained_df = join_on_values(
        rows, broadcast_if_small(affected_df.select(*join_key)), join_key, "left_anti"
    )
    if has_duplicates:
        duplicates_df = join_on_values(
            rows,
            broadcast_if_small(affected_df.filter("kept").select(*join_key)),
            join_key,
            "left_semi",
        )
        retained_df = retained_df.unionByName(duplicates_df.dropDuplicates(join_key))
    return retained_df.select("row.*")
