"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results are written as Parquet, which survives executor loss, supports column pruning and gives
the optimizer accurate size statistics, so a join broadcasts a result only if it is small.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bestiary.sources.files import WorkFolder

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> WorkFolder:
    """A new folder under `spark.checkpoint.dir` that lasts as long as the application."""
    folder = WorkFolder(spark, _checkpoint_root(spark), f"bestiary-{label}")
    folder.remove_at_exit()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute `df` once and truncate its lineage, so later source changes don't affect the result.

    The result is valid until the application or the innermost `temporary_results` block exits.
    """
    return _write(df, _cleanup.get())


def materialize_with_metrics(df: DataFrame, *aggregates: str) -> tuple:
    """Return `materialize(df)` followed by the values of the SQL `aggregates`, computed in the same job."""
    observation = Observation()
    metrics = (
        F.expr(aggregate).alias(f"measure_{index}")
        for index, aggregate in enumerate(aggregates)
    )
    materialized_df = materialize(df.observe(observation, *metrics))
    return materialized_df, *(
        observation.get[f"measure_{index}"] for index in range(len(aggregates))
    )


@contextmanager
def temporary_results() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete results materialized in this block on exit, so long-running jobs don't accumulate files.

    Yields a variant of `materialize` for results that must outlive the block.
    """
    outer_cleanup = _cleanup.get()
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield lambda df: _write(df, outer_cleanup)


def _write(df: DataFrame, cleanup: ExitStack | None) -> DataFrame:
    folder = create_scratch_folder(df.sparkSession, "rows")
    if cleanup:
        cleanup.callback(folder.remove)
    path = f"{folder}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bestiary-"))
    return sc.getCheckpointDir()
