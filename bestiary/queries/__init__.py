"""Predefined queries: each is a function `(spark, data_dir)` that returns a DataFrame.

`data_dir` contains the landed responses and the bronze history as `NAME.parquet`, and is treated as
read-only. Any writes go to a scratch warehouse under `spark.checkpoint.dir`, which makes the queries a
safe way to try a job on real data.

Most queries have a matching `..._SQL` constant: an independent reference implementation in plain DuckDB
SQL, over views named after the tables. The tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def available() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and _is_query(inspect.signature(function))
    }


def _is_query(signature: inspect.Signature) -> bool:
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
