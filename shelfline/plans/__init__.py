"""Predefined queries: functions of `(spark, data_dir)` that run operators and jobs against a data directory.

Ledger and backtest queries also take a `period`, which defaults to `HISTORY_PERIOD`.

Queries that write output use a new directory under `spark.checkpoint.dir`. If a query `name` can be expressed in
SQL, its module also defines `NAME_SQL`: a reference DuckDB statement over the same tables, written for clarity
rather than performance. The library never runs this SQL; the tests use it to verify the query's result.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Discover all queries in this package and return them keyed by name."""
    modules = [
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference DuckDB SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
