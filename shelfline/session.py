"""SparkSession setup with recommended defaults. The library also works with any other session."""

import sys
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Fact tables can be heavily skewed toward one product, so split skewed join partitions even if that adds
    # a shuffle to a later stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parquet files written by pandas store dates as nanosecond timestamps, which Spark rejects by default.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # A job runs a few hundred distinct stages, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the master passed to spark-submit is used."""
    builder = SparkSession.builder.appName("shelfline").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors can run its functions without this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
