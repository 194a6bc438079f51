"""Approximate queries backed by sketches. Results have error bounds and are not exact."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import sketches
from shelfline.sources.tables import Tables


def approx_assortment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of products and stock positions with sales, by month and customer type."""
    return sketches.approx_assortment_counts(Tables(spark, data_dir).sales)


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile lead time per supplier."""
    return sketches.approx_lead_time_quantiles(Tables(spark, data_dir).orders)


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's median, 95th and 99th percentile daily demand at a single warehouse."""
    return sketches.approx_demand_quantiles(Tables(spark, data_dir).sales)


def approx_frequent_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 0.1% of all stockouts."""
    return sketches.approx_frequent_stockouts(Tables(spark, data_dir).snapshots)
