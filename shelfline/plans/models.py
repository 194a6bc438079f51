"""Model-based queries trained on historical data. Validated by holdout sets or constraints, not reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs import learning
from shelfline.jobs.workspace import Workspace
from shelfline.models import seasonal_indexes
from shelfline.sources.tables import Tables


def seasonal_index_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit each product's base level, monthly indexes and weekday indexes to its sales."""
    return seasonal_indexes.fit_seasonal_indexes(Tables(spark, data_dir).sales)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual demand per product for the 30 days after the 2024-12-01 forecast origin."""
    return learning.forecast_demand(Workspace.scratch(spark, data_dir))[
        "demand_forecast"
    ]


def stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each in-stock position's probability of a stockout within a week, for every Monday in Q4 2024."""
    return learning.score_stockout_risk(Workspace.scratch(spark, data_dir))[
        "stockout_risk"
    ]


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of late delivery for each order placed from July 2024 onward."""
    return learning.score_late_deliveries(Workspace.scratch(spark, data_dir))[
        "late_delivery_risk"
    ]


def coordinated_order_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan two weeks of order quantities, suppliers and dates under capacity, minimum order and on-time constraints."""
    return learning.plan_orders(Workspace.scratch(spark, data_dir))["order_plan"]
