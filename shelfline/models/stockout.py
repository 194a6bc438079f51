"""Predict the probability that an in-stock position stocks out within a week, scored every Monday.

The history is first aggregated to one row per position and week, with weeks ending on Monday. Features use only the
current and earlier weeks; the label is whether a stockout occurs in the following week.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    exp,
    greatest,
    least,
    lit,
    log,
    sqrt,
    tanh,
    unix_date,
    weekday,
    when,
)

from shelfline.functions.dates import Period, week_start
from shelfline.functions.measures import total
from shelfline.models.logistic import Features, fit_logistic
from shelfline.operators.frames import left_join_dimension, union_by_name
from shelfline.operators.inventory import is_stockout
from shelfline.sources.schemas import POSITION_KEY
from shelfline.sources.storage import materialized

_DAYS_PER_WEEK = 7

# Fallback lead time for products with an unknown supplier.
_DEFAULT_LEAD_TIME_DAYS = 14


def _monday_on_or_after(date_column: str) -> Column:
    return week_start(date_add(date_column, _DAYS_PER_WEEK - 1)).alias("monday")


def _aggregate_position_weeks(snapshots: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate by position and week: Monday's stock, weekly demand, a stockout flag and the last day with no open order."""
    is_monday = weekday("snapshot_date") == 0
    stock = snapshots.select(
        *POSITION_KEY,
        _monday_on_or_after("snapshot_date"),
        *[
            when(is_monday, col(name)).alias(name)
            for name in ("units_on_hand", "units_on_order", "reorder_point")
        ],
        is_stockout().alias("had_stockout"),
        when(col("units_on_order") == 0, col("snapshot_date")).alias(
            "last_without_order"
        ),
    )
    demand = sales.select(*POSITION_KEY, _monday_on_or_after("sale_date"), "units_sold")
    # Aggregate with max so that duplicate snapshots do not affect the result.
    stock_aggs = [
        F.max(name).alias(name) for name in stock.drop(*POSITION_KEY, "monday").columns
    ]
    return (
        union_by_name([stock, demand])
        .groupBy(*POSITION_KEY, "monday")
        .agg(*stock_aggs, total("units_sold").alias("units_sold"))
    )


def _build_weekly_observations(snapshots: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one row per position and in-stock Monday, with trailing metrics and the next week's stockout label."""
    position_window = Window.partitionBy(*POSITION_KEY).orderBy("day_number")

    def trailing_window(weeks: int) -> WindowSpec:
        return position_window.rangeBetween(-_DAYS_PER_WEEK * (weeks - 1), 0)

    def avg_daily_demand(weeks: int) -> Column:
        return greatest(
            avg("units_sold").over(trailing_window(weeks)) / _DAYS_PER_WEEK, lit(0.0)
        )

    order_start_date = coalesce(
        F.max("last_without_order").over(position_window),
        F.min("monday").over(position_window),
    )
    return (
        _aggregate_position_weeks(snapshots, sales)
        .fillna({"had_stockout": False})
        .withColumn("day_number", unix_date("monday"))
        .select(
            col("monday").alias("snapshot_date"),
            *POSITION_KEY,
            "units_on_hand",
            "units_on_order",
            "reorder_point",
            avg_daily_demand(1).alias("week_demand"),
            avg_daily_demand(4).alias("month_demand"),
            avg_daily_demand(13).alias("quarter_demand"),
            avg(col("had_stockout").cast("int"))
            .over(trailing_window(26))
            .alias("stockout_week_share"),
            datediff("monday", order_start_date).alias("days_on_order"),
            coalesce(
                F.max("had_stockout").over(
                    position_window.rangeBetween(_DAYS_PER_WEEK, _DAYS_PER_WEEK)
                ),
                lit(False),
            ).alias("ran_out"),
        )
        .filter(col("units_on_hand") > 0)
    )


def _build_features() -> Features:
    stock = col("units_on_hand")
    has_order = col("units_on_order") > 0
    demand_rate = (col("month_demand") + col("quarter_demand")) / 2 + 0.01
    days_to_delivery = coalesce("lead_time_days", lit(_DEFAULT_LEAD_TIME_DAYS)) - col(
        "days_on_order"
    )
    days_exposed = when(
        has_order, least(greatest(days_to_delivery, lit(1)), lit(_DAYS_PER_WEEK))
    ).otherwise(_DAYS_PER_WEEK)

    def shortfall_score(days: Column) -> Column:
        """Score the excess of demand over stock across `days`, scaled by Poisson deviation and bounded with tanh."""
        return tanh((sqrt(demand_rate * days) - sqrt(stock)) / 2)

    return {
        "log_cover": log(stock / demand_rate),
        "log_stock": log(stock),
        "week_pressure": shortfall_score(lit(_DAYS_PER_WEEK)),
        "pressure_until_delivery": shortfall_score(days_exposed),
        "has_order": has_order,
        "delivery_chance": when(
            has_order, 1 / (1 + exp((days_to_delivery - stock / demand_rate) / 2))
        ).otherwise(0),
        "log_days_exposed": log(days_exposed),
        "demand_momentum": log((col("week_demand") + 0.5) / (demand_rate + 0.5)),
        "stockout_week_share": col("stockout_week_share"),
        "below_reorder_point": stock <= col("reorder_point"),
    }


def stockout_risk(
    snapshots: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    cutoff: date,
    end_date: date,
) -> DataFrame:
    """Return `risk` and the `ran_out` label for each in-stock position on the Mondays from `cutoff` to `end_date`.

    The model is trained only on Mondays whose entire following week falls before the cutoff.
    """
    with_supplier = left_join_dimension(
        _build_weekly_observations(snapshots, sales),
        products,
        "product_id",
        "supplier_id",
    )
    observations = materialized(
        left_join_dimension(with_supplier, suppliers, "supplier_id", "lead_time_days")
    )
    features = _build_features()
    model = fit_logistic(
        observations.filter(date_add("snapshot_date", _DAYS_PER_WEEK) < cutoff),
        "ran_out",
        features,
    )
    return observations.filter(Period(cutoff, end_date).covers("snapshot_date")).select(
        "snapshot_date",
        *POSITION_KEY,
        "ran_out",
        model.probability(features).alias("risk"),
    )
