"""Forecast daily demand for every product.

Product-level sales are too sparse to estimate seasonality, so the model has two parts. The *shape* is a per-category
demand curve, fitted by Poisson regression of daily units on weekday, month, trend and the event calendar. The *level*
is a product's share of that curve, exponentially weighted towards recent days. The forecast is level times shape.
"""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    greatest,
    inline_outer,
    lit,
    sqrt,
    struct,
    when,
)

from shelfline.functions.dates import Period, each_day, week_start
from shelfline.functions.demand_factors import DAYS_PER_YEAR
from shelfline.functions.measures import percent_of_rows, ratio, total
from shelfline.operators.demand import add_event_factors
from shelfline.operators.frames import inner_join_dimension
from shelfline.operators.sales import daily_units
from shelfline.session import register_module_by_value
from shelfline.sources.storage import materialized

register_module_by_value(__name__)

NAIVE_DAYS = 28
LEVEL_HALF_LIFE_DAYS = 28

# Ridge penalties, expressed as the units sold needed to move a coefficient halfway from its prior. The priors
# are no seasonality, no trend, and event effects equal to those in the event calendar.
_CALENDAR_PENALTY = 25.0
_TREND_PENALTY = 100.0
_EVENT_PENALTY = 10.0

_MAX_STEPS = 500
_TOLERANCE = 1e-9


def _fit_demand_curve(days: pd.DataFrame) -> pd.DataFrame:
    """Fit a Poisson regression on one category's observed days and return its expected units for every day."""
    days = days.sort_values("plan_date")
    dates = pd.DatetimeIndex(days["plan_date"].to_numpy("datetime64[s]"))
    is_observed = days["units"].notna().to_numpy()
    years = np.arange(len(days)) / DAYS_PER_YEAR
    log_event_factor = np.log(days["event_factor"].clip(lower=0.01).to_numpy())
    calendar_features = np.hstack(
        [np.eye(7)[dates.weekday], np.eye(12)[dates.month - 1]]
    )
    design = np.column_stack(
        [
            np.ones(len(days)),
            years - years[is_observed].mean(),
            log_event_factor,
            calendar_features,
        ]
    )
    penalty = np.diag(
        [
            1e-6,
            _TREND_PENALTY,
            _EVENT_PENALTY,
            *[_CALENDAR_PENALTY] * calendar_features.shape[1],
        ]
    )

    train_design = design[is_observed]
    units = days["units"].to_numpy(float)[is_observed]
    offset = log_event_factor + np.log(units.mean() + 1e-3)
    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        fitted = np.exp(offset[is_observed] + train_design @ weights)
        step = np.linalg.solve(
            (train_design.T * fitted) @ train_design + penalty,
            train_design.T @ (units - fitted) - penalty @ weights,
        )
        # Damp the Newton step so that a single outlier day cannot overflow the exponential.
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(train_design @ step).max() < _TOLERANCE:
            break
    else:
        raise ArithmeticError(
            f"The demand shape of {days['category'].iloc[0]} did not converge"
        )
    return days[["category", "plan_date"]].assign(
        shape=np.exp(offset + design @ weights).clip(min=1e-12)
    )


def _fit_category_curves(
    history: DataFrame, events: DataFrame, cutoff: date, horizon: Period
) -> DataFrame:
    """Fit each category's demand curve from its first sale to the end of the horizon. Each group has one row per day.

    Days without sales are filled with 0, unless the whole week has no sales at all, which is treated as missing data.
    """
    daily_totals = materialized(
        history.groupBy("category", "plan_date").agg(F.sum("demand").alias("units"))
    )
    date_range = Period(
        daily_totals.agg(F.min("plan_date")).first()[0] or cutoff, horizon.end
    )
    weeks_with_sales = daily_totals.select(
        week_start("plan_date").alias("recorded_week")
    ).distinct()
    is_observed = col("recorded_week").isNotNull() & (col("plan_date") <= cutoff)
    category_days = (
        daily_totals.groupBy("category")
        .agg(F.min("plan_date").alias("first_sale"))
        .select("category", each_day("first_sale", lit(horizon.end)).alias("plan_date"))
        .join(daily_totals, ["category", "plan_date"], "left")
        .join(weeks_with_sales, week_start("plan_date") == col("recorded_week"), "left")
        .select(
            "category",
            "plan_date",
            when(is_observed, coalesce("units", lit(0.0))).alias("units"),
        )
    )
    return materialized(
        add_event_factors(category_days, events, date_range, decay=0.0)
        .groupBy("category")
        .applyInPandas(
            _fit_demand_curve, "category string, plan_date date, shape double"
        )
    )


def _estimate_product_levels(
    history: DataFrame, curves: DataFrame, cutoff: date, half_life: float
) -> DataFrame:
    """Estimate each product's level, dispersion (variance-to-mean ratio) and naive forecast.

    Days without sales have no rows. Their contribution depends only on the category curve, so it is taken from the
    curve's reverse cumulative sums at the product's first sale.
    """
    weight = F.pow(lit(0.5), datediff(lit(cutoff), "plan_date") / half_life)
    reverse_date_window = Window.partitionBy("category").orderBy(desc("plan_date"))
    weighted_curves = curves.where(col("plan_date") <= cutoff).withColumns(
        {
            "weight": weight,
            "weight_since": F.sum(weight).over(reverse_date_window),
            "shape_since": F.sum(weight * col("shape")).over(reverse_date_window),
        }
    )
    demand = col("demand")
    weighted_demand = F.sum(col("weight") * demand)
    level = weighted_demand / F.max("shape_since")
    squared_errors = (
        ratio(F.sum(col("weight") * demand * demand / col("shape")), level)
        - weighted_demand
    )
    is_recent = Period.ending(cutoff, NAIVE_DAYS).covers("plan_date")
    return (
        history.join(weighted_curves, ["category", "plan_date"], "left")
        .groupBy("product_id", "category")
        .agg(
            level.alias("level"),
            greatest(squared_errors / F.max("weight_since"), lit(0.0)).alias(
                "dispersion"
            ),
            (total(when(is_recent, col("units"))) / NAIVE_DAYS).alias("naive_units"),
        )
    )


def forecast_demand(
    sales: DataFrame,
    products: DataFrame,
    events: DataFrame,
    cutoff: date,
    days: int = 30,
    half_life: float = LEVEL_HALF_LIFE_DAYS,
) -> DataFrame:
    """Return daily `forecast_units` and `forecast_std` for `days` days after the cutoff, for catalog products with sales.

    `naive_units` is a baseline: the daily mean over the last four weeks. Sales after the cutoff are ignored.
    """
    horizon = Period.after(cutoff, days)
    daily_sales = daily_units(sales.where(col("sale_date") <= cutoff), "product_id")
    history = inner_join_dimension(
        daily_sales.withColumnRenamed("sale_date", "plan_date"),
        products,
        "product_id",
        "category",
    ).withColumn("demand", greatest(col("units").cast("double"), lit(0.0)))
    curves = _fit_category_curves(history, events, cutoff, horizon)
    horizon_curves = (
        curves.where(horizon.covers("plan_date"))
        .groupBy("category")
        .agg(
            collect_list(
                struct(col("plan_date").alias("forecast_date"), "shape")
            ).alias("ahead")
        )
    )
    expected_units = col("level") * col("shape")
    return (
        _estimate_product_levels(history, curves, cutoff, half_life)
        .join(horizon_curves, "category", "left")
        .select("*", inline_outer("ahead"))
        .select(
            "product_id",
            "forecast_date",
            "naive_units",
            expected_units.alias("forecast_units"),
            sqrt(col("dispersion") * expected_units).alias("forecast_std"),
        )
    )


def with_actuals(forecast: DataFrame, sales: DataFrame, horizon: Period) -> DataFrame:
    """Add `actual_units` to each forecast row, filling days without sales with 0."""
    join_keys = ["product_id", "forecast_date"]
    actuals = daily_units(sales.where(horizon.covers("sale_date")), "product_id")
    return forecast.join(
        actuals.withColumnRenamed("sale_date", "forecast_date"), join_keys, "left"
    ).select(
        *join_keys,
        coalesce("units", lit(0)).alias("actual_units"),
        *forecast.drop(*join_keys).columns,
    )


def forecast_accuracy(scored: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecast and naive baseline, and the two-sigma coverage."""
    error, naive_error = (
        F.abs(col(name) - col("actual_units"))
        for name in ("forecast_units", "naive_units")
    )
    return scored.agg(
        count("*").alias("product_days"),
        total(error).alias("forecast_error"),
        total(naive_error).alias("naive_error"),
        ratio(F.sum(error), F.sum(naive_error)).alias("error_ratio"),
        percent_of_rows(error <= 2 * col("forecast_std")).alias("within_two_std_pct"),
    )
