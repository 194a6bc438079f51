"""Fit month and weekday seasonal indexes to each product's sales, as a replacement for the fixed planning factors.

Fitted daily units are level * month index * weekday index. Weekdays are unevenly distributed across months, so the
two sets of indexes are fitted jointly by iterative proportional fitting (Deming and Stephan, 1940). This requires
only the twelve month totals and seven weekday totals per product, which Spark aggregates in a single pass.
"""

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, posexplode, when

from shelfline.defaults import HISTORY_PERIOD
from shelfline.functions.dates import Period
from shelfline.functions.measures import total
from shelfline.session import register_module_by_value

register_module_by_value(__name__)

_MONTHS, _WEEKDAYS = 12, 7
_TOLERANCE = 1e-13
_MAX_STEPS = 1_000


def _count_days_by_month_and_weekday(period: Period) -> np.ndarray:
    """Count the days in the period by calendar month (rows) and weekday (columns)."""
    counts = np.zeros((_MONTHS, _WEEKDAYS))
    for offset in range(period.days):
        day = period.start + timedelta(days=offset)
        counts[day.month - 1, day.weekday()] += 1
    return counts


def _fit_indexes(totals: np.ndarray, day_counts: np.ndarray) -> np.ndarray:
    """Fit each product's row of month and weekday totals, returning rows of level, month indexes and weekday indexes."""

    def estimate_factors(actual: np.ndarray, exposure: np.ndarray) -> np.ndarray:
        return np.divide(actual, exposure, out=np.zeros(actual.shape), where=actual > 0)

    weekday_factors = np.ones((len(totals), _WEEKDAYS))
    for _ in range(_MAX_STEPS):
        month_factors = estimate_factors(
            totals[:, :_MONTHS], weekday_factors @ day_counts.T
        )
        previous_factors = weekday_factors
        weekday_factors = estimate_factors(
            totals[:, _MONTHS:], month_factors @ day_counts
        )
        if np.allclose(weekday_factors, previous_factors, rtol=_TOLERANCE, atol=0):
            break
    else:
        raise ArithmeticError(
            "The seasonal indexes did not converge; fit them on a period of whole months"
        )
    month_mean = month_factors.mean(axis=1, keepdims=True)
    weekday_mean = weekday_factors.mean(axis=1, keepdims=True)
    return np.hstack(
        [
            month_mean * weekday_mean,
            month_factors / month_mean,
            weekday_factors / weekday_mean,
        ]
    )


def fit_seasonal_indexes(
    sales: DataFrame, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Return 20 rows per product: the level (slot 0), month indexes (1-12) and weekday indexes (1-7, Monday first).

    Product returns are excluded and days without sales count as 0. Each set of indexes is normalized to a mean of 1,
    and the fitted totals match the actual totals for every calendar month and weekday.
    """
    day_counts = _count_days_by_month_and_weekday(period)

    @arrow_udf("array<double>")
    def fit_udf(totals: pa.Array) -> pa.Array:
        estimates = _fit_indexes(
            totals.flatten().to_numpy().reshape(-1, _MONTHS + _WEEKDAYS), day_counts
        )
        offsets = np.arange(len(estimates) + 1, dtype=np.int32) * estimates.shape[1]
        return pa.ListArray.from_arrays(offsets, estimates.ravel())

    conditions = [col("month") == month + 1 for month in range(_MONTHS)]
    conditions += [col("weekday") == weekday for weekday in range(_WEEKDAYS)]
    array_index = col("place")
    return (
        sales.filter(period.covers("sale_date") & (col("units_sold") > 0))
        .withColumns({"month": F.month("sale_date"), "weekday": F.weekday("sale_date")})
        .groupBy("product_id")
        .agg(
            array(
                *[total(when(condition, col("units_sold"))) for condition in conditions]
            ).alias("totals")
        )
        .select("product_id", posexplode(fit_udf("totals")).alias("place", "estimate"))
        .select(
            "product_id",
            when(array_index == 0, "level")
            .when(array_index <= _MONTHS, "month")
            .otherwise("weekday")
            .alias("factor"),
            when(array_index <= _MONTHS, array_index)
            .otherwise(array_index - _MONTHS)
            .alias("slot"),
            "estimate",
        )
    )
