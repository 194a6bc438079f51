"""Revenue trends over time.

`daily_revenue` aggregates sales to one row per date, and all other functions take that series as input. Its size
is bounded by the number of dates regardless of sales volume, so unpartitioned windows are safe.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, when, year

from shelfline.functions.dates import month_start
from shelfline.functions.measures import (
    change_pct,
    decimal_ratio,
    mean,
    sum_money,
    ratio,
)


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue, units and transaction count for each date with sales."""
    return sales.groupBy("sale_date").agg(
        sum_money("revenue").alias("daily_revenue"),
        F.sum("units_sold").alias("daily_units"),
        count("*").alias("num_transactions"),
    )


def add_revenue_moving_average(daily_sales: DataFrame, days: int = 7) -> DataFrame:
    """Add the moving average of revenue over the last `days` dates with sales, null until the window is full."""
    trailing_window = Window.orderBy("sale_date").rowsBetween(1 - days, 0)
    average = ratio(F.sum("daily_revenue").over(trailing_window), lit(days))
    return daily_sales.withColumn(
        f"revenue_{days}d_ma", when(count("*").over(trailing_window) == days, average)
    )


def compute_yoy_growth(daily_sales: DataFrame) -> DataFrame:
    """Compute annual revenue and year-over-year growth. Growth is null if the previous calendar year has no sales."""
    prior_year_window = Window.orderBy("sale_year").rangeBetween(-1, -1)
    return (
        daily_sales.groupBy(year("sale_date").alias("sale_year"))
        .agg(sum_money("daily_revenue").alias("revenue"))
        .withColumn(
            "growth_pct",
            change_pct("revenue", F.max("revenue").over(prior_year_window)),
        )
    )


def compute_monthly_profile(daily_sales: DataFrame) -> DataFrame:
    """Compute mean daily revenue per year and month, counting only dates with sales."""
    return daily_sales.groupBy(
        year("sale_date").alias("sale_year"), F.month("sale_date").alias("month_number")
    ).agg(
        count("*").alias("days_with_sales"),
        mean("daily_revenue").alias("avg_daily_revenue"),
    )


def summarize_seasonality(daily_sales: DataFrame) -> DataFrame:
    """Return one row with the calendar months that have the highest and lowest mean daily revenue across all years."""
    avg_revenue = col("level")
    month = col("month")
    return (
        daily_sales.groupBy(F.month("sale_date").alias("month"))
        .agg(decimal_ratio(F.sum("daily_revenue"), count("*")).alias("level"))
        .agg(
            min_by(month, struct(-avg_revenue, month)).alias("peak_month"),
            F.max(avg_revenue).cast("double").alias("peak_daily_revenue"),
            min_by(month, struct(avg_revenue, month)).alias("lowest_month"),
            F.min(avg_revenue).cast("double").alias("lowest_daily_revenue"),
            ratio(F.max(avg_revenue), F.min(avg_revenue)).alias("peak_low_ratio"),
        )
    )


def aggregate_monthly_revenue(daily_sales: DataFrame) -> DataFrame:
    """Return total revenue for each year-month with sales."""
    return daily_sales.groupBy(month_start("sale_date").alias("sale_month")).agg(
        sum_money("daily_revenue").alias("revenue")
    )


def find_monthly_revenue_extremes(daily_sales: DataFrame) -> DataFrame:
    """Return the first, last, peak and lowest months with their revenue, breaking ties by the earliest month."""
    month = col("sale_month")
    revenue = col("revenue")
    month_revenue = struct(month, revenue)
    extremes = aggregate_monthly_revenue(daily_sales).agg(
        F.min(month_revenue).alias("first"),
        F.max(month_revenue).alias("last"),
        min_by(month_revenue, struct(-revenue, month)).alias("peak"),
        min_by(month_revenue, struct(revenue, month)).alias("lowest"),
    )
    return (
        extremes.unpivot([], extremes.columns, "marker", "pick")
        .dropna()
        .select("marker", "pick.*")
    )
