"""Measure the impact of demand spikes and supply disruptions on sales and inventory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from shelfline.defaults import DISRUPTED_CATEGORY, DISRUPTION_PERIOD, PEAK_EVENT_PERIOD
from shelfline.functions.dates import Period
from shelfline.functions.measures import (
    decimal_ratio,
    mean,
    cast_money,
    ratio,
    round_to_cents,
    total,
)
from shelfline.operators.frames import left_join_dimension
from shelfline.operators.inventory import (
    is_stockout,
    estimate_planned_lost_revenue,
    planned_loss,
    count_product_stockout_days,
)
from shelfline.operators.sales import filter_to_period, sales_totals

SPIKE_LOOKBACK_DAYS = 14
DISRUPTION_LOOKBACK_DAYS = 21


def _aggregate_daily_product_sales(
    sales: DataFrame, period: Period, products: DataFrame | None = None
) -> DataFrame:
    return sales_totals(
        filter_to_period(sales, "sale_date", period, products),
        "sale_date",
        "product_id",
    )


def compute_pre_event_baseline(
    sales: DataFrame,
    event: Period = PEAK_EVENT_PERIOD,
    lookback: int = SPIKE_LOOKBACK_DAYS,
    products: DataFrame | None = None,
) -> DataFrame:
    """Compute each product's mean daily units and revenue over the `lookback` days before an event.

    Days without sales are excluded. Pass `products` to restrict the result to those products.
    """
    return (
        _aggregate_daily_product_sales(sales, event.lookback(lookback), products)
        .groupBy("product_id")
        .agg(
            mean("units").alias("avg_units_per_day"),
            mean("revenue").alias("avg_revenue_per_day"),
        )
    )


def _aggregate_event_and_baseline_sales(
    sales: DataFrame, event: Period, lookback: int
) -> DataFrame:
    """Sum event and baseline sales in a single scan, keeping products with sales in both periods."""
    in_event = event.covers("sale_date")
    return (
        _aggregate_daily_product_sales(sales, event.with_lookback(lookback))
        .groupBy("product_id")
        .agg(
            F.sum(when(in_event, col("units"))).alias("event_units"),
            cast_money(F.sum(when(in_event, col("revenue")))).alias("event_revenue"),
            F.sum(when(~in_event, col("units"))).alias("baseline_units"),
            cast_money(F.sum(when(~in_event, col("revenue")))).alias(
                "baseline_revenue"
            ),
            count_if(~in_event).alias("baseline_days"),
        )
        .dropna(subset=["event_units", "baseline_units"])
    )


def demand_spike(
    sales: DataFrame,
    event: Period = PEAK_EVENT_PERIOD,
    lookback: int = SPIKE_LOOKBACK_DAYS,
) -> DataFrame:
    """Compare each product's demand during a peak event with its pre-event daily average.

    demand_multiplier divides the event's units by its nominal duration, which is one day less than the days it
    covers, so it overstates demand. daily_multiplier uses the actual number of days.
    """
    scaled_units = col("event_units") * col("baseline_days")
    return _aggregate_event_and_baseline_sales(sales, event, lookback).select(
        "product_id",
        "event_units",
        "event_revenue",
        ratio("baseline_units", "baseline_days").alias("avg_units_per_day"),
        ratio("baseline_revenue", "baseline_days").alias("avg_revenue_per_day"),
        ratio(scaled_units, col("baseline_units") * (event.days - 1)).alias(
            "demand_multiplier"
        ),
        ratio(scaled_units, col("baseline_units") * event.days).alias(
            "daily_multiplier"
        ),
    )


def compute_event_inventory(
    snapshots: DataFrame, event: Period = PEAK_EVENT_PERIOD
) -> DataFrame:
    """Compute total inventory and the number of out-of-stock warehouses per product and event day."""
    return (
        filter_to_period(snapshots, "snapshot_date", event)
        .groupBy("snapshot_date", "product_id")
        .agg(
            total("units_on_hand").alias("total_inventory"),
            count_if(is_stockout()).alias("stockouts"),
        )
    )


def find_stocked_out_products(
    snapshots: DataFrame, event: Period = PEAK_EVENT_PERIOD
) -> DataFrame:
    """Return products with a stockout in any warehouse during an event, with their stockout days."""
    return count_product_stockout_days(
        filter_to_period(snapshots, "snapshot_date", event)
    )


def estimate_spike_stockout_loss(
    snapshots: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    event: Period = PEAK_EVENT_PERIOD,
    lookback: int = SPIKE_LOOKBACK_DAYS,
) -> DataFrame:
    """Return two lost revenue estimates for each product with a stockout during a peak event.

    potential_additional_revenue is the event's units valued at the mean pre-event price, minus actual revenue.
    It measures markdowns and is 0 at a constant price. stockout_lost_revenue values the stockout days at
    planned demand.
    """
    scaled_revenue_gap = col("baseline_revenue") * col("event_units") - col(
        "event_revenue"
    ) * col("baseline_units")
    return (
        left_join_dimension(
            find_stocked_out_products(snapshots, event),
            products,
            "product_id",
            "base_demand_daily",
            "unit_price",
        )
        .join(
            _aggregate_event_and_baseline_sales(sales, event, lookback),
            "product_id",
            "left",
        )
        .select(
            "product_id",
            "stockout_days",
            round_to_cents(decimal_ratio(scaled_revenue_gap, "baseline_units")).alias(
                "potential_additional_revenue"
            ),
            planned_loss().alias("stockout_lost_revenue"),
        )
    )


def compute_disruption_sales(
    sales: DataFrame,
    products: DataFrame,
    category: str = DISRUPTED_CATEGORY,
    disruption: Period = DISRUPTION_PERIOD,
    lookback: int = DISRUPTION_LOOKBACK_DAYS,
) -> DataFrame:
    """Return a category's daily product sales during a disruption, joined to each product's prior daily average."""
    affected_products = products.filter(col("category") == category)
    daily_sales = _aggregate_daily_product_sales(sales, disruption, affected_products)
    return daily_sales.join(
        compute_pre_event_baseline(sales, disruption, lookback, affected_products),
        "product_id",
        "left",
    ).select(
        *daily_sales.columns,
        col("avg_units_per_day").alias("baseline_units_per_day"),
        col("avg_revenue_per_day").alias("baseline_revenue_per_day"),
    )


def disruption_loss(
    snapshots: DataFrame,
    products: DataFrame,
    category: str = DISRUPTED_CATEGORY,
    disruption: Period = DISRUPTION_PERIOD,
) -> DataFrame:
    """Count stockout days for a category's products during a disruption, valuing them at planned demand."""
    return estimate_planned_lost_revenue(
        filter_to_period(snapshots, "snapshot_date", disruption),
        products.filter(col("category") == category),
    ).select(
        "product_id",
        "product_name",
        "stockout_days",
        col("planned_loss").alias("lost_revenue"),
    )
