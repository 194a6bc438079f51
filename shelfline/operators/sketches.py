"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of row count."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from shelfline.functions.dates import month_start, week_start
from shelfline.functions.measures import total
from shelfline.operators.frames import union_by_name
from shelfline.operators.inventory import is_stockout
from shelfline.operators.procurement import deduplicate_orders
from shelfline.operators.sales import daily_units
from shelfline.sources.schemas import POSITION_KEY

# 2^14 entries per distinct-count sketch: exact up to that many values, then a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000


def approx_assortment_counts(sales: DataFrame) -> DataFrame:
    """Estimate distinct products and positions sold by month and customer type, by each separately, and overall.

    Sketches are built once at the finest grain and then rolled up. Theta sketches keep the smallest hashes, so
    estimates depend only on the set of values and are unaffected by row order or duplicates.
    """
    sketches = sales.groupBy(
        month_start("sale_date").alias("sale_month"), "customer_type"
    ).agg(
        count("*").alias("rows"),
        theta_sketch_agg(xxhash64("product_id"), _SKETCH_BITS).alias("products"),
        theta_sketch_agg(xxhash64("product_id", "warehouse_id"), _SKETCH_BITS).alias(
            "positions"
        ),
    )
    estimates = [
        total("rows").alias("sales_rows"),
        theta_sketch_estimate(theta_union_agg("products", _SKETCH_BITS)).alias(
            "approx_products"
        ),
        theta_sketch_estimate(theta_union_agg("positions", _SKETCH_BITS)).alias(
            "approx_positions"
        ),
    ]
    scope = (
        when(grouping("sale_month") == 1, "customer")
        .when(grouping("customer_type") == 1, "month")
        .otherwise("month_customer")
    )
    keys = ["sale_month", "customer_type"]
    grouped = sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(
        scope.alias("scope"), *estimates
    )
    # Unlike an empty grouping set, a global aggregate returns a row even when the input is empty.
    overall = sketches.agg(lit("all").alias("scope"), *estimates)
    return union_by_name([grouped, overall]).select(
        "scope", *keys, "sales_rows", "approx_products", "approx_positions"
    )


def _quantile_columns(
    value_col: str, percentiles: Sequence[int], unit: str
) -> list[Column]:
    estimates = percentile_approx(
        value_col, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{pct}_{unit}")
        for index, pct in enumerate(percentiles)
    ]


def approx_lead_time_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate each supplier's lead time percentiles from deduplicated delivered orders."""
    delivered = orders.filter(col("lead_time_actual").isNotNull())
    return (
        deduplicate_orders(delivered, "supplier_id", "lead_time_actual")
        .groupBy("supplier_id")
        .agg(
            count("*").alias("deliveries"),
            *_quantile_columns("lead_time_actual", percentiles, "days"),
        )
    )


def approx_demand_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate each product's percentiles of daily demand per warehouse, for sizing safety stock.

    Only days with sales at a warehouse are included.
    """
    return (
        daily_units(sales, *POSITION_KEY)
        .groupBy("product_id")
        .agg(
            count("*").alias("position_days"),
            *_quantile_columns("units", percentiles, "units"),
        )
    )


def approx_frequent_stockouts(
    snapshots: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return all products with at least `min_share` of stockout snapshots, and none with less than half that share.

    The error of a frequent-items sketch is at most 3.5 / capacity of the total count. The capacity keeps it under a
    quarter of `min_share`, so a threshold of 0.75 * `min_share` separates the two groups. Partial sketches from the
    scan tasks are merged per week first, so that no single task has to merge them all.
    """
    max_candidates = math.ceil(2 / min_share)
    capacity = math.ceil(14 / min_share)
    return (
        snapshots.filter(is_stockout())
        .groupBy(week_start("snapshot_date"))
        .agg(
            expr(f"approx_top_k_accumulate(product_id, {capacity})").alias("sketch"),
            count("*").alias("rows"),
        )
        # Combining zero sketches raises an error. Grouping by a constant returns no rows for empty input instead.
        .groupBy(lit(True))
        .agg(
            expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {max_candidates})"
            ).alias("frequent"),
            F.sum("rows").alias("stockouts"),
        )
        .select(inline("frequent"), "stockouts")
        .filter(col("count") >= 0.75 * min_share * col("stockouts"))
        .select(col("item").alias("product_id"), col("count").alias("approx_stockouts"))
    )
