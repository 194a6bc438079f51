"""Purchase order analytics: spend, supplier performance and missed savings.

Spend is the cost of goods excluding shipping. Punctuality comes from the recorded on_time flag and is not derived
from lead times. Operators count every order row unless they state that orders are deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    lit,
    trunc,
    var_samp,
    when,
)

from shelfline.functions.dates import month_start
from shelfline.functions.measures import (
    exact,
    mean,
    cast_money,
    sum_money,
    percent,
    percent_of_rows,
    ratio,
)
from shelfline.operators.day_blocks import aggregate_by_day
from shelfline.operators.frames import (
    left_join_dimension,
    inner_join_dimension,
    salted_join,
)
from shelfline.operators.inventory import (
    planned_loss,
    get_stock_counts,
    get_stockout_dates,
)
from shelfline.sources.schemas import POSITION_KEY

SUPPLIER_DAY_KEY = ["order_date", "supplier_id"]

# Minimum fraction of the discount threshold for an order to count as a near miss or as a top-up candidate.
NEAR_MISS_FLOOR = 0.8
TOP_UP_FLOOR = 0.85


def deduplicate_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Select order_id and the given columns, dropping duplicate rows."""
    return orders.select("order_id", *columns).distinct()


def aggregate_monthly_orders(orders: DataFrame) -> DataFrame:
    """Aggregate order count, units, spend and discount capture by month."""
    return orders.groupBy(month_start("order_date").alias("order_month")).agg(
        count("*").alias("num_orders"),
        F.sum("units_ordered").alias("total_units"),
        sum_money("total_cost").alias("total_cost"),
        mean("total_cost").alias("avg_order_value"),
        percent_of_rows("volume_discount_applied").alias("discount_pct"),
    )


def compute_cost_breakdown(orders: DataFrame, assumed_rate: float = 0.05) -> DataFrame:
    """Return one row of goods, shipping and landed cost, with discount savings estimated from the mean order value."""
    discounted_count = count_if("volume_discount_applied")
    return orders.agg(
        sum_money("total_cost").alias("goods_cost"),
        sum_money("shipping_cost").alias("shipping_cost"),
        sum_money("total_cost_with_shipping").alias("landed_cost"),
        discounted_count.alias("discounted_orders"),
        percent_of_rows("volume_discount_applied").alias("discounted_pct"),
        coalesce(discounted_count * mean("total_cost") * assumed_rate, lit(0.0)).alias(
            "estimated_savings"
        ),
    )


def build_supplier_scorecard(
    orders: DataFrame, suppliers: DataFrame, tolerance: float = 5
) -> DataFrame:
    """Compare each known supplier's actual performance with its stated lead time and reliability.

    gap_points is the actual on-time percentage minus the stated one, and has_gap is true when its absolute value
    exceeds the tolerance. An order with a null on_time flag counts as not on time.
    """
    supplier_metrics = orders.groupBy("supplier_id").agg(
        count("*").alias("num_orders"),
        sum_money("total_cost").alias("total_spend"),
        mean("lead_time_actual").alias("avg_actual_lead_time"),
        mean("lead_time_expected").alias("avg_expected_lead_time"),
        mean("shipping_cost").alias("avg_shipping_cost"),
        percent_of_rows("on_time").alias("on_time_pct"),
        percent_of_rows("volume_discount_applied").alias("discount_pct"),
        count_if("on_time").alias("on_time_orders"),
    )
    on_time_gap = col("on_time_orders") - col("reliability_score") * col("num_orders")
    return supplier_metrics.join(suppliers, "supplier_id").select(
        "supplier_id",
        "supplier_name",
        "lead_time_days",
        col("reliability_score").cast("double"),
        *supplier_metrics.drop("supplier_id", "on_time_orders").columns,
        percent(on_time_gap, "num_orders").alias("gap_points"),
        (F.abs(on_time_gap) * 100 > exact(tolerance) * col("num_orders")).alias(
            "has_gap"
        ),
    )


def reliability_gaps(scorecard: DataFrame) -> DataFrame:
    """Filter a scorecard to suppliers whose on-time rate is out of tolerance with their stated reliability."""
    return scorecard.filter("has_gap").select(
        "supplier_id", "supplier_name", "reliability_score", "on_time_pct", "gap_points"
    )


def compute_lead_time_accuracy(orders: DataFrame) -> DataFrame:
    """Compute lead time variance and error against the quote per supplier and quarter, using deduplicated orders."""
    actual_lead_time = col("lead_time_actual")
    error = actual_lead_time - col("lead_time_expected")
    delivered_orders = orders.filter(actual_lead_time.isNotNull())
    return (
        deduplicate_orders(
            delivered_orders,
            "supplier_id",
            "order_date",
            "lead_time_actual",
            "lead_time_expected",
        )
        .groupBy("supplier_id", trunc("order_date", "quarter").alias("order_quarter"))
        .agg(
            count("*").alias("deliveries"),
            mean(actual_lead_time).alias("mean_lead_days"),
            var_samp(actual_lead_time).alias("lead_variance"),
            mean(error).alias("mean_error_days"),
            mean(F.abs(error)).alias("mean_abs_error_days"),
            F.max(error).alias("worst_error_days"),
        )
    )


def supplier_unit_costs(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute cost per unit by supplier and category, using deduplicated orders of known products.

    Cost per unit depends on the product mix, so price_index_pct compares spend with the catalog cost of the
    same units. A value below 100 means the supplier was cheaper than the catalog.
    """
    purchases = (
        deduplicate_orders(
            orders, "supplier_id", "product_id", "units_ordered", "total_cost"
        )
        .groupBy("supplier_id", "product_id")
        .agg(F.sum("units_ordered").alias("units"), F.sum("total_cost").alias("spend"))
    )
    return (
        inner_join_dimension(purchases, products, "product_id", "category", "unit_cost")
        .groupBy("supplier_id", "category")
        .agg(
            F.sum("units").alias("units"),
            sum_money("spend").alias("spend"),
            ratio(F.sum("spend"), F.sum("units")).alias("cost_per_unit"),
            percent(F.sum("spend"), F.sum(col("units") * col("unit_cost"))).alias(
                "price_index_pct"
            ),
        )
    )


def _filter_below_discount_threshold(
    orders: DataFrame, suppliers: DataFrame, min_ratio: float
) -> DataFrame:
    """Keep undiscounted orders with units in [min_ratio * threshold, threshold) and add the exact saving."""
    units = col("units_ordered")
    threshold = col("threshold")
    discount_columns = [
        col("volume_discount_threshold_units").alias("threshold"),
        "volume_discount_pct",
    ]
    return (
        inner_join_dimension(
            orders.filter(~col("volume_discount_applied")),
            suppliers,
            "supplier_id",
            *discount_columns,
        )
        .filter((units >= exact(min_ratio) * threshold) & (units < threshold))
        .withColumn("saving", col("total_cost") * col("volume_discount_pct"))
    )


def find_discount_near_misses(
    orders: DataFrame, suppliers: DataFrame, min_ratio: float = NEAR_MISS_FLOOR
) -> DataFrame:
    """Find orders just below a volume discount threshold.

    potential_savings is unrounded and optimistic, because it ignores the cost of the extra units.
    """
    return _filter_below_discount_threshold(orders, suppliers, min_ratio).select(
        "order_id",
        "product_id",
        "supplier_id",
        "units_ordered",
        "total_cost",
        "threshold",
        ratio("units_ordered", "threshold").alias("threshold_ratio"),
        (col("threshold") - col("units_ordered")).alias("units_to_threshold"),
        col("saving").alias("potential_savings"),
    )


def build_near_miss_histogram(near_misses: DataFrame, from_pct: int = 80) -> DataFrame:
    """Count near misses per whole percent of the threshold reached, from `from_pct` to 99, including empty bins."""
    pct_bin = expr("100 * units_ordered div nullif(threshold, 0)").alias("from_pct")
    counts = near_misses.groupBy(pct_bin).agg(count("*").alias("order_count"))
    bins = near_misses.sparkSession.range(from_pct, 100, numPartitions=1).toDF(
        "from_pct"
    )
    return (
        bins.join(counts, "from_pct", "left")
        .fillna(0)
        .withColumn("from_pct", col("from_pct").cast("int"))
    )


def discount_top_up(
    orders: DataFrame,
    suppliers: DataFrame,
    warehouses: DataFrame,
    snapshots: DataFrame,
    min_ratio: float = TOP_UP_FLOOR,
) -> DataFrame:
    """Determine whether each order just below a discount threshold should have been topped up to reach it.

    A top-up is recommended if the warehouse had capacity for the extra units on the order date and their holding
    cost for one month is less than the discount savings. Orders are deduplicated and evaluated independently.
    """
    warehouse_day_key = ["warehouse_id", "order_date"]
    candidates = deduplicate_orders(
        _filter_below_discount_threshold(orders, suppliers, min_ratio),
        *warehouse_day_key,
        "units_ordered",
        "threshold",
        "saving",
    )
    stock_counts = get_stock_counts(snapshots).withColumnRenamed(
        "snapshot_date", "order_date"
    )
    warehouse_stock = aggregate_by_day(
        stock_counts, ["warehouse_id"], "order_date", units_on_hand=F.sum
    ).join(
        candidates.select(warehouse_day_key).distinct(), warehouse_day_key, "left_semi"
    )
    extra_units = col("threshold") - col("units_ordered")
    holding_cost = cast_money(extra_units * col("cost_per_unit_per_month"))
    free_capacity = col("max_units") - col("units_on_hand")
    should_top_up = coalesce(
        (extra_units <= free_capacity) & (holding_cost < col("saving")), lit(False)
    )
    return (
        inner_join_dimension(
            candidates,
            warehouses,
            "warehouse_id",
            "max_units",
            "cost_per_unit_per_month",
        )
        .join(warehouse_stock, warehouse_day_key, "left")
        .select(
            "order_id",
            extra_units.alias("extra_units"),
            col("saving").cast("double").alias("discount_savings"),
            holding_cost.alias("holding_cost"),
            free_capacity.alias("free_units"),
            should_top_up.alias("top_up"),
            when(should_top_up, col("threshold"))
            .otherwise(col("units_ordered"))
            .alias("recommended_units"),
        )
    )


def aggregate_same_day_orders(orders: DataFrame) -> DataFrame:
    """Aggregate order totals by order date and supplier.

    wasted_shipping is optimistic: it assumes a consolidated order would incur only the highest shipping cost.
    """
    wasted_shipping = coalesce(F.sum("shipping_cost") - F.max("shipping_cost"), lit(0))
    return orders.groupBy(*SUPPLIER_DAY_KEY).agg(
        count("*").alias("num_orders"),
        count_if("volume_discount_applied").alias("discounted_orders"),
        F.sum("units_ordered").alias("total_units"),
        sum_money("total_cost").alias("total_cost"),
        sum_money("shipping_cost").alias("total_shipping"),
        cast_money(wasted_shipping).alias("wasted_shipping"),
    )


def estimate_consolidation_waste(orders: DataFrame) -> DataFrame:
    """Estimate the shipping cost that consolidating same-day orders to one supplier would have saved."""
    return (
        aggregate_same_day_orders(orders)
        .filter(col("num_orders") > 1)
        .drop("discounted_orders")
    )


def compute_late_delivery_stockouts(
    orders: DataFrame, snapshots: DataFrame, products: DataFrame
) -> DataFrame:
    """For each deduplicated late order, compute its position's stockout days and lost revenue while it was overdue."""
    due_date = col("due_date")
    arrival_date = col("arrival_date")
    late_orders = orders.withColumn(
        "due_date", date_add("order_date", "lead_time_expected")
    ).filter(~col("on_time") & (arrival_date > due_date))
    # Collect one array per position so each order matches at most one row. The calendar bounds the array size.
    stockouts = (
        get_stockout_dates(snapshots)
        .groupBy(*POSITION_KEY)
        .agg(collect_list("snapshot_date").alias("dates"))
    )
    overdue_stockout_dates = F.filter(
        "dates", lambda day: (day >= due_date) & (day < arrival_date)
    )
    unique_late_orders = deduplicate_orders(
        late_orders, *POSITION_KEY, "supplier_id", "due_date", "arrival_date"
    )
    with_stockouts = salted_join(
        unique_late_orders, stockouts, POSITION_KEY, "order_id"
    ).withColumn(
        "stockout_days",
        coalesce(array_size(overdue_stockout_dates), lit(0)).cast("bigint"),
    )
    return left_join_dimension(
        with_stockouts, products, "product_id", "base_demand_daily", "unit_price"
    ).select(
        "order_id",
        "supplier_id",
        datediff(arrival_date, due_date).alias("overdue_days"),
        "stockout_days",
        planned_loss().alias("lost_revenue"),
    )
