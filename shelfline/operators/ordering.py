"""Sizing, pricing, scheduling and numbering new orders.

An *order line* has an order_date, a position key, a supplier_id and units_ordered. The operators add columns to
order lines, so they can be chained.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    sqrt,
    when,
)

from shelfline.functions.dates import Period, month_start
from shelfline.functions.labels import order_code
from shelfline.functions.measures import exact, cast_money, round_to_cents
from shelfline.operators.frames import inner_join_dimension
from shelfline.operators.inventory import reorder_signals
from shelfline.operators.procurement import aggregate_same_day_orders
from shelfline.operators.ranking import add_row_numbers
from shelfline.operators.sales import daily_units, filter_to_period
from shelfline.sources.schemas import POSITION_KEY

PRICE_TERM_COLUMNS = [
    "volume_discount_threshold_units",
    "volume_discount_pct",
    "shipping_cost_per_kg",
]

# Reorder points are reviewed on the first day of each of these months.
REVIEW_MONTHS = Period(date(2023, 2, 1), date(2025, 1, 1))

_MIN_DAYS_PER_MONTH = 28


def target_units(buffer: float = 1.0) -> Column:
    """Return the demand over a product's target days of supply, multiplied by `buffer` and truncated to whole units."""
    return (col("base_demand_daily") * col("supply_days_target") * exact(buffer)).cast(
        "bigint"
    )


def standard_order_units(buffer: float = 1.0) -> Column:
    """Return the greater of `target_units` and the supplier's minimum order quantity."""
    return greatest(target_units(buffer), "moq_units")


def qualifies_for_discount(units: Column) -> Column:
    """Return whether the order quantity meets the supplier's volume discount threshold."""
    return units >= col("volume_discount_threshold_units")


def net_unit_cost(units: Column) -> Column:
    """Return the unrounded unit_cost after any volume discount, which applies to all units in the order."""
    return col("unit_cost") * when(
        qualifies_for_discount(units), 1 - col("volume_discount_pct")
    ).otherwise(exact(1))


def goods_cost(units: Column) -> Column:
    """Return the unrounded cost of an order's goods."""
    # Narrow the operands so the result fits in 38 digits of precision; beyond that, Spark reduces the scale.
    return net_unit_cost(units).cast("decimal(24,8)") * units.cast("decimal(13,0)")


def freight_cost(units: Column) -> Column:
    """Return the unrounded cost of shipping an order separately."""
    return (col("weight_kg") * col("shipping_cost_per_kg") * units).cast(
        "decimal(30,8)"
    )


def landed_cost(units: Column) -> dict[str, Column]:
    """Return an order's cost columns. Each is rounded once from exact inputs, so components may not sum to the total."""
    goods = goods_cost(units).cast("decimal(30,8)")
    shipping = freight_cost(units)
    return {
        "volume_discount_applied": qualifies_for_discount(units),
        "unit_cost": round_to_cents(net_unit_cost(units)),
        "total_cost": round_to_cents(goods),
        "shipping_cost": round_to_cents(shipping),
        "total_cost_with_shipping": round_to_cents(goods + shipping),
    }


def compute_order_quantities(
    products: DataFrame, suppliers: DataFrame, buffer: float = 1.0
) -> DataFrame:
    """Compute the standard order quantity for each product with a known supplier, ignoring current stock."""
    return inner_join_dimension(products, suppliers, "supplier_id", "moq_units").select(
        "product_id",
        "supplier_id",
        target_units(buffer).alias("target_units"),
        standard_order_units(buffer).alias("order_units"),
        (target_units(buffer) < col("moq_units")).alias("raised_to_minimum"),
    )


def price_orders(
    lines: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Add landed cost columns to lines with a known product and supplier. Shipping is null if the weight is null."""
    with_product = inner_join_dimension(
        lines, products, "product_id", "unit_cost", "weight_kg"
    )
    return (
        inner_join_dimension(
            with_product, suppliers, "supplier_id", *PRICE_TERM_COLUMNS
        )
        .withColumns(landed_cost(col("units_ordered")))
        .drop("weight_kg", *PRICE_TERM_COLUMNS)
    )


def add_order_arrivals(lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Add lead times, arrival_date and on_time to lines with a known supplier, using transit_days and delay_days.

    Transit time is at least one day and defaults to the supplier's quoted lead time. on_time depends only on
    delay_days, regardless of transit time.
    """
    transit_days = coalesce(col("transit_days").cast("int"), "lead_time_expected")
    delay_days = coalesce("delay_days", lit(0))
    lead_time = greatest(transit_days, lit(1)) + delay_days
    return inner_join_dimension(
        lines,
        suppliers,
        "supplier_id",
        col("lead_time_days").alias("lead_time_expected"),
    ).withColumns(
        {
            "lead_time_actual": lead_time,
            "arrival_date": date_add("order_date", lead_time),
            "on_time": delay_days == 0,
        }
    )


def number_orders(lines: DataFrame, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Add a consecutive order_number and its order_id, ordered by date, product, warehouse and `tie_breakers`."""
    numbered = add_row_numbers(
        lines, "order_number", ["order_date", *POSITION_KEY, *tie_breakers]
    )
    return numbered.withColumn("order_id", order_code("order_number"))


def purchase_lines(
    snapshots: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Build a priced standard order for each reorder signal on the latest snapshot date. Null weights count as 0."""
    latest_snapshots = snapshots.filter(
        col("snapshot_date") == snapshots.agg(F.max("snapshot_date")).scalar()
    )
    signals = reorder_signals(latest_snapshots).withColumnRenamed(
        "snapshot_date", "order_date"
    )
    units_ordered = col("order_units").alias("units_ordered")
    lines = inner_join_dimension(
        signals,
        compute_order_quantities(products, suppliers),
        "product_id",
        "supplier_id",
        units_ordered,
    )
    return price_orders(
        lines,
        products.withColumn("weight_kg", coalesce("weight_kg", exact(0))),
        suppliers,
    )


def consolidate_orders_by_supplier(lines: DataFrame) -> DataFrame:
    """Consolidate priced lines into one order per supplier and day, charging only the highest line shipping cost."""
    return aggregate_same_day_orders(lines).select(
        "supplier_id",
        col("order_date").alias("plan_date"),
        col("num_orders").alias("line_count"),
        col("total_units").alias("units"),
        col("total_cost").alias("goods_cost"),
        col("total_shipping").alias("separate_shipping"),
        cast_money(col("total_shipping") - col("wasted_shipping")).alias(
            "merged_shipping"
        ),
        col("wasted_shipping").alias("shipping_saved"),
    )


def dynamic_reorder_points(
    positions: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    sales: DataFrame,
    review_period: Period = REVIEW_MONTHS,
    lookback_days: int = 30,
    service_z: float = 1.65,
) -> DataFrame:
    """Compute each position's reorder point on the first of every month from the preceding `lookback_days` of demand.

    The reorder point is mean daily demand times the lead time, plus `service_z` standard deviations. Days without
    sales count as 0; they do not affect the sum or sum of squares, so they are never materialized as rows.
    """
    review_period = Period(review_period.start.replace(day=1), review_period.end)
    months_ahead = lit(list(range(1, lookback_days // _MIN_DAYS_PER_MONTH + 2)))
    units = col("units").cast("double")
    trailing_demand = (
        daily_units(
            filter_to_period(
                sales, "sale_date", review_period.with_lookback(lookback_days)
            ),
            *POSITION_KEY,
        )
        .withColumn("months_ahead", explode(months_ahead))
        .withColumn("review_date", add_months(month_start("sale_date"), "months_ahead"))
        .filter(datediff("review_date", "sale_date") <= lookback_days)
        .groupBy(*POSITION_KEY, "review_date")
        .agg(F.sum(units).alias("units"), F.sum(units * units).alias("squares"))
    )
    review_dates = sequence(
        lit(review_period.start), lit(review_period.end), expr("interval 1 month")
    )
    with_product = inner_join_dimension(
        positions, products, "product_id", "supplier_id", "reorder_point_units"
    )
    mean_demand = units / lookback_days
    variance = (col("squares") * lookback_days - units * units) / (
        lookback_days * (lookback_days - 1)
    )
    std_demand = sqrt(greatest(variance, lit(0.0)))
    return (
        inner_join_dimension(with_product, suppliers, "supplier_id", "lead_time_days")
        .withColumn("review_date", explode(review_dates))
        .join(trailing_demand, [*POSITION_KEY, "review_date"], "left")
        .fillna(0.0, ["units", "squares"])
        .select(
            *POSITION_KEY,
            "review_date",
            mean_demand.alias("mean_demand"),
            std_demand.alias("std_demand"),
            (mean_demand * col("lead_time_days") + service_z * std_demand).alias(
                "dynamic_point"
            ),
            col("reorder_point_units").alias("static_point"),
        )
    )
