"""Evaluate order plans against subsequent demand: compute each plan's cost and find its rule violations.

A plan is a table of order lines. All plans share the same opening stock and prior orders. Every position is scored
whether or not a plan orders for it, so a plan cannot improve its score by omitting a position.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    greatest,
    lag,
    lit,
    max_by,
)

from shelfline.functions.dates import Period
from shelfline.functions.measures import exact, sum_money, total
from shelfline.operators.frames import inner_join_dimension, union_by_name
from shelfline.operators.inventory import get_latest_snapshots, over_capacity
from shelfline.operators.ledger import simulate_stock_by_plan, add_current_stock
from shelfline.operators.ordering import PRICE_TERM_COLUMNS, freight_cost, goods_cost
from shelfline.operators.procurement import SUPPLIER_DAY_KEY, deduplicate_orders
from shelfline.operators.sourcing import aggregate_quoted_prices
from shelfline.sources.schemas import BIGINT, DATE, POSITION_KEY, STRING, schema
from shelfline.sources.storage import materialized
from shelfline.sources.tables import Tables

LINE_SCHEMA = schema(
    order_date=DATE,
    supplier_id=STRING,
    product_id=STRING,
    warehouse_id=STRING,
    units_ordered=BIGINT,
)
RULES = ["min_units", "no_offer", "min_value", "capacity", "on_time"]

_DAYS_PER_MONTH = 30


@dataclass(frozen=True)
class PlanSimulation:
    """Simulation results for named plans: priced `lines`, excluded lines (`set_aside`) and `stock` per plan."""

    plans: list[str]
    lines: DataFrame
    set_aside: DataFrame
    stock: DataFrame


def build_historical_plan(orders: DataFrame, period: Period) -> DataFrame:
    """Build a plan from the deduplicated orders that were actually placed in the period."""
    return deduplicate_orders(
        orders.filter(period.covers("order_date")), *LINE_SCHEMA.names
    ).drop("order_id")


def _price_plan_lines(lines: DataFrame, tables: Tables) -> DataFrame:
    """Add the arrival date, exact costs and supplier rules. The lowest quote, if any, overrides the catalog cost."""
    rule_columns = ["moq_units", "moq_value", "reliability_score"]
    units = col("units_ordered")
    product_columns = [
        "unit_cost",
        coalesce("weight_kg", exact(0)).alias("weight_kg"),
        col("supplier_id").alias("usual"),
    ]
    with_product = inner_join_dimension(
        lines, tables.products, "product_id", *product_columns
    )
    # Materialize the quotes so they become a plain scan, which lets Spark split a skewed product key in the join.
    quotes = materialized(
        aggregate_quoted_prices(tables.read_or_empty("supplier_quotes"))
    )
    return (
        inner_join_dimension(
            with_product,
            tables.suppliers,
            "supplier_id",
            "lead_time_days",
            *PRICE_TERM_COLUMNS,
            *rule_columns,
        )
        .join(quotes, ["product_id", "supplier_id"], "left")
        .withColumn("unit_cost", coalesce("lowest_price", "unit_cost"))
        .select(
            *lines.columns,
            date_add("order_date", greatest("lead_time_days", lit(1))).alias(
                "arrival_date"
            ),
            goods_cost(units).alias("goods_cost"),
            freight_cost(units).alias("shipping_cost"),
            (
                col("usual").eqNullSafe(col("supplier_id"))
                | col("lowest_price").isNotNull()
            ).alias("offered"),
            *rule_columns,
        )
    )


def simulate_plans(
    tables: Tables, plans: Mapping[str, DataFrame], period: Period
) -> PlanSimulation:
    """Simulate the plans over the period for each known position with a stock count before the period starts.

    Each position's latest prior count is rolled forward to the start of the period. Prior orders arrive on their
    actual arrival dates. Plan lines arrive after the supplier's quoted lead time, with a minimum of one day. Lines
    outside the period, with null units, for other positions or from unknown suppliers are returned in `set_aside`.
    """
    cutoff_date = period.start - timedelta(days=1)
    prior_snapshots = tables.snapshots.filter(
        (col("snapshot_date") <= cutoff_date) & col("units_on_hand").isNotNull()
    )
    latest_snapshots = materialized(
        get_latest_snapshots(
            prior_snapshots.select("snapshot_date", *POSITION_KEY, "units_on_hand")
        )
        .join(tables.products, "product_id", "left_semi")
        .join(tables.warehouses, "warehouse_id", "left_semi")
    )
    prior_orders = tables.orders.filter(col("order_date") <= cutoff_date)
    opening_stock = add_current_stock(
        latest_snapshots, prior_orders, tables.sales, cutoff_date
    )
    positions = materialized(
        opening_stock.select(*POSITION_KEY, col("stock").alias("opening_units"))
    )

    input_lines = union_by_name(
        plan.select(lit(name).alias("plan"), *LINE_SCHEMA.names)
        for name, plan in plans.items()
    )
    valid_lines = input_lines.filter(
        period.covers("order_date") & col("units_ordered").isNotNull()
    )
    lines = materialized(
        _price_plan_lines(
            valid_lines.join(positions, POSITION_KEY, "left_semi"), tables
        )
    )
    stock = simulate_stock_by_plan(
        positions, prior_orders, tables.sales, lines, list(plans), period
    )
    return PlanSimulation(
        list(plans),
        lines,
        input_lines.join(lines, input_lines.columns, "left_anti"),
        stock,
    )


def compute_position_outcomes(simulation: PlanSimulation) -> DataFrame:
    """Compute lost_units, closing_units on the last day and unit_days of stock held, per plan and position."""
    return simulation.stock.groupBy("plan", *POSITION_KEY).agg(
        F.sum("lost_units").alias("lost_units"),
        max_by("units_on_hand", "day").alias("closing_units"),
        F.sum(col("units_on_hand") * col("days")).alias("unit_days"),
    )


def _create_single_column_df(
    reference_df: DataFrame, column_name: str, values: list[str]
) -> DataFrame:
    return reference_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(values)).alias(column_name)
    )


def plan_scores(
    simulation: PlanSimulation,
    outcomes: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
) -> DataFrame:
    """Compute each plan's goods, shipping and holding costs, lost revenue and total cost.

    Lines with the same supplier and order date form one shipment, charged at the highest shipping cost among them.
    Leftover stock is not credited.
    """
    shipments = simulation.lines.groupBy("plan", *SUPPLIER_DAY_KEY).agg(
        count("*").alias("lines"),
        F.sum("goods_cost").alias("goods"),
        F.max("shipping_cost").alias("shipping"),
    )
    with_price = inner_join_dimension(outcomes, products, "product_id", "unit_price")
    with_holding_rate = inner_join_dimension(
        with_price, warehouses, "warehouse_id", "cost_per_unit_per_month"
    )
    holding_cost = (
        total(col("unit_days") * col("cost_per_unit_per_month")).cast("double")
        / _DAYS_PER_MONTH
    )
    total_cost = (
        col("goods_cost")
        + col("shipping_cost")
        + col("holding_cost")
        + col("lost_revenue")
    )
    return (
        union_by_name(
            [
                _create_single_column_df(outcomes, "plan", simulation.plans),
                shipments,
                with_holding_rate,
            ]
        )
        .groupBy("plan")
        .agg(
            total("lines").alias("line_count"),
            total("goods").cast("double").alias("goods_cost"),
            total("shipping").cast("double").alias("shipping_cost"),
            holding_cost.alias("holding_cost"),
            total("lost_units").alias("lost_units"),
            sum_money(col("lost_units") * col("unit_price")).alias("lost_revenue"),
        )
        .withColumn("total_cost", total_cost)
    )


def _find_over_capacity_days(
    stock: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Find, per plan, the days with stock movements on which a warehouse's closing stock exceeds a capacity limit.

    Each position contributes only its stock deltas, which are aggregated per day before taking the running sum.
    """
    previous_units = lag("units_on_hand", default=0).over(
        Window.partitionBy(*POSITION_KEY, "plan").orderBy("day")
    )
    deltas = stock.withColumn("change", col("units_on_hand") - previous_units)
    unit_metrics = {
        "units": lit(1),
        "stock_value": col("unit_cost"),
        "stock_weight_kg": col("weight_kg"),
    }
    running_window = Window.partitionBy("plan", "warehouse_id").orderBy("day")
    return (
        inner_join_dimension(deltas, products, "product_id", "unit_cost", "weight_kg")
        .groupBy("plan", "warehouse_id", "day")
        .agg(
            *[
                total(col("change") * per_unit).alias(metric)
                for metric, per_unit in unit_metrics.items()
            ]
        )
        .withColumns(
            {metric: F.sum(metric).over(running_window) for metric in unit_metrics}
        )
        .join(warehouses, "warehouse_id")
        .filter(over_capacity())
        .select("plan", "warehouse_id", col("day").alias("breach_date"))
    )


def plan_breaches(
    simulation: PlanSimulation,
    products: DataFrame,
    warehouses: DataFrame,
    on_time_target: float = 0.92,
) -> DataFrame:
    """Return one row per rule breach, with the count and total units of the affected lines.

    - `min_units`: a line is below its supplier's minimum order quantity.
    - `no_offer`: a line's supplier is not the product's default supplier and has no quote for it.
    - `min_value`: a supplier's lines for one day total less than its minimum order value.
    - `capacity`: a warehouse's closing stock exceeds a limit on a day when a line arrives.
    - `on_time`: the mean supplier reliability across the plan's lines is below `on_time_target`.
    """
    lines = simulation.lines.withColumnsRenamed(
        {"order_date": "breach_date", "units_ordered": "units"}
    )
    line_aggs = count("*").alias("line_count"), F.sum("units").alias("units")

    def find_group_breaches(breach_condition: Column, *group_keys: str) -> DataFrame:
        return (
            lines.groupBy("plan", *group_keys)
            .agg(*line_aggs, breach_condition.alias("broken"))
            .filter("broken")
        )

    individual_lines = lines.withColumn("line_count", lit(1))
    arrivals = lines.groupBy(
        "plan", "warehouse_id", col("arrival_date").alias("breach_date")
    ).agg(*line_aggs)
    over_capacity_days = _find_over_capacity_days(
        simulation.stock, products, warehouses
    )
    breaches = {
        "min_units": individual_lines.filter(col("units") < col("moq_units")),
        "no_offer": individual_lines.filter(~col("offered")),
        "min_value": find_group_breaches(
            F.sum("goods_cost") < F.max("moq_value"), "supplier_id", "breach_date"
        ),
        "capacity": arrivals.join(
            over_capacity_days, over_capacity_days.columns, "left_semi"
        ),
        "on_time": find_group_breaches(
            F.sum(col("reliability_score") - exact(on_time_target)) < 0
        ),
    }
    return union_by_name(
        breaches[rule].withColumn("rule", lit(rule)) for rule in RULES
    ).select(
        "plan",
        "rule",
        "breach_date",
        "supplier_id",
        *POSITION_KEY,
        "line_count",
        "units",
    )


def breach_counts(breaches: DataFrame) -> DataFrame:
    """Count breaches per rule, including rules with no breaches."""
    with_all_rules = union_by_name(
        [_create_single_column_df(breaches, "rule", RULES), breaches]
    )
    return with_all_rules.groupBy("rule").agg(count("line_count").alias("breaches"))
