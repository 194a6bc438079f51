"""Compute replenishment needs per position and allocate warehouse capacity to them."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    datediff,
    desc,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from shelfline.functions.measures import ratio, total
from shelfline.models.forecast import LEVEL_HALF_LIFE_DAYS, forecast_demand
from shelfline.operators.frames import left_join_dimension, salted_join
from shelfline.operators.inventory import get_latest_snapshots
from shelfline.operators.ledger import add_current_stock
from shelfline.operators.procurement import deduplicate_orders
from shelfline.sources.schemas import POSITION_KEY
from shelfline.sources.storage import materialized
from shelfline.sources.tables import Tables

# SQL expression for the capacity one unit consumes, keyed by warehouse limit column.
_UNIT_SIZE_BY_LIMIT = {
    "max_units": "1",
    "max_value_usd": "unit_cost",
    "max_weight_kg": "weight_kg",
}


@dataclass(frozen=True)
class CapacityMargin:
    """Safety margin for deviations from the forecast that a warehouse must absorb without exceeding capacity.

    Overall demand may drop by the fraction `slump`, and each position's demand by a further `deviations` standard
    deviations of its forecast error. Open orders may arrive `days` days early or late.
    """

    slump: float = 0.1
    deviations: float = 1.0
    days: int = 3


def cumulative_demand(day: Column) -> Column:
    """Return a position's expected demand over the first `day` days after today."""
    return col("share") * get("cumulative", day - 1)


def cumulative_supply(day: Column) -> Column:
    """Return a position's stock plus the open orders due in the first `day` days after today."""
    due_orders = F.filter("incoming", lambda order: order["due_day"] <= day)
    return coalesce(
        aggregate(due_orders, "stock", lambda acc, order: acc + order["units"]), "stock"
    )


def peak_shortfall(day: Column) -> Column:
    """Return the maximum excess of demand over supply in the first `day` days. A positive value is the units lost."""
    return array_max(F.slice("gaps", 1, day))


def freight_per_unit() -> Column:
    """Return the supplier's shipping cost per unit, or 0 if the weight or the supplier is unknown."""
    return coalesce(
        (col("weight_kg") * col("shipping_cost_per_kg")).cast("double"), lit(0.0)
    )


def _forecast_position_demand(tables: Tables, today: date, days: int) -> DataFrame:
    """Return the product's cumulative forecast, its dispersion and the position's share, for each position with sales.

    The share is the position's fraction of the product's sales, weighted with the same exponential decay as the forecast.
    """
    running_forecast = F.sum("forecast_units").over(
        Window.partitionBy("product_id").orderBy("forecast_date")
    )
    forecasts = (
        forecast_demand(tables.sales, tables.products, tables.events, today, days)
        .withColumn("so_far", running_forecast)
        .groupBy("product_id")
        .agg(
            sort_array(collect_list("so_far")).alias("cumulative"),
            ratio(F.sum(F.pow("forecast_std", 2)), F.sum("forecast_units")).alias(
                "dispersion"
            ),
        )
        .dropna(subset="dispersion")
    )
    decay_weight = F.pow(
        lit(0.5), datediff(lit(today), "sale_date") / LEVEL_HALF_LIFE_DAYS
    )
    weighted_sales = (
        tables.sales.filter((col("sale_date") <= today) & (col("units_sold") > 0))
        .groupBy(*POSITION_KEY)
        .agg(F.sum(decay_weight * col("units_sold")).alias("sold"))
    )
    product_demand = (
        weighted_sales.groupBy("product_id")
        .agg(F.sum("sold").alias("product_sold"))
        .join(forecasts, "product_id")
    )
    return salted_join(
        weighted_sales, product_demand, ["product_id"], "warehouse_id"
    ).select(
        *POSITION_KEY,
        ratio("sold", "product_sold").alias("share"),
        "cumulative",
        "dispersion",
    )


def _with_open_orders(
    positions: DataFrame, orders: DataFrame, today: date, late_days: int
) -> DataFrame:
    """Add `incoming`, an array of open order units by due_day, measured in days from today.

    Overdue orders may have been cancelled, so their units are capped at the latest snapshot's units on order minus
    the orders not yet due. They are assumed to arrive in `late_days` days.
    """
    is_open = (col("order_date") <= today) & coalesce(
        col("arrival_date") > today, lit(True)
    )
    due_day, units = col("due_day"), col("units")
    days_until_due = greatest(
        datediff("order_date", lit(today)) + col("lead_time_expected"), lit(0)
    )
    open_orders = (
        deduplicate_orders(
            orders.filter(is_open),
            *POSITION_KEY,
            "order_date",
            "lead_time_expected",
            "units_ordered",
        )
        .groupBy(*POSITION_KEY, days_until_due.alias("due_day"))
        .agg(F.sum("units_ordered").alias("units"))
        .groupBy(*POSITION_KEY)
        .agg(
            collect_list(when(due_day > 0, struct(due_day, units))).alias("incoming"),
            total(when(due_day > 0, units)).alias("not_yet_due"),
            total(when(due_day == 0, units)).alias("overdue"),
        )
    )
    confirmed_units = least(
        "overdue", greatest(col("units_on_order") - col("not_yet_due"), lit(0))
    )
    overdue_order = struct(
        lit(late_days).alias("due_day"), confirmed_units.alias("units")
    )
    return positions.join(open_orders, POSITION_KEY, "left").withColumn(
        "incoming", concat("incoming", array(overdue_order))
    )


def _size(limit: str) -> Column:
    return expr(_UNIT_SIZE_BY_LIMIT[limit]).cast("double")


def _with_max_projected_stock(
    positions: DataFrame, days: int, margin: CapacityMargin
) -> DataFrame:
    """Add `high_stock`, each position's maximum projected stock per day within the margin, assuming no new orders.

    Open orders are treated as early when consuming capacity and as late when serving demand.
    """

    def demand_lower_bound(day: Column) -> Column:
        forecast_std = sqrt(col("dispersion") * cumulative_demand(day))
        return greatest(
            (1 - margin.slump) * cumulative_demand(day)
            - margin.deviations * forecast_std,
            lit(0.0),
        )

    def project_stock(demand: Column, index: Column) -> Column:
        units_sold = demand - greatest(
            array_max(F.slice("low_gaps", 1, index + 1)), lit(0.0)
        )
        return (
            col("held")
            - col("supply")
            + cumulative_supply(index + 1 + margin.days)
            - units_sold
        )

    return (
        positions.withColumn(
            "low_demand", transform(sequence(lit(1), lit(days)), demand_lower_bound)
        )
        .withColumn(
            "low_gaps",
            transform(
                "low_demand",
                lambda units, i: units - cumulative_supply(i + 1 - margin.days),
            ),
        )
        .withColumn("high_stock", transform("low_demand", project_stock))
    )


def _compute_daily_capacity(positions: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Return `rooms` per warehouse: for each day, the fraction of requested units that fits on it and all later days.

    The fraction is non-decreasing, so all order lines that have arrived by a given day fit together on that day.
    """
    daily_loads = (
        positions.select("*", posexplode("high_stock").alias("day", "units"))
        .groupBy("warehouse_id", "day")
        .agg(*_load_aggregates("units"))
        .join(warehouses, "warehouse_id")
    )
    min_future_ratio = F.min(_free_capacity_ratio()).over(
        Window.partitionBy("warehouse_id").orderBy(desc("day"))
    )
    daily_ratios = sort_array(collect_list("lasting")).alias("rooms")
    return (
        daily_loads.select("warehouse_id", min_future_ratio.alias("lasting"))
        .groupBy("warehouse_id")
        .agg(daily_ratios)
    )


def _load_aggregates(units_column: str) -> list[Column]:
    quantities = {"held": col(units_column), "wanted": col("wanted")}
    return [
        total(amount * _size(limit)).alias(f"{limit}_{name}")
        for limit in _UNIT_SIZE_BY_LIMIT
        for name, amount in quantities.items()
    ]


def _free_capacity_ratio() -> Column:
    limit_ratios = [
        ratio(col(limit) - col(f"{limit}_held"), f"{limit}_wanted")
        for limit in _UNIT_SIZE_BY_LIMIT
    ]
    return greatest(least(*limit_ratios), lit(0.0))


def _allocate_capacity(positions: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Return the positions that need stock, with their `ceiling` and their warehouse's daily capacity ratios (`rooms`).

    Free capacity is allocated pro rata to the requested units. The ceiling is a position's supply plus its share of the
    capacity left once all supply has arrived, so no position can use the capacity needed for the others' next orders.
    """
    capacity = (
        positions.groupBy("warehouse_id")
        .agg(*_load_aggregates("held"))
        .join(warehouses, "warehouse_id")
        .select(
            "warehouse_id",
            "cost_per_unit_per_month",
            _free_capacity_ratio().alias("room"),
        )
        .join(_compute_daily_capacity(positions, warehouses), "warehouse_id")
    )
    return (
        salted_join(
            positions.filter(col("wanted") > 0),
            capacity,
            ["warehouse_id"],
            "product_id",
        )
        .dropna(subset="room")
        .withColumn("ceiling", col("supply") + col("wanted") * col("room"))
    )


def compute_replenishment_needs(
    tables: Tables,
    today: date,
    wait_days: int,
    late_days: int,
    margin: CapacityMargin = CapacityMargin(),
) -> DataFrame:
    """Return the positions projected to stock out before `horizon`, the arrival day of an order placed after `wait_days`.

    `stock` is the latest inventory count, rolled forward by `count_age_days`. Open orders are added on their due days,
    and `supply` is the stock plus all open orders. `gaps` holds cumulative demand minus cumulative supply for each day.
    `wanted` is the forecast demand over the product's target days of supply, or only the shortfall until an open order
    arrives. `ceiling` is the position's maximum allowed stock, `rooms` is the fraction of `wanted` that its warehouse
    can receive on each day, and `usual_cost` is the catalog cost plus the default supplier's freight.

    Only known products in known warehouses are returned, but all stock counts toward capacity.
    """
    max_lead_days = max(
        tables.suppliers.agg(F.max("lead_time_days")).first()[0] or 1, 1
    )
    forecast_days = wait_days + max_lead_days
    valid_snapshots = tables.snapshots.filter(col("snapshot_date") <= today).dropna(
        subset="units_on_hand"
    )
    latest_snapshots = materialized(
        get_latest_snapshots(valid_snapshots.drop("reorder_point", "stockout"))
    )
    current_stock = add_current_stock(
        latest_snapshots, tables.orders, tables.sales, today
    )
    inventory = _with_open_orders(current_stock, tables.orders, today, late_days).join(
        tables.products, "product_id", "left"
    )

    horizon = wait_days + greatest(
        coalesce("lead_time_days", lit(max_lead_days)), lit(1)
    )
    days = sequence(lit(1), lit(forecast_days))
    supply = cumulative_supply(lit(float("inf")))
    daily_demand = cumulative_demand(lit(forecast_days)) / forecast_days
    shortfall = peak_shortfall(horizon)
    awaits_delivery = get("gaps", horizon - 1) < shortfall
    requested_units = ceil(
        when(awaits_delivery, shortfall).otherwise(
            daily_demand * greatest("supply_days_target", lit(1))
        )
    )
    # If the snapshot and the orders disagree, count the larger quantity toward capacity.
    committed_units = greatest(
        supply, greatest("units_on_hand", lit(0)) + col("units_on_order")
    )
    positions = (
        left_join_dimension(
            inventory,
            tables.suppliers,
            "supplier_id",
            "lead_time_days",
            "shipping_cost_per_kg",
        )
        .join(
            _forecast_position_demand(tables, today, forecast_days),
            POSITION_KEY,
            "left",
        )
        .withColumn(
            "gaps",
            transform(
                days, lambda day: cumulative_demand(day) - cumulative_supply(day)
            ),
        )
        .select(
            *POSITION_KEY,
            *[
                "share",
                "cumulative",
                "dispersion",
                "stock",
                "incoming",
                "gaps",
                "unit_price",
                "unit_cost",
                "weight_kg",
            ],
            (col("unit_cost") + freight_per_unit()).alias("usual_cost"),
            datediff(lit(today), "snapshot_date").alias("count_age_days"),
            horizon.alias("horizon"),
            supply.alias("supply"),
            committed_units.alias("held"),
            daily_demand.alias("daily_demand"),
            awaits_delivery.alias("awaits_delivery"),
            when(shortfall > 0, requested_units).otherwise(0).alias("wanted"),
        )
    )
    # Materialize before dropping the intermediate arrays, so they are not recomputed for each element of the next array.
    positions = materialized(
        _with_max_projected_stock(positions, forecast_days, margin)
    ).drop("low_demand", "low_gaps")
    return materialized(
        _allocate_capacity(positions, tables.warehouses).drop("unit_cost", "high_stock")
    )
