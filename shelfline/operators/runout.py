"""Project stockout dates from stock, open orders and recent demand, and find suppliers that can deliver in time."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    element_at,
    get,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from shelfline.functions.dates import Period
from shelfline.operators.frames import left_join_dimension, inner_join_dimension
from shelfline.operators.procurement import deduplicate_orders
from shelfline.operators.sales import filter_to_period
from shelfline.sources.schemas import POSITION_KEY
from shelfline.sources.storage import materialized

URGENCY_LEVELS = ["none", "order", "switch", "critical"]


def _aggregate_open_orders(orders: DataFrame, today: date, days: int) -> DataFrame:
    """Return each position's `open_units` and an `incoming` array of units due per day over the next `days` days."""
    is_open = (col("order_date") <= today) & coalesce(
        col("arrival_date") > today, lit(True)
    )
    due_day = greatest(
        datediff("order_date", lit(today)) + col("lead_time_expected").cast("long"),
        lit(1),
    )
    incoming = collect_list(when(col("due_day") <= days, struct("due_day", "units")))
    return (
        deduplicate_orders(
            orders.filter(is_open),
            *POSITION_KEY,
            "order_date",
            "lead_time_expected",
            "units_ordered",
        )
        .groupBy(*POSITION_KEY, due_day.alias("due_day"))
        .agg(F.sum("units_ordered").alias("units"))
        .groupBy(*POSITION_KEY)
        .agg(F.sum("units").alias("open_units"), incoming.alias("incoming"))
    )


def project_runout_dates(
    snapshots: DataFrame,
    sales: DataFrame,
    orders: DataFrame,
    today: date,
    days: int = 30,
    lookback_days: int = 30,
) -> DataFrame:
    """Project the `runout_date` within the next `days` days for each position with a stock count on `today`.

    The result also includes `stock_units`, `daily_demand` and `open_units`. Demand is forecast as the daily mean over
    the last `lookback_days` days. An open order is expected after its quoted lead time, or tomorrow if it is overdue.
    The runout date is the first day on which cumulative demand exceeds cumulative supply.
    """
    current_stock = (
        snapshots.filter(
            (col("snapshot_date") == today) & col("units_on_hand").isNotNull()
        )
        .groupBy(*POSITION_KEY)
        .agg(greatest(F.max("units_on_hand"), lit(0)).alias("stock_units"))
    )
    recent_sales = filter_to_period(
        sales, "sale_date", Period.ending(today, lookback_days)
    )
    units_sold = greatest("sold", lit(0))

    def has_shortage(day: Column) -> Column:
        receipts = F.filter("incoming", lambda order: order["due_day"] <= day)
        supply = coalesce(
            aggregate(receipts, "stock_units", lambda acc, x: acc + x["units"]),
            "stock_units",
        )
        # Compare integers so that rounding errors cannot flag a shortage when supply exactly meets demand.
        return day * units_sold > lookback_days * supply

    first_shortage_day = get(F.filter(sequence(lit(1), lit(days)), has_shortage), 0)
    return (
        current_stock.join(
            recent_sales.groupBy(*POSITION_KEY).agg(F.sum("units_sold").alias("sold")),
            POSITION_KEY,
            "left",
        )
        .join(_aggregate_open_orders(orders, today, days), POSITION_KEY, "left")
        .select(
            *current_stock.columns,
            (units_sold / lookback_days).alias("daily_demand"),
            coalesce("open_units", lit(0)).alias("open_units"),
            date_add(lit(today), first_shortage_day).alias("runout_date"),
        )
    )


def add_urgency(
    positions: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    quotes: DataFrame,
    today: date,
) -> DataFrame:
    """Add `urgency` and the `supplier_id` to order from, dropping positions whose product is not in the catalog.

    Urgency is `none` if runout_date is null, `order` if the current supplier can deliver by that date, `switch` if
    only an alternative supplier with a quote can, and `critical` otherwise. A switch selects the cheapest alternative
    that can deliver in time, breaking ties by the lowest supplier ID.
    """
    lead_time = greatest("lead_time_days", lit(1)).alias("lead")
    offers = (
        inner_join_dimension(
            quotes.filter(col("alt_unit_cost").isNotNull()),
            suppliers,
            "supplier_id",
            lead_time,
        )
        .groupBy("product_id", "lead")
        .agg(F.min(struct("alt_unit_cost", "supplier_id", "lead")).alias("offer"))
        .groupBy("product_id")
        .agg(collect_list("offer").alias("offers"))
    )
    current_suppliers = left_join_dimension(
        products.select("product_id", "supplier_id"),
        suppliers,
        "supplier_id",
        lead_time,
    )
    # Once materialized, this is a plain scan with one offer per lead time, so Spark can split skewed join partitions.
    sourcing_options = materialized(
        current_suppliers.join(offers, "product_id", "left")
    )

    days_left = datediff("runout_date", lit(today))
    is_on_time = col("lead") <= days_left
    alt_supplier_id = array_min(
        F.filter("offers", lambda offer: offer["lead"] <= days_left)
    )["supplier_id"]
    urgency = (
        when(days_left.isNull(), "none")
        .when(is_on_time, "order")
        .when(alt_supplier_id.isNotNull(), "switch")
    )
    return positions.join(sourcing_options, "product_id").select(
        *positions.columns,
        urgency.otherwise("critical").alias("urgency"),
        when(is_on_time, col("supplier_id"))
        .otherwise(alt_supplier_id)
        .alias("supplier_id"),
    )


def product_urgency(projections: DataFrame) -> DataFrame:
    """Return each product's highest `urgency`, `first_runout_date` and number of positions projected to run out."""
    levels = lit(URGENCY_LEVELS)
    return projections.groupBy("product_id").agg(
        element_at(
            levels, F.max(array_position(levels, col("urgency"))).cast("int")
        ).alias("urgency"),
        F.min("runout_date").alias("first_runout_date"),
        count("runout_date").alias("positions_at_risk"),
    )
