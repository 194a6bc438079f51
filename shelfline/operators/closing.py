"""Month-end balances for inventory, open orders, prepayments and payables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    greatest,
    least,
    lit,
    regexp_extract,
    when,
)

from shelfline.functions.dates import Period, explode_month_ends
from shelfline.functions.measures import MONEY, cast_money, sum_money, total
from shelfline.operators.frames import left_join_dimension, inner_join_dimension
from shelfline.operators.ledger import compute_monthly_stock
from shelfline.operators.procurement import deduplicate_orders
from shelfline.sources.schemas import BIGINT, DATE, POSITION_KEY, STRING, schema

_STOCK_MEASURES = ["opening", "received", "issued", "closing"]
_ORDER_AMOUNT_COLUMNS = ["on_order_value", "prepaid", "payables"]

BALANCES_SCHEMA = schema(
    product_id=STRING,
    warehouse_id=STRING,
    month_end=DATE,
    **{f"{measure}_units": BIGINT for measure in _STOCK_MEASURES},
    lost_units=BIGINT,
    units_on_order=BIGINT,
    **dict.fromkeys(_ORDER_AMOUNT_COLUMNS, MONEY),
)
CLOSE_SCHEMA = schema(
    warehouse_id=STRING,
    month_end=DATE,
    **{f"{measure}_value": MONEY for measure in _STOCK_MEASURES},
    **dict.fromkeys(_ORDER_AMOUNT_COLUMNS, MONEY),
    working_capital=MONEY,
)

# Cap credit terms to avoid date overflow. Longer terms would end after the year 9999 anyway.
_MAX_CREDIT_DAYS = 4_000_000


def payment_date() -> Column:
    """Return the payment date: arrival plus N days for 'Net-N', order date for 'Prepaid', otherwise arrival."""
    net_days_text = regexp_extract("payment_terms", r"\ANet-([0-9]+)\z", 1)
    credit_days = least(
        coalesce(net_days_text.try_cast("double"), lit(0)), lit(_MAX_CREDIT_DAYS)
    ).cast("int")
    is_prepaid = col("payment_terms") == "Prepaid"
    return when(is_prepaid, col("order_date")).otherwise(
        date_add("arrival_date", credit_days)
    )


def compute_unsettled_orders(
    orders: DataFrame, suppliers: DataFrame, period: Period
) -> DataFrame:
    """Aggregate open orders, prepayments on open orders, and payables per position and month_end.

    Orders are deduplicated, then exploded to one row per month until they have both arrived and been paid. An
    order with a null arrival date stays open indefinitely.
    """
    unique_orders = deduplicate_orders(
        orders,
        *POSITION_KEY,
        "supplier_id",
        "order_date",
        "arrival_date",
        "units_ordered",
        "total_cost",
    )
    settled_date = when(
        col("arrival_date").isNotNull(), greatest("arrival_date", "payment_date")
    )
    first_date = greatest("order_date", lit(period.start))
    last_date = least(settled_date, lit(period.end))
    has_arrived, is_paid = (
        coalesce(col(date_col) <= col("month_end"), lit(False))
        for date_col in ("arrival_date", "payment_date")
    )
    cost = col("total_cost")
    return (
        left_join_dimension(unique_orders, suppliers, "supplier_id", "payment_terms")
        .withColumn("payment_date", payment_date())
        .filter((col("order_date") <= period.end) & (first_date <= last_date))
        .withColumn("month_end", explode_month_ends(first_date, last_date))
        .groupBy(*POSITION_KEY, "month_end")
        .agg(
            total(when(~has_arrived, col("units_ordered"))).alias("units_on_order"),
            sum_money(when(~has_arrived, cost)).alias("on_order_value"),
            sum_money(when(is_paid & ~has_arrived, cost)).alias("prepaid"),
            sum_money(when(has_arrived & ~is_paid, cost)).alias("payables"),
        )
    )


def carry_forward_balances(positions: DataFrame, balances: DataFrame) -> DataFrame:
    """Set opening_units to the closing_units in one month's balances. Unmatched positions keep their value."""
    joined = positions.join(
        balances.select(*POSITION_KEY, "closing_units"), POSITION_KEY, "left"
    )
    return joined.select(
        *POSITION_KEY, coalesce("closing_units", "opening_units").alias("opening_units")
    )


def position_balances(
    positions: DataFrame,
    orders: DataFrame,
    sales: DataFrame,
    suppliers: DataFrame,
    period: Period,
) -> DataFrame:
    """Return stock movements and unsettled orders per position and month. `period` must end on a month end."""
    return (
        compute_monthly_stock(positions, orders, sales, period)
        .join(
            compute_unsettled_orders(orders, suppliers, period),
            [*POSITION_KEY, "month_end"],
            "left",
        )
        .fillna(0, ["units_on_order", *_ORDER_AMOUNT_COLUMNS])
        .select(BALANCES_SCHEMA.names)
    )


def compute_warehouse_close(balances: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate balances per warehouse and month, valuing stock at catalog cost, and add working_capital."""
    stock_values = [
        sum_money(col(f"{measure}_units") * col("unit_cost")).alias(f"{measure}_value")
        for measure in _STOCK_MEASURES
    ]
    return (
        inner_join_dimension(balances, products, "product_id", "unit_cost")
        .groupBy("warehouse_id", "month_end")
        .agg(
            *stock_values,
            *[
                sum_money(amount_col).alias(amount_col)
                for amount_col in _ORDER_AMOUNT_COLUMNS
            ],
        )
        .withColumn(
            "working_capital",
            cast_money(col("closing_value") + col("prepaid") - col("payables")),
        )
    )
