"""Reconstruct stock levels and open orders from inventory movements.

Movements are aggregated per position and day before any window function runs, so a window partition has at most
one row per day. Only days with movements are shuffled; the days in between are forward-filled as the last step.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    get,
    greatest,
    inline,
    last_day,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    struct,
    unix_date,
    when,
)

from shelfline.defaults import HISTORY_PERIOD
from shelfline.functions.dates import Period, each_day, explode_month_ends
from shelfline.functions.measures import cast_money, ratio, total
from shelfline.operators.day_blocks import BLOCK_DAYS, pack_days, unpack_days
from shelfline.operators.frames import (
    inner_join_dimension,
    repartition_by_key,
    union_by_name,
)
from shelfline.operators.procurement import deduplicate_orders
from shelfline.sources.schemas import POSITION_KEY


def _position_window() -> WindowSpec:
    return Window.partitionBy(*POSITION_KEY).orderBy("day")


def _cumulative_window(lag: int = 0) -> WindowSpec:
    return _position_window().rowsBetween(Window.unboundedPreceding, -lag)


def _valid_until(period: Period) -> Column:
    """Return the day before the position's next row, or the period end if there is no next row."""
    return coalesce(date_sub(lead("day").over(_position_window()), 1), lit(period.end))


def _forward_fill_days(
    changes: DataFrame, date_column: str, period: Period
) -> DataFrame:
    """Forward-fill each row to one row per date in `date_column`, until the position's next row or the period end."""
    return changes.withColumn("until", _valid_until(period)).withColumn(
        date_column, each_day("day", "until")
    )


def _select_demand(sales: DataFrame) -> DataFrame:
    return sales.select(
        *POSITION_KEY,
        col("sale_date").alias("day"),
        col("units_sold").alias("demand_units"),
    )


def _build_movements(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Union receipts and demand into dated movement rows. Orders without an arrival date are excluded."""
    arrived_orders = orders.filter(col("arrival_date").isNotNull())
    receipts = deduplicate_orders(
        arrived_orders, *POSITION_KEY, "arrival_date", "units_ordered"
    ).select(
        *POSITION_KEY,
        col("arrival_date").alias("day"),
        col("units_ordered").alias("received_units"),
    )
    return union_by_name([receipts, _select_demand(sales)])


def _aggregate_daily_movements(
    positions: DataFrame, movements: DataFrame, period: Period
) -> DataFrame:
    """Sum movement quantities per position for the first day of the period and each day with movements."""
    flow_columns = movements.drop(*POSITION_KEY, "day").columns
    opening_rows = positions.select(
        *POSITION_KEY, lit(period.start).alias("day"), lit(0).alias("demand_units")
    )
    period_movements = union_by_name(
        [opening_rows, movements.filter(period.covers("day"))]
    )
    blocks = repartition_by_key(
        pack_days(
            period_movements, POSITION_KEY, "day", **dict.fromkeys(flow_columns, F.sum)
        ),
        *POSITION_KEY,
    )
    return unpack_days(
        blocks.join(positions, POSITION_KEY), "day", *flow_columns
    ).fillna(0, ["opening_units", *flow_columns])


def _balance(receipts_column: str) -> Column:
    """Return the running end-of-day stock balance, which may be negative."""
    return col("opening_units") + F.sum(
        col(receipts_column) - col("demand_units")
    ).over(_cumulative_window())


def _max_deficit(balance_column: str) -> Column:
    return greatest(-F.min(balance_column), lit(0))


def _floor_stock_at_zero(balance_column: str) -> list[Column]:
    """Derive daily units_on_hand and lost_units from a running balance.

    Stock that is floored at zero every day follows Lindley's recursion (1952), which has a closed form:
    cumulative lost units equal the maximum deficit of the unfloored balance to date, and stock on hand is
    the balance plus those units.
    """
    cumulative_lost, previous_cumulative_lost = (
        greatest(-F.min(balance_column).over(_cumulative_window(lag)), lit(0))
        for lag in (0, 1)
    )
    return [
        (col(balance_column) + cumulative_lost).alias("units_on_hand"),
        (cumulative_lost - previous_cumulative_lost).alias("lost_units"),
    ]


def _compute_stock_changes(
    positions: DataFrame, movements: DataFrame, period: Period
) -> DataFrame:
    """Compute closing stock and lost units per position for the period's first day and each day with movements."""
    daily_movements = _aggregate_daily_movements(positions, movements, period)
    return daily_movements.withColumn("balance", _balance("received_units")).select(
        "*", *_floor_stock_at_zero("balance")
    )


def add_current_stock(
    counts: DataFrame, orders: DataFrame, sales: DataFrame, as_of_date: date
) -> DataFrame:
    """Add `stock` by rolling each position's single stock count, floored at 0, forward to `as_of_date`."""
    counts = counts.withColumn("opening_units", greatest("units_on_hand", lit(0)))
    stale_counts = counts.filter(col("snapshot_date") < as_of_date).select(
        *POSITION_KEY, "snapshot_date", "opening_units"
    )
    rolled_forward = (
        _build_movements(orders, sales)
        .join(stale_counts, POSITION_KEY)
        .filter((col("day") > col("snapshot_date")) & (col("day") <= as_of_date))
        .groupBy(*POSITION_KEY, "opening_units", "day")
        .agg(*[total(name).alias(name) for name in ("received_units", "demand_units")])
        .withColumn("balance", _balance("received_units"))
        .groupBy(*POSITION_KEY)
        .agg((max_by("balance", "day") + _max_deficit("balance")).alias("stock"))
    )
    stock = coalesce("stock", "opening_units")
    return (
        counts.join(rolled_forward, POSITION_KEY, "left")
        .withColumn("stock", stock)
        .drop("opening_units")
    )


def stock_ledger(
    positions: DataFrame,
    orders: DataFrame,
    sales: DataFrame,
    period: Period = HISTORY_PERIOD,
) -> DataFrame:
    """Build a daily ledger of receipts, demand, closing stock and lost units per position, without backorders."""

    def zero_on_filled_days(name: str) -> Column:
        return (
            when(col("ledger_date") == col("day"), col(name)).otherwise(0).alias(name)
        )

    return _forward_fill_days(
        _compute_stock_changes(positions, _build_movements(orders, sales), period),
        "ledger_date",
        period,
    ).select(
        "ledger_date",
        *POSITION_KEY,
        zero_on_filled_days("received_units"),
        zero_on_filled_days("demand_units"),
        "units_on_hand",
        zero_on_filled_days("lost_units"),
        (col("units_on_hand") == 0).cast("int").alias("stockout"),
    )


def unmet_demand(
    positions: DataFrame,
    orders: DataFrame,
    sales: DataFrame,
    period: Period = HISTORY_PERIOD,
) -> DataFrame:
    """Compute served units, lost units and fill rate per position. Zero stock alone does not count as a shortfall."""
    demand = F.sum("demand_units")
    lost = F.sum("lost_units")
    return (
        _compute_stock_changes(positions, _build_movements(orders, sales), period)
        .groupBy(*POSITION_KEY)
        .agg(
            demand.alias("demand_units"),
            (demand - lost).alias("served_units"),
            lost.alias("lost_units"),
            count_if(col("lost_units") > 0).alias("shortfall_days"),
            when(demand > 0, ratio(demand - lost, demand)).alias("fill_rate"),
        )
    )


def compute_monthly_stock(
    positions: DataFrame,
    orders: DataFrame,
    sales: DataFrame,
    period: Period = HISTORY_PERIOD,
) -> DataFrame:
    """Compute monthly opening, received, issued, lost and closing units per position. `period` must end on a month end."""
    month_ends = explode_month_ends(lit(period.start), lit(period.end)).alias("day")
    month_end_rows = positions.select(
        *POSITION_KEY, month_ends, lit(0).alias("demand_units")
    )
    received = F.sum("received_units")
    issued = F.sum("demand_units") - F.sum("lost_units")
    closing = max_by("units_on_hand", "day")
    return (
        _compute_stock_changes(
            positions,
            union_by_name([_build_movements(orders, sales), month_end_rows]),
            period,
        )
        .groupBy(*POSITION_KEY, last_day("day").alias("month_end"))
        .agg(
            (closing - received + issued).alias("opening_units"),
            received.alias("received_units"),
            issued.alias("issued_units"),
            F.sum("lost_units").alias("lost_units"),
            closing.alias("closing_units"),
        )
    )


def simulate_stock_by_plan(
    positions: DataFrame,
    orders: DataFrame,
    sales: DataFrame,
    lines: DataFrame,
    plans: Sequence[str],
    period: Period,
) -> DataFrame:
    """Simulate stock for each `plan`, receiving its `lines` on their arrival_date in addition to existing orders.

    Each row holds a day's lost_units and closing units_on_hand; `days` is the number of days that stock level lasts.
    A single ledger tracks one balance per plan, so demand is read and shuffled only once.
    """
    plan_by_column = {f"plan_{index}": plan for index, plan in enumerate(plans)}
    plan_units = [
        when(col("plan") == plan, col("units_ordered")).alias(name)
        for name, plan in plan_by_column.items()
    ]
    deliveries = lines.select(
        *POSITION_KEY, col("arrival_date").alias("day"), *plan_units
    )
    balances = [
        (_balance("received_units") + F.sum(name).over(_cumulative_window())).alias(
            name
        )
        for name in plan_by_column
    ]
    outcomes = [
        struct(lit(plan).alias("plan"), *_floor_stock_at_zero(name))
        for name, plan in plan_by_column.items()
    ]
    return (
        _aggregate_daily_movements(
            positions,
            union_by_name([_build_movements(orders, sales), deliveries]),
            period,
        )
        .select(
            *POSITION_KEY,
            "day",
            (datediff(_valid_until(period), "day") + 1).alias("days"),
            *balances,
        )
        .withColumn("outcomes", array(*outcomes))
        .select(*POSITION_KEY, "day", "days", inline("outcomes"))
    )


def late_delivery_losses(
    positions: DataFrame,
    orders: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    period: Period = HISTORY_PERIOD,
) -> DataFrame:
    """Compute lost units per catalog product, and the units and revenue that on-time delivery would have recovered.

    A single ledger tracks the actual and on-time balances from the same orders and demand. Orders that never
    arrived are excluded from both.
    """
    arrived_orders = orders.filter(col("arrival_date").isNotNull())
    on_time_arrival = least(
        "arrival_date", date_add("order_date", "lead_time_expected")
    )
    units = col("units_ordered")
    is_actual = col("case") == 0
    receipts = (
        deduplicate_orders(
            arrived_orders,
            *POSITION_KEY,
            "order_date",
            "lead_time_expected",
            "arrival_date",
            "units_ordered",
        )
        .select(
            *POSITION_KEY,
            units,
            posexplode(array("arrival_date", on_time_arrival)).alias("case", "day"),
        )
        .withColumns(
            {
                "received_units": when(is_actual, units),
                "due_units": when(~is_actual, units),
            }
        )
        .drop("units_ordered", "case")
    )
    receipts_column_by_loss = {
        "lost_units": "received_units",
        "lost_anyway": "due_units",
    }
    losses = (
        _aggregate_daily_movements(
            positions, union_by_name([receipts, _select_demand(sales)]), period
        )
        .select(
            *POSITION_KEY,
            *[
                _balance(flow).alias(f"{flow}_balance")
                for flow in receipts_column_by_loss.values()
            ],
        )
        .groupBy(*POSITION_KEY)
        .agg(
            *[
                _max_deficit(f"{flow}_balance").alias(loss)
                for loss, flow in receipts_column_by_loss.items()
            ]
        )
        .groupBy("product_id")
        .agg(*[F.sum(loss).alias(loss) for loss in receipts_column_by_loss])
    )
    avoidable_units = col("lost_units") - col("lost_anyway")
    return inner_join_dimension(losses, products, "product_id", "unit_price").select(
        "product_id",
        "lost_units",
        avoidable_units.alias("avoidable_units"),
        cast_money(avoidable_units * col("unit_price")).alias("avoidable_revenue"),
    )


def compute_open_order_position(
    orders: DataFrame, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Compute the end-of-day open order count, units and value for each position with at least one order.

    An order is open from its order date through the day before it arrives, or indefinitely if it never arrives.
    """
    open_date = greatest("order_date", lit(period.start))
    close_date = col("arrival_date")
    is_ever_open = close_date.isNull() | (close_date > open_date)

    def build_delta(day: Column, sign: int) -> Column:
        return struct(day.alias("day"), lit(sign).alias("sign"))

    # The zero delta ensures that every position has a row on the first day.
    deltas = array(
        build_delta(lit(period.start), 0),
        build_delta(when(is_ever_open, open_date), 1),
        build_delta(when(is_ever_open, close_date), -1),
    )
    sign = col("sign")
    daily_deltas = (
        deduplicate_orders(
            orders,
            *POSITION_KEY,
            "order_date",
            "arrival_date",
            "units_ordered",
            "total_cost",
        )
        .select(*POSITION_KEY, "units_ordered", "total_cost", inline(deltas))
        .filter(period.covers("day"))
        .groupBy(*POSITION_KEY, "day")
        .agg(
            F.sum(sign).alias("orders"),
            F.sum(sign * col("units_ordered")).alias("units"),
            cast_money(F.sum(sign * col("total_cost"))).alias("value"),
        )
    )
    running_totals = {
        "open_orders": F.sum("orders").over(_cumulative_window()),
        "units_on_order": F.sum("units").over(_cumulative_window()),
        "value_on_order": cast_money(F.sum("value").over(_cumulative_window())),
    }
    return _forward_fill_days(
        repartition_by_key(daily_deltas, *POSITION_KEY).withColumns(running_totals),
        "position_date",
        period,
    ).select("position_date", *POSITION_KEY, *running_totals)


def stock_reconciliation(
    snapshots: DataFrame, orders: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return days on which the stock count differs from the previous day's count plus net movements, floored at 0."""
    counts = snapshots.select(
        *POSITION_KEY,
        col("snapshot_date").alias("day"),
        col("units_on_hand").alias("counted"),
    )
    flows = _build_movements(orders, sales).withColumn(
        "flow", coalesce("received_units", -col("demand_units"))
    )
    previous_block_window = (
        Window.partitionBy(*POSITION_KEY)
        .orderBy(unix_date("block_start"))
        .rangeBetween(-BLOCK_DAYS, -BLOCK_DAYS)
    )
    previous_block_last_count = F.max(get("counted", BLOCK_DAYS - 1)).over(
        previous_block_window
    )
    blocks = pack_days(
        union_by_name([counts, flows]), POSITION_KEY, "day", counted=F.max, flow=F.sum
    ).withColumn("previous", array_prepend("counted", previous_block_last_count))
    counted = col("counted")
    previous = col("previous")
    expected = greatest(previous + coalesce("flow", lit(0)), lit(0))
    return (
        unpack_days(blocks, "snapshot_date", "counted", "previous", "flow")
        .filter(previous.isNotNull() & (counted != expected))
        .select(
            "snapshot_date",
            *POSITION_KEY,
            expected.alias("expected_units"),
            counted.alias("counted_units"),
            (counted - expected).alias("variance_units"),
        )
    )
