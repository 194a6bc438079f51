"""Plan transfers of excess stock to warehouses that are short of the same product. Capacity limits are ignored."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, greatest, inline, least, lit, struct

from shelfline.functions.dates import Period
from shelfline.functions.measures import decimal_ratio, total
from shelfline.operators.frames import inner_join_dimension, union_by_name
from shelfline.operators.ranking import add_running_sums
from shelfline.operators.sales import filter_to_period
from shelfline.sources.schemas import POSITION_KEY
from shelfline.sources.storage import materialized

_SIDES = ("sender", "receiver")


def compute_stock_imbalances(
    snapshots: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    as_of_date: date,
    lookback_days: int = 30,
) -> DataFrame:
    """Compute stock_units, excess_units and short_units for each known position with a stock count on `as_of_date`.

    Excess is stock above the greater of the reorder point and the target days of supply, based on demand over the
    last `lookback_days`. Shortage is the amount by which stock plus open orders falls below the reorder point.
    """
    current_snapshots = (
        snapshots.filter(
            (col("snapshot_date") == as_of_date) & col("units_on_hand").isNotNull()
        )
        .select(*POSITION_KEY, "units_on_hand", "units_on_order", "reorder_point")
        .distinct()
        .join(warehouses, "warehouse_id", "left_semi")
    )
    recent_sales = filter_to_period(
        sales, "sale_date", Period.ending(as_of_date, lookback_days)
    )
    demand = recent_sales.groupBy(*POSITION_KEY).agg(
        F.sum("units_sold").alias("demand")
    )
    stock = greatest("units_on_hand", lit(0))
    reorder_point = col("reorder_point")
    zero = lit(0)
    target_units = ceil(
        decimal_ratio(col("demand") * col("supply_days_target"), lit(lookback_days))
    ).cast("bigint")
    return inner_join_dimension(
        current_snapshots.join(demand, POSITION_KEY, "left"),
        products,
        "product_id",
        "supply_days_target",
    ).select(
        *POSITION_KEY,
        stock.alias("stock_units"),
        greatest(stock - greatest(zero, reorder_point, target_units), zero).alias(
            "excess_units"
        ),
        greatest(reorder_point - stock - col("units_on_order"), zero).alias(
            "short_units"
        ),
    )


def _build_transfer_queues(imbalances: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Build sender and receiver queues per product, with each entry's rank (`turn`), `units` and running sum (`upto`)."""
    handling_cost = col("handling_cost_per_unit")
    short_units = col("short_units")
    sides = array(
        struct(
            lit("sender").alias("side"),
            col("excess_units").alias("units"),
            handling_cost.alias("priority"),
        ),
        struct(
            lit("receiver").alias("side"),
            short_units.alias("units"),
            (-short_units).alias("priority"),
        ),
    )
    candidates = inner_join_dimension(
        imbalances, warehouses, "warehouse_id", handling_cost
    ).select(*POSITION_KEY, inline(sides))
    units = col("units")
    order_by = ["priority", "warehouse_id"]
    return add_running_sums(
        candidates.filter(units > 0),
        order_by,
        ["product_id", "side"],
        turn=lit(1),
        upto=units,
    )


def transfer_lines(imbalances: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Allocate `units` from each `sender` to a `receiver` until the product's excess or shortage is exhausted.

    Senders are ranked by lowest handling cost and receivers by largest shortage, with ties going to the smaller ID.
    Each queue entry covers an interval of cumulative units. Each interval end is matched to the other queue's
    current interval, and their overlap is the transfer quantity. This yields fewer lines than warehouses per
    product and avoids a cross join of senders and receivers.
    """
    queues = materialized(_build_transfer_queues(imbalances, warehouses))
    side_flags = {side: (col("side") == side).cast("int") for side in _SIDES}
    interval_ends = add_running_sums(
        queues.select("product_id", "side", "upto"),
        ["upto", "side"],
        ["product_id"],
        **side_flags,
    )
    pairs = interval_ends.select(
        "product_id",
        *[(col(side) - side_flags[side] + 1).alias(f"{side}_turn") for side in _SIDES],
    )
    for side in _SIDES:
        intervals = queues.filter(col("side") == side).select(
            "product_id",
            col("turn").alias(f"{side}_turn"),
            col("warehouse_id").alias(side),
            (col("upto") - col("units")).alias(f"{side}_from"),
            col("upto").alias(f"{side}_upto"),
        )
        pairs = pairs.join(intervals, ["product_id", f"{side}_turn"])
    overlap = least("sender_upto", "receiver_upto") - greatest(
        "sender_from", "receiver_from"
    )
    return pairs.filter(overlap > 0).select(
        "product_id", *_SIDES, overlap.alias("units")
    )


def add_transfer_units(imbalances: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each position's total units_out and units_in from the transfer lines."""
    flows = [
        lines.select("product_id", side, "units").toDF(*POSITION_KEY, flow_column)
        for side, flow_column in zip(_SIDES, ("units_out", "units_in"))
    ]
    combined = union_by_name([imbalances, *flows])
    return combined.groupBy(*POSITION_KEY).agg(
        *[total(name).alias(name) for name in combined.drop(*POSITION_KEY).columns]
    )


def transfer_summary(transfers: DataFrame) -> DataFrame:
    """Return one row with the total units moved and the remaining excess and shortage."""
    return transfers.agg(
        total("units_out").alias("units_moved"),
        total(col("excess_units") - col("units_out")).alias("excess_left"),
        total(col("short_units") - col("units_in")).alias("shortage_left"),
    )
