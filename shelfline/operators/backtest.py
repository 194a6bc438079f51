"""Backtest reorder-point policies against historical demand.

Each simulated day runs these steps in order: receive any order that is due; serve demand, with any shortfall lost
rather than backordered; place an order if stock is at or below the reorder point and none is open. The simulation is
deterministic.

A *policy* is a DataFrame with the position key, opening_units, reorder_point, order_units and lead_time_days. It may
have several rows per position, so variants can be compared in a single pass over the sales. Deliveries due between
the optional halt_start and halt_end dates arrive on the day after halt_end.

*Delays* are either delay_days by position and order_date, or the per-supplier output of `compute_historical_delays`.
They are not applied to policy rows whose optional `delayed` column is false.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructType

from shelfline.defaults import DISRUPTION_PERIOD, HISTORY_PERIOD
from shelfline.functions.dates import Period, week_start
from shelfline.functions.measures import (
    exact,
    cast_money,
    sum_money,
    percent,
    ratio,
    total,
)
from shelfline.operators import replay
from shelfline.operators.catalog import reorder_point
from shelfline.operators.day_blocks import pack_days
from shelfline.operators.frames import repartition_by_key
from shelfline.operators.ordering import (
    PRICE_TERM_COLUMNS,
    qualifies_for_discount,
    goods_cost,
    landed_cost,
    number_orders,
    standard_order_units,
)
from shelfline.operators.procurement import TOP_UP_FLOOR, deduplicate_orders
from shelfline.sources.schemas import POSITION_KEY, SCHEMAS
from shelfline.sources.storage import materialized

# Default opening stock, in days of base demand, used when the opening count is unknown.
OPENING_COVER_DAYS = 10

_ORDER_TERM_COLUMNS = [
    "supplier_id",
    "order_units",
    "lead_time_days",
    "unit_cost",
    "weight_kg",
    *PRICE_TERM_COLUMNS,
]


@dataclass(frozen=True)
class PolicyVariant:
    """Adjustments to the current policy.

    `buffer` scales the order quantity before the supplier's minimum is applied. If `top_up_from` is set, an order that
    reaches that fraction of the discount threshold is rounded up to the threshold. `point_factor` scales the reorder point.
    """

    buffer: float = 1.0
    top_up_from: float | None = None
    point_factor: int = 1

    def order_units(self) -> Column:
        """Return the order quantity for this variant."""
        units = standard_order_units(self.buffer)
        threshold = col("volume_discount_threshold_units")
        if self.top_up_from is None:
            return units
        return when(
            units >= exact(self.top_up_from) * threshold, greatest(units, threshold)
        ).otherwise(units)


POLICY_VARIANTS = {
    "baseline": PolicyVariant(),
    "buffer": PolicyVariant(buffer=1.2),
    "top_up": PolicyVariant(top_up_from=TOP_UP_FLOOR),
    "early": PolicyVariant(point_factor=2),
}


def build_current_policy(
    positions: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Build the catalog policy for each position with a known product and supplier, keeping the columns of both."""
    enriched_positions = positions.join(products, "product_id").join(
        suppliers, "supplier_id"
    )
    return enriched_positions.withColumns(
        {
            "opening_units": coalesce(
                "opening_units", OPENING_COVER_DAYS * col("base_demand_daily")
            ),
            "reorder_point": col("reorder_point_units"),
            "order_units": standard_order_units(),
        }
    )


def _collect_daily_blocks(
    df: DataFrame, date_column: str, value_column: str, period: Period
) -> DataFrame:
    """Collect blocks of daily sums into one row per position. Pre-aggregating bounds the array size by the period length."""
    blocks = pack_days(
        df.filter(period.covers(date_column)),
        POSITION_KEY,
        date_column,
        **{value_column: F.sum},
    )
    block = struct(
        period.offset_of("block_start").alias("first_day"),
        col(value_column).alias("sums"),
    )
    # Together the arrays are as large as the history, so use a co-partitioned sort-merge join and never broadcast them.
    return (
        repartition_by_key(blocks, *POSITION_KEY)
        .groupBy(*POSITION_KEY)
        .agg(collect_list(block).alias(value_column))
        .hint("merge")
    )


def _replay_policy(
    policy: DataFrame,
    sales: DataFrame,
    period: Period,
    delays: DataFrame | None,
    view: replay.TraceView,
    passthrough_columns: Sequence[str],
) -> DataFrame:
    def halt_offset(name: str) -> Column:
        return (
            coalesce(period.offset_of(name), lit(-1))
            if name in policy.columns
            else lit(-1)
        )

    retained_columns = [*POSITION_KEY, *passthrough_columns]
    has_supplier_delays = delays is not None and "slow_weeks" in delays.columns
    base_columns = [
        *retained_columns,
        "opening_units",
        "reorder_point",
        "order_units",
        *["supplier_id"] * has_supplier_delays,
    ]
    settings = policy.select(
        *[name for name in dict.fromkeys(base_columns) if name != "delayed"],
        greatest("lead_time_days", lit(1)).alias("lead_days"),
        halt_offset("halt_start").alias("halt_first"),
        halt_offset("halt_end").alias("halt_last"),
        "delayed" if "delayed" in policy.columns else lit(True).alias("delayed"),
    )
    runs = (
        repartition_by_key(settings, *POSITION_KEY)
        .groupBy(*POSITION_KEY)
        .agg(collect_list(struct(*settings.columns)).alias("runs"))
    )
    inputs = runs.join(
        _collect_daily_blocks(sales, "sale_date", "units_sold", period),
        POSITION_KEY,
        "left",
    )
    if has_supplier_delays:
        inputs = inputs.join(
            delays, col("runs")[0]["supplier_id"] == col("supplier_id"), "left"
        )
    elif delays is not None:
        inputs = inputs.join(
            _collect_daily_blocks(delays, "order_date", "delay_days", period),
            POSITION_KEY,
            "left",
        )
    output_schema = StructType(
        [*settings.select(retained_columns).schema, *StructType.fromDDL(view.schema)]
    )
    return inputs.mapInArrow(
        partial(replay.replay, days=period.days, carried=retained_columns, view=view),
        output_schema,
    )


def backtest_stock(
    policy: DataFrame,
    sales: DataFrame,
    period: Period = HISTORY_PERIOD,
    delays: DataFrame | None = None,
) -> DataFrame:
    """Return a simulated inventory snapshot per position and day, with that day's units_ordered and lost_units.

    `delays` optionally provides delay_days for orders, keyed by position and order_date.
    """
    return (
        _replay_policy(policy, sales, period, delays, replay.DAYS, ["reorder_point"])
        .select(
            *POSITION_KEY, "reorder_point", posexplode("days").alias("day", "figures")
        )
        .select(
            period.day_at("day").alias("snapshot_date"),
            *POSITION_KEY,
            "reorder_point",
            "figures.*",
        )
        .withColumn("stockout", (col("units_on_hand") == 0).cast("int"))
        .select(*SCHEMAS["inventory_snapshots"].names, "units_ordered", "lost_units")
    )


def _price_position_orders(positions: DataFrame) -> DataFrame:
    """Add landed cost columns per position before expanding to orders, since all of its orders cost the same."""
    return positions.withColumns(landed_cost(col("order_units")))


def _replay_order_lines(
    policy: DataFrame, sales: DataFrame, period: Period, delays: DataFrame | None = None
) -> DataFrame:
    replayed = _replay_policy(
        policy, sales, period, delays, replay.ORDERS, _ORDER_TERM_COLUMNS
    )
    return _price_position_orders(replayed).select("*", inline("orders")).drop("orders")


def _to_purchase_orders(lines: DataFrame, period: Period) -> DataFrame:
    """Convert priced lines with an order_day and a due_day to purchase orders with dates and order IDs."""
    lead_time = (col("due_day") - col("order_day")).cast("int")
    columns = SCHEMAS["purchase_orders"].names
    dated_lines = lines.withColumns(
        {
            "order_date": period.day_at("order_day"),
            "units_ordered": col("order_units"),
            "lead_time_expected": col("lead_time_days"),
            "lead_time_actual": lead_time,
            "arrival_date": period.day_at("due_day"),
            "on_time": lead_time <= greatest("lead_time_days", lit(1)),
        }
    ).select([name for name in columns if name != "order_id"])
    # number_orders scans its input twice, first to sample it. Shuffling here avoids computing the lines twice.
    return number_orders(dated_lines.repartition(*POSITION_KEY)).select(columns)


def backtest_orders(
    policy: DataFrame,
    sales: DataFrame,
    period: Period = HISTORY_PERIOD,
    delays: DataFrame | None = None,
) -> DataFrame:
    """Return numbered, priced purchase orders for a `build_current_policy` result, including those due after the period."""
    return _to_purchase_orders(
        _replay_order_lines(policy, sales, period, delays), period
    )


def derive_orders_from_stock(
    policy: DataFrame,
    sales: DataFrame,
    stock: DataFrame,
    period: Period = HISTORY_PERIOD,
) -> DataFrame:
    """Derive the `backtest_orders` result from stored `backtest_stock` output.

    `policy` must come from `build_current_policy`, with no delays or halts. Zero-quantity orders are not visible in the
    snapshots, so any positions with an order quantity of zero are replayed against the sales.
    """
    order_day = period.offset_of("snapshot_date").alias("order_day")
    lines = (
        _price_position_orders(policy.select(*POSITION_KEY, *_ORDER_TERM_COLUMNS))
        .join(
            stock.filter(col("units_ordered") != 0).select(*POSITION_KEY, order_day),
            POSITION_KEY,
        )
        .withColumn(
            "due_day",
            col("order_day").cast("long") + greatest("lead_time_days", lit(1)),
        )
    )
    zero_unit_policy = policy.filter(col("order_units") == 0)
    if not zero_unit_policy.isEmpty():
        lines = lines.unionByName(
            _replay_order_lines(
                zero_unit_policy,
                sales.join(zero_unit_policy, POSITION_KEY, "left_semi"),
                period,
            )
        )
    return _to_purchase_orders(lines, period)


def compute_backtest_totals(
    policy: DataFrame,
    sales: DataFrame,
    period: Period = HISTORY_PERIOD,
    passthrough_columns: Sequence[str] = (),
    delays: DataFrame | None = None,
) -> DataFrame:
    """Return the `passthrough_columns`, stockout_days, lost_units, unit_days in stock and num_orders per policy row.

    Daily values are aggregated within each task and are never emitted.
    """
    return _replay_policy(
        policy, sales, period, delays, replay.TOTALS, passthrough_columns
    )


def policy_comparison(
    policy: DataFrame,
    sales: DataFrame,
    variants: Mapping[str, PolicyVariant] = POLICY_VARIANTS,
    period: Period = HISTORY_PERIOD,
) -> DataFrame:
    """Compare service level, stock and spend per category across variants of a `build_current_policy` result.

    All variants are evaluated on the same demand.
    """
    variant_structs = [
        struct(
            lit(name).alias("policy"),
            variant.order_units().alias("units"),
            (col("reorder_point") * variant.point_factor).alias("point"),
        )
        for name, variant in variants.items()
    ]
    variant_policies = policy.select("*", inline(array(*variant_structs))).withColumns(
        {"order_units": col("units"), "reorder_point": col("point")}
    )
    passthrough_columns = [
        "policy",
        "category",
        "order_units",
        "unit_price",
        "unit_cost",
        *PRICE_TERM_COLUMNS,
    ]
    position_days = count("*") * period.days
    order_units = col("order_units")
    num_orders = col("num_orders")
    spend = goods_cost(order_units).cast("decimal(28,8)") * num_orders.cast(
        "decimal(9,0)"
    )
    return (
        compute_backtest_totals(variant_policies, sales, period, passthrough_columns)
        .groupBy("policy", "category")
        .agg(
            percent(F.sum("stockout_days"), position_days).alias("stockout_pct"),
            ratio(F.sum("unit_days"), position_days).alias("avg_units_on_hand"),
            F.sum("lost_units").alias("lost_units"),
            sum_money(col("lost_units") * col("unit_price")).alias("lost_revenue"),
            F.sum(num_orders).alias("num_orders"),
            total(when(qualifies_for_discount(order_units), num_orders)).alias(
                "discounted_orders"
            ),
            F.sum(spend).cast("double").alias("spend"),
        )
    )


def run_disruption_stress_test(
    policy: DataFrame,
    sales: DataFrame,
    halt_period: Period = DISRUPTION_PERIOD,
    period: Period = HISTORY_PERIOD,
) -> DataFrame:
    """Compare each product's losses with and without a halt of all deliveries.

    The halt also shifts all later orders, so a product's losses can be lower in the stressed scenario.
    """
    is_stressed = col("stressed")
    scenarios = policy.withColumn("stressed", explode(lit([False, True]))).withColumns(
        {
            "halt_start": when(is_stressed, halt_period.start),
            "halt_end": when(is_stressed, halt_period.end),
        }
    )
    extra_lost_revenue = (col("stressed_lost_units") - col("base_lost_units")) * col(
        "unit_price"
    )
    return (
        compute_backtest_totals(scenarios, sales, period, ["stressed", "unit_price"])
        .groupBy("product_id", "unit_price")
        .agg(
            F.sum(when(~is_stressed, col("lost_units"))).alias("base_lost_units"),
            F.sum(when(is_stressed, col("lost_units"))).alias("stressed_lost_units"),
            F.sum(when(~is_stressed, col("stockout_days"))).alias("base_stockout_days"),
            F.sum(when(is_stressed, col("stockout_days"))).alias(
                "stressed_stockout_days"
            ),
        )
        .withColumn("extra_lost_revenue", cast_money(extra_lost_revenue))
        .drop("unit_price")
    )


def compute_historical_delays(
    orders: DataFrame, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Compute backtest delays from the order history, materialized as one row per supplier with its slow_weeks.

    A simulated order is delayed by the average lead time overrun of its supplier's actual orders placed in the same
    week, rounded down to whole days. Early deliveries count as zero overrun, and orders are deduplicated first.
    """
    overrun_days = greatest(col("lead_time_actual") - col("lead_time_expected"), lit(0))
    delivered_orders = orders.dropna(subset="lead_time_actual").filter(
        period.covers("order_date")
    )
    return materialized(
        deduplicate_orders(
            delivered_orders,
            "supplier_id",
            "order_date",
            "lead_time_actual",
            "lead_time_expected",
        )
        .groupBy(
            "supplier_id", period.offset_of(week_start("order_date")).alias("monday")
        )
        .agg(floor(avg(overrun_days)).alias("delay_days"))
        .filter(col("delay_days") > 0)
        .groupBy("supplier_id")
        .agg(collect_list(struct("monday", "delay_days")).alias("slow_weeks"))
    )


def delayed_backtest(
    policy: DataFrame,
    sales: DataFrame,
    delays: DataFrame,
    period: Period = HISTORY_PERIOD,
) -> DataFrame:
    """Compare stockout days and lost revenue per supplier at the quoted lead time and with the delays applied."""
    scenarios = policy.withColumn("delayed", explode(lit([False, True])))
    aggregations = []
    for scenario, condition in {
        "quoted": ~col("delayed"),
        "delayed": col("delayed"),
    }.items():
        aggregations += [
            F.sum(when(condition, col("stockout_days"))).alias(
                f"{scenario}_stockout_days"
            ),
            sum_money(when(condition, col("lost_units") * col("unit_price"))).alias(
                f"{scenario}_lost_revenue"
            ),
        ]
    totals = compute_backtest_totals(
        scenarios, sales, period, ["supplier_id", "unit_price", "delayed"], delays
    )
    return totals.groupBy("supplier_id").agg(*aggregations)


def reorder_point_search(
    policy: DataFrame,
    sales: DataFrame,
    cover_days: Sequence[int] = range(0, 61, 5),
    max_stockout_rate: float = 0.01,
    period: Period = HISTORY_PERIOD,
) -> DataFrame:
    """Find the minimum days of cover that keeps each position's stockout rate below the limit.

    Falls back to the candidate with the fewest stockout days if none qualifies. The search is exhaustive because a
    higher reorder point shifts order timing and can cause more stockouts.
    """
    candidates = policy.withColumn(
        "cover_days", explode(lit(list(cover_days)))
    ).withColumn("reorder_point", reorder_point(col("cover_days")))
    target_met = col("stockout_days") < exact(max_stockout_rate) * period.days
    outcome = struct(
        target_met.alias("target_met"),
        "cover_days",
        "reorder_point",
        "stockout_days",
        "lost_units",
    )
    sort_key = struct(
        when(target_met, -1).otherwise(col("stockout_days")), "cover_days"
    )
    return (
        compute_backtest_totals(
            candidates, sales, period, ["cover_days", "reorder_point"]
        )
        .groupBy(*POSITION_KEY)
        .agg(min_by(outcome, sort_key).alias("chosen"))
        .select(*POSITION_KEY, "chosen.*")
    )
