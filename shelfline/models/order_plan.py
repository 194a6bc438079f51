"""Build an order plan for the coming weeks by jointly choosing supplier, order day and quantity.

Every position that needs replenishment gets a set of candidate *options*: each supplier that offers the product, on
each weekly order day, with either the standard quantity or the quantity that qualifies for the volume discount. An
option's cost is its extra spend over the default terms, plus holding cost, plus expected lost margin. Each position
selects its cheapest option, subject to three coupling constraints:

- Capacity. Each warehouse's load is projected daily, with a safety margin for low demand and early deliveries. An
  option must fit within its position's share of the capacity that remains free from its arrival day onward.
- Supplier minimums. Each line meets the minimum order quantity, and lines with the same supplier and day are
  consolidated into one order that must meet the minimum order value. Positions whose order falls short reselect from
  the orders that met it and the lines that meet it alone. Those orders can only grow, so one extra pass is enough.
- On-time rate. Each expected late delivery incurs a penalty (a Lagrange multiplier). The plan is evaluated for a
  grid of penalties at once, and the lowest penalty that meets the on-time target is used.

Positions interact only through aggregates, so no centralized solver is needed. The result is feasible but not
guaranteed to be optimal.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count_if,
    date_add,
    desc,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    min_by,
    pi,
    sqrt,
    struct,
)

from shelfline.functions.measures import sum_money, total
from shelfline.models.late_delivery import (
    filter_delivered_before,
    count_supplier_deliveries,
    supplier_late_rate,
)
from shelfline.models.needs import (
    CapacityMargin,
    cumulative_demand,
    freight_per_unit,
    compute_replenishment_needs,
    cumulative_supply,
    peak_shortfall,
)
from shelfline.operators.frames import (
    inner_join_dimension,
    repartition_by_key,
    union_by_name,
)
from shelfline.operators.ordering import PRICE_TERM_COLUMNS, landed_cost, net_unit_cost
from shelfline.sources.schemas import POSITION_KEY
from shelfline.sources.storage import materialized
from shelfline.sources.tables import Tables

# Candidate penalties per expected late delivery, from zero to a value that dominates all other costs.
LATENESS_PENALTIES = (0.0, 1e2, 3e2, 1e3, 3e3, 1e4, 1e5, 1e9)

_DAYS_PER_MONTH = 30
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PlanSettings:
    """Settings for a plan with `weeks` weekly order days. A late delivery is assumed to take `late_days` extra days."""

    weeks: int = 2
    on_time_target: float = 0.92
    late_days: int = 5
    margin: CapacityMargin = CapacityMargin()


def get_best_offers(tables: Tables, today: date) -> DataFrame:
    """Return the lowest unit_cost per product and known supplier, with the supplier's terms and on_time_chance.

    The catalog cost counts as an offer from the product's default supplier, even without a quote.
    """
    quotes = tables.quotes.withColumnRenamed("alt_unit_cost", "unit_cost").dropna()
    best_prices = (
        union_by_name([quotes, tables.products.select(quotes.columns)])
        .groupBy("product_id", "supplier_id")
        .agg(F.min("unit_cost").alias("unit_cost"))
    )
    delivery_counts = count_supplier_deliveries(
        filter_delivered_before(tables.orders, today + timedelta(days=1))
    )
    on_time_probability = (1 - supplier_late_rate()).alias("on_time_chance")
    term_columns = [
        "lead_time_days",
        "moq_units",
        "moq_value",
        *PRICE_TERM_COLUMNS,
        on_time_probability,
    ]
    return inner_join_dimension(
        best_prices,
        tables.suppliers.join(delivery_counts, "supplier_id", "left"),
        "supplier_id",
        *term_columns,
    )


def _expected_shortfall(day: Column, extra_units: Column | int = 0) -> Column:
    """Return the expected lost units through `day`, assuming logistically distributed forecast errors."""
    excess_demand = peak_shortfall(day) - extra_units
    scale = sqrt(3 * col("dispersion") * cumulative_demand(day)) / pi() + 1e-9
    return greatest(excess_demand, lit(0.0)) + scale * log1p(
        exp(-F.abs(excess_demand) / scale)
    )


def build_order_options(
    needs: DataFrame, offers: DataFrame, today: date, settings: PlanSettings
) -> DataFrame:
    """Return every priced candidate order line that fits within its position's ceiling, with its `cost`.

    Lines are excluded if they arrive after an open order has ended the shortage, or if their holding cost is at
    least their sales value.
    """
    arrival_day = col("order_day") + greatest("lead_time_days", lit(1))
    lost_before_arrival = greatest(peak_shortfall(arrival_day - 1), lit(0.0))
    remaining_stock = lost_before_arrival - get("gaps", arrival_day - 2)
    pending_units = col("supply") - cumulative_supply(arrival_day - 1)
    allocated_capacity = col("wanted") * get("rooms", arrival_day - 1)
    max_units = floor(
        least(col("ceiling") - remaining_stock - pending_units, allocated_capacity)
        + _ROUNDING_TOLERANCE
    )
    arrives_in_time = (
        peak_shortfall(greatest("horizon", arrival_day)) > lost_before_arrival
    )
    standard_units = greatest(least("wanted", "fitting"), "moq_units", lit(1))
    quantities = array_distinct(
        array(
            standard_units, greatest(standard_units, "volume_discount_threshold_units")
        )
    )

    units = col("units_ordered")
    on_time_probability = col("on_time_chance")
    lost_if_on_time, lost_if_late = (
        _expected_shortfall(arrival_day - 1 + delay)
        for delay in (0, settings.late_days)
    )
    lost_until_delivery = (
        on_time_probability * lost_if_on_time + (1 - on_time_probability) * lost_if_late
    )
    expected_lost_units = greatest(
        lost_until_delivery, _expected_shortfall(col("horizon"), units)
    )
    unit_margin = greatest(col("unit_price") - col("usual_cost"), lit(0.0))
    saving = units * (
        col("usual_cost") - net_unit_cost(units).cast("double") - freight_per_unit()
    )
    # Assume FIFO: new units are held until the existing stock is sold, then deplete at a constant rate.
    unit_days = units * (col("left_on_arrival") + units / 2) / col("daily_demand")
    holding_cost = unit_days * col("cost_per_unit_per_month") / _DAYS_PER_MONTH
    cost_columns = landed_cost(units)
    return (
        repartition_by_key(needs.join(offers, "product_id"), *POSITION_KEY)
        .withColumn(
            "order_day", explode(lit([1 + 7 * week for week in range(settings.weeks)]))
        )
        .filter(arrives_in_time)
        .withColumns({"left_on_arrival": remaining_stock, "fitting": max_units})
        .withColumn("units_ordered", explode(quantities))
        .filter((units <= col("fitting")) & (holding_cost < units * col("unit_price")))
        .withColumn("expected_lost_units", expected_lost_units)
        .select(
            *POSITION_KEY,
            "supplier_id",
            date_add(lit(today), "order_day").alias("order_date"),
            date_add(lit(today), arrival_day).alias("arrival_date"),
            units,
            (units + col("left_on_arrival")).alias("stock_on_arrival"),
            *[column.alias(name) for name, column in cost_columns.items()],
            saving.alias("saving"),
            "on_time_chance",
            "expected_lost_units",
            "moq_value",
            (holding_cost + unit_margin * col("expected_lost_units") - saving).alias(
                "cost"
            ),
        )
    )


def _select_cheapest_options(options: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the cheapest option per position and lateness_price."""
    penalized_cost = col("cost") + col("lateness_price") * (1 - col("on_time_chance"))
    sort_key = struct(penalized_cost, "supplier_id", "order_date", "units_ordered")
    return (
        options.groupBy(*POSITION_KEY, "lateness_price")
        .agg(min_by(struct(*columns), sort_key).alias("choice"))
        .select(*POSITION_KEY, "lateness_price", "choice.*")
    )


def select_order_options(options: DataFrame, on_time_target: float) -> DataFrame:
    """Select at most one option per position, meeting supplier minimums and, as far as possible, the on-time target."""
    options = materialized(options)
    penalized_options = options.withColumn(
        "lateness_price", explode(lit(list(LATENESS_PENALTIES)))
    )
    order_key = ["lateness_price", "supplier_id", "order_date"]
    orders_meeting_minimum = materialized(
        _select_cheapest_options(
            penalized_options, "supplier_id", "order_date", "total_cost", "moq_value"
        )
        .groupBy(*order_key)
        .agg((F.sum("total_cost") >= F.max("moq_value")).alias("is_large_enough"))
        .filter("is_large_enough")
    )
    feasible_options = penalized_options.join(
        orders_meeting_minimum, order_key, "left"
    ).filter(col("is_large_enough") | (col("total_cost") >= col("moq_value")))
    best_row = (
        _select_cheapest_options(feasible_options, "on_time_chance")
        .groupBy("lateness_price")
        .agg(least(avg("on_time_chance"), lit(on_time_target)).alias("reached"))
        .orderBy(desc("reached"), "lateness_price")
        .first()
    )
    at_best_penalty = feasible_options.filter(
        col("lateness_price") == (best_row["lateness_price"] if best_row else 0.0)
    )
    return _select_cheapest_options(
        at_best_penalty, *options.drop(*POSITION_KEY, "moq_value", "cost").columns
    ).drop("lateness_price")


def build_coordinated_order_plan(
    tables: Tables, today: date | None = None, settings: PlanSettings = PlanSettings()
) -> DataFrame:
    """Build a plan with one row per position that needs stock, as of `today` (default: the latest snapshot date).

    `saving` is relative to the catalog cost plus default freight. Positions with no feasible option are kept for buyer
    review, with `is_planned` false and their full `expected_lost_units`. `awaits_delivery` flags shortages that end with
    an open order, which may be worth expediting, and `count_age_days` shows which positions are due for a recount.
    """
    today = (
        today or tables.snapshots.agg(F.max("snapshot_date")).first()[0] or date.today()
    )
    wait_days = 7 * settings.weeks + settings.late_days
    needs = compute_replenishment_needs(
        tables, today, wait_days, settings.late_days, settings.margin
    )
    lines = select_order_options(
        build_order_options(needs, get_best_offers(tables, today), today, settings),
        settings.on_time_target,
    )
    position_details = needs.select(
        *POSITION_KEY,
        col("stock").alias("units_on_hand"),
        col("supply").alias("units_available"),
        *["count_age_days", "daily_demand", "awaits_delivery"],
        _expected_shortfall(col("horizon")).alias("lost_without_order"),
    )
    return position_details.join(lines, POSITION_KEY, "left").withColumns(
        {
            "expected_lost_units": coalesce(
                "expected_lost_units", "lost_without_order"
            ),
            "is_planned": col("supplier_id").isNotNull(),
        }
    )


def summarize_order_plan(
    plan: DataFrame, settings: PlanSettings = PlanSettings()
) -> DataFrame:
    """Return a single-row summary of the plan's size, cost, savings and expected service level."""
    on_time_rate = avg("on_time_chance")
    return plan.agg(
        count_if("is_planned").alias("order_lines"),
        count_if(~col("is_planned")).alias("unplanned_positions"),
        sum_money("total_cost").alias("goods_cost"),
        sum_money("shipping_cost").alias("shipping_cost"),
        total("saving").alias("saving"),
        total("expected_lost_units").alias("expected_lost_units"),
        total("lost_without_order").alias("lost_without_orders"),
        on_time_rate.alias("expected_on_time"),
        (on_time_rate >= settings.on_time_target).alias("on_time_target_met"),
    )
