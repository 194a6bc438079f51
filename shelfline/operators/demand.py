"""Demand planning: adjust base demand for season, weekday, growth and events, then allocate it to warehouses."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    product,
    rint,
    struct,
    when,
)

from shelfline.defaults import HISTORY_PERIOD
from shelfline.functions.dates import Period, each_day, month_start
from shelfline.functions.demand_factors import (
    EVENT_DECAY,
    YEARLY_GROWTH,
    decayed_multiplier,
    seasonal_factor,
    trend_factor,
    weekday_factor,
)
from shelfline.functions.measures import change_pct, percent
from shelfline.operators.day_blocks import aggregate_by_day
from shelfline.operators.events import ALL_CATEGORIES, parse_event_categories
from shelfline.operators.frames import (
    left_join_dimension,
    salted_join,
    repartition_by_key,
    union_by_name,
)
from shelfline.operators.ranking import add_row_numbers
from shelfline.operators.sales import (
    SALES_KEY,
    sort_sales_by_date,
    filter_to_period,
    add_sales_financials,
    assign_weighted_segments,
)
from shelfline.sources.schemas import POSITION_KEY, SCHEMAS


def build_category_calendar(
    products: DataFrame, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Return one row per catalog category and plan_date in the period."""
    return (
        products.select("category")
        .distinct()
        .select(period.each_day().alias("plan_date"), "category")
    )


def add_calendar_factors(
    days: DataFrame, period: Period = HISTORY_PERIOD, growth: float = YEARLY_GROWTH
) -> DataFrame:
    """Add the seasonal, weekday and trend factors to rows with a plan_date and a category."""
    return days.withColumns(
        {
            "seasonal_factor": seasonal_factor("plan_date", "category"),
            "weekday_factor": weekday_factor("plan_date"),
            "trend_factor": trend_factor("plan_date", period.start, growth),
        }
    )


def add_event_factors(
    days: DataFrame,
    events: DataFrame,
    period: Period = HISTORY_PERIOD,
    decay: float = EVENT_DECAY,
) -> DataFrame:
    """Add active_events and their combined event_factor to rows with a plan_date and a category.

    Events are pre-aggregated per day (all-category events) and per category and day (targeted events), so each
    row of `days` needs only two lookups regardless of how many events overlap.
    """
    start_offset = period.offset_of("start_date").cast("bigint")
    first_offset = greatest(start_offset, lit(0))
    last_offset = least(start_offset + col("duration_days"), lit(period.days - 1))
    days_since_start = datediff("plan_date", "start_date")
    event_days = (
        events.filter(first_offset <= last_offset)
        .withColumn(
            "plan_date",
            each_day(period.day_at(first_offset), period.day_at(last_offset)),
        )
        .withColumn(
            "effect",
            decayed_multiplier("multiplier", days_since_start, "duration_days", decay),
        )
    )
    targets_all_categories = col("category") == ALL_CATEGORIES
    general_factors = (
        event_days.filter(targets_all_categories)
        .groupBy("plan_date")
        .agg(
            count("*").alias("general_events"),
            product("effect").alias("general_factor"),
        )
    )
    targeted_factors = (
        event_days.filter(~targets_all_categories)
        .withColumn("category", explode(parse_event_categories(col("category"))))
        .groupBy("plan_date", "category")
        .agg(
            count("*").alias("targeted_events"),
            product("effect").alias("targeted_factor"),
        )
    )
    return (
        days.join(general_factors, "plan_date", "left")
        .join(targeted_factors, ["plan_date", "category"], "left")
        .fillna(
            {
                "general_events": 0,
                "targeted_events": 0,
                "general_factor": 1.0,
                "targeted_factor": 1.0,
            }
        )
        .select(
            *days.columns,
            (col("general_events") + col("targeted_events")).alias("active_events"),
            (col("general_factor") * col("targeted_factor")).alias("event_factor"),
        )
    )


def _round_to_units(demand: Column) -> Column:
    # Round to nine decimals first so floating-point error does not affect how exact halves are rounded.
    return greatest(rint(rint(demand * 1e9) / 1e9).cast("bigint"), lit(0))


def _compute_daily_demand(
    products: DataFrame,
    events: DataFrame,
    period: Period,
    adjustment: Column | None = None,
) -> DataFrame:
    catalog = repartition_by_key(
        products, "product_id", rows=products.count() * period.days
    )
    product_days = catalog.withColumn("plan_date", period.each_day())
    demand = (
        col("base_demand_daily")
        * col("seasonal_factor")
        * col("weekday_factor")
        * col("trend_factor")
        * col("event_factor")
    )
    return (
        add_calendar_factors(add_event_factors(product_days, events, period), period)
        .withColumn("raw_demand", demand if adjustment is None else demand * adjustment)
        .select(
            "plan_date",
            "product_id",
            "raw_demand",
            _round_to_units(col("raw_demand")).alias("units"),
        )
    )


def compute_expected_demand(
    products: DataFrame,
    events: DataFrame,
    period: Period = HISTORY_PERIOD,
    adjustment: Column | None = None,
) -> DataFrame:
    """Return planned units per product and day, excluding days with zero units.

    `adjustment` is an extra multiplier for what-if scenarios. It may reference plan_date and any product column.
    """
    return _compute_daily_demand(products, events, period, adjustment).filter(
        col("units") > 0
    )


def build_positions_for_all_warehouses(
    products: DataFrame, weights: Mapping[str, int]
) -> DataFrame:
    """Build a position for every product and warehouse, given a small mapping of warehouse to demand weight."""
    warehouse_structs = [
        struct(lit(warehouse).alias("warehouse_id"), lit(weight).alias("demand_weight"))
        for warehouse, weight in weights.items()
    ]
    null_opening_units = lit(None).cast("bigint").alias("opening_units")
    positions = products.select(
        "product_id", null_opening_units, inline(array(*warehouse_structs))
    )
    return positions.select(SCHEMAS["stock_positions"].names)


def allocate_demand(
    demand: DataFrame, positions: DataFrame, rows: int = 0
) -> DataFrame:
    """Allocate each product's daily units to its warehouses by demand_weight, preserving the total.

    Uses the largest remainder method: each warehouse gets the integer part of its quota, and leftover units go to
    the largest remainders, with ties broken by ascending warehouse_id. The allocation depends on the unit count
    and not the date, so it is computed once per product and demand level. Other columns of `positions` are passed
    through. `rows` is an upper bound on the output row count, used to size partitions.
    """
    weights = positions.filter(col("demand_weight") > 0)
    passthrough_cols = weights.drop("demand_weight").columns
    demand_levels = (
        demand.groupBy("product_id", "units")
        .agg(collect_list("plan_date").alias("dates"))
        .groupBy("product_id")
        .agg(collect_list(struct(col("units").alias("level"), "dates")).alias("levels"))
        .join(
            weights.groupBy("product_id").agg(
                F.sum("demand_weight").alias("total_weight")
            ),
            "product_id",
        )
    )
    quotas = (
        repartition_by_key(
            salted_join(weights, demand_levels, ["product_id"], "warehouse_id"),
            *POSITION_KEY,
        )
        .select(*weights.columns, "total_weight", inline("levels"))
        .select(
            *passthrough_cols,
            "level",
            "dates",
            expr("level * demand_weight div total_weight").alias("whole"),
            expr("level * demand_weight % total_weight").alias("remainder"),
        )
    )
    remainder_order = [desc("remainder"), "warehouse_id"]
    gets_extra_unit = col("claim") <= col("level") - col("handed_out")
    allocations = (
        add_row_numbers(
            quotas,
            "claim",
            remainder_order,
            within=["product_id", "level"],
            handed_out="whole",
        )
        .withColumn("units", col("whole") + gets_extra_unit.cast("int"))
        .filter(col("units") > 0)
    )
    return repartition_by_key(allocations, *POSITION_KEY, rows=rows).select(
        explode("dates").alias("plan_date"), *passthrough_cols, "units"
    )


def build_planned_sales(
    products: DataFrame,
    events: DataFrame,
    positions: DataFrame,
    period: Period = HISTORY_PERIOD,
) -> DataFrame:
    """Convert the per-position demand plan to date-sorted sales rows with catalog prices and customer segments."""
    priced_positions = left_join_dimension(
        positions.select(*POSITION_KEY, "demand_weight"),
        products,
        "product_id",
        "unit_price",
        "unit_cost",
    )
    max_rows = positions.count() * period.days
    plan = allocate_demand(
        compute_expected_demand(products, events, period), priced_positions, max_rows
    )
    sales = sort_sales_by_date(
        plan.withColumnsRenamed({"plan_date": "sale_date", "units": "units_sold"}),
        rows=max_rows,
    )
    segmented = assign_weighted_segments(
        add_sales_financials(sales), SALES_KEY, name="customer_type"
    )
    return segmented.select(SCHEMAS["daily_sales"].names)


def compare_plan_to_actual(
    products: DataFrame,
    events: DataFrame,
    sales: DataFrame,
    period: Period = HISTORY_PERIOD,
) -> DataFrame:
    """Compare planned and actual units per product and month, reporting bias and summed absolute daily error."""
    plan = _compute_daily_demand(products, events, period)
    period_sales = filter_to_period(sales, "sale_date", period).withColumnRenamed(
        "sale_date", "plan_date"
    )
    planned = col("units")
    actual = coalesce("units_sold", lit(0))
    has_demand = col("actual_units") > 0
    return (
        aggregate_by_day(
            union_by_name([plan, period_sales]),
            ["product_id"],
            "plan_date",
            units=F.sum,
            units_sold=F.sum,
        )
        .filter(planned.isNotNull())
        .groupBy("product_id", month_start("plan_date").alias("plan_month"))
        .agg(
            F.sum(planned).alias("planned_units"),
            F.sum(actual).alias("actual_units"),
            F.sum(F.abs(planned - actual)).alias("abs_error_units"),
        )
        .withColumn(
            "bias_pct", when(has_demand, change_pct("planned_units", "actual_units"))
        )
        .withColumn(
            "error_pct", when(has_demand, percent("abs_error_units", "actual_units"))
        )
    )
