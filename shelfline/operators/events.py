"""Measure the impact of calendar events on sales and inventory.

An event covers start_date to start_date + duration_days, inclusive. Events may overlap.
`daily_sales` inputs are scanned twice, first to find their date range, so they should be materialized.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    find_in_set,
    floor,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    unix_date,
    when,
)

from shelfline.functions.measures import change_pct, mean, sum_money, ratio, total
from shelfline.operators.day_blocks import aggregate_by_day
from shelfline.operators.frames import inner_join_dimension, union_by_name
from shelfline.operators.inventory import is_stockout, planned_loss, get_stock_counts
from shelfline.operators.sales import daily_units

EVENT_KEY = ["start_date", "event_type"]

# Sentinel category for events that apply to every product.
ALL_CATEGORIES = "ALL"

_BLOCK_DAYS = 16


def parse_event_categories(event_category: Column) -> Column:
    """Split a comma-separated category list into distinct values, without trimming whitespace."""
    return array_distinct(split(event_category, ","))


def _join_events(
    days: DataFrame, events: DataFrame, lookback: int, how: str, source_df: DataFrame
) -> DataFrame:
    """Join each sale_date to the events that cover it or start within `lookback` days after it.

    Both sides are binned into blocks of days, which turns the range join into an equi-join: a date is compared
    only with nearby events. Events are first clipped to the date range of `source_df`, the rows that `days` was
    aggregated from, so an open-ended event costs no more than one that spans the full history.
    """
    start_day = unix_date("start_date").cast("bigint")
    sale_day = unix_date("sale_date")
    first_day = start_day - lookback
    last_day = start_day + greatest("duration_days", lit(-1))
    date_range = source_df.agg(
        array(*[coalesce(agg_fn(sale_day), lit(0)) for agg_fn in (F.min, F.max)])
    ).scalar()
    clipped_bounds = (
        least(greatest(bound, col("span")[0]), col("span")[1])
        for bound in (first_day, last_day)
    )
    blocks = sequence(*[floor(bound / _BLOCK_DAYS) for bound in clipped_bounds])
    binned_events = (
        events.withColumn("span", date_range)
        .withColumn("block", explode(blocks))
        .drop("span")
    )
    join_condition = (floor(sale_day / _BLOCK_DAYS) == col("block")) & sale_day.between(
        first_day, last_day
    )
    return days.join(binned_events, join_condition, how).drop("block")


def _join_events_by_category(
    product_days: DataFrame,
    products: DataFrame,
    events: DataFrame,
    lookback: int,
    source_df: DataFrame,
) -> DataFrame:
    """Apply `_join_events` to rows with a product_id, keeping only events that target the product's category."""
    scope = col("scope")
    with_category = inner_join_dimension(
        product_days, products, "product_id", "category"
    )
    return _join_events(
        with_category,
        events.withColumnRenamed("category", "scope"),
        lookback,
        "inner",
        source_df,
    ).filter((scope == ALL_CATEGORIES) | (find_in_set("category", scope) > 0))


def _mean_during_event(value_col: str) -> Column:
    return mean(when(col("sale_date") >= col("start_date"), col(value_col)))


def _mean_before_event(value_col: str) -> Column:
    return mean(when(col("sale_date") < col("start_date"), col(value_col)))


def event_tagged_revenue(daily_sales: DataFrame, events: DataFrame) -> DataFrame:
    """Left-join daily revenue to the events active on each day. Days without an event get null event columns.

    Overlapping events each repeat the day's full revenue, so summing across events would double count.
    """
    tagged = _join_events(daily_sales, events, 0, "left", daily_sales)
    return tagged.select("sale_date", *EVENT_KEY, "description", "daily_revenue")


def event_impact(
    daily_sales: DataFrame, events: DataFrame, lookback: int = 14
) -> DataFrame:
    """Compare mean daily revenue across all categories during each event with the preceding `lookback` days."""
    return (
        _join_events(daily_sales, events, lookback, "right", daily_sales)
        .groupBy(*EVENT_KEY)
        .agg(
            _mean_during_event("daily_revenue").alias("during_daily_revenue"),
            _mean_before_event("daily_revenue").alias("before_daily_revenue"),
        )
        .withColumn(
            "impact_pct", change_pct("during_daily_revenue", "before_daily_revenue")
        )
    )


def compute_event_product_lift(
    sales: DataFrame, products: DataFrame, events: DataFrame, lookback: int = 14
) -> DataFrame:
    """Compute the ratio of mean daily units during vs. before each event, for targeted products sold in both."""
    return (
        _join_events_by_category(
            daily_units(sales, "product_id"), products, events, lookback, sales
        )
        .groupBy(*EVENT_KEY, "product_id")
        .agg(
            _mean_during_event("units").alias("during_daily_units"),
            _mean_before_event("units").alias("before_daily_units"),
        )
        .dropna(subset=["during_daily_units", "before_daily_units"])
        .withColumn("lift", ratio("during_daily_units", "before_daily_units"))
    )


def event_readiness(
    snapshots: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    events: DataFrame,
    lookback: int = 14,
) -> DataFrame:
    """Compare each targeted product's stock with its forecast on the day before each event that raises demand.

    expected_units is the forecast as of that day: mean daily demand over the preceding `lookback` days, times the
    event's multiplier and length in days. units_short is the shortfall against the forecast, and event_units is
    actual sales. Stock is summed across warehouses; products with no stock count on that day are excluded.
    """
    peak_events = events.filter(col("multiplier") > 1)
    pre_event_dates = peak_events.select(
        date_sub("start_date", 1).alias("snapshot_date")
    )
    stock = get_stock_counts(
        snapshots.join(pre_event_dates, "snapshot_date", "left_semi")
    )
    sales_and_stock = union_by_name(
        [sales, stock.withColumnRenamed("snapshot_date", "sale_date")]
    )
    product_days = aggregate_by_day(
        sales_and_stock,
        ["product_id"],
        "sale_date",
        units_sold=F.sum,
        units_on_hand=F.sum,
    )
    days_since_start = datediff("sale_date", "start_date")
    units_sold = col("units_sold")
    expected_units = (
        total(when(days_since_start < 0, units_sold))
        / lookback
        * col("multiplier")
        * (col("duration_days") + 1)
    )
    return (
        _join_events_by_category(
            product_days, products, peak_events, lookback, sales_and_stock
        )
        .groupBy(*EVENT_KEY, "product_id", "multiplier", "duration_days")
        .agg(
            F.sum(when(days_since_start == -1, col("units_on_hand"))).alias(
                "units_on_hand"
            ),
            expected_units.alias("expected_units"),
            total(when(days_since_start >= 0, units_sold)).alias("event_units"),
        )
        .dropna(subset="units_on_hand")
        .withColumn(
            "units_short",
            greatest(col("expected_units") - col("units_on_hand"), lit(0.0)),
        )
        .drop("multiplier", "duration_days")
    )


def event_losses(
    snapshots: DataFrame, products: DataFrame, events: DataFrame
) -> DataFrame:
    """Count stockout days per event and targeted product, and estimate lost revenue from planned demand.

    Snapshots are not deduplicated, and a day shared by overlapping events counts toward each of them.
    """
    stockouts = snapshots.filter(is_stockout()).withColumnRenamed(
        "snapshot_date", "sale_date"
    )
    product_days = stockouts.groupBy("product_id", "sale_date").count()
    event_stockouts = (
        _join_events_by_category(product_days, products, events, 0, stockouts)
        .groupBy(*EVENT_KEY, "product_id")
        .agg(F.sum("count").alias("stockout_days"))
    )
    priced = inner_join_dimension(
        event_stockouts, products, "product_id", "base_demand_daily", "unit_price"
    )
    return priced.select(*event_stockouts.columns, planned_loss().alias("lost_revenue"))


def event_loss_report(losses: DataFrame, events: DataFrame, k: int = 5) -> DataFrame:
    """Return a single nested row of all `events` in date order, with duration, totals and top `k` worst_cases."""
    totals = (
        union_by_name([events.select(*EVENT_KEY, "duration_days"), losses])
        .groupBy(*EVENT_KEY)
        .agg(
            F.max("duration_days").alias("duration_days"),
            count("product_id").alias("products_affected"),
            total("stockout_days").alias("event_stockout_days"),
            sum_money("lost_revenue").alias("event_lost_revenue"),
        )
    )
    # Filtering on the rank lets each task shuffle only its local top `k` rows per event.
    loss_rank = row_number().over(
        Window.partitionBy(*EVENT_KEY).orderBy(desc("lost_revenue"), "product_id")
    )
    loss_struct = struct("place", "product_id", "stockout_days", "lost_revenue")
    top_losses = (
        losses.withColumn("place", loss_rank)
        .filter(col("place") <= k)
        .groupBy(*EVENT_KEY)
        .agg(sort_array(collect_list(loss_struct)).alias("worst_cases"))
    )
    event_struct = struct(
        *totals.columns, coalesce("worst_cases", array()).alias("worst_cases")
    )
    return totals.join(top_losses, EVENT_KEY, "left").agg(
        sort_array(collect_list(event_struct)).alias("events")
    )


def flatten_event_loss_report(report: DataFrame) -> DataFrame:
    """Flatten the report to one row per worst case. An event with no affected products gets one row with place 0."""
    exploded = report.select(inline("events")).select("*", inline_outer("worst_cases"))
    value_cols = exploded.drop(*EVENT_KEY, "place", "worst_cases").columns
    return exploded.select(
        *EVENT_KEY, coalesce("place", lit(0)).alias("place"), *value_cols
    )
