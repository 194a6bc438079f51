"""Data-quality checks.

Each check returns one row with check_name, observed, status and passed. A metric that cannot be computed is null
and does not meet the check's condition. Failures are reported, never raised. Most checks take an aggregate from
`FactAggregates`, so they share one scan of each table; only the two distinct counts read the raw rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lit,
    month,
    row_number,
    sort_array,
    when,
)

from shelfline.defaults import HISTORY_PERIOD
from shelfline.functions.dates import Period
from shelfline.functions.measures import exact, ratio, total, trend_slope
from shelfline.operators.frames import (
    inner_join_dimension,
    combine_single_row_frames,
    union_by_name,
)
from shelfline.operators.tallies import FactAggregates
from shelfline.operators.trends import aggregate_monthly_revenue
from shelfline.sources.tables import Tables


def _evaluate_check(
    name: str,
    metric_df: DataFrame,
    condition: Column,
    failure_status: str,
    advisory: bool = False,
) -> DataFrame:
    """Evaluate `condition` on a single-value DataFrame and return the check result.

    The condition must reference the value as `observed`. An advisory check always counts as passed.
    """
    condition = coalesce(condition, lit(False))
    return metric_df.toDF("observed").select(
        lit(name).alias("check_name"),
        col("observed").cast("double"),
        when(condition, "PASS").otherwise(failure_status).alias("status"),
        (condition | lit(advisory)).alias("passed"),
    )


def check_non_negative_stock(stock_totals: DataFrame) -> DataFrame:
    """Check that no stock count is negative or null. Reports the number of invalid counts."""
    return _evaluate_check(
        "non_negative_stock",
        stock_totals.select("bad_counts"),
        col("observed") == 0,
        "FAIL",
    )


def check_date_range(
    daily_sales: DataFrame, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Check that all sales fall within the period. Reports the number of out-of-range rows."""
    out_of_range_count = daily_sales.filter(~period.covers("sale_date")).agg(
        total("num_transactions")
    )
    return _evaluate_check(
        "date_range", out_of_range_count, col("observed") == 0, "FAIL"
    )


def check_seasonality(
    daily_sales: DataFrame,
    peak_months: Sequence[int] = (11, 12),
    min_ratio: float = 1.3,
) -> DataFrame:
    """Check for a seasonal peak (advisory). Reports mean peak-month revenue over the mean of all calendar months."""
    revenue_by_month = (
        aggregate_monthly_revenue(daily_sales)
        .groupBy(month("sale_month").alias("month"))
        .agg((F.sum("revenue") * 100).alias("cents"))
    )
    peak_cents = when(col("month").isin(*peak_months), col("cents"))
    peak_ratio = revenue_by_month.agg(
        ratio(F.sum(peak_cents) * count("*"), F.sum("cents") * count(peak_cents))
    )
    return _evaluate_check(
        "seasonality", peak_ratio, col("observed") > min_ratio, "WARN", advisory=True
    )


def check_stockout_rate(
    stock_totals: DataFrame, min_rate: float = 0.02, max_rate: float = 0.20
) -> DataFrame:
    """Check that the stockout rate is within a plausible range. Reports stockouts as a fraction of all snapshots."""
    rate = stock_totals.select(ratio("stockout_days", "snapshot_rows"))
    return _evaluate_check(
        "stockout_rate",
        rate,
        (col("observed") > min_rate) & (col("observed") < max_rate),
        "WARN",
    )


def unreliable_suppliers(
    supplier_totals: DataFrame, suppliers: DataFrame, tolerance: float = 0.15
) -> DataFrame:
    """Find suppliers whose on-time rate differs from their stated reliability by more than the tolerance.

    Orders with a null on_time flag are excluded from the rate.
    """
    on_time_count = col("punctual")
    flagged_count = col("flagged")
    stated_rate = col("reliability_score")
    return (
        inner_join_dimension(
            supplier_totals, suppliers, "supplier_id", "supplier_name", stated_rate
        )
        .filter(
            F.abs(on_time_count - stated_rate * flagged_count)
            > exact(tolerance) * flagged_count
        )
        .select(
            "supplier_id",
            "supplier_name",
            stated_rate,
            ratio(on_time_count, flagged_count).alias("on_time_rate"),
        )
    )


def check_supplier_reliability(
    supplier_totals: DataFrame, suppliers: DataFrame, tolerance: float = 0.15
) -> DataFrame:
    """Check that on-time rates are close to stated reliability. Reports the number of `unreliable_suppliers`."""
    unreliable_count = unreliable_suppliers(supplier_totals, suppliers, tolerance).agg(
        count("*")
    )
    return _evaluate_check(
        "supplier_reliability", unreliable_count, col("observed") == 0, "WARN"
    )


def check_growth_trend(daily_sales: DataFrame) -> DataFrame:
    """Check that revenue is growing. Reports the slope of monthly revenue, treating available months as consecutive."""
    month_index = row_number().over(Window.orderBy("sale_month")) - 1
    slope = (
        aggregate_monthly_revenue(daily_sales)
        .withColumn("step", month_index)
        .agg(trend_slope("step", "revenue"))
    )
    return _evaluate_check("growth_trend", slope, col("observed") > 0, "FAIL")


def check_unique_orders(orders: DataFrame) -> DataFrame:
    """Check that order_id is unique. Reports the number of duplicate rows."""
    duplicate_count = orders.agg(count("*") - count_distinct("order_id"))
    return _evaluate_check(
        "unique_orders", duplicate_count, col("observed") == 0, "FAIL"
    )


def check_sales_coverage(
    sales: DataFrame, products: DataFrame, min_coverage: float = 0.95
) -> DataFrame:
    """Check that nearly all products have sales.

    Reports the number of distinct product IDs sold, including unknown IDs, divided by the catalog size.
    """
    counts = combine_single_row_frames(
        sales.agg(count_distinct("product_id").alias("sold")),
        products.agg(count("*").alias("listed")),
    )
    return _evaluate_check(
        "sales_coverage",
        counts.select(ratio("sold", "listed")),
        col("observed") >= min_coverage,
        "WARN",
    )


def run_checks(
    tables: Tables,
    period: Period = HISTORY_PERIOD,
    tallies: FactAggregates | None = None,
) -> DataFrame:
    """Run all eight checks with their default thresholds. Pass `tallies` to reuse precomputed aggregates."""
    daily_sales, stock_totals, supplier_totals = tallies or FactAggregates.of(tables)
    return union_by_name(
        [
            check_non_negative_stock(stock_totals),
            check_date_range(daily_sales, period),
            check_seasonality(daily_sales),
            check_stockout_rate(stock_totals),
            check_supplier_reliability(supplier_totals, tables.suppliers),
            check_growth_trend(daily_sales),
            check_unique_orders(tables.orders),
            check_sales_coverage(tables.sales, tables.products),
        ]
    )


def validation_report(checks: DataFrame, max_failures: int = 1) -> DataFrame:
    """Summarize check results in one row: the pass count, the names of failed checks and the overall verdict."""
    checks_passed = count_if("passed")
    checks_total = count("*")
    failed_names = sort_array(collect_list(when(~col("passed"), col("check_name"))))
    return checks.agg(
        checks_passed.cast("int").alias("checks_passed"),
        checks_total.cast("int").alias("checks_total"),
        ratio(checks_passed, checks_total).alias("success_rate"),
        array_join(failed_names, ",").alias("issues"),
        when(checks_total - checks_passed <= max_failures, "PASS")
        .otherwise("FAIL")
        .alias("verdict"),
    )
