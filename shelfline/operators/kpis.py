"""Top-level KPIs. Each function returns a single row unless noted otherwise. Input rows are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, struct

from shelfline.defaults import HISTORY_PERIOD
from shelfline.functions.measures import (
    MONEY,
    mean,
    sum_money,
    percent,
    percent_of_rows,
    ratio,
    total,
)
from shelfline.operators.frames import (
    inner_join_dimension,
    combine_single_row_frames,
    union_by_name,
)
from shelfline.operators.inventory import is_stockout, estimate_planned_lost_revenue
from shelfline.operators.quality import validation_report
from shelfline.operators.tallies import FactAggregates
from shelfline.operators.trends import summarize_seasonality, compute_yoy_growth
from shelfline.sources.schemas import BIGINT, DOUBLE, schema
from shelfline.sources.tables import Tables

METRICS_SCHEMA = schema(
    stockout_rate_pct=DOUBLE,
    stockout_days=BIGINT,
    total_revenue=MONEY,
    total_profit=MONEY,
    avg_transaction_revenue=DOUBLE,
    total_orders=BIGINT,
    total_procurement=MONEY,
    avg_order_value=DOUBLE,
    on_time_pct=DOUBLE,
    discount_capture_pct=DOUBLE,
    estimated_lost_revenue=MONEY,
)


def compute_stockout_kpi(snapshots: DataFrame) -> DataFrame:
    """Compute the snapshot count, stockout count and stockout rate."""
    return snapshots.agg(
        count("*").alias("snapshot_rows"),
        count_if(is_stockout()).alias("stockout_days"),
        percent_of_rows(is_stockout()).alias("stockout_rate_pct"),
    )


def compute_financial_kpi(sales: DataFrame) -> DataFrame:
    """Compute total revenue, total profit and average revenue per transaction."""
    return sales.agg(
        sum_money("revenue").alias("total_revenue"),
        sum_money("profit").alias("total_profit"),
        mean("revenue").alias("avg_transaction_revenue"),
    )


def compute_procurement_kpi(orders: DataFrame) -> DataFrame:
    """Compute order count, spend excluding shipping, average order value and size, and on-time and discount rates."""
    return orders.agg(
        count("*").alias("total_orders"),
        sum_money("total_cost").alias("total_procurement"),
        mean("total_cost").alias("avg_order_value"),
        mean("units_ordered").alias("avg_order_size"),
        percent_of_rows("on_time").alias("on_time_pct"),
        percent_of_rows("volume_discount_applied").alias("discount_capture_pct"),
    )


def baseline_metrics(
    snapshots: DataFrame, sales: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the KPIs of the current ordering policy, used as the baseline for measuring improvements."""
    lost_revenue = estimate_planned_lost_revenue(snapshots, products).agg(
        sum_money("planned_loss").alias("estimated_lost_revenue")
    )
    metrics = combine_single_row_frames(
        compute_stockout_kpi(snapshots),
        compute_financial_kpi(sales),
        compute_procurement_kpi(orders),
        lost_revenue,
    )
    return metrics.select(METRICS_SCHEMA.names)


def count_table_rows(tables: Tables) -> DataFrame:
    """Return one row per table in the data directory, with its row count."""
    return union_by_name(
        tables.read(name).agg(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )
        for name in tables.names()
    )


def dataset_summary(
    products: DataFrame, aggregates: FactAggregates, checks: DataFrame
) -> DataFrame:
    """Summarize a dataset's row counts, financial and operational metrics, and data quality results.

    Unlike in `compute_procurement_kpi`, on_time_pct excludes orders whose on_time flag is null.
    """
    summary = combine_single_row_frames(
        products.agg(count("*").alias("product_rows")),
        aggregates.daily.agg(
            total("num_transactions").alias("sales_rows"),
            sum_money("daily_revenue").alias("total_revenue"),
            sum_money("daily_profit").alias("total_profit"),
            ratio(F.sum("daily_revenue"), count("sale_date")).alias(
                "avg_daily_revenue"
            ),
            F.min("sale_date").alias("first_sale_date"),
            F.max("sale_date").alias("last_sale_date"),
        ),
        aggregates.stock.select(
            "snapshot_rows",
            percent("stockout_days", "snapshot_rows").alias("stockout_pct"),
        ),
        aggregates.by_supplier.agg(
            total("order_rows").alias("order_rows"),
            sum_money("spend").alias("procurement_spend"),
            percent(F.sum("punctual"), F.sum("flagged")).alias("on_time_pct"),
            ratio(F.sum("units"), F.sum("sized_rows")).alias("avg_order_units"),
        ),
        validation_report(checks),
    )
    count_columns = ["product_rows", "sales_rows", "snapshot_rows", "order_rows"]
    financial_columns = [
        "total_revenue",
        "total_profit",
        "procurement_spend",
        "avg_daily_revenue",
    ]
    operational_columns = [
        "first_sale_date",
        "last_sale_date",
        "stockout_pct",
        "on_time_pct",
        "avg_order_units",
    ]
    return summary.select(
        *count_columns,
        *financial_columns,
        *operational_columns,
        "checks_passed",
        "success_rate",
        "issues",
        "verdict"
    )


def key_findings(
    daily_revenue: DataFrame,
    category_ranking: DataFrame,
    stockouts: DataFrame,
    products: DataFrame,
    metrics: DataFrame,
    year: int = HISTORY_PERIOD.end.year,
) -> DataFrame:
    """Combine year-over-year growth, seasonality, the top category and the top stockout product with the metrics.

    `daily_revenue` is the daily revenue series, `category_ranking` ranks categories by revenue, and `stockouts`
    holds stockout_days for each product with at least one stockout.
    """
    stockout_days = col("stockout_days")
    return combine_single_row_frames(
        compute_yoy_growth(daily_revenue)
        .filter(col("sale_year") == year)
        .select("growth_pct"),
        summarize_seasonality(daily_revenue).select("peak_low_ratio"),
        category_ranking.filter(col("place") == 1).select(
            col("category").alias("top_category"),
            col("total_revenue").alias("top_category_revenue"),
        ),
        inner_join_dimension(stockouts, products, "product_id").agg(
            count("*").alias("products_with_stockouts"),
            min_by("product_id", struct(-stockout_days, "product_id")).alias(
                "worst_product_id"
            ),
            F.max(stockout_days).alias("worst_stockout_days"),
        ),
        metrics.select(
            "stockout_rate_pct",
            "estimated_lost_revenue",
            "total_procurement",
            "discount_capture_pct",
            "avg_order_value",
            "total_orders",
        ),
    )
