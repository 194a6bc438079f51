"""Dataset-level KPI, summary and data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs import reporting
from shelfline.jobs.workspace import Workspace
from shelfline.operators import kpis, quality
from shelfline.operators.tallies import FactAggregates
from shelfline.plans.inventory import LOST_REVENUE_ESTIMATES_SQL
from shelfline.plans.sales import (
    CATEGORY_REVENUE_SQL,
    MONTHLY_REVENUE_SQL,
    SEASONALITY_SUMMARY_SQL,
    YOY_GROWTH_SQL,
)
from shelfline.sources.schemas import SCHEMAS
from shelfline.sources.tables import Tables


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each table in the data directory."""
    return kpis.count_table_rows(Tables(spark, data_dir))


TABLE_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in SCHEMAS
)


def stockout_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of inventory snapshots that are stockouts."""
    return kpis.compute_stockout_kpi(Tables(spark, data_dir).snapshots)


STOCKOUT_KPI_SQL = """
SELECT count(*) AS snapshot_rows, count(*) FILTER (stockout = 1) AS stockout_days,
       100 * stockout_days / nullif(snapshot_rows, 0) AS stockout_rate_pct
FROM inventory_snapshots
"""


def financial_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, total profit and average revenue per transaction."""
    return kpis.compute_financial_kpi(Tables(spark, data_dir).sales)


FINANCIAL_KPI_SQL = """
SELECT coalesce(sum(revenue), 0) AS total_revenue, coalesce(sum(profit), 0) AS total_profit,
       avg(revenue) AS avg_transaction_revenue
FROM daily_sales
"""


def procurement_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, total spend, average order value and size, on-time rate and discount capture rate."""
    return kpis.compute_procurement_kpi(Tables(spark, data_dir).orders)


PROCUREMENT_KPI_SQL = """
SELECT count(*) AS total_orders, coalesce(sum(total_cost), 0) AS total_procurement, avg(total_cost) AS avg_order_value,
       avg(units_ordered) AS avg_order_size, 100 * avg((on_time IS TRUE)::INT) AS on_time_pct,
       100 * avg(volume_discount_applied::INT) AS discount_capture_pct
FROM purchase_orders
"""


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the baseline inventory, sales and procurement metrics, then read back and return the saved record."""
    workspace = Workspace.scratch(spark, data_dir)
    reporting.record_metrics(workspace)
    return reporting.load_saved_metrics(workspace)


BASELINE_METRICS_SQL = f"""
SELECT stockout_rate_pct, stockout_days, f.*, p.* EXCLUDE (avg_order_size),
       (SELECT coalesce(sum(planned_loss), 0) FROM ({LOST_REVENUE_ESTIMATES_SQL})) AS estimated_lost_revenue
FROM ({STOCKOUT_KPI_SQL}), ({FINANCIAL_KPI_SQL}) f, ({PROCUREMENT_KPI_SQL}) p
"""


def data_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validation reports and return the result of each of the eight data quality checks."""
    return reporting.validate(Workspace.scratch(spark, data_dir))["checks"]


DATA_VALIDATION_SQL = f"""
WITH months AS (SELECT *, row_number() OVER (ORDER BY sale_month) AS step FROM ({MONTHLY_REVENUE_SQL})),
checks(check_name, on_miss, observed, holds) AS (
    SELECT 'non_negative_stock', 'FAIL', count(*) AS x, x = 0
        FROM inventory_snapshots WHERE units_on_hand < 0 OR units_on_hand IS NULL
    UNION ALL SELECT 'date_range', 'FAIL', count(*) AS x, x = 0
        FROM daily_sales WHERE year(sale_date) NOT IN (2023, 2024)
    UNION ALL SELECT 'seasonality', 'WARN', avg(pooled) FILTER (m >= 11) / nullif(avg(pooled), 0) AS x, x > 1.3
        FROM (SELECT month(sale_month) AS m, sum(revenue) AS pooled FROM months GROUP BY 1)
    UNION ALL SELECT 'stockout_rate', 'WARN', avg((stockout IS NOT DISTINCT FROM 1)::INT) AS x, x > 0.02 AND x < 0.2
        FROM inventory_snapshots
    UNION ALL SELECT 'supplier_reliability', 'WARN', count(*) AS x, x = 0
        FROM suppliers JOIN (SELECT supplier_id, avg(on_time::INT) AS rate FROM purchase_orders GROUP BY 1)
            USING (supplier_id)
        WHERE round(abs(rate - reliability_score), 12) > 0.15
    UNION ALL SELECT 'growth_trend', 'FAIL', CASE WHEN count(*) > 1 THEN regr_slope(revenue, step) END AS x, x > 0
        FROM months
    UNION ALL SELECT 'unique_orders', 'FAIL', count(*) - count(DISTINCT order_id) AS x, x = 0 FROM purchase_orders
    UNION ALL SELECT 'sales_coverage', 'WARN', sold / nullif(listed, 0) AS x, x >= 0.95
        FROM (SELECT count(DISTINCT product_id) AS sold, (SELECT count(*) FROM products) AS listed FROM daily_sales)
)
SELECT check_name, observed::DOUBLE AS observed, CASE WHEN holds THEN 'PASS' ELSE on_miss END AS status,
       holds IS TRUE OR check_name = 'seasonality' AS passed
FROM checks
"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of row counts, financial and operational KPIs, and the overall validation result."""
    tables = Tables(spark, data_dir)
    aggregates = FactAggregates.of(tables)
    return kpis.dataset_summary(
        tables.products, aggregates, quality.run_checks(tables, tallies=aggregates)
    )


DATASET_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM products) AS product_rows, sales_rows, snapshot_rows, total_orders AS order_rows,
       total_revenue, total_profit, total_procurement AS procurement_spend,
       total_revenue / nullif(days, 0) AS avg_daily_revenue, first_sale_date, last_sale_date,
       stockout_rate_pct AS stockout_pct, (SELECT 100 * avg(on_time::INT) FROM purchase_orders) AS on_time_pct,
       avg_order_size AS avg_order_units, checks_passed, checks_passed / 8 AS success_rate, issues,
       CASE WHEN checks_passed >= 7 THEN 'PASS' ELSE 'FAIL' END AS verdict
FROM ({STOCKOUT_KPI_SQL}), ({FINANCIAL_KPI_SQL}), ({PROCUREMENT_KPI_SQL}),
    (SELECT count(*) AS sales_rows, count(DISTINCT sale_date) AS days, min(sale_date) AS first_sale_date,
            max(sale_date) AS last_sale_date FROM daily_sales),
    (SELECT count(*) FILTER (passed)::INT AS checks_passed,
            coalesce(string_agg(check_name, ',' ORDER BY check_name) FILTER (NOT passed), '') AS issues
     FROM ({DATA_VALIDATION_SQL}))
"""


def exploration_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploratory analysis tables and return their key findings as a single row."""
    workspace = Workspace.scratch(spark, data_dir)
    reporting.record_metrics(workspace, top=0)
    return reporting.explore(workspace)["key_findings"]


EXPLORATION_FINDINGS_SQL = f"""
SELECT (SELECT growth_pct FROM ({YOY_GROWTH_SQL}) WHERE sale_year = 2024) AS growth_pct, peak_low_ratio, best.*,
       worst.*, stockout_rate_pct, estimated_lost_revenue, total_procurement, discount_capture_pct, avg_order_value,
       total_orders
FROM ({SEASONALITY_SUMMARY_SQL}), ({BASELINE_METRICS_SQL}),
    (SELECT first(category ORDER BY place) AS top_category, max(total_revenue) AS top_category_revenue
     FROM ({CATEGORY_REVENUE_SQL})) best,
    (SELECT count(*) AS products_with_stockouts,
            first(product_id ORDER BY stockout_days DESC, product_id) AS worst_product_id,
            max(stockout_days) AS worst_stockout_days
     FROM ({LOST_REVENUE_ESTIMATES_SQL})) worst
"""
