"""Queries that run a streaming job over all files in a data directory and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs.workspace import Workspace
from shelfline.plans.inventory import LATEST_SNAPSHOTS_SQL
from shelfline.plans.transfers import JUDGED_LINES_SQL
from shelfline.streaming import orders, sales, stock


def stream_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an ingestion audit per sales file, with skipped, accepted, rejected and late line counts."""
    return sales.ingest_sales(Workspace.scratch(spark, data_dir))["file_audit"]


STREAM_SALES_INGEST_SQL = f"""
SELECT file_name, count(*) FILTER (status = 'skipped') AS skipped_lines,
       count(*) FILTER (status = 'ok') AS accepted_lines,
       count(*) FILTER (status LIKE 'bad%') AS rejected_lines,
       count(*) FILTER (sale_date + 1 < make_timestamp(epoch_us(received_at))::DATE) AS late_lines,
       coalesce(sum(revenue), 0) AS revenue
FROM ({JUDGED_LINES_SQL}) GROUP BY file_name
"""


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and profit per category."""
    return sales.track_category_revenue(Workspace.scratch(spark, data_dir))[
        "category_revenue"
    ]


STREAM_CATEGORY_REVENUE_SQL = """
SELECT sale_date, category, count(*) AS num_transactions, sum(units_sold)::BIGINT AS units, sum(revenue) AS revenue,
       coalesce(sum(profit), 0) AS profit
FROM daily_sales LEFT JOIN products USING (product_id) GROUP BY 1, 2
"""


def stream_rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand per product over four-week sliding windows with a one-week slide."""
    return sales.track_rolling_demand(Workspace.scratch(spark, data_dir))[
        "rolling_demand"
    ]


STREAM_ROLLING_DEMAND_SQL = """
SELECT product_id, window_start, sum(units_sold)::BIGINT AS units, sum(revenue) AS revenue, count(*) AS num_transactions
FROM (SELECT *, date_trunc('week', sale_date)::DATE - unnest([0, 7, 14, 21]) AS window_start FROM daily_sales)
GROUP BY 1, 2
"""


def stream_current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stock level and reorder alert for each product and warehouse."""
    return stock.track_current_stock(Workspace.scratch(spark, data_dir))[
        "current_stock"
    ]


STREAM_CURRENT_STOCK_SQL = f"""
SELECT product_id, warehouse_id, snapshot_date, units_on_hand, units_on_order,
       (units_on_hand < reorder_point_units) IS TRUE AS alert,
       CASE WHEN alert THEN reorder_point_units - units_on_hand ELSE 0 END AS shortage_units
FROM ({LATEST_SNAPSHOTS_SQL}) LEFT JOIN products USING (product_id)
"""


def stream_demand_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand recorded for each product and warehouse on days that ended in a stockout."""
    return stock.track_demand_at_risk(Workspace.scratch(spark, data_dir))[
        "demand_at_risk"
    ]


STREAM_DEMAND_AT_RISK_SQL = """
SELECT sale_date, product_id, warehouse_id, count(*) AS sales_rows, sum(units_sold)::BIGINT AS units_at_risk,
       sum(revenue) AS revenue_at_risk
FROM daily_sales
SEMI JOIN (SELECT *, snapshot_date AS sale_date FROM inventory_snapshots WHERE stockout = 1)
    USING (sale_date, product_id, warehouse_id)
GROUP BY ALL
"""


def stream_order_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders and return spend and potential shipping consolidation savings per supplier and day."""
    return orders.take_in_orders(Workspace.scratch(spark, data_dir))["supplier_days"]


STREAM_ORDER_INTAKE_SQL = """
SELECT order_date, supplier_id, count(*) AS num_orders, count(*) FILTER (volume_discount_applied) AS discounted_orders,
       sum(total_cost) AS spend, coalesce(sum(shipping_cost) - max(shipping_cost), 0) AS wasted_shipping
FROM (SELECT DISTINCT * FROM purchase_orders) GROUP BY 1, 2
"""
