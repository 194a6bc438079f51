"""Accounting queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.defaults import HISTORY_PERIOD
from shelfline.functions.dates import Period
from shelfline.jobs.accounting import close_months
from shelfline.jobs.workspace import Workspace
from shelfline.plans.inventory import STOCK_LEDGER_SQL


def month_end_close(
    spark: SparkSession, data_dir: str, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Return each warehouse's stock movements, open orders, payables and working capital at each month end."""
    return close_months(Workspace.scratch(spark, data_dir), period)["month_end_close"]


MONTH_END_CLOSE_SQL = f"""
WITH days AS (
    SELECT *, coalesce(lag(units_on_hand) OVER (PARTITION BY product_id, warehouse_id ORDER BY ledger_date),
                       opening_units, 0) AS previous
    FROM ({STOCK_LEDGER_SQL}) JOIN stock_positions USING (product_id, warehouse_id) JOIN products USING (product_id)
), stock AS (
    SELECT warehouse_id, last_day(ledger_date) AS month_end,
           sum(previous * unit_cost) FILTER (day(ledger_date) = 1) AS opening_value,
           sum(received_units * unit_cost) AS received_value,
           sum((demand_units - lost_units) * unit_cost) AS issued_value,
           sum(units_on_hand * unit_cost) FILTER (ledger_date = last_day(ledger_date)) AS closing_value
    FROM days GROUP BY 1, 2
), bills AS (
    SELECT warehouse_id, order_date, total_cost, coalesce(arrival_date, DATE '9000-01-01') AS arrives,
           CASE WHEN payment_terms = 'Prepaid' THEN order_date
                WHEN regexp_full_match(payment_terms, 'Net-[0-9]+') THEN arrives + payment_terms[5:]::INT
                ELSE arrives END AS paid
    FROM (SELECT DISTINCT * FROM purchase_orders) LEFT JOIN suppliers USING (supplier_id)
    SEMI JOIN stock_positions USING (product_id, warehouse_id) SEMI JOIN products USING (product_id)
)
SELECT *, closing_value + prepaid - payables AS working_capital
FROM (
    SELECT stock.*, coalesce(sum(total_cost) FILTER (arrives > month_end), 0) AS on_order_value,
           coalesce(sum(total_cost) FILTER (arrives > month_end AND paid <= month_end), 0) AS prepaid,
           coalesce(sum(total_cost) FILTER (arrives <= month_end AND paid > month_end), 0) AS payables
    FROM stock LEFT JOIN bills ON bills.warehouse_id = stock.warehouse_id AND order_date <= month_end GROUP BY ALL
)
"""
