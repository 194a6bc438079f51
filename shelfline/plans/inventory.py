"""Inventory queries: reorder alerts, stockouts, ledgers, turnover and warehouse utilization."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.defaults import HISTORY_PERIOD
from shelfline.functions.dates import Period
from shelfline.jobs.planning import look_ahead, plan_transfers
from shelfline.jobs.workspace import Workspace
from shelfline.operators import inventory, ledger
from shelfline.plans.sql_fragments import HISTORY_DAYS_SQL
from shelfline.sources.tables import Tables

LATEST_SNAPSHOTS_SQL = """
SELECT * FROM inventory_snapshots
QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY snapshot_date DESC) = 1
"""

DAILY_DEMAND_SQL = """
SELECT product_id, warehouse_id, sale_date AS day, sum(units_sold)::BIGINT AS demand FROM daily_sales GROUP BY ALL
"""

DAILY_RECEIPTS_SQL = """
SELECT product_id, warehouse_id, arrival_date AS day, sum(units_ordered)::BIGINT AS received
FROM (SELECT DISTINCT * FROM purchase_orders) GROUP BY ALL
"""


def reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock positions whose latest on-hand quantity is below the product's reorder point."""
    tables = Tables(spark, data_dir)
    return inventory.find_reorder_alerts(tables.snapshots, tables.products)


REORDER_ALERTS_SQL = f"""
SELECT product_id, warehouse_id, snapshot_date, product_name, supplier_id, units_on_hand, reorder_point_units,
       reorder_point_units - units_on_hand AS shortage_units
FROM ({LATEST_SNAPSHOTS_SQL}) JOIN products USING (product_id) WHERE units_on_hand < reorder_point_units
"""


def reorder_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots where a stock position is at or below its reorder point with no units on order."""
    return inventory.reorder_signals(Tables(spark, data_dir).snapshots)


REORDER_SIGNALS_SQL = """
SELECT DISTINCT snapshot_date, product_id, warehouse_id, units_on_hand, reorder_point
FROM inventory_snapshots WHERE units_on_hand <= reorder_point AND units_on_order = 0
"""


def stockouts_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank warehouses by stockout rate."""
    return inventory.rank_warehouses_by_stockout_rate(Tables(spark, data_dir).snapshots)


STOCKOUTS_BY_WAREHOUSE_SQL = """
SELECT warehouse_id, count(*) AS total_snapshots, count(*) FILTER (stockout = 1) AS stockout_count,
       100 * stockout_count / total_snapshots AS stockout_pct,
       row_number() OVER (ORDER BY stockout_pct DESC, warehouse_id)::INT AS place
FROM inventory_snapshots GROUP BY warehouse_id
"""


def stockouts_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 catalog products by stockout days, with estimated lost revenue."""
    tables = Tables(spark, data_dir)
    return inventory.stockouts_by_product(
        inventory.stockout_histories(tables.snapshots), tables.products
    )


STOCKOUTS_BY_PRODUCT_SQL = """
SELECT product_id, row_number() OVER (ORDER BY stockout_days DESC, product_id)::INT AS place, product_name, category,
       total_days, stockout_days, 100 * stockout_days / total_days AS stockout_pct, avg_inventory,
       unit_price * base_demand_daily AS daily_revenue_potential,
       daily_revenue_potential * stockout_days AS estimated_lost_revenue
FROM (
    SELECT product_id, count(*) AS total_days, count(*) FILTER (stockout = 1) AS stockout_days,
           avg(units_on_hand) AS avg_inventory
    FROM inventory_snapshots GROUP BY product_id
) JOIN products USING (product_id)
WHERE stockout_days > 0 QUALIFY place <= 20
"""

STOCKOUT_DAYS_SQL = """
SELECT product_id, count(*) AS stockout_days FROM inventory_snapshots WHERE stockout = 1 GROUP BY product_id
"""


def top_stockout_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by stockout days, including products no longer in the catalog."""
    tables = Tables(spark, data_dir)
    return inventory.top_stockout_products(tables.snapshots, tables.products)


TOP_STOCKOUT_PRODUCTS_SQL = f"""
SELECT product_id, row_number() OVER (ORDER BY stockout_days DESC, product_id)::INT AS place, product_name, category,
       stockout_days
FROM ({STOCKOUT_DAYS_SQL}) LEFT JOIN products USING (product_id) QUALIFY place <= 10
"""


def lost_revenue_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue lost to stockouts per product, using both planned and observed demand."""
    tables = Tables(spark, data_dir)
    return inventory.estimate_observed_lost_revenue(
        tables.snapshots, tables.sales, tables.products
    )


LOST_REVENUE_ESTIMATES_SQL = f"""
SELECT product_id, stockout_days, stockout_days * base_demand_daily * unit_price AS planned_loss, avg_units_per_sale,
       stockout_days * avg_units_per_sale * unit_price AS observed_loss
FROM ({STOCKOUT_DAYS_SQL}) JOIN products USING (product_id)
LEFT JOIN (SELECT product_id, avg(units_sold) AS avg_units_per_sale FROM daily_sales GROUP BY 1) USING (product_id)
"""


def lost_revenue_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue lost to stockouts per warehouse."""
    tables = Tables(spark, data_dir)
    return inventory.lost_revenue_by_warehouse(
        tables.snapshots, tables.positions, tables.products
    )


LOST_REVENUE_BY_WAREHOUSE_SQL = """
WITH shares AS (
    SELECT *, demand_weight / sum(demand_weight) OVER (PARTITION BY product_id) AS share
    FROM stock_positions WHERE demand_weight > 0
)
SELECT warehouse_id, count(*) AS stockout_days, sum(base_demand_daily * unit_price) AS planned_loss,
       sum(base_demand_daily * unit_price * coalesce(share, 0)) AS weighted_loss
FROM inventory_snapshots JOIN products USING (product_id) LEFT JOIN shares USING (product_id, warehouse_id)
WHERE stockout = 1 GROUP BY warehouse_id
"""


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive stockout days into intervals and return the duration and demand of each."""
    tables = Tables(spark, data_dir)
    return inventory.stockout_spells(tables.snapshots, tables.sales)


STOCKOUT_SPELLS_SQL = """
WITH outs AS (
    SELECT DISTINCT product_id, warehouse_id, snapshot_date AS day FROM inventory_snapshots WHERE stockout = 1
),
starts AS (SELECT * FROM outs EXCEPT SELECT product_id, warehouse_id, day + 1 FROM outs),
ends AS (SELECT * FROM outs EXCEPT SELECT product_id, warehouse_id, day - 1 FROM outs),
spells AS (
    SELECT product_id, warehouse_id, starts.day AS spell_start, min(ends.day) AS spell_end
    FROM starts JOIN ends USING (product_id, warehouse_id) WHERE ends.day >= starts.day GROUP BY ALL
)
SELECT spells.*, (spell_end - spell_start + 1)::INT AS spell_days,
       coalesce(sum(units_sold), 0)::BIGINT AS demand_units, coalesce(sum(revenue), 0) AS demand_revenue
FROM spells LEFT JOIN daily_sales s ON s.product_id = spells.product_id AND s.warehouse_id = spells.warehouse_id
    AND sale_date BETWEEN spell_start AND spell_end
GROUP BY ALL
"""


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return working capital and inventory turnover per product and year."""
    tables = Tables(spark, data_dir)
    return inventory.compute_inventory_turnover(
        tables.snapshots, tables.sales, tables.products
    )


INVENTORY_TURNOVER_SQL = """
WITH stock AS (
    SELECT product_id, year(snapshot_date)::INT AS stock_year,
           sum(units_on_hand) / count(DISTINCT snapshot_date) AS avg_stock_units
    FROM (SELECT DISTINCT * FROM inventory_snapshots) WHERE units_on_hand IS NOT NULL GROUP BY 1, 2
), sold AS (SELECT product_id, year(sale_date) AS stock_year, sum(cost_of_goods) AS cost FROM daily_sales GROUP BY 1, 2)
SELECT product_id, stock_year, avg_stock_units, avg_stock_units * unit_cost AS working_capital,
       coalesce(cost, 0) AS cost_of_goods,
       CASE WHEN working_capital > 0 THEN cost_of_goods / working_capital END AS turnover
FROM stock JOIN products USING (product_id) LEFT JOIN sold USING (product_id, stock_year)
"""


def warehouse_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily capacity utilization per warehouse, by units, value and weight."""
    tables = Tables(spark, data_dir)
    return inventory.warehouse_utilization(
        tables.snapshots, tables.products, tables.warehouses
    )


WAREHOUSE_UTILIZATION_SQL = """
WITH stock AS (
    SELECT warehouse_id, snapshot_date, sum(held)::BIGINT AS units, sum(held * coalesce(unit_cost, 0)) AS stock_value,
           sum(held * coalesce(weight_kg, 0)) AS stock_weight_kg
    FROM (SELECT DISTINCT *, greatest(coalesce(units_on_hand, 0), 0) AS held FROM inventory_snapshots)
    LEFT JOIN products USING (product_id) GROUP BY 1, 2
)
SELECT stock.*, 100 * units / nullif(max_units, 0) AS utilization_pct,
       100 * units > utilization_target_pct * max_units AS above_target,
       units > max_units OR stock_value > max_value_usd OR coalesce(stock_weight_kg > max_weight_kg, false)
           AS over_capacity
FROM stock JOIN warehouses USING (warehouse_id)
"""


def stock_ledger(
    spark: SparkSession, data_dir: str, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Reconstruct each stock position's daily balance from opening stock, receipts and demand."""
    tables = Tables(spark, data_dir)
    return ledger.stock_ledger(tables.positions, tables.orders, tables.sales, period)


def _ledger_sql(receipts_sql: str) -> str:
    """Build a recursive query for each stock position's daily balance, given a daily receipts subquery."""
    return f"""
    WITH RECURSIVE flows AS MATERIALIZED (
        SELECT product_id, warehouse_id, day, coalesce(received, 0) AS received, coalesce(demand, 0) AS demand
        FROM (SELECT * FROM stock_positions, ({HISTORY_DAYS_SQL}))
        LEFT JOIN ({receipts_sql}) USING (product_id, warehouse_id, day)
        LEFT JOIN ({DAILY_DEMAND_SQL}) USING (product_id, warehouse_id, day)
    ), ledger(ledger_date, product_id, warehouse_id, received_units, demand_units, units_on_hand, lost_units) AS (
        SELECT DATE '2022-12-31', product_id, warehouse_id, 0::BIGINT, 0::BIGINT, coalesce(opening_units, 0), 0::BIGINT
        FROM stock_positions
        UNION ALL
        SELECT day, product_id, warehouse_id, received, demand, greatest(units_on_hand + received - demand, 0),
               greatest(demand - units_on_hand - received, 0)
        FROM ledger JOIN flows USING (product_id, warehouse_id) WHERE day = ledger_date + 1
    )
    SELECT *, (units_on_hand = 0)::INT AS stockout FROM ledger WHERE ledger_date >= DATE '2023-01-01'
    """


STOCK_LEDGER_SQL = _ledger_sql(DAILY_RECEIPTS_SQL)


def unmet_demand(
    spark: SparkSession, data_dir: str, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Return served units, lost units and fill rate per stock position, based on receipts and demand."""
    tables = Tables(spark, data_dir)
    return ledger.unmet_demand(tables.positions, tables.orders, tables.sales, period)


UNMET_DEMAND_SQL = f"""
SELECT product_id, warehouse_id, sum(l.demand_units)::BIGINT AS demand_units,
       sum(l.demand_units - l.lost_units)::BIGINT AS served_units, sum(l.lost_units)::BIGINT AS lost_units,
       count(*) FILTER (l.lost_units > 0) AS shortfall_days,
       CASE WHEN sum(l.demand_units) > 0 THEN served_units / sum(l.demand_units) END AS fill_rate
FROM ({STOCK_LEDGER_SQL}) l GROUP BY 1, 2
"""


def late_delivery_losses(
    spark: SparkSession, data_dir: str, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Return the lost sales per product that on-time deliveries would have prevented."""
    tables = Tables(spark, data_dir)
    return ledger.late_delivery_losses(
        tables.positions, tables.orders, tables.sales, tables.products, period
    )


_PUNCTUAL_RECEIPTS_SQL = """
SELECT product_id, warehouse_id, least(arrival_date, order_date + lead_time_expected) AS day,
       sum(units_ordered)::BIGINT AS received
FROM (SELECT DISTINCT * FROM purchase_orders) WHERE arrival_date IS NOT NULL GROUP BY ALL
"""

LATE_DELIVERY_LOSSES_SQL = f"""
SELECT product_id, sum(actual.lost_units)::BIGINT AS lost_units,
       sum(actual.lost_units - punctual.lost_units)::BIGINT AS avoidable_units,
       avoidable_units * unit_price AS avoidable_revenue
FROM ({STOCK_LEDGER_SQL}) actual
JOIN ({_ledger_sql(_PUNCTUAL_RECEIPTS_SQL)}) punctual USING (product_id, warehouse_id, ledger_date)
JOIN products USING (product_id)
GROUP BY product_id, unit_price
"""


def open_order_position(
    spark: SparkSession, data_dir: str, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Return the end-of-day count, units and value of open orders per stock position."""
    return ledger.compute_open_order_position(Tables(spark, data_dir).orders, period)


OPEN_ORDER_POSITION_SQL = f"""
SELECT day AS position_date, d.product_id, d.warehouse_id, count(order_id) AS open_orders,
       coalesce(sum(units_ordered), 0)::BIGINT AS units_on_order, coalesce(sum(total_cost), 0) AS value_on_order
FROM (SELECT * FROM (SELECT DISTINCT product_id, warehouse_id FROM purchase_orders), ({HISTORY_DAYS_SQL})) d
LEFT JOIN (SELECT DISTINCT * FROM purchase_orders) o ON o.product_id = d.product_id AND o.warehouse_id = d.warehouse_id
    AND order_date <= day AND day < coalesce(arrival_date, DATE '9999-12-31')
GROUP BY ALL
"""


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory counts that do not reconcile with the previous day's count, receipts and sales."""
    tables = Tables(spark, data_dir)
    return ledger.stock_reconciliation(tables.snapshots, tables.orders, tables.sales)


STOCK_RECONCILIATION_SQL = f"""
WITH counts AS (
    SELECT DISTINCT product_id, warehouse_id, snapshot_date AS day, units_on_hand
    FROM inventory_snapshots WHERE units_on_hand IS NOT NULL
)
SELECT day AS snapshot_date, product_id, warehouse_id,
       greatest(previous + coalesce(received, 0) - coalesce(demand, 0), 0) AS expected_units,
       units_on_hand AS counted_units, counted_units - expected_units AS variance_units
FROM counts
JOIN (SELECT product_id, warehouse_id, day + 1 AS day, units_on_hand AS previous FROM counts)
    USING (product_id, warehouse_id, day)
LEFT JOIN ({DAILY_RECEIPTS_SQL}) USING (product_id, warehouse_id, day)
LEFT JOIN ({DAILY_DEMAND_SQL}) USING (product_id, warehouse_id, day)
WHERE variance_units <> 0
"""


def excess_stock_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the excess, shortage and rebalancing transfers per stock position as of the latest snapshot date."""
    return plan_transfers(Workspace.scratch(spark, data_dir))["stock_transfers"]


EXCESS_STOCK_TRANSFERS_SQL = """
WITH newest AS (SELECT max(snapshot_date) AS today FROM inventory_snapshots),
imbalances AS (
    SELECT product_id, warehouse_id, handling_cost_per_unit, greatest(units_on_hand, 0) AS stock_units,
           greatest(0, reorder_point, ceil(coalesce(demand, 0) * supply_days_target / 30)::BIGINT) AS kept,
           greatest(stock_units - kept, 0) AS excess_units,
           greatest(reorder_point - stock_units - units_on_order, 0) AS short_units
    FROM (SELECT DISTINCT * FROM inventory_snapshots, newest WHERE snapshot_date = today AND units_on_hand IS NOT NULL)
    JOIN products USING (product_id) JOIN warehouses USING (warehouse_id)
    LEFT JOIN (
        SELECT product_id, warehouse_id, sum(units_sold) AS demand FROM daily_sales, newest
        WHERE today - sale_date BETWEEN 0 AND 29 GROUP BY ALL
    ) USING (product_id, warehouse_id)
)
SELECT product_id, warehouse_id, stock_units, excess_units, short_units,
       greatest(0, excess_units + least(0, sum(short_units) OVER everywhere - sum(excess_units) OVER senders))::BIGINT
           AS units_out,
       greatest(0, short_units + least(0, sum(excess_units) OVER everywhere - sum(short_units) OVER receivers))::BIGINT
           AS units_in
FROM imbalances
WINDOW everywhere AS (PARTITION BY product_id),
       senders AS (PARTITION BY product_id ORDER BY handling_cost_per_unit, warehouse_id),
       receivers AS (PARTITION BY product_id ORDER BY short_units DESC, warehouse_id)
"""


def runout_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each position's stockout date, urgency and recommended supplier for 30 days after the latest snapshot."""
    return look_ahead(Workspace.scratch(spark, data_dir))["runout_outlook"]


RUNOUT_OUTLOOK_SQL = """
WITH newest AS (SELECT max(snapshot_date) AS today FROM inventory_snapshots),
open_orders AS (
    SELECT DISTINCT *, greatest(order_date + lead_time_expected, today + 1) AS due FROM purchase_orders, newest
    WHERE order_date <= today AND coalesce(arrival_date > today, true)
), positions AS (
    SELECT product_id, warehouse_id, today, supplier_id AS usual, greatest(units_on_hand, 0) AS stock_units,
           (SELECT greatest(coalesce(sum(units_sold), 0), 0) FROM daily_sales AS s
            WHERE s.product_id = c.product_id AND s.warehouse_id = c.warehouse_id
              AND today - sale_date BETWEEN 0 AND 29) AS sold,
           (SELECT coalesce(sum(units_ordered), 0)::BIGINT FROM open_orders AS o
            WHERE o.product_id = c.product_id AND o.warehouse_id = c.warehouse_id) AS open_units
    FROM (SELECT DISTINCT * FROM inventory_snapshots, newest WHERE snapshot_date = today) AS c
    JOIN products USING (product_id) WHERE units_on_hand IS NOT NULL
), short_days AS (
    SELECT p.product_id, p.warehouse_id, p.today + n::INT AS day
    FROM positions AS p CROSS JOIN range(1, 31) AS days(n)
    LEFT JOIN open_orders AS o
        ON o.product_id = p.product_id AND o.warehouse_id = p.warehouse_id AND due <= p.today + n::INT
    GROUP BY p.product_id, p.warehouse_id, p.today, n, sold, stock_units
    HAVING n * sold > 30 * (stock_units + coalesce(sum(units_ordered), 0))
), runouts AS (SELECT product_id, warehouse_id, min(day) AS runout_date FROM short_days GROUP BY ALL),
timely AS (
    SELECT product_id, warehouse_id, bool_or(supplier_id = usual) AS usual_in_time,
           first(supplier_id ORDER BY alt_unit_cost, supplier_id) FILTER (alt_unit_cost IS NOT NULL) AS rival
    FROM positions JOIN runouts USING (product_id, warehouse_id)
    JOIN suppliers ON today + greatest(1, lead_time_days) <= runout_date
    LEFT JOIN supplier_quotes USING (product_id, supplier_id) GROUP BY ALL
)
SELECT product_id, warehouse_id, stock_units, sold / 30 AS daily_demand, open_units, runout_date,
       CASE WHEN runout_date IS NULL THEN 'none' WHEN usual_in_time THEN 'order'
            WHEN rival IS NOT NULL THEN 'switch' ELSE 'critical' END AS urgency,
       CASE WHEN usual_in_time THEN usual ELSE rival END AS supplier_id
FROM positions LEFT JOIN runouts USING (product_id, warehouse_id) LEFT JOIN timely USING (product_id, warehouse_id)
"""
