"""Order planning queries: quantities, pricing, arrival dates, order numbering and supplier selection."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs.planning import plan_purchases
from shelfline.jobs.workspace import Workspace
from shelfline.operators import ordering, sourcing
from shelfline.plans.inventory import (
    DAILY_DEMAND_SQL,
    LATEST_SNAPSHOTS_SQL,
    REORDER_SIGNALS_SQL,
)
from shelfline.plans.sql_fragments import HISTORY_DAYS_SQL, build_landed_cost_sql
from shelfline.sources.tables import Tables


def order_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's standard order quantity, raised to the supplier's minimum order quantity if needed."""
    tables = Tables(spark, data_dir)
    return ordering.compute_order_quantities(tables.products, tables.suppliers)


ORDER_QUANTITIES_SQL = """
SELECT product_id, supplier_id, base_demand_daily * supply_days_target AS target_units,
       greatest(target_units, moq_units) AS order_units, target_units < moq_units AS raised_to_minimum
FROM products JOIN suppliers USING (supplier_id)
"""


def price_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed cost of each order request, including volume discount and shipping."""
    tables = Tables(spark, data_dir)
    lines = tables.requests.select(
        "request_id", "product_id", "supplier_id", "units_ordered"
    ).distinct()
    return ordering.price_orders(lines, tables.products, tables.suppliers).select(
        "request_id",
        "volume_discount_applied",
        "unit_cost",
        "total_cost",
        "shipping_cost",
        "total_cost_with_shipping",
    )


_REQUESTED_LINES_SQL = """
SELECT DISTINCT * FROM order_requests JOIN suppliers USING (supplier_id)
JOIN (SELECT product_id, unit_cost, weight_kg FROM products) USING (product_id)
"""

PRICE_ORDERS_SQL = f"""
SELECT request_id, volume_discount_applied, unit_cost, total_cost, shipping_cost, total_cost_with_shipping
FROM ({build_landed_cost_sql(_REQUESTED_LINES_SQL)})
"""


def order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival date of each order request, based on transit time and announced delays."""
    tables = Tables(spark, data_dir)
    lines = tables.requests.select(
        "request_id", "order_date", "supplier_id", "transit_days", "delay_days"
    ).distinct()
    return ordering.add_order_arrivals(lines, tables.suppliers).select(
        "request_id",
        "lead_time_expected",
        "lead_time_actual",
        "arrival_date",
        "on_time",
    )


ORDER_ARRIVALS_SQL = """
SELECT DISTINCT request_id, lead_time_days AS lead_time_expected,
       greatest(1, coalesce(trunc(transit_days)::INT, lead_time_days)) + coalesce(delay_days, 0) AS lead_time_actual,
       order_date + lead_time_actual AS arrival_date, coalesce(delay_days, 0) = 0 AS on_time
FROM order_requests JOIN suppliers USING (supplier_id)
"""


def number_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive purchase order numbers to all order requests, sorted by order date."""
    lines = (
        Tables(spark, data_dir)
        .requests.select("request_id", "order_date", "product_id", "warehouse_id")
        .distinct()
    )
    return ordering.number_orders(lines, ["request_id"]).select(
        "request_id", "order_number", "order_id"
    )


NUMBER_ORDERS_SQL = """
SELECT request_id, row_number() OVER (ORDER BY order_date, product_id, warehouse_id, request_id) AS order_number,
       printf('PO-%05d', order_number) AS order_id
FROM (SELECT DISTINCT * FROM order_requests)
"""


def daily_purchase_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an order line per reorder signal on the latest day and return one consolidated order per supplier."""
    return plan_purchases(Workspace.scratch(spark, data_dir))["purchase_plan"]


_SIGNALLED_LINES_SQL = f"""
SELECT *, greatest(base_demand_daily * supply_days_target, moq_units) AS units_ordered
FROM ({REORDER_SIGNALS_SQL}) JOIN products USING (product_id) JOIN suppliers USING (supplier_id)
WHERE snapshot_date = (SELECT max(snapshot_date) FROM inventory_snapshots)
"""

DAILY_PURCHASE_PLAN_SQL = f"""
SELECT supplier_id, snapshot_date AS plan_date, count(*) AS line_count, sum(units_ordered)::BIGINT AS units,
       sum(total_cost) AS goods_cost, sum(coalesce(shipping_cost, 0)) AS separate_shipping,
       max(coalesce(shipping_cost, 0)) AS merged_shipping, separate_shipping - merged_shipping AS shipping_saved
FROM ({build_landed_cost_sql(_SIGNALLED_LINES_SQL)}) GROUP BY 1, 2
"""


def supplier_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each product's top-scoring supplier by price, reliability and, when stock is low, lead time."""
    tables = Tables(spark, data_dir)
    return sourcing.supplier_selection(
        tables.quotes, tables.suppliers, tables.products, tables.snapshots
    )


SUPPLIER_SELECTION_SQL = f"""
WITH urgent AS (SELECT product_id FROM ({LATEST_SNAPSHOTS_SQL}) WHERE units_on_hand <= reorder_point),
candidates AS (
    SELECT q.*, lead_time_days, reliability_score, q.supplier_id IS DISTINCT FROM p.supplier_id AS is_switch,
           (product_id IN (SELECT product_id FROM urgent))::INT AS urgency
    FROM supplier_quotes q JOIN suppliers USING (supplier_id) JOIN products p USING (product_id)
    WHERE alt_unit_cost IS NOT NULL
), scored AS (
    SELECT *, -0.6 * alt_unit_cost - 0.3 * urgency * lead_time_days + 0.1 * reliability_score AS points FROM candidates
)
SELECT product_id, urgency, supplier_id, alt_unit_cost, points::DOUBLE AS score, is_switch
FROM scored QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY points DESC, supplier_id) = 1
"""


def dynamic_reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly reorder points from each position's trailing demand, alongside the static catalog values."""
    tables = Tables(spark, data_dir)
    return ordering.dynamic_reorder_points(
        tables.positions, tables.products, tables.suppliers, tables.sales
    )


DYNAMIC_REORDER_POINTS_SQL = f"""
WITH days AS ({HISTORY_DAYS_SQL}),
windows AS (
    SELECT review_date, day FROM (SELECT DISTINCT last_day(day) + 1 AS review_date FROM days)
    JOIN days ON day BETWEEN review_date - 30 AND review_date - 1
), recent AS (
    SELECT product_id, warehouse_id, review_date, avg(coalesce(demand, 0)) AS mean_demand,
           stddev_samp(coalesce(demand, 0)) AS std_demand
    FROM (SELECT * FROM stock_positions, windows) LEFT JOIN ({DAILY_DEMAND_SQL}) USING (product_id, warehouse_id, day)
    GROUP BY ALL
)
SELECT recent.*, mean_demand * lead_time_days + 1.65 * std_demand AS dynamic_point, reorder_point_units AS static_point
FROM recent JOIN products USING (product_id) JOIN suppliers USING (supplier_id)
"""
