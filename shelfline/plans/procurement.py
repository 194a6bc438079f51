"""Purchase order history queries: spend, supplier performance and missed savings."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import procurement, sourcing
from shelfline.sources.tables import Tables


def monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, units, spend and the share of discounted orders per month."""
    return procurement.aggregate_monthly_orders(Tables(spark, data_dir).orders)


MONTHLY_ORDERS_SQL = """
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS num_orders,
       sum(units_ordered)::BIGINT AS total_units, sum(o.total_cost) AS total_cost,
       avg(o.total_cost) AS avg_order_value, 100 * avg(volume_discount_applied::INT) AS discount_pct
FROM purchase_orders o GROUP BY 1
"""


def cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend split into goods and shipping, with a rough estimate of volume discount savings."""
    return procurement.compute_cost_breakdown(Tables(spark, data_dir).orders)


COST_BREAKDOWN_SQL = """
SELECT coalesce(sum(total_cost), 0) AS goods_cost, coalesce(sum(shipping_cost), 0) AS shipping_cost,
       coalesce(sum(total_cost_with_shipping), 0) AS landed_cost,
       count(*) FILTER (volume_discount_applied) AS discounted_orders,
       100 * avg(volume_discount_applied::INT) AS discounted_pct,
       coalesce(discounted_orders * avg(total_cost) * 0.05, 0) AS estimated_savings
FROM purchase_orders
"""


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's spend, lead times and on-time rate alongside its stated lead time and reliability."""
    tables = Tables(spark, data_dir)
    return procurement.build_supplier_scorecard(tables.orders, tables.suppliers)


SUPPLIER_SCORECARD_SQL = """
SELECT supplier_id, supplier_name, lead_time_days, s.reliability_score::DOUBLE AS reliability_score,
       count(*) AS num_orders, sum(total_cost) AS total_spend, avg(lead_time_actual) AS avg_actual_lead_time,
       avg(lead_time_expected) AS avg_expected_lead_time, avg(shipping_cost) AS avg_shipping_cost,
       100 * avg((on_time IS TRUE)::INT) AS on_time_pct, 100 * avg(volume_discount_applied::INT) AS discount_pct,
       on_time_pct - 100 * s.reliability_score AS gap_points, abs(round(gap_points, 9)) > 5 AS has_gap
FROM purchase_orders JOIN suppliers s USING (supplier_id)
GROUP BY supplier_id, supplier_name, lead_time_days, s.reliability_score
"""


def reliability_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suppliers whose on-time rate differs from their stated reliability by more than 5 percentage points."""
    return procurement.reliability_gaps(supplier_scorecard(spark, data_dir))


RELIABILITY_GAPS_SQL = f"""
SELECT supplier_id, supplier_name, reliability_score, on_time_pct, gap_points
FROM ({SUPPLIER_SCORECARD_SQL}) WHERE has_gap
"""


def lead_time_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead time mean, variance and error metrics per supplier and quarter."""
    return procurement.compute_lead_time_accuracy(Tables(spark, data_dir).orders)


LEAD_TIME_ACCURACY_SQL = """
SELECT supplier_id, date_trunc('quarter', order_date)::DATE AS order_quarter, count(*) AS deliveries,
       avg(lead_time_actual) AS mean_lead_days, var_samp(lead_time_actual) AS lead_variance,
       avg(miss) AS mean_error_days, avg(abs(miss)) AS mean_abs_error_days, max(miss) AS worst_error_days
FROM (SELECT DISTINCT *, lead_time_actual - lead_time_expected AS miss FROM purchase_orders)
WHERE lead_time_actual IS NOT NULL GROUP BY 1, 2
"""


def supplier_unit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit cost per supplier and category, with a price index relative to catalog cost."""
    tables = Tables(spark, data_dir)
    return procurement.supplier_unit_costs(tables.orders, tables.products)


SUPPLIER_UNIT_COSTS_SQL = """
SELECT o.supplier_id, category, sum(units_ordered)::BIGINT AS units, sum(total_cost) AS spend,
       spend / nullif(units, 0) AS cost_per_unit,
       100 * spend / nullif(sum(units_ordered * p.unit_cost), 0) AS price_index_pct
FROM (SELECT DISTINCT * FROM purchase_orders) o JOIN products p USING (product_id) GROUP BY 1, 2
"""


def discount_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders just below the volume discount threshold, with their potential savings."""
    tables = Tables(spark, data_dir)
    near_misses = procurement.find_discount_near_misses(tables.orders, tables.suppliers)
    return near_misses.withColumn(
        "potential_savings", near_misses["potential_savings"].cast("double")
    )


DISCOUNT_NEAR_MISSES_SQL = """
SELECT order_id, product_id, supplier_id, units_ordered, total_cost, volume_discount_threshold_units AS threshold,
       units_ordered / threshold AS threshold_ratio, threshold - units_ordered AS units_to_threshold,
       (total_cost::DECIMAL(38, 2) * volume_discount_pct)::DOUBLE AS potential_savings
FROM purchase_orders JOIN suppliers USING (supplier_id)
WHERE NOT volume_discount_applied AND 10 * units_ordered >= 8 * threshold AND units_ordered < threshold
"""


def near_miss_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of near-miss orders, binned by percentage of the discount threshold reached."""
    return procurement.build_near_miss_histogram(discount_near_misses(spark, data_dir))


NEAR_MISS_HISTOGRAM_SQL = f"""
SELECT from_pct::INT AS from_pct, count(order_id) AS order_count
FROM range(80, 100) bins(from_pct)
LEFT JOIN ({DISCOUNT_NEAR_MISSES_SQL})
    ON from_pct * threshold <= 100 * units_ordered AND 100 * units_ordered < (from_pct + 1) * threshold
GROUP BY 1
"""


def discount_top_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag near-miss orders worth increasing to the discount threshold, given warehouse capacity and holding cost."""
    tables = Tables(spark, data_dir)
    return procurement.discount_top_up(
        tables.orders, tables.suppliers, tables.warehouses, tables.snapshots
    )


DISCOUNT_TOP_UP_SQL = """
WITH stock AS (
    SELECT warehouse_id, snapshot_date AS order_date, sum(units_on_hand)::BIGINT AS held
    FROM (SELECT DISTINCT * FROM inventory_snapshots) GROUP BY 1, 2
), candidates AS (
    SELECT DISTINCT *, volume_discount_threshold_units AS threshold,
           total_cost::DECIMAL(38, 2) * volume_discount_pct AS saving
    FROM purchase_orders JOIN suppliers USING (supplier_id)
    WHERE NOT volume_discount_applied AND 100 * units_ordered >= 85 * threshold AND units_ordered < threshold
)
SELECT order_id, threshold - units_ordered AS extra_units, saving::DOUBLE AS discount_savings,
       extra_units * cost_per_unit_per_month AS holding_cost, max_units - held AS free_units,
       (extra_units <= free_units AND holding_cost < saving) IS TRUE AS top_up,
       CASE WHEN top_up THEN threshold ELSE units_ordered END AS recommended_units
FROM candidates JOIN warehouses USING (warehouse_id) LEFT JOIN stock USING (warehouse_id, order_date)
"""


def consolidation_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the shipping cost that consolidating same-day orders to each supplier would have saved."""
    return procurement.estimate_consolidation_waste(Tables(spark, data_dir).orders)


CONSOLIDATION_WASTE_SQL = """
SELECT order_date, supplier_id, count(*) AS num_orders, sum(units_ordered)::BIGINT AS total_units,
       sum(total_cost) AS total_cost, coalesce(sum(shipping_cost), 0) AS total_shipping,
       total_shipping - coalesce(max(shipping_cost), 0) AS wasted_shipping
FROM purchase_orders GROUP BY 1, 2 HAVING num_orders >= 2
"""


def late_delivery_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stockout days and lost revenue incurred while each late delivery was overdue."""
    tables = Tables(spark, data_dir)
    return procurement.compute_late_delivery_stockouts(
        tables.orders, tables.snapshots, tables.products
    )


LATE_DELIVERY_STOCKOUTS_SQL = """
WITH waits AS (
    SELECT DISTINCT order_id, supplier_id, product_id,
           (arrival_date - order_date - lead_time_expected)::INT AS overdue_days,
           (SELECT count(DISTINCT snapshot_date) FROM inventory_snapshots i
            WHERE i.product_id = o.product_id AND i.warehouse_id = o.warehouse_id AND stockout = 1
              AND snapshot_date BETWEEN order_date + lead_time_expected AND arrival_date - 1) AS stockout_days
    FROM purchase_orders o WHERE NOT on_time AND arrival_date > order_date + lead_time_expected
)
SELECT waits.* EXCLUDE (product_id), stockout_days * base_demand_daily * unit_price AS lost_revenue
FROM waits LEFT JOIN products USING (product_id)
"""


def supplier_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order and alternative supplier, for sourcing reviews."""
    tables = Tables(spark, data_dir)
    return sourcing.supplier_alternatives(
        tables.orders, tables.products, tables.suppliers
    )


SUPPLIER_ALTERNATIVES_SQL = """
SELECT order_id, product_id, o.supplier_id, units_ordered, total_cost, lead_time_actual, category,
       p.unit_cost AS product_base_cost, other.supplier_id AS alt_supplier_id, lead_time_days AS alt_lead_time
FROM purchase_orders o JOIN products p USING (product_id) JOIN suppliers other ON other.supplier_id <> o.supplier_id
"""


def supplier_switch_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's cheapest alternative supplier with a similar lead time, and the potential savings."""
    tables = Tables(spark, data_dir)
    return sourcing.compute_supplier_switch_savings(
        tables.orders, tables.quotes, tables.suppliers
    )


SUPPLIER_SWITCH_SAVINGS_SQL = """
SELECT order_id, q.supplier_id AS alt_supplier_id, alt_unit_cost,
       total_cost - alt_unit_cost * units_ordered AS potential_savings
FROM supplier_quotes q JOIN suppliers USING (supplier_id) JOIN purchase_orders o USING (product_id)
WHERE q.supplier_id <> o.supplier_id AND 20 * potential_savings > total_cost
  AND abs(lead_time_days - lead_time_actual) <= 7
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY potential_savings DESC, alt_supplier_id) = 1
"""
