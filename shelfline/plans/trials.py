"""Queries that backtest order plans against subsequent actual demand."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.defaults import PLAN_BACKTEST_PERIOD
from shelfline.functions.dates import Period
from shelfline.jobs import trials
from shelfline.jobs.workspace import Workspace
from shelfline.plans.inventory import DAILY_DEMAND_SQL

# CTEs for the recorded order lines and for daily stock under both plans, simulated from each position's last snapshot.
_TRIAL_SQL = f"""
WITH RECURSIVE plans(plan) AS (VALUES ('none'), ('recorded')),
covered AS MATERIALIZED (
    SELECT product_id, warehouse_id, max(snapshot_date) AS counted,
           greatest(arg_max(units_on_hand, snapshot_date), 0) AS opening
    FROM inventory_snapshots SEMI JOIN products USING (product_id) SEMI JOIN warehouses USING (warehouse_id)
    WHERE snapshot_date < DATE '2024-10-01' AND units_on_hand IS NOT NULL GROUP BY ALL
), placed AS (SELECT DISTINCT * FROM purchase_orders),
lines AS MATERIALIZED (
    SELECT 'recorded' AS plan, order_date, o.supplier_id, o.product_id, o.warehouse_id, units_ordered, moq_units,
           moq_value, reliability_score, order_date + greatest(lead_time_days, 1) AS day,
           quote IS NOT NULL OR p.supplier_id IS NOT DISTINCT FROM o.supplier_id AS offered,
           coalesce(quote, p.unit_cost)::DECIMAL(38, 2) * units_ordered
               * (1 - (units_ordered >= volume_discount_threshold_units)::INT * volume_discount_pct) AS goods,
           coalesce(weight_kg, 0)::DECIMAL(38, 2) * units_ordered * shipping_cost_per_kg AS freight
    FROM placed o JOIN suppliers USING (supplier_id) SEMI JOIN covered USING (product_id, warehouse_id)
    LEFT JOIN (SELECT product_id, supplier_id, min(alt_unit_cost) AS quote FROM supplier_quotes GROUP BY ALL)
        USING (product_id, supplier_id)
    JOIN products p ON p.product_id = o.product_id
    WHERE order_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
), flows AS MATERIALIZED (
    SELECT plan, product_id, warehouse_id, day - 1 AS day, sum(units)::BIGINT AS next_flow
    FROM (
        SELECT plan, product_id, warehouse_id, day, units_ordered AS units FROM lines
        UNION ALL SELECT plan, product_id, warehouse_id, arrival_date, units_ordered FROM plans, placed
            WHERE order_date < DATE '2024-10-01'
        UNION ALL SELECT plan, product_id, warehouse_id, day, -demand FROM plans, ({DAILY_DEMAND_SQL})
    ) GROUP BY ALL
), steps(plan, product_id, warehouse_id, day, stock, lost) AS (
    SELECT plan, product_id, warehouse_id, counted, opening, 0::BIGINT FROM plans, covered
    UNION ALL
    SELECT plan, product_id, warehouse_id, day + 1, greatest(stock + coalesce(next_flow, 0), 0),
           greatest(-stock - coalesce(next_flow, 0), 0)
    FROM steps LEFT JOIN flows USING (plan, product_id, warehouse_id, day) WHERE day < DATE '2024-12-31'
), days AS (
    SELECT * FROM steps JOIN products USING (product_id) JOIN warehouses USING (warehouse_id)
    WHERE day >= DATE '2024-10-01'
)
"""


def order_plan_score(
    spark: SparkSession, data_dir: str, period: Period = PLAN_BACKTEST_PERIOD
) -> DataFrame:
    """Return goods, shipping and holding costs and lost revenue for the recorded orders and a no-order baseline."""
    return trials.score_plans(Workspace.scratch(spark, data_dir), period=period)[
        "plan_scores"
    ]


ORDER_PLAN_SCORE_SQL = f"""
{_TRIAL_SQL}
SELECT plan, coalesce(n, 0)::BIGINT AS line_count, coalesce(goods, 0)::DOUBLE AS goods_cost,
       coalesce(freight, 0)::DOUBLE AS shipping_cost, coalesce(holding, 0)::DOUBLE AS holding_cost,
       coalesce(lost, 0)::BIGINT AS lost_units, coalesce(missed, 0) AS lost_revenue,
       goods_cost + shipping_cost + holding_cost + lost_revenue AS total_cost
FROM plans
LEFT JOIN (
    SELECT plan, sum(n) AS n, sum(goods) AS goods, sum(freight) AS freight
    FROM (SELECT plan, count(*) AS n, sum(goods) AS goods, max(freight) AS freight FROM lines
          GROUP BY plan, supplier_id, order_date)
    GROUP BY plan
) USING (plan)
LEFT JOIN (
    SELECT plan, sum(stock * cost_per_unit_per_month) / 30 AS holding, sum(lost) AS lost,
           sum(lost * unit_price) AS missed
    FROM days GROUP BY plan
) USING (plan)
"""


def order_plan_breaches(
    spark: SparkSession, data_dir: str, period: Period = PLAN_BACKTEST_PERIOD
) -> DataFrame:
    """Return the recorded orders' violations of supplier minimum, offer, warehouse capacity and on-time constraints."""
    return trials.check_plan(Workspace.scratch(spark, data_dir), period=period)[
        "plan_breaches"
    ]


ORDER_PLAN_BREACHES_SQL = f"""
{_TRIAL_SQL}
SELECT 'min_units' AS rule, order_date AS breach_date, supplier_id, product_id, warehouse_id, 1::BIGINT AS line_count,
       units_ordered AS units
    FROM lines WHERE units_ordered < moq_units
UNION ALL SELECT 'no_offer', order_date, supplier_id, product_id, warehouse_id, 1, units_ordered
    FROM lines WHERE NOT offered
UNION ALL SELECT 'min_value', order_date, supplier_id, NULL, NULL, count(*), sum(units_ordered)::BIGINT
    FROM lines GROUP BY order_date, supplier_id HAVING sum(goods) < max(moq_value)
UNION ALL SELECT 'capacity', day, NULL, NULL, warehouse_id, count(*), sum(units_ordered)::BIGINT
    FROM lines SEMI JOIN (
        SELECT plan, warehouse_id, day FROM days GROUP BY ALL
        HAVING sum(stock) > max(max_units) OR sum(stock * unit_cost) > max(max_value_usd)
            OR sum(stock * coalesce(weight_kg, 0)) > max(max_weight_kg)
    ) USING (plan, warehouse_id, day) GROUP BY day, warehouse_id
UNION ALL SELECT 'on_time', NULL, NULL, NULL, NULL, count(*), sum(units_ordered)::BIGINT
    FROM lines HAVING sum(reliability_score) < 0.92 * count(*)
"""
