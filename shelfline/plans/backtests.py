"""Queries that backtest the reorder-point policy."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.defaults import HISTORY_PERIOD
from shelfline.functions.dates import Period
from shelfline.jobs import dataset, planning
from shelfline.jobs.workspace import Workspace
from shelfline.operators import backtest
from shelfline.operators.inventory import SNAPSHOT_KEY
from shelfline.plans.demand import DEMAND_PLAN_BUILD_SQL
from shelfline.plans.inventory import DAILY_DEMAND_SQL
from shelfline.plans.sql_fragments import build_landed_cost_sql, reorder_point_sql
from shelfline.sources.tables import Tables

CURRENT_POLICY_SQL = """
SELECT *, reorder_point_units AS point, greatest(base_demand_daily * supply_days_target, moq_units) AS size,
       false AS halted, NULL::MAP(DATE, INT) AS delay_by_week
FROM stock_positions JOIN products USING (product_id) JOIN suppliers USING (supplier_id)
"""


def _replay_sql(
    policy_sql: str = CURRENT_POLICY_SQL, demand: str = DAILY_DEMAND_SQL
) -> str:
    """Build SQL that simulates each policy row day by day from its reorder point, order size, delays and halt flag."""
    return f"""
    WITH RECURSIVE runs AS MATERIALIZED (SELECT row_number() OVER () AS run, * FROM ({policy_sql})),
    demands AS MATERIALIZED ({demand}),
    steps(run, day, stock, lost, placed, due) AS (
        SELECT run, DATE '2022-12-31', coalesce(opening_units, 10 * base_demand_daily), 0::BIGINT, false, NULL::DATE
        FROM runs
        UNION ALL
        SELECT run, today, closing, closing - balance, ordering,
               CASE WHEN NOT ordering THEN still_due
                    WHEN halted AND promised BETWEEN DATE '2024-03-10' AND DATE '2024-03-31' THEN DATE '2024-04-01'
                    ELSE promised END
        FROM (
            SELECT run, halted, steps.day + 1 AS today,
                   today + greatest(lead_time_days, 1) + coalesce(delay_by_week[date_trunc('week', today)::DATE], 0)
                       AS promised,
                   stock + CASE WHEN due = today THEN size ELSE 0 END - coalesce(demand, 0) AS balance,
                   greatest(balance, 0) AS closing, nullif(due, today) AS still_due,
                   closing <= point AND still_due IS NULL AS ordering
            FROM steps JOIN runs USING (run)
            LEFT JOIN demands d
                ON d.product_id = runs.product_id AND d.warehouse_id = runs.warehouse_id AND d.day = steps.day + 1
            WHERE steps.day < DATE '2024-12-31'
        )
    )
    SELECT * FROM steps JOIN runs USING (run) WHERE day >= DATE '2023-01-01'
    """


def _load_current_policy(tables: Tables) -> DataFrame:
    return backtest.build_current_policy(
        tables.positions, tables.products, tables.suppliers
    )


def replenishment_backtest(
    spark: SparkSession, data_dir: str, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Publish and return daily stock levels from simulating the policy against historical demand."""
    stock = planning.backtest_stock(Workspace.scratch(spark, data_dir), period)[
        "inventory_snapshots"
    ]
    return stock.select(
        *SNAPSHOT_KEY,
        "units_on_hand",
        "units_on_order",
        "units_ordered",
        "lost_units",
        "stockout",
    )


REPLENISHMENT_BACKTEST_SQL = f"""
SELECT day AS snapshot_date, product_id, warehouse_id, stock AS units_on_hand,
       size * (due IS NOT NULL)::INT AS units_on_order, size * placed::INT AS units_ordered, lost AS lost_units,
       (stock = 0)::INT AS stockout
FROM ({_replay_sql()})
"""


def backtest_orders(
    spark: SparkSession, data_dir: str, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Publish and return purchase orders, with IDs and costs, from simulating the policy against historical demand."""
    orders = planning.backtest_orders(Workspace.scratch(spark, data_dir), period)[
        "purchase_orders"
    ]
    order_cols = [
        "order_id",
        "order_date",
        "product_id",
        "warehouse_id",
        "supplier_id",
        "units_ordered",
        "arrival_date",
    ]
    return orders.select(
        *order_cols,
        "volume_discount_applied",
        "total_cost",
        "shipping_cost",
        "total_cost_with_shipping",
    )


BACKTEST_ORDERS_SQL = f"""
SELECT printf('PO-%05d', row_number() OVER (ORDER BY day, product_id, warehouse_id)) AS order_id, day AS order_date,
       product_id, warehouse_id, supplier_id, units_ordered, due AS arrival_date, volume_discount_applied, total_cost,
       shipping_cost, total_cost_with_shipping
FROM ({build_landed_cost_sql(f"SELECT *, size AS units_ordered FROM ({_replay_sql()}) WHERE placed")})
"""


def dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate a seven-table planning dataset, and return the control totals of its files."""
    return dataset.build_dataset(Workspace.scratch(spark, data_dir))["control_totals"]


_PLANNED_DEMAND_SQL = (
    "SELECT product_id, warehouse_id, plan_date AS day, units AS demand FROM plan"
)

DATASET_BUILD_SQL = f"""
WITH plan AS MATERIALIZED ({DEMAND_PLAN_BUILD_SQL}),
replayed AS MATERIALIZED ({_replay_sql(demand=_PLANNED_DEMAND_SQL)})
SELECT 'daily_sales' AS table_name, count(*) AS row_count, coalesce(sum(units), 0)::BIGINT AS total_units,
       coalesce(sum(revenue), 0) AS total_amount FROM plan
UNION ALL SELECT 'inventory_snapshots', count(*), coalesce(sum(stock), 0)::BIGINT, NULL FROM replayed
UNION ALL SELECT 'purchase_orders', count(*), coalesce(sum(units_ordered), 0)::BIGINT, coalesce(sum(total_cost), 0)
    FROM ({build_landed_cost_sql("SELECT *, size AS units_ordered FROM replayed WHERE placed")})
UNION ALL SELECT 'products', count(*), NULL, NULL FROM products
UNION ALL SELECT 'suppliers', count(*), NULL, NULL FROM suppliers
UNION ALL SELECT 'warehouses', count(*), NULL, NULL FROM warehouses
UNION ALL SELECT 'external_events', count(*), NULL, NULL FROM external_events
"""


def policy_comparison(
    spark: SparkSession, data_dir: str, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Compare the current policy with larger orders, volume discount top-ups and earlier reordering, per category."""
    tables = Tables(spark, data_dir)
    return backtest.policy_comparison(
        _load_current_policy(tables), tables.sales, period=period
    )


_POLICY_VARIANTS_SQL = f"""
WITH current AS ({CURRENT_POLICY_SQL})
SELECT 'baseline' AS policy, * FROM current
UNION ALL SELECT 'buffer', * REPLACE (greatest(base_demand_daily * supply_days_target * 12 // 10, moq_units) AS size)
    FROM current
UNION ALL SELECT 'top_up', * REPLACE (
    CASE WHEN 100 * size BETWEEN 85 * volume_discount_threshold_units AND 100 * volume_discount_threshold_units
         THEN volume_discount_threshold_units ELSE size END AS size) FROM current
UNION ALL SELECT 'early', * REPLACE (2 * point AS point) FROM current
"""

POLICY_COMPARISON_SQL = f"""
SELECT policy, category, 100 * avg((stock = 0)::INT) AS stockout_pct, avg(stock) AS avg_units_on_hand,
       sum(lost)::BIGINT AS lost_units, sum(lost * unit_price) AS lost_revenue, count(*) FILTER (placed) AS num_orders,
       count(*) FILTER (placed AND discounted) AS discounted_orders,
       sum(placed::INT * size * unit_cost::DECIMAL(38, 2) * (1 - discounted::INT * volume_discount_pct))::DOUBLE
           AS spend
FROM (SELECT *, size >= volume_discount_threshold_units AS discounted FROM ({_replay_sql(_POLICY_VARIANTS_SQL)}))
GROUP BY 1, 2
"""


def disruption_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each product's losses from a three-week halt of all deliveries under the current policy."""
    tables = Tables(spark, data_dir)
    return backtest.run_disruption_stress_test(
        _load_current_policy(tables), tables.sales
    )


_WITH_AND_WITHOUT_HALT_SQL = (
    f"SELECT * REPLACE (unnest([false, true]) AS halted) FROM ({CURRENT_POLICY_SQL})"
)

DISRUPTION_STRESS_TEST_SQL = f"""
SELECT product_id, sum(lost) FILTER (NOT halted)::BIGINT AS base_lost_units,
       sum(lost) FILTER (halted)::BIGINT AS stressed_lost_units,
       count(*) FILTER (stock = 0 AND NOT halted) AS base_stockout_days,
       count(*) FILTER (stock = 0 AND halted) AS stressed_stockout_days,
       (stressed_lost_units - base_lost_units) * unit_price AS extra_lost_revenue
FROM ({_replay_sql(_WITH_AND_WITHOUT_HALT_SQL)}) GROUP BY product_id, unit_price
"""


def delayed_backtest(
    spark: SparkSession, data_dir: str, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Compare the current policy's stockout days and lost revenue with and without historical delays, per supplier."""
    tables = Tables(spark, data_dir)
    delays = backtest.compute_historical_delays(tables.orders, period)
    return backtest.delayed_backtest(
        _load_current_policy(tables), tables.sales, delays, period
    )


_WITH_AND_WITHOUT_DELAYS_SQL = f"""
WITH weeks AS (
    SELECT supplier_id, date_trunc('week', order_date)::DATE AS monday,
           (sum(greatest(lead_time_actual - lead_time_expected, 0)) // count(*))::INT AS days
    FROM (SELECT DISTINCT * FROM purchase_orders)
    WHERE lead_time_actual IS NOT NULL AND year(order_date) IN (2023, 2024) GROUP BY 1, 2
), recorded AS (SELECT supplier_id, map_from_entries(list((monday, days))) AS by_week FROM weeks GROUP BY 1)
SELECT * REPLACE (CASE WHEN delayed THEN by_week END AS delay_by_week)
FROM (SELECT *, unnest([false, true]) AS delayed FROM ({CURRENT_POLICY_SQL})) LEFT JOIN recorded USING (supplier_id)
"""

DELAYED_BACKTEST_SQL = f"""
SELECT supplier_id, count(*) FILTER (stock = 0 AND NOT delayed) AS quoted_stockout_days,
       sum(lost * unit_price) FILTER (NOT delayed) AS quoted_lost_revenue,
       count(*) FILTER (stock = 0 AND delayed) AS delayed_stockout_days,
       sum(lost * unit_price) FILTER (delayed) AS delayed_lost_revenue
FROM ({_replay_sql(_WITH_AND_WITHOUT_DELAYS_SQL)}) GROUP BY supplier_id
"""


def reorder_point_search(
    spark: SparkSession, data_dir: str, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Find the minimum days of cover that would have kept each position's stockout rate below 1%."""
    tables = Tables(spark, data_dir)
    return backtest.reorder_point_search(
        _load_current_policy(tables), tables.sales, period=period
    )


_COVER_CANDIDATES_SQL = f"""
SELECT * REPLACE ({reorder_point_sql("cover")} AS point)
FROM (SELECT *, unnest(range(0, 61, 5)) AS cover FROM ({CURRENT_POLICY_SQL}))
"""

REORDER_POINT_SEARCH_SQL = f"""
SELECT * FROM (
    SELECT product_id, warehouse_id, count(*) FILTER (stock = 0) <= 7 AS target_met, cover::INT AS cover_days,
           point AS reorder_point, count(*) FILTER (stock = 0) AS stockout_days, sum(lost)::BIGINT AS lost_units
    FROM ({_replay_sql(_COVER_CANDIDATES_SQL)}) GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY greatest(stockout_days, 7), cover_days) = 1
"""
