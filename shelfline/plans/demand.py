"""Demand planning queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs.planning import plan_demand
from shelfline.jobs.workspace import Workspace
from shelfline.operators import demand
from shelfline.plans.sql_fragments import HISTORY_DAYS_SQL, half_even_sql
from shelfline.sources.tables import Tables

_CATEGORY_DAYS_SQL = (
    f"SELECT DISTINCT day AS plan_date, category FROM products, ({HISTORY_DAYS_SQL})"
)


def calendar_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal, weekday and trend factors per category and day."""
    return demand.add_calendar_factors(
        demand.build_category_calendar(Tables(spark, data_dir).products)
    )


CALENDAR_FACTORS_SQL = f"""
SELECT plan_date, category,
       CASE WHEN category IN ('Laptops', 'Tablets', 'Laptop-Bags') AND month(plan_date) IN (8, 9) THEN 1.2 * b
            WHEN category IN ('Keyboards', 'Mice', 'USB-C-Cables') THEN 0.9 + (b - 0.9) * 0.5
            ELSE b END::DOUBLE AS seasonal_factor,
       [1.05, 1.10, 1.08, 1.06, 0.95, 0.35, 0.30][isodow(plan_date)]::DOUBLE AS weekday_factor,
       pow(1.3, (plan_date - DATE '2023-01-01') / 365.25) AS trend_factor
FROM (
    SELECT *, [0.75, 0.80, 0.90, 0.95, 1.00, 0.85, 0.80, 1.10, 1.15, 1.05, 1.40, 1.30][month(plan_date)] AS b
    FROM ({_CATEGORY_DAYS_SQL})
)
"""


def event_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined demand multiplier of active events per category and day, with linear decay applied."""
    tables = Tables(spark, data_dir)
    return demand.add_event_factors(
        demand.build_category_calendar(tables.products), tables.events
    )


EVENT_FACTORS_SQL = f"""
SELECT plan_date, d.category, count(start_date) AS active_events,
       coalesce(product(multiplier * (1 - 0.3 * (plan_date - start_date) / greatest(duration_days, 1))), 1)
           AS event_factor
FROM ({_CATEGORY_DAYS_SQL}) d
LEFT JOIN external_events e ON plan_date BETWEEN start_date AND start_date + duration_days
    AND (e.category = 'ALL' OR list_contains(string_split(e.category, ','), d.category))
GROUP BY 1, 2
"""


def expected_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned units per product and day, excluding days with no demand."""
    tables = Tables(spark, data_dir)
    return demand.compute_expected_demand(tables.products, tables.events)


EXPECTED_DEMAND_SQL = f"""
SELECT *, {half_even_sql("round(raw_demand * 1e9)", "1000000000")} AS units
FROM (
    SELECT plan_date, product_id,
           base_demand_daily * seasonal_factor * weekday_factor * trend_factor * event_factor AS raw_demand
    FROM products JOIN ({CALENDAR_FACTORS_SQL}) USING (category) JOIN ({EVENT_FACTORS_SQL}) USING (category, plan_date)
)
WHERE units > 0
"""


def demand_plan_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily demand plan per stock position and return its units, revenue, cost and profit."""
    demand_plan = plan_demand(Workspace.scratch(spark, data_dir))["daily_sales"]
    return demand_plan.withColumnsRenamed(
        {"sale_date": "plan_date", "units_sold": "units"}
    ).drop("unit_price", "unit_cost", "customer_type")


DEMAND_PLAN_BUILD_SQL = f"""
WITH weights AS (
    SELECT *, sum(demand_weight) OVER (PARTITION BY product_id) AS total FROM stock_positions WHERE demand_weight > 0
), quotas AS (
    SELECT *, units * demand_weight // total AS whole, units * demand_weight % total AS remainder
    FROM ({EXPECTED_DEMAND_SQL}) JOIN weights USING (product_id)
), shares AS (
    SELECT plan_date, product_id, warehouse_id,
           whole + (row_number() OVER (PARTITION BY product_id, plan_date ORDER BY remainder DESC, warehouse_id)
                    <= quotas.units - sum(whole) OVER (PARTITION BY product_id, plan_date))::INT AS units
    FROM quotas
)
SELECT plan_date, product_id, warehouse_id, units::BIGINT AS units, units * unit_price AS revenue,
       units * unit_cost AS cost_of_goods, units * (unit_price - unit_cost) AS profit
FROM shares JOIN products USING (product_id) WHERE units > 0
"""


def plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand plan's bias and absolute error against actual sales, per product and month."""
    tables = Tables(spark, data_dir)
    return demand.compare_plan_to_actual(tables.products, tables.events, tables.sales)


PLAN_VS_ACTUAL_SQL = f"""
WITH sold AS (SELECT product_id, sale_date AS plan_date, sum(units_sold) AS sold FROM daily_sales GROUP BY 1, 2)
SELECT product_id, date_trunc('month', plan_date)::DATE AS plan_month,
       sum(coalesce(units, 0))::BIGINT AS planned_units, sum(coalesce(sold, 0))::BIGINT AS actual_units,
       sum(abs(coalesce(units, 0) - coalesce(sold, 0)))::BIGINT AS abs_error_units,
       CASE WHEN actual_units > 0 THEN 100 * (planned_units - actual_units) / actual_units END AS bias_pct,
       CASE WHEN actual_units > 0 THEN 100 * abs_error_units / actual_units END AS error_pct
FROM (SELECT product_id, day AS plan_date FROM products, ({HISTORY_DAYS_SQL}))
LEFT JOIN ({EXPECTED_DEMAND_SQL}) USING (product_id, plan_date)
LEFT JOIN sold USING (product_id, plan_date)
GROUP BY 1, 2
"""
