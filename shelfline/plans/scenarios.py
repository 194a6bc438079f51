"""Queries for scenarios where the ordering policy causes lost revenue or excess cost."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs.reporting import price_events, price_opportunities, record_metrics
from shelfline.jobs.workspace import Workspace
from shelfline.operators import incidents, opportunities
from shelfline.plans.procurement import (
    CONSOLIDATION_WASTE_SQL,
    DISCOUNT_NEAR_MISSES_SQL,
    SUPPLIER_SWITCH_SAVINGS_SQL,
)
from shelfline.plans.sql_fragments import half_even_sql
from shelfline.sources.tables import Tables

_IN_PEAK = "BETWEEN DATE '2023-11-24' AND DATE '2023-11-28'"
_BEFORE_PEAK = "BETWEEN DATE '2023-11-10' AND DATE '2023-11-23'"
_IN_DISRUPTION = "BETWEEN DATE '2024-03-10' AND DATE '2024-03-31'"
_BEFORE_DISRUPTION = "BETWEEN DATE '2024-02-18' AND DATE '2024-03-09'"


def _product_sums_sql(date_filter: str) -> str:
    return f"""
    SELECT product_id, sum(units_sold)::BIGINT AS units, sum(revenue) AS revenue, count(DISTINCT sale_date) AS days
    FROM daily_sales WHERE sale_date {date_filter} GROUP BY product_id
    """


def pre_event_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's average units and revenue per day with sales in the two weeks before the peak event."""
    return incidents.compute_pre_event_baseline(Tables(spark, data_dir).sales)


PRE_EVENT_BASELINE_SQL = f"""
SELECT product_id, units / days AS avg_units_per_day, revenue / days AS avg_revenue_per_day
FROM ({_product_sums_sql(_BEFORE_PEAK)})
"""


def demand_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's demand during the peak event relative to its pre-event baseline."""
    return incidents.demand_spike(Tables(spark, data_dir).sales)


DEMAND_SPIKE_SQL = f"""
SELECT product_id, e.units AS event_units, e.revenue AS event_revenue, b.units / b.days AS avg_units_per_day,
       b.revenue / b.days AS avg_revenue_per_day, e.units * b.days / nullif(b.units * 4, 0) AS demand_multiplier,
       e.units * b.days / nullif(b.units * 5, 0) AS daily_multiplier
FROM ({_product_sums_sql(_IN_PEAK)}) e JOIN ({_product_sums_sql(_BEFORE_PEAK)}) b USING (product_id)
"""


def event_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total inventory and warehouse stockout count per product and day during the peak event."""
    return incidents.compute_event_inventory(Tables(spark, data_dir).snapshots)


EVENT_INVENTORY_SQL = f"""
SELECT snapshot_date, product_id, coalesce(sum(units_on_hand), 0)::BIGINT AS total_inventory,
       count(*) FILTER (stockout = 1) AS stockouts
FROM inventory_snapshots WHERE snapshot_date {_IN_PEAK} GROUP BY 1, 2
"""


def stocked_out_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with a stockout in any warehouse during the peak event."""
    return incidents.find_stocked_out_products(Tables(spark, data_dir).snapshots)


STOCKED_OUT_PRODUCTS_SQL = f"""
SELECT product_id, count(*) AS stockout_days
FROM inventory_snapshots WHERE stockout = 1 AND snapshot_date {_IN_PEAK} GROUP BY product_id
"""


def spike_stockout_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lost revenue for each product with a stockout during the peak event."""
    tables = Tables(spark, data_dir)
    return incidents.estimate_spike_stockout_loss(
        tables.snapshots, tables.sales, tables.products
    )


SPIKE_STOCKOUT_LOSS_SQL = f"""
SELECT product_id, stockout_days,
       {half_even_sql("100 * (b.revenue * e.units - e.revenue * b.units)", "nullif(b.units, 0)")} * 0.01
           AS potential_additional_revenue,
       stockout_days * base_demand_daily * unit_price AS stockout_lost_revenue
FROM ({STOCKED_OUT_PRODUCTS_SQL}) LEFT JOIN products USING (product_id)
LEFT JOIN ({_product_sums_sql(_IN_PEAK)}) e USING (product_id)
LEFT JOIN ({_product_sums_sql(_BEFORE_PEAK)}) b USING (product_id)
"""


def disruption_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disrupted category's daily sales, joined to each product's pre-disruption baseline."""
    tables = Tables(spark, data_dir)
    return incidents.compute_disruption_sales(tables.sales, tables.products)


DISRUPTION_SALES_SQL = f"""
SELECT sale_date, product_id, sum(units_sold)::BIGINT AS units, sum(s.revenue) AS revenue,
       any_value(b.units / b.days) AS baseline_units_per_day, any_value(b.revenue / b.days) AS baseline_revenue_per_day
FROM daily_sales s JOIN products USING (product_id)
LEFT JOIN ({_product_sums_sql(_BEFORE_DISRUPTION)}) b USING (product_id)
WHERE category = 'Laptops' AND sale_date {_IN_DISRUPTION} GROUP BY 1, 2
"""


def disruption_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue lost to stockouts for each product in the disrupted category."""
    tables = Tables(spark, data_dir)
    return incidents.disruption_loss(tables.snapshots, tables.products)


DISRUPTION_LOSS_SQL = f"""
SELECT product_id, product_name, count(*) AS stockout_days, sum(base_demand_daily * unit_price) AS lost_revenue
FROM inventory_snapshots JOIN products USING (product_id)
WHERE category = 'Laptops' AND stockout = 1 AND snapshot_date {_IN_DISRUPTION} GROUP BY 1, 2
"""


def top_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-impact cases from each scenario as a single shortlist for buyers."""
    return opportunities.top_opportunities(
        opportunities.find_scenario_cases(Tables(spark, data_dir))
    )


TOP_OPPORTUNITIES_SQL = f"""
WITH cases(list_name, entity, score) AS (
    SELECT 'spike', product_id, demand_multiplier FROM ({DEMAND_SPIKE_SQL})
    UNION ALL SELECT 'spike_loss', product_id, potential_additional_revenue FROM ({SPIKE_STOCKOUT_LOSS_SQL})
    UNION ALL SELECT 'disruption', product_id, lost_revenue FROM ({DISRUPTION_LOSS_SQL})
    UNION ALL SELECT 'near_miss', order_id, potential_savings FROM ({DISCOUNT_NEAR_MISSES_SQL})
    UNION ALL SELECT 'consolidation', order_date || ' ' || supplier_id, wasted_shipping FROM ({CONSOLIDATION_WASTE_SQL})
)
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY score DESC, entity)::INT AS place, entity, score
FROM cases WHERE score IS NOT NULL QUALIFY place <= CASE list_name WHEN 'disruption' THEN 5 ELSE 10 END
"""


def opportunity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the financial impact of all five scenarios, compared with total spend and revenue."""
    workspace = Workspace.scratch(spark, data_dir)
    record_metrics(workspace, top=0)
    return price_opportunities(workspace, worst_cases=False)["opportunity_report"]


OPPORTUNITY_REPORT_SQL = f"""
WITH summaries(scenario, kind, summed, affected, measure) AS (
    SELECT 'spike', 'lost_revenue', sum(potential_additional_revenue), count(*),
           (SELECT avg(demand_multiplier) FROM ({DEMAND_SPIKE_SQL}))
        FROM ({SPIKE_STOCKOUT_LOSS_SQL})
    UNION ALL SELECT 'disruption', 'lost_revenue', sum(lost_revenue), count(*), coalesce(sum(stockout_days), 0)
        FROM ({DISRUPTION_LOSS_SQL})
    UNION ALL SELECT 'near_miss', 'cost_savings', sum(potential_savings), count(*), avg(potential_savings)
        FROM ({DISCOUNT_NEAR_MISSES_SQL})
    UNION ALL SELECT 'consolidation', 'cost_savings', sum(wasted_shipping), count(*), avg(wasted_shipping)
        FROM ({CONSOLIDATION_WASTE_SQL})
    UNION ALL SELECT 'supplier_switch', 'cost_savings', sum(potential_savings), count(*), NULL
        FROM ({SUPPLIER_SWITCH_SAVINGS_SQL})
), totalled AS (SELECT *, coalesce(summed, 0) AS amount, coalesce(sum(summed) OVER (), 0) AS total FROM summaries)
SELECT scenario, kind, amount, affected, measure, 100 * amount / nullif(total, 0) AS share_pct,
       total AS total_opportunity,
       100 * total / (SELECT nullif(sum(total_cost), 0) FROM purchase_orders) AS pct_of_procurement,
       100 * total / (SELECT nullif(sum(revenue), 0) FROM daily_sales) AS pct_of_revenue, 0.3 * total AS goal
FROM totalled
"""


def event_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write stockout losses per calendar event and return each event's totals and top five products by lost revenue."""
    return price_events(Workspace.scratch(spark, data_dir))["event_loss_report"]


EVENT_LOSS_REPORT_SQL = """
WITH losses AS (
    SELECT start_date, event_type, product_id, count(*) AS stockout_days,
           sum(base_demand_daily * unit_price) AS lost_revenue
    FROM inventory_snapshots JOIN products p USING (product_id)
    JOIN external_events e ON snapshot_date - start_date BETWEEN 0 AND duration_days
    WHERE stockout = 1 AND (e.category = 'ALL' OR list_contains(string_split(e.category, ','), p.category))
    GROUP BY ALL
)
SELECT start_date, event_type,
       count(product_id) OVER (one_event ORDER BY lost_revenue DESC, product_id)::INT AS place, duration_days,
       count(product_id) OVER one_event AS products_affected,
       coalesce(sum(stockout_days) OVER one_event, 0)::BIGINT AS event_stockout_days,
       coalesce(sum(lost_revenue) OVER one_event, 0) AS event_lost_revenue, product_id, stockout_days, lost_revenue
FROM external_events LEFT JOIN losses USING (start_date, event_type)
WINDOW one_event AS (PARTITION BY start_date, event_type)
QUALIFY place <= 5
"""
