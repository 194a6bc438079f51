"""Sales queries covering trends, events, products and warehouses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfline.defaults import DISRUPTED_CATEGORY, DISRUPTION_PERIOD
from shelfline.operators import events, sales, trends
from shelfline.sources.database import run_sql
from shelfline.sources.storage import materialized
from shelfline.sources.tables import Tables

DAILY_REVENUE_SQL = """
SELECT sale_date, sum(revenue) AS daily_revenue, sum(units_sold)::BIGINT AS daily_units, count(*) AS num_transactions
FROM daily_sales GROUP BY sale_date
"""


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue, units and transaction count, with a seven-day moving average of revenue."""
    return trends.add_revenue_moving_average(
        trends.daily_revenue(Tables(spark, data_dir).sales)
    )


DAILY_REVENUE_TREND_SQL = f"""
SELECT *, CASE WHEN count(*) OVER week = 7 THEN avg(daily_revenue) OVER week END AS revenue_7d_ma
FROM ({DAILY_REVENUE_SQL})
WINDOW week AS (ORDER BY sale_date ROWS 6 PRECEDING)
"""


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual revenue and year-over-year growth."""
    return trends.compute_yoy_growth(
        trends.daily_revenue(Tables(spark, data_dir).sales)
    )


YOY_GROWTH_SQL = """
WITH years AS (SELECT year(sale_date)::INT AS sale_year, sum(revenue) AS revenue FROM daily_sales GROUP BY 1)
SELECT y.sale_year, y.revenue, 100 * (y.revenue / nullif(earlier.revenue, 0) - 1) AS growth_pct
FROM years y LEFT JOIN years earlier ON earlier.sale_year = y.sale_year - 1
"""


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average daily revenue by year and month, for comparing seasonality across years."""
    return trends.compute_monthly_profile(
        trends.daily_revenue(Tables(spark, data_dir).sales)
    )


MONTHLY_PROFILE_SQL = """
SELECT year(sale_date)::INT AS sale_year, month(sale_date)::INT AS month_number,
       count(DISTINCT sale_date) AS days_with_sales, sum(revenue) / count(DISTINCT sale_date) AS avg_daily_revenue
FROM daily_sales GROUP BY 1, 2
"""


def seasonality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak and lowest calendar months by average daily revenue, and the peak-to-low ratio."""
    return trends.summarize_seasonality(
        trends.daily_revenue(Tables(spark, data_dir).sales)
    )


SEASONALITY_SUMMARY_SQL = f"""
SELECT first(m ORDER BY mean DESC, m) AS peak_month, max(mean) AS peak_daily_revenue,
       first(m ORDER BY mean, m) AS lowest_month, min(mean) AS lowest_daily_revenue,
       max(mean) / nullif(min(mean), 0) AS peak_low_ratio
FROM (SELECT month(sale_date)::INT AS m, avg(daily_revenue) AS mean FROM ({DAILY_REVENUE_SQL}) GROUP BY 1)
"""


def monthly_revenue_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for the first, last, peak and lowest months."""
    return trends.find_monthly_revenue_extremes(
        trends.daily_revenue(Tables(spark, data_dir).sales)
    )


MONTHLY_REVENUE_SQL = """
SELECT date_trunc('month', sale_date)::DATE AS sale_month, sum(revenue) AS revenue FROM daily_sales GROUP BY 1
"""

MONTHLY_REVENUE_EXTREMES_SQL = f"""
WITH months AS ({MONTHLY_REVENUE_SQL})
(SELECT 'first' AS marker, * FROM months ORDER BY sale_month LIMIT 1)
UNION ALL (SELECT 'last', * FROM months ORDER BY sale_month DESC LIMIT 1)
UNION ALL (SELECT 'peak', * FROM months ORDER BY revenue DESC, sale_month LIMIT 1)
UNION ALL (SELECT 'lowest', * FROM months ORDER BY revenue, sale_month LIMIT 1)
"""


def event_tagged_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue left-joined to the events active on each date."""
    tables = Tables(spark, data_dir)
    return events.event_tagged_revenue(
        materialized(trends.daily_revenue(tables.sales)), tables.events
    )


EVENT_TAGGED_REVENUE_SQL = f"""
SELECT sale_date, start_date, event_type, description, daily_revenue
FROM ({DAILY_REVENUE_SQL}) LEFT JOIN external_events ON sale_date BETWEEN start_date AND start_date + duration_days
"""


def event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average daily revenue during each event with the preceding two weeks."""
    tables = Tables(spark, data_dir)
    return events.event_impact(
        materialized(trends.daily_revenue(tables.sales)), tables.events
    )


EVENT_IMPACT_SQL = f"""
WITH daily AS ({DAILY_REVENUE_SQL})
SELECT *, 100 * (during_daily_revenue / nullif(before_daily_revenue, 0) - 1) AS impact_pct
FROM (
    SELECT start_date, event_type,
           (SELECT avg(daily_revenue) FROM daily WHERE sale_date BETWEEN start_date AND start_date + duration_days)
               AS during_daily_revenue,
           (SELECT avg(daily_revenue) FROM daily WHERE sale_date BETWEEN start_date - 14 AND start_date - 1)
               AS before_daily_revenue
    FROM external_events
)
"""


def event_product_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand lift for each event and each product it targets."""
    tables = Tables(spark, data_dir)
    return events.compute_event_product_lift(
        tables.sales, tables.products, tables.events
    )


EVENT_PRODUCT_LIFT_SQL = """
WITH means AS (
    SELECT start_date, event_type, product_id, sale_date >= start_date AS is_during,
           sum(units_sold) / count(DISTINCT sale_date) AS units
    FROM daily_sales JOIN products p USING (product_id)
    JOIN external_events e ON sale_date BETWEEN start_date - 14 AND start_date + duration_days
    WHERE e.category = 'ALL' OR list_contains(string_split(e.category, ','), p.category)
    GROUP BY ALL
)
SELECT start_date, event_type, product_id, d.units AS during_daily_units, b.units AS before_daily_units,
       d.units / nullif(b.units, 0) AS lift
FROM means d JOIN means b USING (start_date, event_type, product_id)
WHERE d.is_during AND NOT b.is_during
"""


def event_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stock the day before a demand peak and its shortfall against expected demand."""
    tables = Tables(spark, data_dir)
    return events.event_readiness(
        tables.snapshots, tables.sales, tables.products, tables.events
    )


EVENT_READINESS_SQL = """
WITH stock AS (
    SELECT product_id, snapshot_date + 1 AS start_date, sum(units_on_hand)::BIGINT AS units_on_hand
    FROM (SELECT DISTINCT * FROM inventory_snapshots) WHERE units_on_hand IS NOT NULL GROUP BY 1, 2
), eves AS (
    SELECT start_date, event_type, product_id, units_on_hand,
           (SELECT coalesce(sum(units_sold), 0) FROM daily_sales s
            WHERE s.product_id = p.product_id AND start_date - sale_date BETWEEN 1 AND 14)
               / 14 * multiplier * (duration_days + 1) AS expected_units,
           (SELECT coalesce(sum(units_sold), 0)::BIGINT FROM daily_sales s
            WHERE s.product_id = p.product_id AND sale_date - start_date BETWEEN 0 AND duration_days) AS event_units
    FROM external_events e JOIN stock USING (start_date) JOIN products p USING (product_id)
    WHERE multiplier > 1 AND (e.category = 'ALL' OR list_contains(string_split(e.category, ','), p.category))
)
SELECT *, greatest(expected_units - units_on_hand, 0) AS units_short FROM eves
"""


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product categories by revenue."""
    tables = Tables(spark, data_dir)
    return sales.category_revenue(tables.sales, tables.products)


CATEGORY_REVENUE_SQL = """
SELECT category, sum(revenue) AS total_revenue, row_number() OVER (ORDER BY sum(revenue) DESC, category)::INT AS place
FROM daily_sales JOIN products USING (product_id) GROUP BY category
"""


def warehouse_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and revenue per warehouse."""
    return sales.aggregate_warehouse_sales(Tables(spark, data_dir).sales)


WAREHOUSE_SALES_SQL = """
SELECT warehouse_id, sum(units_sold)::BIGINT AS units, sum(revenue) AS revenue FROM daily_sales GROUP BY warehouse_id
"""


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by revenue, with units, profit, days with sales and average price."""
    tables = Tables(spark, data_dir)
    return sales.product_performance(tables.sales, tables.products)


PRODUCT_PERFORMANCE_SQL = """
SELECT product_id, row_number() OVER (ORDER BY sum(revenue) DESC, product_id)::INT AS place,
       product_name, category, tier, sum(revenue) AS total_revenue, sum(units_sold)::BIGINT AS total_units,
       coalesce(sum(profit), 0) AS total_profit, count(DISTINCT sale_date) AS days_with_sales,
       avg(s.unit_price) AS avg_price
FROM daily_sales s JOIN products USING (product_id)
GROUP BY product_id, product_name, category, tier
QUALIFY place <= 20
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue."""
    tables = Tables(spark, data_dir)
    return sales.top_products(tables.sales, tables.products)


TOP_PRODUCTS_SQL = f"""
SELECT product_id, place, product_name, category, tier, total_revenue FROM ({PRODUCT_PERFORMANCE_SQL}) WHERE place <= 5
"""


def product_growth_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear trend of each product's monthly revenue, to identify growing and declining products."""
    return sales.compute_product_growth_trends(Tables(spark, data_dir).sales)


PRODUCT_GROWTH_TRENDS_SQL = """
WITH months AS (
    SELECT product_id, date_trunc('month', sale_date) AS sale_month, sum(revenue) AS revenue,
           row_number() OVER (PARTITION BY product_id ORDER BY sale_month) AS step
    FROM daily_sales GROUP BY 1, 2
)
SELECT product_id, count(*) AS months_with_sales, avg(revenue) AS mean_monthly_revenue,
       CASE WHEN count(*) > 1 THEN regr_slope(revenue, step) END AS slope
FROM months GROUP BY product_id
"""


def sales_period_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the disrupted category's sales for the disruption period, enriched with product and supplier details."""
    tables = Tables(spark, data_dir)
    return sales.sales_period_extract(
        tables.sales,
        tables.products,
        tables.suppliers,
        DISRUPTED_CATEGORY,
        DISRUPTION_PERIOD,
    )


SALES_PERIOD_EXTRACT_SQL = """
SELECT sale_date, product_id, warehouse_id, units_sold, revenue, profit, product_name, tier, supplier_id, supplier_name
FROM daily_sales JOIN products USING (product_id) JOIN suppliers USING (supplier_id)
WHERE category = 'Laptops' AND sale_date BETWEEN DATE '2024-03-10' AND DATE '2024-03-31'
"""


def sql_period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Q4 2024 sales by category and customer type, as an example of SQL with bound date parameters."""
    query = """
        WITH product_totals AS (
            SELECT product_id, customer_type, sum(revenue) AS revenue, sum(units_sold) AS units
            FROM daily_sales
            WHERE sale_date BETWEEN :first_day AND :last_day
            GROUP BY product_id, customer_type
        )
        SELECT category, customer_type, cast(sum(t.revenue) AS DECIMAL(18, 2)) AS revenue, sum(units) AS units,
               count(*) AS products_sold
        FROM product_totals t JOIN products USING (product_id)
        GROUP BY category, customer_type
        HAVING sum(t.revenue) > 0
    """
    return run_sql(
        Tables(spark, data_dir),
        query,
        {"first_day": date(2024, 10, 1), "last_day": date(2024, 12, 31)},
    )


SQL_PERIOD_REPORT_SQL = """
SELECT category, customer_type, sum(s.revenue) AS revenue, sum(units_sold)::BIGINT AS units,
       count(DISTINCT product_id) AS products_sold
FROM daily_sales s JOIN products USING (product_id)
WHERE sale_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
GROUP BY category, customer_type HAVING sum(s.revenue) > 0
"""


def weighted_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign daily revenue per product and warehouse to customer segments according to the segment weights."""
    daily_position_sales = sales.aggregate_daily_position_sales(
        Tables(spark, data_dir).sales
    ).drop("units")
    return sales.assign_weighted_segments(daily_position_sales, sales.SALES_KEY)
