"""Product catalog queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfline.jobs.planning import build_catalog
from shelfline.jobs.workspace import Workspace
from shelfline.operators import catalog
from shelfline.plans.sql_fragments import cents_sql, half_even_sql, reorder_point_sql
from shelfline.sources.tables import Tables


def catalog_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog built from drafts, and return each product's ID, name, pricing and inventory policy."""
    return build_catalog(Workspace.scratch(spark, data_dir))["products"].select(
        "draft_id",
        "product_id",
        "product_name",
        "unit_price",
        "unit_cost",
        col("margin_pct").cast("decimal(18,1)"),
        "safety_stock_days",
        "reorder_point_units",
    )


CATALOG_BUILD_SQL = f"""
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (ORDER BY draft_id) AS catalog_number,
           row_number() OVER (PARTITION BY category ORDER BY draft_id) AS model_number,
           price_variation::DECIMAL(38, 6)
               * CASE tier WHEN 'Budget' THEN 0.8 WHEN 'Standard' THEN 1.0 WHEN 'Premium' THEN 1.3 END AS factor
    FROM catalog_drafts
), spelled(draft_id, rest, letters) AS (
    SELECT draft_id, model_number, '' FROM numbered
    UNION ALL
    SELECT draft_id, (rest - 1) // 26, chr((65 + (rest - 1) % 26)::INT) || letters FROM spelled WHERE rest > 0
), priced AS (
    SELECT *, {cents_sql("factor * base_price")} AS unit_price, {cents_sql("factor * base_cost")} AS unit_cost
    FROM numbered JOIN spelled USING (draft_id) WHERE rest = 0
)
SELECT draft_id, upper(category[1:3]) || printf('-%03d', catalog_number) AS product_id,
       replace(category, '-', ' ') || ' ' || tier || ' Model-' || letters AS product_name, unit_price, unit_cost,
       {half_even_sql("(unit_price - unit_cost) * 100000", "nullif(unit_price, 0) * 100")} * 0.1 AS margin_pct,
       {half_even_sql("supply_days_target", "2")}::INT AS safety_stock_days,
       {reorder_point_sql("15")} AS reorder_point_units
FROM priced
"""


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product counts and price statistics by category, tier and supplier, and overall."""
    return catalog.catalog_summary(Tables(spark, data_dir).products)


_PRICE_STATS_SQL = """
count(*) AS product_count, min(unit_price) AS min_price, max(unit_price) AS max_price, avg(unit_price) AS avg_price,
avg(margin_pct) AS avg_margin_pct
"""

CATALOG_SUMMARY_SQL = f"""
SELECT 'all' AS dimension, 'all' AS dimension_value, {_PRICE_STATS_SQL} FROM products
UNION ALL SELECT 'category', category, {_PRICE_STATS_SQL} FROM products GROUP BY 2
UNION ALL SELECT 'tier', tier, {_PRICE_STATS_SQL} FROM products WHERE tier IS NOT NULL GROUP BY 2
UNION ALL SELECT 'supplier', supplier_id, {_PRICE_STATS_SQL} FROM products WHERE supplier_id IS NOT NULL GROUP BY 2
"""


def supplier_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign a sourcing rule and supplier to each draft."""
    return catalog.assign_suppliers(Tables(spark, data_dir).drafts).select(
        "draft_id", "sourcing_rule", "supplier_id"
    )
