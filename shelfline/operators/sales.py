"""Sales by product, category, warehouse and customer segment.

All sales rows are included, even duplicates and returns. Rows are pre-aggregated per product before joining
to the catalog, so best sellers do not skew the join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    row_number,
)

from shelfline.functions.choice import weighted_choice
from shelfline.functions.dates import Period, month_start
from shelfline.functions.measures import (
    from_hundredths,
    to_hundredths,
    mean,
    cast_money,
    sum_money,
    trend_slope,
)
from shelfline.operators.day_blocks import aggregate_by_day
from shelfline.operators.frames import inner_join_dimension, compute_num_partitions
from shelfline.operators.ranking import add_row_numbers, top_k
from shelfline.sources.schemas import POSITION_KEY

SALES_KEY = ["sale_date", *POSITION_KEY]

# Share of sales attributed to each customer segment.
CUSTOMER_MIX = {
    "Retail-Chain": 0.45,
    "Small-Business": 0.25,
    "Direct-Consumer": 0.20,
    "Enterprise": 0.10,
}


def add_sales_financials(sales: DataFrame) -> DataFrame:
    """Add revenue, cost_of_goods and profit from units sold, unit price and unit cost. Null costs stay null."""
    revenue = cast_money(col("units_sold") * col("unit_price"))
    cost = cast_money(col("units_sold") * col("unit_cost"))
    return sales.withColumns(
        {
            "revenue": revenue,
            "cost_of_goods": cost,
            "profit": cast_money(revenue - cost),
        }
    )


def sales_totals(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Return total `units` and `revenue`, grouped by `keys`."""
    return sales.groupBy(*keys).agg(
        F.sum("units_sold").alias("units"), sum_money("revenue").alias("revenue")
    )


def daily_units(sales: DataFrame, *keys: str) -> DataFrame:
    """Return total `units`, grouped by sale_date and `keys`."""
    return aggregate_by_day(
        sales.withColumnRenamed("units_sold", "units"), keys, "sale_date", units=F.sum
    )


def aggregate_daily_position_sales(sales: DataFrame) -> DataFrame:
    """Return total `units` and `revenue`, grouped by sale_date and position."""
    measures = sales.select(
        *SALES_KEY,
        col("units_sold").alias("units"),
        to_hundredths("revenue").alias("revenue")
    )
    totals = aggregate_by_day(
        measures, POSITION_KEY, "sale_date", units=F.sum, revenue=F.sum
    )
    return totals.withColumn("revenue", from_hundredths("revenue"))


def filter_to_period(
    facts: DataFrame, date_col: str, period: Period, products: DataFrame | None = None
) -> DataFrame:
    """Filter to rows whose `date_col` is within the period and, optionally, whose product is in `products`."""
    filtered = facts.filter(period.covers(date_col))
    return (
        filtered
        if products is None
        else filtered.join(products, "product_id", "left_semi")
    )


def sales_period_extract(
    sales: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    category: str,
    period: Period,
) -> DataFrame:
    """Return a category's sales in a period with product and supplier details, excluding unmatched suppliers."""
    category_products = products.filter(col("category") == category)
    product_cols = ["product_name", "tier", "supplier_id"]
    category_sales = inner_join_dimension(
        filter_to_period(sales, "sale_date", period),
        category_products,
        "product_id",
        *product_cols
    )
    return inner_join_dimension(
        category_sales, suppliers, "supplier_id", "supplier_name"
    ).select(
        *SALES_KEY, "units_sold", "revenue", "profit", *product_cols, "supplier_name"
    )


def sort_sales_by_date(
    sales: DataFrame,
    tie_breakers: Sequence[Column | str] = tuple(POSITION_KEY),
    rows: int = 0,
) -> DataFrame:
    """Sort sales globally by date. The tie-breakers let a high-volume date span multiple partitions.

    Pass the row count, or an upper bound, as `rows` to use enough partitions for each to be sorted in memory.
    """
    sort_keys = ["sale_date", *tie_breakers]
    num_partitions = compute_num_partitions(sales, rows)
    if num_partitions == compute_num_partitions(sales):
        return sales.orderBy(*sort_keys)
    return sales.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )


def aggregate_warehouse_sales(sales: DataFrame) -> DataFrame:
    """Return units and revenue per warehouse, including IDs missing from the warehouse dimension."""
    return sales_totals(sales, "warehouse_id")


def category_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Rank categories by total revenue, breaking ties by name."""
    totals = (
        inner_join_dimension(
            sales_totals(sales, "product_id"), products, "product_id", "category"
        )
        .groupBy("category")
        .agg(sum_money("revenue").alias("total_revenue"))
    )
    ranked = add_row_numbers(totals, "place", [desc("total_revenue"), "category"])
    return ranked.withColumn("place", col("place").cast("int"))


def top_products(sales: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` catalog products by revenue, breaking ties by product ID."""
    product_cols = ["product_name", "category", "tier"]
    revenues = inner_join_dimension(
        sales_totals(sales, "product_id"), products, "product_id", *product_cols
    )
    return top_k(revenues, k, [desc("revenue"), "product_id"]).select(
        "product_id", "place", *product_cols, col("revenue").alias("total_revenue")
    )


def product_performance(
    sales: DataFrame, products: DataFrame, k: int = 20, summed: DataFrame | None = None
) -> DataFrame:
    """Return `top_products` with total units, profit, days with sales and the unweighted mean selling price.

    Counting distinct days is expensive, so it runs in a second pass over only the top `k` products. Pass sales
    pre-aggregated per product as `summed` to skip the first scan of `sales`.
    """
    top_sellers = top_products(sales if summed is None else summed, products, k)
    return (
        sales.join(broadcast(top_sellers), "product_id")
        .groupBy(*top_sellers.columns)
        .agg(
            F.sum("units_sold").alias("total_units"),
            sum_money("profit").alias("total_profit"),
            count_distinct("sale_date").alias("days_with_sales"),
            mean("unit_price").alias("avg_price"),
        )
    )


def compute_product_growth_trends(sales: DataFrame) -> DataFrame:
    """Compute each product's mean monthly revenue and trend slope in revenue per month.

    Months without sales are skipped, and the remaining months are treated as consecutive.
    """
    month_index = (
        row_number().over(Window.partitionBy("product_id").orderBy("sale_month")) - 1
    )
    return (
        sales_totals(sales, "product_id", month_start("sale_date").alias("sale_month"))
        .withColumn("step", month_index)
        .groupBy("product_id")
        .agg(
            count("*").alias("months_with_sales"),
            mean("revenue").alias("mean_monthly_revenue"),
            trend_slope("step", "revenue").alias("slope"),
        )
    )


def assign_weighted_segments(
    df: DataFrame,
    key_cols: Sequence[str],
    weights: Mapping[str, float] = CUSTOMER_MIX,
    name: str = "segment",
) -> DataFrame:
    """Assign rows to segments in proportion to `weights`, deterministically based on `key_cols`."""
    return df.withColumn(name, weighted_choice(key_cols, weights))
