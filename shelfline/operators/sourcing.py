"""Supplier comparison and selection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, when

from shelfline.functions.measures import exact, cast_money
from shelfline.operators.frames import inner_join_dimension
from shelfline.operators.inventory import get_latest_snapshots
from shelfline.operators.procurement import deduplicate_orders

# Supplier score weights for price, lead time (applied only when stock is low) and reliability.
PRICE_WEIGHT = 0.6
SPEED_WEIGHT = 0.3
RELIABILITY_WEIGHT = 0.1


def supplier_alternatives(
    orders: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Pair each order for a catalog product with every supplier other than the one it was placed with.

    The result is nearly a cross join of orders and suppliers, so prefer `compute_supplier_switch_savings` to find
    savings.
    """
    order_cols = [
        "order_id",
        "product_id",
        "supplier_id",
        "units_ordered",
        "total_cost",
        "lead_time_actual",
    ]
    base_cost = col("unit_cost").alias("product_base_cost")
    enriched_orders = inner_join_dimension(
        orders.select(order_cols), products, "product_id", "category", base_cost
    )
    alt_suppliers = suppliers.select("supplier_id", "lead_time_days").toDF(
        "alt_supplier_id", "alt_lead_time"
    )
    pairs = enriched_orders.join(
        alt_suppliers, col("alt_supplier_id") != col("supplier_id")
    )
    return pairs.select(
        *order_cols, "category", "product_base_cost", *alt_suppliers.columns
    )


def aggregate_quoted_prices(quotes: DataFrame) -> DataFrame:
    """Return the lowest_price and highest_price quoted for each product and supplier.

    This limits each product to one row per supplier, regardless of how many quotes it has.
    """
    return (
        quotes.filter(col("alt_unit_cost").isNotNull())
        .groupBy("product_id", "supplier_id")
        .agg(
            F.min("alt_unit_cost").alias("lowest_price"),
            F.max("alt_unit_cost").alias("highest_price"),
        )
    )


def compute_supplier_switch_savings(
    orders: DataFrame,
    quotes: DataFrame,
    suppliers: DataFrame,
    min_savings_rate: float = 0.05,
    max_gap_days: int = 7,
) -> DataFrame:
    """Find the alternative supplier with the largest savings for each deduplicated order.

    A quote is eligible if it saves more than `min_savings_rate` of the order's cost and its supplier's lead time is
    within plus or minus `max_gap_days` of the order's actual lead time. Ties are broken by the lowest supplier ID.
    """
    offers = aggregate_quoted_prices(quotes).join(suppliers, "supplier_id", "left_semi")
    lead_times = suppliers.select(
        col("supplier_id").alias("alt_supplier_id"), "lead_time_days"
    )
    units = col("units_ordered")
    cost = col("total_cost")
    # For returns (negative units), the best price is the highest.
    price = when(units < 0, col("highest_price")).otherwise(col("lowest_price"))
    savings = cast_money(cost - price * units)
    is_eligible = (
        (col("alt_supplier_id") != col("supplier_id"))
        & (F.abs(col("lead_time_days") - col("lead_time_actual")) <= max_gap_days)
        & (savings > exact(min_savings_rate) * cost)
    )
    offer = struct(
        "alt_supplier_id",
        price.alias("alt_unit_cost"),
        savings.alias("potential_savings"),
    )
    return (
        deduplicate_orders(
            orders,
            "product_id",
            "supplier_id",
            "units_ordered",
            "total_cost",
            "lead_time_actual",
        )
        .join(offers.withColumnRenamed("supplier_id", "alt_supplier_id"), "product_id")
        .join(lead_times, "alt_supplier_id")
        .filter(is_eligible)
        .groupBy("order_id")
        .agg(min_by(offer, struct(-savings, "alt_supplier_id")).alias("best"))
        .select("order_id", "best.*")
    )


def supplier_selection(
    quotes: DataFrame, suppliers: DataFrame, products: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Select the highest-scoring supplier for each quoted product, breaking ties by the lowest supplier ID.

    Lead time affects the score only for urgent products: those with a position whose latest stock count is at or
    below its reorder point. Price, lead time and reliability are not normalized before weighting.
    """
    urgent_products = (
        get_latest_snapshots(snapshots)
        .filter(col("units_on_hand") <= col("reorder_point"))
        .select("product_id", lit(1).alias("urgency"))
        .distinct()
    )
    score = (
        exact(RELIABILITY_WEIGHT) * col("reliability_score")
        - exact(PRICE_WEIGHT) * col("lowest_price")
        - exact(SPEED_WEIGHT) * (col("urgency") * col("lead_time_days"))
    )
    offer = struct(
        "supplier_id",
        col("lowest_price").alias("alt_unit_cost"),
        score.cast("double").alias("score"),
    )
    best_offers = (
        aggregate_quoted_prices(quotes)
        .join(suppliers, "supplier_id")
        .join(urgent_products, "product_id", "left")
        .fillna({"urgency": 0})
        .groupBy("product_id", "urgency")
        .agg(min_by(offer, struct(-score, "supplier_id")).alias("best"))
    )
    is_switch = ~col("best.supplier_id").eqNullSafe(col("supplier_id"))
    return inner_join_dimension(
        best_offers, products, "product_id", "supplier_id"
    ).select("product_id", "urgency", "best.*", is_switch.alias("is_switch"))
