"""Predict the probability of late delivery from features available at order time."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    quarter,
)

from shelfline.models.logistic import Features, fit_logistic, log_odds
from shelfline.operators.frames import left_join_dimension
from shelfline.operators.ordering import qualifies_for_discount
from shelfline.operators.procurement import deduplicate_orders
from shelfline.sources.storage import materialized

# Weight of the prior (a supplier's stated reliability), as an equivalent number of delivered orders.
PRIOR_WEIGHT = 20

# Fallback for suppliers with no reliability score.
_DEFAULT_RELIABILITY = 0.9

_ORDER_TIME_COLUMNS = [
    "order_date",
    "product_id",
    "supplier_id",
    "units_ordered",
    "volume_discount_applied",
]


def filter_delivered_before(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return orders placed and delivered before the cutoff that have a non-null `on_time`."""
    return orders.filter(
        (col("order_date") < cutoff) & (col("arrival_date") < cutoff)
    ).dropna(subset="on_time")


def count_supplier_deliveries(delivered_orders: DataFrame) -> DataFrame:
    """Count `deliveries` and `late_deliveries` per supplier after deduplicating orders."""
    return (
        deduplicate_orders(delivered_orders, "supplier_id", "on_time")
        .groupBy("supplier_id")
        .agg(
            count("*").alias("deliveries"),
            count_if(~col("on_time")).alias("late_deliveries"),
        )
    )


def _prior_late_rate() -> Column:
    return 1 - coalesce(
        col("reliability_score").cast("double"), lit(_DEFAULT_RELIABILITY)
    )


def supplier_late_rate() -> Column:
    """Return the supplier's late delivery rate, smoothed towards the prior when it has few deliveries."""
    deliveries, late_deliveries = (
        coalesce(name, lit(0)) for name in ("deliveries", "late_deliveries")
    )
    return (late_deliveries + PRIOR_WEIGHT * _prior_late_rate()) / (
        deliveries + PRIOR_WEIGHT
    )


def _build_features() -> Features:
    units = col("units_ordered")
    return {
        "supplier_record": log_odds(supplier_late_rate(), margin=0.005),
        "supplier_claim": _prior_late_rate(),
        "is_bulk": coalesce(qualifies_for_discount(units), "volume_discount_applied"),
        "log_weight": log1p(
            greatest(units * col("weight_kg").cast("double"), lit(0.0))
        ),
        "in_peak_season": quarter("order_date") == 4,
    }


def late_delivery_risk(
    orders: DataFrame, suppliers: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Predict `late_risk` for orders placed on or after the cutoff, training on orders delivered before it.

    `was_late` is the actual outcome, where known. It is returned for evaluation and does not affect the predictions.
    """
    supplier_stats = count_supplier_deliveries(filter_delivered_before(orders, cutoff))

    def enrich_orders(df: DataFrame) -> DataFrame:
        deduplicated = deduplicate_orders(df, *_ORDER_TIME_COLUMNS, "on_time")
        with_supplier_terms = left_join_dimension(
            deduplicated,
            suppliers,
            "supplier_id",
            "reliability_score",
            "volume_discount_threshold_units",
        )
        return (
            left_join_dimension(
                with_supplier_terms, products, "product_id", "weight_kg"
            )
            .join(supplier_stats, "supplier_id", "left")
            .withColumn("was_late", ~col("on_time"))
        )

    # Leave-one-out: exclude each training row's own outcome from its supplier's counts to avoid target leakage.
    train_df = enrich_orders(filter_delivered_before(orders, cutoff)).withColumns(
        {
            "deliveries": col("deliveries") - 1,
            "late_deliveries": col("late_deliveries") - col("was_late").cast("int"),
        }
    )
    features = _build_features()
    risk = fit_logistic(materialized(train_df), "was_late", features).probability(
        features
    )
    scoring_df = enrich_orders(orders.filter(col("order_date") >= cutoff))
    return scoring_df.select("order_id", "was_late", risk.alias("late_risk"))
