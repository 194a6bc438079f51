"""Streaming ingestion of purchase orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfline.jobs.workspace import Outputs, Workspace
from shelfline.operators.frames import union_by_name
from shelfline.operators.procurement import SUPPLIER_DAY_KEY, aggregate_same_day_orders
from shelfline.sources.incremental import month_partition
from shelfline.streaming.runner import (
    Pace,
    open_batch_log,
    open_merge_table,
    run_stream,
)


def _aggregate_supplier_days(orders: DataFrame) -> DataFrame:
    return aggregate_same_day_orders(orders).select(
        *SUPPLIER_DAY_KEY,
        "num_orders",
        "discounted_orders",
        col("total_cost").alias("spend"),
        "wasted_shipping"
    )


def take_in_orders(workspace: Workspace, pace: Pace = Pace()) -> Outputs:
    """Deduplicate and store orders exactly once, and maintain spend and avoidable shipping cost per supplier and day.

    A resent order keeps its original date, so deduplication only checks stored orders for the dates in the batch.
    """
    orders = workspace.inputs.stream("purchase_orders", pace.files_per_batch)
    order_log = open_batch_log(workspace, "taken_orders", orders.schema, "order_date")
    totals = open_merge_table(
        workspace,
        "supplier_days",
        _aggregate_supplier_days(orders).schema,
        month_partition("order_date"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prior_orders = order_log.before(batch_id, on_days_of=batch_df)
        new_orders = order_log.append(
            batch_df.distinct().join(prior_orders, "order_id", "left_anti"), batch_id
        )
        same_day_orders = prior_orders.join(
            new_orders.select(SUPPLIER_DAY_KEY).distinct(),
            SUPPLIER_DAY_KEY,
            "left_semi",
        )
        totals.upsert(
            _aggregate_supplier_days(union_by_name([new_orders, same_day_orders])),
            SUPPLIER_DAY_KEY,
        )

    run_stream(workspace, "order_intake", orders, process_batch, pace)
    return {"supplier_days": totals.read(), "taken_orders": order_log.read()}
