"""Small fact table aggregates shared by the data quality checks, summary and control totals."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from shelfline.concurrency import run_concurrently
from shelfline.functions.measures import sum_money, total
from shelfline.operators.inventory import is_stockout
from shelfline.sources.storage import materialized
from shelfline.sources.tables import Tables


def aggregate_sales_by_day(sales: DataFrame) -> DataFrame:
    """Return revenue, profit, units and transaction count per sale date."""
    return sales.groupBy("sale_date").agg(
        sum_money("revenue").alias("daily_revenue"),
        sum_money("profit").alias("daily_profit"),
        F.sum("units_sold").alias("daily_units"),
        count("*").alias("num_transactions"),
    )


def aggregate_stock_totals(snapshots: DataFrame) -> DataFrame:
    """Return one row with total units on hand and the number of snapshots, stockouts and negative or null counts."""
    return snapshots.agg(
        count("*").alias("snapshot_rows"),
        total("units_on_hand").alias("units"),
        count_if(is_stockout()).alias("stockout_days"),
        (count("*") - count_if(col("units_on_hand") >= 0)).alias("bad_counts"),
    )


def aggregate_orders_by_supplier(orders: DataFrame) -> DataFrame:
    """Return order row counts, units and spend per supplier.

    `flagged` counts rows where on_time is not null, and `punctual` counts rows where it is true.
    """
    return orders.groupBy("supplier_id").agg(
        count("*").alias("order_rows"),
        count("units_ordered").alias("sized_rows"),
        F.sum("units_ordered").alias("units"),
        sum_money("total_cost").alias("spend"),
        count_if("on_time").alias("punctual"),
        count("on_time").alias("flagged"),
    )


class FactAggregates(NamedTuple):
    """One aggregate per fact table, bounded in size by the number of dates and suppliers."""

    daily: DataFrame
    stock: DataFrame
    by_supplier: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> FactAggregates:
        """Scan each fact table once and materialize its aggregate."""
        aggregates = cls(
            aggregate_sales_by_day(tables.sales),
            aggregate_stock_totals(tables.snapshots),
            aggregate_orders_by_supplier(tables.orders),
        )
        write_tasks = {
            name: partial(materialized, df) for name, df in aggregates._asdict().items()
        }
        return cls(**run_concurrently(tables.spark, write_tasks))
