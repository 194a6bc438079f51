"""Streaming jobs over inventory snapshots."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfline.concurrency import run_concurrently
from shelfline.functions.measures import sum_money
from shelfline.jobs.workspace import Outputs, Workspace
from shelfline.operators.frames import salted_join, repartition_by_key, union_by_name
from shelfline.operators.inventory import (
    SNAPSHOT_KEY,
    is_stockout,
    get_latest_snapshots,
    shortage_units,
)
from shelfline.operators.sales import SALES_KEY
from shelfline.sources.files import table_path
from shelfline.sources.incremental import ChangeLog, month_partition
from shelfline.sources.schemas import (
    BIGINT,
    DATE,
    BOOLEAN,
    POSITION_KEY,
    STRING,
    schema,
)
from shelfline.sources.storage import persisted
from shelfline.streaming.runner import (
    Pace,
    open_batch_log,
    open_merge_table,
    run_stream,
)

_CURRENT_STOCK_SCHEMA = schema(
    product_id=STRING,
    warehouse_id=STRING,
    snapshot_date=DATE,
    units_on_hand=BIGINT,
    units_on_order=BIGINT,
    alert=BOOLEAN,
    shortage_units=BIGINT,
)


def _with_alerts(latest_snapshots: DataFrame, products: DataFrame) -> DataFrame:
    # Spark disables adaptive query execution in stateful streams, so salt the join to handle skewed products.
    return salted_join(
        latest_snapshots, products, ["product_id"], "warehouse_id"
    ).select(
        *latest_snapshots.columns,
        (shortage_units() > 0).alias("alert"),
        shortage_units().alias("shortage_units")
    )


def read_current_stock(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table that `track_current_stock` maintains in `output_dir`, as of its last committed batch."""
    return ChangeLog(
        spark,
        table_path(output_dir, "current_stock"),
        _CURRENT_STOCK_SCHEMA,
        POSITION_KEY,
    ).read()


def track_current_stock(
    workspace: Workspace, pace: Pace = Pace(), compact_every: int = 100
) -> Outputs:
    """Maintain each position's latest snapshot and reorder alert, even when snapshots arrive out of order.

    This is a streaming aggregation: its state is one row per position and does not grow over time. Each batch appends
    only the affected positions, and these changes are compacted into the table every `compact_every` batches.
    Downstream consumers should read the table with `read_current_stock`.
    """
    tables = workspace.inputs
    snapshots = tables.stream("inventory_snapshots", pace.files_per_batch)
    latest_snapshots = get_latest_snapshots(
        snapshots.select(*SNAPSHOT_KEY, "units_on_hand", "units_on_order")
    )
    stock = ChangeLog(
        workspace.spark,
        workspace.table_path("current_stock"),
        _CURRENT_STOCK_SCHEMA,
        POSITION_KEY,
        compact_every,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            stock.upsert(_with_alerts(batch_df, tables.products))

    run_stream(
        workspace,
        "current_stock",
        latest_snapshots,
        process_batch,
        pace,
        output_mode="update",
    )
    return {"current_stock": stock.read()}


def demand_at_risk(
    sales: DataFrame, stockouts: DataFrame, row_count: int = 0
) -> DataFrame:
    """Aggregate sales row count, units and revenue for each position and sale_date with a stockout.

    Stockouts are the build side of the hash join, so a task holds only its stockouts and their totals in memory.
    `row_count`, the combined size of both DataFrames, is used to bound the partition size.
    """
    stockout_keys = (
        repartition_by_key(stockouts.select(SALES_KEY), *SALES_KEY, rows=row_count)
        .distinct()
        .hint("shuffle_hash")
    )
    return (
        repartition_by_key(sales, *SALES_KEY, rows=row_count)
        .join(stockout_keys, SALES_KEY, "left_semi")
        .groupBy(*SALES_KEY)
        .agg(
            count("*").alias("sales_rows"),
            F.sum("units_sold").alias("units_at_risk"),
            sum_money("revenue").alias("revenue_at_risk"),
        )
    )


def track_demand_at_risk(workspace: Workspace, pace: Pace = Pace()) -> Outputs:
    """Maintain the demand booked on days that ended out of stock. Inputs may arrive in any order and arbitrarily late.

    Each batch appends its sales and stockouts to two logs, then recomputes the affected positions and days from them.
    """
    tables = workspace.inputs
    sales = tables.stream("daily_sales", pace.files_per_batch).select(
        *SALES_KEY, "units_sold", "revenue"
    )
    snapshots = tables.stream("inventory_snapshots", pace.files_per_batch)
    stockouts = snapshots.filter(is_stockout()).select(
        col("snapshot_date").alias("sale_date"), *POSITION_KEY
    )
    sales_log = open_batch_log(workspace, "seen_sales", sales.schema, "sale_date")
    stockout_log = open_batch_log(
        workspace, "seen_stockouts", stockouts.schema, "sale_date"
    )
    at_risk_table = open_merge_table(
        workspace,
        "demand_at_risk",
        demand_at_risk(sales, stockouts).schema,
        month_partition("sale_date"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_sale = col("units_sold").isNotNull()
        append_tasks = {
            "sales": partial(sales_log.append, batch_df.filter(is_sale), batch_id),
            "stockouts": partial(
                stockout_log.append, batch_df.filter(~is_sale), batch_id
            ),
        }
        appended = run_concurrently(batch_df.sparkSession, append_tasks)
        new_rows = union_by_name(appended.values())
        prior_sales, prior_stockouts = (
            log.before(batch_id, new_rows) for log in (sales_log, stockout_log)
        )
        row_count = union_by_name([new_rows, prior_sales, prior_stockouts]).count()
        new_sales_keys = (
            repartition_by_key(
                appended["sales"].select(SALES_KEY), *SALES_KEY, rows=row_count
            )
            .distinct()
            .hint("shuffle_hash")
        )
        affected_stockouts = repartition_by_key(
            prior_stockouts, *SALES_KEY, rows=row_count
        ).join(new_sales_keys, SALES_KEY, "left_semi")
        updates = demand_at_risk(
            union_by_name([appended["sales"], prior_sales]),
            union_by_name([appended["stockouts"], affected_stockouts]),
            row_count,
        )
        at_risk_table.upsert(updates, SALES_KEY)

    run_stream(
        workspace,
        "demand_at_risk",
        union_by_name([sales, stockouts]),
        process_batch,
        pace,
    )
    return {"demand_at_risk": at_risk_table.read()}
