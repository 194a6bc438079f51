"""Streaming jobs that ingest sales files and aggregate sales."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, explode, lit

from shelfline.concurrency import run_concurrently
from shelfline.functions.dates import week_start
from shelfline.functions.measures import sum_money
from shelfline.jobs.workspace import Outputs, Workspace
from shelfline.operators import intake
from shelfline.operators.frames import left_join_dimension
from shelfline.sources.incremental import hash_partition, month_partition
from shelfline.sources.storage import persisted
from shelfline.streaming.runner import Pace, RunningSums, open_batch_log, run_stream


def ingest_sales(workspace: Workspace, pace: Pace = Pace()) -> Outputs:
    """Store valid lines and quarantine invalid ones exactly once as files arrive, with one audit row per file."""
    lines = intake.validate_sales_lines(
        workspace.inputs.stream("sales_csv_lines", pace.files_per_batch)
    )
    accepted_log = open_batch_log(
        workspace, "streamed_sales", intake.accepted_sales(lines).schema, "sale_date"
    )
    rejected_log = open_batch_log(
        workspace,
        "streamed_quarantine",
        intake.rejected_lines(lines).schema,
        "received_at",
    )
    key = ["file_name"]
    audit = RunningSums(
        workspace,
        "file_audit",
        intake.file_audit(lines).schema,
        key,
        hash_partition(key),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            write_tasks = {
                "accepted": partial(
                    accepted_log.append, intake.accepted_sales(batch_df), batch_id
                ),
                "rejected": partial(
                    rejected_log.append, intake.rejected_lines(batch_df), batch_id
                ),
                "audit": partial(audit.add, intake.file_audit(batch_df), batch_id),
            }
            run_concurrently(batch_df.sparkSession, write_tasks)

    run_stream(workspace, "sales_ingest", lines, process_batch, pace)
    return {
        "file_audit": audit.read(),
        "streamed_sales": accepted_log.read(),
        "streamed_quarantine": rejected_log.read(),
    }


def aggregate_daily_category_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate transactions, units, revenue and profit by day and category. Unknown products get a null category."""
    count_aggs = [F.sum(name).alias(name) for name in ("num_transactions", "units")]
    amount_aggs = [sum_money(name).alias(name) for name in ("revenue", "profit")]
    daily_product_sales = (
        sales.withColumns({"num_transactions": lit(1), "units": col("units_sold")})
        .groupBy("sale_date", "product_id")
        .agg(*count_aggs, *amount_aggs)
    )
    sales_with_category = left_join_dimension(
        daily_product_sales, products, "product_id", "category"
    )
    return sales_with_category.groupBy("sale_date", "category").agg(
        *count_aggs, *amount_aggs
    )


def track_category_revenue(workspace: Workspace, pace: Pace = Pace()) -> Outputs:
    """Maintain daily revenue and profit per category. Rows count toward their sale_date however late they arrive."""
    tables = workspace.inputs
    sales = tables.stream("daily_sales", pace.files_per_batch)
    output_schema = aggregate_daily_category_sales(sales, tables.products).schema
    totals = RunningSums(
        workspace,
        "category_revenue",
        output_schema,
        ["sale_date", "category"],
        month_partition("sale_date"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.add(aggregate_daily_category_sales(batch_df, tables.products), batch_id)

    run_stream(workspace, "category_revenue", sales, process_batch, pace)
    return {"category_revenue": totals.read()}


def rolling_demand(sales: DataFrame, weeks: int = 4) -> DataFrame:
    """Aggregate each product's demand over sliding windows of `weeks` weeks that start every Monday.

    Sales are pre-aggregated by week, so only the weekly totals are exploded into the overlapping windows.
    """
    return (
        sales.groupBy("product_id", week_start("sale_date").alias("week"))
        .agg(
            F.sum("units_sold").alias("units"),
            F.sum("revenue").alias("revenue"),
            count("*").alias("rows"),
        )
        .withColumn("days_back", explode(lit([7 * week for week in range(weeks)])))
        .groupBy("product_id", date_sub("week", "days_back").alias("window_start"))
        .agg(
            F.sum("units").alias("units"),
            sum_money("revenue").alias("revenue"),
            F.sum("rows").alias("num_transactions"),
        )
    )


def track_rolling_demand(workspace: Workspace, pace: Pace = Pace()) -> Outputs:
    """Maintain each product's demand over four-week windows that slide by one week."""
    sales = workspace.inputs.stream("daily_sales", pace.files_per_batch)
    key = ["product_id", "window_start"]
    totals = RunningSums(
        workspace,
        "rolling_demand",
        rolling_demand(sales).schema,
        key,
        month_partition("window_start"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.add(rolling_demand(batch_df), batch_id)

    run_stream(workspace, "rolling_demand", sales, process_batch, pace)
    return {"rolling_demand": totals.read()}
