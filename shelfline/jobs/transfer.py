"""Data ingestion and export jobs."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from shelfline.concurrency import run_concurrently
from shelfline.functions.dates import month_start
from shelfline.functions.measures import sum_money
from shelfline.jobs.workspace import Outputs, Workspace
from shelfline.operators import intake
from shelfline.operators.frames import union_by_name
from shelfline.operators.sales import sort_sales_by_date
from shelfline.sources.column_reports import profile_columns
from shelfline.sources.csv_layouts import ColumnMetrics
from shelfline.sources.database import open_database, save_table
from shelfline.sources.drift import read_drifted_csv
from shelfline.sources.files import read_csv, table_path
from shelfline.sources.incremental import MergeTable, month_partition
from shelfline.sources.inference import column_kinds, kind_measures
from shelfline.sources.landing import read_delivery
from shelfline.sources.schemas import (
    BIGINT,
    DATASET_TABLES,
    SCHEMAS,
    STRING,
    create_empty_df,
    quoted,
    schema,
)
from shelfline.sources.storage import exists, persisted

log = logging.getLogger(__name__)

_LISTING_SCHEMA = schema(
    table_name=STRING, source_format=STRING, row_count=BIGINT, null_cells=BIGINT
)
_DRIFT_WARNINGS = {
    "missing": "No file of %s has the column %s; it will be null",
    "partial": "Some files of %s lack the column %s; it will be null for their rows",
    "extra": "The files of %s have the undeclared column %s; it will be kept",
}


def table_size_aggregates(df: DataFrame) -> list[Column]:
    """Return aggregate expressions for the row count and the total null count across all columns."""
    non_null_cells = sum((count(quoted(name)) for name in df.columns), lit(0))
    return [
        count("*").alias("row_count"),
        (count("*") * len(df.columns) - non_null_cells).alias("null_cells"),
    ]


def load_landing_folder(
    workspace: Workspace,
    database: str = "shelfline",
    tables: Sequence[str] = DATASET_TABLES,
    line_breaks: bool | None = None,
) -> Outputs:
    """Load Parquet or CSV files into catalog tables, skipping missing ones, and write a load summary.

    The input directory is the landing zone. The output directory holds the table files and can be used as the input
    of any other job. Undeclared columns are preserved. Tables are loaded concurrently, and each is replaced
    atomically. See `detect_csv_layouts` for `line_breaks`.
    """
    spark = workspace.spark

    def load_table(name: str) -> DataFrame:
        summary_df = spark.range(1, numPartitions=1).select(
            lit(name).alias("table_name")
        )
        delivery = read_delivery(
            spark, workspace.input_dir, name, line_breaks, keep_extra=True
        )
        if delivery is None:
            log.warning(
                "No Parquet or CSV files for %s in %s; skipping it",
                name,
                workspace.input_dir,
            )
            return summary_df.withColumn("source_format", lit("missing"))
        # Collect the counts during the write. Spark records each task's metrics once, even if the task is retried.
        observation = Observation()
        observed_df = delivery.rows.observe(
            observation, *table_size_aggregates(delivery.rows)
        )
        save_table(observed_df, f"{database}.{name}", workspace.table_path(name))
        load_stats = {"source_format": delivery.file_format, **observation.get}
        return summary_df.withColumns(
            {column: lit(value) for column, value in load_stats.items()}
        )

    open_database(spark, database, workspace.output_dir)
    summaries = run_concurrently(
        spark, {name: partial(load_table, name) for name in tables}
    )
    return workspace.report(
        loaded_tables=union_by_name(
            [create_empty_df(spark, _LISTING_SCHEMA), *summaries.values()]
        )
    )


def load_drifted_files(
    workspace: Workspace,
    database: str = "shelfline",
    tables: Sequence[str] = tuple(SCHEMAS),
) -> Outputs:
    """Load CSV files with missing, reordered or new columns into catalog tables and report the schema drift.

    The input directory is the landing zone. Each `<table>.csv` in it is either a single file or a directory of files
    whose headers may differ. Undeclared columns are preserved.
    """
    spark = workspace.spark

    def load_table(name: str) -> DataFrame:
        df, column_statuses = read_drifted_csv(
            spark, table_path(workspace.input_dir, name, "csv"), name
        )
        for column, status in column_statuses.items():
            if status in _DRIFT_WARNINGS:
                log.warning(_DRIFT_WARNINGS[status], name, column)
        saved_df = save_table(df, f"{database}.{name}", workspace.table_path(name))
        return profile_columns(saved_df, column_statuses).select(
            lit(name).alias("table_name"), "*"
        )

    available_tables = [
        name
        for name in tables
        if exists(spark, table_path(workspace.input_dir, name, "csv"))
    ]
    if not available_tables:
        raise FileNotFoundError(f"There are no CSV tables in {workspace.input_dir}")
    open_database(spark, database, workspace.output_dir)
    reports = run_concurrently(
        spark, {name: partial(load_table, name) for name in available_tables}
    )
    return workspace.report(schema_drift=union_by_name(reports.values()))


def profile_csv_files(
    workspace: Workspace,
    tables: Sequence[str] = DATASET_TABLES,
    line_breaks: bool | None = None,
) -> Outputs:
    """Report the columns and inferred types of each `<table>.csv` in the input directory."""

    def profile_table(name: str) -> DataFrame:
        path = table_path(workspace.input_dir, name, "csv")
        metrics = ColumnMetrics(kind_measures)
        raw_df = read_csv(workspace.spark, path, line_breaks=line_breaks, tally=metrics)
        return column_kinds(raw_df, metrics).select(lit(name).alias("table_name"), "*")

    profiles = run_concurrently(
        workspace.spark, {name: partial(profile_table, name) for name in tables}
    )
    return workspace.report(
        csv_columns=union_by_name(profiles[name] for name in tables)
    )


def ingest_sales(workspace: Workspace) -> Outputs:
    """Write the valid lines of the sales files as typed rows and quarantine the invalid ones."""
    with persisted(
        intake.validate_sales_lines(workspace.inputs.sales_lines)
    ) as validated_df:
        return workspace.store(
            accepted_sales=intake.accepted_sales(validated_df),
            quarantined_lines=intake.rejected_lines(validated_df),
        )


def correct_sales(workspace: Workspace) -> Outputs:
    """Merge new days, corrections and deletions from the sales files into the daily totals table.

    The first run initializes the table from the sales history. Later runs rewrite only the affected month partitions.
    The merge is idempotent and does not depend on the order in which files arrive.
    """
    tables = workspace.inputs
    totals_table = MergeTable(
        workspace.spark,
        workspace.table_path("sales_totals"),
        intake.TOTALS_SCHEMA,
        month_partition("sale_date"),
    )
    if not totals_table.exists():
        totals_table.replace(intake.compute_booked_totals(tables.sales))
    accepted_df = intake.accepted_sales(intake.validate_sales_lines(tables.sales_lines))
    totals_table.merge(
        intake.get_latest_corrections(accepted_df), intake.apply_corrections
    )
    return {"sales_totals": intake.get_current_totals(totals_table.read())}


def export_sales(workspace: Workspace) -> Outputs:
    """Export sales sorted by date as CSV and Parquet, and report monthly control totals read back from each copy."""
    sales_df = workspace.inputs.sales
    # The file row index breaks ties between exact duplicates, so a large number of them cannot skew a single task.
    row_index = sales_df.metadataColumn("_metadata").getField("row_index")
    exports = workspace.publish_in_order(
        "daily_sales", sort_sales_by_date(sales_df, [row_index], sales_df.count())
    )
    totals_df = (
        union_by_name(
            df.withColumn("file_format", lit(file_format))
            for file_format, df in exports.items()
        )
        .groupBy("file_format", month_start("sale_date").alias("sale_month"))
        .agg(
            count("*").alias("row_count"),
            F.sum("units_sold").alias("units"),
            sum_money("revenue").alias("revenue"),
            sum_money("profit").alias("profit"),
            count_if(col("customer_type").isNull()).alias("null_customer_rows"),
        )
    )
    return workspace.report(export_totals=totals_df)
