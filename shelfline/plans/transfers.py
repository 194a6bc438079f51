"""Queries that ingest sales files and export the sales history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfline.jobs import transfer
from shelfline.jobs.workspace import Workspace
from shelfline.operators import intake
from shelfline.operators.frames import union_by_name

JUDGED_LINES_SQL = r"""
WITH split AS (
    SELECT *, regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){7}') AS well_shaped,
           [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)] AS f
    FROM sales_csv_lines
), judged AS (
    SELECT *, CASE
        WHEN coalesce(line_text, '') = '' OR starts_with(line_text, 'sale_date,') THEN 'skipped'
        WHEN NOT well_shaped THEN 'bad_shape'
        WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d') AND year(try_cast(f[1] AS DATE)) > 0
            AND f[2] IS NOT NULL AND f[3] IS NOT NULL AND regexp_full_match(f[4], '-?\d{1,6}')
            AND regexp_full_match(f[5], '\d{1,8}(\.\d\d?)?')
            AND regexp_full_match(coalesce(f[6], '0'), '\d{1,8}(\.\d\d?)?') THEN 'ok'
        ELSE 'bad_value' END AS status
    FROM split
)
SELECT file_name, received_at, line_id, status, g[1]::DATE AS sale_date, g[2] AS product_id, g[3] AS warehouse_id,
       g[4]::BIGINT AS units_sold, g[5]::DECIMAL(18, 2) AS unit_price, g[6]::DECIMAL(18, 2) AS unit_cost,
       g[7] AS customer_type, units_sold * unit_price AS revenue, units_sold * unit_cost AS cost_of_goods,
       revenue - cost_of_goods AS profit
FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS g FROM judged)
"""


def sales_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid sales lines, quarantine invalid ones, and return each line's status and parsed values."""
    outputs = transfer.ingest_sales(Workspace.scratch(spark, data_dir))
    lines = union_by_name(
        [
            outputs["accepted_sales"].withColumn("status", lit(intake.OK)),
            outputs["quarantined_lines"],
        ]
    )
    return lines.select(
        "line_id", "status", *intake.LINE_FIELDS, "revenue", "cost_of_goods", "profit"
    )


SALES_CSV_INGEST_SQL = f"SELECT * EXCLUDE (file_name, received_at) FROM ({JUDGED_LINES_SQL}) WHERE status <> 'skipped'"


def sales_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily sales totals, upsert corrections from the sales files, and return the merged table."""
    return transfer.correct_sales(Workspace.scratch(spark, data_dir))["sales_totals"]


SALES_CORRECTIONS_UPSERT_SQL = f"""
WITH booked AS (
    SELECT sale_date, product_id, warehouse_id, sum(units_sold)::BIGINT AS units_sold, sum(revenue) AS revenue
    FROM daily_sales GROUP BY ALL
), sent AS (
    SELECT * FROM ({JUDGED_LINES_SQL}) WHERE status = 'ok'
    QUALIFY row_number()
        OVER (PARTITION BY sale_date, product_id, warehouse_id ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT sale_date, product_id, warehouse_id, coalesce(sent.units_sold, booked.units_sold) AS units_sold,
       coalesce(sent.revenue, booked.revenue) AS revenue,
       CASE WHEN line_id IS NULL THEN 'kept' WHEN booked.revenue IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM booked FULL JOIN sent USING (sale_date, product_id, warehouse_id) WHERE sent.units_sold IS DISTINCT FROM 0
"""


def sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sales sorted by date to CSV and Parquet, and return monthly control totals for each format."""
    return transfer.export_sales(Workspace.scratch(spark, data_dir))["export_totals"]


SALES_EXPORT_SQL = """
SELECT unnest(['csv', 'parquet']) AS file_format, *
FROM (
    SELECT date_trunc('month', sale_date)::DATE AS sale_month, count(*) AS row_count, sum(units_sold)::BIGINT AS units,
           sum(revenue) AS revenue, coalesce(sum(profit), 0) AS profit,
           count(*) - count(customer_type) AS null_customer_rows
    FROM daily_sales GROUP BY 1
)
"""
