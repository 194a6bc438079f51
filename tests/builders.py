"""Builders for small test tables. Rows specify only the relevant columns; the rest use default values."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfline.sources.schemas import SCHEMAS

BASE_DATE = date(2023, 1, 1)

# All values are synthetic test data.
COLUMN_DEFAULTS = {
    "product_id": "P1",
    "product_name": "Plain product",
    "category": "Laptops",
    "tier": "Standard",
    "unit_price": 10,
    "unit_cost": 6,
    "base_demand_daily": 2,
    "weight_kg": 1,
    "supply_days_target": 30,
    "reorder_point_multiplier": 1,
    "reorder_point_units": 10,
    "supplier_id": "S1",
    "supplier_name": "Plain supplier",
    "lead_time_days": 14,
    "lead_time_std_dev": 2,
    "moq_units": 1,
    "moq_value": 0,
    "reliability_score": 0.9,
    "volume_discount_threshold_units": 300,
    "volume_discount_pct": 0.03,
    "shipping_cost_per_kg": 2,
    "accepts_rush_orders": False,
    "warehouse_id": "W1",
    "warehouse_name": "Plain warehouse",
    "home_region": "Midlands",
    "max_units": 100_000,
    "max_value_usd": 10_000_000,
    "cost_per_unit_per_month": 0.5,
    "utilization_target_pct": 80,
    "handling_cost_per_unit": 1,
    "start_date": BASE_DATE,
    "event_type": "Promotion",
    "multiplier": 2,
    "duration_days": 4,
    "sale_date": BASE_DATE,
    "units_sold": 1,
    "revenue": 10,
    "snapshot_date": BASE_DATE,
    "units_on_hand": 50,
    "units_on_order": 0,
    "reorder_point": 10,
    "stockout": 0,
    "order_id": "O1",
    "order_date": BASE_DATE,
    "units_ordered": 100,
    "total_cost": 600,
    "volume_discount_applied": False,
    "lead_time_expected": 14,
    "demand_weight": 1,
    "request_id": 1,
    "draft_id": 1,
    "base_price": 100,
    "base_cost": 60,
    "price_variation": 1,
    "line_id": 1,
    "file_name": "sales.csv",
    "received_at": datetime(2025, 1, 2, tzinfo=timezone.utc),
}


def day(offset: int) -> date:
    """Return the date `offset` days after `BASE_DATE`."""
    return BASE_DATE + timedelta(days=offset)


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[name])

    def get_field_value(row: dict, field: pa.Field):
        value = row.get(field.name, COLUMN_DEFAULTS.get(field.name))
        return (
            Decimal(str(value))
            if value is not None and pa.types.is_decimal(field.type)
            else value
        )

    rows = list(rows)
    assert all(
        row.keys() <= set(schema.names) for row in rows
    ), f"unknown column for {name}"
    return pa.Table.from_pylist(
        [{field.name: get_field_value(row, field) for field in schema} for row in rows],
        schema,
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def append_parquet_file(data_dir: Path, name: str, arrow_table: pa.Table) -> None:
    """Append a Parquet file to a table in a data directory. The file is hidden from streams until fully written."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, table_dir / "_incomplete")
    (table_dir / "_incomplete").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def data_folder(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every declared table to a data directory and return its path. Tables not provided are empty."""
    for name in SCHEMAS:
        append_parquet_file(
            data_dir, name, make_arrow_table(name, tables.get(name, []))
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return rows if len(columns) > 1 else [row[0] for row in rows]
