"""The data model: one declared schema per table.

A *position* is a product at a warehouse. IDs are matched exactly, and referential integrity is not guaranteed
for any foreign key. Snapshots with the same position and date are exact duplicates, as are orders with the same
order_id and requests with the same request_id. Sales rows are never duplicates and must all be counted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shelfline.functions.measures import MONEY

STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
RATE = DecimalType(9, 6)
WEIGHT = DecimalType(9, 2)

POSITION_KEY = ["product_id", "warehouse_id"]


def schema(**columns: DataType) -> StructType:
    """Build a schema from keyword arguments, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that dots and other special characters are treated literally."""
    return "`{}`".format(name.replace("`", "``"))


def create_empty_df(spark: SparkSession, columns: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(
            *[lit(None).cast(field.dataType).alias(field.name) for field in columns]
        )
        .limit(0)
    )


SCHEMAS = {
    "products": schema(
        product_id=STRING,
        product_name=STRING,
        category=STRING,
        tier=STRING,
        unit_price=MONEY,
        unit_cost=MONEY,
        margin_pct=DOUBLE,
        supplier_id=STRING,
        base_demand_daily=BIGINT,
        weight_kg=WEIGHT,
        supply_days_target=INT,
        reorder_point_multiplier=RATE,
        safety_stock_days=INT,
        reorder_point_units=BIGINT,
    ),
    "suppliers": schema(
        supplier_id=STRING,
        supplier_name=STRING,
        site=STRING,
        lead_time_days=INT,
        lead_time_std_dev=INT,
        moq_units=BIGINT,
        moq_value=MONEY,
        payment_terms=STRING,
        reliability_score=RATE,
        volume_discount_threshold_units=BIGINT,
        volume_discount_pct=RATE,
        shipping_cost_per_kg=MONEY,
        accepts_rush_orders=BOOLEAN,
        rush_order_fee_pct=RATE,
    ),
    "warehouses": schema(
        warehouse_id=STRING,
        warehouse_name=STRING,
        site=STRING,
        home_region=STRING,
        max_units=BIGINT,
        max_value_usd=MONEY,
        max_weight_kg=BIGINT,
        cost_per_unit_per_month=MONEY,
        utilization_target_pct=INT,
        handling_cost_per_unit=MONEY,
        serves_regions=STRING,
    ),
    "external_events": schema(
        start_date=DATE,
        event_type=STRING,
        category=STRING,
        multiplier=RATE,
        duration_days=INT,
        description=STRING,
    ),
    "daily_sales": schema(
        sale_date=DATE,
        product_id=STRING,
        warehouse_id=STRING,
        units_sold=BIGINT,
        unit_price=MONEY,
        unit_cost=MONEY,
        revenue=MONEY,
        cost_of_goods=MONEY,
        profit=MONEY,
        customer_type=STRING,
    ),
    "inventory_snapshots": schema(
        snapshot_date=DATE,
        product_id=STRING,
        warehouse_id=STRING,
        units_on_hand=BIGINT,
        units_on_order=BIGINT,
        reorder_point=BIGINT,
        stockout=INT,
    ),
    "purchase_orders": schema(
        order_id=STRING,
        order_date=DATE,
        product_id=STRING,
        warehouse_id=STRING,
        supplier_id=STRING,
        units_ordered=BIGINT,
        unit_cost=MONEY,
        total_cost=MONEY,
        shipping_cost=MONEY,
        total_cost_with_shipping=MONEY,
        volume_discount_applied=BOOLEAN,
        lead_time_expected=INT,
        lead_time_actual=INT,
        arrival_date=DATE,
        on_time=BOOLEAN,
    ),
    "stock_positions": schema(
        product_id=STRING, warehouse_id=STRING, opening_units=BIGINT, demand_weight=INT
    ),
    "supplier_quotes": schema(
        product_id=STRING, supplier_id=STRING, alt_unit_cost=MONEY
    ),
    "order_requests": schema(
        request_id=BIGINT,
        order_date=DATE,
        product_id=STRING,
        warehouse_id=STRING,
        supplier_id=STRING,
        units_ordered=BIGINT,
        transit_days=DecimalType(5, 1),
        delay_days=INT,
    ),
    "catalog_drafts": schema(
        draft_id=BIGINT,
        category=STRING,
        tier=STRING,
        base_price=MONEY,
        base_cost=MONEY,
        price_variation=RATE,
        base_demand_daily=BIGINT,
        weight_kg=WEIGHT,
        supply_days_target=INT,
        reorder_point_multiplier=RATE,
    ),
    "sales_csv_lines": schema(
        line_id=BIGINT, file_name=STRING, received_at=TIMESTAMP, line_text=STRING
    ),
}

# The seven tables that make up a planning dataset.
MASTER_TABLES = ("products", "suppliers", "warehouses", "external_events")
FACT_TABLES = ("daily_sales", "inventory_snapshots", "purchase_orders")
DATASET_TABLES = MASTER_TABLES + FACT_TABLES
