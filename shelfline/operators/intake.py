"""Validate raw lines from sales files and upsert them into daily totals as corrections.

Each line holds a position's full total for one day, so a later line for the same day overwrites an earlier one,
and a line with 0 units deletes the day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count_if,
    datediff,
    get,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from shelfline.functions.csv_fields import (
    parse_date,
    parse_price,
    parse_units,
    split_record,
    unquote,
)
from shelfline.functions.dates import utc_date
from shelfline.functions.measures import MONEY, sum_money
from shelfline.operators.sales import (
    SALES_KEY,
    aggregate_daily_position_sales,
    add_sales_financials,
)
from shelfline.sources.schemas import (
    BIGINT,
    DATE,
    BOOLEAN,
    TIMESTAMP,
    SCHEMAS,
    STRING,
    schema,
)

LINE_FIELDS = [
    "sale_date",
    "product_id",
    "warehouse_id",
    "units_sold",
    "unit_price",
    "unit_cost",
    "customer_type",
]
LINE_METADATA_COLUMNS = ["line_id", "file_name", "received_at"]

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"
SKIPPED = "skipped"

# Daily totals that support out-of-order corrections. `booked` is true if the day was in the sales history;
# received_at and line_id identify the line that last updated it. Deleted days are kept as tombstones so that an
# older line cannot restore them.
TOTALS_SCHEMA = schema(
    sale_date=DATE,
    product_id=STRING,
    warehouse_id=STRING,
    units_sold=BIGINT,
    revenue=MONEY,
    booked=BOOLEAN,
    received_at=TIMESTAMP,
    line_id=BIGINT,
)


def _evaluate_once(**columns: Column) -> Column:
    # Emitting the columns from a generator stops predicate pushdown from inlining them into downstream filters,
    # which would re-parse each line for every reference.
    return inline(
        array(struct(*[value.alias(name) for name, value in columns.items()]))
    )


def validate_sales_lines(lines: DataFrame) -> DataFrame:
    """Add a validation status to every line, plus typed fields and amounts for valid lines.

    Blank lines and headers are SKIPPED. Lines without exactly seven correctly quoted fields are BAD_SHAPE.
    Lines with a missing ID or a malformed date or number are BAD_VALUE.
    """
    text = col("line_text")
    is_record = (text != "") & ~text.startswith(f"{LINE_FIELDS[0]},")
    raw_fields = {
        name: unquote(get("fields", index)) for index, name in enumerate(LINE_FIELDS)
    }
    typed_fields = {
        "sale_date": parse_date(col("raw.sale_date")),
        "product_id": col("raw.product_id"),
        "warehouse_id": col("raw.warehouse_id"),
        "units_sold": parse_units(col("raw.units_sold")),
        "unit_price": parse_price(col("raw.unit_price")),
        "unit_cost": parse_price(col("raw.unit_cost")),
        "customer_type": col("raw.customer_type"),
    }
    has_bad_value = col("raw.unit_cost").isNotNull() & col("unit_cost").isNull()
    for required_col in (*SALES_KEY, "units_sold", "unit_price"):
        has_bad_value |= col(required_col).isNull()
    status = (
        when(text.isNull() | ~is_record, SKIPPED)
        .when(~array_size("fields").eqNullSafe(len(LINE_FIELDS)), BAD_SHAPE)
        .when(has_bad_value, BAD_VALUE)
        .otherwise(OK)
    )
    validated_lines = (
        lines.withColumn("fields", when(is_record, split_record(text)))
        .withColumn(
            "raw", struct(*[value.alias(name) for name, value in raw_fields.items()])
        )
        .withColumns(typed_fields)
        .select("*", _evaluate_once(status=status))
    )
    accepted_fields = [
        when(col("status") == OK, col(name)).alias(name) for name in LINE_FIELDS
    ]
    return add_sales_financials(
        validated_lines.select(*lines.columns, "status", *accepted_fields)
    )


def accepted_sales(validated_lines: DataFrame) -> DataFrame:
    """Return valid lines in the daily_sales schema, with their source line metadata."""
    return validated_lines.filter(col("status") == OK).select(
        *SCHEMAS["daily_sales"].names, *LINE_METADATA_COLUMNS
    )


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return invalid lines with their raw text and status."""
    return validated_lines.filter(col("status").isin(BAD_SHAPE, BAD_VALUE)).select(
        *LINE_METADATA_COLUMNS, "line_text", "status"
    )


def file_audit(validated_lines: DataFrame, grace_days: int = 1) -> DataFrame:
    """Count skipped, accepted, rejected and late lines and sum revenue per file.

    An accepted line is late if it was received more than `grace_days` after its sale_date.
    """
    status = col("status")
    return validated_lines.groupBy("file_name").agg(
        count_if(status == SKIPPED).alias("skipped_lines"),
        count_if(status == OK).alias("accepted_lines"),
        count_if(status.isin(BAD_SHAPE, BAD_VALUE)).alias("rejected_lines"),
        count_if(datediff(utc_date("received_at"), "sale_date") > grace_days).alias(
            "late_lines"
        ),
        sum_money("revenue").alias("revenue"),
    )


def compute_booked_totals(sales: DataFrame) -> DataFrame:
    """Aggregate the sales history into initial daily totals with no corrections applied."""
    return aggregate_daily_position_sales(sales).select(
        *SALES_KEY,
        col("units").alias("units_sold"),
        "revenue",
        lit(True).alias("booked"),
        lit(None).cast(TIMESTAMP).alias("received_at"),
        lit(None).cast(BIGINT).alias("line_id"),
    )


def _versioned_totals_struct() -> Column:
    """Return a day's totals as a struct that sorts by version (received_at, line_id). Uncorrected totals sort first."""
    return struct("received_at", "line_id", "units_sold", "revenue")


def get_latest_corrections(accepted_lines: DataFrame) -> DataFrame:
    """Return the most recently received line per position and day, breaking ties by highest line_id."""
    return (
        accepted_lines.groupBy(*SALES_KEY)
        .agg(F.max(_versioned_totals_struct()).alias("figures"))
        .select(*SALES_KEY, "figures.*")
    )


def apply_corrections(totals: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert the output of `get_latest_corrections` into the totals.

    The upsert is idempotent, and applying corrections in batches in any order gives the same result.
    """
    return (
        totals.select(*SALES_KEY, "booked", _versioned_totals_struct().alias("stored"))
        .join(
            corrections.select(*SALES_KEY, _versioned_totals_struct().alias("sent")),
            SALES_KEY,
            "full",
        )
        .withColumn("figures", greatest("stored", "sent"))
        .select(*SALES_KEY, coalesce("booked", lit(False)).alias("booked"), "figures.*")
    )


def get_current_totals(totals: DataFrame) -> DataFrame:
    """Drop tombstones and add each row's origin: kept from the history, or updated or inserted by a correction."""
    is_uncorrected = col("line_id").isNull()
    origin = (
        when(is_uncorrected, "kept")
        .when(col("booked"), "updated")
        .otherwise("inserted")
    )
    return totals.filter(is_uncorrected | (col("units_sold") != 0)).select(
        *SALES_KEY, "units_sold", "revenue", origin.alias("origin")
    )
