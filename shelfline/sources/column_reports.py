"""Describing each column of a stored table, whatever the columns are called."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    posexplode,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StructField,
)

from shelfline.functions.measures import total
from shelfline.operators.frames import union_by_name

_TYPE_CATEGORIES = {
    IntegralType: "integer",
    NumericType: "number",
    BooleanType: "boolean",
    DateType: "date",
    ArrayType: "list",
}

_BIGINT_DIGITS = 18

# What a value of each kind adds to its column's control total.
_CONTROL_TOTAL_CONVERTERS = {
    "integer": lambda value: value.cast("decimal(38,0)"),
    "number": lambda value: value,
    "boolean": lambda value: value.cast("int"),
    "date": unix_date,
    "list": array_size,
    "text": lambda value: length(value.cast("string")),
}


def get_type_category(data_type: DataType) -> str:
    """`integer`, `number`, `boolean`, `date` or `list`, and `text` for any other type."""
    if isinstance(data_type, DecimalType) and data_type.scale == 0:
        return "integer"
    return next(
        (
            kind
            for family, kind in _TYPE_CATEGORIES.items()
            if isinstance(data_type, family)
        ),
        "text",
    )


def _aggregate_per_column(
    rows: DataFrame, measure: Callable[[Column, str], Column]
) -> DataFrame:
    numbered = rows.toDF(*map(str, range(len(rows.columns))))
    entries = [
        struct(
            lit(field.name).alias("column_name"),
            lit(place + 1).alias("ordinal"),
            lit(get_type_category(field.dataType)).alias("kind"),
            count("*").alias("row_count"),
            count(str(place)).alias("filled_rows"),
            measure(col(str(place)), get_type_category(field.dataType)),
        )
        for place, field in enumerate(rows.schema)
    ]
    return numbered.agg(array(*entries).alias("entries")).select(inline("entries"))


def _cast_to_bigint_if_lossless(value: Column, data_type: DataType) -> Column:
    """The value as a bigint if its type has one for each of its values, and otherwise as it is."""
    if isinstance(data_type, DateType):
        return unix_date(value).cast("bigint")
    if isinstance(data_type, DecimalType) and data_type.precision <= _BIGINT_DIGITS:
        return (value * 10**data_type.scale).cast("bigint")
    return (
        value.cast("bigint")
        if isinstance(data_type, (BooleanType, IntegralType))
        else value
    )


def profile_columns(rows: DataFrame, statuses: dict[str, str]) -> DataFrame:
    """For each column: its status, the kind of its type, and exact counts of rows, values and distinct values.

    The columns of one type are tallied together, cell by cell, and days, flags, integers and amounts count as one type.
    Distinct counts of all columns in one aggregate would copy each row at its full width once per column.
    """
    numbered = rows.toDF(*map(str, range(len(rows.columns))))
    keys = numbered.select(
        [
            _cast_to_bigint_if_lossless(col(own.name), own.dataType).alias(own.name)
            for own in numbered.schema
        ]
    )

    def entry(position: int, field: StructField) -> Column:
        own = col("pos") == position
        filled = own & col("col").isNotNull()
        return struct(
            lit(field.name).alias("column_name"),
            lit(statuses[field.name]).alias("status"),
            lit(get_type_category(field.dataType)).alias("kind"),
            total(when(own, col("count"))).alias("row_count"),
            total(when(filled, col("count"))).alias("filled_rows"),
            count_if(filled).alias("distinct_values"),
        )

    def counted(data_type: DataType) -> DataFrame:
        fields = {
            key.name: field
            for key, field in zip(keys.schema, rows.schema)
            if key.dataType == data_type
        }
        tallies = keys.select(posexplode(array(*fields))).groupBy("pos", "col").count()
        entries = [
            entry(position, field) for position, field in enumerate(fields.values())
        ]
        return tallies.agg(array(*entries).alias("entries")).select(inline("entries"))

    return union_by_name(
        map(counted, dict.fromkeys(key.dataType for key in keys.schema))
    )


def compute_column_totals(rows: DataFrame) -> DataFrame:
    """For each column: its place from 1, its kind, counts of rows and values, and a control total for the sender.

    The total counts true as 1, a date as its days since 1970, and a text or list as its length.
    """
    return _aggregate_per_column(
        rows,
        lambda value, kind: coalesce(
            F.sum(_CONTROL_TOTAL_CONVERTERS[kind](value)).cast("double"), lit(0.0)
        ).alias("total"),
    )
