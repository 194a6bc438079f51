"""Daily aggregates per key, packed into blocks of consecutive days to reduce shuffle size.

Fact tables have about one row per position and day, so partial aggregation on both does not reduce the data: each
row needs its own hash table entry and its keys are shuffled with it. Grouping by block, with one aggregate per day,
gives the same results with an eighth of the groups. Heavily duplicated rows are still combined map-side.

Downstream joins and shuffles always benefit. The first shuffle benefits only if a scan task reads several days of
a position. With one day per file it has the same number of rows, and they are wider, so pack few columns.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    explode,
    get,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
)

BLOCK_DAYS = 8

Aggregate = Callable[[Column], Column]


def pack_days(
    rows: DataFrame, keys: Sequence[str], day: str, **aggregates: Aggregate
) -> DataFrame:
    """Return one row per key and block_start, with an array of daily aggregates for each named column."""
    slot_conditions = [col("slot") == slot for slot in range(BLOCK_DAYS)]

    def pack_column(name: str) -> Column:
        values = col(name)
        return array(
            *[
                aggregates[name](when(condition, values))
                for condition in slot_conditions
            ]
        ).alias(name)

    return (
        rows.withColumn("slot", pmod(unix_date(day), lit(BLOCK_DAYS)))
        .groupBy(*keys, date_sub(day, "slot").alias("block_start"))
        .agg(*map(pack_column, aggregates))
    )


def unpack_days(blocks: DataFrame, day: str, *array_cols: str) -> DataFrame:
    """Explode blocks to one row per day, dropping days that are null in every array."""
    return (
        blocks.withColumn("slot", explode(sequence(lit(0), lit(BLOCK_DAYS - 1))))
        .withColumns(
            {
                day: date_add("block_start", "slot"),
                **{name: get(name, "slot") for name in array_cols},
            }
        )
        .drop("block_start", "slot")
        .dropna(how="all", subset=array_cols)
    )


def aggregate_by_day(
    rows: DataFrame, keys: Sequence[str], day: str, **aggregates: Aggregate
) -> DataFrame:
    """Aggregate by keys and day. Unlike a plain groupBy, this drops days on which all aggregates are null."""
    return unpack_days(
        pack_days(rows, keys, day, **aggregates), day, *aggregates
    ).select(day, *keys, *aggregates)
