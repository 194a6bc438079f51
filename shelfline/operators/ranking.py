"""Distributed ranking and running sums that avoid moving an entire table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from shelfline.sources.storage import materialized

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, k: int, order_by: SortOrder) -> DataFrame:
    """Return the first `k` rows in sort order with a 1-based `place` column. Each task emits only its local top `k`."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("place", row_number().over(Window.orderBy(*order_by)))
    )


def add_row_numbers(
    df: DataFrame,
    name: str,
    order_by: SortOrder,
    within: Sequence[str] = (),
    **group_sums: str,
) -> DataFrame:
    """Add consecutive 1-based bigint row numbers per group. The `within` grouping columns must be non-null.

    `row_number` sorts each group in a single task, which does not scale to a global ordering or a heavily skewed
    group. Instead, this range-partitions the rows evenly regardless of group boundaries, numbers them within each
    partition, and offsets the numbers by the group's row count in preceding partitions.

    Each `new_name="column"` keyword argument also adds that column's group total, without an extra pass.
    """
    id_columns = {
        "_slice": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    # Range partition boundaries are sampled. Materializing the rows fixes the boundaries, so the partition totals
    # stay consistent with the rows even when tasks are retried.
    sorted_df = materialized(df.orderBy(*within, *order_by).withColumns(id_columns))
    partition_stats = sorted_df.groupBy(*within, "_slice").agg(
        count("*").alias("_rows"),
        F.min("_serial").alias("_first"),
        *[
            F.sum(source_column).alias(sum_name)
            for sum_name, source_column in group_sums.items()
        ],
    )
    group_window = Window.partitionBy(*within)
    preceding_row_count = F.sum("_rows").over(group_window.orderBy("_slice")) - col(
        "_rows"
    )
    offsets = partition_stats.select(
        *within,
        "_slice",
        (preceding_row_count + 1 - col("_first")).alias("_shift"),
        *[
            F.sum(sum_name).over(group_window).alias(sum_name)
            for sum_name in group_sums
        ],
    )
    # Without groups there is only one offset per shuffle partition, so broadcasting is safe. With groups,
    # materialize the offsets so Spark can choose the join strategy from their actual size.
    offsets = materialized(offsets) if within else broadcast(offsets)
    return sorted_df.join(offsets, [*within, "_slice"], "left").select(
        *df.columns, (col("_serial") + col("_shift")).alias(name), *group_sums
    )


def add_running_sums(
    df: DataFrame, order_by: SortOrder, within: Sequence[str] = (), **sums: Column
) -> DataFrame:
    """Add an inclusive running sum per group for each named expression. The `within` grouping columns must be non-null.

    A plain window would process each group in a single task. Instead, this range-partitions the rows evenly,
    computes running sums within each partition, and adds the totals of preceding partitions. The sorted rows are
    materialized because the partition boundaries are sampled.
    """
    value_columns = {f"_{name}": column for name, column in sums.items()}
    id_columns = {
        "_slice": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = materialized(
        df.withColumns(value_columns)
        .orderBy(*within, *order_by)
        .withColumns(id_columns)
    )
    partition_totals = sorted_df.groupBy(*within, "_slice").agg(
        *[F.sum(column).alias(column) for column in value_columns]
    )
    offset_window = Window.partitionBy(*within).orderBy("_slice")
    offsets = [
        (F.sum(column).over(offset_window) - col(column)).alias(f"{column}_before")
        for column in value_columns
    ]
    local_window = Window.partitionBy(*within, "_slice").orderBy("_serial")
    return (
        sorted_df.withColumns(
            {column: F.sum(column).over(local_window) for column in value_columns}
        )
        .join(partition_totals.select(*within, "_slice", *offsets), [*within, "_slice"])
        .select(
            *df.columns,
            *[(col(f"_{name}") + col(f"_{name}_before")).alias(name) for name in sums],
        )
    )
