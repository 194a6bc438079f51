"""Helpers for running streaming queries and writing their output tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when
from pyspark.sql.types import StructType

from shelfline.jobs.workspace import Workspace
from shelfline.operators.frames import union_by_name
from shelfline.sources.incremental import BatchLog, MergeTable
from shelfline.sources.schemas import BIGINT, schema
from shelfline.sources.storage import join

# A task writing up to this many month partitions keeps one file open per partition instead of sorting its rows by month.
_OPEN_FILES_PER_TASK = 64


@dataclass(frozen=True)
class Pace:
    """Trigger and rate-limit settings for a streaming query.

    By default the query processes all available files and stops. If `every` is an interval such as "5 minutes", it
    keeps running. `files_per_batch` limits the micro-batch size, and therefore the work lost to a failure.
    """

    every: str | None = None
    files_per_batch: int | None = 1_000


def run_stream(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    trigger: Pace,
    output_mode: str = "append",
) -> None:
    """Call `on_batch` for each micro-batch of the stream, resuming from the checkpoint if one exists."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A streaming query runs in a cloned session, so this does not affect the caller's configuration.
        batch_df.sparkSession.conf.set(
            "spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES_PER_TASK
        )
        on_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", join(workspace.output_dir, "checkpoints", name))
    )
    query = (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def open_merge_table(
    workspace: Workspace, name: str, columns: StructType, partition_expr: Column
) -> MergeTable:
    """Open a table in the output directory that supports upserts by key."""
    return MergeTable(
        workspace.spark, workspace.table_path(name), columns, partition_expr
    )


def open_batch_log(
    workspace: Workspace, name: str, columns: StructType, date_col: str
) -> BatchLog:
    """Open an append-only table in the output directory."""
    return BatchLog(workspace.spark, workspace.table_path(name), columns, date_col)


class RunningSums:
    """A table of running totals per key, updated incrementally by each micro-batch.

    Each row records the ID of the last batch applied to it, so a retried batch is not double-counted.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        columns: StructType,
        key: Sequence[str],
        partition_expr: Column,
    ):
        self._key = list(key)
        self._sums = [column for column in columns.names if column not in key]
        self._table = open_merge_table(
            workspace,
            name,
            StructType([*columns, *schema(last_batch=BIGINT)]),
            partition_expr,
        )

    def read(self) -> DataFrame:
        """Return the totals across all batches processed so far."""
        return self._table.read().drop("last_batch")

    def add(self, batch_sums: DataFrame, batch_id: int) -> None:
        """Add a batch's sums to the running totals. `batch_sums` must have one row per key."""
        last_batch = F.max("last_batch")

        def build_total_expr(name: str) -> Column:
            stored_total = F.sum(when(col("last_batch").isNotNull(), col(name)))
            return (
                when(last_batch >= batch_id, stored_total)
                .otherwise(F.sum(name))
                .alias(name)
            )

        def merge_totals(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
            new_last_batch = greatest(last_batch, lit(batch_id)).alias("last_batch")
            return (
                union_by_name([stored_df, new_df])
                .groupBy(*self._key)
                .agg(*map(build_total_expr, self._sums), new_last_batch)
            )

        self._table.merge(batch_sums, merge_totals)
