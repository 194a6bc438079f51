"""Parquet tables with incremental updates that are safe to retry.

An update either appends or rewrites only the affected partitions. Each table supports one writer at a time.
Rows are written once, to a staging directory next to the table, and then renamed into place. Files from earlier runs
are never deleted: when replaced, they are moved to `_previous` next to the table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, month, pmod, struct, xxhash64, year
from pyspark.sql.types import StructType

from shelfline.functions.dates import Period
from shelfline.sources.schemas import BIGINT, INT, create_empty_df, schema
from shelfline.sources.storage import (
    NewFolder,
    ReusableSubdirs,
    exists,
    join,
    glob_paths,
    move,
    list_dir,
    persisted,
    read_marker,
    replacing,
    set_aside,
    write_marker,
)
from shelfline.sources.versions import (
    write_new_version,
    iter_committed_versions,
    resolve_current_path,
)

# MergeTable commit states: fully committed, new partitions staged in a named directory, or old ones also moved out.
_WHOLE = "whole"
_STAGED = "staged"
_VACATED = "vacated"
# Change batches live inside their snapshot's directory. The leading underscore hides them from scans of the snapshot.
_CHANGES_DIR = "_changes"


def month_partition(date_col: Column | str) -> Column:
    """Return a yyyyMM partition value, such as 202403."""
    return year(date_col) * 100 + month(date_col)


def hash_partition(key: Sequence[str], num_buckets: int = 8) -> Column:
    """Hash keys without a date into a fixed number of partitions. A large partition is written as multiple files."""
    return pmod(xxhash64(*key), lit(num_buckets)).cast("int")


def _read_parquet_or_empty(
    spark: SparkSession, path: str, columns: StructType
) -> DataFrame:
    storage_schema = StructType([*columns, *schema(part=INT)])
    return (
        spark.read.schema(storage_schema).parquet(path)
        if exists(spark, path)
        else create_empty_df(spark, storage_schema)
    )


def _to_storage_schema(
    df: DataFrame, columns: StructType, partition: Column
) -> DataFrame:
    typed_columns = [
        col(field.name).cast(field.dataType.simpleString()) for field in columns
    ]
    return df.select(*typed_columns, partition.alias("part"))


def _list_partitions(spark: SparkSession, path: str) -> list[str]:
    return [name for name in list_dir(spark, path) if name.startswith("part=")]


class MergeTable:
    """A table with one row per key. `partition` is a `month_partition` or `hash_partition` of key columns."""

    def __init__(
        self, spark: SparkSession, path: str, columns: StructType, partition: Column
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.partition = partition
        self._places = ReusableSubdirs(spark, path)

    def exists(self) -> bool:
        """Return whether the initial write has completed."""
        return self._state() != ""

    def read(self) -> DataFrame:
        """Return the stored rows, or an empty DataFrame before the first write."""
        return _read_parquet_or_empty(self.spark, self.path, self.columns).drop("part")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`. If the write fails, the table is left unchanged."""
        self._take_over_staged()
        with replacing(self.spark, self.path) as output_path:
            self._write(df, output_path)
            self._set_state("")
        self._set_state(_WHOLE)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected partitions with `merge_fn(their existing rows, changes_df)`.

        All new partitions are fully staged before any old one is replaced. If the job fails during the swap, the next
        merge completes it first.
        """
        self._take_over_staged()
        if not self.exists():
            self.replace(
                merge_fn(create_empty_df(self.spark, self.columns), changes_df)
            )
            return
        with persisted(changes_df), NewFolder.beside(
            self.spark, self.path
        ) as staging_dir:
            # Collects only one value per month or hash bucket. Filtering on literals enables static partition pruning.
            affected_partitions = [
                row[0]
                for row in changes_df.select(self.partition)
                .dropna()
                .distinct()
                .collect()
            ]
            existing_df = (
                _read_parquet_or_empty(self.spark, self.path, self.columns)
                .filter(col("part").isin(affected_partitions))
                .drop("part")
            )
            self._write(merge_fn(existing_df, changes_df), staging_dir.path)
            # A partition that is now empty still needs a directory to replace the old one.
            for empty_partition in {
                f"part={part}" for part in affected_partitions
            } - set(_list_partitions(self.spark, staging_dir.path)):
                write_marker(
                    self.spark, join(staging_dir.path, empty_partition, "_EMPTY")
                )
        self._set_state(f"{_STAGED} {staging_dir.path}")
        self._take_over_staged(made_here=True)
        staging_dir.remove()

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert the rows, replacing existing rows with the same key."""
        self.merge(
            df,
            lambda existing_df, new_df: existing_df.join(
                new_df, list(key), "left_anti"
            ).unionByName(new_df),
        )

    def _write(self, df: DataFrame, path: str) -> None:
        output_df = _to_storage_schema(df, self.columns, self.partition)
        # The rebalance hint also splits large partitions, but requires AQE, which stateful streaming disables.
        aqe_enabled = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        repartitioned_df = (
            output_df.hint("rebalance", "part")
            if aqe_enabled
            else output_df.repartition("part")
        )
        repartitioned_df.write.partitionBy("part").parquet(path)

    def _take_over_staged(self, made_here: bool = False) -> None:
        """Commit any staged partitions.

        All old partitions are moved out before any new one is moved in, so a retry never mistakes new files for old.
        """
        state, _, staging_path = self._state().partition(" ")
        if state not in (_STAGED, _VACATED):
            return
        staged_partitions = _list_partitions(self.spark, staging_path)
        if state == _STAGED:
            for name in staged_partitions:
                self._places.vacate(name)
            self._set_state(f"{_VACATED} {staging_path}")
        for name in staged_partitions:
            self._places.fill(name, join(staging_path, name), made_here)
        self._set_state(_WHOLE)
        self.spark.catalog.refreshByPath(self.path)

    def _state(self) -> str:
        return read_marker(self.spark, f"{self.path}.state")

    def _set_state(self, state: str) -> None:
        write_marker(self.spark, f"{self.path}.state", state)


class MonthlyTable(MergeTable):
    """A table partitioned by `month_partition` that is read and overwritten in whole months."""

    def months(self) -> list[Period]:
        """List the stored months in order, from partition directory names. Completes any interrupted commit first."""
        self._take_over_staged()
        partition_paths = (
            glob_paths(self.spark, join(self.path, "part=*")) if self.exists() else []
        )
        month_starts = sorted(
            date(*divmod(int(path.rpartition("=")[2]), 100), 1)
            for path in partition_paths
        )
        return [
            Period(month_start, month_start).whole_months()
            for month_start in month_starts
        ]

    def read_months(self, period: Period) -> DataFrame:
        """Read the months that overlap the period, pruning all other partitions."""
        partition_filter = col("part").between(
            month_partition(lit(period.start)), month_partition(lit(period.end))
        )
        return (
            _read_parquet_or_empty(self.spark, self.path, self.columns)
            .filter(partition_filter)
            .drop("part")
        )

    def replace_months(self, df: DataFrame) -> None:
        """Overwrite the month partitions present in `df`."""
        self.merge(df, lambda existing_df, new_df: new_df)


class ChangeLog:
    """A merge-on-read table with one row per key, stored as a snapshot plus the change batches appended since.

    An upsert writes only its own rows. Every `compact_every` batches, the changes are compacted into a new snapshot.
    Batches become visible to readers atomically. Of the snapshots this instance wrote, it retains the last two.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        key: Sequence[str],
        compact_every: int = 100,
    ):
        self._spark = spark
        self._path = path
        self._columns = columns
        self._key = list(key)
        self._compact_every = compact_every
        self._written: list[NewFolder] = []

    def read(self) -> DataFrame:
        """Return the latest row for each key, or an empty DataFrame before the first write."""
        spark = self._spark
        snapshot_path = resolve_current_path(self._spark, self._path)
        if not exists(spark, snapshot_path):
            return create_empty_df(spark, self._columns)
        snapshot_df = (
            spark.read.schema(self._columns)
            .parquet(snapshot_path)
            .select(self._columns.names)
        )
        if not (
            batch_paths := list(
                iter_committed_versions(spark, join(snapshot_path, _CHANGES_DIR))
            )
        ):
            return snapshot_df
        changes_df = spark.read.schema(self._columns).parquet(*batch_paths)
        # Batch directories are numbered, so their paths sort in write order.
        latest_row = max_by(struct(self._columns.names), col("_metadata.file_path"))
        latest_changes_df = (
            changes_df.groupBy(self._key).agg(latest_row.alias("row")).select("row.*")
        )
        return latest_changes_df.unionByName(
            snapshot_df.join(changes_df.select(self._key), self._key, "left_anti")
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique and non-null. The operation is idempotent."""
        snapshot_path = resolve_current_path(self._spark, self._path)
        if not exists(self._spark, snapshot_path):
            self._write_whole(df)
            return
        write_new_version(df, join(snapshot_path, _CHANGES_DIR))
        if (
            len(
                list(
                    iter_committed_versions(
                        self._spark, join(snapshot_path, _CHANGES_DIR)
                    )
                )
            )
            >= self._compact_every
        ):
            self._write_whole(self.read().hint("rebalance"))

    def _write_whole(self, df: DataFrame) -> None:
        self._written.append(write_new_version(df, self._path))
        if len(self._written) > 2:
            self._written.pop(0).remove()


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by month of `day`, then by batch. A retried batch replaces its own output."""

    spark: SparkSession
    path: str
    columns: StructType
    day: str

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        return self._read_folders("part=*").drop("batch")

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch without a shuffle and return a DataFrame that reads it back."""
        spark, batch_dir = self.spark, f"batch={batch_id}"
        with NewFolder.beside(spark, self.path) as staging_dir:
            _to_storage_schema(
                df, self.columns, month_partition(self.day)
            ).write.partitionBy("part").parquet(staging_dir.path)
        for previous_attempt_path in glob_paths(
            spark, join(self.path, "part=*", batch_dir)
        ):
            set_aside(spark, self.path, *previous_attempt_path.split("/")[-2:])
        for month_dir in _list_partitions(spark, staging_dir.path):
            move(
                spark,
                join(staging_dir.path, month_dir),
                join(self.path, month_dir, batch_dir),
            )
        staging_dir.remove()
        return self._read_folders(f"part=*/{batch_dir}").drop("batch")

    def before(self, batch_id: int, on_days_of: DataFrame) -> DataFrame:
        """Return rows from earlier batches for the dates in `on_days_of`, listing only those months' partitions."""
        if batch_id == 0:
            return create_empty_df(self.spark, self.columns)
        # Collects only one row per calendar day. Filtering on literals enables row group pruning.
        days = (
            on_days_of.select(self.day, month_partition(self.day)).distinct().collect()
        )
        months_df = self._read_folders(*{f"part={part}" for _, part in days})
        return months_df.filter(
            (col("batch") < batch_id) & col(self.day).isin([day for day, _ in days])
        ).drop("batch")

    def _read_folders(self, *patterns: str) -> DataFrame:
        storage_schema = StructType([*self.columns, *schema(part=INT, batch=BIGINT)])
        paths = [
            path
            for pattern in patterns
            for path in glob_paths(self.spark, join(self.path, pattern))
        ]
        reader = self.spark.read.schema(storage_schema).option("basePath", self.path)
        return (
            reader.parquet(*paths)
            if paths
            else create_empty_df(self.spark, storage_schema)
        ).drop("part")
