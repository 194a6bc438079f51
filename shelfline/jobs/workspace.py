"""Input and output locations for jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfline.concurrency import run_concurrently
from shelfline.sources.files import table_path, write_csv, write_parquet, write_report
from shelfline.sources.storage import join, new_run_dir, persisted, qualify_path
from shelfline.sources.tables import Tables

Outputs = dict[str, DataFrame]

# These tables have one row per inventory position and day. Uncompressed, they are several times larger than all other
# files combined.
_DAILY_TABLES = ("daily_sales", "inventory_snapshots")


@dataclass(frozen=True)
class Workspace:
    """A job's input and output directories.

    Tables are written to `<output_dir>/<name>.parquet` and `.csv`, so one job's output can be another's input.
    Reports are written to `<output_dir>/reports/<name>.json`. The write methods take DataFrames by name, write them
    concurrently, and return DataFrames that read the written files. The daily sales and inventory CSV files are
    gzipped unless `plain_csv` is set.
    """

    spark: SparkSession
    input_dir: str
    output_dir: str
    plain_csv: bool = False

    @classmethod
    def scratch(cls, spark: SparkSession, input_dir: str) -> Workspace:
        """Create a workspace that writes to a new directory in the cluster's shared storage."""
        return cls(spark, input_dir, new_run_dir(spark, "shelfline"))

    @property
    def inputs(self) -> Tables:
        """The tables in the input directory."""
        return Tables(self.spark, self.input_dir)

    @property
    def outputs(self) -> Tables:
        """The tables written to the output directory so far."""
        return Tables(self.spark, self.output_dir)

    def table_path(self, name: str, file_format: str = "parquet") -> str:
        """Return an output table's path. Raises if it is in the input directory, to avoid overwriting source tables."""
        if qualify_path(self.spark, str(self.input_dir)) == qualify_path(
            self.spark, str(self.output_dir)
        ):
            raise ValueError(
                f"Tables cannot be written to the input folder {self.input_dir}"
            )
        return table_path(self.output_dir, name, file_format)

    def report_path(self, name: str) -> str:
        """Return a report's output path."""
        return join(self.output_dir, "reports", f"{name}.json")

    def store(self, **tables: DataFrame) -> Outputs:
        """Write tables as Parquet."""
        write_tasks = {
            name: partial(write_parquet, df, self.table_path(name))
            for name, df in tables.items()
        }
        return run_concurrently(self.spark, write_tasks)

    def copy_to_csv(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a CSV copy of a table."""
        return write_csv(
            rows,
            self.table_path(name, "csv"),
            compressed=name in _DAILY_TABLES and not self.plain_csv,
        )

    def publish(self, **tables: DataFrame) -> Outputs:
        """Write tables as Parquet and copy each to CSV."""

        def write_table(name: str) -> DataFrame:
            saved_df = write_parquet(tables[name], self.table_path(name))
            self.copy_to_csv(name, saved_df)
            return saved_df

        return run_concurrently(
            self.spark, {name: partial(write_table, name) for name in tables}
        )

    def publish_in_order(self, name: str, rows: DataFrame) -> Outputs:
        """Write sorted rows as Parquet and CSV, and return a DataFrame that reads each copy, keyed by format.

        Spark does not preserve file order on read, so neither copy can be derived from the other. Instead, the sorted
        partitions are cached so that both writes share a single sort.
        """
        write_tasks = {
            "parquet": partial(write_parquet, rows, self.table_path(name)),
            "csv": partial(self.copy_to_csv, name, rows),
        }
        with persisted(rows):
            return run_concurrently(self.spark, write_tasks)

    def report(self, **reports: DataFrame) -> Outputs:
        """Write reports as JSON."""
        write_tasks = {
            name: partial(write_report, df, self.report_path(name))
            for name, df in reports.items()
        }
        return run_concurrently(self.spark, write_tasks)
