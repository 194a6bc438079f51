"""Access to the tables in a data directory by name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfline.sources.files import read_parquet, table_path
from shelfline.sources.schemas import SCHEMAS, create_empty_df
from shelfline.sources.storage import exists, join
from shelfline.sources.versions import resolve_current_path


def _table(name: str, doc: str) -> property:
    return property(lambda tables: tables.read(name), doc=doc)


@dataclass(frozen=True)
class Tables:
    """A directory that stores each table as `<name>.parquet`, optionally versioned. Only the tables used need to exist.

    Files are assumed to match the declared schemas. Use the load job to import files written by other tools.
    """

    spark: SparkSession
    folder: str

    products = _table("products", "The catalog with each product's stock policy.")
    suppliers = _table("suppliers", "Commercial terms, one row per supplier.")
    warehouses = _table("warehouses", "Capacities and costs, one row per warehouse.")
    events = _table(
        "external_events",
        "The calendar of demand and supply events, which may overlap.",
    )
    sales = _table(
        "daily_sales",
        "Booked demand, not cut by stockouts. Days without any are absent.",
    )
    snapshots = _table("inventory_snapshots", "End-of-day stock per position.")
    orders = _table("purchase_orders", "Orders placed, one product each.")
    positions = _table(
        "stock_positions", "Where each product is stocked, with its opening stock."
    )
    quotes = _table("supplier_quotes", "Unit prices that suppliers offer for products.")
    requests = _table("order_requests", "Orders wanted but not yet priced or numbered.")
    drafts = _table("catalog_drafts", "New products not yet priced, coded or sourced.")
    sales_lines = _table("sales_csv_lines", "The raw lines of sales files as received.")

    def path(self, name: str) -> str:
        """Return the path of the table's current version."""
        return resolve_current_path(self.spark, table_path(self.folder, name))

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return exists(self.spark, self.path(name))

    def names(self, required: bool = True) -> list[str]:
        """List the declared tables that exist. If `required`, raise when there are none, as the path is likely wrong."""
        existing_tables = [name for name in SCHEMAS if self.has(name)]
        if required and not existing_tables:
            raise FileNotFoundError(f"There are no tables in {self.folder}")
        return existing_tables

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_parquet(self.spark, table_path(self.folder, name), SCHEMAS[name])

    def read_or_empty(self, name: str) -> DataFrame:
        """Read an optional table, such as the supplier quotes, returning an empty DataFrame if it is missing."""
        return (
            self.read(name)
            if self.has(name)
            else create_empty_df(self.spark, SCHEMAS[name])
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        if not self.has(name):
            raise FileNotFoundError(
                f"There is no table at {table_path(self.folder, name)}"
            )
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a directory or a glob. Using a glob also supports single-file tables.
        parent, _, basename = self.path(name).rpartition("/")
        return reader.parquet(join(parent, f"{{{basename}}}"))
