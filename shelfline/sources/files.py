"""Read and write Parquet, CSV and JSON files. Existing output is replaced only after the new write completes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim, try_parse_json
from pyspark.sql.types import StructField, StructType

from shelfline.sources.csv_layouts import (
    CSV_DIALECT,
    ColumnMetrics,
    detect_csv_layouts,
    create_csv_reader,
    read_uniform_csv,
)
from shelfline.sources.schemas import STRING, create_empty_df
from shelfline.sources.storage import join, replacing
from shelfline.sources.versions import write_new_version, resolve_current_path

# Many readers cannot split a CSV file that may contain multiline values, so cap the size of output files.
_MAX_CSV_ROWS_PER_FILE = 2_000_000
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def table_path(data_dir: str, name: str, file_format: str = "parquet") -> str:
    """Return a table's path in a data directory. Unless versioned, it is a single file or a directory of part files."""
    return join(data_dir, f"{name}.{file_format}")


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet, using the latest version of a versioned table. Passing `schema` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(resolve_current_path(spark, path))


def write_parquet(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet and return a DataFrame that reads it back. A versioned table gets a new version."""
    spark = frame.sparkSession
    if resolve_current_path(spark, path) != path:
        write_new_version(frame, path, partition_by)
    else:
        with replacing(spark, path) as output_path:
            frame.write.partitionBy(*partition_by).parquet(output_path)
    return read_parquet(spark, path, frame.schema)


def _build_string_schema(names: list[str]) -> StructType:
    return StructType([StructField(name, STRING) for name in names])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | Callable[[list[str]], StructType] | None = None,
    line_breaks: bool | None = None,
    tally: ColumnMetrics | None = None,
) -> DataFrame:
    """Read a CSV file or directory with headers, splitting files across tasks even if they contain multiline values.

    `schema` may be a function of the header's column names; if omitted, all columns are strings. A row or header that
    does not match the schema fails the read instead of producing nulls. See `detect_csv_layouts` for `line_breaks`.
    When possible, the first pass populates `tally`, which saves a scan for callers that only need totals.
    """

    def resolve_schema(names: list[str]) -> StructType:
        return (
            schema
            if isinstance(schema, StructType)
            else (schema or _build_string_schema)(names)
        )

    def validate_header(names: list[str], csv_schema: StructType) -> StructType:
        if [name.lower() for name in names] != [
            name.lower() for name in csv_schema.names
        ]:
            raise ValueError(
                f"Files in {path} have the columns {names}, and not {csv_schema.names}"
            )
        return csv_schema

    if line_breaks is None:
        df = read_uniform_csv(
            spark,
            path,
            lambda names: validate_header(names, resolve_schema(names)),
            tally,
        )
        if df is not None:
            return df
    layouts = detect_csv_layouts(spark, path, line_breaks)
    csv_schema = resolve_schema(next(iter(layouts.names.values()), []))
    schemas = {
        header: validate_header(names, csv_schema)
        for header, names in layouts.names.items()
    }
    return layouts.read(schemas) if schemas else create_empty_df(spark, csv_schema)


def write_csv(frame: DataFrame, path: str, compressed: bool = False) -> DataFrame:
    """Write CSV with a header, gzipped if `compressed`, and return a DataFrame that reads it back losslessly."""
    options = CSV_DIALECT | (_FAST_GZIP_OPTIONS if compressed else {})
    with replacing(frame.sparkSession, path) as output_path:
        frame.write.options(**options, maxRecordsPerFile=_MAX_CSV_ROWS_PER_FILE).csv(
            output_path
        )
    # File sizes are capped, so one task can read each file, and the read stays lazy.
    return create_csv_reader(frame.sparkSession).csv(path, frame.schema, multiLine=True)


def write_report(frame: DataFrame, path: str) -> DataFrame:
    """Write JSON Lines with explicit nulls and return a DataFrame that reads it back."""
    with replacing(frame.sparkSession, path) as output_path:
        frame.write.json(output_path, ignoreNullFields=False)
    return frame.sparkSession.read.json(path, frame.schema, mode="FAILFAST")


def read_json_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report stored either as JSON Lines or as one multiline JSON document or array per file."""
    invalid_lines_df = spark.read.text(path).filter(
        (trim("value") != "") & try_parse_json("value").isNull()
    )
    return spark.read.json(
        path, schema, multiLine=not invalid_lines_df.isEmpty(), mode="FAILFAST"
    )
