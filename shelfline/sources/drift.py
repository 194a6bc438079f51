"""Read CSV deliveries with schema drift, both from the declared schema and between files.

Each file is parsed using its own header, so columns may be missing, reordered or new. No data is dropped.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.frames import union_by_name
from shelfline.sources.csv_layouts import detect_csv_layouts
from shelfline.sources.inference import with_inferred_types
from shelfline.sources.schemas import SCHEMAS, STRING, create_empty_df, schema


class DriftedTable(NamedTuple):
    """The rows of all files, and each column's drift status.

    An undeclared column is `extra`. A declared one is `present` (in all files), `partial` (some) or `missing` (none).
    """

    rows: DataFrame
    statuses: dict[str, str]


def read_drifted_csv(spark: SparkSession, path: str, table: str) -> DriftedTable:
    """Read a file or directory, returning the declared columns with their declared types, then any extra columns.

    A column missing from a file is null for that file's rows. Types of extra columns are inferred across all files.
    As elsewhere in Spark, column names are case-insensitive. Unnamed columns get positional names such as `_c0`.
    A duplicate name in a header, or a value that does not match its declared type, is an error.
    """
    declared_schema = SCHEMAS[table]
    # Source column names may contain any character, so use positional aliases until the final rename.
    output_names = list(declared_schema.names)
    aliases = {name: str(index) for index, name in enumerate(declared_schema.names)}
    declared_types = {aliases[field.name]: field.dataType for field in declared_schema}
    layouts = detect_csv_layouts(spark, path)
    schemas = {}
    for header, source_names in layouts.names.items():
        for name in source_names:
            if name.lower() not in aliases:
                aliases[name.lower()] = str(len(output_names))
                output_names.append(name)
        fields = {
            alias: declared_types.get(alias, STRING)
            for alias in (aliases[name.lower()] for name in source_names)
        }
        schemas[header] = schema(**fields)

    def get_status(alias: str) -> str:
        in_layout = [alias in csv_schema.names for csv_schema in schemas.values()]
        if alias not in declared_types:
            return "extra"
        return (
            "missing"
            if not any(in_layout)
            else "present" if all(in_layout) else "partial"
        )

    source_dfs = [layouts.read(schemas)] if schemas else []
    df = union_by_name(
        [create_empty_df(spark, schema(**declared_types)), *source_dfs]
    ).select(*aliases.values())
    if schemas_with_extras := {
        header: csv_schema
        for header, csv_schema in schemas.items()
        if set(csv_schema.names) - set(declared_types)
    }:
        df = with_inferred_types(
            df,
            df.columns[len(declared_schema) :],
            filled=layouts.read(schemas_with_extras),
        )
    return DriftedTable(
        df.toDF(*output_names),
        dict(zip(output_names, map(get_status, aliases.values()))),
    )
