"""Helpers for comparing a Spark result with a reference DuckDB query over the same files."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Make small inputs exercise large-scale code paths (shuffle joins over many partitions), in a time zone far from UTC.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def _sort_key(row: tuple) -> list:
    non_float_cells = [cell for cell in row if not isinstance(cell, float)]
    return [
        (cell is None, type(cell).__name__, cell) for cell in (*non_float_cells, *row)
    ]


def _cells_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: Path | str) -> None:
    """Assert that the result has the query's columns in order and its rows in any order, with a tolerance for floats."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(query)
        assert result_df.columns == relation.columns
        expected = sorted(relation.fetchall(), key=_sort_key)
    actual = sorted(
        zip(*[column.to_pylist() for column in result_df.toArrow().columns]),
        key=_sort_key,
    )
    mismatches = [
        (got, want)
        for got, want in zip(actual, expected)
        if not all(map(_cells_match, got, want))
    ]
    assert not mismatches[:3]
    assert len(actual) == len(expected)
