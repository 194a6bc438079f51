"""Group the files of a CSV delivery by header, without collecting a file list to the driver.

One pass builds a manifest with a row per file, and only its distinct headers are collected. With a single header and
no multiline values, Spark's built-in CSV reader is used. Otherwise records are joined to the manifest. They are
materialized first only if a value contains a line break or a data row is identical to its header.

`read_uniform_csv` is a fast path for the common case where all files have the same header.
"""

import csv
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    bool_and,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    from_csv,
    get,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfline.sources.csv_plain import is_plain, plain_values, split_plain
from shelfline.sources.csv_records import (
    STRICT_READ_OPTIONS,
    opens_quoted_field,
    read_lines,
    read_records,
    strip_carriage_return,
)
from shelfline.sources.schemas import STRING, schema
from shelfline.sources.storage import materialized

# RFC 4180 quoting, with whitespace preserved. A null is an empty field and an empty string is "".
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark also reads "" as null unless nullValue is overridden. The sentinel consists of two Unicode noncharacters,
# which do not occur in text meant for interchange.
_PARSE_OPTIONS = {
    **CSV_DIALECT,
    "nullValue": chr(0xFFFF) + chr(0xFFFE),
    "mode": "FAILFAST",
}

_SEPARATORS = ",;\t|"

# Generated code grows with each column, and the JVM does not JIT-compile methods over 8,000 bytes. That limit is
# reached at about 20 columns, so metrics for wider tables are cheaper to compute in a separate pass.
_MAX_METRICS_COLUMNS = 18

# An aggregate expression and the function that merges its partial results.
Metric = tuple[Column, Callable[[str], Column]]


@dataclass
class ColumnMetrics:
    """Per-column metrics, defined by `measures` and computed during the pass that inspects a delivery.

    The results are stored in `totals`, one dict per column. It stays None if the table is too wide or that pass could
    not parse every row.
    """

    measures: Callable[[Column], dict[str, Metric]]
    totals: list[dict] | None = None


class CsvLayouts(NamedTuple):
    """The column `names` for each distinct header, and a function to `read` the files in a single scan.

    `read` takes a schema for each header whose files should be loaded, and applies it by position. A column that is
    missing from a file's schema is null for that file's rows.
    """

    names: dict[str, list[str]]
    read: Callable[[dict[str, StructType]], DataFrame]


def create_csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that uses the library's CSV dialect and fails on malformed rows."""
    return spark.read.options(
        **_PARSE_OPTIONS, **STRICT_READ_OPTIONS, recursiveFileLookup=True
    )


def _drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    # Short-circuit the slow trim: only a line that sorts before every visible character can be blank.
    return lines_df.filter((col("text") >= "!") | (btrim("text", lit(" \t")) != ""))


def _read_first_line(spark: SparkSession, path: str) -> Row | None:
    return (
        _drop_blank_lines(read_lines(spark, path))
        .filter(col("split") == 0)
        .select("text", "file")
        .first()
    )


def build_file_manifest(lines_df: DataFrame, separator: str) -> DataFrame:
    """Return one row per non-blank `file`, with its `header`, `header_serial` and a `line_breaks` flag."""
    first_line = F.min(struct("split", "serial", "text"))
    # Including collect_set makes Spark use hash aggregation instead of sorting all lines to find each file's first.
    has_line_breaks = array_max(collect_set(opens_quoted_field(col("text"), separator)))
    return (
        _drop_blank_lines(lines_df)
        .groupBy("file")
        .agg(
            first_line["text"].alias("header"),
            first_line["serial"].alias("header_serial"),
            has_line_breaks.alias("line_breaks"),
        )
    )


def _collect_distinct_headers(manifest: DataFrame) -> list[tuple[str, str, bool]]:
    """Collect each distinct header, an example file, and whether any file with that header has multiline values."""
    return sorted(
        manifest.groupBy("header").agg(F.min("file"), bool_or("line_breaks")).collect()
    )


def _headers_appear_once(
    records: DataFrame, manifest: DataFrame, headers: list[str]
) -> bool:
    """Check that exactly one record in each file equals its header, so headers can be filtered out by text."""
    header_counts_df = (
        records.filter(col("text").isin(headers))
        .groupBy("file", col("text").alias("header"))
        .count()
    )
    return manifest.join(
        header_counts_df.filter(col("count") == 1), ["file", "header"], "left_anti"
    ).isEmpty()


def detect_separator(header: str) -> str:
    """Return a comma, unless the header's only unquoted separators are semicolons, tabs or pipes.

    In that case, return the most frequent of them.
    """
    unquoted = "".join(header.split('"')[::2])
    return "," if "," in unquoted else max(_SEPARATORS, key=unquoted.count)


def _parse_column_names(header: str, file: str, separator: str) -> list[str]:
    """Parse and validate a header. Unnamed columns get positional names such as `_c0`."""
    if (file_separator := detect_separator(header)) != separator:
        raise ValueError(
            f"The fields of {file} are separated by {file_separator!r}, and those of another file by {separator!r}"
        )
    try:
        fields = next(csv.reader([header], delimiter=separator, strict=True))
    except csv.Error as error:
        raise ValueError(f"The header of {file} cannot be read: {error}") from error
    names = [name or f"_c{index}" for index, name in enumerate(fields)]
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"The header of {file} names a column twice")
    return names


def _parse_records(
    records: DataFrame,
    manifest: DataFrame,
    is_row: Column,
    separator: str,
    schemas: dict[str, StructType],
) -> DataFrame:
    text = col("text")
    fields = col("fields")
    layout = col("layout")
    options = {**_PARSE_OPTIONS, "sep": separator}
    layouts = dict(enumerate(schemas.values()))
    merged_schema = StructType(
        list(
            {
                field.name: field
                for csv_schema in layouts.values()
                for field in csv_schema
            }.values()
        )
    )
    files_df = manifest.withColumn(
        "layout", array_position(lit(list(schemas)), col("header")).cast("int") - 1
    )
    is_plain_row = coalesce(
        *[
            when(layout == layout_id, is_plain(text, separator, csv_schema))
            for layout_id, csv_schema in layouts.items()
        ]
    )
    parsed_columns = {
        f"parsed_{layout_id}": from_csv(
            when(fields.isNull() & (layout == layout_id), text),
            csv_schema.toNullable().toDDL(),
            options,
        )
        for layout_id, csv_schema in layouts.items()
    }

    def get_field_index(name: str) -> Column:
        return get(
            lit(
                [
                    csv_schema.names.index(name) if name in csv_schema.names else None
                    for csv_schema in layouts.values()
                ]
            ),
            layout,
        )

    def get_parsed_values(name: str) -> list[Column]:
        return [
            col(column)[name]
            for column, csv_schema in zip(parsed_columns, layouts.values())
            if name in csv_schema.names
        ]

    output_columns = [
        coalesce(value, *get_parsed_values(name)).alias(name)
        for name, value in zip(
            merged_schema.names,
            plain_values(
                fields, merged_schema, list(map(get_field_index, merged_schema.names))
            ),
        )
    ]
    return (
        records.join(files_df.filter(layout >= 0), "file")
        .filter(is_row)
        # Repeat the condition, or Spark could push a caller's filter below the join and parse header lines for it.
        .select(layout, when(is_row, text).alias("text"))
        .withColumn("fields", when(is_plain_row, split_plain(text, separator)))
        .withColumns(parsed_columns)
        .select(output_columns)
    )


def detect_csv_layouts(
    spark: SparkSession, path: str, line_breaks: bool | None = None
) -> CsvLayouts:
    """Detect the layouts of the files at or below a path. Large uncompressed files are split across tasks.

    All files must use the same separator, which is detected from their headers.
    Set `line_breaks` to skip the first pass if it is known whether any value contains a line break. False also implies
    that all files share one header; `read` must then be given its column names, which Spark validates for each file.
    """
    first_line = _read_first_line(spark, path)
    separator = detect_separator(first_line.text if first_line else "")

    def parse_headers(headers: list[tuple]) -> dict[str, list[str]]:
        return {
            header: _parse_column_names(header, file, separator)
            for header, file, *_ in headers
        }

    def read_single_layout(
        schemas: dict[str, StructType], **options: bool
    ) -> DataFrame:
        (csv_schema,) = schemas.values()
        return create_csv_reader(spark).csv(path, csv_schema, sep=separator, **options)

    if line_breaks is None:
        lines_df = _drop_blank_lines(read_lines(spark, path))
        text = col("text")
        # Materializing gives the manifest a known size: Spark broadcasts it if possible, or else splits skewed partitions.
        manifest = materialized(build_file_manifest(lines_df, separator))
        headers = _collect_distinct_headers(manifest)
        if not any(has_line_breaks for *_, has_line_breaks in headers):
            if len(headers) <= 1:
                return CsvLayouts(parse_headers(headers), read_single_layout)
            records = _drop_blank_lines(
                read_lines(spark, path, "\n").withColumn(
                    "text", strip_carriage_return(text)
                )
            )
            if _headers_appear_once(
                records, manifest, [header for header, *_ in headers]
            ):
                is_row = text != col("header")
                return CsvLayouts(
                    parse_headers(headers),
                    partial(_parse_records, records, manifest, is_row, separator),
                )
    elif not line_breaks:
        return CsvLayouts(
            parse_headers([first_line] if first_line else []),
            partial(read_single_layout, enforceSchema=False),
        )

    records = _drop_blank_lines(read_records(spark, path, separator))
    manifest = materialized(build_file_manifest(records, separator))
    is_row = col("serial") != col("header_serial")
    return CsvLayouts(
        parse_headers(_collect_distinct_headers(manifest)),
        partial(_parse_records, records, manifest, is_row, separator),
    )


def _with_parsed_values(
    lines_df: DataFrame,
    is_plain_row: Column,
    needs_parser: Column,
    separator: str,
    csv_schema: StructType,
) -> DataFrame:
    """Add the parsed values as columns named by position, and an `unread` flag for lines that could not be parsed."""
    text = col("text")
    fields = col("fields")
    parsed = col("parsed")
    types_by_index = {
        str(index): field.dataType for index, field in enumerate(csv_schema)
    }
    # A line may be part of a multiline record or belong to another layout, so a malformed one is not an error yet.
    options = {
        **_PARSE_OPTIONS,
        "sep": separator,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "malformed",
    }
    # Spark's file reader skips lines containing only control characters, and `from_csv` ends a line at U+FFFF.
    is_parsable = (
        needs_parser & text.rlike(r"[^\x00-\x20]") & ~text.contains(chr(0xFFFF))
    )
    intermediate_columns = {
        "fields": when(is_plain_row, split_plain(text, separator)),
        "parsed": from_csv(
            when(is_parsable, text),
            schema(**types_by_index, malformed=STRING).toDDL(),
            options,
        ),
    }
    value_columns = {
        index: coalesce(value, parsed[index])
        for index, value in zip(types_by_index, plain_values(fields, csv_schema))
    }
    is_unparsed = needs_parser & (parsed.isNull() | parsed["malformed"].isNotNull())
    return lines_df.withColumns(intermediate_columns).withColumns(
        {**value_columns, "unread": is_unparsed}
    )


def _inspect_files(
    lines_df: DataFrame,
    header: str,
    separator: str,
    csv_schema: StructType,
    metrics: ColumnMetrics | None,
) -> tuple[bool, str | None]:
    """Return whether all files have this header and single-line records, and the shortest file that needs a parser.

    If the files are uniform and every line parses, the same pass populates `metrics`, and no file needs further
    validation.
    """
    text, line_type = col("text"), col("kind")
    header_type, plain_type, irregular_type, open_quote_type = range(4)
    line_type_expr = (
        when(text == header, header_type)
        .when(is_plain(text, separator, csv_schema), plain_type)
        .when(opens_quoted_field(text, separator), open_quote_type)
        .otherwise(irregular_type)
    )
    has_single_header = (
        min_by(line_type, struct("split", "serial")) == header_type
    ) & (F.sum("headers") == 1)
    lines_df, metrics_by_column, flat_metrics = (
        lines_df.withColumn("kind", line_type_expr),
        [],
        {},
    )
    if metrics and len(csv_schema) <= _MAX_METRICS_COLUMNS:
        lines_df = _with_parsed_values(
            lines_df,
            line_type == plain_type,
            line_type == irregular_type,
            separator,
            csv_schema,
        )
        metrics_by_column = [
            metrics.measures(col(str(index))) for index in range(len(csv_schema))
        ]
        flat_metrics = {
            f"{name}_{index}": column_metrics[name]
            for index, column_metrics in enumerate(metrics_by_column)
            for name in column_metrics
        }
        flat_metrics["unread"] = bool_or("unread"), bool_or
    partial_aggs = [aggregate for aggregate, _ in flat_metrics.values()]
    merge_aggs = [merge(name).alias(name) for name, (_, merge) in flat_metrics.items()]
    shortest_irregular_file = min_by(
        "doubtful", when(col("doubtful").isNotNull(), col("lines"))
    )
    summary = (
        # Hash the file path: grouping every line by a long string would cost more than reading it.
        lines_df.groupBy(
            xxhash64("file"), "split", when(line_type == irregular_type, col("file"))
        )
        .agg(
            min_by(line_type, "serial"),
            F.min("serial"),
            F.max(line_type),
            count_if(line_type == header_type),
            count("*"),
            *partial_aggs,
        )
        .toDF(
            "file",
            "split",
            "doubtful",
            "kind",
            "serial",
            "worst",
            "headers",
            "lines",
            *flat_metrics,
        )
        .groupBy("file")
        .agg(
            has_single_header & (F.max("worst") < open_quote_type),
            F.max("doubtful"),
            F.sum("lines"),
            *merge_aggs,
        )
        .toDF("file", "uniform", "doubtful", "lines", *flat_metrics)
        .agg(
            bool_and("uniform").alias("uniform"),
            shortest_irregular_file.alias("doubtful"),
            *merge_aggs,
        )
        .first()
    )
    if metrics_by_column and summary.uniform and not summary.unread:
        metrics.totals = [
            {name: summary[f"{name}_{index}"] for name in column_metrics}
            for index, column_metrics in enumerate(metrics_by_column)
        ]
    return summary.uniform, summary.doubtful


def read_uniform_csv(
    spark: SparkSession,
    path: str,
    resolve_schema: Callable[[list[str]], StructType],
    metrics: ColumnMetrics | None = None,
) -> DataFrame | None:
    """Read files that share one header and have one record per line. Return None for any other delivery.

    The inspection pass also checks the format of every value. If all are plain, the CSV parser is skipped. Otherwise
    the shortest irregular file is parsed eagerly, so that errors in it surface before any row is written. That step is
    skipped if all lines were already parsed to compute `metrics`.
    """
    first_line = _read_first_line(spark, path)
    if not first_line or first_line.text.count('"') % 2:
        return None
    separator = detect_separator(first_line.text)
    text = col("text")
    csv_schema = resolve_schema(_parse_column_names(*first_line, separator))
    lines_df = _drop_blank_lines(read_lines(spark, path))
    is_uniform, irregular_file = _inspect_files(
        lines_df, first_line.text, separator, csv_schema, metrics
    )
    if not is_uniform:
        return None
    if irregular_file:
        if not (metrics and metrics.totals):
            escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(irregular_file))
            create_csv_reader(spark).csv(
                escaped_path, csv_schema, sep=separator
            ).write.save(format="noop", mode="append")
        return create_csv_reader(spark).csv(path, csv_schema, sep=separator)
    fields_df = lines_df.filter(text != first_line.text).select(
        split_plain(text, separator).alias("fields")
    )
    return fields_df.select(plain_values(col("fields"), csv_schema))
