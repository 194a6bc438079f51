"""Reassemble multiline CSV records while still splitting each file across tasks.

A task that starts mid-file cannot know whether it is inside a quoted field. It can, however, compute how its split
changes that state, which is usually the parity of its quote count. A prefix sum of these parities gives the starting
state of each split (Ge et al., 2019). Only splits that overlap a multiline value are then shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from shelfline.sources.storage import materialized

# Override the session config so that an unreadable file fails the job instead of silently dropping rows.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}

# A quote opens a value only at the start of a field, so the one in `27" screen` is a literal. The quantifiers are
# possessive, so matching takes linear time and cannot overflow the stack.
_OPEN_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'

_SPLIT_KEY = ["file", "split"]
_LINE_COLUMNS = [*_SPLIT_KEY, "serial", "text"]


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read every line at or below a path as `text`. Within a `file`, `split` and `serial` give the line order."""
    return (
        spark.read.options(**STRICT_READ_OPTIONS)
        .text(path, lineSep=line_sep, recursiveFileLookup=True)
        .select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
            "value",
        )
        .toDF(*_LINE_COLUMNS)
    )


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing CR left by splitting CRLF text on LF."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _field_pattern(separator: str) -> str:
    return rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!")[^{separator}]*+)'


def _leading_fields_pattern(separator: str) -> str:
    return rf"\A(?:{_field_pattern(separator)}[{separator}])*+"


def opens_quoted_field(line: Column, separator: str) -> Column:
    """Return whether a line that starts outside quotes ends inside a quoted field."""
    return line.contains('"') & line.rlike(
        rf"{_leading_fields_pattern(separator)}{_OPEN_QUOTED_FIELD_PATTERN}\z"
    )


def _closes_quoted_field(line: Column, separator: str) -> Column:
    """Return whether a line that starts inside a quoted field ends outside quotes."""
    record_pattern = (
        rf"{_leading_fields_pattern(separator)}{_field_pattern(separator)}\r?\z"
    )
    return line.contains('"') & concat(lit('"'), line).rlike(record_pattern)


def _ends_inside_quotes(window: WindowSpec, starts_inside: Column) -> Column:
    """Compute the quote state after each line or split in the window, from its `opens` and `closes` columns.

    A row with both flags toggles the state. A row with only one sets it, and the parity count restarts from there.
    """
    opens = col("opens")
    closes = col("closes")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    toggle_count = F.sum((opens & closes).cast("int")).over(running_window)
    last_reset = last(
        when(opens != closes, opens.cast("int") + toggle_count), ignorenulls=True
    ).over(running_window)
    return (coalesce(last_reset, starts_inside.cast("int")) + toggle_count) % 2 == 1


def _find_multiline_splits(lines_df: DataFrame) -> DataFrame:
    """Find the splits that may contain multiline records.

    `starts_inside` flags a split that starts inside quotes, and `began` is the split in which that record starts.
    """
    split_window = Window.partitionBy(_SPLIT_KEY).orderBy("serial")
    file_window = Window.partitionBy("file").orderBy("split")
    running_states = {
        "opened": _ends_inside_quotes(split_window, lit(False)),
        "closed": ~_ends_inside_quotes(split_window, lit(True)),
    }
    transitions_df = (
        lines_df.filter(col("opens") | col("closes"))
        .withColumns(running_states)
        .groupBy(_SPLIT_KEY)
        .agg(
            max_by("opened", "serial").alias("opens"),
            max_by("closed", "serial").alias("closes"),
            bool_or("closes").alias("ends_a_record"),
            lit(True).alias("has_quotes"),
        )
    )
    starts_inside = col("starts_inside")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    record_start_split = F.max(
        when(~starts_inside | col("ends_a_record"), col("split"))
    ).over(preceding_window)
    return materialized(
        lines_df.select(_SPLIT_KEY)
        .distinct()
        .join(transitions_df, _SPLIT_KEY, "left")
        .fillna(False)
        .withColumn("ends_inside", _ends_inside_quotes(file_window, lit(False)))
        .withColumn(
            "starts_inside", lag("ends_inside", default=False).over(file_window)
        )
        .withColumns(
            {
                "began": record_start_split,
                "left_open": col("ends_inside")
                & lead("split").over(file_window).isNull(),
            }
        )
        .filter(starts_inside | col("has_quotes"))
        .select(*_SPLIT_KEY, "starts_inside", "began", "left_open")
    )


def _with_record_keys(lines_df: DataFrame) -> DataFrame:
    """Add a `record` key that is shared by the lines of a multiline record and null for all other lines.

    Records are numbered backwards from the end of their starting split, so one that continues into later splits is 0.
    """
    full_split_window = Window.partitionBy(_SPLIT_KEY)
    split_window = full_split_window.orderBy("serial")
    starts_inside = col("starts_inside")
    is_first = ~coalesce(lag("goes_on").over(split_window), starts_inside)
    running_count, total_count = (
        F.sum(col("is_first").cast("int")).over(window)
        for window in (split_window, full_split_window)
    )
    record_key = when(running_count == 0, array("began", lit(0))).otherwise(
        array("split", total_count - running_count)
    )
    return (
        lines_df.withColumn("goes_on", _ends_inside_quotes(split_window, starts_inside))
        .withColumn("is_first", is_first)
        .select(
            *_LINE_COLUMNS,
            when(col("goes_on") | ~col("is_first"), record_key).alias("record"),
        )
    )


def read_records(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Like `read_lines`, but concatenate the lines of each multiline record.

    Lines may end in LF or CRLF, and line endings inside values are preserved. An unclosed quote raises ValueError.
    """
    text = col("text")
    quote_flags = {
        "opens": opens_quoted_field(text, separator),
        "closes": _closes_quoted_field(text, separator),
    }
    # Split boundaries depend on the number of live executors. Materialize the lines so all later steps see the same ones.
    lines_df = materialized(read_lines(spark, path, "\n").withColumns(quote_flags))
    splits_df = _find_multiline_splits(lines_df)
    records_df = lines_df.select(_LINE_COLUMNS)
    multiline_split_count, unclosed_file = splits_df.agg(
        count("*"), F.min(when(col("left_open"), col("file")))
    ).first()
    if unclosed_file:
        raise ValueError(f"A quote in {unclosed_file} is never closed")
    if multiline_split_count:
        keyed_df = materialized(_with_record_keys(lines_df.join(splits_df, _SPLIT_KEY)))
        fragments = col("pieces")
        multiline_df = materialized(
            keyed_df.filter(col("record").isNotNull())
            .groupBy("file", "record")
            .agg(
                sort_array(collect_list(struct("split", "serial", "text"))).alias(
                    "pieces"
                )
            )
            .select(
                "file",
                fragments[0]["split"],
                fragments[0]["serial"],
                array_join(fragments["text"], "\n"),
            )
            .toDF(*_LINE_COLUMNS)
        )
        single_line_df = keyed_df.filter(col("record").isNull()).select(_LINE_COLUMNS)
        records_df = (
            records_df.join(splits_df, _SPLIT_KEY, "left_anti")
            .union(single_line_df)
            .union(multiline_df)
        )
    return records_df.withColumn("text", strip_carriage_return(text))
