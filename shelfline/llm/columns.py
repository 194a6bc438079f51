"""Column helpers that are safe to use with arbitrary input column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)

# A word is a run of characters other than ASCII whitespace, consistent with `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_WHITE_SPACE = " \t\n\v\f\r\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}"

# By default, `to_json` truncates timestamps to milliseconds.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def trim_whitespace(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace, no-break spaces and ideographic spaces."""
    return btrim(text, lit(_WHITE_SPACE))


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8, treating null as empty and replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(null_to_empty(text)).cast("binary")


def count_matches(text: Column | str, pattern: str) -> Column:
    """Count the matches of a regex pattern, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(pattern)).cast("long")


def all_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoted so that names containing dots or backticks resolve correctly."""
    return [col("`{}`".format(name.replace("`", "``"))) for name in df.columns]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def row_digest(df: DataFrame) -> Column:
    """Compute a 16-byte hash over all columns, used to identify rows with a null or duplicate id."""
    return unhex(
        substring(
            sha2(
                to_json(struct(*all_columns(df)), _MICROSECOND_TIMESTAMP_OPTIONS), 256
            ),
            1,
            32,
        )
    )


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    temp_col = unique_column_name(df, "_record")
    with_struct = df.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)
