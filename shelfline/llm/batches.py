"""Helpers for running NumPy code over size-limited Arrow batches."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.llm.columns import with_fields

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL string such as `"id long, text string"` to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB unless the session already sets a limit. A larger text is still passed whole.

    Text kernels use tens of bytes of memory per input byte, which is too much at Spark's default of 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "2m")


def with_batch_columns(
    df: DataFrame, schema: str, batch_fn: Callable[..., Sequence], *inputs: Column
) -> DataFrame:
    """Add the columns in `schema`. `batch_fn` takes one Arrow array per input and returns one sequence per column."""
    limit_arrow_batch_size(df.sparkSession)
    fields = list(arrow_schema(schema))

    def process_batch(*arrays: pa.Array) -> pa.Array:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(batch_fn(*arrays), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for a filter on its output.
    return with_fields(
        df,
        arrow_udf(process_batch, StructType.fromDDL(schema)).asNondeterministic()(
            *inputs
        ),
    )


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings, and their start offsets followed by the total length."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at consecutive offsets into an Arrow binary array, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the integers in each half-open range `[start, end)`, concatenated in order."""
    lengths = ends - starts
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
