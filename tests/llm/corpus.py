"""Helpers for building small synthetic test corpora."""

import os
import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit, spark_partition_id

requires_tokenizer = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
}

# Lower the skew join thresholds so that Spark splits partitions of a few kilobytes, as it would gigabyte-sized ones.
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}

# Syllables for each synthetic language.
SYLLABLES = {
    "ka": "ka ki ku ta te na no mi ra su".split(),
    "lo": "lö ble vre on ez que oi ais eur ille".split(),
    "zh": "жи за ще ры во ло ну ми да ск".split(),
    "th": "th er ing and wh ou ly st ed ion".split(),
}


def prose(seed: object, num_words: int = 80, language: str = "th") -> str:
    """Generate a sentence in a synthetic language, deterministically for a given seed."""
    rng = random.Random(f"{seed} {language}")
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
            for _ in range(num_words)
        )
        + "."
    )


def _table(name: str, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], name: str = "documents"
) -> DataFrame:
    """Build a DataFrame with a table's schema. Trailing columns omitted from a row are null."""
    return spark.createDataFrame(_table(name, rows))


def make_data_dir(data_dir, rows: Iterable[tuple], name: str = "documents") -> str:
    """Write the rows as a single table in a data directory and return the directory's path."""
    pq.write_table(_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, name: str = "documents") -> list[tuple]:
    """Read a table from a data directory as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=SCHEMAS[name].names)
            .to_pydict()
            .values()
        )
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns and one with a dotted name, each holding its own name, plus a map column."""
    extra_columns = {name: lit(name) for name in (*names, "odd.name")}
    return df.withColumns({**extra_columns, "meta": create_map(lit("key"), lit(1))})


def to_multiset(rows: Iterable) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows))


def max_partition_size(df: DataFrame) -> int:
    """Return the row count of the largest output partition when the full DataFrame is computed."""
    return max(
        Counter(
            df.withColumn("_task", spark_partition_id()).toArrow()["_task"].to_pylist()
        ).values()
    )
