"""Mix sources to target weights using weighted fair queueing. Runs no Python on executors.

Each source queues its documents in a random order, reshuffled on every pass. A document's virtual finish time is the
source's cumulative word count through that document, divided by the source's target. Sorting all queues by that time
interleaves the sources so that every prefix of the mix has the target proportions. The mix is cut off at the budget.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    sequence,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from shelfline.llm.columns import WORD_PATTERN, all_columns, count_matches, row_digest
from shelfline.operators.frames import ROWS_PER_LANE, find_hot_keys, salted_join
from shelfline.operators.ranking import add_running_sums
from shelfline.sources.storage import materialized


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: the mix has `budget` times the corpus word count, with at most `max_passes` over any source.

    `weights` is either a mapping by source name, where unlisted sources get weight 0, or a sequence cycled over the
    sources in code point order, nulls last. A source's shortfall is redistributed among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_passes: float = 2
    seed: int = 0


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    numbered = add_running_sums(sources, [asc_nulls_last("source")], number=lit(1))
    weight_idx = (col("number") - 1) % len(weights)
    return numbered.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_idx]
    ).drop("number")


def _compute_source_targets(
    rows: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Return each source's `source_size` and `target`, and the total word budget of the mix.

    Targets are allocated by water-filling: each is the lesser of the source's capacity and a common level times its
    weight. With sources sorted by the level at which they are exhausted, each gives a candidate level by assuming it
    is the first not exhausted, and the true level is the maximum. This needs no iteration, and the sources do not
    have to fit on one machine.
    """
    weight = col("weight")
    capacity = col("source_size") * float(config.max_passes)
    sources = _with_source_weights(
        rows.groupBy("source").agg(F.sum("size").alias("source_size")), config.weights
    )
    cumulative = add_running_sums(
        sources.filter(weight > 0),
        [capacity / weight],
        supplied=capacity,
        weighed=weight,
    )
    total_words, total_capacity, total_weight = (
        sources.agg(
            F.sum("source_size"), F.sum(when(weight > 0, capacity)), F.sum(weight)
        )
        .fillna(0)
        .first()
    )
    budget = min(config.budget * total_words, total_capacity)
    candidate_levels = try_divide(
        budget - col("supplied") + capacity, total_weight - col("weighed") + weight
    )
    level = cumulative.agg(F.max(candidate_levels)).first()[0] or 0.0
    targets = sources.select(
        "source", "source_size", least(capacity, level * weight).alias("target")
    )
    return materialized(targets), budget


def _build_schedule(
    documents: DataFrame, config: MixConfig, doc_id: str, source: str, size: Column
) -> tuple[DataFrame, ...]:
    """Return the row metadata (without text) and the mix entries, each with a `row` id and its end `position`."""
    rows = documents.select(
        doc_id, source, coalesce(size.cast("long"), lit(0)), row_digest(documents)
    )
    rows = rows.toDF("doc_id", "source", "size", "digest")
    rows = materialized(rows.withColumn("row", monotonically_increasing_id()))
    targets, budget = _compute_source_targets(rows, config)
    # Both sides are materialized, so Spark broadcasts the targets if they are small and otherwise splits skewed sources.
    rows = rows.join(
        targets.withColumnRenamed("source", "name"),
        col("source").eqNullSafe(col("name")),
    )

    queued = rows.filter((col("size") > 0) & (col("target") > 0)).select(
        *["row", "digest", "size", "source_size", "target"],
        to_json(struct("source")).alias("queue"),
        explode(sequence(lit(1), lit(math.ceil(config.max_passes)))).alias("pass"),
    )
    queue_order = ["pass", xxhash64("digest", "pass", lit(config.seed)), "digest"]
    with_finish_times = (
        add_running_sums(queued, queue_order, within=["queue"], served=col("size"))
        .filter(col("served") <= col("source_size") * config.max_passes)
        .select(
            "row",
            "digest",
            "size",
            "queue",
            (col("served") / col("target")).alias("finish"),
        )
    )
    interleaved = add_running_sums(
        with_finish_times, ["finish", "queue"], position=col("size")
    )
    return rows, interleaved.filter(col("position") <= budget)


def plan_mix(
    documents: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Return each row's `doc_id`, `size`, its source's `source_size` and `target`, the words `taken`, and `source`.

    `size` defaults to the word count of `text`. A null size counts as 0, and rows of size 0 are never selected. A null
    source is treated like any other. Duplicate rows and rows with a null id are queued individually. Ties in finish
    time are broken by source. The result depends only on the rows and the config, not on row order or partitioning.
    Empty input returns no rows.

    Documents are never split, so a source may miss its target by up to the size of its longest document, which can be
    most of a small source's target. The remaining budget is shared among the other sources.
    """
    size = count_matches("text", WORD_PATTERN) if size is None else size
    rows, entries = _build_schedule(documents, config, doc_id, source, size)
    words_taken = entries.groupBy("row").agg(F.sum("size").alias("taken"))
    return rows.join(words_taken, "row", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        "source",
    )


def join_documents(
    entries: DataFrame, documents: DataFrame, rows_per_lane: int = ROWS_PER_LANE
) -> DataFrame:
    """Join each entry (a `digest` and its `position` in the mix) to the row with that digest, as a `document` struct.

    Deduplication and the join share one shuffle. Only hot keys, with more than `rows_per_lane` entries, are shuffled
    again in a salted join, so that no single task has to write every copy of a row.
    """
    packed = documents.select(
        row_digest(documents), struct(*all_columns(documents))
    ).toDF("digest", "document")
    deduplicated = packed.dropDuplicates(["digest"])
    hot_keys = find_hot_keys(entries, ["digest"], rows_per_lane)
    hot_entries, hot_rows = (
        df.join(hot_keys, "digest", "left_semi") for df in (entries, deduplicated)
    )
    hot_joined = salted_join(
        hot_entries, hot_rows, ["digest"], "position", rows_per_lane
    )
    return deduplicated.join(
        entries.join(hot_keys, "digest", "left_anti"), "digest"
    ).unionByName(hot_joined)


def mix_documents(
    documents: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Build the mix described by `plan_mix`: the original rows in training order, repeated once per selection."""
    size = count_matches("text", WORD_PATTERN) if size is None else size
    _, entries = _build_schedule(documents, config, doc_id, source, size)
    return (
        join_documents(entries.select("digest", "position"), documents)
        .orderBy("position")
        .select("document.*")
    )


def with_mix_order(mixed: DataFrame, name: str = "mix_order") -> DataFrame:
    """Add an increasing, non-consecutive sort key to the output of `mix_documents` or a scan of its Parquet files.

    A scan assigns files to tasks by size, so the order has to be recovered from the file numbers and row indices.
    """
    try:
        file_metadata = mixed.metadataColumn("_metadata")
    except AnalysisException:
        return mixed.withColumn(name, monotonically_increasing_id())
    file_numbers = (
        regexp_extract(file_metadata["file_name"], pattern, 1)
        for pattern in (r"^part-(\d+)", r"[-.]c(\d+)\.")
    )
    partition_id, file_counter = (
        coalesce(number.try_cast("long"), lit(0)) for number in file_numbers
    )
    return mixed.withColumn(
        name, partition_id * 2**42 + file_counter * 2**30 + file_metadata["row_index"]
    )
