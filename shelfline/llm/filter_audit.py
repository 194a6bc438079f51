"""Audit document filter interactions: removals at each step of every filter order, and each filter's Shapley value.

The texts are scanned once to build a bitmask of the filters each one fails. From these masks, Spark counts how many
documents every coalition (subset) of filters removes in each part of the corpus. Everything else is derived from that
small table: step counts are differences between two coalitions, and Shapley values solve a least-squares fit over all
coalitions.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    from_json,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from shelfline.llm.columns import WORD_PATTERN, count_matches, null_to_empty
from shelfline.llm.shapley import shapley_coefficients
from shelfline.sources.storage import materialized

Filter = Callable[[Column], Column]

_MEASURES = ("documents", "good", "toxic")
_STEP_SCHEMA = "struct<filter_order: string, step: int, filter: string, number: int, own: int, before: int, after: int>"


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def too_short(text: Column) -> Column:
    """Flag texts with fewer than 100 words."""
    return size(_words(text)) < 100


def repetitive(text: Column) -> Column:
    """Flag texts whose ratio of distinct words is below 80% (case-sensitive)."""
    return 100 * size(array_distinct(_words(text))).cast("long") < 80 * size(
        _words(text)
    ).cast("long")


def shouting(text: Column) -> Column:
    """Flag texts in which more than 10% of code points are uppercase A-Z."""
    return 10 * count_matches(text, "[A-Z]") > length(text)


def has_symbols(text: Column) -> Column:
    """Flag texts containing symbols typical of markup and spam."""
    return text.rlike("[#$%&*|]")


TEXT_FILTERS: Mapping[str, Filter] = {
    "A": too_short,
    "B": repetitive,
    "C": shouting,
    "D": has_symbols,
}


def compute_failure_masks(
    documents: DataFrame,
    filters: Sequence[Filter],
    doc_id: str = "doc_id",
    text: str = "text",
    part: str = "lang",
) -> DataFrame:
    """Return each row's `doc_id`, `part` and `fails` bitmask, with one bit per filter and a final bit for duplicates.

    A filter's bit is set when it flags the text. A row is a duplicate if a row with a smaller id, in any part, has the
    same text by SHA-256.
    """
    content = null_to_empty(text)
    bits = [
        coalesce(predicate(content), lit(False)).cast("int") * 2**bit
        for bit, predicate in enumerate(filters)
    ]
    columns = (
        doc_id,
        null_to_empty(col(part).cast("string")),
        sum(bits, lit(0)),
        unhex(sha2(content, 256)),
    )
    flagged = materialized(
        documents.select(*columns).toDF("doc_id", "part", "fails", "digest")
    )
    digest_groups = flagged.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("rows")
    )
    # Materialize both sides so that Spark can split join skew from heavily duplicated texts.
    first_ids = materialized(digest_groups.filter(col("rows") > 1).drop("rows"))
    duplicate_bit = when(col("doc_id") > col("first_id"), 2 ** len(filters)).otherwise(
        0
    )
    return flagged.join(first_ids, "digest", "left").select(
        "doc_id", "part", (col("fails") + duplicate_bit).alias("fails")
    )


def count_coalition_removals(
    failure_masks: DataFrame, labels: DataFrame, num_filters: int
) -> DataFrame:
    """Return each `part` with its `size` and per-coalition removal counts in `documents`, `good` and `toxic`.

    The counts are arrays indexed by the bitmask of the coalition's filters.
    """
    label_aggs = [
        bool_or(col(label) == 1).alias(name)
        for label, name in (("quality", "good"), ("toxic", "toxic"))
    ]
    is_removed = col("fails").bitwiseAND(col("coalition")) != 0
    removal_aggs = [
        F.sum(when(is_removed, col(name)).otherwise(0)).alias(name)
        for name in _MEASURES
    ]
    sorted_counts = sort_array(collect_list(struct("coalition", *_MEASURES)))
    return (
        failure_masks.join(
            materialized(labels.groupBy("doc_id").agg(*label_aggs)), "doc_id", "left"
        )
        .groupBy("part", "fails")
        .agg(
            F.count("*").alias("documents"),
            count_if("good").alias("good"),
            count_if("toxic").alias("toxic"),
        )
        .withColumn("coalition", explode(sequence(lit(0), lit(2**num_filters - 1))))
        .groupBy("part", "coalition")
        .agg(F.sum("documents").alias("size"), *removal_aggs)
        .groupBy("part")
        .agg(
            F.max("size").alias("size"),
            *[sorted_counts[name].alias(name) for name in _MEASURES],
        )
    )


def _generate_steps(filter_names: Sequence[str]) -> Iterator[dict]:
    """Yield each step of every filter order, with the filter's bit (`own`) and the `before` and `after` coalitions."""
    separator = ">" if max(map(len, filter_names)) > 1 else ""
    for order in permutations(range(len(filter_names))):
        order_name = separator.join(filter_names[index] for index in order)
        before = 0
        for step, index in enumerate(order, 1):
            masks = {"own": 2**index, "before": before, "after": before + 2**index}
            yield {
                "filter_order": order_name,
                "step": step,
                "filter": filter_names[index],
                "number": index,
                **masks,
            }
            before = masks["after"]


def _scaled_shapley_values(num_filters: int) -> Column:
    """Compute each filter's Shapley value, scaled by the number of permutations so that it is an integer."""
    removal_counts = [
        col("documents")[coalition] for coalition in range(2**num_filters)
    ]
    weights = [
        [int(weight * factorial(num_filters)) for weight in row]
        for row in shapley_coefficients(num_filters)
    ]
    return array(
        *[
            sum(weight * count for weight, count in zip(row, removal_counts) if weight)
            for row in weights
        ]
    )


def compute_step_counts(
    coalitions: DataFrame, filter_names: Sequence[str]
) -> DataFrame:
    """Build the `audit_filters` result from the output of `count_coalition_removals` and the filter names."""

    def marginal_count(measure: str, before: Column, after: Column) -> Column:
        return get(measure, after) - get(measure, before)

    full_mask = lit(2 ** len(filter_names) - 1)
    filter_bit = col("own")
    removed, good_lost, toxic_lost = (
        marginal_count(measure, col("before"), col("after")) for measure in _MEASURES
    )
    steps = from_json(
        lit(json.dumps(list(_generate_steps(filter_names)))), f"array<{_STEP_SCHEMA}>"
    )
    return (
        coalitions.withColumn("shares", _scaled_shapley_values(len(filter_names)))
        .select("*", inline(steps))
        .select(
            *["part", "filter_order", "step"],
            (col("size") - get("documents", col("after"))).alias("kept"),
            removed.alias("removed"),
            (get("documents", filter_bit) - removed).alias("redundant"),
            marginal_count("documents", full_mask - filter_bit, full_mask).alias(
                "unique_fails"
            ),
            good_lost.alias("good_lost"),
            toxic_lost.alias("toxic_lost"),
            get("shares", col("number")).alias("shapley"),
            "filter",
        )
    )


def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Filter] = TEXT_FILTERS,
    dedup_filter_name: str = "E",
    doc_id: str = "doc_id",
    text: str = "text",
    part: str = "lang",
) -> DataFrame:
    """Return one row per `part`, `filter_order` and `step`, with the step's `filter` and document counts.

    `filters` are predicates that are true for texts to remove. An additional filter, named by `dedup_filter_name`,
    removes texts that also occur under a smaller id, even if that row is itself removed. `filter_order` concatenates
    the filter names, separated by `>` unless all are single letters. Since n filters have n! permutations, this is
    practical for up to about seven filters.

    The counts are `kept` (remaining after the step), `removed` (removed by the step), `redundant` (failing the filter
    but already removed), `unique_fails` (failing only this filter), and `good_lost` and `toxic_lost` (removed by the
    step, with `quality` or `toxic` equal to 1 in any of their `labels`). `shapley` is the filter's `removed` count
    summed over all permutations.

    A null text or part is treated as empty, and texts are evaluated in full regardless of length. Repeated rows are
    each counted, but rows with the same id or a null id are not treated as duplicates of each other. Empty input
    yields empty output, and other columns are ignored.
    """
    filter_names = [*filters, dedup_filter_name]
    failure_masks = compute_failure_masks(
        documents, list(filters.values()), doc_id, text, part
    )
    labels = labels.select(col(doc_id).alias("doc_id"), "quality", "toxic")
    return compute_step_counts(
        count_coalition_removals(failure_masks, labels, len(filter_names)), filter_names
    )
