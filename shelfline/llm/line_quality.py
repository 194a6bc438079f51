"""Line-level quality filtering: remove lines that violate a rule, then reject documents that lost too much text."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    length,
    lit,
    right,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from shelfline.llm.batches import with_batch_columns
from shelfline.llm.boilerplate import (
    learn_boilerplate,
    line_digest,
    with_boilerplate_digests,
)
from shelfline.llm.columns import (
    WORD_PATTERN,
    count_matches,
    null_to_empty,
    trim_whitespace,
    unique_column_name,
    to_utf8_bytes,
    with_fields,
)

LineRule = Callable[[Column], Column]

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Terminal punctuation in common scripts, plus closing quotes and brackets.
_SENTENCE_END_PATTERN = r"""[.!?…:;"'”’»)\]。！？」』।॥۔؟։።]"""
# Separators between menu items or breadcrumbs.
_SEPARATOR_PATTERN = r" [|>›•·] "
# Stock phrases from consent banners and legal footers. These flag a line even if the corpus is too small to learn it.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "lorem ipsum",
    "our cookie policy",
    "our privacy policy",
    "our terms of service",
    "our terms of use",
    "please enable javascript",
    "site uses cookies",
    "skip to content",
    "subscribe to our newsletter",
    "we use cookies",
)


def _has_high_density(line: Column, pattern: str) -> Column:
    """Check whether the pattern matches at least twice, and more than once per five words."""
    match_count = count_matches(line, pattern)
    return (match_count >= 2) & (5 * match_count > count_matches(line, WORD_PATTERN))


def bad_punctuation(line: Column) -> Column:
    """Flag lines that lack terminal punctuation or have a high density of symbol runs such as `!!` and `###`."""
    return ~right(trim_whitespace(line), lit(1)).rlike(
        _SENTENCE_END_PATTERN
    ) | _has_high_density(line, r"[!?#*$%&]{2,}")


def navigation(line: Column) -> Column:
    """Flag lines made of short items between separators, such as menus and breadcrumbs."""
    return _has_high_density(line, _SEPARATOR_PATTERN)


def boilerplate(line: Column) -> Column:
    """Flag lines of any length that contain a boilerplate phrase. Merely discussing a privacy policy does not match."""
    return line.rlike(rf"(?i)(?<![a-z])(?:{'|'.join(BOILERPLATE_PHRASES)})")


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": navigation,
    "boilerplate": boilerplate,
    "punctuation": bad_punctuation,
}


def _dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
    """Map values to dense integer codes, giving equal values the same code."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _word_counts(texts: pa.Array) -> list[np.ndarray]:
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    lengths = pc.utf8_length(tokens.flatten()).to_numpy()
    non_empty = lengths > 0
    word_ids = _dictionary_encode(tokens.flatten())[non_empty]
    text_idx = pc.list_parent_indices(tokens).to_numpy()[non_empty]
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    # Compare trigrams one word at a time, keeping only those whose prefix is still duplicated within their text.
    prefix_ids = text_idx[starts]
    for offset in range(3):
        prefix_ids = _dictionary_encode(
            prefix_ids * len(non_empty) + word_ids[starts + offset]
        )
        is_duplicate = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_duplicate]
        prefix_ids = prefix_ids[is_duplicate]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts[:, None] + np.arange(3)] = True
    return [
        np.bincount(text_idx, weights, len(texts)).astype(np.int64)
        for weights in (None, lengths[non_empty], is_repeated)
    ]


def with_text_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add counts computed over the full text. All are 0 for a null text.

    The columns are `n_words`, `word_chars` (code points in words), `n_repeat_words` (words in a trigram that occurs
    more than once), `n_symbols`, and `n_dup_lines` (non-blank lines that duplicate an earlier line).
    """
    lines = F.filter(
        split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    schema = "n_words long, word_chars long, n_repeat_words long"
    return with_batch_columns(
        documents, schema, _word_counts, to_utf8_bytes(text)
    ).withColumns(
        {
            "n_symbols": count_matches(text, SYMBOL_PATTERN),
            "n_dup_lines": (size(lines) - size(array_distinct(lines))).cast("long"),
        }
    )


def clean_lines(
    documents: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    text: str = "text",
    learned: DataFrame | None = None,
) -> DataFrame:
    """Add `clean_text` (the text without lines that violate a rule), `removed_lines` and `lost_share`.

    `removed_lines` lists each removed line's zero-based `number` and the first `rule` it violates. `lost_share` is the
    fraction of code points removed. Blank lines are kept, so a text with no violations is unchanged. Null is treated
    as empty. A `learned` table from `learn_boilerplate` is applied as a final rule, also named `boilerplate`.
    """
    checks = list(rules.items())
    digests_col = unique_column_name(documents, "_known")
    if learned is not None:
        documents = with_boilerplate_digests(documents, learned, digests_col, text)
        checks.append(
            (
                "boilerplate",
                lambda line: (size(digests_col) > 0)
                & array_contains(digests_col, line_digest(line)),
            )
        )

    def check_line(line: Column, line_number: Column) -> Column:
        violated_rule = coalesce(
            *[when(rule(line), name) for name, rule in checks], lit(None).cast("string")
        )
        return struct(
            line_number.alias("number"),
            when(line.rlike(WORD_PATTERN), violated_rule).alias("rule"),
            line.alias("line"),
        )

    lines_col = unique_column_name(documents, "_lines")
    checked = documents.withColumn(
        lines_col, transform(split(null_to_empty(text), "\n"), check_line)
    )
    passed = F.filter(lines_col, lambda result: result["rule"].isNull())
    failed = F.filter(lines_col, lambda result: result["rule"].isNotNull())
    output_fields = struct(
        array_join(passed["line"], "\n").alias("clean_text"),
        transform(failed, lambda result: result.dropFields("line")).alias(
            "removed_lines"
        ),
    )
    lost_share = coalesce(1 - try_divide(length("clean_text"), length(text)), lit(0.0))
    return (
        with_fields(checked, output_fields)
        .drop(lines_col, digests_col)
        .withColumn("lost_share", lost_share)
    )


def judge_quality(
    documents: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_share: float = 0.3,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    text: str = "text",
    learned: DataFrame | None = None,
) -> DataFrame:
    """Add the columns from `with_text_statistics` and `clean_lines`, plus the flags `base_failed` and `kept`.

    A text fails the base check if it has fewer than `min_words` words (including null and empty texts) or more than
    `max_repeat_percent` of its words are in repeated trigrams. Otherwise it is kept unless cleaning removes more than
    `max_lost_share` of it. Boilerplate is learned from `documents` unless a `learned` table is given; duplicate texts
    and rows do not make a line boilerplate. Texts are never truncated, no rows are dropped, and the input may be empty.
    """
    learned = learn_boilerplate(documents, text=text) if learned is None else learned
    word_count = col("n_words")
    base_failed = (word_count < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * word_count
    )
    return clean_lines(
        with_text_statistics(documents, text), rules, text, learned
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("lost_share") <= max_lost_share),
        }
    )
