"""Prefilter rows by approximate membership in a large set of hashes, without shuffling the rows.

The filter is a bitmap with one bit set per hash (a single-hash Bloom filter), stored as a table of its non-zero 64-bit
words. The word count is bounded regardless of the number of hashes, so the table can always be broadcast. Bit
collisions cause false positives, but there are no false negatives: a saturated filter saves no work but loses no rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    shiftrightunsigned,
)

from shelfline.llm.columns import unique_column_name

# 134 million bits, which keeps the false positive rate under 1% for a million hashes.
DEFAULT_MAX_WORDS = 2**21


def _bit_index(hash_col: Column) -> Column:
    return hash_col.bitwiseAND(63).cast("int")


class BitmapFilter:
    """A bitmap of the `hash_col` values (non-null longs) in `rows`, stored in at most `max_words` 64-bit words."""

    def __init__(
        self, rows: DataFrame, hash_col: Column, max_words: int = DEFAULT_MAX_WORDS
    ):
        self._words = max_words
        bit_mask = call_function("shiftleft", lit(1).cast("long"), _bit_index(hash_col))
        self.table = rows.groupBy(self._word(hash_col).alias("word")).agg(
            bit_or(bit_mask).alias("bits")
        )

    def filter(
        self, rows: DataFrame, hash_col: Column, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Filter `rows` by `predicate`, which receives a boolean column indicating whether `hash_col` hits the bitmap."""
        key_col, word_col, bits_col = temp_cols = [
            unique_column_name(rows, name) for name in ("_hash", "_word", "_bits")
        ]
        bitmap_df = broadcast(self.table.toDF(word_col, bits_col))
        hit = getbit(bits_col, _bit_index(col(key_col))).eqNullSafe(1)
        joined_df = rows.withColumn(key_col, hash_col).join(
            bitmap_df, self._word(col(key_col)) == col(word_col), "left"
        )
        return joined_df.filter(predicate(hit)).drop(*temp_cols)

    def passing(self, rows: DataFrame, hash_col: Column) -> DataFrame:
        """Return all rows whose hash is in the set, plus any false positives."""
        return self.filter(rows, hash_col, lambda hit: hit)

    def held_back(self, rows: DataFrame, hash_col: Column) -> DataFrame:
        """Return the complement of `passing`: rows whose hash is definitely not in the set."""
        return self.filter(rows, hash_col, lambda hit: ~hit)

    def _word(self, hash_col: Column) -> Column:
        return shiftrightunsigned(hash_col, 6) % self._words
