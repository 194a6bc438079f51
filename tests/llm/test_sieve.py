import pytest
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from shelfline.llm.sieve import DEFAULT_MAX_WORDS, BitmapFilter
from tests.llm.corpus import with_extra_columns


@pytest.mark.parametrize(
    ("words", "most_passing"), [(DEFAULT_MAX_WORDS, 1_005), (100, 2_500), (1, 10_000)]
)
def test_filter_has_no_false_negatives_or_lost_rows_at_any_size(
    spark, words, most_passing
):
    df = with_extra_columns(spark.range(10_000), "_hash", "_Word", "bits")
    hash_col = xxhash64("id")
    bitmap_filter = BitmapFilter(df.filter("id % 10 = 0"), hash_col, words)
    splits = bitmap_filter.passing(df, hash_col), bitmap_filter.held_back(df, hash_col)
    passing_ids, rejected_ids = (
        [row.id for row in split_df.select("id").collect()] for split_df in splits
    )
    assert (
        set(range(0, 10_000, 10)) <= set(passing_ids)
        and len(passing_ids) <= most_passing
    )
    assert sorted(passing_ids + rejected_ids) == list(range(10_000))
    assert (
        bitmap_filter.table.count() <= words
        and splits[0].columns == splits[1].columns == df.columns
    )


def test_preserves_partitioning_and_empty_filter_rejects_all_rows(
    spark, as_on_a_cluster
):
    df = spark.range(100, numPartitions=5).withColumn("task", spark_partition_id())
    for num_hashes in (30, 0):
        rejected_df = BitmapFilter(spark.range(num_hashes), col("id")).held_back(
            df, col("id")
        )
        actual = rejected_df.withColumn("now", spark_partition_id()).collect()
        assert [row.task == row.now for row in actual] == [True] * (100 - num_hashes)
