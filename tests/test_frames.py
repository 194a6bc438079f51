"""Tests that the optimized DataFrame helpers return the same rows as the standard operations they replace."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, when

from shelfline.operators.day_blocks import aggregate_by_day
from shelfline.operators.frames import salted_join, combine_single_row_frames
from tests.builders import values


def test_salted_join_matches_left_join_and_spreads_hot_key_across_partitions(
    spark, as_on_a_cluster
):
    facts_df = spark.range(9_000).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id") % 300)
    )
    summary_df = (
        facts_df.filter("key < 250").groupBy("key").agg(F.sum("id").alias("key_sum"))
    )
    joined_df = salted_join(facts_df, summary_df, ["key"], "id", rows_per_lane=50)
    expected_df = facts_df.join(summary_df, "key", "left")
    assert joined_df.columns == expected_df.columns
    assert values(joined_df, "id", "key_sum") == values(expected_df, "id", "key_sum")
    assert max(joined_df.rdd.glom().map(len).collect()) < 9_000 / 4


def test_aggregate_by_day_matches_group_by_before_and_after_unix_epoch(spark):
    df = spark.range(2_000).select(
        (col("id") % 7).alias("key"),
        date_from_unix_date(F.hash("id") % 200).alias("day"),
        when(col("id") % 3 > 0, col("id") % 5).alias("a"),
        when(col("id") % 2 > 0, col("id")).alias("b"),
    )
    expected_df = df.groupBy("day", "key").agg(
        F.sum("a").alias("a"), F.max("b").alias("b")
    )
    expected_df = expected_df.dropna("all", subset=["a", "b"])
    assert values(
        aggregate_by_day(df, ["key"], "day", a=F.sum, b=F.max), *expected_df.columns
    ) == values(expected_df, *expected_df.columns)


def test_combine_single_row_frames_returns_nulls_for_empty_frame(spark):
    combined_df = combine_single_row_frames(
        spark.range(7, 8).toDF("one"), spark.range(0).toDF("none")
    )
    assert values(combined_df, "one", "none") == [(7, None)]
