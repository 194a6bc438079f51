from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, when

from shelfline.operators.ranking import add_row_numbers, top_k, add_running_sums
from tests.builders import values


@pytest.mark.parametrize("within", [[], ["group"]])
def test_row_numbers_match_window_function_when_skewed_group_spans_partitions(
    spark, as_on_a_cluster, within
):
    skewed_key = when(col("id") % 2 == 0, 7).otherwise(col("id") % 41)
    df = spark.range(5_000).withColumns(
        {"group": skewed_key, "score": F.hash("id") % 50}
    )
    order_by = [desc("score"), "id"]
    numbered_df = add_row_numbers(df, "number", order_by, within)
    expected = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    assert numbered_df.columns == [*df.columns, "number"]
    assert values(numbered_df, "id", "number") == values(
        df.withColumn("number", expected), "id", "number"
    )


def test_top_k_returns_all_rows_when_k_exceeds_row_count(spark):
    assert values(top_k(spark.range(2), 5, [desc("id")]), "place", "id") == [
        (1, 1),
        (2, 0),
    ]


def test_group_sums_span_partitions(spark, as_on_a_cluster):
    df = spark.range(1_000).withColumn("group", (col("id") >= 10).cast("int"))
    result_df = add_row_numbers(df, "number", ["id"], ["group"], id_sum="id")
    assert values(
        result_df.select("group", "id_sum").distinct(), "group", "id_sum"
    ) == [(0, 45), (1, 499_455)]


def test_running_sums_span_partitions_and_reset_per_group(spark, as_on_a_cluster):
    df = spark.range(1_000).withColumn("group", col("id") < 900)
    rows = (
        add_running_sums(df, ["id"], ["group"], total=col("id")).orderBy("id").collect()
    )
    assert [row.total for row in rows] == [
        *accumulate(range(900)),
        *accumulate(range(900, 1_000)),
    ]
