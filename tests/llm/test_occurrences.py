import random
from collections import Counter, defaultdict

import pytest

from shelfline.llm.occurrences import find_duplicate_occurrences
from tests.llm.corpus import AGGRESSIVE_SKEW_JOIN_CONF, max_partition_size


@pytest.mark.parametrize(
    "hot_rows", [20, 20_000], ids=["some digests are hot", "none is hot"]
)
def test_finds_digests_at_multiple_positions_and_flags_later_occurrences(
    spark, hot_rows
):
    rng = random.Random(0)
    positions = defaultdict(set)
    rows = [(int(rng.paretovariate(0.5)), rng.randrange(40)) for _ in range(1_000)] + [
        (-1, 7)
    ] * 100
    for digest, position in rows:
        positions[digest].add(position)
    expected = [
        (digest, position, position > min(positions[digest]))
        for digest, position in rows
        if len(positions[digest]) > 1
    ]
    actual_df = find_duplicate_occurrences(
        spark.createDataFrame(rows, "digest long, place long"), hot_rows
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)


def test_hot_digest_does_not_skew_partitions(spark, configure):
    configure(AGGRESSIVE_SKEW_JOIN_CONF)
    skewed_df = spark.range(16_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS digest", "id AS place"
    )
    assert (
        max_partition_size(find_duplicate_occurrences(skewed_df, hot_rows=1_000)) == 500
    )
