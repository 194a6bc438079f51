"""Flag occurrences of digests that appear in more than one place, shuffling the occurrences only once.

Grouping by digest and joining back would shuffle every occurrence twice. A window partitioned by digest needs one
shuffle, but is prone to skew because all rows of a frequent digest go to one task. Hot digests are therefore detected
first, aggregated map-side and broadcast, and only the remaining rows go through the window. Both paths are exact, so
the sample used to detect hot digests does not affect the result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from shelfline.sources.storage import materialized

# Caps the broadcast size. A digest outside the top N accounts for at most 1/N of all rows.
_MAX_HOT_DIGESTS = 100_000
# The sampling fraction is chosen so that a hot digest is expected to be sampled this many times.
_HOT_DIGEST_SAMPLE_HITS = 20


def find_duplicate_occurrences(
    occurrences: DataFrame, hot_rows: int = 20_000
) -> DataFrame:
    """Return the rows whose `digest` occurs at more than one `place`, with `later` true for all but the minimum place.

    Neither column may be null. Digests with roughly `hot_rows` rows or more are not shuffled. The input is scanned up
    to four times, so it should be materialized.
    """
    place_aggs = {"first_place": F.min("place"), "last_place": F.max("place")}
    sample_counts = (
        occurrences.sample(min(_HOT_DIGEST_SAMPLE_HITS / hot_rows, 1.0), seed=0)
        .groupBy("digest")
        .count()
    )
    hot_digests = (
        sample_counts.filter(col("count") >= _HOT_DIGEST_SAMPLE_HITS)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_DIGESTS)
    )
    hot_groups = occurrences.join(
        broadcast(hot_digests), "digest", "left_semi"
    ).groupBy("digest")
    hot_bounds = broadcast(
        materialized(
            hot_groups.agg(*[agg.alias(name) for name, agg in place_aggs.items()])
        )
    )
    return (
        occurrences.join(hot_bounds, "digest", "left_anti")
        .withColumns(
            {
                name: agg.over(Window.partitionBy("digest"))
                for name, agg in place_aggs.items()
            }
        )
        .unionByName(occurrences.join(hot_bounds, "digest"))
        .filter(col("first_place") < col("last_place"))
        .select(
            *occurrences.columns, (col("first_place") < col("place")).alias("later")
        )
    )
