"""Convert a table of raw documents to token ids, mixing the sources to their target weights.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the last
preserves its input columns, including any extra ones, and all stages accept an empty DataFrame.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, when

from shelfline import build_session
from shelfline.llm import bpe, language_id, mixing, secret_scan, simhash
from shelfline.llm.columns import unique_column_name
from shelfline.llm.queries import held_out, read_table
from shelfline.sources.storage import materialized, scratch_space

REDACTION_MASK = "[SECRET]"


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or have an ambiguous language. Unlabelled rows are also classified."""
    return language_id.filter_identified(
        docs, language_id.train(docs.filter(~held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id (nulls last) in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, except example values shared by many sources. No rows are dropped and null text stays null.

    `n_chars` is recomputed for redacted rows.
    """
    redacted_df = secret_scan.redact_secrets(docs, mask=REDACTION_MASK)
    if "n_chars" not in docs.columns:
        return redacted_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn(
        "n_chars",
        when(col("text").contains(REDACTION_MASK), length).otherwise(col("n_chars")),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources by weight. Each row is sampled at most twice, and rows with no words are excluded.

    Documents are never split, so a source may fall short of its target by up to the length of its longest document.
    The mix order is preserved by the order of the stored files.
    """
    return mixing.mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, treating null text as empty.

    `round_trip` flags whether the tokens decode to the original text. Sort by `mix_order` to get the training order.
    Existing columns with any of these four names are overwritten.
    """
    vocabulary = bpe.Vocabulary.load(spark)
    temp_col = unique_column_name(docs, "_decoded")
    ordered_df = mixing.with_mix_order(docs).withColumnRenamed("decoded", temp_col)
    decoded_df = bpe.round_trip(ordered_df, vocabulary)
    is_lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    tokenized_df = decoded_df.withColumns(
        {"n_tokens": size("token_ids").cast("long"), "round_trip": is_lossless}
    )
    return tokenized_df.drop("text", "decoded").withColumnRenamed(temp_col, "decoded")


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write the tokenized table, then delete the intermediate tables, as the early ones contain unredacted secrets."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new path for the tokenized table")
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_space(spark):
        run(spark, args.data_folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
