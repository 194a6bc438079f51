"""Queries that run each operator on its full input table in a data directory, using production settings.

A query `name` may have a matching `NAME_SQL`, a DuckDB reference query that the tests compare its result against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from shelfline.llm import (
    bpe,
    chunk_dedup,
    exact_dedup,
    filter_audit,
    importance,
    language_id,
    line_quality,
    mixing,
    prefix_forest,
    secret_scan,
    simhash,
    warc,
    wrapper_induction,
)
from shelfline.llm.columns import null_to_empty
from shelfline.sources.files import table_path
from shelfline.sources.storage import join, new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages`, `embeddings`, `benchmark` or `labels` table."""
    return spark.read.parquet(table_path(data_dir, name))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, deduplicate the archives, and read the records back."""
    run_dir = new_run_dir(spark, "shelfline-warc")
    crawl_dir = join(run_dir, "crawl")
    deduplicated_dir = join(run_dir, "deduplicated")
    warc.write_pages(read_table(spark, data_dir, "pages"), crawl_dir)
    warc.deduplicate_archives(spark, crawl_dir, deduplicated_dir)
    records = warc.resolve_revisits(warc.scan_archives(spark, deduplicated_dir))
    digest = substring_index("payload_digest", ":", -1).alias("payload_digest")
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to", "url"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), bpe.Vocabulary.load(spark)
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, returning each document's cleaned text and what was removed."""
    cleaned = chunk_dedup.remove_duplicate_passages(
        read_table(spark, data_dir, "documents")
    )
    text = col("clean_text").alias("text")
    return cleaned.select(
        "doc_id", text, "removed_chars", "repeated_chars", "removed_spans"
    )


def held_out() -> Column:
    """Return a predicate for the deterministic third of documents that is held out from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out documents."""
    documents = read_table(spark, data_dir, "documents")
    predictions = language_id.identify_language(
        documents, language_id.train(documents.filter(~held_out()))
    )
    return predictions.select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return prefix_forest.find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts by kind and verdict. Base spans are full matches."""

    def to_span(finding: Column) -> Column:
        start = when(finding.base, finding.match_start).otherwise(finding.start)
        return struct(
            start.alias("start"),
            *[finding[field].alias(field) for field in ("detector", "end", "kind")],
        )

    def format_spans(findings: Column) -> Column:
        spans = sort_array(transform(findings, to_span))
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_findings(field: str, value: str) -> Column:
        return (
            size(F.filter("findings", lambda finding: finding[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_findings("kind", kind) for kind in ("assign", "access", "hex")],
        sha2(
            format_spans(F.filter("findings", lambda finding: finding.base)), 256
        ).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        *[
            count_findings("verdict", verdict)
            for verdict in ("live", "shared", "weak", "example")
        ],
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = wrapper_induction.extract_main_text(
        read_table(spark, data_dir, "pages")
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix takes from each document, with its source's size and target."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics, whether it is kept, and its text after line cleaning."""
    return line_quality.judge_quality(read_table(spark, data_dir, "documents")).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ],
        *["lost_share", "removed_lines", "clean_text"],
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark texts, and its rank if in the 10% sample."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    resampled = importance.resample(documents, read_table(spark, data_dir, "benchmark"))
    return resampled.select(
        col("doc_id").cast("long"), "n_features", "weight", "score", "rank"
    )


# DuckDB has no CRC-32 function, so the `hashed` CTE computes it bitwise, least significant bit of each byte first.
IMPORTANCE_SAMPLE_SQL = r"""
WITH texts AS (
    SELECT doc_id, text, false AS in_target FROM documents UNION ALL SELECT NULL, text, true FROM benchmark
), words AS (
    SELECT doc_id, in_target, unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM texts
), hashed AS (
    SELECT word, xor(4294967295, list_reduce(
               [get_bit(encode(word)::BIT, xor(place, 7)::INT)::BIGINT FOR place IN range(8 * strlen(word))],
               lambda crc, bit: xor(crc >> 1, 3988292384 * (xor(crc, bit) & 1)), 4294967295)) % 10000 AS bucket
    FROM (SELECT DISTINCT word FROM words)
), counts AS (
    SELECT bucket, count(*) FILTER (NOT in_target)::DOUBLE AS s, count(*) FILTER (in_target)::DOUBLE AS t
    FROM words JOIN hashed USING (word) GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), weights AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
           ('0x' || sha256('2024:' || doc_id)[:8])::BIGINT::DOUBLE AS h
    FROM documents LEFT JOIN (FROM words JOIN hashed USING (word) JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
), scores AS (
    SELECT *, weight + floor(-1000 * ln(-ln((h + 0.5) / 4294967296)))::BIGINT AS score, n_features >= 20 AS eligible
    FROM weights
)
SELECT doc_id, n_features, weight, score, CASE WHEN eligible AND place <= 10 * n // 100 THEN place END AS rank
FROM (
    SELECT *, row_number() OVER (PARTITION BY eligible ORDER BY score DESC, doc_id) AS place,
           count(*) OVER (PARTITION BY eligible) AS n
    FROM scores
)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether it is kept. Each group keeps its largest id."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "text_sha256", sha2(null_to_empty("text"), 256)
    )
    return exact_dedup.mark_duplicates(documents).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removals per language at each step of every ordering of five filters, with each filter's Shapley value."""
    return filter_audit.audit_filters(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


# The reference query evaluates every permutation, whereas the Spark query only takes differences of coalition counts.
FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE prefixes(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM prefixes, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           concat(CASE WHEN len(words) < 100 THEN 'A' END,
                  CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' END,
                  CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body) THEN 'C' END,
                  CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
                  CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END) AS fails,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), played AS (
    SELECT *, filter_order[step] AS letter, contains(fails, letter) AS fails_here,
           translate(fails, left(filter_order, step - 1), '') <> fails AS gone, fails_here AND NOT gone AS goes
    FROM judged, prefixes, range(1, 6) AS steps(step) WHERE length(filter_order) = 5
)
SELECT part, filter_order, step, count(*) FILTER (NOT gone AND NOT goes) AS kept, count(*) FILTER (goes) AS removed,
       count(*) FILTER (fails_here AND gone) AS redundant, count(*) FILTER (fails = letter) AS unique_fails,
       count(*) FILTER (goes AND good) AS good_lost, count(*) FILTER (goes AND toxic) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley, letter AS "filter"
FROM played GROUP BY part, filter_order, step, letter
"""
