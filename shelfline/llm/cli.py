"""CLI for the corpus operators, with one subcommand per query and one for deduplicating web archives."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfline.llm import queries, warc
from shelfline.session import build_session
from shelfline.sources.storage import scratch_space

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "check-archiving": queries.warc_round_trip,
    "extract-text": queries.page_texts,
    "judge-quality": queries.quality_verdicts,
    "identify-languages": queries.language_predictions,
    "audit-filters": queries.filter_interactions,
    "group-duplicates": queries.exact_duplicates,
    "group-near-duplicates": queries.simhash_groups,
    "remove-passages": queries.repeated_passages,
    "scan-secrets": queries.secret_findings,
    "resample": queries.importance_sample,
    "plan-mix": queries.source_mix,
    "count-tokens": queries.bpe_round_trip,
    "find-neighbours": queries.embedding_neighbours,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfline.llm", description="Training data for language models on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, input_help: str, output_help: str
    ) -> None:
        doc = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("--input", required=True, help=input_help)
        subparser.add_argument("--output", required=True, help=output_help)
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )

    add_command(
        "deduplicate-archives",
        warc.deduplicate_archives,
        "a folder of .warc.gz files",
        "a new folder of archives",
    )
    for name, query in QUERIES.items():
        add_command(
            name,
            query,
            "the folder to read tables from",
            "a new Parquet folder for the result",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its intermediate tables. Fails if the output path already holds a result."""
    args = _build_parser().parse_args(argv)
    spark = build_session(args.master)
    with scratch_space(spark):
        if args.command in QUERIES:
            QUERIES[args.command](spark, args.input).write.parquet(args.output)
        else:
            warc.deduplicate_archives(spark, args.input, args.output)
