"""Command-line interface with one subcommand per job, plus subcommands for named queries and SQL."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from shelfline.functions.dates import Period
from shelfline.jobs import (
    accounting,
    dataset,
    learning,
    loading,
    planning,
    reporting,
    transfer,
    trials,
)
from shelfline.jobs.workspace import Outputs, Workspace
from shelfline.plans import get_named_queries
from shelfline.session import build_session
from shelfline.sources.database import run_sql
from shelfline.sources.storage import scratch_space
from shelfline.sources.tables import Tables
from shelfline.streaming import orders, sales, stock
from shelfline.streaming.runner import Pace

JOBS: dict[str, Callable[..., Outputs]] = {
    "build-catalog": planning.build_catalog,
    "plan-demand": planning.plan_demand,
    "backtest-stock": planning.backtest_stock,
    "backtest-orders": planning.backtest_orders,
    "build-dataset": dataset.build_dataset,
    "build-stage": dataset.run_stage,
    "load": transfer.load_landing_folder,
    "load-drifted": transfer.load_drifted_files,
    "load-undeclared": loading.load_undeclared,
    "refresh": loading.refresh_tables,
    "profile-csv": transfer.profile_csv_files,
    "ingest-sales": transfer.ingest_sales,
    "correct-sales": transfer.correct_sales,
    "export-sales": transfer.export_sales,
    "validate": reporting.validate,
    "record-metrics": reporting.record_metrics,
    "explore": reporting.explore,
    "price-opportunities": reporting.price_opportunities,
    "price-events": reporting.price_events,
    "close-months": accounting.close_months,
    "look-ahead": planning.look_ahead,
    "plan-transfers": planning.plan_transfers,
    "plan-purchases": planning.plan_purchases,
    "plan-orders": learning.plan_orders,
    "score-plans": trials.score_plans,
    "check-plan": trials.check_plan,
    "forecast-demand": learning.forecast_demand,
    "score-stockout-risk": learning.score_stockout_risk,
    "score-late-deliveries": learning.score_late_deliveries,
    "stream-sales-files": sales.ingest_sales,
    "stream-category-revenue": sales.track_category_revenue,
    "stream-rolling-demand": sales.track_rolling_demand,
    "stream-current-stock": stock.track_current_stock,
    "stream-demand-at-risk": stock.track_demand_at_risk,
    "stream-orders": orders.take_in_orders,
}


def period(text: str) -> Period:
    """Parse a date range such as 2024-03-10..2024-03-31."""
    start, end = text.split("..")
    return Period(date.fromisoformat(start), date.fromisoformat(end))


def parameter(text: str) -> tuple[str, str]:
    """Parse a name=value pair."""
    name, value = text.split("=", 1)
    return name, value


_PERIOD_ARG = {"type": period, "metavar": "FIRST..LAST"}
_DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# argparse settings for each job parameter, keyed by parameter name.
OPTIONS = {
    "period": {**_PERIOD_ARG, "help": "the days to cover"},
    "peak": {**_PERIOD_ARG, "help": "the days of the peak event"},
    "disruption": {**_PERIOD_ARG, "help": "the days of the supply disruption"},
    "category": {"help": "the disrupted category"},
    "resume": {
        "action": "store_true",
        "help": "keep the stages that an earlier run finished",
    },
    "stage": {
        "choices": list(dataset.STAGES),
        "required": True,
        "help": "the stage to run",
    },
    "top": {"type": int, "help": "the number of products to list"},
    "database": {"help": "the database that names the loaded tables"},
    "tables": {"nargs": "+", "help": "the tables to read"},
    "line_breaks": {
        "action": argparse.BooleanOptionalAction,
        "help": "skip the search for line breaks in CSV values",
    },
    "worst_cases": {
        "action": argparse.BooleanOptionalAction,
        "help": "also save the worst cases of each scenario",
    },
    "compact_every": {
        "type": int,
        "help": "the most batches of changes to keep before the table is written whole",
    },
    "cutoff": {**_DATE_ARG, "help": "where the history used for training ends"},
    "last_day": {**_DATE_ARG, "help": "the last day to score"},
    "today": {**_DATE_ARG, "help": "the day to plan from"},
    "opened": {
        **_DATE_ARG,
        "help": "the day before which the positions held their opening units",
    },
    "calendar": {
        "metavar": "PATH",
        "help": "a Parquet or CSV table of events to use in place of the stored ones",
    },
    "plan": {
        "help": "none, recorded, or the path of a Parquet or CSV table of order lines"
    },
    "plans": {
        "nargs": "+",
        "metavar": "PLAN",
        "help": "none, recorded, or paths of tables of order lines",
    },
    "days": {"type": int, "help": "the number of days to look ahead"},
    "weeks": {"type": int, "help": "the number of weekly ordering days to plan"},
    "on_time_target": {
        "type": float,
        "help": "the share of order lines expected on time",
    },
    "pace": {
        "type": Pace,
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every so often ('5 minutes')",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--input", required=True, help="the folder to read tables from"
    )
    common_parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print of each result",
    )
    parser = argparse.ArgumentParser(
        prog="shelfline", description="Inventory and procurement analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("--output", required=True, help="the folder to write to")
        subparser.add_argument(
            "--plain-csv",
            action="store_true",
            help="do not gzip CSV copies of daily sales and stock",
        )
        for option in list(inspect.signature(job).parameters)[1:]:
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **OPTIONS[option],
            )

    queries = get_named_queries()
    query_parser = subparsers.add_parser(
        "query",
        parents=[common_parser],
        help="Run a named query.",
        epilog="queries:\n"
        + "\n".join(
            f"  {name:<28}{inspect.getdoc(query_fn)}"
            for name, query_fn in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument(
        "--period",
        default=argparse.SUPPRESS,
        **_PERIOD_ARG,
        help="the days of a ledger or backtest",
    )
    sql_parser = subparsers.add_parser(
        "sql",
        parents=[common_parser],
        help="Run a Spark SQL statement over the tables.",
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--param",
        type=parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="binds :NAME",
    )
    for subparser in (query_parser, sql_parser):
        subparser.add_argument(
            "--sort", nargs="+", metavar="COLUMN", help="order the printed rows"
        )
        subparser.add_argument(
            "--descending", action="store_true", help="put the largest first"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to a new Parquet folder",
        )
    return parser


def _run_command(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    options = {name: value for name, value in vars(args).items() if name in OPTIONS}
    if args.command in JOBS:
        return JOBS[args.command](
            Workspace(spark, args.input, args.output, args.plain_csv), **options
        )
    if args.command == "query":
        result = get_named_queries()[args.name](spark, args.input, **options)
    else:
        result = run_sql(Tables(spark, args.input), args.statement, dict(args.param))
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    return {
        "result": (
            result.orderBy(args.sort, ascending=not args.descending)
            if args.sort
            else result
        )
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, print the first rows of each result, and clean up intermediate tables."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "query" and "period" in args:
        if "period" not in inspect.signature(get_named_queries()[args.name]).parameters:
            parser.error(f"the query {args.name} takes no period")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfline").setLevel(logging.INFO)
    spark = build_session(args.master)
    with scratch_space(spark):
        for name, df in _run_command(spark, args).items():
            print(name)
            df.show(args.show, truncate=60)
