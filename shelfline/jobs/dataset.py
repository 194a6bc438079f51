"""Staged, resumable build of a complete planning dataset from master data."""

import json
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit

from shelfline.concurrency import run_concurrently
from shelfline.defaults import HISTORY_PERIOD
from shelfline.functions.dates import Period
from shelfline.functions.measures import sum_money, total
from shelfline.jobs.planning import publish_demand_plan
from shelfline.jobs.workspace import Outputs, Workspace
from shelfline.operators import backtest, kpis, quality
from shelfline.operators.frames import union_by_name
from shelfline.operators.tallies import FactAggregates
from shelfline.sources.schemas import MASTER_TABLES
from shelfline.sources.storage import join, qualify_path, read_marker, write_marker
from shelfline.sources.tables import Tables

log = logging.getLogger(__name__)


def _copy_master_data(workspace: Workspace, period: Period) -> Outputs:
    return workspace.publish(
        **{name: workspace.inputs.read(name) for name in MASTER_TABLES}
    )


def _run_replenishment(workspace: Workspace, period: Period) -> Outputs:
    output_tables = workspace.outputs
    policy = backtest.build_current_policy(
        workspace.inputs.positions, output_tables.products, output_tables.suppliers
    )
    demand_plan = output_tables.sales
    stored = workspace.store(
        inventory_snapshots=backtest.backtest_stock(policy, demand_plan, period)
    )
    snapshots = stored["inventory_snapshots"]
    published = run_concurrently(
        workspace.spark,
        {
            "copy": lambda: workspace.copy_to_csv("inventory_snapshots", snapshots),
            "orders": lambda: workspace.publish(
                purchase_orders=backtest.derive_orders_from_stock(
                    policy, demand_plan, snapshots, period
                )
            ),
        },
    )
    return stored | published["orders"]


STAGES: dict[str, Callable[[Workspace, Period], Outputs]] = {
    "master_data": _copy_master_data,
    "demand_plan": publish_demand_plan,
    "replenishment": _run_replenishment,
}


def _progress_path(workspace: Workspace) -> str:
    return join(workspace.output_dir, "_progress.json")


def _progress(workspace: Workspace) -> dict:
    return json.loads(read_marker(workspace.spark, _progress_path(workspace)) or "{}")


def _describe_build_source(workspace: Workspace, period: Period) -> str:
    return f"{qualify_path(workspace.spark, str(workspace.input_dir))} over {period.start}..{period.end}"


def _validate_build_source(workspace: Workspace, period: Period) -> None:
    recorded_source = _progress(workspace)["origin"]
    requested_source = _describe_build_source(workspace, period)
    if recorded_source != requested_source:
        raise ValueError(
            f"This build was begun from {recorded_source} and cannot go on from {requested_source}"
        )


def get_completed_stages(workspace: Workspace) -> list[str]:
    """Return the stages whose output tables are complete and consistent with each other."""
    return _progress(workspace).get("finished", [])


def run_stage(
    workspace: Workspace, stage: str, period: Period = HISTORY_PERIOD
) -> Outputs:
    """Run a single stage of the dataset build.

    All upstream stages must have completed with the same input directory and period. Downstream stages are
    invalidated.
    """

    def save_progress(completed_stages: list[str]) -> None:
        progress = {
            "origin": _describe_build_source(workspace, period),
            "finished": completed_stages,
        }
        write_marker(workspace.spark, _progress_path(workspace), json.dumps(progress))

    upstream_stages = list(STAGES)[: list(STAGES).index(stage)]
    if get_completed_stages(workspace)[: len(upstream_stages)] != upstream_stages:
        raise RuntimeError(
            f"The stage {stage} needs these to have finished: {', '.join(upstream_stages)}"
        )
    if upstream_stages:
        _validate_build_source(workspace, period)
    log.info("Running stage %s", stage)
    save_progress(upstream_stages)
    published = STAGES[stage](workspace, period)
    save_progress([*upstream_stages, stage])
    return published


def control_totals(tables: Tables, aggregates: FactAggregates) -> DataFrame:
    """Return the row count of each table in the dataset, plus unit and amount totals for the fact tables."""

    def summarize_table(table_name: str, df: DataFrame, *metrics: Column) -> DataFrame:
        agg_exprs = [
            metric.alias(alias)
            for metric, alias in zip(
                metrics, ("row_count", "total_units", "total_amount")
            )
        ]
        return df.agg(lit(table_name).alias("table_name"), *agg_exprs)

    sales_agg, stock_agg, supplier_agg = aggregates
    return union_by_name(
        [
            *[
                summarize_table(name, tables.read(name), count("*"))
                for name in MASTER_TABLES
            ],
            summarize_table(
                "daily_sales",
                sales_agg,
                total("num_transactions"),
                total("daily_units"),
                sum_money("daily_revenue"),
            ),
            summarize_table(
                "inventory_snapshots", stock_agg, total("snapshot_rows"), total("units")
            ),
            summarize_table(
                "purchase_orders",
                supplier_agg,
                total("order_rows"),
                total("units"),
                sum_money("spend"),
            ),
        ]
    )


def build_dataset(
    workspace: Workspace, period: Period = HISTORY_PERIOD, resume: bool = False
) -> Outputs:
    """Publish all seven tables and run data quality checks on them.

    Sales come from the demand plan, and stock and orders from its backtest. With `resume`, stages completed by a
    previous run are skipped; that run must have used the same input directory and period. Failed checks are reported
    but do not fail the job.
    """
    completed_stages = get_completed_stages(workspace) if resume else []
    if completed_stages:
        _validate_build_source(workspace, period)
    for stage in STAGES:
        if stage not in completed_stages:
            run_stage(workspace, stage, period)
    output_tables = workspace.outputs
    aggregates = FactAggregates.of(output_tables)
    checks = quality.run_checks(output_tables, period, aggregates)
    reports = workspace.report(
        control_totals=control_totals(output_tables, aggregates), checks=checks
    )
    return reports | workspace.report(
        dataset_summary=kpis.dataset_summary(
            output_tables.products, aggregates, reports["checks"]
        )
    )
