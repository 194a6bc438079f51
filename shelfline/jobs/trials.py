"""Jobs that backtest order plans against subsequent demand.

A plan is specified as `none` (no orders), `recorded` (the historical orders), or the path to a Parquet or CSV table
of order lines, such as the one written by `plan_orders`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfline.defaults import PLAN_BACKTEST_PERIOD
from shelfline.functions.dates import Period
from shelfline.jobs.workspace import Outputs, Workspace
from shelfline.operators import plan_trials
from shelfline.sources.landing import read_columns
from shelfline.sources.schemas import create_empty_df


def _run_backtest(
    workspace: Workspace, plans: Sequence[str], period: Period
) -> plan_trials.PlanSimulation:
    def load_order_lines(plan: str) -> DataFrame:
        if plan == "none":
            return create_empty_df(workspace.spark, plan_trials.LINE_SCHEMA)
        if plan == "recorded":
            return plan_trials.build_historical_plan(workspace.inputs.orders, period)
        return read_columns(workspace.spark, plan, plan_trials.LINE_SCHEMA)

    return plan_trials.simulate_plans(
        workspace.inputs, {plan: load_order_lines(plan) for plan in plans}, period
    )


def score_plans(
    workspace: Workspace,
    plans: Sequence[str] = ("none", "recorded"),
    period: Period = PLAN_BACKTEST_PERIOD,
) -> Outputs:
    """Score order plans by cost of goods, consolidated shipping cost, holding cost and lost revenue.

    Also writes lost units and closing stock per inventory position and plan, and the lines that could not be scored.
    """
    tables = workspace.inputs
    backtest = _run_backtest(workspace, plans, period)
    saved_tables = workspace.store(
        plan_outcomes=plan_trials.compute_position_outcomes(backtest),
        unscored_lines=backtest.set_aside,
    )
    scores_df = plan_trials.plan_scores(
        backtest, saved_tables["plan_outcomes"], tables.products, tables.warehouses
    )
    return saved_tables | workspace.report(plan_scores=scores_df)


def check_plan(
    workspace: Workspace,
    plan: str = "recorded",
    period: Period = PLAN_BACKTEST_PERIOD,
    on_time_target: float = 0.92,
) -> Outputs:
    """List a plan's violations of supplier minimums, offers, capacities and the on-time target, with counts per rule.

    Also writes the order lines that could not be checked.
    """
    tables = workspace.inputs
    backtest = _run_backtest(workspace, [plan], period)
    violations_df = plan_trials.plan_breaches(
        backtest, tables.products, tables.warehouses, on_time_target
    ).drop("plan")
    saved_tables = workspace.store(
        plan_breaches=violations_df, unchecked_lines=backtest.set_aside.drop("plan")
    )
    return saved_tables | workspace.report(
        breach_counts=plan_trials.breach_counts(saved_tables["plan_breaches"])
    )
