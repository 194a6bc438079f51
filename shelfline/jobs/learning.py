"""Jobs that train a model on the history before a cutoff, store its results, and report evaluation metrics."""

from datetime import date

from shelfline.functions.dates import Period
from shelfline.jobs.workspace import Outputs, Workspace
from shelfline.models import forecast, order_plan
from shelfline.models.late_delivery import late_delivery_risk
from shelfline.models.logistic import evaluate_risk_scores
from shelfline.models.stockout import stockout_risk


def forecast_demand(
    workspace: Workspace, cutoff: date = date(2024, 12, 1), days: int = 30
) -> Outputs:
    """Forecast each product's demand after the cutoff, and compare the error with a naive baseline."""
    tables = workspace.inputs
    predictions = forecast.forecast_demand(
        tables.sales, tables.products, tables.events, cutoff, days
    )
    stored = workspace.store(
        demand_forecast=forecast.with_actuals(
            predictions, tables.sales, Period.after(cutoff, days)
        )
    )
    return stored | workspace.report(
        forecast_accuracy=forecast.forecast_accuracy(stored["demand_forecast"])
    )


def score_stockout_risk(
    workspace: Workspace,
    cutoff: date = date(2024, 10, 1),
    last_day: date = date(2024, 12, 23),
) -> Outputs:
    """Score stockout risk for each stocked position on every Monday from the cutoff, and report ranking quality."""
    tables = workspace.inputs
    risk_scores = stockout_risk(
        tables.snapshots,
        tables.sales,
        tables.products,
        tables.suppliers,
        cutoff,
        last_day,
    )
    stored = workspace.store(stockout_risk=risk_scores)
    return stored | workspace.report(
        stockout_risk_quality=evaluate_risk_scores(
            stored["stockout_risk"], "ran_out", "risk"
        )
    )


def score_late_deliveries(
    workspace: Workspace, cutoff: date = date(2024, 7, 1)
) -> Outputs:
    """Score late delivery risk for each order placed on or after the cutoff, and report ranking quality."""
    tables = workspace.inputs
    risk_scores = late_delivery_risk(
        tables.orders, tables.suppliers, tables.products, cutoff
    )
    stored = workspace.store(late_delivery_risk=risk_scores)
    metrics = evaluate_risk_scores(
        stored["late_delivery_risk"], "was_late", "late_risk"
    )
    return stored | workspace.report(late_delivery_risk_quality=metrics)


def plan_orders(
    workspace: Workspace,
    today: date | None = None,
    weeks: int = 2,
    on_time_target: float = 0.92,
) -> Outputs:
    """Plan suppliers, order dates and quantities for the coming weeks, and report the plan's cost and service level."""
    settings = order_plan.PlanSettings(weeks, on_time_target)
    stored = workspace.store(
        order_plan=order_plan.build_coordinated_order_plan(
            workspace.inputs, today, settings
        )
    )
    return stored | workspace.report(
        order_plan_summary=order_plan.summarize_order_plan(
            stored["order_plan"], settings
        )
    )
