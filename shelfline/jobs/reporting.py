"""Jobs that analyse a dataset and write reports.

Run `record_metrics` first: the exploratory analysis and the opportunity report read its saved output, so that all
reports in a run use the same baseline metrics.
"""

from pyspark.sql import DataFrame

from shelfline.defaults import (
    DISRUPTED_CATEGORY,
    DISRUPTION_PERIOD,
    HISTORY_PERIOD,
    PEAK_EVENT_PERIOD,
)
from shelfline.functions.dates import Period
from shelfline.jobs.workspace import Outputs, Workspace
from shelfline.operators import (
    events,
    inventory,
    kpis,
    opportunities,
    procurement,
    quality,
    sales,
    trends,
)
from shelfline.operators.tallies import FactAggregates
from shelfline.sources.files import read_json_report
from shelfline.sources.landing import read_columns
from shelfline.sources.schemas import DATE, INT, STRING, schema
from shelfline.sources.storage import exists

_CALENDAR_SCHEMA = schema(
    start_date=DATE, event_type=STRING, category=STRING, duration_days=INT
)


def record_metrics(workspace: Workspace, top: int = 5) -> Outputs:
    """Write the baseline metrics as a flat JSON document and report the best-selling products.

    Set `top` to 0 to skip the product ranking, which requires a second scan of the sales table.
    """
    tables = workspace.inputs
    sales_df = tables.sales
    products_df = tables.products
    reports = {
        "baseline_metrics": kpis.baseline_metrics(
            tables.snapshots, sales_df, tables.orders, products_df
        )
    }
    if top:
        reports["top_products"] = sales.top_products(sales_df, products_df, top)
    return workspace.report(**reports)


def load_saved_metrics(workspace: Workspace) -> DataFrame:
    """Read the baseline metrics written by `record_metrics`."""
    path = workspace.report_path("baseline_metrics")
    if not exists(workspace.spark, path):
        raise FileNotFoundError(
            f"There is no metrics record at {path}; record the metrics first"
        )
    return read_json_report(workspace.spark, path, kpis.METRICS_SCHEMA)


def validate(workspace: Workspace, period: Period = HISTORY_PERIOD) -> Outputs:
    """Run the eight data quality checks and report their results, unreliable suppliers and the overall status."""
    tables = workspace.inputs
    aggregates = FactAggregates.of(tables)
    reports = workspace.report(
        checks=quality.run_checks(tables, period, aggregates),
        unreliable_suppliers=quality.unreliable_suppliers(
            aggregates.by_supplier, tables.suppliers
        ),
    )
    return reports | workspace.report(
        validation_report=quality.validation_report(reports["checks"])
    )


def explore(workspace: Workspace, period: Period = HISTORY_PERIOD) -> Outputs:
    """Write the trend, seasonality, event, product, stockout, order and supplier reports, plus their key findings.

    The key findings report growth for the final year of `period`.
    """
    tables = workspace.inputs
    metrics_df = load_saved_metrics(workspace)
    sales_df = tables.sales
    snapshots_df = tables.snapshots
    orders_df = tables.orders
    products_df = tables.products
    reports = workspace.report(
        daily_revenue_trend=trends.add_revenue_moving_average(
            trends.daily_revenue(sales_df)
        ),
        product_sales=sales.sales_totals(sales_df, "product_id").withColumnRenamed(
            "units", "units_sold"
        ),
        stockout_histories=inventory.stockout_histories(snapshots_df),
        stockouts_by_warehouse=inventory.rank_warehouses_by_stockout_rate(snapshots_df),
        monthly_orders=procurement.aggregate_monthly_orders(orders_df),
        supplier_scorecard=procurement.build_supplier_scorecard(
            orders_df, tables.suppliers
        ),
    )
    # The remaining reports reuse the saved aggregates. Only the best-seller details scan the sales table again.
    daily_df = reports["daily_revenue_trend"]
    totals_df = reports["product_sales"]
    stockouts_df = reports["stockout_histories"]
    category_revenue_df = sales.category_revenue(totals_df, products_df)
    return reports | workspace.report(
        category_revenue=category_revenue_df,
        product_performance=sales.product_performance(
            sales_df, products_df, summed=totals_df
        ),
        stockouts_by_product=inventory.stockouts_by_product(stockouts_df, products_df),
        yoy_growth=trends.compute_yoy_growth(daily_df),
        monthly_profile=trends.compute_monthly_profile(daily_df),
        seasonality_summary=trends.summarize_seasonality(daily_df),
        event_impact=events.event_impact(daily_df, tables.events),
        key_findings=kpis.key_findings(
            daily_df,
            category_revenue_df,
            stockouts_df,
            products_df,
            metrics_df,
            period.end.year,
        ),
    )


def price_opportunities(
    workspace: Workspace,
    peak: Period = PEAK_EVENT_PERIOD,
    disruption: Period = DISRUPTION_PERIOD,
    category: str = DISRUPTED_CATEGORY,
    worst_cases: bool = True,
) -> Outputs:
    """Estimate the cost of the five loss scenarios and write them, with their total, as a nested JSON document.

    If `worst_cases` is set, a second report lists the products, orders and days that contribute most to each scenario.
    """
    cases = opportunities.find_scenario_cases(
        workspace.inputs, peak, disruption, category
    )
    summaries = opportunities.summarize_scenarios(cases)
    reports = {
        "opportunity_report": opportunities.opportunity_report(
            summaries, load_saved_metrics(workspace)
        )
    }
    if worst_cases:
        reports["top_opportunities"] = opportunities.top_opportunities(cases)
    saved_reports = workspace.report(**reports)
    return saved_reports | {
        "opportunity_report": opportunities.flatten_opportunity_report(
            saved_reports["opportunity_report"]
        )
    }


def price_events(
    workspace: Workspace, calendar: DataFrame | str | None = None, top: int = 5
) -> Outputs:
    """Estimate stockout losses for each event and write durations, totals and worst cases as one JSON document.

    `calendar` is a DataFrame or file path that overrides the input events table. It must have the columns start_date,
    event_type, category and duration_days; the first two form the event key. Losses for all products are also written
    as a table.
    """
    tables = workspace.inputs
    if isinstance(calendar, str):
        calendar = read_columns(workspace.spark, calendar, _CALENDAR_SCHEMA)
    calendar = (
        (tables.events if calendar is None else calendar)
        .select(_CALENDAR_SCHEMA.names)
        .distinct()
    )
    saved_tables = workspace.store(
        event_losses=events.event_losses(tables.snapshots, tables.products, calendar)
    )
    reports = workspace.report(
        event_loss_report=events.event_loss_report(
            saved_tables["event_losses"], calendar, top
        )
    )
    return saved_tables | {
        "event_loss_report": events.flatten_event_loss_report(
            reports["event_loss_report"]
        )
    }
