"""Jobs that publish the catalog, demand plan, backtests, purchase plan, stock transfers and stockout projections."""

from datetime import date

from pyspark.sql import functions as F

from shelfline.defaults import HISTORY_PERIOD
from shelfline.functions.dates import Period
from shelfline.jobs.workspace import Outputs, Workspace
from shelfline.operators import (
    backtest,
    catalog,
    demand,
    inventory,
    kpis,
    ordering,
    procurement,
    rebalancing,
    runout,
    sales,
    trends,
)
from shelfline.sources.storage import materialized


def build_catalog(workspace: Workspace) -> Outputs:
    """Assign prices, codes, names and suppliers to draft products, and publish them as the products table."""
    published = workspace.publish(
        products=catalog.build_catalog_from_drafts(workspace.inputs.drafts)
    )
    return published | workspace.report(
        catalog_summary=catalog.catalog_summary(published["products"])
    )


def publish_demand_plan(
    workspace: Workspace, period: Period = HISTORY_PERIOD
) -> Outputs:
    """Publish the demand plan as a sales table sorted by date."""
    tables = workspace.inputs
    demand_plan = demand.build_planned_sales(
        tables.products, tables.events, tables.positions, period
    )
    return {
        "daily_sales": workspace.publish_in_order("daily_sales", demand_plan)["parquet"]
    }


def plan_demand(workspace: Workspace, period: Period = HISTORY_PERIOD) -> Outputs:
    """Publish the demand plan and its event calendar, and report planned sales by warehouse, product and month."""
    tables = workspace.inputs
    published = publish_demand_plan(workspace, period) | workspace.publish(
        external_events=tables.events
    )
    demand_plan = published["daily_sales"]
    return published | workspace.report(
        warehouse_sales=sales.aggregate_warehouse_sales(demand_plan),
        top_products=sales.top_products(demand_plan, tables.products),
        monthly_revenue_extremes=trends.find_monthly_revenue_extremes(
            trends.daily_revenue(demand_plan)
        ),
    )


def backtest_stock(workspace: Workspace, period: Period = HISTORY_PERIOD) -> Outputs:
    """Publish daily inventory snapshots simulated under the catalog's replenishment policy, and report stockouts."""
    tables = workspace.inputs
    policy = backtest.build_current_policy(
        tables.positions, tables.products, tables.suppliers
    )
    published = workspace.publish(
        inventory_snapshots=backtest.backtest_stock(policy, tables.sales, period)
    )
    snapshots = published["inventory_snapshots"]
    return published | workspace.report(
        stockout_kpi=kpis.compute_stockout_kpi(snapshots),
        top_stockout_products=inventory.top_stockout_products(
            snapshots, tables.products
        ),
    )


def backtest_orders(workspace: Workspace, period: Period = HISTORY_PERIOD) -> Outputs:
    """Publish purchase orders simulated under the catalog's replenishment policy, and report their cost."""
    tables = workspace.inputs
    policy = backtest.build_current_policy(
        tables.positions, tables.products, tables.suppliers
    )
    published = workspace.publish(
        purchase_orders=backtest.backtest_orders(policy, tables.sales, period)
    )
    orders = published["purchase_orders"]
    scorecard = procurement.build_supplier_scorecard(orders, tables.suppliers)
    return published | workspace.report(
        supplier_orders=scorecard.select(
            "supplier_id", "num_orders", "total_spend", "discount_pct"
        ),
        cost_breakdown=procurement.compute_cost_breakdown(orders),
    )


def plan_purchases(workspace: Workspace) -> Outputs:
    """Store today's order lines and consolidate them into one purchase order per supplier."""
    tables = workspace.inputs
    order_lines = ordering.purchase_lines(
        tables.snapshots, tables.products, tables.suppliers
    )
    stored = workspace.store(purchase_lines=order_lines)
    return stored | workspace.report(
        purchase_plan=ordering.consolidate_orders_by_supplier(stored["purchase_lines"])
    )


def _get_latest_snapshot_date(workspace: Workspace) -> date:
    return (
        workspace.inputs.snapshots.agg(F.max("snapshot_date")).first()[0]
        or date.today()
    )


def look_ahead(
    workspace: Workspace, today: date | None = None, days: int = 30
) -> Outputs:
    """Store projected stockout dates, the suppliers that can deliver in time, and each product's highest urgency.

    Each position is projected from the inventory snapshot for `today`, which defaults to the latest snapshot date.
    """
    if days < 1:
        raise ValueError("The outlook must cover at least one day")
    tables = workspace.inputs
    today = today or _get_latest_snapshot_date(workspace)
    runout_dates = runout.project_runout_dates(
        tables.snapshots, tables.sales, tables.orders, today, days
    )
    sourcing_tables = (
        tables.products,
        tables.suppliers,
        tables.read_or_empty("supplier_quotes"),
    )
    stored = workspace.store(
        runout_outlook=runout.add_urgency(runout_dates, *sourcing_tables, today)
    )
    return stored | workspace.store(
        product_urgency=runout.product_urgency(stored["runout_outlook"])
    )


def plan_transfers(workspace: Workspace, today: date | None = None) -> Outputs:
    """Store transfers from overstocked to understocked warehouses, and report the remaining excess and shortage.

    Uses the inventory snapshot for `today`, which defaults to the latest snapshot date.
    """
    tables = workspace.inputs
    today = today or _get_latest_snapshot_date(workspace)
    lazy_imbalances = rebalancing.compute_stock_imbalances(
        tables.snapshots, tables.sales, tables.products, tables.warehouses, today
    )
    imbalances = materialized(lazy_imbalances)
    stored = workspace.store(
        transfer_lines=rebalancing.transfer_lines(imbalances, tables.warehouses)
    )
    stored |= workspace.store(
        stock_transfers=rebalancing.add_transfer_units(
            imbalances, stored["transfer_lines"]
        )
    )
    return stored | workspace.report(
        transfer_summary=rebalancing.transfer_summary(stored["stock_transfers"])
    )
