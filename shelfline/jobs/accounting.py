"""Incremental month-end close, which builds on the balances written to the output directory by previous runs."""

import logging
from datetime import date, timedelta

from shelfline.defaults import HISTORY_PERIOD
from shelfline.functions.dates import Period
from shelfline.jobs.workspace import Outputs, Workspace
from shelfline.operators import closing
from shelfline.sources.incremental import MonthlyTable, month_partition

log = logging.getLogger(__name__)


def close_months(
    workspace: Workspace,
    period: Period = HISTORY_PERIOD,
    opened: date = HISTORY_PERIOD.start,
) -> Outputs:
    """Compute month-end position balances and warehouse working capital for each month overlapping the period.

    Opening stock is carried forward from the latest stored month before the period. If there is none, it comes from
    each position's opening_units, which is its stock before the `opened` date. Only the period's monthly partitions
    are written, overwriting any previous close. Positions with no matching product are excluded.
    """
    spark = workspace.spark
    tables = workspace.inputs
    close_period = period.whole_months()
    if close_period.start < opened.replace(day=1):
        raise ValueError(
            f"The books were opened on {opened}, so {close_period.start:%Y-%m} cannot be closed"
        )
    balances_table, close_table = (
        MonthlyTable(
            spark, workspace.table_path(name), schema, month_partition("month_end")
        )
        for name, schema in [
            ("position_balances", closing.BALANCES_SCHEMA),
            ("month_end_close", closing.CLOSE_SCHEMA),
        ]
    )
    closed_months = balances_table.months()
    if closed_months and closed_months[-1].start > close_period.end:
        log.warning(
            "The months after %s rest on an earlier close; close them again if its stock changes",
            close_period.end,
        )

    positions = tables.positions.join(tables.products, "product_id", "left_semi")
    start_date = opened
    if prior_months := [
        month for month in closed_months if month.end < close_period.start
    ]:
        positions = closing.carry_forward_balances(
            positions, balances_table.read_months(prior_months[-1])
        )
        start_date = prior_months[-1].end + timedelta(days=1)
    open_period = Period(start_date, close_period.end)
    balances_df = closing.position_balances(
        positions, tables.orders, tables.sales, tables.suppliers, open_period
    )
    balances_table.replace_months(balances_df.filter(close_period.covers("month_end")))
    close_table.replace_months(
        closing.compute_warehouse_close(
            balances_table.read_months(close_period), tables.products
        )
    )
    return {
        "position_balances": balances_table.read_months(close_period),
        "month_end_close": close_table.read_months(close_period),
    }
