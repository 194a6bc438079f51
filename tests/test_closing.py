"""Test the month-end close against hand-computed values and check that incremental runs match a full run."""

from datetime import date

import pytest

from shelfline import Period
from shelfline.jobs.accounting import close_months
from shelfline.jobs.workspace import Workspace
from shelfline.operators import closing
from tests.builders import data_folder, day, values

JANUARY, FEBRUARY, MARCH, APRIL = (
    Period(date(2023, n, 9), date(2023, n, 9)).whole_months() for n in range(1, 5)
)
QUARTER = Period(JANUARY.start, MARCH.end)


def everything(df) -> list:
    return values(df, *df.columns)


def test_stock_is_valued_at_catalog_cost_and_issues_exclude_lost_demand(
    spark, tmp_path
):
    data_dir = data_folder(
        tmp_path / "data",
        products=[{}],
        suppliers=[{"payment_terms": "Net-30"}],
        stock_positions=[
            {"opening_units": 10},
            {"product_id": "gone", "opening_units": 99},
        ],
        daily_sales=[{"sale_date": day(30), "units_sold": 7}] * 2
        + [{"sale_date": day(40), "units_sold": -1}],
        purchase_orders=[
            {"arrival_date": day(31), "units_ordered": 5, "total_cost": 25}
        ]
        * 2,
    )
    outputs = close_months(Workspace(spark, data_dir, str(tmp_path / "out")), QUARTER)
    assert everything(outputs["month_end_close"]) == [
        ("W1", JANUARY.end, 60, 0, 60, 0, 25, 0, 0, 0),
        ("W1", FEBRUARY.end, 0, 30, -6, 36, 0, 0, 25, 11),
        ("W1", MARCH.end, 36, 0, 0, 36, 0, 0, 0, 36),
    ]
    assert values(
        outputs["position_balances"],
        "month_end",
        "closing_units",
        "lost_units",
        "units_on_order",
    ) == [
        (JANUARY.end, 0, 4, 5),
        (FEBRUARY.end, 6, 0, 0),
        (MARCH.end, 6, 0, 0),
    ]


def test_payment_date_defaults_to_arrival_unless_terms_match_exactly(table):
    overflow_terms = "Net-" + "9" * 30
    payment_terms = [
        "Net-27",
        "Net-028",
        overflow_terms,
        "Prepaid",
        "prepaid",
        "Net-30 ",
        "Net-30\n",
        "Net-",
        None,
    ]
    suppliers_df = table(
        "suppliers",
        *[
            {"supplier_id": str(terms), "payment_terms": terms}
            for terms in payment_terms
        ]
    )
    order_rows = [
        {"supplier_id": str(terms), "product_id": str(terms), "arrival_date": day(31)}
        for terms in [*payment_terms, "S9"]
    ]
    orders_df = table(
        "purchase_orders",
        *order_rows,
        {"supplier_id": "Prepaid", "product_id": "never"}
    )
    unsettled_df = closing.compute_unsettled_orders(orders_df, suppliers_df, QUARTER)
    assert values(unsettled_df.filter("payables > 0"), "product_id", "month_end") == [
        ("Net-028", FEBRUARY.end),
        (overflow_terms, FEBRUARY.end),
        (overflow_terms, MARCH.end),
    ]
    assert values(unsettled_df.filter("prepaid > 0"), "product_id", "month_end") == [
        ("Prepaid", JANUARY.end),
        *[("never", month.end) for month in (JANUARY, FEBRUARY, MARCH)],
    ]


def test_incremental_close_with_gaps_matches_full_run(spark, odd_dir, tmp_path):
    full_outputs = close_months(
        Workspace(spark, odd_dir, str(tmp_path / "whole")),
        Period(JANUARY.start, APRIL.end),
    )
    for scenario, months in {
        "in order": [JANUARY, FEBRUARY, APRIL],
        "late start": [MARCH],
    }.items():
        for month in months:
            for output_name, df in close_months(
                Workspace(spark, odd_dir, str(tmp_path / scenario)), month
            ).items():
                assert (
                    everything(df)
                    == everything(
                        full_outputs[output_name].filter(month.covers("month_end"))
                    )
                    != []
                )


def test_rerun_starts_from_stored_balances_and_overwrites_only_its_partition(
    spark, tmp_path
):
    def make_workspace(name: str, opening_units: int, units_sold: int) -> Workspace:
        tables = {
            "stock_positions": [{"opening_units": opening_units}],
            "products": [{}],
        }
        data_dir = data_folder(
            tmp_path / name,
            daily_sales=[{"sale_date": day(35), "units_sold": units_sold}],
            **tables
        )
        return Workspace(spark, data_dir, str(tmp_path / "out"))

    def get_january_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("out/*.parquet/part=202301/*")
        }

    close_months(
        make_workspace("first", opening_units=10, units_sold=1),
        Period(JANUARY.start, FEBRUARY.end),
    )
    mtimes_before = get_january_mtimes()
    close_months(make_workspace("corrected", opening_units=500, units_sold=4), FEBRUARY)
    stored_df = spark.read.parquet(str(tmp_path / "out" / "month_end_close.parquet"))
    assert values(stored_df, "month_end", "closing_value") == [
        (JANUARY.end, 60),
        (FEBRUARY.end, 36),
    ]
    assert get_january_mtimes() == mtimes_before != {}


def test_rejects_months_before_opening_date(spark, empty_dir, tmp_path):
    with pytest.raises(ValueError, match="2023-01 cannot be closed"):
        close_months(
            Workspace(spark, empty_dir, str(tmp_path)), QUARTER, opened=FEBRUARY.start
        )
