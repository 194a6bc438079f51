"""Test each data quality check on both sides of its threshold."""

from datetime import date

import pytest

from shelfline.operators import quality
from shelfline.operators.tallies import (
    aggregate_orders_by_supplier,
    aggregate_sales_by_day,
    aggregate_stock_totals,
)


def outcome(check_df) -> tuple[str, bool]:
    (row,) = check_df.collect()
    return row.status, row.passed


PASS = ("PASS", True)
WARN = ("WARN", False)
FAIL = ("FAIL", False)


@pytest.mark.parametrize(("count", "expected"), [(0, PASS), (-1, FAIL), (None, FAIL)])
def test_non_negative_stock(table, count, expected):
    stock_df = aggregate_stock_totals(
        table("inventory_snapshots", {"units_on_hand": count})
    )
    assert outcome(quality.check_non_negative_stock(stock_df)) == expected


@pytest.mark.parametrize(
    ("sold_on", "expected"), [(date(2024, 12, 31), PASS), (date(2025, 1, 1), FAIL)]
)
def test_date_range(table, sold_on, expected):
    assert (
        outcome(
            quality.check_date_range(
                aggregate_sales_by_day(table("daily_sales", {"sale_date": sold_on}))
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("december", "expected"), [(1.31, PASS), (1.3, ("WARN", True))]
)
def test_weak_seasonality_warns_but_passes(table, december, expected):
    sales_df = table(
        "daily_sales",
        {"revenue": 0.7},
        {"sale_date": date(2023, 12, 1), "revenue": december},
    )
    assert (
        outcome(quality.check_seasonality(aggregate_sales_by_day(sales_df))) == expected
    )


@pytest.mark.parametrize(("stockouts", "expected"), [(1, WARN), (5, PASS), (10, WARN)])
def test_stockout_rate_limits_are_exclusive(table, stockouts, expected):
    snapshots_df = table(
        "inventory_snapshots", *[{"stockout": int(n < stockouts)} for n in range(50)]
    )
    assert (
        outcome(quality.check_stockout_rate(aggregate_stock_totals(snapshots_df)))
        == expected
    )


@pytest.mark.parametrize(
    ("claim", "expected"), [(0.9, PASS), (0.900001, WARN), (0.59, WARN)]
)
def test_supplier_reliability(table, claim, expected):
    orders_df = table(
        "purchase_orders",
        *[{"on_time": flag} for flag in (True, True, True, False, None)],
    )
    suppliers_df = table("suppliers", {"reliability_score": claim})
    assert (
        outcome(
            quality.check_supplier_reliability(
                aggregate_orders_by_supplier(orders_df), suppliers_df
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("revenues", "expected"),
    [([1, 1, 1.01], PASS), ([0.1, 0.1, 0.1], FAIL), ([5], FAIL)],
)
def test_growth_trend(table, revenues, expected):
    monthly_sales = [
        {"sale_date": date(2023, 1 + 2 * n, 1), "revenue": revenue}
        for n, revenue in enumerate(revenues)
    ]
    assert (
        outcome(
            quality.check_growth_trend(
                aggregate_sales_by_day(table("daily_sales", *monthly_sales))
            )
        )
        == expected
    )


@pytest.mark.parametrize(("second_id", "expected"), [("O2", PASS), ("O1", FAIL)])
def test_unique_orders(table, second_id, expected):
    assert (
        outcome(
            quality.check_unique_orders(
                table("purchase_orders", {}, {"order_id": second_id})
            )
        )
        == expected
    )


@pytest.mark.parametrize(("sold", "expected"), [(19, PASS), (18, WARN)])
def test_sales_coverage(table, sold, expected):
    rows = [{"product_id": f"P{n}"} for n in range(20)]
    assert (
        outcome(
            quality.check_sales_coverage(
                table("daily_sales", *rows[:sold]), table("products", *rows)
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("missed", "verdict"), [("", "PASS"), ("c", "PASS"), ("a,c", "FAIL")]
)
def test_validation_report_tolerates_one_failed_check(spark, missed, verdict):
    checks_df = spark.createDataFrame(
        [(name, name not in missed) for name in "dcba"],
        "check_name string, passed boolean",
    )
    report = quality.validation_report(checks_df).first()
    assert (report.issues, report.verdict) == (missed, verdict)
