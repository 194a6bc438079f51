"""End-to-end query tests against hand-calculated results, covering nulls, duplicates and boundary values."""

from datetime import date

import pytest

from shelfline import Period
from shelfline.plans import get_named_queries
from tests.builders import data_folder, day, values

QUERIES = get_named_queries()


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, *args, **tables: QUERIES[name](
        spark, data_folder(tmp_path / name, **tables), *args
    )


def counted(*stock_levels: tuple[int, int | None], **overrides) -> list[dict]:
    stockout_flags = {None: None, 0: 1}
    return [
        {
            "snapshot_date": day(offset),
            "units_on_hand": units,
            "stockout": stockout_flags.get(units, 0),
            **overrides,
        }
        for offset, units in stock_levels
    ]


def sold(*sales: tuple[int, int], **overrides) -> list[dict]:
    return [
        {
            "sale_date": day(offset),
            "units_sold": units,
            "revenue": 10 * units,
            **overrides,
        }
        for offset, units in sales
    ]


def test_reconciliation_compares_only_consecutive_days(run):
    # Days 1 and 2 fall into different eight-day buckets.
    result = run(
        "stock_reconciliation",
        inventory_snapshots=counted(
            (1, 10), (2, 14), (2, 14), (3, 1), (4, None), (5, 99), (7, 3), (8, 3)
        ),
        purchase_orders=[{"arrival_date": day(2), "units_ordered": 9}] * 2,
        daily_sales=sold((2, 2), (2, 2), (3, 20)),
    )
    assert values(result, "snapshot_date", "expected_units", "variance_units") == [
        (day(2), 15, -1),
        (day(3), 0, 1),
    ]


def test_stockout_spell_ends_on_null_flag_or_missing_day(run):
    snapshots = counted(
        (0, 0), (1, 0), (1, 0), (2, 0), (3, None), (4, 0), (6, 0), (7, 5)
    )
    result = run(
        "stockout_spells",
        inventory_snapshots=snapshots,
        daily_sales=sold((2, 3), (2, 3), (3, 9), (6, -1)),
    )
    assert values(
        result, "spell_start", "spell_days", "demand_units", "demand_revenue"
    ) == [
        (day(0), 3, 6, 60),
        (day(4), 1, 0, 0),
        (day(6), 1, -1, -10),
    ]


def test_exact_sellout_is_not_a_shortfall_and_lost_demand_is_not_backordered(run):
    result = run(
        "unmet_demand",
        stock_positions=[
            {"opening_units": 4},
            {"warehouse_id": "W2", "opening_units": None},
        ],
        purchase_orders=[
            *[{"arrival_date": day(2), "units_ordered": 3}] * 2,
            {"order_id": "never"},
        ],
        daily_sales=sold((-1, 50), (0, 2), (0, 2), (1, 2), (2, 4)),
    )
    metric_cols = [
        "demand_units",
        "served_units",
        "lost_units",
        "shortfall_days",
        "fill_rate",
    ]
    assert values(result, "warehouse_id", *metric_cols) == [
        ("W1", 10, 7, 3, 2, 0.7),
        ("W2", 0, 0, 0, 0, None),
    ]


def test_policy_comparison_reports_metrics_for_each_policy(run):
    # Stock opens at 20 and closes the first two days at 12 and 4. A 60-unit order arrives a day too late unless placed early.
    result = run(
        "policy_comparison",
        Period(day(0), day(3)),
        stock_positions=[{"opening_units": None}],
        products=[{}],
        suppliers=[
            {
                "lead_time_days": 2,
                "volume_discount_threshold_units": 70,
                "volume_discount_pct": 0.5,
            }
        ],
        daily_sales=sold((0, 4), (0, 4), (1, 8), (2, 8), (3, 8)),
    )
    metric_cols = [
        "stockout_pct",
        "avg_units_on_hand",
        "lost_revenue",
        "discounted_orders",
        "spend",
    ]
    assert values(result, "policy", *metric_cols) == [
        ("baseline", 25, 17, 40, 0, 360),
        ("buffer", 25, 20, 40, 1, 216),
        ("early", 0, 30, 0, 0, 360),
        ("top_up", 25, 19.5, 40, 1, 210),
    ]


def test_reorder_point_search_selects_minimum_cover_exceeding_lead_time(run):
    # At 2 units/day and a 6-day lead time, a reorder point of 10 leaves zero closing stock the day before each delivery.
    result = run(
        "reorder_point_search",
        stock_positions=[
            {"opening_units": None},
            {"warehouse_id": "W2", "opening_units": 0},
        ],
        products=[{}],
        suppliers=[{"lead_time_days": 6}],
        daily_sales=sold(*[(offset, 1) for offset in range(731)] * 2),
    )
    selected_points = values(
        result,
        "warehouse_id",
        "target_met",
        "cover_days",
        "reorder_point",
        "stockout_days",
    )
    assert selected_points == [("W1", True, 10, 20, 0), ("W2", True, 0, 0, 6)]


def test_top_up_requires_free_capacity_and_savings_above_holding_cost(run):
    order_sizes = {"small": 254, "dear": 255, "fits": 265, "whole": 300}
    orders = [
        {"order_id": order_id, "units_ordered": units}
        for order_id, units in order_sizes.items()
    ] * 2
    result = run(
        "discount_top_up",
        purchase_orders=[
            *orders,
            {"order_id": "uncounted", "units_ordered": 299, "order_date": day(1)},
        ],
        suppliers=[{}],
        warehouses=[{"max_units": 85}],
        inventory_snapshots=counted((0, 50), (0, 50), (1, None)),
    )
    assert values(
        result, "order_id", "holding_cost", "free_units", "top_up", "recommended_units"
    ) == [
        ("dear", 22.5, 35, False, 255),
        ("fits", 17.5, 35, True, 300),
        ("uncounted", 0.5, None, False, 299),
    ]


def test_supplier_selection_scores_lead_time_only_for_low_stock_and_breaks_ties_by_id(
    run,
):
    quotes = [("S1", 5), ("S2", 7), ("S2", 7), ("S3", 7), ("S3", None)]
    result = run(
        "supplier_selection",
        products=[{}, {"product_id": "P2"}],
        suppliers=[
            {},
            *[
                {"supplier_id": supplier_id, "lead_time_days": 4}
                for supplier_id in ("S2", "S3")
            ],
        ],
        supplier_quotes=[
            {
                "product_id": product_id,
                "supplier_id": supplier_id,
                "alt_unit_cost": price,
            }
            for product_id in ("P1", "P2")
            for supplier_id, price in quotes
        ],
        inventory_snapshots=counted((1, 10))
        + counted((0, 0), (1, None), product_id="P2"),
    )
    assert values(
        result, "product_id", "urgency", "supplier_id", "score", "is_switch"
    ) == [
        ("P1", 1, "S2", pytest.approx(-5.31), True),
        ("P2", 0, "S1", pytest.approx(-2.91), False),
    ]


def test_dynamic_reorder_point_uses_30_day_lookback(run):
    sales = sold((0, 99), (1, 15), (1, 15), (31, 99))
    result = run(
        "dynamic_reorder_points",
        stock_positions=[{}],
        products=[{}],
        suppliers=[{}],
        daily_sales=sales,
    )
    first_review, *later_reviews = values(
        result, "review_date", "mean_demand", "std_demand", "dynamic_point"
    )
    assert first_review == (
        date(2023, 2, 1),
        1,
        pytest.approx(30**0.5),
        pytest.approx(14 + 1.65 * 30**0.5),
    )
    assert len(later_reviews) == 23 and later_reviews[-1] == (date(2025, 1, 1), 0, 0, 0)


def test_warehouse_is_flagged_only_when_strictly_above_limit(run):
    result = run(
        "warehouse_utilization",
        products=[{}],
        warehouses=[{"max_units": 100, "max_value_usd": 480, "max_weight_kg": None}],
        inventory_snapshots=counted((0, 80), (0, 80), (1, 81), (2, None))
        + counted((1, -5), (2, 100), product_id="?"),
    )
    assert values(
        result, "snapshot_date", "units", "stock_value", "above_target", "over_capacity"
    ) == [
        (day(0), 80, 480, False, False),
        (day(1), 81, 486, True, True),
        (day(2), 100, 0, True, False),
    ]


def test_event_windows_are_inclusive_and_support_very_long_durations(run):
    events = [{"start_date": day(15)}, {"start_date": day(500), "event_type": "Quiet"}]
    events.append(
        {"start_date": day(19), "event_type": "Endless", "duration_days": 2_000_000_000}
    )
    sales = sold((0, 99), (1, 1), (14, 3), (15, 1), (15, 1), (19, 4), (20, 6))
    result = run("event_impact", external_events=events, daily_sales=sales)
    assert values(
        result,
        "event_type",
        "before_daily_revenue",
        "during_daily_revenue",
        "impact_pct",
    ) == [
        ("Endless", 25, 50, 100),
        ("Promotion", 20, 30, 50),
        ("Quiet", None, None, None),
    ]


def test_late_delivery_losses_attribute_only_demand_on_or_after_due_date(run):
    result = run(
        "late_delivery_losses",
        stock_positions=[{"opening_units": None}],
        products=[{}],
        purchase_orders=[*[{"arrival_date": day(16)}] * 2, {"order_id": "never"}],
        daily_sales=sold((13, 1), (14, 2), (15, 4), (16, 8)),
    )
    assert values(result, "lost_units", "avoidable_units", "avoidable_revenue") == [
        (7, 6, 60)
    ]


def test_backtest_delays_orders_by_weekly_mean_overrun_in_whole_days(run):
    orders = [{"lead_time_actual": 19}] * 2 + [
        {"order_id": "early", "lead_time_actual": 1},
        {"order_id": "open"},
    ]
    result = run(
        "delayed_backtest",
        Period(day(0), day(5)),
        stock_positions=[{"opening_units": 2}],
        products=[{}],
        suppliers=[{"lead_time_days": 2}],
        purchase_orders=orders,
        daily_sales=sold(*[(offset, 1) for offset in range(6)]),
    )
    assert values(result, *result.columns) == [("S1", 1, 0, 3, 20)]


def test_event_readiness_compares_previous_day_stock_with_expected_demand(run):
    result = run(
        "event_readiness",
        products=[{}],
        external_events=[
            {"start_date": day(15)},
            {"start_date": day(15), "event_type": "Neutral", "multiplier": 1},
        ],
        inventory_snapshots=counted((13, 99), (14, 6), (14, 6))
        + counted((14, None), warehouse_id="W2"),
        daily_sales=sold((0, 99), (1, 14), (1, 14), (19, 7), (20, 99)),
    )
    assert values(
        result, "units_on_hand", "expected_units", "units_short", "event_units"
    ) == [(6, 20, 14, 7)]


def test_lost_revenue_is_weighted_by_warehouse_demand_share(run):
    result = run(
        "lost_revenue_by_warehouse",
        products=[{}],
        stock_positions=[{}, {"warehouse_id": "W2", "demand_weight": 3}],
        inventory_snapshots=counted((0, 0), (0, 0), (1, None), (2, 1))
        + counted((0, 0), warehouse_id="W3"),
    )
    losses = values(
        result, "warehouse_id", "stockout_days", "planned_loss", "weighted_loss"
    )
    assert losses == [("W1", 2, 40, 10), ("W3", 1, 20, 0)]


def test_unit_costs_deduplicate_orders_and_exclude_unknown_products(run):
    orders = [
        {},
        {},
        {"order_id": "O2", "total_cost": 300},
        {"order_id": "O3", "product_id": "?"},
    ]
    result = run("supplier_unit_costs", products=[{}], purchase_orders=orders)
    assert values(result, "units", "spend", "cost_per_unit", "price_index_pct") == [
        (200, 900, 4.5, 75)
    ]


def test_reliability_gap_is_reported_only_above_five_points(run):
    reliability_scores = {"S1": 0.55, "S2": 0.56}
    on_time_flags = (True, True, False, None)
    result = run(
        "reliability_gaps",
        suppliers=[
            {"supplier_id": supplier_id, "reliability_score": score}
            for supplier_id, score in reliability_scores.items()
        ],
        purchase_orders=[
            {"supplier_id": supplier_id, "on_time": flag}
            for supplier_id in reliability_scores
            for flag in on_time_flags
        ],
    )
    assert values(result, "supplier_id", "on_time_pct", "gap_points") == [
        ("S2", 50, pytest.approx(-6))
    ]
