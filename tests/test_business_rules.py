"""Business rule tests with hand-computed results, to catch logic errors shared by a query and its SQL equivalent."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, when

from shelfline import Period
from shelfline.operators import (
    catalog,
    demand,
    incidents,
    inventory,
    ordering,
    procurement,
    sourcing,
    trends,
)
from tests.builders import day, values


def test_moving_average_window_counts_sale_dates_not_calendar_days(table):
    sales_df = table(
        "daily_sales", *[{"sale_date": day(3 * n), "revenue": n} for n in range(1, 9)]
    )
    trend_df = trends.add_revenue_moving_average(trends.daily_revenue(sales_df))
    assert [
        average for _, average in values(trend_df, "sale_date", "revenue_7d_ma")
    ] == [None] * 6 + [4, 5]


def test_safety_stock_days_round_half_to_even(table):
    drafts_df = table(
        "catalog_drafts", *[{"supply_days_target": days} for days in (15, 25, 35, 45)]
    )
    assert values(catalog.add_stock_policy(drafts_df), "safety_stock_days") == [
        8,
        12,
        18,
        22,
    ]


def test_catalog_derives_product_id_name_and_price_from_draft(table):
    drafts_df = table(
        "catalog_drafts",
        {"draft_id": 9, "category": "Laptop-Bags", "tier": "Premium"},
        {"draft_id": 4},
    )
    assert values(
        catalog.build_catalog_from_drafts(drafts_df),
        "product_id",
        "product_name",
        "unit_price",
        "margin_pct",
    ) == [
        ("LAP-001", "Laptops Standard Model-A", 100, 40),
        ("LAP-002", "Laptop Bags Premium Model-A", 130, 40),
    ]


def test_overlapping_event_factors_decay_and_multiply(table):
    events_df = table(
        "external_events",
        {
            "start_date": date(2023, 11, 24),
            "category": "ALL",
            "multiplier": 2.5,
            "duration_days": 4,
        },
        {
            "start_date": date(2023, 11, 27),
            "category": "Laptops,Tablets",
            "multiplier": 2,
            "duration_days": 1,
        },
    )
    period = Period(date(2023, 11, 27), date(2023, 11, 29))
    calendar_df = demand.build_category_calendar(
        table("products", {"category": "Laptops"}, {"category": "Mice"}), period
    )
    factors = values(
        demand.add_event_factors(calendar_df, events_df, period),
        "category",
        "plan_date",
        "event_factor",
    )
    assert [factor for *_, factor in factors] == pytest.approx(
        [3.875, 2.45, 1, 1.9375, 1.75, 1]
    )


def test_expected_demand_applies_adjustment_and_drops_zero_unit_days(table):
    products_df = table("products", {"category": "Monitors", "base_demand_daily": 100})
    first_day_adjustment = when(col("plan_date") == day(0), 3).otherwise(0)
    plan_df = demand.compute_expected_demand(
        products_df,
        table("external_events"),
        Period(day(0), day(5)),
        first_day_adjustment,
    )
    # 100 units * 0.75 (January) * 0.30 (Sunday) * 3 (adjustment) = 67.5.
    assert values(plan_df, "plan_date", "units") == [(day(0), 68)]


def test_allocation_uses_largest_remainder_method(spark, table):
    demand_df = spark.createDataFrame(
        [(day(0), "P1", 7), (day(1), "P1", 1)], ["plan_date", "product_id", "units"]
    )
    positions_df = demand.build_positions_for_all_warehouses(
        table("products", {}), {"East": 40, "Central": 35, "West": 25}
    )
    assert values(
        demand.allocate_demand(demand_df, positions_df),
        "plan_date",
        "warehouse_id",
        "units",
    ) == [
        (day(0), "Central", 2),
        (day(0), "East", 3),
        (day(0), "West", 2),
        (day(1), "East", 1),
    ]


def test_stock_at_reorder_point_triggers_signal_but_not_alert(table):
    snapshots_df = table(
        "inventory_snapshots", {"units_on_hand": 10, "reorder_point": 10}
    )
    assert inventory.reorder_signals(snapshots_df).count() == 1
    assert (
        inventory.find_reorder_alerts(
            snapshots_df, table("products", {"reorder_point_units": 10})
        ).count()
        == 0
    )


def test_volume_discount_applies_to_all_units(table):
    suppliers_df = table(
        "suppliers",
        {
            "volume_discount_threshold_units": 200,
            "volume_discount_pct": 0.05,
            "shipping_cost_per_kg": 2.5,
        },
        {
            "supplier_id": "S2",
            "volume_discount_threshold_units": 300,
            "shipping_cost_per_kg": 1.8,
        },
    )
    requests_df = table(
        "order_requests",
        {"units_ordered": 250},
        {"units_ordered": 250, "supplier_id": "S2"},
    )
    priced_df = ordering.price_orders(
        requests_df,
        table("products", {"unit_cost": 280, "weight_kg": 0.8}),
        suppliers_df,
    )
    assert values(priced_df, "unit_cost", "total_cost", "shipping_cost") == [
        (266, 66_500, 500),
        (280, 70_000, 360),
    ]


def test_pricing_keeps_eight_decimal_places_before_rounding_to_cents(table):
    suppliers_df = table(
        "suppliers",
        {"volume_discount_threshold_units": 1, "volume_discount_pct": 0.499999},
    )
    requests_df = table("order_requests", {"units_ordered": 1})
    priced_df = ordering.price_orders(
        requests_df, table("products", {"unit_cost": 0.01}), suppliers_df
    )
    assert values(priced_df, "total_cost") == [Decimal("0.01")]


def test_near_misses_range_from_80_percent_to_just_below_threshold(table):
    orders_df = table(
        "purchase_orders",
        *[{"units_ordered": n, "total_cost": 70_000} for n in (239, 240, 299, 300)],
    )
    near_misses_df = procurement.find_discount_near_misses(
        orders_df, table("suppliers", {})
    )
    assert values(near_misses_df, "units_ordered", "potential_savings") == [
        (240, 2_100),
        (299, 2_100),
    ]
    assert values(
        procurement.build_near_miss_histogram(near_misses_df).filter("order_count > 0"),
        "from_pct",
    ) == [80, 99]


def test_order_consolidation_saves_all_but_largest_shipping_cost(table):
    shipping_costs = [(0, 625), (0, 500), (0, 240), (1, 100), (1, 100), (2, 50)]
    orders_df = table(
        "purchase_orders",
        *[{"order_date": day(n), "shipping_cost": cost} for n, cost in shipping_costs],
    )
    waste_df = procurement.estimate_consolidation_waste(orders_df)
    assert values(waste_df, "order_date", "wasted_shipping") == [
        (day(0), 740),
        (day(1), 100),
    ]


def test_supplier_switch_requires_over_5_percent_savings_and_at_most_7_extra_lead_days(
    table,
):
    offers = {"S2": (950, 10), "S3": (940, 17), "S4": (900, 18)}
    suppliers_df = table(
        "suppliers",
        *[
            {"supplier_id": s, "lead_time_days": days}
            for s, (_, days) in offers.items()
        ],
    )
    quotes_df = table(
        "supplier_quotes",
        *[{"supplier_id": s, "alt_unit_cost": cost} for s, (cost, _) in offers.items()],
    )
    orders_df = table(
        "purchase_orders",
        {"units_ordered": 1, "total_cost": 1_000, "lead_time_actual": 10},
    )
    switches_df = sourcing.compute_supplier_switch_savings(
        orders_df, quotes_df, suppliers_df
    )
    assert values(switches_df, "alt_supplier_id", "potential_savings") == [("S3", 60)]


def test_alternatives_include_all_suppliers_except_current(table):
    suppliers_df = table("suppliers", *[{"supplier_id": f"S{n}"} for n in range(1, 8)])
    alternatives_df = sourcing.supplier_alternatives(
        table("purchase_orders", {}), table("products", {}), suppliers_df
    )
    assert values(alternatives_df, "alt_supplier_id") == [f"S{n}" for n in range(2, 8)]


def test_demand_spike_at_constant_price_reports_stockout_loss_but_no_additional_revenue(
    table,
):
    daily_units = enumerate([10] * 14 + [20] * 5)
    sales_df = table(
        "daily_sales",
        *[
            {"sale_date": day(n), "units_sold": u, "revenue": 5 * u}
            for n, u in daily_units
        ],
    )
    snapshots_df = table(
        "inventory_snapshots", {"snapshot_date": day(18), "stockout": 1}
    )
    event_period = Period.of_event(day(14), 4)
    assert values(
        incidents.demand_spike(sales_df, event_period),
        "demand_multiplier",
        "daily_multiplier",
    ) == [(2.5, 2.0)]
    losses_df = incidents.estimate_spike_stockout_loss(
        snapshots_df, sales_df, table("products", {"unit_price": 5}), event_period
    )
    assert values(
        losses_df, "potential_additional_revenue", "stockout_lost_revenue"
    ) == [(0, 10)]
