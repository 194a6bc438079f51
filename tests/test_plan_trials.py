"""Test scores and constraint violations of stored order plans against hand-calculated values."""

from datetime import date

import pytest

from shelfline import Period
from shelfline.jobs import learning, trials
from shelfline.jobs.workspace import Workspace
from tests.builders import data_folder, day, values

SIMULATION_PERIOD = Period(day(10), day(14))


def write_order_plan(tmp_path, *lines: tuple) -> str:
    rows = [",".join(map(str, [day(offset), *fields])) for offset, *fields in lines]
    path = tmp_path / "plan.csv"
    path.write_text(
        "\n".join(
            ["order_date,supplier_id,product_id,warehouse_id,units_ordered", *rows]
        )
    )
    return str(path)


def test_scoring_starts_from_latest_snapshot_and_penalizes_lost_sales(spark, tmp_path):
    data_dir = data_folder(
        tmp_path / "data",
        products=[{}, {"product_id": "P2"}],
        warehouses=[{"cost_per_unit_per_month": 3}],
        suppliers=[
            {
                "lead_time_days": 0,
                "volume_discount_threshold_units": 10,
                "volume_discount_pct": 0.1,
            }
        ],
        supplier_quotes=[
            {"alt_unit_cost": 5},
            {"alt_unit_cost": 7},
            {"alt_unit_cost": None},
        ],
        inventory_snapshots=[
            {"snapshot_date": day(7), "units_on_hand": 6},
            {"snapshot_date": day(9), "units_on_hand": None},
            {"snapshot_date": day(9), "units_on_hand": -3, "product_id": "P2"},
        ],
        daily_sales=[{"sale_date": day(n), "units_sold": 4} for n in (7, 8, 12, 12)]
        + [{"sale_date": day(14), "product_id": "P2"}],
        purchase_orders=[{"arrival_date": day(11), "units_ordered": 1}] * 2,
    )
    valid_lines = [(11, "S1", "P1", "W1", 10), (11, "S1", "P1", "W1", 2)]
    plan_path = write_order_plan(
        tmp_path, *valid_lines, (11, "S9", "P1", "W1", 50), (15, "S1", "P1", "W1", 60)
    )
    outputs = trials.score_plans(
        Workspace(spark, data_dir, str(tmp_path / "out")),
        [plan_path, "none"],
        SIMULATION_PERIOD,
    )
    # Daily closing stock for P1 is 2, 3, 0, 0, 0 without the plan's orders and 2, 3, 7, 7, 7 with them.
    assert values(outputs["plan_scores"], *outputs["plan_scores"].columns) == [
        (plan_path, 2, 55, 20, 2.6, 1, 10, pytest.approx(87.6)),
        ("none", 0, 0, 0, 0.5, 6, 60, 60.5),
    ]
    assert values(
        outputs["plan_outcomes"], "plan", "product_id", "lost_units", "closing_units"
    ) == [
        (plan_path, "P1", 0, 7),
        (plan_path, "P2", 1, 0),
        ("none", "P1", 5, 0),
        ("none", "P2", 1, 0),
    ]
    assert values(outputs["unscored_lines"], "units_ordered") == [50, 60]


def test_constraint_limits_are_inclusive(spark, tmp_path):
    supplier_terms = {"lead_time_days": 1, "moq_units": 5, "moq_value": 30}
    data_dir = data_folder(
        tmp_path / "data",
        products=[{"weight_kg": None}],
        warehouses=[{"max_units": 55, "max_weight_kg": 0}],
        suppliers=[
            supplier_terms | {"reliability_score": 0.93},
            supplier_terms | {"supplier_id": "S2", "reliability_score": 0.9},
        ],
        supplier_quotes=[{"supplier_id": "S2", "alt_unit_cost": None}],
        inventory_snapshots=[{"units_on_hand": 50}],
    )
    plan_path = write_order_plan(
        tmp_path,
        (10, "S1", "P1", "W1", 5),
        (11, "S1", "P1", "W1", 4),
        (14, "S2", "P1", "W1", 9),
    )
    outputs = trials.check_plan(
        Workspace(spark, data_dir, str(tmp_path / "out")), plan_path, SIMULATION_PERIOD
    )
    assert values(outputs["plan_breaches"], *outputs["plan_breaches"].columns) == [
        ("capacity", day(12), None, None, "W1", 1, 4),
        ("min_units", day(11), "S1", "P1", "W1", 1, 4),
        ("min_value", day(11), "S1", None, None, 1, 4),
        ("no_offer", day(14), "S2", "P1", "W1", 1, 9),
    ]
    violation_counts = dict(values(outputs["breach_counts"], "rule", "breaches"))
    assert violation_counts == {
        "capacity": 1,
        "min_units": 1,
        "min_value": 1,
        "no_offer": 1,
        "on_time": 0,
    }


def test_planner_output_can_be_scored_and_outperforms_no_order_baseline(
    spark, sample_dir, tmp_path
):
    workspace = Workspace(spark, sample_dir, str(tmp_path))
    as_of_date = date(2024, 10, 13)
    planned_count = (
        learning.plan_orders(workspace, as_of_date)["order_plan"]
        .filter("is_planned")
        .count()
    )
    outputs = trials.score_plans(
        workspace,
        [workspace.table_path("order_plan"), "none"],
        Period.of_event(as_of_date, 42),
    )
    (_, line_count, plan_lost_units), (_, _, baseline_lost_units) = values(
        outputs["plan_scores"], "plan", "line_count", "lost_units"
    )
    assert line_count == planned_count > 0
    assert plan_lost_units < baseline_lost_units
