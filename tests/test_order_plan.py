"""Test order plan constraints on full datasets and ordering decisions in small scenarios."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add

from shelfline import Period, Tables
from shelfline.models.needs import CapacityMargin
from shelfline.models.order_plan import PlanSettings, build_coordinated_order_plan
from shelfline.operators.frames import union_by_name
from shelfline.operators.inventory import get_latest_snapshots
from shelfline.operators.ledger import stock_ledger
from shelfline.operators.plan_trials import plan_breaches, simulate_plans
from shelfline.plans import models
from tests.builders import data_folder, day
from tests.comparison import connect_duckdb

# Each query returns the violations of one constraint.
CONSTRAINT_VIOLATION_QUERIES = {
    "two lines for a position": "SELECT 1 FROM plan GROUP BY product_id, warehouse_id HAVING count(*) > 1",
    "supplier without an offer": """
        FROM lines ANTI JOIN products USING (product_id, supplier_id)
        ANTI JOIN (FROM supplier_quotes WHERE alt_unit_cost IS NOT NULL) USING (product_id, supplier_id)""",
    "below the minimum units": "FROM lines JOIN suppliers USING (supplier_id) WHERE units_ordered < moq_units",
    "below the minimum value": """
        SELECT 1 FROM lines JOIN suppliers USING (supplier_id)
        GROUP BY supplier_id, order_date, moq_value HAVING sum(total_cost) < moq_value""",
    "over capacity with every position at its peak": """
        WITH supplies AS (
            SELECT product_id, warehouse_id,
                   arg_max(greatest(units_on_hand, 0) + units_on_order, snapshot_date) AS supply
            FROM inventory_snapshots WHERE units_on_hand IS NOT NULL GROUP BY ALL
        ), peaks AS (
            SELECT supplies.*, greatest(supply, stock_on_arrival) AS peak
            FROM supplies LEFT JOIN lines USING (product_id, warehouse_id)
        )
        SELECT warehouse_id FROM peaks LEFT JOIN products USING (product_id) JOIN warehouses USING (warehouse_id)
        GROUP BY warehouse_id, max_units, max_value_usd, max_weight_kg
        HAVING sum(peak) > greatest(max_units, sum(supply)) + 1e-6
            OR sum(peak * unit_cost) > greatest(max_value_usd, sum(supply * unit_cost)) + 1e-6
            OR sum(peak * weight_kg) > greatest(coalesce(max_weight_kg, 1e18), sum(supply * weight_kg)) + 1e-6""",
}


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_plan_satisfies_constraints(spark, data_root, odd_dir, data_set):
    data_dir = odd_dir if data_set == "odd" else str(data_root / data_set)
    with connect_duckdb(data_dir) as connection:
        connection.register(
            "plan", models.coordinated_order_plan(spark, data_dir).toArrow()
        )
        connection.execute("CREATE VIEW lines AS FROM plan WHERE is_planned")
        assert not [
            name
            for name, query in CONSTRAINT_VIOLATION_QUERIES.items()
            if connection.execute(query).fetchall()
        ]
        service_level_sql = "SELECT avg(is_planned::INT), avg(on_time_chance) FROM plan"
        planned_share, on_time_rate = connection.execute(service_level_sql).fetchone()
    if data_set != "odd":
        assert planned_share > 0.8 and on_time_rate >= 0.92


def test_backtested_plan_reduces_lost_sales_and_cost_versus_historical_orders(
    spark, data_root
):
    tables = Tables(spark, str(data_root / "sf0.1"))
    as_of_date = date(2024, 10, 13)
    plan_df = build_coordinated_order_plan(tables, as_of_date)
    snapshots_df = tables.snapshots.filter(col("snapshot_date") <= as_of_date).filter(
        "units_on_hand >= 0"
    )
    positions_df = get_latest_snapshots(snapshots_df).withColumnRenamed(
        "units_on_hand", "opening_units"
    )
    prior_orders_df = tables.orders.filter(col("order_date") <= as_of_date)

    def compute_lost_units(new_orders_df) -> int:
        """Return total lost units across all positions, with open orders arriving on their actual dates."""
        ledger_df = stock_ledger(
            positions_df,
            union_by_name([prior_orders_df, new_orders_df]),
            tables.sales,
            Period.after(as_of_date, 28),
        )
        return ledger_df.agg(F.sum("lost_units")).first()[0]

    # New orders arrive after the quoted lead time in both scenarios.
    historical_df = tables.orders.filter(
        Period.after(as_of_date, 14).covers("order_date")
    )
    baseline_lost_units = compute_lost_units(
        historical_df.withColumn(
            "arrival_date", date_add("order_date", "lead_time_expected")
        )
    )
    plan_lost_units = compute_lost_units(plan_df.filter("is_planned"))
    print(
        f"Units lost: {plan_lost_units} by the plan, {baseline_lost_units} by the recorded orders"
    )
    assert plan_lost_units < baseline_lost_units
    assert plan_df.agg(F.sum("saving")).first()[0] > 0


def test_backtested_plan_has_no_constraint_violations(spark, data_root):
    tables = Tables(spark, str(data_root / "sf0.1"))
    as_of_date = date(2024, 9, 30)
    simulation = simulate_plans(
        tables,
        {"plan": build_coordinated_order_plan(tables, as_of_date)},
        Period.after(as_of_date, 92),
    )
    assert simulation.lines.count() > 350
    assert plan_breaches(simulation, tables.products, tables.warehouses).collect() == []


def plan_single_position(
    spark,
    data_dir,
    *,
    stock: int,
    rival: dict,
    warehouse=None,
    usual=None,
    **table_overrides,
):
    """Return the plan line for one position that sells 10 units a day at a unit margin of 40.

    The alternative supplier (`rival`) quotes 10% less than the primary supplier (`usual`).
    """
    supplier_terms = {
        "reliability_score": 0.95,
        "lead_time_days": 5,
        "shipping_cost_per_kg": 0,
    }
    supplier_terms |= {"volume_discount_threshold_units": 100_000}
    tables = {
        "products": [{"unit_price": 100, "unit_cost": 60}],
        "suppliers": [
            supplier_terms | (usual or {}),
            supplier_terms | {"supplier_id": "S2"} | rival,
        ],
        "supplier_quotes": [{"supplier_id": "S2", "alt_unit_cost": 54}],
        "warehouses": [warehouse or {}],
        "daily_sales": [{"sale_date": day(n), "units_sold": 10} for n in range(60)],
        "inventory_snapshots": [{"snapshot_date": day(59), "units_on_hand": stock}],
    }
    return build_coordinated_order_plan(
        Tables(spark, data_folder(data_dir, **tables | table_overrides)), day(59)
    ).first()


def make_open_orders(due_in: int) -> list[dict]:
    return [
        {"order_date": day(50), "lead_time_expected": 9 + due_in, "units_ordered": 600}
    ] * 2


def test_orders_to_cover_demand_until_open_order_arrives(spark, tmp_path):
    line = plan_single_position(
        spark, tmp_path, stock=0, rival={}, purchase_orders=make_open_orders(due_in=45)
    )
    assert (line.order_date, line.arrival_date, line.units_available) == (
        day(60),
        day(65),
        600,
    )
    assert line.expected_lost_units == pytest.approx(52.5, abs=1)


def test_skips_order_when_open_order_arrives_first(spark, tmp_path):
    line = plan_single_position(
        spark, tmp_path, stock=0, rival={}, purchase_orders=make_open_orders(due_in=3)
    )
    assert (line.is_planned, line.awaits_delivery, round(line.expected_lost_units)) == (
        False,
        True,
        20,
    )


def test_ignores_overdue_order_not_confirmed_by_snapshot(spark, tmp_path):
    line = plan_single_position(
        spark, tmp_path, stock=30, rival={}, purchase_orders=make_open_orders(due_in=-2)
    )
    assert (line.is_planned, line.units_available) == (True, 30)


def test_stale_snapshot_is_rolled_forward_and_reports_its_age(spark, tmp_path):
    # The initial 50 units last until day 44; 200 arrive on day 45, of which 150 are then sold.
    snapshots = [{"snapshot_date": day(39)}]
    receipts = [{"arrival_date": day(45), "units_ordered": 200}]
    line = plan_single_position(
        spark,
        tmp_path,
        stock=0,
        rival={},
        inventory_snapshots=snapshots,
        purchase_orders=receipts,
    )
    assert (line.units_on_hand, line.count_age_days) == (50, 20)


def test_plans_out_of_stock_position_last_sold_100_days_ago(spark, tmp_path):
    sales = [{"sale_date": day(n - 100), "units_sold": 10} for n in range(60)]
    sales += [
        {"sale_date": day(n), "warehouse_id": "W2", "units_sold": 10}
        for n in range(-100, 60)
    ]
    assert plan_single_position(
        spark, tmp_path, stock=0, rival={}, daily_sales=sales
    ).is_planned


def test_non_urgent_order_is_deferred_to_cheaper_supplier_and_raised_to_discount_threshold(
    spark, tmp_path
):
    line = plan_single_position(
        spark, tmp_path, stock=200, rival={"volume_discount_threshold_units": 320}
    )
    assert (line.supplier_id, line.order_date, line.units_ordered) == (
        "S2",
        day(67),
        320,
    )


@pytest.mark.parametrize(
    "rival",
    [{"lead_time_days": 20}, {"reliability_score": 0.85}, {"moq_value": 50_000}],
    ids=["too slow", "misses the on-time target", "minimum out of reach"],
)
def test_skips_cheaper_supplier_with_unsuitable_terms(spark, tmp_path, rival):
    line = plan_single_position(spark, tmp_path, stock=30, rival=rival)
    assert (line.supplier_id, line.order_date) == ("S1", day(60))


def test_order_is_capped_at_warehouse_capacity(spark, tmp_path):
    assert (
        plan_single_position(
            spark, tmp_path, stock=30, rival={}, warehouse={"max_units": 120}
        ).units_ordered
        == 120
    )


def test_position_without_feasible_order_is_reported_with_lost_units(spark, tmp_path):
    high_moq = {"moq_units": 500}
    line = plan_single_position(
        spark,
        tmp_path,
        stock=30,
        rival=high_moq,
        usual=high_moq,
        warehouse={"max_units": 120},
    )
    assert (line.is_planned, round(line.expected_lost_units)) == (False, 24 * 10 - 30)


@pytest.mark.parametrize(
    ("margin", "units"),
    [
        (CapacityMargin(0, 0, 0), 50),
        (CapacityMargin(slump=0.5, deviations=0, days=0), 30),
    ],
)
def test_order_for_full_warehouse_is_capped_at_capacity_freed_under_low_demand(
    spark, tmp_path, margin, units
):
    # Demand is 10 units a day. The order arrives on day 6, after forecast sales of 50 units, or only 30 if demand drops.
    tables = {
        "products": [{"unit_price": 100, "unit_cost": 60}],
        "suppliers": [{"lead_time_days": 5}],
        "warehouses": [{"max_units": 70}],
        "daily_sales": [{"sale_date": day(n), "units_sold": 10} for n in range(60)],
        "inventory_snapshots": [{"snapshot_date": day(59), "units_on_hand": 70}],
    }
    settings = PlanSettings(weeks=1, margin=margin)
    plan_df = build_coordinated_order_plan(
        Tables(spark, data_folder(tmp_path, **tables)), day(59), settings
    )
    assert plan_df.first().units_ordered == pytest.approx(units, abs=1)


def test_skips_order_when_other_stock_exceeds_warehouse_capacity(spark, tmp_path):
    snapshots = [
        {"snapshot_date": day(59), "product_id": product_id, "units_on_hand": 30}
        for product_id in ("P1", "unsold")
    ]
    line = plan_single_position(
        spark,
        tmp_path,
        stock=30,
        rival={},
        warehouse={"max_units": 25},
        inventory_snapshots=snapshots,
    )
    assert not line.is_planned and line.expected_lost_units > 0
