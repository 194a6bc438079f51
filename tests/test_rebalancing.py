"""Test stock transfers against hand-calculated values and a unit-by-unit reference allocation."""

import random
from collections import Counter

from shelfline.jobs.planning import plan_transfers
from shelfline.jobs.workspace import Workspace
from shelfline.operators import rebalancing
from tests.builders import data_folder, day, values


def test_cheapest_sender_fills_largest_shortage_first(spark, tmp_path):
    on_hand = {"A": 30, "B": 15, "C": -2, "D": 3, "E": 3, "F": None, "unknown": 900}
    snapshots = [
        {"snapshot_date": day(40), "warehouse_id": wh_id, "units_on_hand": n}
        for wh_id, n in on_hand.items()
    ]
    # Net sales in the last 30 days are 41 units, so A retains 21 units to meet its 15-day supply target.
    sales = [
        {"sale_date": day(n), "warehouse_id": "A", "units_sold": u}
        for n, u in [(10, 99), (11, 43), (40, -2)]
    ]
    data_dir = data_folder(
        tmp_path / "data",
        products=[{"supply_days_target": 15}],
        warehouses=[
            {"warehouse_id": wh_id, "handling_cost_per_unit": 2 if wh_id == "A" else 1}
            for wh_id in "ABCDEF"
        ],
        inventory_snapshots=[
            *snapshots,
            snapshots[0],
            {"snapshot_date": day(39), "warehouse_id": "F"},
        ],
        daily_sales=sales,
    )
    outputs = plan_transfers(Workspace(spark, data_dir, str(tmp_path / "out")))
    lines = values(outputs["transfer_lines"], "sender", "receiver", "units")
    assert lines == [("A", "C", 5), ("A", "D", 4), ("B", "C", 5)]
    assert values(
        outputs["stock_transfers"],
        "warehouse_id",
        "short_units",
        "units_out",
        "units_in",
    ) == [
        ("A", 0, 9, 0),
        ("B", 0, 5, 0),
        ("C", 10, 0, 10),
        ("D", 7, 0, 4),
        ("E", 7, 0, 0),
    ]
    assert values(
        outputs["transfer_summary"], "units_moved", "excess_left", "shortage_left"
    ) == [(14, 0, 10)]


def test_transfers_match_reference_allocation_when_skewed_product_spans_partitions(
    spark, table, as_on_a_cluster
):
    rng = random.Random(0)
    handling_costs = {f"W{n}": rng.randrange(3) for n in range(300)}
    positions = [("hot", wh_id) for wh_id in handling_costs] + [
        (f"P{n}", wh_id)
        for n in range(20)
        for wh_id in rng.sample([*handling_costs], 5)
    ]
    rows = [
        (*position, *rng.sample([0, rng.randrange(5)], 2)) for position in positions
    ]
    expected = Counter()
    for product in {product for product, _ in positions}:
        product_rows = [row[1:] for row in rows if row[0] == product]
        supply = sorted(
            (handling_costs[wh_id], wh_id)
            for wh_id, excess, _ in product_rows
            for _ in range(excess)
        )
        demand = sorted(
            (-shortage, wh_id)
            for wh_id, _, shortage in product_rows
            for _ in range(shortage)
        )
        expected.update(
            (product, sender, receiver)
            for (_, sender), (_, receiver) in zip(supply, demand)
        )

    schema = (
        "product_id string, warehouse_id string, excess_units long, short_units long"
    )
    warehouses_df = table(
        "warehouses",
        *[
            {"warehouse_id": wh_id, "handling_cost_per_unit": handling_costs[wh_id]}
            for wh_id in handling_costs
        ],
    )
    lines_df = rebalancing.transfer_lines(
        spark.createDataFrame(rows, schema), warehouses_df
    )
    assert values(lines_df, *lines_df.columns) == sorted(
        (*key, units) for key, units in expected.items()
    )
