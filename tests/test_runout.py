"""Test the inventory run-out projection against hand-calculated values."""

from shelfline.jobs.planning import look_ahead
from shelfline.jobs.workspace import Workspace
from tests.builders import data_folder, day, values


def test_projects_runout_date_urgency_and_supplier_as_of_date(spark, tmp_path):
    # Each position sells 0.1 units a day. Lead time is 21 days for the primary supplier and 11 for two alternatives.
    on_hand = {
        "exact": 3,
        "usual": 2,
        "other": 1,
        "empty": -4,
        "overdue": 0,
        "too late": 0,
    }
    open_order = {"units_ordered": 2, "order_date": day(30), "arrival_date": day(45)}
    tables = {
        "products": [{}, {"product_id": "P2"}],
        "suppliers": [
            {"lead_time_days": 21},
            *[{"supplier_id": f"S{n}", "lead_time_days": 11} for n in (2, 3, 4)],
        ],
        "supplier_quotes": [
            {"supplier_id": supplier_id, "alt_unit_cost": price}
            for supplier_id, price in [
                ("S1", 1),
                ("S2", None),
                ("S3", 9),
                ("S3", 5),
                ("S4", 5),
                ("unknown", 1),
            ]
        ],
        "inventory_snapshots": [
            *[
                {"snapshot_date": day(40), "warehouse_id": wh_id, "units_on_hand": n}
                for wh_id, n in on_hand.items()
            ]
            * 2,
            {"snapshot_date": day(40), "product_id": "P2"},
            {"snapshot_date": day(40), "product_id": "unknown"},
            {"snapshot_date": day(41), "warehouse_id": "later"},
        ],
        "daily_sales": [
            {"sale_date": day(offset), "warehouse_id": wh_id, "units_sold": 3}
            for wh_id in on_hand
            for offset in (10, 11, 41)
        ],
        "purchase_orders": [
            *[open_order | {"warehouse_id": "overdue", "lead_time_expected": 5}] * 2,
            open_order
            | {"order_id": "O2", "warehouse_id": "too late", "lead_time_expected": 12},
        ],
    }
    outputs = look_ahead(
        Workspace(spark, data_folder(tmp_path / "in", **tables), str(tmp_path / "out")),
        day(40),
    )
    assert values(
        outputs["runout_outlook"],
        "warehouse_id",
        "open_units",
        "runout_date",
        "urgency",
        "supplier_id",
    ) == [
        ("W1", 0, None, "none", None),
        ("empty", 0, day(41), "critical", None),
        ("exact", 0, None, "none", None),
        ("other", 0, day(51), "switch", "S3"),
        ("overdue", 2, day(61), "order", "S1"),
        ("too late", 2, day(41), "critical", None),
        ("usual", 0, day(61), "order", "S1"),
    ]
    assert sorted(outputs["product_urgency"].collect()) == [
        ("P1", "critical", day(41), 5),
        ("P2", "none", None, 0),
    ]
