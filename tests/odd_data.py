"""A small, seeded synthetic dataset of edge cases.

Values are sampled from short lists so that the data includes ties, zeros, half cents, exact thresholds, nulls,
duplicates, unknown IDs and dates outside the history period.
"""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import product

CATEGORIES = ["Laptops", "Laptops", "Mice", "Tablets", "ALL", " Mice", ""]
PRODUCT_NAMES = [
    '27" panel',
    "back\\slash",
    "two\nlines",
    "a, b",
    " padded ",
    "",
    "軽量版",
    "long " * 2000,
]
PRODUCTS = [f"P{i}" for i in range(12)] + ["p1", "P1 ", "Ｐ", "😀"]
WAREHOUSES = ["W1", "W2", "W3", "w1"]
SUPPLIERS = ["S1", "S2", "S3", "S4"]

# Non-contiguous date ranges around the history boundaries and the default peak and disruption periods.
DAYS = [
    start_date + timedelta(days=offset)
    for start_date, num_days in [
        (date(2021, 6, 1), 2),
        (date(2022, 12, 28), 12),
        (date(2023, 11, 8), 24),
        (date(2024, 2, 16), 48),
        (date(2024, 9, 28), 14),
        (date(2024, 12, 24), 11),
    ]
    for offset in range(num_days)
]

# Deliberately malformed and borderline sales CSV lines.
EDGE_CASE_LINES = [
    None,
    "",
    " ",
    "sale_date,product_id,warehouse_id,units_sold,unit_price,unit_cost,customer_type",
    ",,,,,,",
    "2024-12-30,P1,W1,1,1.00,1.00",
    "2024-12-30,P1,W1,1,1.00,1.00,x,",
    '2024-12-30,P1,W1,1,1.00,1.00,"open',
    '2024-12-30,P1,W1,1,1.00,1.00,in"side',
    '2024-12-30,P1,W1,1,1.00,1.00,"closed"late',
    '"2024-12-30","P,1","W""1","-0","00000001.5","","""quoted"", and\nbroken"',
    '2024-12-30,"",W1,1,1.00,1.00,',
    '2024-12-30,P1,W2,1,1.00,,""""',
    "2024-12-30,P1,W1,1\n,1.00,1.00,",
    "2023-02-29,P1,W1,1,1.00,1.00,",
    "2024-02-29, ,W1,999999,99999999.99,0,",
    "2024-2-29,P1,W1,1,1.00,1.00,",
    "2024-12-30,P1,W1,1234567,1.00,1.00,",
    "2024-12-30,P1,W1,+1,1.00,1.00,",
    "2024-12-30,P1,W1,١,1.00,1.00,",
    "2024-12-30,P1,W1,1,1.,1.00,",
    "2024-12-30,P1,W1,1,1.00,1.005,",
    "2024-12-30,P1,W1,1,-1.00,1.00,",
    '2024-12-30,P2,W1,1,1.00,1.00,"' + 'a"",' * 30_000 + '"',
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_row(**choices: list) -> dict:
        return {column: rng.choice(options) for column, options in choices.items()}

    def add_duplicates_and_shuffle(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    positions = [
        {"product_id": product_id, "warehouse_id": warehouse_id}
        for product_id, warehouse_id in product(
            [*PRODUCTS, "gone"], [*WAREHOUSES, "closed"]
        )
        if rng.random() < 0.45
    ]
    supplier_choices = [*SUPPLIERS, "S9"]
    policy_choices = {
        "base_demand_daily": [0, 1, 1, 3, 5],
        "weight_kg": [None, 0, 0.25, 1.5],
        "supply_days_target": [0, 5, 15, 17, 25],
        "reorder_point_multiplier": [0, 0.1, 0.5, 1.333333],
    }

    def make_sale(position: dict, sale_date: date) -> dict:
        row = sample_row(
            units_sold=[-2, 0, 1, 2, 2, 9],
            unit_price=[Decimal("0.05"), 10],
            customer_type=[None, "", "Shop"],
        )
        revenue = row["units_sold"] * row["unit_price"]
        cost = rng.choice([None, row["units_sold"] * 3])
        amounts = {
            "revenue": revenue,
            "cost_of_goods": cost,
            "profit": None if cost is None else revenue - cost,
        }
        return position | row | amounts | {"sale_date": sale_date}

    def make_snapshot(position: dict, snapshot_date: date) -> dict:
        row = sample_row(
            units_on_hand=[None, -1, 0, 0, 0, 4, 5, 20],
            units_on_order=[0, 0, 12],
            reorder_point=[0, 4, 5],
        )
        stockout_flag = (
            None
            if row["units_on_hand"] is None or rng.random() < 0.05
            else int(row["units_on_hand"] == 0)
        )
        return (
            position | row | {"snapshot_date": snapshot_date, "stockout": stockout_flag}
        )

    def make_order(order_number: int) -> dict:
        order_date = rng.choice(DAYS[::3])
        return rng.choice(positions) | sample_row(
            order_id=[f"O{order_number}"],
            order_date=[order_date],
            supplier_id=supplier_choices,
            units_ordered=[-17, 1, 15, 16, 17, 19, 20, 79, 80, 85, 100, 3 * 10**9],
            total_cost=[0, 20, 100, 100.01],
            shipping_cost=[None, 0, 5, 5, 7.5],
            total_cost_with_shipping=[None, 105],
            volume_discount_applied=[False, False, True],
            lead_time_expected=[0, 2, 7],
            lead_time_actual=[None, 0, 7, 10, 21],
            arrival_date=[
                None,
                *[order_date + timedelta(days=days) for days in (-2, 0, 1, 3, 9, 400)],
            ],
            on_time=[None, False, True],
        )

    def make_csv_line() -> str:
        position = rng.choice(positions[:6])
        fields = position | sample_row(
            day=DAYS[-6:], units=[0, 0, 2, -1, 7], cost=["", 1]
        )
        return "{day},{product_id},{warehouse_id},{units},2.5,{cost},".format(**fields)

    def sample_position_dates(fraction: float) -> list[tuple[dict, date]]:
        return [
            (position, day)
            for position in positions[2:]
            for day in DAYS
            if rng.random() < fraction
        ]

    midnight = datetime(2025, 1, 2, tzinfo=timezone.utc)
    return {
        "products": [
            sample_row(
                product_id=[product_id],
                product_name=PRODUCT_NAMES,
                category=CATEGORIES,
                tier=[None, "Budget", "all"],
                unit_price=[0, 10, 19.99],
                unit_cost=[0, 0.1, 0.3, 7.25],
                margin_pct=[None, 0.0, 33.3],
                supplier_id=[None, "S9", *SUPPLIERS, *SUPPLIERS],
                reorder_point_units=[0, 4, 5, 40],
                **policy_choices,
            )
            for product_id in PRODUCTS
        ],
        "suppliers": [
            sample_row(
                supplier_id=[supplier_id],
                lead_time_days=[lead_time],
                volume_discount_threshold_units=[threshold],
                moq_units=[0, 15, 17],
                reliability_score=[0, 0.35, 0.5, 1],
                volume_discount_pct=[0, 0.05, 0.05, 0.123457],
                shipping_cost_per_kg=[0.02, 0.1, 1.01],
            )
            for supplier_id, lead_time, threshold in zip(
                SUPPLIERS, [0, 3, 14, 14], [20, 100, 20, 0]
            )
        ],
        "warehouses": [
            sample_row(
                warehouse_id=[warehouse_id],
                max_units=[max_units],
                max_value_usd=[2, 1000],
                max_weight_kg=[None, 6],
                cost_per_unit_per_month=[0, 1, 5],
            )
            for warehouse_id, max_units in zip(WAREHOUSES, [0, 25, 50, 30])
        ],
        "external_events": [
            sample_row(
                event_type=[f"E{i}"],
                start_date=[*DAYS, date(2020, 1, 1), date(2030, 1, 1)],
                category=[
                    "ALL",
                    "all",
                    "ALL,Mice",
                    "Mice,Mice",
                    "Laptops, Mice",
                    "Laptops,Tablets,",
                    "Webcams",
                ],
                multiplier=[0, 0.5, 1.25, 2.5],
                duration_days=[-3, 0, 0, 1, 4, 40, 400],
                description=[None, "", "x"],
            )
            for i in range(25)
        ],
        "stock_positions": [
            position
            | sample_row(
                opening_units=[None, -7, 0, 3, 60], demand_weight=[0, 1, 1, 2, 3]
            )
            for position in positions[:-2]
        ],
        "daily_sales": add_duplicates_and_shuffle(
            [
                make_sale(*key)
                for key in sample_position_dates(0.3) + sample_position_dates(0.05)
            ]
        ),
        "inventory_snapshots": add_duplicates_and_shuffle(
            [make_snapshot(*key) for key in sample_position_dates(0.85)]
        ),
        "purchase_orders": add_duplicates_and_shuffle(
            [make_order(i) for i in range(400)]
        ),
        "supplier_quotes": add_duplicates_and_shuffle(
            [
                sample_row(
                    product_id=[*PRODUCTS[2:], "gone"],
                    supplier_id=supplier_choices,
                    alt_unit_cost=[None, 0.95, 1, 5],
                )
                for _ in range(90)
            ]
        ),
        "order_requests": add_duplicates_and_shuffle(
            [
                rng.choice(positions)
                | sample_row(
                    request_id=[request_id],
                    order_date=DAYS[-3:],
                    supplier_id=[None, *supplier_choices],
                    units_ordered=[0, 1, 19, 20, 21, 101, 10**9 + 1],
                    transit_days=[None, -1.5, 0.9, 1, 2.9],
                    delay_days=[None, -1, 0, 3],
                )
                for request_id in rng.sample(range(-50, 1000), 300)
            ]
        ),
        "catalog_drafts": [
            sample_row(
                draft_id=[draft_id],
                category=[
                    "Laptops",
                    "Laptops",
                    "Laptop-Bags",
                    "Mice",
                    "VR",
                    "écrans-tactiles",
                    "",
                ],
                tier=[None, "premium", "Budget", "Standard", "Premium"],
                base_price=[None, 0, 0.05, 0.25, 16, 80, 1999.99],
                base_cost=[0, 0.15, 1, 3, 79.96, 5000],
                price_variation=[0.5, 0.9, 1, 1.000001],
                **policy_choices,
            )
            for draft_id in rng.sample(range(-50, 10_000), 1_100)
        ],
        "sales_csv_lines": [
            sample_row(
                line_id=[line_id],
                line_text=[text],
                file_name=["a.csv", "A.csv", "b.csv"],
                received_at=[
                    midnight - timedelta(seconds=1),
                    midnight,
                    midnight + timedelta(days=1),
                ],
            )
            for line_id, text in enumerate(
                EDGE_CASE_LINES + [make_csv_line() for _ in range(120)]
            )
        ],
    }
