import random
from collections import Counter

from pyspark.sql.functions import col, lit, when, xxhash64

from shelfline import Period, Tables
from shelfline.operators import backtest, ledger, replay
from shelfline.sources.storage import materialized
from tests.builders import day, values

POLICY_COLUMNS = (
    "product_id string, warehouse_id string, opening_units long, reorder_point long, "
    "order_units long, lead_time_days int"
)
DAILY_METRICS = ["units_on_hand", "lost_units", "units_ordered", "units_on_order"]


def test_one_week_backtest_matches_hand_computed_values(spark, table):
    policy_df = spark.createDataFrame([("P1", "W1", 10, 4, 12, 2)], POLICY_COLUMNS)
    demand = [3, 4, 5, 2, 10, 0, 1]
    sales_df = table(
        "daily_sales",
        *[
            {"sale_date": day(n), "units_sold": units}
            for n, units in enumerate(demand)
            if units
        ],
    )
    stock_df = backtest.backtest_stock(policy_df, sales_df, Period(day(0), day(6)))
    assert [
        row[1:] for row in values(stock_df, "snapshot_date", *DAILY_METRICS, "stockout")
    ] == [
        (7, 0, 0, 0, 0),
        (3, 0, 12, 12, 0),
        (0, 2, 0, 12, 1),
        (10, 0, 0, 0, 0),
        (0, 0, 12, 12, 1),
        (0, 0, 0, 12, 1),
        (11, 0, 0, 0, 0),
    ]


def test_delays_and_halts_match_reference_implementation(spark, table, monkeypatch):
    rng = random.Random(3)
    num_days = 40
    halt_days = range(10, 16)
    monkeypatch.setattr(replay, "_CHUNK_CELLS", 3 * num_days)
    policy_rows = [
        (f"P{n}", "W1", *(rng.randrange(limit) for limit in (15, 8, 20, 5)))
        for n in range(60)
    ]
    sales_rows = [
        (
            rng.choice(policy_rows[5:])[0],
            rng.randrange(-3, num_days + 3),
            rng.randrange(-2, 9),
        )
        for _ in range(1_500)
    ]
    delays = {
        (rng.choice(policy_rows)[0], rng.randrange(num_days)): rng.randrange(1, 6)
        for _ in range(600)
    }

    demand = Counter()
    for product_id, offset, units in sales_rows:
        demand[product_id, offset] += units
    expected = []
    for product_id, _, stock, reorder_point, order_units, lead_time in policy_rows:
        arrival_day = None
        for today in range(num_days):
            if arrival_day == today:
                stock, arrival_day = stock + order_units, None
            lost_units = max(demand[product_id, today] - stock, 0)
            stock = max(stock - demand[product_id, today], 0)
            should_reorder = stock <= reorder_point and arrival_day is None
            if should_reorder:
                arrival_day = (
                    today + max(lead_time, 1) + delays.get((product_id, today), 0)
                )
                arrival_day = (
                    halt_days.stop if arrival_day in halt_days else arrival_day
                )
            expected.append(
                (
                    product_id,
                    day(today),
                    stock,
                    lost_units,
                    order_units * should_reorder,
                    order_units * (arrival_day is not None),
                )
            )

    result_df = backtest.backtest_stock(
        spark.createDataFrame(policy_rows, POLICY_COLUMNS).withColumns(
            {"halt_start": lit(day(halt_days[0])), "halt_end": lit(day(halt_days[-1]))}
        ),
        table(
            "daily_sales",
            *[
                {"product_id": p, "sale_date": day(n), "units_sold": units}
                for p, n, units in sales_rows
            ],
        ),
        Period(day(0), day(num_days - 1)),
        spark.createDataFrame(
            [(p, "W1", day(n), delay) for (p, n), delay in delays.items()],
            "product_id string, warehouse_id string, order_date date, delay_days int",
        ),
    )
    assert values(result_df, "product_id", "snapshot_date", *DAILY_METRICS) == sorted(
        expected
    )


def test_delayed_order_is_not_on_time(spark, table):
    policy_df = backtest.build_current_policy(
        table("stock_positions", {"opening_units": 0}),
        table("products", {}),
        table("suppliers", {}),
    )
    orders_df = backtest.backtest_orders(
        policy_df,
        table("daily_sales"),
        delays=table("order_requests", {"delay_days": 3}),
    )
    (order,) = values(
        orders_df, "order_id", "lead_time_actual", "arrival_date", "on_time"
    )
    assert order == ("PO-00001", 17, day(17), False)


def test_orders_derived_from_stock_match_replayed_orders(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    period = Period(day(0), day(199))
    order_units = when(xxhash64("product_id", "warehouse_id") % 3 == 0, 0).otherwise(
        col("order_units")
    )
    policy_df = backtest.build_current_policy(
        tables.positions, tables.products, tables.suppliers
    )
    policy_df = policy_df.withColumn("order_units", order_units)
    stock_df = materialized(backtest.backtest_stock(policy_df, tables.sales, period))
    replayed_orders = backtest.backtest_orders(
        policy_df, tables.sales, period
    ).collect()
    assert {order.units_ordered == 0 for order in replayed_orders} == {True, False}
    assert Counter(
        backtest.derive_orders_from_stock(
            policy_df, tables.sales, stock_df, period
        ).collect()
    ) == Counter(replayed_orders)


def test_ledgers_built_from_backtest_orders_match_backtest_stock(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    policy_df = backtest.build_current_policy(
        tables.positions, tables.products, tables.suppliers
    )
    stock_df = backtest.backtest_stock(policy_df, tables.sales)
    orders_df = backtest.backtest_orders(policy_df, tables.sales)
    key_cols = ["product_id", "warehouse_id"]
    ledger_df = ledger.stock_ledger(policy_df, orders_df, tables.sales)
    metric_cols = ["units_on_hand", "lost_units"]
    assert values(ledger_df, *key_cols, "ledger_date", *metric_cols) == values(
        stock_df, *key_cols, "snapshot_date", *metric_cols
    )
    on_order_keys = values(
        ledger.compute_open_order_position(orders_df).filter("units_on_order > 0"),
        *key_cols,
        "position_date",
    )
    assert on_order_keys == values(
        stock_df.filter("units_on_order > 0"), *key_cols, "snapshot_date"
    )
