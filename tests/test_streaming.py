"""Streams give the batch result whatever the arrival order, batch size and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from shelfline.jobs.workspace import Workspace
from shelfline.operators import frames
from shelfline.plans import streams
from shelfline.sources.incremental import MergeTable
from shelfline.streaming import orders, sales, stock
from shelfline.streaming.runner import Pace, run_stream
from tests.builders import (
    append_parquet_file,
    make_arrow_table,
    data_folder,
    day,
    values,
)
from tests.comparison import assert_matches_sql

JOINED_LINES_SQL = f"({streams.JUDGED_LINES_SQL}) JOIN sales_csv_lines USING (line_id, file_name, received_at)"

# Each job, the tables that it streams, and a statement for each of its outputs.
STREAM_CASES = [
    (
        sales.ingest_sales,
        ["sales_csv_lines"],
        {
            "file_audit": streams.STREAM_SALES_INGEST_SQL,
            "streamed_sales": f"""
                SELECT sale_date, product_id, warehouse_id, units_sold, unit_price, unit_cost, revenue, cost_of_goods,
                       profit, customer_type, line_id, file_name FROM {JOINED_LINES_SQL} WHERE status = 'ok'""",
            "streamed_quarantine": f"SELECT line_id, file_name, line_text, status FROM {JOINED_LINES_SQL} WHERE status ^@ 'bad'",
        },
    ),
    (
        sales.track_category_revenue,
        ["daily_sales"],
        {"category_revenue": streams.STREAM_CATEGORY_REVENUE_SQL},
    ),
    (
        sales.track_rolling_demand,
        ["daily_sales"],
        {"rolling_demand": streams.STREAM_ROLLING_DEMAND_SQL},
    ),
    (
        stock.track_current_stock,
        ["inventory_snapshots"],
        {"current_stock": streams.STREAM_CURRENT_STOCK_SQL},
    ),
    (
        stock.track_demand_at_risk,
        ["daily_sales", "inventory_snapshots"],
        {"demand_at_risk": streams.STREAM_DEMAND_AT_RISK_SQL},
    ),
    (
        orders.take_in_orders,
        ["purchase_orders"],
        {
            "supplier_days": streams.STREAM_ORDER_INTAKE_SQL,
            "taken_orders": "SELECT DISTINCT * FROM purchase_orders",
        },
    ),
]


@pytest.mark.parametrize(
    ("job", "streamed", "statements"),
    STREAM_CASES,
    ids=[job.__name__ for job, *_ in STREAM_CASES],
)
def test_shuffled_files_a_repeated_batch_and_a_restart(
    spark, odd_dir, tmp_path, job, streamed, statements
):
    source, output = tmp_path / "in", tmp_path / "out"
    workspace = Workspace(spark, str(source), str(output))
    append_parquet_file(
        source, "products", pq.read_table(f"{odd_dir}/products.parquet")
    )

    def deliver(third: int) -> None:
        for name in streamed:
            rows = pq.read_table(f"{odd_dir}/{name}.parquet")
            append_parquet_file(
                source, name, rows.take(list(range(third, rows.num_rows, 3)))
            )

    deliver(0)
    deliver(1)
    job(workspace, Pace(files_per_batch=1))
    # Without its commit the second batch runs again, as after a failure just before it was acknowledged.
    (commits,) = output.glob("checkpoints/*/commits")
    (commits / "1").unlink()
    (commits / ".1.crc").unlink(missing_ok=True)
    deliver(2)
    results = job(workspace)

    assert results.keys() == statements.keys()
    for name, statement in statements.items():
        assert_matches_sql(results[name].drop("received_at"), statement, odd_dir)


def test_an_alert_clears_when_stock_recovers_and_an_old_snapshot_does_not_bring_it_back(
    spark, tmp_path
):
    workspace = Workspace(
        spark, data_folder(tmp_path / "in", products=[{}]), str(tmp_path / "out")
    )
    alerts = []
    for offset, units in [(1, 4), (3, 50), (2, 0)]:
        snapshot = make_arrow_table(
            "inventory_snapshots",
            [{"snapshot_date": day(offset), "units_on_hand": units}],
        )
        append_parquet_file(tmp_path / "in", "inventory_snapshots", snapshot)
        alerts += values(
            stock.track_current_stock(workspace)["current_stock"],
            "alert",
            "shortage_units",
        )
    assert alerts == [(True, 6), (False, 0), (False, 0)]


def test_a_batch_writes_its_own_positions_and_leaves_all_stock_files_alone(
    spark, tmp_path
):
    def snapshots(positions: int, offset: int) -> list[dict]:
        return [
            {"warehouse_id": f"W{n}", "snapshot_date": day(offset), "units_on_hand": n}
            for n in range(positions)
        ]

    def sizes() -> dict:
        return {
            path: path.stat().st_size
            for path in tmp_path.glob("out/current_stock*/**/part-*")
        }

    source = data_folder(tmp_path / "in", inventory_snapshots=snapshots(50_000, 0))
    workspace = Workspace(spark, source, str(tmp_path / "out"))
    stock.track_current_stock(workspace)
    before = sizes()
    append_parquet_file(
        tmp_path / "in",
        "inventory_snapshots",
        make_arrow_table("inventory_snapshots", snapshots(300, 1)),
    )
    stock.track_current_stock(workspace)
    written = dict(sizes().items() - before.items())
    assert (
        before.items() <= sizes().items()
        and sum(written.values()) < sum(before.values()) / 10
    )
    assert sum(pq.read_metadata(path).num_rows for path in written) == 300
    current = stock.read_current_stock(spark, workspace.output_dir)
    assert values(current.groupBy("snapshot_date").count(), "count") == [300, 49_700]


def test_a_larger_batch_is_matched_by_more_tasks_and_without_a_sort(
    spark, tmp_path, monkeypatch
):
    def recording(table, rows, key):
        settled.append(
            (
                rows.rdd.getNumPartitions(),
                "Sort" in rows._jdf.queryExecution().executedPlan().toString(),
            )
        )
        upsert(table, rows, key)

    sold = [{"sale_date": day(n)} for n in range(150)]
    outages = [
        {"snapshot_date": day(n), "units_on_hand": 0, "stockout": 1} for n in range(25)
    ] * 2
    source = data_folder(tmp_path / "in", daily_sales=sold, inventory_snapshots=outages)
    settled, upsert = [], MergeTable.upsert
    monkeypatch.setattr(MergeTable, "upsert", recording)
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 10)
    matches = stock.track_demand_at_risk(
        Workspace(spark, source, str(tmp_path / "out"))
    )["demand_at_risk"]
    assert values(matches, "sale_date", "sales_rows") == [
        (day(n), 1) for n in range(25)
    ]
    assert settled == [(20, False)]


def test_batches_write_their_months_side_by_side_and_the_callers_session_is_unchanged(
    spark, tmp_path
):
    workspace = Workspace(
        spark, data_folder(tmp_path / "in", daily_sales=[{}]), str(tmp_path / "out")
    )
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    seen = []
    rows = workspace.inputs.stream("daily_sales")
    run_stream(
        workspace,
        "probe",
        rows,
        lambda batch, _: seen.append(batch.sparkSession.conf.get(setting)),
        Pace(),
    )
    assert (seen, spark.conf.get(setting)) == (["64"], "0")


def test_a_running_stream_picks_up_new_files(spark, tmp_path):
    workspace = Workspace(
        spark, data_folder(tmp_path / "in", purchase_orders=[{}]), str(tmp_path / "out")
    )

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not list(tmp_path.glob(f"out/checkpoints/*/commits/{batch_id}")):
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        running = pool.submit(
            orders.take_in_orders, workspace, Pace(every="200 milliseconds")
        )
        try:
            wait_for_batch(0)
            append_parquet_file(
                tmp_path / "in",
                "purchase_orders",
                make_arrow_table("purchase_orders", [{}, {"order_id": "O2"}]),
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert values(running.result()["supplier_days"], "num_orders") == [2]


def test_a_missing_table_is_an_error_and_not_an_empty_stream(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="purchase_orders"):
        orders.take_in_orders(
            Workspace(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        )
