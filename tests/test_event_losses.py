"""Tests for the report on stockout losses during calendar events, using hand-calculated expected values."""

import json

from shelfline.jobs.reporting import price_events
from shelfline.jobs.workspace import Workspace
from tests.builders import data_folder, day, values


def test_custom_calendar_overwrites_report_and_totals_include_products_beyond_top_n(
    spark, tmp_path
):
    stockouts = [
        ("P1", 0),
        ("P1", 2),
        ("P1", 2),
        ("P1", 3),
        ("P2", 1),
        ("P3", 1),
        ("mouse", 1),
        ("gone", 1),
    ]
    input_dir = data_folder(
        tmp_path / "data",
        products=[
            {},
            {"product_id": "P2"},
            {"product_id": "P3"},
            {"product_id": "mouse", "category": "Mice"},
        ],
        external_events=[{"category": "ALL"}],
        inventory_snapshots=[
            {"product_id": name, "snapshot_date": day(n), "stockout": 1}
            for name, n in stockouts
        ]
        + [{"stockout": None}],
    )
    workspace = Workspace(spark, input_dir, str(tmp_path / "out"))
    assert values(price_events(workspace)["event_loss_report"], "product_id") == [
        "P1",
        "P2",
        "P3",
        "mouse",
    ]

    calendar_lines = [
        "event_type,start_date,duration_days,category",
        "Quiet,2023-01-02,0,all",
    ]
    (tmp_path / "own.csv").write_text(
        "\n".join(calendar_lines + ['Strike,2023-01-01,2,"Laptops, Mice,Laptops"'] * 2)
    )
    report_df = price_events(workspace, str(tmp_path / "own.csv"), top=2)[
        "event_loss_report"
    ]
    rankings = values(report_df, "event_type", "place", "product_id")
    assert rankings == [("Quiet", 0, None), ("Strike", 1, "P1"), ("Strike", 2, "P2")]
    (report_file,) = tmp_path.glob("out/reports/event_loss_report.json/*.json")
    strike, quiet = json.loads(report_file.read_text())["events"]
    assert (
        quiet["products_affected"],
        quiet["event_lost_revenue"],
        quiet["worst_cases"],
    ) == (0, 0, [])
    assert strike == {
        "start_date": "2023-01-01",
        "event_type": "Strike",
        "duration_days": 2,
        "products_affected": 3,
        "event_stockout_days": 5,
        "event_lost_revenue": 100,
        "worst_cases": [
            {"place": 1, "product_id": "P1", "stockout_days": 3, "lost_revenue": 60},
            {"place": 2, "product_id": "P2", "stockout_days": 1, "lost_revenue": 20},
        ],
    }
