"""Tests for batch job outputs and rerun behavior."""

import json
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc, lit, reflect

from shelfline import Period, Tables
from shelfline.jobs import dataset, planning, reporting, transfer
from shelfline.jobs.workspace import Workspace
from shelfline.operators.opportunities import SCENARIOS
from shelfline.plans.reports import BASELINE_METRICS_SQL, baseline_metrics
from shelfline.plans.transfers import SALES_CORRECTIONS_UPSERT_SQL
from shelfline.sources.files import read_csv, read_parquet, write_csv, write_parquet
from shelfline.sources.schemas import DATASET_TABLES
from tests.builders import append_parquet_file, data_folder, day, values
from tests.comparison import assert_matches_sql

QUARTER = Period(day(0), day(89))


@pytest.fixture
def workspace(spark, odd_dir, tmp_path):
    return Workspace(spark, odd_dir, str(tmp_path / "out"))


def collect_rows(df) -> list:
    return values(df, *df.columns)


def document(workspace: Workspace, report_name: str) -> dict:
    (part_file,) = Path(workspace.report_path(report_name)).glob("part-*")
    return json.loads(part_file.read_text())


def assert_csv_matches_parquet(workspace: Workspace, table_name: str) -> None:
    parquet_df = read_parquet(workspace.spark, workspace.table_path(table_name))
    assert collect_rows(
        read_csv(
            workspace.spark, workspace.table_path(table_name, "csv"), parquet_df.schema
        )
    ) == collect_rows(parquet_df)


@pytest.mark.parametrize("job", [transfer.export_sales, planning.plan_demand])
def test_sales_are_published_in_date_order_across_files(
    workspace, as_on_a_cluster, job
):
    job(workspace)
    for file_format, reader in {
        "parquet": pq.read_table,
        "csv": pyarrow.csv.read_csv,
    }.items():
        parts = sorted(
            Path(workspace.table_path("daily_sales", file_format)).glob("part-*")
        )
        dates = [
            sale_date
            for part in parts
            for sale_date in reader(part)["sale_date"].to_pylist()
        ]
        assert len(parts) > 1
        assert dates == sorted(dates)
    assert_csv_matches_parquet(workspace, "daily_sales")


@pytest.mark.parametrize("job", [transfer.export_sales, planning.publish_demand_plan])
def test_sort_parallelism_scales_with_sales_row_count(
    spark, tmp_path, monkeypatch, job
):
    sales_rows = [{"sale_date": day(n * 7 % 731)} for n in range(731)]
    input_dir = data_folder(
        tmp_path / "in",
        products=[{"base_demand_daily": 50}],
        stock_positions=[{}],
        daily_sales=sales_rows,
    )
    workspace = Workspace(spark, input_dir, str(tmp_path / "out"))
    monkeypatch.setattr("shelfline.operators.frames.ROWS_PER_TASK", 40)
    job(workspace)
    parts = [
        pq.read_table(part)
        for part in sorted(tmp_path.glob("out/daily_sales.parquet/part-*"))
    ]
    assert max(part.num_rows for part in parts) <= 50
    assert parts[0].column_names == workspace.inputs.sales.columns
    assert [
        sale_date for part in parts for sale_date in part["sale_date"].to_pylist()
    ] == [day(n) for n in range(731)]
    assert_csv_matches_parquet(workspace, "daily_sales")


def test_export_overwrites_previous_export(spark, workspace, sample_dir):
    transfer.export_sales(Workspace(spark, sample_dir, workspace.output_dir))
    transfer.export_sales(workspace)
    assert collect_rows(workspace.outputs.sales) == collect_rows(workspace.inputs.sales)
    assert_csv_matches_parquet(workspace, "daily_sales")


def test_job_does_not_overwrite_its_input(spark, tmp_path):
    data_dir = data_folder(tmp_path, daily_sales=[{}])
    with pytest.raises(ValueError, match="input folder"):
        transfer.export_sales(Workspace(spark, data_dir, f"file://{data_dir}/"))
    assert Tables(spark, data_dir).sales.count() == 1


def test_build_catalog_publishes_products_with_suppliers(workspace):
    outputs = planning.build_catalog(workspace)
    assert_csv_matches_parquet(workspace, "products")
    assert set(values(workspace.outputs.products, "supplier_id")) == {
        "SUP-01",
        "SUP-02",
        "SUP-03",
    }
    assert set(values(outputs["catalog_summary"], "dimension")) == {
        "all",
        "category",
        "supplier",
        "tier",
    }


def test_interrupted_build_resumes_without_reusing_stale_stages(
    spark, workspace, tmp_path, monkeypatch
):
    def failing_stage(*_):
        raise InterruptedError

    dataset.build_dataset(workspace, Period(day(0), day(9)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(dataset.STAGES, "replenishment", failing_stage)
        dataset.build_dataset(workspace, QUARTER)
    assert dataset.get_completed_stages(workspace) == ["master_data", "demand_plan"]
    plan_files = set(Path(workspace.table_path("daily_sales")).iterdir())
    reports = dataset.build_dataset(workspace, QUARTER, resume=True)
    assert set(Path(workspace.table_path("daily_sales")).iterdir()) == plan_files
    assert reports["checks"].count() == 8
    assert document(workspace, "dataset_summary")["on_time_pct"] == 100

    staged_workspace = Workspace(spark, workspace.input_dir, str(tmp_path / "staged"))
    for stage in dataset.STAGES:
        dataset.run_stage(staged_workspace, stage, QUARTER)
    for name in DATASET_TABLES:
        assert collect_rows(workspace.outputs.read(name)) == collect_rows(
            staged_workspace.outputs.read(name)
        )
        assert_csv_matches_parquet(workspace, name)


def test_build_cannot_resume_with_different_period_or_input(
    spark, workspace, sample_dir
):
    dataset.run_stage(workspace, "master_data", QUARTER)
    with pytest.raises(ValueError, match="cannot go on"):
        dataset.build_dataset(workspace, resume=True)
    with pytest.raises(ValueError, match="cannot go on"):
        dataset.run_stage(
            Workspace(spark, sample_dir, workspace.output_dir), "demand_plan", QUARTER
        )


def test_csv_and_parquet_outputs_come_from_single_evaluation(spark, workspace):
    nano_time = reflect(lit("java.lang.System"), lit("nanoTime"))
    outputs = workspace.publish_in_order(
        "stamped", spark.range(100).withColumn("moment", nano_time).orderBy(desc("id"))
    )
    assert collect_rows(outputs["csv"]) == collect_rows(outputs["parquet"])


def test_purchase_lines_have_zero_shipping_cost_for_null_weight(spark, tmp_path):
    tables = {
        "products": [{"weight_kg": None}],
        "suppliers": [{}],
        "inventory_snapshots": [{"units_on_hand": 10}] * 2,
    }
    outputs = planning.plan_purchases(
        Workspace(spark, data_folder(tmp_path / "in", **tables), str(tmp_path / "out"))
    )
    cost_columns = ["total_cost", "shipping_cost", "total_cost_with_shipping"]
    assert values(outputs["purchase_lines"], "units_ordered", *cost_columns) == [
        (60, 360, 0, 360)
    ]


def test_opportunity_report_uses_custom_disruption_period_for_ranking_and_duration(
    spark, tmp_path
):
    stockouts = [
        {"snapshot_date": day(n), "units_on_hand": 0, "stockout": 1}
        for n in (9, 10, 13, 14)
    ]
    data_dir = data_folder(tmp_path, products=[{}], inventory_snapshots=stockouts)
    workspace = Workspace(spark, data_dir, data_dir)
    reporting.record_metrics(workspace, top=0)
    reports = reporting.price_opportunities(
        workspace, disruption=Period(day(10), day(13))
    )
    assert values(reports["top_opportunities"], "list_name", "entity", "score") == [
        ("disruption", "P1", 40)
    ]
    assert (
        document(workspace, "opportunity_report")["scenarios"][1]["duration_days"] == 3
    )


def test_build_gzips_csv_output_of_daily_tables(spark, tmp_path):
    input_dir = data_folder(
        tmp_path / "in", products=[{}], suppliers=[{}], stock_positions=[{}]
    )
    workspace = Workspace(spark, input_dir, str(tmp_path / "out"))
    for stage in dataset.STAGES:
        dataset.run_stage(workspace, stage, Period(day(0), day(30)))
    for name, suffix in {
        "daily_sales": ".gz",
        "inventory_snapshots": ".gz",
        "products": ".csv",
    }.items():
        parts = list(Path(workspace.table_path(name, "csv")).glob("part-*"))
        assert {part.suffix for part in parts} == {suffix}
        assert (
            sum(pyarrow.csv.read_csv(part).num_rows for part in parts)
            == workspace.outputs.read(name).count()
            > 0
        )


def test_plain_csv_option_disables_compression(spark, table, tmp_path):
    workspace = Workspace(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), plain_csv=True
    )
    workspace.publish(daily_sales=table("daily_sales", {}))
    assert {part.suffix for part in tmp_path.glob("out/daily_sales.csv/part-*")} == {
        ".csv"
    }


def test_stage_requires_upstream_stages(workspace):
    with pytest.raises(RuntimeError, match="master_data, demand_plan"):
        dataset.run_stage(workspace, "replenishment")


def test_load_prefers_parquet_skips_missing_tables_and_is_idempotent(
    spark, odd_dir, tmp_path, caplog
):
    source_tables = Tables(spark, odd_dir)
    landing_dir = tmp_path / "landing"
    for name in ("products", "daily_sales"):
        write_csv(source_tables.read(name), str(landing_dir / f"{name}.csv"))
    write_parquet(source_tables.orders, str(landing_dir / "purchase_orders.parquet"))
    write_csv(source_tables.orders.limit(1), str(landing_dir / "purchase_orders.csv"))
    workspace = Workspace(spark, str(landing_dir), str(tmp_path / "it's loaded"))

    for _ in range(2):
        summary_df = transfer.load_landing_folder(workspace, database="loaded")[
            "loaded_tables"
        ]
    expected_formats = {
        "daily_sales": "csv",
        "products": "csv",
        "purchase_orders": "parquet",
    }
    assert (
        dict(values(summary_df, "table_name", "source_format"))
        == dict.fromkeys(DATASET_TABLES, "missing") | expected_formats
    )
    assert "warehouses" in caplog.text
    for name in expected_formats:
        assert spark.table(f"loaded.{name}").schema == source_tables.read(name).schema
        assert collect_rows(spark.table(f"loaded.{name}")) == collect_rows(
            source_tables.read(name)
        )
        assert workspace.outputs.read(name).count() == source_tables.read(name).count()


def test_malformed_lines_are_quarantined_with_raw_text_and_overwritten_on_rerun(
    spark, tmp_path
):
    lines = [
        {"line_id": 1, "line_text": "2025-01-01,P1,W1,2,1.50,1,"},
        {"line_id": 2, "line_text": "cut,off"},
    ]
    workspace = Workspace(
        spark,
        data_folder(tmp_path / "in", sales_csv_lines=lines),
        str(tmp_path / "out"),
    )
    for _ in range(2):
        outputs = transfer.ingest_sales(workspace)
    assert values(outputs["accepted_sales"], "revenue", "profit") == [(3, 1)]
    assert values(outputs["quarantined_lines"], "file_name", "line_text", "status") == [
        ("sales.csv", "cut,off", "bad_shape")
    ]


def test_incremental_corrections_match_batch_upsert_and_are_idempotent(
    spark, odd_dir, tmp_path
):
    sales, lines = (
        pq.read_table(f"{odd_dir}/{name}.parquet")
        for name in ("daily_sales", "sales_csv_lines")
    )
    for step, file_name in enumerate(["b.csv", "A.csv", "a.csv", "b.csv"]):
        input_dir = tmp_path / f"delivery-{step}"
        append_parquet_file(input_dir, "daily_sales", sales)
        append_parquet_file(
            input_dir,
            "sales_csv_lines",
            lines.filter(pc.field("file_name") == file_name),
        )
        totals_df = transfer.correct_sales(
            Workspace(spark, str(input_dir), str(tmp_path / "out"))
        )["sales_totals"]
    assert_matches_sql(totals_df, SALES_CORRECTIONS_UPSERT_SQL, odd_dir)


def test_reports_use_saved_baseline_metrics(spark, workspace, tmp_path):
    with pytest.raises(FileNotFoundError):
        reporting.price_opportunities(workspace)
    other_input_dir = data_folder(
        tmp_path / "other", purchase_orders=[{"total_cost": 123.45}]
    )
    reporting.record_metrics(workspace)
    reporting.record_metrics(Workspace(spark, other_input_dir, workspace.output_dir))
    metrics = document(workspace, "baseline_metrics")
    assert (metrics["total_procurement"], metrics["stockout_rate_pct"]) == (
        123.45,
        None,
    )

    reporting.price_opportunities(workspace)
    report = document(workspace, "opportunity_report")
    assert [scenario["scenario"] for scenario in report["scenarios"]] == list(SCENARIOS)
    assert report["pct_of_procurement"] == pytest.approx(
        100 * report["total_opportunity"] / 123.45
    )

    exploration_reports = reporting.explore(workspace)
    assert document(workspace, "key_findings")["total_procurement"] == 123.45
    assert not [name for name, df in exploration_reports.items() if df.isEmpty()]


def test_validation_reports_unreliable_suppliers(spark, tmp_path):
    data_dir = data_folder(
        tmp_path, suppliers=[{}], purchase_orders=[{"on_time": False}]
    )
    reports = reporting.validate(Workspace(spark, data_dir, data_dir))
    assert values(reports["unreliable_suppliers"], "supplier_id", "on_time_rate") == [
        ("S1", 0)
    ]
    assert "supplier_reliability" in reports["validation_report"].first().issues
