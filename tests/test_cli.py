import pytest

from shelfline.cli import JOBS, main
from tests.builders import values


@pytest.mark.parametrize(
    "command", [[], ["query"], ["sql"], *[[name] for name in JOBS]], ids=" ".join
)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        main([*command, "--help"])
    assert exc_info.value.code == 0
    assert "usage: shelfline" in capsys.readouterr().out


def test_job_applies_cli_options(spark, sample_dir, tmp_path, capsys):
    main(
        [
            "backtest-stock",
            "--input",
            sample_dir,
            "--output",
            str(tmp_path),
            "--period",
            "2024-02-01..2024-02-03",
        ]
    )
    assert "top_stockout_products" in capsys.readouterr().out
    snapshots_df = spark.read.parquet(str(tmp_path / "inventory_snapshots.parquet"))
    assert {
        snapshot_date.day for snapshot_date in values(snapshots_df, "snapshot_date")
    } == {1, 2, 3}


def test_named_query_saves_result_as_parquet(spark, sample_dir, tmp_path):
    main(
        [
            "query",
            "top_products",
            "--input",
            sample_dir,
            "--save",
            str(tmp_path / "top"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "top")), "place") == [1, 2, 3, 4, 5]


def test_period_option_is_applied_to_ledger_and_rejected_by_other_queries(
    spark, sample_dir, tmp_path, capsys
):
    options = ["--input", sample_dir, "--period", "2025-02-01..2025-02-02"]
    main(["query", "stock_ledger", *options, "--save", str(tmp_path / "ledger")])
    ledger_dates = set(
        values(spark.read.parquet(str(tmp_path / "ledger")), "ledger_date")
    )
    assert sorted(map(str, ledger_dates)) == ["2025-02-01", "2025-02-02"]
    with pytest.raises(SystemExit):
        main(["query", "top_products", *options])
    assert "takes no period" in capsys.readouterr().err


def test_sql_binds_parameters_and_sorts(spark, sample_dir, capsys):
    statement = "SELECT sale_date FROM daily_sales WHERE sale_date <= :until"
    latest_row_options = ["--sort", "sale_date", "--descending", "--show", "1"]
    main(
        [
            "sql",
            statement,
            "--input",
            sample_dir,
            "--param",
            "until=2024-10-01",
            *latest_row_options,
        ]
    )
    assert "2024-10-01" in capsys.readouterr().out
