"""Test the trained models for correct output rows, holdout performance and absence of data leakage."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfline import Period, Tables
from shelfline.jobs import learning
from shelfline.jobs.workspace import Workspace
from shelfline.models import forecast as forecasting
from shelfline.models import seasonal_indexes
from shelfline.models.forecast import forecast_accuracy, forecast_demand, with_actuals
from shelfline.models.late_delivery import late_delivery_risk
from shelfline.models.logistic import fit_logistic, evaluate_risk_scores
from shelfline.models.stockout import stockout_risk
from shelfline.plans import models
from tests.builders import day, values
from tests.comparison import assert_matches_sql, connect_duckdb


@pytest.fixture
def large_workspace(spark, data_root, tmp_path):
    return Workspace(spark, str(data_root / "sf0.1"), str(tmp_path))


def assert_same_scores(expected_df, actual_df, *columns: str) -> None:
    """Assert that scores vary and approximately match by key. The last column is the score; the rest form the key."""
    expected, actual = (
        {row[:-1]: row[-1] for row in values(df, *columns)}
        for df in (expected_df, actual_df)
    )
    assert len(set(expected.values())) > 1
    assert actual == pytest.approx(expected, rel=1e-6)


def test_seasonal_indexes_reproduce_month_and_weekday_totals(spark, odd_dir):
    fitted = models.seasonal_index_fit(spark, odd_dir).toPandas().sort_values("slot")
    sales = (
        connect_duckdb(odd_dir)
        .execute(
            "FROM daily_sales WHERE units_sold > 0 AND year(sale_date) IN (2023, 2024)"
        )
        .df()
    )
    days = pd.date_range("2023-01-01", "2024-12-31")
    assert set(fitted["product_id"]) == set(sales["product_id"])
    for product_id, rows in fitted.groupby("product_id"):
        level, months, weekdays = (
            rows[rows["factor"] == factor] for factor in ("level", "month", "weekday")
        )
        assert [list(part["slot"]) for part in (level, months, weekdays)] == [
            [0],
            [*range(1, 13)],
            [*range(1, 8)],
        ]
        level, months, weekdays = (
            part["estimate"].to_numpy() for part in (level, months, weekdays)
        )
        assert [months.mean(), weekdays.mean()] == pytest.approx([1, 1])
        actual = (
            sales[sales["product_id"] == product_id]
            .groupby("sale_date")["units_sold"]
            .sum()
        )
        residuals = (
            actual.reindex(days, fill_value=0)
            - level * months[days.month - 1] * weekdays[days.weekday]
        )
        assert np.allclose(residuals.groupby(days.month).sum(), 0) and np.allclose(
            residuals.groupby(days.weekday).sum(), 0
        )


def test_forecast_rows_match_sql_on_edge_case_data(spark, odd_dir):
    forecast_df = models.demand_forecast(spark, odd_dir)
    expected_sql = """
        SELECT product_id, forecast_date,
               coalesce(sum(units_sold) FILTER (sale_date = forecast_date), 0) AS actual_units,
               coalesce(sum(units_sold) FILTER (DATE '2024-12-01' - sale_date BETWEEN 0 AND 27), 0) / 28 AS naive_units
        FROM daily_sales SEMI JOIN products USING (product_id),
             (SELECT DATE '2024-12-02' + range::INT AS forecast_date FROM range(30))
        GROUP BY 1, 2 HAVING min(sale_date) <= DATE '2024-12-01'
    """
    assert_matches_sql(
        forecast_df.drop("forecast_units", "forecast_std"), expected_sql, odd_dir
    )
    estimates = np.array(
        values(forecast_df, "forecast_units", "forecast_std"), dtype=float
    )
    assert np.isfinite(estimates).all() and (estimates >= 0).all()


def test_forecast_learns_weekly_seasonality_and_applies_scheduled_event(table):
    weekly_pattern = [20, 100, 100, 100, 100, 100, 20]
    sales_df = table(
        "daily_sales",
        *[
            {"sale_date": day(n), "units_sold": weekly_pattern[n % 7]}
            for n in range(70)
        ],
    )
    events_df = table(
        "external_events", {"start_date": day(72), "duration_days": 0, "multiplier": 3}
    )
    forecast_df = forecast_demand(
        sales_df, table("products", {}), events_df, day(69), days=7
    )
    daily_units = [
        units for _, units in values(forecast_df, "forecast_date", "forecast_units")
    ]
    assert daily_units == pytest.approx([20, 100, 300, 100, 100, 100, 20], rel=0.15)


def test_forecast_outperforms_naive_baseline(large_workspace):
    accuracy = learning.forecast_demand(large_workspace)["forecast_accuracy"].first()
    assert accuracy.error_ratio <= 0.85
    assert 90 <= accuracy.within_two_std_pct <= 99


def test_forecast_ignores_sales_after_cutoff(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    cutoff = date(2024, 12, 1)
    forecast_dfs = [
        forecast_demand(sales_df, tables.products, tables.events, cutoff)
        for sales_df in (tables.sales, tables.sales.where(col("sale_date") <= cutoff))
    ]
    assert_same_scores(*forecast_dfs, "product_id", "forecast_date", "forecast_units")


def test_stockout_risk_rows_match_sql_on_edge_case_data(spark, odd_dir):
    risk_df = models.stockout_risk(spark, odd_dir)
    expected_sql = """
        SELECT DISTINCT snapshot_date, product_id, warehouse_id, EXISTS (
            FROM inventory_snapshots later
            WHERE later.product_id = s.product_id AND later.warehouse_id = s.warehouse_id AND later.stockout = 1
              AND later.snapshot_date - s.snapshot_date BETWEEN 1 AND 7) AS ran_out
        FROM inventory_snapshots s
        WHERE units_on_hand > 0 AND isodow(snapshot_date) = 1
          AND snapshot_date BETWEEN DATE '2024-10-07' AND DATE '2024-12-23'
    """
    assert_matches_sql(risk_df.drop("risk"), expected_sql, odd_dir)
    assert all(0 <= risk <= 1 for risk in values(risk_df, "risk"))


def test_stockout_risk_meets_auc_and_calibration_thresholds(large_workspace):
    metrics = learning.score_stockout_risk(large_workspace)[
        "stockout_risk_quality"
    ].first()
    assert metrics.roc_auc >= 0.88
    assert 0.5 <= metrics.mean_risk / metrics.true_share <= 2


def test_stockout_risk_ignores_data_after_scoring_date(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    scoring_date = date(2024, 10, 7)
    risk_dfs = [
        stockout_risk(
            tables.snapshots.where(col("snapshot_date") <= as_of_date),
            tables.sales.where(col("sale_date") <= as_of_date),
            tables.products,
            tables.suppliers,
            date(2024, 10, 1),
            scoring_date,
        )
        for as_of_date in (date(2030, 1, 1), scoring_date)
    ]
    assert_same_scores(*risk_dfs, "product_id", "warehouse_id", "risk")


def test_late_risk_rows_match_sql_on_edge_case_data(spark, odd_dir):
    risk_df = models.late_delivery_risk(spark, odd_dir)
    expected_sql = "SELECT DISTINCT order_id, NOT on_time AS was_late FROM purchase_orders WHERE order_date >= '2024-07-01'"
    assert_matches_sql(risk_df.drop("late_risk"), expected_sql, odd_dir)
    assert all(0 <= risk <= 1 for risk in values(risk_df, "late_risk"))


def test_late_risk_meets_auc_and_calibration_thresholds(large_workspace):
    metrics = learning.score_late_deliveries(large_workspace)[
        "late_delivery_risk_quality"
    ].first()
    assert metrics.roc_auc >= 0.66
    assert abs(metrics.mean_risk - metrics.true_share) <= 0.05


def test_late_risk_ignores_deliveries_on_or_after_cutoff(spark, data_root):
    tables = Tables(spark, str(data_root / "sf0.01"))
    cutoff = date(2024, 7, 1)
    flipped_label = when(col("arrival_date") < cutoff, col("on_time")).otherwise(
        ~col("on_time")
    )
    risk_dfs = [
        late_delivery_risk(orders_df, tables.suppliers, tables.products, cutoff)
        for orders_df in (
            tables.orders,
            tables.orders.withColumn("on_time", flipped_label),
        )
    ]
    assert_same_scores(*risk_dfs, "order_id", "late_risk")


def test_single_class_model_predicts_smoothed_base_rate(spark):
    train_df = spark.range(98).withColumn("happened", lit(False))
    features = {"size": col("id")}
    probability = fit_logistic(train_df, "happened", features).probability(features)
    assert train_df.select(probability).first()[0] == pytest.approx(0.01)
    assert (
        evaluate_risk_scores(
            train_df.withColumn("risk", probability), "happened", "risk"
        )
        .first()
        .constant_risk
    )


def test_three_positive_examples_are_enough_to_rank_rows(spark):
    train_df = spark.range(1_000).withColumn("happened", col("id") >= 997)
    features = {"size": col("id")}
    scored_df = train_df.withColumn(
        "risk", fit_logistic(train_df, "happened", features).probability(features)
    )
    assert evaluate_risk_scores(scored_df, "happened", "risk").first().roc_auc > 0.95


def test_fit_raises_on_non_convergence(spark, sample_dir, monkeypatch):
    for module, query in [
        (forecasting, models.demand_forecast),
        (seasonal_indexes, models.seasonal_index_fit),
    ]:
        monkeypatch.setattr(module, "_MAX_STEPS", 1)
        with pytest.raises(Exception, match="did not converge"):
            query(spark, sample_dir).collect()


def test_forecast_is_robust_to_old_outlier_sale_dates(spark, data_root):
    tables = Tables(spark, str(data_root / "sf0.01"))
    cutoff = date(2024, 12, 1)
    product_ids_df = (
        tables.products.groupBy("category")
        .agg(F.min("product_id").alias("product_id"))
        .drop("category")
    )
    outliers_df = product_ids_df.withColumns(
        {"sale_date": lit(date(2014, 1, 2)), "units_sold": lit(1)}
    )
    sales_df = tables.sales.unionByName(outliers_df, allowMissingColumns=True)
    forecast_df = forecast_demand(sales_df, tables.products, tables.events, cutoff)
    assert (
        forecast_accuracy(with_actuals(forecast_df, sales_df, Period.after(cutoff, 30)))
        .first()
        .error_ratio
        < 0.7
    )


def test_roc_auc_equals_fraction_of_concordant_pairs(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice([None, rng.random() < risk]), risk)
        for risk in rng.choices([0.0, 0.1, 0.5, 0.6, 1.0], k=400)
    ]
    positives, negatives = (
        [risk for outcome, risk in rows if outcome is label] for label in (True, False)
    )
    expected_auc = np.mean(
        [(pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives]
    )
    metrics = evaluate_risk_scores(
        spark.createDataFrame(rows, "outcome boolean, risk double"), "outcome", "risk"
    ).first()
    assert (metrics.scored_rows, metrics.roc_auc) == (
        len(positives + negatives),
        pytest.approx(expected_auc),
    )
