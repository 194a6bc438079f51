"""Tests that sketches and hash-based assignments match exact results within their error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, lit, when

from shelfline import Tables
from shelfline.operators import catalog, sales, sketches
from shelfline.plans import estimates
from shelfline.plans.catalog import supplier_assignment
from shelfline.plans.sales import weighted_segments
from tests.builders import BASE_DATE, values
from tests.comparison import assert_matches_sql, connect_duckdb


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.01")


def test_assortment_counts_are_exact_below_sketch_capacity(spark, data_dir):
    exact_counts_sql = """
        SELECT ['month_customer', 'month', 'customer', 'all'][1 + grouping(sale_month, customer_type)] AS scope,
               sale_month, customer_type, count(*) AS sales_rows, count(DISTINCT product_id) AS approx_products,
               count(DISTINCT (product_id, warehouse_id)) AS approx_positions
        FROM (SELECT *, date_trunc('month', sale_date)::DATE AS sale_month FROM daily_sales)
        GROUP BY CUBE (sale_month, customer_type)
    """
    assert_matches_sql(
        estimates.approx_assortment_counts(spark, data_dir), exact_counts_sql, data_dir
    )


def test_saturated_sketches_stay_within_tolerance_and_ignore_duplicates(spark):
    sales_df = spark.range(200_000).select(
        lit(BASE_DATE).alias("sale_date"),
        lit("Shop").alias("customer_type"),
        (col("id") % 50_000).cast("string").alias("product_id"),
        expr("string(id div 50000)").alias("warehouse_id"),
    )
    without_duplicates, with_duplicates = (
        values(
            sketches.approx_assortment_counts(df),
            "scope",
            "approx_products",
            "approx_positions",
        )
        for df in (sales_df, sales_df.union(sales_df).repartition(3))
    )
    assert without_duplicates == with_duplicates
    assert all(
        counts == pytest.approx([50_000, 200_000], rel=0.05)
        for _, *counts in without_duplicates
    )


@pytest.mark.parametrize(
    ("query", "quantiles", "observations"),
    [
        (
            estimates.approx_lead_time_quantiles,
            [0.5, 0.9, 0.99],
            "SELECT supplier_id, lead_time_actual FROM (SELECT DISTINCT * FROM purchase_orders)",
        ),
        (
            estimates.approx_demand_quantiles,
            [0.5, 0.95, 0.99],
            "SELECT product_id, sum(units_sold) FROM daily_sales GROUP BY product_id, warehouse_id, sale_date",
        ),
    ],
    ids=["lead_time", "demand"],
)
def test_quantiles_are_observed_values_within_rank_error(
    spark, data_dir, query, quantiles, observations
):
    grouped_sql = f"SELECT k, list(v) FROM ({observations}) t(k, v) WHERE v IS NOT NULL GROUP BY k"
    observed = dict(connect_duckdb(data_dir).execute(grouped_sql).fetchall())
    result = query(spark, data_dir).collect()
    assert sorted(row[0] for row in result) == sorted(observed)
    for key, count, *approx_quantiles in result:
        sample = np.array(observed[key])
        assert count == len(sample)
        for quantile, estimate in zip(quantiles, approx_quantiles, strict=True):
            assert estimate in sample
            assert (
                (sample < estimate).mean() - 0.005
                <= quantile
                <= (sample <= estimate).mean() + 0.005
            )


def test_frequent_stockouts_are_detected_when_long_tail_overflows_sketch(spark):
    num_rows = 400_000
    heavy_hitters = {"huge": 100_000, "just frequent": 400, "just rare": 199}
    product_id, offset = col("id").cast("string"), 0
    for name, count in heavy_hitters.items():
        product_id = when(
            col("id").between(offset, offset + count - 1), name
        ).otherwise(product_id)
        offset += count
    columns = {
        "product_id": product_id,
        "snapshot_date": date_add(lit(BASE_DATE), F.hash("id") % 10),
    }
    snapshots_df = (
        spark.range(num_rows).withColumns(columns | {"stockout": lit(1)}).repartition(3)
    )
    approx_counts = dict(sketches.approx_frequent_stockouts(snapshots_df).collect())
    assert approx_counts == pytest.approx(
        {"huge": 100_000, "just frequent": 400}, abs=0.0005 * num_rows
    )


def test_frequent_stockouts_match_exact_counts_within_error_bound(spark, data_dir):
    counts_sql = "SELECT product_id, count(*) FROM inventory_snapshots WHERE stockout = 1 GROUP BY 1"
    exact_counts = dict(connect_duckdb(data_dir).execute(counts_sql).fetchall())
    total = sum(exact_counts.values())
    approx_counts = dict(estimates.approx_frequent_stockouts(spark, data_dir).collect())
    assert {
        key for key in exact_counts if exact_counts[key] >= 0.001 * total
    } <= approx_counts.keys()
    assert all(
        exact_counts[key] >= 0.0005 * total >= abs(estimate - exact_counts[key])
        for key, estimate in approx_counts.items()
    )


def test_supplier_assignments_match_quotas(spark, data_dir):
    assigned_df = supplier_assignment(spark, data_dir)
    rules_sql = """
        SELECT draft_id, CASE WHEN category IN ('Laptops', 'Tablets', 'Monitors')
                                  THEN if(tier = 'Premium', 'premium_device', 'device')
                              WHEN category IN ('USB-C-Cables', 'Mice', 'Keyboards') THEN 'accessory'
                              ELSE 'other' END AS sourcing_rule
        FROM catalog_drafts
    """
    assert_matches_sql(assigned_df.drop("supplier_id"), rules_sql, data_dir)
    for rule in catalog.SOURCING_RULES:
        supplier_ids = values(
            assigned_df.where(col("sourcing_rule") == rule.name), "supplier_id"
        )
        assert set(supplier_ids) == set(rule.quotas)
        for supplier, quota in rule.quotas.items():
            assert (
                abs(supplier_ids.count(supplier) - quota * len(supplier_ids))
                <= 2.5 * math.sqrt(len(supplier_ids)) + 1
            )


def test_segment_shares_hold_overall_and_per_date_product_and_warehouse(
    spark, data_dir
):
    segments_df = weighted_segments(spark, data_dir)
    revenue_sql = "SELECT sale_date, product_id, warehouse_id, sum(revenue) AS revenue FROM daily_sales GROUP BY ALL"
    assert_matches_sql(segments_df.drop("segment"), revenue_sql, data_dir)
    segments_pdf = segments_df.toPandas().assign(everything=0)
    for key in ("everything", *sales.SALES_KEY):
        for segment, share in sales.CUSTOMER_MIX.items():
            groups = (segments_pdf["segment"] == segment).groupby(segments_pdf[key])
            assert (
                (groups.sum() - share * groups.size()).abs()
                <= 3 * np.sqrt(groups.size()) + 1
            ).all()


def test_assignments_do_not_depend_on_other_rows(spark, odd_dir):
    drafts_df = Tables(spark, odd_dir).drafts
    subset_df = drafts_df.where("draft_id > 5000").repartition(3)
    subset_rows, all_rows = (
        values(catalog.assign_suppliers(df), "draft_id", "supplier_id")
        for df in (subset_df, drafts_df)
    )
    assert subset_rows and set(subset_rows) <= set(all_rows)
