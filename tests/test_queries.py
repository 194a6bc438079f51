"""Test named queries against their reference SQL and check their physical plans."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from shelfline.jobs import reporting, workspace
from shelfline.operators import ranking, tallies
from shelfline.plans import get_named_queries, get_reference_sql
from shelfline.sources.files import write_report
from shelfline.sources.schemas import FACT_TABLES
from shelfline.sources.storage import materialized
from tests.comparison import CLUSTER_LIKE_CONF, assert_matches_sql

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def compare(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    plan = get_physical_plan(result_df)
    # supplier_alternatives intentionally cross joins each order with every other supplier.
    forbidden_joins = (
        ()
        if name == "supplier_alternatives"
        else ("CartesianProduct", "NestedLoopJoin")
    )
    assert not [node for node in (*forbidden_joins, "BatchEvalPython") if node in plan]
    assert_matches_sql(result_df, get_reference_sql(QUERIES[name]), data_dir)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def comparisons(request, spark):
    """Compare the selected queries with their reference SQL on one dataset and return futures by query name.

    Comparisons run concurrently because query planning dominates the runtime.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    session = spark.newSession()
    if request.param == "odd":
        for key, value in CLUSTER_LIKE_CONF.items():
            session.conf.set(key, value)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(compare, session, name, data_dir)
            for name in QUERIES_WITH_SQL
            if name in selected
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_without_nested_loops_or_row_udfs(
    comparisons, name
):
    comparisons[name].result()


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_accept_empty_tables(spark, empty_dir, name):
    expected_row_count = 1 if name == "approx_assortment_counts" else 0
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_row_count


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("demand_spike", "GreaterThanOrEqual(sale_date,2023-11-10)", "warehouse_id"),
        ("disruption_loss", "EqualTo(stockout,1)", "units_on_hand"),
        ("sales_period_extract", "EqualTo(category,Laptops)", "customer_type"),
        ("sql_period_report", "LessThanOrEqual(sale_date,2024-12-31)", "profit"),
        ("reorder_signals", "EqualTo(units_on_order,0)", "stockout"),
        (
            "policy_comparison",
            "GreaterThanOrEqual(sale_date,2023-01-01)",
            "product_name",
        ),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, sample_dir, configure, name, pushed, unread
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert pushed in plan
    assert unread not in plan


def test_summary_and_checks_share_scans(spark, sample_dir, configure, monkeypatch):
    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialized(df)

    plans = []
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    monkeypatch.setattr(tallies, "materialized", materialize_spy)
    summary_plan = get_physical_plan(QUERIES["dataset_summary"](spark, sample_dir))
    assert [
        "".join([summary_plan, *plans]).count(f"{name}.parquet") for name in FACT_TABLES
    ] == [2, 1, 2]


@pytest.mark.parametrize(
    ("name", "step"),
    [("late_delivery_losses", "Window"), ("delayed_backtest", "MapInArrow")],
)
def test_both_scenarios_are_computed_in_single_pass(
    spark, sample_dir, configure, name, step
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert (plan.count("daily_sales.parquet"), plan.count(f"{step} ")) == (1, 1)


@pytest.mark.parametrize("name", ["event_impact", "event_tagged_revenue"])
def test_events_join_materialized_daily_series_instead_of_raw_sales(
    spark, sample_dir, configure, name
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    assert "daily_sales.parquet" not in get_physical_plan(
        QUERIES[name](spark, sample_dir)
    )


def test_explore_ranks_products_from_shared_aggregates(
    spark, odd_dir, tmp_path, configure, monkeypatch
):
    def write_spy(write, df, *args):
        plans.append(get_physical_plan(df))
        return write(df, *args)

    plans = []
    job_workspace = workspace.Workspace(spark, odd_dir, str(tmp_path))
    reporting.record_metrics(job_workspace, top=0)
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    monkeypatch.setattr(workspace, "write_report", partial(write_spy, write_report))
    monkeypatch.setattr(ranking, "materialized", partial(write_spy, materialized))
    reports = reporting.explore(job_workspace)
    assert ["".join(plans).count(f"{name}.parquet") for name in FACT_TABLES] == [
        3,
        2,
        2,
    ]
    for name in ("category_revenue", "product_performance", "stockouts_by_product"):
        assert_matches_sql(reports[name], get_reference_sql(QUERIES[name]), odd_dir)
