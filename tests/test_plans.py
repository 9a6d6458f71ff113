"""Physical-plan checks: the shapes that would not survive a large cluster."""

from __future__ import annotations

import inspect

import pytest

from profitmart import jobs

# Jobs that write files or run streams are checked through their operators elsewhere.
WRITING = {
    "enrich_sales", "publish_star", "full_refresh", "incremental_fact_refresh", "ingest_all_counts",
    "csv_file_validation", "ingest_sales_csv", "ingest_purchases_csv", "ingest_price_catalog_csv",
    "csv_to_star", "ranking_report", "audit_orphans", "ingest_opening_stock_csv", "ingest_closing_stock_csv", "ingest_invoices_csv", "store_assortment_clusters",
    "product_history", "star_scope_layout",
}
# Arrow-batched Python is allowed only over one row per product.
PYTHON_PER_PRODUCT = {"product_demand_levels"}
# Single-partition steps allowed only over small bounded inputs: top-n rows,
# the store list, the product catalog, the twelve months of a calendar.
BOUNDED_SINGLE_PARTITION = {
    "top_products_by_profit", "top_products_by_margin", "top_vendors_by_profit", "top_vendors_by_margin",
    "top_products_by_profit_scoped", "ranking_report", "store_options", "abc_product_classes",
    "approx_top_products_by_lines", "summary_metrics", "summary_metrics_scoped", "audit_star",
    "purchase_line_exceptions", "audit_orphans", "fact_totals",
}

NAMES = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    and name not in WRITING and not name.startswith("stream_") and name != "star_of"
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name in PYTHON_PER_PRODUCT:
        assert plan.index("ArrowEvalPython") < plan.index("collect_list")  # above the aggregate
    else:
        assert "ArrowEvalPython" not in plan
    if name not in BOUNDED_SINGLE_PARTITION:
        assert "SinglePartition" not in plan, plan


def test_scoped_scan_pushes_filters(spark, small_dir):
    import datetime as dt

    df = jobs.top_products_by_profit_scoped(spark, small_dir, stores=(1, 2), dates=(dt.date(2016, 3, 1), dt.date(2016, 3, 31)))
    text = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    sales_scan = [line for line in text.splitlines() if line.startswith("PushedFilters") and "SalesDate" in line]
    assert sales_scan, text
    assert "GreaterThanOrEqual(SalesDate,2016-03-01)" in sales_scan[0]
    assert "LessThanOrEqual(SalesDate,2016-03-31)" in sales_scan[0]
    assert "In(Store, [1,2])" in sales_scan[0]


@pytest.mark.parametrize("name", ["audit_orphans", "ranking_report"])
def test_reports_over_one_pass_do_not_scan_the_lines_again(spark, small_dir, name):
    """With broadcasts off, as at scale: what is read after the one aggregate is its checkpoint and the dimensions."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(getattr(jobs, name)(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SalesQuantity" not in plan and "ExistingRDD" in plan


def test_no_plan_over_sale_lines_sorts_to_aggregate_vendors(spark, small_dir):
    plan = _plan(jobs.dim_vendor(spark, small_dir))
    lines = plan.splitlines()
    lowest = max(i for i, line in enumerate(lines) if "Aggregate" in line)
    assert "HashAggregate" in lines[lowest]
