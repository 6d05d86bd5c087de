"""Physical plans stay JVM-side, partitioned and pushed down."""

from __future__ import annotations

import contextlib
import io

import pytest
from tables import data_dir

from salesmart.operators import marts, quality, staging
from salesmart.plans import jobs

REPORTS = [
    "top_products", "top_region_growth", "avg_target_achievement", "top_return_rate",
    "rolling_category_revenue", "region_monthly_revenue", "category_yoy_growth",
    "salesperson_mom_growth", "distributor_rolling_revenue", "target_gap_report",
    "product_return_rates", "payment_method_mix", "monthly_salesperson_rank",
    "inactive_entity_sales", "top_products_per_category", "target_vs_actual_reconciliation",
    "discount_depth_by_category", "ytd_target_tracking", "dormant_distributors",
    "check_unique", "check_accepted_values", "check_relationships",
    "duplicate_transaction_report", "orphan_reference_report", "profit_consistency_check",
    "revenue_reconciliation", "late_arrival_report", "feed_batch_dedup",
    "approx_distinct_transactions", "approx_order_value_quantiles", "approx_top_products",
    "salesperson_revenue_forecast", "distributor_onboarding_cohorts", "salesperson_territory_mix",
    "product_price_realisation", "distributor_churn_report", "delivery_status_backlog",
    "payment_terms_exposure",
]
WINDOWED = [
    "rolling_category_revenue", "salesperson_mom_growth", "distributor_rolling_revenue",
    "payment_method_mix", "monthly_salesperson_rank", "top_products_per_category",
    "ytd_target_tracking", "distributor_churn_report", "payment_terms_exposure",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def plans(spark):
    folder = data_dir("sf0.001")
    return {name: plan_of(getattr(jobs, name)(spark, folder)) for name in REPORTS}


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_cartesian(plans, name):
    plan = plans[name]
    for banned in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{name}: {banned}"


@pytest.mark.parametrize("name", WINDOWED)
def test_windows_are_partitioned(plans, name):
    assert "SinglePartition" not in plans[name]


def test_staging_filters_reach_the_scan(plans):
    plan = plans["top_products"]
    scan = plan[plan.index("Scan parquet"):]
    assert "PushedFilters: [IsNotNull(quantity)" in scan or "IsNotNull(transaction_id)" in scan
    assert "GreaterThan(quantity,0)" in plan
    read_schema = [l for l in plan.splitlines() if l.startswith("ReadSchema") and "transaction_id" in l][0]
    assert "notes" not in read_schema and "payment_method" not in read_schema


def fact_scans(plan: str) -> int:
    """How often a plan reads the sales fact."""
    return sum(1 for line in plan.splitlines() if line.startswith("Location") and "raw_transactions.parquet" in line)


def test_quality_report_reads_the_fact_twice(spark):
    i = jobs.Inputs(spark, data_dir("sf0.001"))
    tables = {name: i.staged(name) for name in staging.MODELS}
    tables["distributor_summary_mart"] = marts.distributor_revenue(i.tx, i.distributors)
    assert fact_scans(plan_of(quality.quality_report(tables))) == 2
    assert fact_scans(plan_of(quality.quality_report(tables, ["stg_transactions"]))) == 1


def test_ids_are_counted_before_references_are_looked_up(spark):
    sale = {"transaction_id": "T1", "product_id": "P1", "distributor_id": "D1", "salesperson_id": "S1"}
    sale |= {"revenue_ngn": 1.0, "transaction_status": "Completed", "is_returned": False}
    tables = {
        "stg_transactions": spark.createDataFrame([sale]),
        "stg_products": spark.createDataFrame([{"product_id": "P1"}]),
        "stg_salespersons": spark.createDataFrame([{"salesperson_id": "S2"}]),
    }
    report = quality.quality_report(tables, ["stg_transactions"])
    assert [(r.column_name, r.failures) for r in report.collect() if r.check_name == "relationships"] == [
        ("product_id", 0),
        ("salesperson_id", 1),
    ]
    plan = report._jdf.queryExecution().optimizedPlan().toString().splitlines()
    lookup = next(n for n, line in enumerate(plan) if "Join LeftOuter" in line and "parent" in line)
    # All ids of a table without such a reference are one row by then.
    assert "Aggregate [" in plan[lookup + 1] and "AS unique" in plan[lookup + 1]


@pytest.mark.parametrize(
    ("name", "first", "end"),
    [
        ("top_products", "2025-01-01", "2026-01-01"),
        ("top_region_growth", "2025-07-01", "2025-10-01"),
        ("top_products_per_category", "2025-01-01", "2026-01-01"),
        ("category_yoy_growth", "2024-01-01", "2026-01-01"),
    ],
)
def test_the_period_bounds_the_scan(plans, name, first, end):
    filters = [line for line in plans[name].splitlines() if line.startswith("PushedFilters") and "quantity" in line]
    assert filters
    for line in filters:
        assert f"GreaterThanOrEqual(transaction_date,{first}T00:00)" in line
        assert f"LessThan(transaction_date,{end}T00:00)" in line
