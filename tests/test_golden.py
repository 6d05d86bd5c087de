"""A small hand-worked data set whose every result is known in advance.

Run date 2025-12-31, reporting year 2025, quarter 3. The rows are made up
for the test; each one exercises a rule (boundary days, a repeated row, a
NULL id, a negative return, orphans, a gap month, a case variant).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.operators import marts, quality, reports, staging
from salesmart.sources.raw import RAW_SCHEMAS

AS_OF = dt.date(2025, 12, 31)
D = dt.datetime


def _products(rows=None):
    rows = rows or [
        ("p1", "Cola", "Beverages", 100.0, 60.0, 6, True),
        ("p2", "Chips", "Snacks", 50.0, 30.0, 12, True),
        ("p3", None, None, 10.0, 5.0, 1, True),
        ("p4", "Milk", "Dairy", -1.0, 5.0, 1, True),
    ]
    return rows


def _distributors(rows=None):
    return rows or [
        ("d1", "Alpha", "Lagos", "Ikeja", "Kiosk", dt.date(2020, 1, 1), True),
        ("d2", "Beta", "Abuja", "Wuse", "Kiosk", dt.date(2020, 1, 1), True),
        ("d3", "Gamma", "Lagos", "Yaba", "Kiosk", dt.date(2026, 1, 1), True),
        ("d4", None, None, None, None, dt.date(2025, 12, 31), True),
    ]


SALESPERSONS = [
    ("s1", "Ada", "Lagos", "A", dt.date(2020, 1, 1), 1000.0),
    ("s2", "Bayo", "Abuja", "B", dt.date(2020, 1, 1), 1000.0),
    ("s3", "Chi", "Lagos", "A", None, 1000.0),
]

TARGETS = [
    ("r1", "s1", 2025, 7, "Lagos", 1000.0, 800.0, None),
    ("r2", "s1", 2025, 8, "Lagos", 1000.0, 1200.0, 110.0),
    ("r3", "s2", 2025, 7, "Abuja", 500.0, 250.0, None),
    ("r4", "s2", 2025, 9, "Abuja", 0.0, 100.0, None),
    ("r5", "s2", 2025, 10, "Abuja", 500.0, 0.0, None),
]


def _tx(tid, day, product, distributor, person, qty, revenue, profit, status):
    return (tid, product, distributor, person, day, qty, 100.0, 0.0, 0.0,
            revenue, revenue - profit, profit, "Cash", "Delivered", status, None)


TRANSACTIONS = [
    _tx("t1", D(2025, 6, 15), "p1", "d1", "s1", 1, 100.0, 40.0, "Completed"),
    _tx("t2", D(2025, 7, 10), "p1", "d1", "s1", 10, 1000.0, 400.0, "Completed"),
    _tx("t3", D(2025, 8, 10), "p1", "d1", "s1", 15, 1500.0, 600.0, "Returned"),
    _tx("t4", D(2025, 9, 10), "p1", "d1", "s1", 12, 1200.0, 480.0, "Pending"),
    _tx("t5", D(2025, 7, 20), "p2", "d2", "s2", 4, 200.0, 80.0, "RETURNED"),
    _tx("t5", D(2025, 7, 20), "p2", "d2", "s2", 4, 200.0, 80.0, "RETURNED"),
    _tx("t6", D(2025, 9, 20), "p2", "d2", "s2", 10, 500.0, 200.0, "Completed"),
    _tx("t7", D(2025, 9, 21), "p4", None, "s3", 1, 0.0, 0.0, None),
    _tx("t8", D(2025, 9, 22), "p1", "d1", "s1", 0, 100.0, 40.0, "Completed"),
    _tx("t9", D(2026, 1, 1), "p1", "d1", "s1", 1, 100.0, 40.0, "Completed"),
    _tx("t10", D(2025, 9, 23), "p1", "d1", "s1", 1, -100.0, -40.0, "Returned"),
    _tx("t11", D(2025, 12, 31, 17, 30), "p2", "d2", "s2", 2, 100.0, 40.0, "Completed"),
    _tx(None, D(2025, 9, 24), "p1", "d1", "s1", 1, 100.0, 40.0, "Completed"),
]


def _calendar(skip=()):
    rows = []
    day = dt.date(2025, 1, 1)
    while day.year == 2025:
        if day not in skip:
            rows.append((
                dt.datetime.combine(day, dt.time()), 2025, (day.month - 1) // 3 + 1,
                day.month, day.strftime("%b"), day.isocalendar()[1], day.strftime("%a"),
                day.weekday() >= 5, (day + dt.timedelta(days=1)).month != day.month,
            ))
        day += dt.timedelta(days=1)
    return rows


def build(spark, tx=None, products=None, distributors=None, targets=None, calendar=None):
    raw = {
        "raw_transactions": spark.createDataFrame(
            TRANSACTIONS if tx is None else tx, RAW_SCHEMAS["raw_transactions"]),
        "raw_products": spark.createDataFrame(_products(products), RAW_SCHEMAS["raw_products"]),
        "raw_distributors": spark.createDataFrame(
            _distributors(distributors), RAW_SCHEMAS["raw_distributors"]),
        "raw_salespersons": spark.createDataFrame(SALESPERSONS, RAW_SCHEMAS["raw_salespersons"]),
        "raw_monthly_targets": spark.createDataFrame(
            TARGETS if targets is None else targets, RAW_SCHEMAS["raw_monthly_targets"]),
        "raw_date_table": spark.createDataFrame(
            _calendar() if calendar is None else calendar, RAW_SCHEMAS["raw_date_table"]),
    }
    return staging.stage_all(raw, AS_OF)


def q1(st):
    return [tuple(r) for r in reports.top_products(
        st["stg_transactions"], st["stg_products"], st["stg_date"]).collect()]


@pytest.fixture(scope="module")
def staged(spark):
    return build(spark)


def test_staging_counts(staged):
    counts = {k: v.count() for k, v in staged.items()}
    assert counts == {
        "stg_transactions": 9, "stg_products": 3, "stg_distributors": 3,
        "stg_salespersons": 2, "stg_monthly_targets": 4, "stg_date": 365,
    }


def test_staging_rules(staged):
    tx = {r.transaction_id: r for r in staged["stg_transactions"].collect()}
    assert tx["t7"].distributor_id == "Unknown"
    assert tx["t7"].profit_margin_pct is None and tx["t7"].is_returned is False
    assert tx["t5"].is_returned is True
    assert tx["t11"].transaction_date == dt.date(2025, 12, 31)
    products = {r.product_id: r for r in staged["stg_products"].collect()}
    assert products["p3"].product_name == "Unknown" and products["p3"].category == "Unknown"
    targets = {r.record_id: r.achievement_pct for r in staged["stg_monthly_targets"].collect()}
    assert targets == {"r1": 80.0, "r2": 110.0, "r3": 50.0, "r5": 0.0}


def test_sales_performance_mart(staged):
    m1 = marts.sales_performance_mart(
        staged["stg_transactions"], staged["stg_salespersons"], staged["stg_monthly_targets"])
    got = {
        (r.salesperson_id, r.month): (
            r.actual_revenue_ngn, r.total_transactions, r.total_returns,
            r.target_revenue_ngn, r.source_achievement_pct, r.achievement_pct,
            r.return_rate_pct, r.avg_order_value_ngn)
        for r in m1.collect()
    }
    assert got == {
        ("s1", 6): (100.0, 1, 0, None, None, None, 0.0, 100.0),
        ("s1", 7): (1000.0, 1, 0, 1000.0, 80.0, 100.0, 0.0, 1000.0),
        ("s1", 8): (1500.0, 1, 1, 1000.0, 110.0, 150.0, 100.0, 1500.0),
        ("s1", 9): (1200.0, 1, 0, None, None, None, 0.0, 1200.0),
        ("s2", 7): (400.0, 1, 2, 500.0, 50.0, 80.0, 200.0, 400.0),
        ("s2", 9): (500.0, 1, 0, None, None, None, 0.0, 500.0),
        ("s2", 12): (100.0, 1, 0, None, None, None, 0.0, 100.0),
        ("s3", 9): (0.0, 1, 0, None, None, None, 0.0, 0.0),
    }
    s3 = m1.filter(F.col("salesperson_id") == "s3").first()
    assert s3.salesperson_name is None and s3.team is None


def test_distributor_summary_order_and_margin(staged):
    m2 = marts.distributor_summary_mart(staged["stg_transactions"], staged["stg_distributors"])
    rows = m2.collect()
    assert [(r.month, r.distributor_id) for r in rows][:2] == [(12, "d2"), (9, "d1")]
    assert {(r.month, r.distributor_id) for r in rows[2:4]} == {(9, "d2"), (9, "Unknown")}
    assert [(r.month, r.distributor_id) for r in rows[4:]][:2] == [(8, "d1"), (7, "d1")]
    for r in rows:
        if r.distributor_id == "Unknown":
            assert r.gross_profit_margin_pct == 0.0 and r.distributor_name is None
        else:
            assert r.gross_profit_margin_pct == pytest.approx(40.0)


def test_business_reports(staged):
    tx, st = staged["stg_transactions"], staged
    assert q1(st) == [("Cola", 3800.0), ("Chips", 1000.0)]
    q2 = reports.top_region_growth(tx, st["stg_distributors"], st["stg_date"]).collect()
    assert [(r.region, r.avg_growth_pct) for r in q2] == [("Abuja", 25.0)]
    q3 = reports.avg_target_achievement(st["stg_monthly_targets"], st["stg_salespersons"])
    assert [tuple(r) for r in q3.collect()] == [("Ada", 95.0), ("Bayo", 25.0)]
    q4 = reports.top_return_rate(tx, st["stg_distributors"]).collect()
    assert [tuple(r) for r in q4] == [("Beta", 50.0)]
    q5 = reports.rolling_category_revenue(tx, st["stg_products"], st["stg_date"]).collect()
    assert [(r.category, r.month, r.revenue, r.rolling_3m_revenue) for r in q5] == [
        ("Beverages", 6, 100.0, 100.0), ("Beverages", 7, 1000.0, 1100.0),
        ("Beverages", 8, 1500.0, 2600.0), ("Beverages", 9, 1200.0, 3700.0),
        ("Snacks", 7, 400.0, 400.0), ("Snacks", 9, 500.0, 900.0),
        ("Snacks", 12, 100.0, 1000.0),
    ]


def test_quality_report_fails_exactly_six(staged):
    tables = dict(staged)
    tables["distributor_summary_mart"] = marts.distributor_summary_unsorted(
        staged["stg_transactions"], staged["stg_distributors"])
    report = quality.quality_report(tables).collect()
    assert len(report) == 38
    failed = {(r.model, r.column_name, r.check_name): r.failures for r in report if not r.passed}
    assert failed == {
        ("stg_transactions", "transaction_id", "unique"): 1,
        ("stg_transactions", "product_id", "relationships"): 1,
        ("stg_transactions", "salesperson_id", "relationships"): 1,
        ("stg_transactions", "transaction_status", "accepted_values"): 1,
        ("stg_products", "category", "accepted_values"): 1,
        ("stg_distributors", "region", "accepted_values"): 1,
    }
    gate = quality.quality_gate(quality.quality_report(tables)).first()
    assert (gate.checks_run, gate.checks_failed, gate.passed) == (38, 6, False)


def test_second_target_duplicates_mart_row(spark):
    extra = TARGETS + [("r6", "s1", 2025, 7, "Lagos", 2000.0, 500.0, None)]
    st = build(spark, targets=extra)
    m1 = marts.sales_performance_mart(
        st["stg_transactions"], st["stg_salespersons"], st["stg_monthly_targets"])
    assert m1.count() == 9


def test_same_name_merges_in_top_products(spark):
    renamed = _products()
    renamed[1] = ("p2", "Cola", "Snacks", 50.0, 30.0, 12, True)
    assert q1(build(spark, products=renamed)) == [("Cola", 4800.0)]


def test_calendar_gap_only_affects_calendar_reports(spark, staged):
    st = build(spark, calendar=_calendar(skip={dt.date(2025, 6, 15)}))
    assert q1(st) == [("Cola", 3700.0), ("Chips", 1000.0)]
    before = marts.distributor_summary_unsorted(staged["stg_transactions"], staged["stg_distributors"])
    after = marts.distributor_summary_unsorted(st["stg_transactions"], st["stg_distributors"])
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, after.collect()))


def test_inactive_flags_change_nothing(spark, staged):
    products = [p if p[0] != "p1" else p[:6] + (False,) for p in _products()]
    distributors = [d if d[0] != "d1" else d[:6] + (False,) for d in _distributors()]
    st = build(spark, products=products, distributors=distributors)
    assert q1(st) == q1(staged)
    m1a = marts.sales_performance_mart(st["stg_transactions"], st["stg_salespersons"], st["stg_monthly_targets"])
    m1b = marts.sales_performance_mart(
        staged["stg_transactions"], staged["stg_salespersons"], staged["stg_monthly_targets"])
    assert sorted(map(tuple, m1a.collect())) == sorted(map(tuple, m1b.collect()))


def test_empty_transactions(spark, staged):
    st = build(spark, tx=[])
    tx = st["stg_transactions"]
    assert marts.sales_performance_mart(tx, st["stg_salespersons"], st["stg_monthly_targets"]).count() == 0
    assert marts.distributor_summary_mart(tx, st["stg_distributors"]).count() == 0
    assert q1(st) == []
    assert reports.top_region_growth(tx, st["stg_distributors"], st["stg_date"]).count() == 0
    assert reports.top_return_rate(tx, st["stg_distributors"]).count() == 0
    assert reports.rolling_category_revenue(tx, st["stg_products"], st["stg_date"]).count() == 0
    q3 = reports.avg_target_achievement(st["stg_monthly_targets"], st["stg_salespersons"])
    assert [tuple(r) for r in q3.collect()] == [("Ada", 95.0), ("Bayo", 25.0)]


def test_distributor_churn_rule(spark):
    # Made-up sales: d1 sells January to June then stops; d2 sells all year;
    # d3 sells only two months; the 'Unknown' distributor never counts.
    rows = []
    for month in range(1, 7):
        rows.append(_tx(f"a{month}", D(2025, month, 5), "p1", "d1", "s1", 1, 100.0 * month, 10.0, "Completed"))
    for month in range(1, 13):
        rows.append(_tx(f"b{month}", D(2025, month, 5), "p1", "d2", "s1", 1, 50.0, 5.0, "Completed"))
    for month in (1, 2):
        rows.append(_tx(f"c{month}", D(2025, month, 5), "p1", "d3", "s1", 1, 70.0, 7.0, "Completed"))
        rows.append(_tx(f"u{month}", D(2025, month, 5), "p1", None, "s1", 1, 70.0, 7.0, "Completed"))
    st = build(spark, tx=rows)
    got = [tuple(r) for r in reports.distributor_churn_report(st["stg_transactions"], AS_OF).collect()]
    # Last three active months of d1 are April to June: (400 + 500 + 600) / 3.
    assert got == [("d1", 6, 2025, 1, 2025, 6, 6, 500.0)]
