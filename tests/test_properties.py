"""Properties checked against brute-force versions on the given tables."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest
from tables import data_dir
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.functions import relational
from salesmart.functions.headers import normalize_header, normalize_header_col
from salesmart.operators import staging
from salesmart.operators.schema_check import MissingColumns
from salesmart.plans import jobs
from salesmart.plans.jobs import Inputs
from salesmart.sources.raw import read_raw


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def folder(request):
    return data_dir(request.param)


def test_approx_distinct_within_bounds(spark, folder):
    approx = {
        (r.region, r.year, r.month): (r.approx_transactions, r.rows)
        for r in jobs.approx_distinct_transactions(spark, folder).collect()
    }
    i = Inputs(spark, folder)
    exact_df = (
        i.tx.join(i.distributors.select("distributor_id", "region"), "distributor_id", "left")
        .groupBy("region", F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month"))
        .agg(F.count_distinct("transaction_id").alias("n"), F.count(F.lit(1)).alias("rows"))
    )
    exact = {(r.region, r.year, r.month): (r.n, r.rows) for r in exact_df.collect()}
    assert approx.keys() == exact.keys()
    for key, (n, rows) in exact.items():
        est, est_rows = approx[key]
        assert est_rows == rows
        if n < 100:
            assert est == n
        else:
            assert abs(est - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, folder):
    got = jobs.approx_order_value_quantiles(spark, folder).collect()
    i = Inputs(spark, folder)
    values = (
        i.tx.join(i.products.select("product_id", "category"), "product_id")
        .select("category", F.year("transaction_date").alias("y"), F.month("transaction_date").alias("m"), "revenue_ngn")
        .toPandas()
    )
    groups = {k: np.sort(g["revenue_ngn"].to_numpy()) for k, g in values.groupby(["category", "y", "m"])}
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.category, r.year, r.month)]
        assert r.rows == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = np.searchsorted(vals, v, side="left") / len(vals)
            at_or_below = np.searchsorted(vals, v, side="right") / len(vals)
            assert v in vals
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_heavy_hitters(spark, folder):
    got = {r.product_id: r.est_rows for r in jobs.approx_top_products(spark, folder).collect()}
    tx = Inputs(spark, folder).tx
    total = tx.count()
    exact = {r.product_id: r["count"] for r in tx.groupBy("product_id").count().collect()}
    for pid, n in exact.items():
        if n >= 0.01 * total:
            assert pid in got and abs(got[pid] - n) <= 0.05 * n
        if n < 0.005 * total:
            assert pid not in got


def test_sample_is_reproducible_and_proportional(spark):
    folder = data_dir("sf0.1")
    a = jobs.sample_transactions(spark, folder, seed=7)
    b = jobs.sample_transactions(spark, folder, seed=7)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    assert a.columns == Inputs(spark, folder).tx.columns
    sampled = {(r.y, r.m): r["count"] for r in a.groupBy(F.year("transaction_date").alias("y"), F.month("transaction_date").alias("m")).count().collect()}
    tx = Inputs(spark, folder).tx
    for r in tx.groupBy(F.year("transaction_date").alias("y"), F.month("transaction_date").alias("m")).count().collect():
        n, f = r["count"], 0.01
        k = sampled.get((r.y, r.m), 0)
        assert abs(k - n * f) <= 5 * math.sqrt(n * f * (1 - f)) + 1
    assert a.exceptAll(tx).count() == 0


def test_sample_does_not_depend_on_file_splits(spark):
    def sample() -> list:
        return sorted(map(tuple, jobs.sample_transactions(spark, data_dir("sf0.1")).collect()), key=str)

    whole = sample()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        assert sample() == whole
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_surrogate_keys(spark):
    folder = data_dir("odd")
    fact = jobs.keyed_star_schema(spark, folder)
    again = jobs.keyed_star_schema(spark, folder)
    assert fact.count() == Inputs(spark, folder).tx.count()
    assert fact.exceptAll(again).count() == 0
    dim = spark.table("marts.dim_product")
    assert dim.count() == dim.select("product_id").distinct().count()
    assert dim.select("product_key").distinct().count() == dim.count()
    orphans = fact.filter(F.col("product_key").isNull()).count()
    tx = Inputs(spark, folder).tx
    assert orphans == tx.join(dim, "product_id", "left_anti").count()


def test_forecast_matches_least_squares(spark):
    folder = data_dir("sf0.1")
    got = jobs.salesperson_revenue_forecast(spark, folder).toPandas()
    monthly = (
        Inputs(spark, folder).tx.groupBy("salesperson_id", F.year("transaction_date").alias("y"), F.month("transaction_date").alias("m"))
        .agg(F.sum("revenue_ngn").alias("rev")).toPandas()
    )
    for sp, g in monthly.groupby("salesperson_id"):
        x = (g["y"] * 12 + g["m"] - 1).to_numpy(dtype=float)
        y = g["rev"].to_numpy()
        slope, intercept = np.polyfit(x, y, 1) if len(x) > 1 else (0.0, y[0])
        rows = got[got["salesperson_id"] == sp].sort_values(["year", "month"])
        assert len(rows) == 3
        for step, (_, r) in enumerate(rows.iterrows(), start=1):
            fx = x.max() + step
            assert r["year"] * 12 + r["month"] - 1 == fx
            assert r["forecast_revenue_ngn"] == pytest.approx(max(intercept + slope * fx, 0.0), rel=1e-6, abs=1e-3)


def test_quarantine_and_staging_rebuild_raw(spark):
    folder = data_dir("odd")
    raw = read_raw(spark, folder)
    quarantine = staging.quarantine_rejected_rows(raw).collect()
    for name, model in staging.MODELS.items():
        table = raw[model.source]
        rejected = [json.loads(r.record) for r in quarantine if r.source_table == model.source]
        kept = table.filter(staging.kept_flag(name)).count()
        assert kept + len(rejected) == table.count()
        assert kept == staging.stage(name, table).count()
        for rec in rejected:
            assert list(rec) == table.columns
    reasons = {r.reason for r in quarantine}
    assert "transaction_id is null" in reasons and "quantity not positive" in reasons


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.01")
    results = []
    for n in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        i = Inputs(spark, folder)
        results.append(sorted(map(tuple, i.sales_performance().collect()), key=str))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_missing_column_fails_validation(spark, tmp_path):
    folder = data_dir("sf0.001")
    report = jobs.raw_schema_validation(spark, folder)
    assert {r.status for r in report.collect()} == {"ok"}
    broken = tmp_path / "broken"
    raw = read_raw(spark, folder)
    for name, df in raw.items():
        if name == "raw_products":
            df = df.drop("unit_cost_ngn").withColumn("Shelf Life", F.lit(1))
        df.write.parquet(str(broken / f"{name}.parquet"))
    report = jobs.raw_schema_validation(spark, str(broken), fail_on_missing=False)
    status = {(r.table_name, r.column_name): r.status for r in report.collect()}
    assert status[("raw_products", "unit_cost_ngn")] == "missing"
    assert status[("raw_products", "shelf_life")] == "extra"
    with pytest.raises(MissingColumns):
        jobs.raw_schema_validation(spark, str(broken))


HEADER_TEXT = st.text(
    alphabet=st.sampled_from(list("ab Z_()%é\t\n  　-9")), max_size=12
)


@settings(max_examples=60, deadline=None)
@given(headers=st.lists(HEADER_TEXT, min_size=1, max_size=6))
def test_header_rule_same_in_spark_and_python(spark, headers):
    df = spark.createDataFrame([(h,) for h in headers], "h string")
    got = [r[0] for r in df.select(normalize_header_col("h")).collect()]
    assert got == [normalize_header(h) for h in headers]


def test_header_rule_examples():
    assert normalize_header(" Transaction ID ") == "transaction_id"
    assert normalize_header("Unit Price (NGN)") == "unit_price_ngn"
    assert normalize_header("Revenue(NGN)") == "revenuengn"
    assert normalize_header("Discount (%)") == "discount_%"
    assert normalize_header("Pack  Size") == "pack__size"


def test_descending_sort_puts_nulls_first(spark):
    rows = spark.createDataFrame([(1, 2.0), (None, 1.0), (1, None), (3, 0.5)], "year long, revenue double")
    found = relational.sort_descending(rows, ["year", "revenue"]).collect()
    assert [tuple(r) for r in found] == [(None, 1.0), (3, 0.5), (1, None), (1, 2.0)]
