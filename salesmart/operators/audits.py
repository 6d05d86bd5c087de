"""Audit reports: duplicates, orphans, profit consistency, reconciliation, freshness.

These explain *why* a mart disagrees with intuition -- repeated ids, missing
dimension rows, profit that is not revenue minus cost -- without changing any
figure. Like the marts, they reduce the fact table by key first and only then
compare with the (small) dimensions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import MONEY, TOTAL, as_date, money_sum
from salesmart.operators.staging import DEFAULT_AS_OF, to_date


def duplicate_transaction_report(tx: DataFrame) -> DataFrame:
    """Ids held by two or more staged rows: exact copies or conflicting versions.

    Rows are first collapsed to distinct versions (all columns, NULLs equal)
    with their multiplicity; map-side combining turns exact repeats into one
    row before the shuffle.
    """
    versions = tx.groupBy(*tx.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_id = versions.groupBy("transaction_id").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.max(F.col("revenue_ngn").cast(MONEY)).alias("rev"),
    )
    exact = F.col("n_versions") == 1
    repeated = F.when(exact, (F.col("rev") * (F.col("n_rows") - 1)).cast("double"))
    return per_id.filter(F.col("n_rows") >= 2).select(
        "transaction_id",
        "n_rows",
        "n_versions",
        exact.alias("is_exact_repeat"),
        repeated.alias("repeated_revenue_ngn"),
    )


def orphan_reference_report(staged: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose reference has no dimension row, per relation."""
    tx = staged["stg_transactions"]
    relations = [
        ("stg_transactions.product_id->stg_products", tx, "product_id",
         staged["stg_products"], "product_id", True),
        ("stg_transactions.distributor_id->stg_distributors", tx, "distributor_id",
         staged["stg_distributors"], "distributor_id", True),
        ("stg_transactions.salesperson_id->stg_salespersons", tx, "salesperson_id",
         staged["stg_salespersons"], "salesperson_id", True),
        ("stg_transactions.transaction_date->stg_date", tx, "transaction_date",
         staged["stg_date"], "date_key", True),
        ("stg_monthly_targets.salesperson_id->stg_salespersons",
         staged["stg_monthly_targets"], "salesperson_id",
         staged["stg_salespersons"], "salesperson_id", False),
    ]
    parts = []
    for name, child, key, parent, parent_key, has_revenue in relations:
        measures = [F.count(F.lit(1)).alias("rows")]
        if has_revenue:
            measures.append(F.sum(F.col("revenue_ngn").cast(MONEY)).alias("rev"))
        keys = child.filter(F.col(key).isNotNull()).groupBy(key).agg(*measures)
        parents = parent.select(F.col(parent_key).alias(key)).distinct()
        orphans = keys.join(parents, key, "left_anti")
        revenue = (
            F.coalesce(F.sum("rev"), F.lit(0).cast(MONEY)).cast("double")
            if has_revenue
            else F.lit(None).cast("double")
        )
        parts.append(
            orphans.agg(
                F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count(F.lit(1)).alias("orphan_keys"),
                revenue.alias("orphan_revenue_ngn"),
            ).select(F.lit(name).alias("relation"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profit_consistency_check(tx: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Staged rows whose profit differs from revenue minus cost by over `tolerance`."""
    diff = F.col("gross_profit_ngn") - (F.col("revenue_ngn") - F.col("cogs_ngn"))
    amounts = ["revenue_ngn", "cogs_ngn", "gross_profit_ngn"]
    complete = F.col(amounts[0]).isNotNull()
    for c in amounts[1:]:
        complete = complete & F.col(c).isNotNull()
    return tx.filter(complete & (F.abs(diff) > tolerance)).select(
        "transaction_id",
        "transaction_date",
        *amounts,
        diff.alias("difference_ngn"),
    )


def revenue_reconciliation(
    tx: DataFrame, sales_performance: DataFrame, distributor_summary: DataFrame
) -> DataFrame:
    """Total revenue in staging and each mart, and each mart's drift from staging."""
    totals = [
        ("stg_transactions", tx.agg(money_sum("revenue_ngn").alias("t"))),
        (
            "sales_performance_mart",
            sales_performance.agg(money_sum("actual_revenue_ngn", TOTAL).alias("t")),
        ),
        (
            "distributor_summary_mart",
            distributor_summary.agg(money_sum("total_revenue_ngn", TOTAL).alias("t")),
        ),
    ]
    tagged = None
    for source, agg in totals:
        part = agg.select(F.lit(source).alias("source"), "t")
        tagged = part if tagged is None else tagged.unionByName(part)
    names = [source for source, _ in totals]
    wide = tagged.agg(
        *[F.max(F.when(F.col("source") == s, F.col("t"))).alias(s) for s in names]
    )
    staged_total = F.col(names[0])
    rows = [
        F.struct(
            F.lit(s).alias("source"),
            F.col(s).alias("total_revenue_ngn"),
            F.round(F.col(s) - staged_total, 2).alias("difference_ngn"),
        )
        for s in names
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def freshness_check(
    sources: dict[str, tuple[DataFrame, str]],
    as_of: str | dt.date = DEFAULT_AS_OF,
    max_lag_days: int = 7,
) -> DataFrame:
    """Latest non-future date per source against the run date."""
    run_date = F.lit(to_date(as_of))
    out = None
    for name, (df, column) in sources.items():
        d = as_date(column)
        part = (
            df.select(d.alias("d"))
            .filter(F.col("d") <= run_date)
            .agg(F.max("d").alias("latest_date"))
            .select(F.lit(name).alias("source_table"), "latest_date")
        )
        out = part if out is None else out.unionByName(part)
    lag = F.datediff(run_date, F.col("latest_date")).cast("bigint")
    return out.select(
        "source_table",
        "latest_date",
        lag.alias("lag_days"),
        F.coalesce(lag <= max_lag_days, F.lit(False)).alias("is_fresh"),
    )
