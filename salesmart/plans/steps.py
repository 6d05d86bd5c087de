"""Small queries, one per relational building block, over the given tables.

Each runs one step of the marts and reports -- a filter, a join, an
aggregate, a window, a sort or a scalar rule -- on the raw or staged tables,
through the same helper the marts and reports call. They document the
steps' semantics on real data and make each step testable on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import measures as m
from salesmart.functions import relational as r
from salesmart.operators.staging import DEFAULT_AS_OF
from salesmart.plans.jobs import Inputs
from salesmart.plans.warehouse import Warehouse
from salesmart.sources.raw import read_table


def _ym() -> list:
    """Sales year and month of transaction_date, as grouping keys."""
    return [m.year_of("transaction_date").alias("year"), m.month_of("transaction_date").alias("month")]


def _raw(spark, source_dir, name) -> DataFrame:
    return read_table(spark, source_dir, name)


def _outlet_months(i: Inputs) -> DataFrame:
    return r.grouped_sum(i.tx, ["distributor_id", *_ym()], {"revenue_ngn": "revenue_ngn"})


# --- scans and materialisation ----------------------------------------------


def table_scan(spark, source_dir) -> DataFrame:
    """A stored table read by name."""
    return _raw(spark, source_dir, "raw_products")


def materialize_table(spark, source_dir) -> DataFrame:
    """A staged table stored in the staging namespace, replacing the previous one."""
    wh = Warehouse(spark)
    wh.publish(Inputs(spark, source_dir).salespersons, "staging", "stg_salespersons")
    return wh.table("staging", "stg_salespersons")


# --- projections and filters ------------------------------------------------


def project_rename(spark, source_dir) -> DataFrame:
    return r.project_rename(
        _raw(spark, source_dir, "raw_date_table"),
        ["date", "year", "month"],
        ["date_key", "year", "month"],
    )


def filter_required(spark, source_dir) -> DataFrame:
    return r.filter_required(
        _raw(spark, source_dir, "raw_transactions"),
        ["transaction_id", "product_id", "salesperson_id"],
    )


def filter_sign(spark, source_dir) -> DataFrame:
    return r.filter_sign(
        _raw(spark, source_dir, "raw_transactions"),
        positive=["quantity"],
        non_negative=["revenue_ngn"],
    )


def filter_not_future(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return r.filter_not_future(_raw(spark, source_dir, "raw_distributors"), "onboarding_date", as_of)


def filter_between(spark, source_dir) -> DataFrame:
    cal = _raw(spark, source_dir, "raw_date_table")
    for column, low, high in (("quarter", 1, 4), ("month", 1, 12), ("week", 1, 53)):
        cal = r.filter_between(cal, column, low, high)
    return cal


def filter_period(spark, source_dir, year: int = 2025, quarter: int = 3) -> DataFrame:
    return r.filter_period(Inputs(spark, source_dir).calendar, year, quarter)


# --- joins ------------------------------------------------------------------------


def join_dimension(spark, source_dir) -> DataFrame:
    i = Inputs(spark, source_dir)
    return r.join_dimension(
        i.tx.select("transaction_id", "product_id", "revenue_ngn"),
        i.products.select("product_id", "product_name"),
        "product_id",
    ).select("transaction_id", "product_id", "product_name", "revenue_ngn")


def join_star_calendar(spark, source_dir) -> DataFrame:
    i = Inputs(spark, source_dir)
    return r.join_star_calendar(
        i.tx.select("transaction_id", "product_id", "transaction_date", "revenue_ngn"),
        i.products.select("product_id", "product_name"),
        "product_id",
        i.calendar,
        "year",
        "month",
    ).select("transaction_id", "product_name", "year", "month", "revenue_ngn")


def join_after_aggregate(spark, source_dir) -> DataFrame:
    i = Inputs(spark, source_dir)
    totals = r.count_rows(i.tx, ["distributor_id"])
    return r.join_after_aggregate(
        totals, i.distributors.select("distributor_id", "distributor_name"), "distributor_id"
    ).select("distributor_id", "distributor_name", "total_trans")


def left_join_dimension(spark, source_dir) -> DataFrame:
    i = Inputs(spark, source_dir)
    return r.left_join_dimension(
        _outlet_months(i), i.distributors.select("distributor_id", "distributor_name"), "distributor_id"
    ).select("distributor_id", "year", "month", "revenue_ngn", "distributor_name")


def left_join_targets(spark, source_dir) -> DataFrame:
    i = Inputs(spark, source_dir)
    sales = r.grouped_sum(i.tx, ["salesperson_id", *_ym()], {"revenue_ngn": "revenue_ngn"})
    targets = i.targets.select("salesperson_id", "year", "month", "record_id", "target_revenue_ngn")
    return r.left_join_targets(sales, targets).select(
        "salesperson_id", "year", "month", "revenue_ngn", "record_id", "target_revenue_ngn"
    )


# --- aggregates ------------------------------------------------------------------


def grouped_sum(spark, source_dir) -> DataFrame:
    return r.grouped_sum(
        Inputs(spark, source_dir).tx,
        ["distributor_id", *_ym()],
        {"revenue_ngn": "revenue_ngn", "quantity": "quantity", "gross_profit_ngn": "gross_profit_ngn"},
    )


def distinct_transactions(spark, source_dir) -> DataFrame:
    return r.distinct_transactions(Inputs(spark, source_dir).tx, ["distributor_id", *_ym()])


def count_returns(spark, source_dir) -> DataFrame:
    return r.count_returns(Inputs(spark, source_dir).tx, ["distributor_id", *_ym()])


def count_rows(spark, source_dir) -> DataFrame:
    return r.count_rows(Inputs(spark, source_dir).tx, ["distributor_id"])


def grouped_avg(spark, source_dir) -> DataFrame:
    return r.grouped_avg(
        Inputs(spark, source_dir).targets, "salesperson_id", "achievement_pct", "avg_achievement_pct"
    )


# --- windows ---------------------------------------------------------------------


def _region_months(i: Inputs) -> DataFrame:
    joined = i.tx.join(i.distributors.select("distributor_id", "region"), "distributor_id")
    return r.grouped_sum(joined, ["region", *_ym()], {"revenue": "revenue_ngn"})


def previous_period(spark, source_dir) -> DataFrame:
    monthly = _region_months(Inputs(spark, source_dir))
    return monthly.withColumn(
        "prev_rev", r.previous_period("revenue", ["region"], ["year", "month"])
    )


def rolling_sum(spark, source_dir) -> DataFrame:
    i = Inputs(spark, source_dir)
    monthly = r.grouped_sum(i.tx, ["salesperson_id", *_ym()], {"revenue_ngn": "revenue_ngn"})
    exact = monthly.withColumn("_rev", F.col("revenue_ngn").cast(m.MONEY))
    return exact.withColumn(
        "rolling_3_rows_ngn",
        r.rolling_sum("_rev", ["salesperson_id"], ["year", "month"]).cast("double"),
    ).drop("_rev")


# --- sorts and top-k -----------------------------------------------------------------


def sort_descending(spark, source_dir) -> DataFrame:
    return r.sort_descending(_outlet_months(Inputs(spark, source_dir)), ["year", "month", "revenue_ngn"])


def sort_ascending(spark, source_dir) -> DataFrame:
    i = Inputs(spark, source_dir)
    monthly = r.grouped_sum(
        i.tx.join(i.products.select("product_id", "category"), "product_id"),
        ["category", *_ym()],
        {"revenue_ngn": "revenue_ngn"},
    )
    return r.sort_ascending(monthly, ["category", "year", "month"])


def top_k(spark, source_dir, k: int = 5) -> DataFrame:
    totals = r.grouped_sum(
        Inputs(spark, source_dir).tx, ["distributor_id"], {"revenue_ngn": "revenue_ngn"}
    )
    return r.top_k(totals, [F.desc("revenue_ngn"), F.asc("distributor_id")], k)


# --- scalar rules ----------------------------------------------------------------


def fill_unknown(spark, source_dir) -> DataFrame:
    raw = _raw(spark, source_dir, "raw_transactions")
    return raw.select("transaction_id", m.fill_unknown("distributor_id").alias("distributor_id"))


def cast_date(spark, source_dir) -> DataFrame:
    raw = _raw(spark, source_dir, "raw_transactions")
    return raw.select("transaction_id", m.as_date("transaction_date").alias("transaction_date"))


def returned_flag(spark, source_dir) -> DataFrame:
    raw = _raw(spark, source_dir, "raw_transactions")
    return raw.select(
        "transaction_id", "transaction_status", m.returned_flag("transaction_status").alias("is_returned")
    )


def extract_year_month(spark, source_dir) -> DataFrame:
    return Inputs(spark, source_dir).tx.select("transaction_id", *_ym())


def profit_margin(spark, source_dir) -> DataFrame:
    tx = Inputs(spark, source_dir).tx
    return tx.select(
        "transaction_id",
        m.profit_margin("gross_profit_ngn", "revenue_ngn").alias("profit_margin_pct"),
    )


def unit_revenue(spark, source_dir) -> DataFrame:
    tx = Inputs(spark, source_dir).tx
    return tx.select("transaction_id", m.unit_revenue("revenue_ngn", "quantity").alias("unit_revenue_ngn"))


def achievement_backfill(spark, source_dir) -> DataFrame:
    raw = _raw(spark, source_dir, "raw_monthly_targets")
    return raw.select(
        "record_id",
        m.achievement_backfill("achievement_pct", "actual_revenue_ngn", "target_revenue_ngn").alias(
            "achievement_pct"
        ),
    )


def achievement_vs_target(spark, source_dir) -> DataFrame:
    mart = Inputs(spark, source_dir).sales_performance()
    return mart.select(
        "salesperson_id",
        "year",
        "month",
        m.calculated_achievement("actual_revenue_ngn", "target_revenue_ngn").alias(
            "calculated_achievement_pct"
        ),
        m.achievement_vs_target(
            "actual_revenue_ngn", "target_revenue_ngn", "source_achievement_pct"
        ).alias("achievement_pct"),
    )


def _outlet_kpis(spark, source_dir) -> DataFrame:
    i = Inputs(spark, source_dir)
    keys = ["distributor_id", *_ym()]
    return i.tx.groupBy(*keys).agg(
        m.money_sum("revenue_ngn").alias("revenue"),
        m.money_sum("gross_profit_ngn").alias("profit"),
        r.distinct_count().alias("transactions"),
        r.returned_rows().alias("returns"),
    )


def return_rate(spark, source_dir) -> DataFrame:
    k = _outlet_kpis(spark, source_dir)
    return k.select("distributor_id", "year", "month",
                    m.return_rate("returns", "transactions").alias("return_rate_pct"))


def avg_order_value(spark, source_dir) -> DataFrame:
    k = _outlet_kpis(spark, source_dir)
    return k.select("distributor_id", "year", "month",
                    m.avg_order_value("revenue", "transactions").alias("avg_order_value_ngn"))


def gross_margin(spark, source_dir) -> DataFrame:
    k = _outlet_kpis(spark, source_dir)
    return k.select("distributor_id", "year", "month",
                    m.gross_margin("profit", "revenue").alias("gross_profit_margin_pct"))


def growth_pct(spark, source_dir) -> DataFrame:
    monthly = previous_period(spark, source_dir)
    return monthly.select("region", "year", "month", m.growth_pct("revenue", "prev_rev").alias("growth_pct"))
