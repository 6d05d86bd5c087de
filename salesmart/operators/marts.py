"""Monthly KPI marts: one row per salesperson (or distributor) and month.

Both marts aggregate the staged fact *before* joining dimensions, so the
joins see one row per entity and month instead of one per sales line; the
'Unknown' distributor, which gathers every line without a distributor, is
therefore a single small group by the time it meets a join. Distinct
transaction counts stay exact: Spark plans them as a two-level aggregate with
map-side combining, so no group is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import (
    achievement_vs_target,
    avg_order_value,
    calculated_achievement,
    gross_margin,
    money_sum,
    month_of,
    return_rate,
    year_of,
)
from salesmart.functions.relational import (
    left_join_dimension,
    left_join_targets,
    returned_rows,
    totals_with_distinct,
)


def monthly_totals(
    tx: DataFrame,
    key: str,
    revenue: str,
    quantity: str,
    profit: str,
) -> DataFrame:
    """Sums, distinct transactions and returned rows per key and sales month."""
    totals = totals_with_distinct(
        tx,
        [
            key,
            year_of("transaction_date").alias("year"),
            month_of("transaction_date").alias("month"),
        ],
        [
            money_sum("revenue_ngn").alias(revenue),
            F.sum("quantity").cast("bigint").alias(quantity),
            money_sum("gross_profit_ngn").alias(profit),
            returned_rows("is_returned").alias("total_returns"),
        ],
    )
    return totals.select(key, "year", "month", revenue, quantity, profit,
                         "total_transactions", "total_returns")


SALES_PERFORMANCE_COLUMNS = [
    "salesperson_id",
    "salesperson_name",
    "salesperson_region",
    "team",
    "year",
    "month",
    "actual_revenue_ngn",
    "total_quantity",
    "total_gross_profit",
    "total_transactions",
    "total_returns",
    "target_revenue_ngn",
    "source_achievement_pct",
    "calculated_achievement_pct",
    "achievement_pct",
    "return_rate_pct",
    "avg_order_value_ngn",
]


def sales_performance_mart(
    tx: DataFrame, salespersons: DataFrame, targets: DataFrame
) -> DataFrame:
    """Salesperson-month KPIs, left-joined to the person and that month's target.

    Driven by sales: a target month without sales has no row, and every
    matching person or target row yields a row of its own.
    """
    sales = monthly_totals(
        tx,
        "salesperson_id",
        revenue="actual_revenue_ngn",
        quantity="total_quantity",
        profit="total_gross_profit",
    )
    people = salespersons.select(
        "salesperson_id",
        "salesperson_name",
        F.col("region").alias("salesperson_region"),
        "team",
    )
    month_targets = targets.select(
        "salesperson_id",
        "year",
        "month",
        "target_revenue_ngn",
        F.col("achievement_pct").alias("source_achievement_pct"),
    )
    joined = left_join_targets(left_join_dimension(sales, people, "salesperson_id"), month_targets)
    return joined.select(
        *SALES_PERFORMANCE_COLUMNS[:13],
        calculated_achievement("actual_revenue_ngn", "target_revenue_ngn").alias(
            "calculated_achievement_pct"
        ),
        achievement_vs_target(
            "actual_revenue_ngn", "target_revenue_ngn", "source_achievement_pct"
        ).alias("achievement_pct"),
        return_rate("total_returns", "total_transactions").alias("return_rate_pct"),
        avg_order_value("actual_revenue_ngn", "total_transactions").alias(
            "avg_order_value_ngn"
        ),
    )


DISTRIBUTOR_SUMMARY_COLUMNS = [
    "distributor_id",
    "distributor_name",
    "region",
    "city",
    "outlet_type",
    "year",
    "month",
    "total_revenue_ngn",
    "total_quantity_sold",
    "total_gross_profit",
    "total_transactions",
    "total_returns",
    "return_rate_pct",
    "avg_order_value_ngn",
    "gross_profit_margin_pct",
]


def distributor_summary_order() -> list:
    """Newest month first, then the biggest revenue."""
    return [F.desc_nulls_first(c) for c in ("year", "month", "total_revenue_ngn")]


def distributor_summary_unsorted(tx: DataFrame, distributors: DataFrame) -> DataFrame:
    sales = monthly_totals(
        tx,
        "distributor_id",
        revenue="total_revenue_ngn",
        quantity="total_quantity_sold",
        profit="total_gross_profit",
    )
    outlets = distributors.select(
        "distributor_id", "distributor_name", "region", "city", "outlet_type"
    )
    return left_join_dimension(sales, outlets, "distributor_id").select(
        *DISTRIBUTOR_SUMMARY_COLUMNS[:12],
        return_rate("total_returns", "total_transactions").alias("return_rate_pct"),
        avg_order_value("total_revenue_ngn", "total_transactions").alias(
            "avg_order_value_ngn"
        ),
        gross_margin("total_gross_profit", "total_revenue_ngn").alias(
            "gross_profit_margin_pct"
        ),
    )


def distributor_revenue(tx: DataFrame, distributors: DataFrame) -> DataFrame:
    """distributor_id and total_revenue_ngn of every row of the distributor mart.

    Without the distinct count of transactions, one scan of the fact is enough.
    """
    months = tx.groupBy("distributor_id", year_of("transaction_date"), month_of("transaction_date"))
    totals = months.agg(money_sum("revenue_ngn").alias("total_revenue_ngn"))
    outlets = distributors.select("distributor_id")
    return left_join_dimension(totals, outlets, "distributor_id").select("distributor_id", "total_revenue_ngn")


def distributor_summary_mart(tx: DataFrame, distributors: DataFrame) -> DataFrame:
    """Distributor-month KPIs, newest month first, biggest revenue first.

    'Unknown' and orphan distributors keep their totals with NULL attributes;
    the calendar is not consulted.
    """
    return distributor_summary_unsorted(tx, distributors).orderBy(
        *distributor_summary_order()
    )
