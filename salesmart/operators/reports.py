"""Business reports over the staged tables.

The fact table is the only large input. Every report therefore reduces it
first -- to one row per (dimension id, day) or (id, month) with map-side
partial sums -- and only then joins the small dimensions and the calendar.
That keeps the heavy stage a single scan plus hash aggregate, makes the hot
product or the 'Unknown' distributor a handful of pre-summed rows, and leaves
Spark free to broadcast a dimension when, and only when, its measured size
is under the broadcast threshold.

Money is carried as an exact decimal sum through every re-aggregation and
turned into a double once, at the end, so results do not depend on how the
data is partitioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.measures import (
    MONEY,
    growth_pct,
    money_sum,
    month_index,
    month_of,
    pct_or,
    year_of,
)
from salesmart.functions.relational import (
    filter_calendar_range,
    filter_period,
    grouped_avg,
    join_after_aggregate,
    join_calendar,
    join_dimension,
    join_star_calendar,
    previous_period,
    returned_rows,
    rolling_sum,
    sort_ascending,
    top_k,
    totals_with_distinct,
)
from salesmart.operators.staging import DEFAULT_AS_OF, to_date


def _dec_sum(c: str):
    """Partial money sum kept as a decimal for exact re-aggregation."""
    return F.sum(F.col(c).cast(MONEY))


def daily_revenue(tx: DataFrame, key: str) -> DataFrame:
    """Fact reduced to one row per key and sales day (decimal revenue)."""
    return tx.groupBy(key, "transaction_date").agg(_dec_sum("revenue_ngn").alias("rev"))


def daily_revenue_within(tx: DataFrame, key: str, calendar: DataFrame) -> DataFrame:
    """daily_revenue of the days that a calendar of some period spans."""
    return daily_revenue(filter_calendar_range(tx, calendar), key)


def _with_calendar(daily: DataFrame, calendar: DataFrame, *cols: str) -> DataFrame:
    return join_calendar(daily, calendar, *cols)


def top_products(
    tx: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    year: int = 2025,
    n: int = 5,
) -> DataFrame:
    """Top n product names by revenue in one calendar year."""
    days = filter_period(calendar, year)
    joined = join_star_calendar(
        daily_revenue_within(tx, "product_id", days),
        products.select("product_id", "product_name"),
        "product_id",
        days,
    )
    totals = joined.groupBy("product_name").agg(
        F.sum("rev").cast("double").alias("total_revenue")
    )
    return top_k(totals, [F.desc("total_revenue"), F.asc("product_name")], n)


def top_region_growth(
    tx: DataFrame,
    distributors: DataFrame,
    calendar: DataFrame,
    year: int = 2025,
    quarter: int = 3,
    n: int = 1,
) -> DataFrame:
    """Region with the highest mean month-over-month growth inside a quarter.

    The quarter is selected before the comparison, so its first month has no
    predecessor; growth compares with the previous month present.
    """
    days = filter_period(calendar, year, quarter)
    monthly = (
        join_star_calendar(
            daily_revenue_within(tx, "distributor_id", days),
            distributors.select("distributor_id", "region"),
            "distributor_id",
            days,
            "month",
        )
        .groupBy("region", "month")
        .agg(F.sum("rev").cast("double").alias("revenue"))
    )
    prev = previous_period("revenue", ["region"], ["month"])
    growth = monthly.withColumn("growth", growth_pct("revenue", prev))
    means = grouped_avg(growth, "region", "growth", "avg_growth_pct").filter(
        F.col("avg_growth_pct").isNotNull()
    )
    return top_k(means, [F.desc("avg_growth_pct"), F.asc("region")], n)


def avg_target_achievement(targets: DataFrame, salespersons: DataFrame) -> DataFrame:
    """Unweighted mean of the targets sheet's achievement per salesperson name."""
    joined = join_dimension(
        targets.select("salesperson_id", "achievement_pct"),
        salespersons.select("salesperson_id", "salesperson_name"),
        "salesperson_id",
    )
    means = grouped_avg(joined, "salesperson_name", "achievement_pct", "avg_achievement_pct")
    return means.orderBy(F.desc_nulls_last("avg_achievement_pct"), F.asc("salesperson_name"))


def top_return_rate(tx: DataFrame, distributors: DataFrame, n: int = 1) -> DataFrame:
    """Distributor with the highest all-time share of returned rows."""
    totals = tx.groupBy("distributor_id").agg(
        F.count(F.lit(1)).alias("rows"),
        returned_rows().alias("returned"),
    )
    rated = join_after_aggregate(
        totals, distributors.select("distributor_id", "distributor_name"), "distributor_id"
    ).select(
        "distributor_id",
        "distributor_name",
        pct_or("returned", "rows", None).alias("return_rate_pct"),
    )
    order = [F.desc("return_rate_pct"), F.asc("distributor_id"), F.asc("distributor_name")]
    return top_k(rated, order, n).select("distributor_name", "return_rate_pct")


def rolling_category_revenue(
    tx: DataFrame, products: DataFrame, calendar: DataFrame, periods: int = 3
) -> DataFrame:
    """Monthly revenue per category and its trailing sum over `periods` rows."""
    monthly = (
        join_star_calendar(
            daily_revenue(tx, "product_id"),
            products.select("product_id", "category"),
            "product_id",
            calendar,
            "year",
            "month",
        )
        .groupBy("category", "year", "month")
        .agg(F.sum("rev").alias("rev"))
    )
    out = monthly.select(
        "category",
        "year",
        "month",
        F.col("rev").cast("double").alias("revenue"),
        rolling_sum("rev", ["category"], ["year", "month"], periods)
        .cast("double")
        .alias("rolling_3m_revenue"),
    )
    return sort_ascending(out, ["category", "year", "month"])


def region_monthly_revenue(tx: DataFrame, distributors: DataFrame) -> DataFrame:
    """Monthly revenue, profit, transactions and returns per distributor region."""
    joined = tx.select(
        "distributor_id",
        "transaction_id",
        "transaction_date",
        "revenue_ngn",
        "gross_profit_ngn",
        "is_returned",
    ).join(distributors.select("distributor_id", "region"), "distributor_id", "left")
    totals = totals_with_distinct(
        joined,
        [
            "region",
            year_of("transaction_date").alias("year"),
            month_of("transaction_date").alias("month"),
        ],
        [
            money_sum("revenue_ngn").alias("revenue_ngn"),
            money_sum("gross_profit_ngn").alias("gross_profit_ngn"),
            returned_rows().alias("returns"),
        ],
        name="transactions",
    )
    return totals.select(
        "region", "year", "month", "revenue_ngn", "gross_profit_ngn", "transactions", "returns"
    )


def category_yoy_growth(
    tx: DataFrame, products: DataFrame, calendar: DataFrame, year: int = 2025
) -> DataFrame:
    """Revenue per category and calendar month, this year against the last."""
    cal = calendar.filter(F.col("year").isin(year - 1, year))
    joined = _with_calendar(daily_revenue_within(tx, "product_id", cal), cal, "year", "month").join(
        products.select("product_id", "category"), "product_id"
    )
    zero = F.lit(0).cast(MONEY)
    sums = joined.groupBy("category", "month").agg(
        F.coalesce(F.sum(F.when(F.col("year") == year - 1, F.col("rev"))), zero)
        .cast("double")
        .alias("revenue_prior"),
        F.coalesce(F.sum(F.when(F.col("year") == year, F.col("rev"))), zero)
        .cast("double")
        .alias("revenue_current"),
    )
    return sums.withColumn(
        "growth_pct", growth_pct("revenue_current", "revenue_prior")
    )


def _monthly_by(tx: DataFrame, key: str) -> DataFrame:
    return tx.groupBy(
        key,
        year_of("transaction_date").alias("year"),
        month_of("transaction_date").alias("month"),
    ).agg(_dec_sum("revenue_ngn").alias("rev"))


def salesperson_mom_growth(tx: DataFrame) -> DataFrame:
    """Change against the calendar month just before; gaps are not bridged."""
    monthly = _monthly_by(tx, "salesperson_id").withColumn(
        "idx", month_index("year", "month")
    )
    w = Window.partitionBy("salesperson_id").orderBy("idx")
    prev = F.when(F.lag("idx").over(w) == F.col("idx") - 1, F.lag("rev").over(w))
    out = monthly.select(
        "salesperson_id",
        "year",
        "month",
        F.col("rev").cast("double").alias("revenue_ngn"),
        prev.cast("double").alias("prev_revenue_ngn"),
    )
    return out.withColumn(
        "growth_pct", growth_pct("revenue_ngn", "prev_revenue_ngn")
    )


def distributor_rolling_revenue(tx: DataFrame, months: int = 3) -> DataFrame:
    """Monthly revenue and a sum over this and the previous calendar months."""
    monthly = _monthly_by(tx, "distributor_id").withColumn(
        "idx", month_index("year", "month")
    )
    w = (
        Window.partitionBy("distributor_id")
        .orderBy("idx")
        .rangeBetween(-(months - 1), 0)
    )
    return monthly.select(
        "distributor_id",
        "year",
        "month",
        F.col("rev").cast("double").alias("revenue_ngn"),
        F.sum("rev").over(w).cast("double").alias("rolling_3m_revenue_ngn"),
        F.count(F.lit(1)).over(w).alias("months_with_sales"),
    )


def target_gap_report(sales_performance: DataFrame) -> DataFrame:
    """Salesperson months below target, with the shortfall in naira."""
    return sales_performance.filter(
        F.col("target_revenue_ngn").isNotNull() & (F.col("achievement_pct") < 100)
    ).select(
        "salesperson_id",
        "salesperson_name",
        "year",
        "month",
        "target_revenue_ngn",
        "actual_revenue_ngn",
        "achievement_pct",
        (F.col("target_revenue_ngn") - F.col("actual_revenue_ngn")).alias("gap_ngn"),
    )


def product_return_rates(tx: DataFrame) -> DataFrame:
    """All-time return rate and returned revenue per product id."""
    returned = F.col("is_returned")
    return tx.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(returned).cast("bigint").alias("returned_rows"),
        F.coalesce(
            money_sum(F.when(returned, F.col("revenue_ngn"))), F.lit(0.0)
        ).alias("returned_revenue_ngn"),
    ).select(
        "product_id",
        "rows",
        "returned_rows",
        pct_or("returned_rows", "rows", None).alias("return_rate_pct"),
        "returned_revenue_ngn",
    )


def payment_method_mix(tx: DataFrame) -> DataFrame:
    """Share of each month's revenue taken by each payment method."""
    by_method = _monthly_by(tx, "payment_method")
    month_total = F.sum("rev").over(Window.partitionBy("year", "month"))
    out = by_method.select(
        "year",
        "month",
        "payment_method",
        F.col("rev").cast("double").alias("revenue_ngn"),
        month_total.cast("double").alias("total"),
    )
    return out.select(
        "year",
        "month",
        "payment_method",
        "revenue_ngn",
        F.when(F.col("total") != 0, F.col("revenue_ngn") / F.col("total") * 100).alias(
            "share_pct"
        ),
    )


def monthly_salesperson_rank(tx: DataFrame) -> DataFrame:
    """Competition rank of salespersons by revenue within each month."""
    monthly = _monthly_by(tx, "salesperson_id")
    w = Window.partitionBy("year", "month")
    return monthly.select(
        "year",
        "month",
        "salesperson_id",
        F.col("rev").cast("double").alias("revenue_ngn"),
        F.rank().over(w.orderBy(F.desc("rev"))).cast("bigint").alias("rank"),
        F.count(F.lit(1)).over(w).alias("salespersons"),
    )


def inactive_entity_sales(
    tx: DataFrame, products: DataFrame, distributors: DataFrame
) -> DataFrame:
    """Sales booked against product or distributor ids flagged inactive."""

    def one(entity: str, dim: DataFrame, key: str) -> DataFrame:
        inactive = dim.filter(F.col("is_active") == F.lit(False)).select(key)
        return (
            tx.join(inactive, key, "left_semi")
            .groupBy(key)
            .agg(
                F.count(F.lit(1)).alias("rows"),
                money_sum("revenue_ngn").alias("revenue_ngn"),
                F.max("transaction_date").alias("last_date"),
            )
            .select(
                F.lit(entity).alias("entity_type"),
                F.col(key).alias("entity_id"),
                "rows",
                "revenue_ngn",
                "last_date",
            )
        )

    return one("product", products, "product_id").unionByName(
        one("distributor", distributors, "distributor_id")
    )


def top_products_per_category(
    tx: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    year: int = 2025,
    k: int = 3,
) -> DataFrame:
    """The k best-selling product ids of every category in one year."""
    cal = calendar.filter(F.col("year") == year)
    totals = (
        _with_calendar(daily_revenue_within(tx, "product_id", cal), cal)
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("category", "product_id")
        .agg(F.sum("rev").alias("rev"))
    )
    w = Window.partitionBy("category").orderBy(F.desc("rev"), F.asc("product_id"))
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .filter(F.col("rank") <= k)
        .select(
            "category",
            "rank",
            "product_id",
            F.col("rev").cast("double").alias("total_revenue"),
        )
    )


def target_vs_actual_reconciliation(targets: DataFrame, tx: DataFrame) -> DataFrame:
    """Each target row's own actual against revenue summed from transactions."""
    monthly = _monthly_by(tx, "salesperson_id")
    joined = targets.select(
        "record_id",
        "salesperson_id",
        "year",
        "month",
        F.col("actual_revenue_ngn").alias("sheet_actual_ngn"),
    ).join(monthly, ["salesperson_id", "year", "month"], "left")
    tx_rev = F.coalesce(F.col("rev").cast("double"), F.lit(0.0))
    return joined.select(
        "record_id",
        "salesperson_id",
        "year",
        "month",
        "sheet_actual_ngn",
        tx_rev.alias("transactions_revenue_ngn"),
        (F.col("sheet_actual_ngn") - tx_rev).alias("difference_ngn"),
    )


def discount_depth_by_category(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue given away in discounts per category and year."""
    yearly = (
        tx.filter(
            F.col("revenue_ngn").isNotNull() & F.col("discount_amount_ngn").isNotNull()
        )
        .groupBy("product_id", year_of("transaction_date").alias("year"))
        .agg(
            _dec_sum("revenue_ngn").alias("rev"),
            _dec_sum("discount_amount_ngn").alias("disc"),
        )
    )
    sums = (
        yearly.join(products.select("product_id", "category"), "product_id")
        .groupBy("category", "year")
        .agg(
            F.sum("rev").cast("double").alias("revenue_ngn"),
            F.sum("disc").cast("double").alias("discount_ngn"),
            (F.sum("rev") + F.sum("disc")).cast("double").alias("gross"),
        )
    )
    return sums.select(
        "category",
        "year",
        "revenue_ngn",
        "discount_ngn",
        F.when(F.col("gross") != 0, F.col("discount_ngn") / F.col("gross") * 100).alias(
            "discount_share_pct"
        ),
    )


def ytd_target_tracking(tx: DataFrame, targets: DataFrame) -> DataFrame:
    """Year-to-date revenue against year-to-date target per salesperson month.

    Targets that cannot be placed in a year-to-date (NULL year, month outside
    1..12) are ignored.
    """
    keys = ["salesperson_id", "year", "month"]
    sales = _monthly_by(tx, "salesperson_id")
    goals = (
        targets.filter(F.col("year").isNotNull() & F.col("month").between(1, 12))
        .groupBy(*keys)
        .agg(_dec_sum("target_revenue_ngn").alias("tgt"))
    )
    zero = F.lit(0).cast(MONEY)
    months = sales.join(goals, keys, "full").select(
        *keys,
        F.coalesce("rev", zero).alias("rev"),
        F.coalesce("tgt", zero).alias("tgt"),
    )
    w = (
        Window.partitionBy("salesperson_id", "year")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    out = months.select(
        *keys,
        F.sum("rev").over(w).cast("double").alias("ytd_revenue_ngn"),
        F.sum("tgt").over(w).cast("double").alias("ytd_target_ngn"),
    )
    return out.withColumn(
        "ytd_achievement_pct",
        F.when(
            F.col("ytd_target_ngn") != 0,
            F.col("ytd_revenue_ngn") / F.col("ytd_target_ngn") * 100,
        ),
    )


def dormant_distributors(
    tx: DataFrame,
    distributors: DataFrame,
    as_of: str | dt.date = DEFAULT_AS_OF,
    dormant_days: int = 90,
) -> DataFrame:
    """Distributors whose latest sale is older than `dormant_days`, or absent."""
    last = tx.groupBy("distributor_id").agg(
        F.max("transaction_date").alias("last_sale_date")
    )
    days = F.datediff(F.lit(to_date(as_of)), F.col("last_sale_date")).cast("bigint")
    return (
        distributors.select("distributor_id")
        .distinct()
        .join(last, "distributor_id", "left")
        .select(
            "distributor_id",
            "last_sale_date",
            days.alias("days_since_last_sale"),
            (F.col("last_sale_date").isNull() | (days > dormant_days)).alias(
                "is_dormant"
            ),
        )
    )


def _one_row_per_id(dim: DataFrame, key: str, *attributes: str) -> DataFrame:
    """A dimension reduced to one row per id: the least value of each attribute."""
    return dim.filter(F.col(key).isNotNull()).groupBy(key).agg(
        *[F.min(a).alias(a) for a in attributes]
    )


def distributor_onboarding_cohorts(tx: DataFrame, distributors: DataFrame) -> DataFrame:
    """Revenue of each onboarding-quarter cohort by months since onboarding.

    A distributor belongs to the quarter of its (earliest) onboarding date;
    months_since_onboarding counts calendar months from the onboarding month
    to the sales month (negative for sales booked before onboarding).
    """
    monthly = _monthly_by(tx, "distributor_id").withColumn("idx", month_index("year", "month"))
    outlets = _one_row_per_id(distributors, "distributor_id", "onboarding_date")
    joined = monthly.join(outlets, "distributor_id")
    onboard = F.col("onboarding_date")
    cohort = F.concat(F.year(onboard).cast("string"), F.lit("-Q"), F.quarter(onboard).cast("string"))
    offset = F.col("idx") - month_index(F.year(onboard), F.month(onboard))
    return (
        joined.groupBy(cohort.alias("cohort_quarter"), offset.cast("bigint").alias("months_since_onboarding"))
        .agg(
            F.count(F.lit(1)).alias("active_distributors"),
            F.sum("rev").cast("double").alias("revenue_ngn"),
        )
    )


def salesperson_territory_mix(
    tx: DataFrame, salespersons: DataFrame, distributors: DataFrame
) -> DataFrame:
    """How much of each salesperson's revenue is sold inside their own territory.

    A sale is in territory when its distributor's region equals the
    salesperson's region, out of territory when it differs, and unplaced when
    the distributor or salesperson has no staged row.
    """
    pairs = tx.groupBy("salesperson_id", "distributor_id").agg(_dec_sum("revenue_ngn").alias("rev"))
    outlets = _one_row_per_id(distributors, "distributor_id", "region")
    people = _one_row_per_id(salespersons, "salesperson_id", "region").withColumnRenamed(
        "region", "territory"
    )
    placed = pairs.join(outlets, "distributor_id", "left").join(people, "salesperson_id", "left")
    known = F.col("region").isNotNull() & F.col("territory").isNotNull()
    inside = known & (F.col("region") == F.col("territory"))
    outside = known & (F.col("region") != F.col("territory"))
    zero = F.lit(0).cast(MONEY)

    def part(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("rev"))), zero).cast("double")

    sums = placed.groupBy("salesperson_id").agg(
        F.sum("rev").cast("double").alias("revenue_ngn"),
        part(inside).alias("in_territory_ngn"),
        part(outside).alias("out_of_territory_ngn"),
        part(~known).alias("unplaced_ngn"),
    )
    return sums.withColumn(
        "in_territory_pct", pct_or("in_territory_ngn", "revenue_ngn", None)
    )


def product_price_realisation(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Booked revenue per unit against the catalogue price, per product and month."""
    monthly = tx.groupBy(
        "product_id",
        year_of("transaction_date").alias("year"),
        month_of("transaction_date").alias("month"),
    ).agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        money_sum("revenue_ngn").alias("revenue_ngn"),
    )
    catalogue = _one_row_per_id(products, "product_id", "unit_price_ngn")
    booked = F.when(F.col("quantity") > 0, F.col("revenue_ngn") / F.col("quantity"))
    out = monthly.join(catalogue, "product_id").select(
        "product_id",
        "year",
        "month",
        "quantity",
        "revenue_ngn",
        booked.alias("booked_unit_price_ngn"),
        F.col("unit_price_ngn").alias("catalogue_unit_price_ngn"),
    )
    return out.withColumn(
        "realisation_pct",
        pct_or("booked_unit_price_ngn", "catalogue_unit_price_ngn", None),
    )


def distributor_churn_report(
    tx: DataFrame,
    as_of: str | dt.date = DEFAULT_AS_OF,
    min_active_months: int = 3,
    min_quiet_months: int = 2,
) -> DataFrame:
    """Distributors that sold for a while and then stopped.

    A distributor churned when it has at least `min_active_months` months
    with sales and none in the last `min_quiet_months` calendar months up to
    and including the run date's month; quiet_months counts the months since
    its last sale. The lost run-rate is the mean revenue of its last three
    active months. 'Unknown' is not a distributor and is left out.
    """
    run = to_date(as_of)
    run_idx = run.year * 12 + run.month - 1
    monthly = (
        _monthly_by(tx.filter(F.col("distributor_id") != "Unknown"), "distributor_id")
        .withColumn("idx", month_index("year", "month"))
    )
    recent = F.row_number().over(Window.partitionBy("distributor_id").orderBy(F.desc("idx")))
    ranked = monthly.withColumn("recent", recent)
    summary = ranked.groupBy("distributor_id").agg(
        F.count(F.lit(1)).alias("active_months"),
        F.min("idx").alias("first_idx"),
        F.max("idx").alias("last_idx"),
        F.sum(F.when(F.col("recent") <= 3, F.col("rev"))).alias("last3"),
        F.count(F.when(F.col("recent") <= 3, F.lit(1))).alias("n3"),
    )
    quiet = (F.lit(run_idx) - F.col("last_idx")).cast("bigint")
    return summary.filter(
        (F.col("active_months") >= min_active_months) & (quiet >= min_quiet_months)
    ).select(
        "distributor_id",
        F.col("active_months").cast("bigint").alias("active_months"),
        F.floor(F.col("first_idx") / 12).cast("bigint").alias("first_year"),
        (F.col("first_idx") % 12 + 1).cast("bigint").alias("first_month"),
        F.floor(F.col("last_idx") / 12).cast("bigint").alias("last_year"),
        (F.col("last_idx") % 12 + 1).cast("bigint").alias("last_month"),
        quiet.alias("quiet_months"),
        (F.col("last3").cast("double") / F.col("n3")).alias("lost_run_rate_ngn"),
    )


def delivery_status_backlog(
    tx: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, status: str = "In Transit"
) -> DataFrame:
    """Sales still in transit, per distributor and sale month, with their age."""
    run = F.lit(to_date(as_of))
    pending = tx.filter(F.col("delivery_status") == status)
    return pending.groupBy(
        "distributor_id",
        year_of("transaction_date").alias("year"),
        month_of("transaction_date").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        money_sum("revenue_ngn").alias("revenue_ngn"),
        F.min("transaction_date").alias("oldest_sale_date"),
        F.max(F.datediff(run, F.col("transaction_date"))).cast("bigint").alias("max_age_days"),
    )


def payment_terms_exposure(tx: DataFrame, method: str = "Credit", months: int = 3) -> DataFrame:
    """Credit sales per distributor and month against their own recent average.

    trailing_avg_ngn averages the credit revenue of the previous `months`
    calendar months (months without sales count as 0); exposure_ratio is the
    month's credit revenue over that average, NULL when the average is 0.
    """
    monthly = tx.groupBy(
        "distributor_id",
        year_of("transaction_date").alias("year"),
        month_of("transaction_date").alias("month"),
    ).agg(
        _dec_sum("revenue_ngn").alias("rev"),
        F.coalesce(
            F.sum(F.when(F.col("payment_method") == method, F.col("revenue_ngn").cast(MONEY))),
            F.lit(0).cast(MONEY),
        ).alias("credit"),
    ).withColumn("idx", month_index("year", "month"))
    w = Window.partitionBy("distributor_id").orderBy("idx").rangeBetween(-months, -1)
    trailing = F.coalesce(F.sum("credit").over(w), F.lit(0).cast(MONEY))
    out = monthly.select(
        "distributor_id",
        "year",
        "month",
        F.col("rev").cast("double").alias("revenue_ngn"),
        F.col("credit").cast("double").alias("credit_revenue_ngn"),
        (trailing.cast("double") / months).alias("trailing_avg_ngn"),
    )
    return out.select(
        "*",
        pct_or("credit_revenue_ngn", "revenue_ngn", None).alias("credit_share_pct"),
        F.when(
            F.col("trailing_avg_ngn") > 0,
            F.col("credit_revenue_ngn") / F.col("trailing_avg_ngn"),
        ).alias("exposure_ratio"),
    )
