"""Summary tables for dashboards: every subtotal of sales, and quota pacing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesmart.functions.measures import MONEY, UNKNOWN, money_sum
from salesmart.operators.staging import to_date

DIMENSIONS = ["region", "category", "team", "sale_month"]


def _one_value(dimension: DataFrame, key: str, value: str) -> DataFrame:
    """The least value of each key, so that a repeated key never multiplies sales."""
    return dimension.groupBy(key).agg(F.min(value).alias(value))


def sales_cube(
    tx: DataFrame, products: DataFrame, distributors: DataFrame, salespersons: DataFrame
) -> DataFrame:
    """Revenue, quantity, transactions and returns for all 16 groupings of DIMENSIONS.

    A column that is summed over is NULL. Sums are reduced to one row per
    finest group before the cube multiplies rows. Distinct transactions add up
    too, except for ids in several groups: only those go through the cube
    themselves.
    """
    facts = (
        tx.withColumn("sale_month", F.trunc("transaction_date", "month"))
        .groupBy("distributor_id", "product_id", "salesperson_id", "sale_month", "transaction_id")
        .agg(
            F.sum(F.col("revenue_ngn").cast(MONEY)).alias("revenue"),
            F.sum("quantity").alias("quantity"),
            F.count_if("is_returned").alias("returns"),
        )
    )
    rows = facts
    for table, key, value in (
        (distributors, "distributor_id", "region"),
        (products, "product_id", "category"),
        (salespersons, "salesperson_id", "team"),
    ):
        rows = rows.join(_one_value(table, key, value), key, "left")
        rows = rows.withColumn(value, F.coalesce(value, F.lit(UNKNOWN)))

    group = F.struct(*DIMENSIONS)
    ids = rows.groupBy("transaction_id").agg(F.min(group).alias("least"), F.max(group).alias("most"))
    several = F.col("least") != F.col("most")
    single = ids.where(~several).groupBy("least").agg(F.count("*").alias("single_ids")).select("least.*", "single_ids")
    shared = rows.join(ids.where(several), "transaction_id", "left_semi").select(*DIMENSIONS, "transaction_id")
    sums = rows.groupBy(*DIMENSIONS).agg(*[F.sum(c).alias(c) for c in ("revenue", "quantity", "returns")])
    parts = sums.unionByName(single, allowMissingColumns=True).unionByName(shared.distinct(), allowMissingColumns=True)
    return parts.cube(*DIMENSIONS).agg(
        F.sum("revenue").cast("double").alias("revenue_ngn"),
        F.sum("quantity").alias("quantity"),
        (F.coalesce(F.sum("single_ids"), F.lit(0)) + F.count_distinct("transaction_id")).alias("transactions"),
        F.sum("returns").alias("returns"),
    )


def salesperson_quota_pacing(
    tx: DataFrame, targets: DataFrame, calendar: DataFrame, as_of: str | dt.date
) -> DataFrame:
    """Revenue so far against the prorated target, per salesperson and day of as_of's month.

    The month's target is spread over its selling days, the calendar days that
    are no weekend. Days run from the first of the month to as_of.
    """
    last = to_date(as_of)
    first = last.replace(day=1)
    next_month = (first + dt.timedelta(days=31)).replace(day=1)
    in_month = (F.col("date_key") >= F.lit(first)) & (F.col("date_key") < F.lit(next_month))
    # At most 31 dates reach the driver.
    selling = [r[0] for r in calendar.where(in_month & ~F.col("is_weekend")).select("date_key").distinct().collect()]
    dates = [first + dt.timedelta(days=k) for k in range(last.day)]
    days = F.array(*[F.struct(F.lit(d).alias("day"), F.lit(sum(s <= d for s in selling)).alias("elapsed")) for d in dates])

    sales = (
        tx.where(F.col("transaction_date").between(F.lit(first), F.lit(last)))
        .groupBy("salesperson_id", F.col("transaction_date").alias("day"))
        .agg(F.sum(F.col("revenue_ngn").cast(MONEY)).alias("revenue"))
    )
    quotas = (
        targets.where((F.col("year") == first.year) & (F.col("month") == first.month))
        .groupBy("salesperson_id")
        .agg(money_sum("target_revenue_ngn").alias("month_target_ngn"))
    )
    people = sales.select("salesperson_id").union(quotas.select("salesperson_id")).distinct()
    grid = people.select("salesperson_id", F.inline(days))
    so_far = F.sum("revenue").over(Window.partitionBy("salesperson_id").orderBy("day"))
    prorated = F.when(F.lit(len(selling)) > 0, F.col("month_target_ngn") * F.col("elapsed") / max(len(selling), 1))
    return (
        grid.join(sales, ["salesperson_id", "day"], "left")
        .withColumn("revenue_to_date_ngn", F.coalesce(so_far.cast("double"), F.lit(0.0)))
        .join(quotas, "salesperson_id", "left")
        .withColumn("prorated_target_ngn", prorated)
        .select(
            "salesperson_id",
            "day",
            "revenue_to_date_ngn",
            "month_target_ngn",
            "prorated_target_ngn",
            F.when(
                F.col("prorated_target_ngn") != 0, F.col("revenue_to_date_ngn") / F.col("prorated_target_ngn") * 100
            ).alias("pacing_pct"),
        )
    )
