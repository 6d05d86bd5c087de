"""Revenue forecast per salesperson for target tracking.

A least-squares linear trend is fitted to each salesperson's monthly revenue
(months with sales only) and extended over the next few calendar months.
The fit is closed form, so it is one grouped aggregate of five running sums
per salesperson -- no per-person model object, no data gathered in one place.
The trend is clipped at zero, and the month's target, when the targets sheet
has one, is shown beside the forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import MONEY, month_of, year_of


def salesperson_revenue_forecast(
    tx: DataFrame, targets: DataFrame, horizon: int = 3
) -> DataFrame:
    """Next `horizon` months of revenue per salesperson from a linear trend."""
    monthly = tx.groupBy(
        "salesperson_id",
        year_of("transaction_date").alias("year"),
        month_of("transaction_date").alias("month"),
    ).agg(F.sum(F.col("revenue_ngn").cast(MONEY)).cast("double").alias("y"))
    x = (F.col("year") * 12 + F.col("month") - 1).cast("double")
    fit = monthly.withColumn("x", x).groupBy("salesperson_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.max("x").alias("last_x"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    model = fit.select(
        "salesperson_id",
        "n",
        "last_x",
        slope.alias("slope"),
        ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("intercept"),
    )
    ahead = model.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    fx = F.col("last_x") + F.col("step")
    predicted = ahead.select(
        "salesperson_id",
        (F.floor(fx / 12)).cast("bigint").alias("year"),
        (fx - F.floor(fx / 12) * 12 + 1).cast("bigint").alias("month"),
        F.greatest(F.col("intercept") + F.col("slope") * fx, F.lit(0.0)).alias(
            "forecast_revenue_ngn"
        ),
        F.col("slope").alias("trend_ngn_per_month"),
        F.col("n").alias("history_months"),
    )
    month_targets = targets.groupBy("salesperson_id", "year", "month").agg(
        F.sum(F.col("target_revenue_ngn").cast(MONEY)).cast("double").alias("target_revenue_ngn")
    )
    return predicted.join(month_targets, ["salesperson_id", "year", "month"], "left")
