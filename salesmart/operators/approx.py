"""Approximate analytics for dashboards over very large volumes.

Sketch-based aggregates (theta sketches for distinct counts, Greenwald-Khanna
for quantiles) merge map-side, so each group ships a fixed-size sketch
through the shuffle instead of its rows or its distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import month_of, year_of

# A theta sketch keeps 2 ** 14 hashes: fewer ids are counted exactly, and more
# within about 1%.
SKETCH_BITS = 14
# Percentile sketch accuracy: rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_transactions(tx: DataFrame, distributors: DataFrame) -> DataFrame:
    """Distinct transaction ids per region and month, estimated by theta sketches.

    A sketch is exact until it is full, so small groups need no second count.
    """
    rows = tx.select(
        "distributor_id",
        "transaction_id",
        year_of("transaction_date").alias("year"),
        month_of("transaction_date").alias("month"),
    ).join(distributors.select("distributor_id", "region"), "distributor_id", "left")
    keys = ["region", "year", "month"]
    return rows.groupBy(*keys).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("transaction_id", SKETCH_BITS)).alias("approx_transactions"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_order_value_quantiles(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of line revenue per category and month."""
    rows = tx.select(
        "product_id",
        "revenue_ngn",
        year_of("transaction_date").alias("year"),
        month_of("transaction_date").alias("month"),
    ).join(products.select("product_id", "category"), "product_id")
    q = F.percentile_approx("revenue_ngn", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        rows.groupBy("category", "year", "month")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(
            "category",
            "year",
            "month",
            "rows",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_top_products(tx: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least `share` of all staged rows, with their counts.

    Per-product counts combine map-side (the hot product becomes one partial
    count per task), so the counts are exact at the cost of one small
    aggregate; the threshold compares with the total row count.
    """
    counts = tx.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_rows"))
    threshold = tx.agg(F.count(F.lit(1)) * share).scalar()
    return counts.filter(F.col("est_rows") >= threshold)


def sample_stored_rows(stored: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Sample of a table as read from its files: each row kept independently with probability `fraction`.

    A row is drawn by its file and its place there, so the same files and seed
    give the same rows however Spark splits the files into tasks.
    """
    drawn = F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed))
    steps = 1_000_000_000
    return stored.filter(F.pmod(drawn, F.lit(steps)) < round(fraction * steps))
