"""The late-delivery feed: lateness, batch validation, redelivery and merging.

Feed rows restate or add transactions, arrive in batches and are sometimes
delivered twice. The merge keeps, per transaction id, the version with the
latest delivery; versions tied at that delivery that disagree are set aside
for review instead of being picked arbitrarily.

The merge is one aggregation per id: the latest delivery's greatest and
least full row are found together (struct ordering), and the id conflicts
exactly when the two differ. Map-side combining collapses repeats before the
shuffle, and no id's versions are ever gathered into a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.measures import MONEY, as_date, month_of, pct_or, year_of
from salesmart.operators.staging import kept_flag, rejection_reason
from salesmart.sources.raw import TRANSACTION_FIELDS

TRANSACTION_COLUMNS = [name for name, _ in TRANSACTION_FIELDS]
FEED_COLUMNS = TRANSACTION_COLUMNS + ["delivered_at", "batch_id"]


def late_arrival_report(feed: DataFrame, late_after_days: int = 7) -> DataFrame:
    """How many days after the sale each feed row arrives, per sales month."""
    lag = F.datediff(as_date("delivered_at"), as_date("transaction_date")).cast("bigint")
    rows = feed.filter(F.col("transaction_date").isNotNull()).select(
        year_of("transaction_date").alias("year"),
        month_of("transaction_date").alias("month"),
        lag.alias("lag_days"),
        "revenue_ngn",
    )
    late = F.col("lag_days") > late_after_days
    return rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("feed_rows"),
        F.count_if(late).cast("bigint").alias("late_rows"),
        F.max("lag_days").alias("max_lag_days"),
        F.coalesce(
            F.sum(F.when(late, F.col("revenue_ngn").cast(MONEY))), F.lit(0).cast(MONEY)
        )
        .cast("double")
        .alias("late_revenue_ngn"),
    )


def delivery_kept(feed: DataFrame) -> Column:
    """Staging verdict for a feed row, judged on the day it was delivered."""
    return kept_flag("stg_transactions", as_date("delivered_at"))


def feed_batch_validation(feed: DataFrame, max_reject_pct: float = 5.0) -> DataFrame:
    """Per delivery batch: rows staging would keep or reject, and a verdict."""
    counts = feed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delivery_kept(feed)).cast("bigint").alias("kept_rows"),
    )
    rejected = F.col("rows") - F.col("kept_rows")
    pct = pct_or(rejected, "rows", None)
    return counts.select(
        "batch_id",
        "rows",
        "kept_rows",
        rejected.alias("rejected_rows"),
        pct.alias("reject_pct"),
        F.when(pct <= max_reject_pct, "ok").otherwise("rejected").alias("status"),
    )


def rejected_deliveries(feed: DataFrame) -> DataFrame:
    """Feed rows that staging would reject on their delivery day, with the rule broken."""
    reason = rejection_reason("stg_transactions", as_date("delivered_at"))
    return feed.filter(~delivery_kept(feed)).withColumn("reason", reason)


def feed_batch_dedup(feed: DataFrame, same_row: list[str] | None = None) -> DataFrame:
    """Per batch: rows received, distinct rows, and rows already delivered.

    Rows are the same delivery when equal in all `same_row` columns (default:
    every feed column, NULLs equal). The first copy -- in the batch with the
    earliest first delivery, then the smallest batch id -- is the original;
    every other copy is a redelivery.
    """
    same_row = same_row or FEED_COLUMNS
    group = list(dict.fromkeys(same_row + ["batch_id"]))
    order = feed.groupBy("batch_id").agg(F.min("delivered_at").alias("first_at"))
    copies = feed.groupBy(*group).agg(F.count(F.lit(1)).alias("copies"))
    if "batch_id" in same_row:
        first_batch = F.lit(True)
    else:
        # The original is the copy whose batch comes first for that row.
        ranked = copies.join(order, "batch_id").withColumn(
            "rank_key", F.struct("first_at", "batch_id")
        )
        first = F.min("rank_key").over(Window.partitionBy(*same_row))
        copies = ranked.withColumn("is_first", F.col("rank_key") == first)
        first_batch = F.col("is_first")
    redelivered = F.col("copies") - F.when(first_batch, 1).otherwise(0)
    return copies.groupBy("batch_id").agg(
        F.sum("copies").cast("bigint").alias("rows_received"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(redelivered).cast("bigint").alias("redelivered_rows"),
    )


def distinct_deliveries(feed: DataFrame) -> DataFrame:
    """The feed with every redelivered copy removed (all columns, NULLs equal)."""
    return feed.dropDuplicates(FEED_COLUMNS)


def _candidates(base: DataFrame, feed: DataFrame) -> DataFrame:
    """Base rows (never delivered) and feed rows, with a non-null id."""
    base_rows = base.select(
        *TRANSACTION_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("delivered_at")
    )
    return (
        base_rows.unionByName(feed.select(*TRANSACTION_COLUMNS, "delivered_at"))
        .filter(F.col("transaction_id").isNotNull())
    )


def _latest_versions(candidates: DataFrame) -> DataFrame:
    """Per id: the latest delivery and its greatest and least full row."""
    # NULL delivery (base rows) sorts before every real delivery.
    stamp = F.coalesce(
        F.unix_micros(F.col("delivered_at").cast("timestamp")), F.lit(-(2**62))
    )
    values = F.struct(*[F.col(c) for c in TRANSACTION_COLUMNS])
    return candidates.groupBy("transaction_id").agg(
        F.max(F.struct(stamp.alias("k"), values.alias("v"), F.col("delivered_at").alias("d"))).alias("hi"),
        F.min(F.struct((-stamp).alias("k"), values.alias("v"))).alias("lo"),
    )


def merge_latest(base: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge the feed into the transactions by id, newest delivery winning.

    Returns (merged, conflicted_ids): merged holds one row per id whose latest
    versions agree, with the 16 transaction columns and that delivered_at;
    conflicted_ids lists the ids left out with their latest delivery time.
    """
    latest = _latest_versions(_candidates(base, feed))
    agree = F.col("hi.v").eqNullSafe(F.col("lo.v"))
    merged = latest.filter(agree).select(
        *[F.col(f"hi.v.{c}").alias(c) for c in TRANSACTION_COLUMNS],
        F.col("hi.d").alias("delivered_at"),
    )
    conflicted = latest.filter(~agree).select(
        "transaction_id", F.col("hi.d").alias("delivered_at")
    )
    return merged, conflicted


def conflicting_versions(base: DataFrame, feed: DataFrame, conflicted: DataFrame) -> DataFrame:
    """All distinct latest versions of the conflicted ids, for review."""
    cands = _candidates(base, feed)
    return (
        cands.join(
            conflicted,
            (cands["transaction_id"] == conflicted["transaction_id"])
            & cands["delivered_at"].eqNullSafe(conflicted["delivered_at"]),
            "left_semi",
        )
        .dropDuplicates(TRANSACTION_COLUMNS + ["delivered_at"])
    )
