"""Incremental refresh of the distributor mart after a feed delivery.

Only ids present in a delivery can change, appear or disappear, so only the
sales months holding their old or new versions can change in the mart. The
refresh therefore:

1. merges just the delivered ids (base rows and earlier deliveries semi-joined
   to them) and stages them, to find the months their versions count in before
   and after; versions that staging rejects touch no month;
2. turns those months -- a set bounded by the calendar, not by the data --
   into ``transaction_date`` range predicates, which reach the parquet scan;
3. re-merges only the ids that have any version in those months, recomputes
   the mart for those months and replaces just their partitions of the
   stored mart (partitioned by year and month); other months keep their
   files, and a touched month that lost all its rows loses its partition.

The result equals a full rebuild. Applied batch ids are logged with
the source, so delivering the same feed again is a no-op.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import feed as feed_ops
from salesmart.operators import marts, staging
from salesmart.operators.staging import DEFAULT_AS_OF
from salesmart.plans.warehouse import Warehouse

MART = ("marts", "distributor_summary_incremental")
PARTITIONS = ["year", "month"]
APPLIED = ("marts", "applied_deliveries")


def _staged(merged: DataFrame, as_of) -> DataFrame:
    return staging.stage("stg_transactions", merged.drop("delivered_at"), as_of)


def _mart(merged: DataFrame, distributors: DataFrame, as_of) -> DataFrame:
    return marts.distributor_summary_unsorted(_staged(merged, as_of), distributors)


def _stored(wh: Warehouse) -> DataFrame:
    """The stored mart in its published column order (partition columns move last on disk)."""
    return wh.table(*MART).select(*marts.DISTRIBUTOR_SUMMARY_COLUMNS)


def _month_ranges(months: list[tuple[int, int]]) -> Column:
    """transaction_date within any of the given (year, month) months."""
    cond = None
    for year, month in months:
        start = dt.datetime(year, month, 1)
        end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
        c = (F.col("transaction_date") >= F.lit(start).cast("timestamp_ntz")) & (
            F.col("transaction_date") < F.lit(end).cast("timestamp_ntz")
        )
        cond = c if cond is None else cond | c
    return cond


def _candidates(base: DataFrame, deliveries: DataFrame) -> DataFrame:
    cols = feed_ops.TRANSACTION_COLUMNS
    return base.select(*cols, F.lit(None).cast("timestamp_ntz").alias("delivered_at")).unionByName(
        deliveries.select(*cols, "delivered_at")
    )


def _months_of(staged: DataFrame) -> DataFrame:
    return staged.select(F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month"))


def incremental_marts_refresh(
    spark: SparkSession,
    base: DataFrame,
    feed: DataFrame,
    distributors: DataFrame,
    source: str,
    as_of: str | dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply the feed's unapplied batches to the stored mart; return the mart, sorted.

    `source` identifies everything the stored mart was built from but the feed
    (tables, their state and the run date). There is one stored mart, and a
    mart built from anything else is rebuilt in full first.
    """
    wh = Warehouse(spark)
    empty_log = spark.createDataFrame([], "source string, batch_id string, applied_at timestamp_ntz")
    applied = wh.table(*APPLIED) if wh.exists(*APPLIED) else empty_log
    if applied.isEmpty() or not applied.filter(F.col("source") != source).isEmpty() or not wh.exists(*MART):
        # The log goes first: a refresh that stops here starts over next time.
        wh.publish(empty_log, *APPLIED)
        before, _ = feed_ops.merge_latest(base, feed.limit(0))
        wh.publish(_mart(before, distributors, as_of), *MART, partition_by=PARTITIONS)
        prior = feed.limit(0)
        log = empty_log
    else:
        prior = feed.join(applied.select("batch_id"), "batch_id", "left_semi")
        log = wh.table(*APPLIED)

    pending = feed.join(prior.select("batch_id").distinct(), "batch_id", "left_anti")
    if pending.isEmpty():
        return _stored(wh).orderBy(*marts.distributor_summary_order())

    # 1. Months the delivered ids occupy before and after this delivery.
    ids = pending.filter(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    base_ids = base.join(ids, "transaction_id", "left_semi")
    prior_ids = prior.join(ids, "transaction_id", "left_semi")
    before, _ = feed_ops.merge_latest(base_ids, prior_ids)
    after, _ = feed_ops.merge_latest(base_ids, prior_ids.unionByName(pending))
    touched = _months_of(_staged(before, as_of).unionByName(_staged(after, as_of))).distinct()
    months = [(r.year, r.month) for r in touched.collect()]
    now = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
    new_log = pending.select(F.lit(source).alias("source"), "batch_id").distinct().select(
        "source", "batch_id", now.alias("applied_at")
    )
    if not months:
        wh.publish(log.unionByName(new_log), *APPLIED)
        return _stored(wh).orderBy(*marts.distributor_summary_order())

    # 2-3. Re-merge only ids with a version in those months.
    everything = prior.unionByName(pending)
    in_months = _month_ranges(months)
    candidate_ids = (
        _candidates(base, everything).filter(in_months).select("transaction_id").distinct()
    )
    merged, _ = feed_ops.merge_latest(
        base.join(candidate_ids, "transaction_id", "left_semi"),
        everything.join(candidate_ids, "transaction_id", "left_semi"),
    )
    recomputed = _mart(merged.filter(in_months), distributors, as_of)
    wh.replace_partitions(recomputed, *MART, PARTITIONS, emptied=months)
    wh.publish(log.unionByName(new_log), *APPLIED)
    return _stored(wh).orderBy(*marts.distributor_summary_order())
