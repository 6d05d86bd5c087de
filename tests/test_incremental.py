"""The incrementally refreshed mart equals a full rebuild after every delivery."""

from __future__ import annotations

import os

from tables import assert_same_rows, data_dir, duck, rows_of
from pyspark.sql import functions as F

from salesmart.operators import feed as feed_ops
from salesmart.operators import reference_sql
from salesmart.plans import incremental
from salesmart.plans.jobs import Inputs
from salesmart.plans.warehouse import Warehouse


def test_two_deliveries_match_full_rebuild(spark):
    folder = data_dir("odd")
    i = Inputs(spark, folder)
    feed = i.feed
    batches = sorted(r.batch_id for r in feed.select("batch_id").distinct().collect())
    first = feed.filter(F.col("batch_id") <= batches[len(batches) // 2])
    source = f"{folder}#two-waves"
    incremental.incremental_marts_refresh(
        spark, i.raw["raw_transactions"], first, i.distributors, source
    )
    result = incremental.incremental_marts_refresh(
        spark, i.raw["raw_transactions"], feed, i.distributors, source
    )
    expected = duck(folder).execute(reference_sql("incremental_marts_refresh")).fetchall()
    assert_same_rows(rows_of(result), expected)
    # Applying the same feed again changes nothing.
    again = incremental.incremental_marts_refresh(
        spark, i.raw["raw_transactions"], feed, i.distributors, source
    )
    assert_same_rows(rows_of(again), expected)
    assert os.path.isdir(folder)


def test_a_delivery_rewrites_only_the_months_it_counts_in(spark):
    i = Inputs(spark, data_dir("sf0.001"))
    base = i.raw["raw_transactions"]
    wh = Warehouse(spark)
    month = F.date_format("transaction_date", "yyyy-MM")
    moved = base.filter((month == "2024-03") & F.col("transaction_id").isNotNull()).limit(1)
    stamp = F.lit("2025-06-01").cast("timestamp_ntz")
    columns = feed_ops.TRANSACTION_COLUMNS
    first = moved.select(*columns, stamp.alias("delivered_at"), F.lit("same").alias("batch_id"))
    later = (stamp + F.expr("INTERVAL 1 DAY")).alias("delivered_at")
    future = moved.withColumn("transaction_date", F.lit("2031-05-01").cast("timestamp_ntz"))
    feed = first.unionByName(future.select(*columns, later, F.lit("future").alias("batch_id")))

    def folders():
        files = wh.table(*incremental.MART).select("year", "month", F.input_file_name().alias("file"))
        return {(r.year, r.month): r.file.rsplit("/", 3)[0] for r in files.distinct().collect()}

    refresh = incremental.incremental_marts_refresh
    refresh(spark, base, first, i.distributors, "months")
    before = folders()
    got = refresh(spark, base, feed, i.distributors, "months")
    after = folders()
    assert {m for m in before if after.get(m) != before[m]} == {(2024, 3)}
    assert after.keys() <= before.keys()
    merged, _ = feed_ops.merge_latest(base, feed)
    assert_same_rows(rows_of(got), rows_of(incremental._mart(merged, i.distributors, incremental.DEFAULT_AS_OF)))
