"""Stored tables and marts follow their input when it is replaced."""

from __future__ import annotations

from tables import assert_same_rows, data_dir, rows_of

from salesmart.plans import jobs
from salesmart.plans.warehouse import Warehouse


def test_a_new_version_brings_its_own_columns(spark):
    wh = Warehouse(spark)
    for columns in (["id"], ["id", "id * 2 AS x"], ["CAST(id AS string) AS x"]):
        wanted = spark.range(3).selectExpr(*columns)
        wh.publish(wanted, "raw", "changing")
        assert wh.table("raw", "changing").dtypes == wanted.dtypes
        assert_same_rows(rows_of(wh.table("raw", "changing")), rows_of(wanted))


def test_incremental_mart_follows_source_and_run_date(spark):
    first, other = data_dir("sf0.001"), data_dir("odd")
    wanted = rows_of(jobs.incremental_marts_refresh(spark, first))
    assert rows_of(jobs.incremental_marts_refresh(spark, other)) != wanted
    assert rows_of(jobs.incremental_marts_refresh(spark, first)) == wanted
    earlier = rows_of(jobs.incremental_marts_refresh(spark, first, "2024-06-30"))
    assert earlier and {r[:2] for r in earlier} != {r[:2] for r in wanted} or len(earlier) < len(wanted)


def test_stream_notices_a_replaced_feed(spark, scratch):
    feed = spark.read.parquet(f"{data_dir('sf0.001')}/raw_transaction_updates.parquet")
    path = f"{scratch}/replaced/raw_transaction_updates.parquet"
    feed.limit(5).write.parquet(path)
    few = jobs.stream_feed_ingest(spark, f"{scratch}/replaced").count()
    feed.write.mode("overwrite").parquet(path)
    assert jobs.stream_feed_ingest(spark, f"{scratch}/replaced").count() > few
