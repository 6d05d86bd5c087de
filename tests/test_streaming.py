"""Feed streams: the final state must not depend on micro-batch cuts or restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from tables import assert_same_rows, data_dir, duck, rows_of
from pyspark.sql import functions as F

from salesmart.operators import reference_sql
from salesmart.sources.raw import FEED_SCHEMA
from salesmart.streaming import feed_stream

AS_OF = dt.date(2026, 1, 31)


@pytest.fixture(scope="module")
def split_feed(spark, scratch):
    """The odd feed cut into many files, in delivery order, landing in two waves."""
    feed = spark.read.parquet(os.path.join(data_dir("odd"), "raw_transaction_updates.parquet"))
    staging_dir = f"{scratch}/feed_parts"
    feed.repartitionByRange(12, "delivered_at", "batch_id").write.parquet(staging_dir)
    parts = sorted(glob.glob(f"{staging_dir}/part-*.parquet"))
    return parts


def _land(parts, landing):
    os.makedirs(landing, exist_ok=True)
    for i, p in enumerate(parts):
        target = os.path.join(landing, f"{i:03d}-{os.path.basename(p)}")
        if not os.path.exists(target):
            os.link(p, target)


def _expected(name):
    con = duck(data_dir("odd"))
    res = con.execute(reference_sql(name))
    return res.fetchall()


RUNS = {
    "stream_feed_ingest": lambda s, src, out: feed_stream.run_feed_ingest(
        s, src, out, max_files_per_trigger=1
    ),
    "stream_upsert_latest": lambda s, src, out: feed_stream.run_upsert_latest(
        s, src, out, max_files_per_trigger=1
    ),
    "stream_daily_revenue_watermark": lambda s, src, out: feed_stream.run_daily_revenue_watermark(
        s, src, out, AS_OF, max_files_per_trigger=1
    ),
    "stream_distributor_month_revenue": lambda s, src, out: feed_stream.run_distributor_month_revenue(
        s, src, out, AS_OF, max_files_per_trigger=1
    ),
}


@pytest.mark.parametrize("name", sorted(RUNS))
def test_stream_survives_cuts_and_restart(spark, scratch, split_feed, name):
    landing = f"{scratch}/landing_{name}"
    out = f"{scratch}/stream_{name}"
    half = len(split_feed) // 2
    _land(split_feed[:half], landing)
    RUNS[name](spark, landing, out)  # first run stops after the first wave
    _land(split_feed, landing)
    result = RUNS[name](spark, landing, out)  # restart picks up the rest
    assert_same_rows(rows_of(result), _expected(name))


@pytest.mark.parametrize(
    "name, checkpoint",
    [
        ("stream_distributor_month_revenue", "distributor_month_revenue"),
        ("stream_upsert_latest", "latest_versions"),
    ],
)
def test_replayed_epoch_is_not_counted_twice(spark, scratch, split_feed, name, checkpoint):
    landing = f"{scratch}/landing_replay_{checkpoint}"
    out = f"{scratch}/stream_replay_{checkpoint}"
    _land(split_feed, landing)
    run = RUNS[name]
    first = rows_of(run(spark, landing, out))
    # Forget the stream's record of finishing its last micro-batch, as a
    # driver lost after the sink wrote but before the commit would.
    commits = sorted(
        glob.glob(f"{out}/_checkpoints/{checkpoint}/commits/[0-9]*"),
        key=lambda p: int(os.path.basename(p)),
    )
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    again = rows_of(run(spark, landing, out))
    assert_same_rows(again, first)


def test_feed_schema_matches_table(spark):
    feed = spark.read.parquet(os.path.join(data_dir("sf0.001"), "raw_transaction_updates.parquet"))
    assert [f.name for f in feed.schema] == [f.name for f in FEED_SCHEMA]
    assert feed.filter(F.col("delivered_at").isNull()).count() == 0


def test_latest_versions_replace_earlier_ones_and_conflicts_are_set_aside(spark, scratch):
    landing, out = f"{scratch}/landing_versions", f"{scratch}/stream_versions"
    columns = ["transaction_id", "quantity", "delivered_at"]

    def deliver(*rows):
        """Made-up deliveries of (id, quantity, day)."""
        values = [(i, q, dt.datetime(2025, 1, day)) for i, q, day in rows]
        df = spark.createDataFrame(values, "transaction_id string, quantity long, delivered_at timestamp_ntz")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA if f.name not in columns]
        df.select(*columns, *missing).coalesce(1).write.mode("append").parquet(landing)
        table = feed_stream.run_upsert_latest(spark, landing, out)
        held = feed_stream.current_latest(spark, out)[1]
        return [sorted((r.transaction_id, r.quantity) for r in df.collect()) for df in (table, held)]

    assert deliver(("a", 1, 2), ("a", 1, 2), ("b", 1, 2), (None, 1, 2)) == [[("a", 1), ("b", 1)], []]
    assert deliver(("a", 9, 1), ("b", 2, 2), ("c", 1, 1)) == [[("a", 1), ("c", 1)], [("b", 1), ("b", 2)]]
    assert deliver(("b", 3, 2)) == [[("a", 1), ("c", 1)], [("b", 1), ("b", 2), ("b", 3)]]
    assert deliver(("b", 4, 3), ("c", 2, 4)) == [[("a", 1), ("b", 4), ("c", 2)], []]


def test_feed_ingest_splits_every_row(spark, scratch, split_feed):
    landing = f"{scratch}/landing_ingest_split"
    out = f"{scratch}/stream_ingest_split"
    _land(split_feed, landing)
    staged = RUNS["stream_feed_ingest"](spark, landing, out)
    rejected = spark.read.parquet(f"{out}/rejected")
    total = spark.read.parquet(landing).count()
    assert staged.count() + rejected.count() == total
    assert rejected.filter(F.col("reason").isNull()).count() == 0
    assert rejected.filter(F.col("reason") == "transaction_date in future").count() > 0
