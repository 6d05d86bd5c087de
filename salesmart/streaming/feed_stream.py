"""Streaming jobs over the late-delivery feed.

The feed is read as a file stream, so new delivery files are picked up as
they land. Every job's final result, after the whole feed has streamed, is
independent of how the feed was cut into micro-batches and survives stops
and restarts:

* appends go to Spark's file sink, whose commit log makes them exactly once;
* the table of latest versions and the running totals are kept by
  ``foreachBatch`` sinks in epoch-versioned folders (``EpochState``), merged
  idempotently, so a replayed micro-batch is never counted twice;
* redelivered rows are dropped by Spark's streaming de-duplication keyed on
  every feed column. No watermark bounds that state: deliveries can arrive
  far out of order, and a watermark would silently drop a late first copy.
  The state holds each distinct delivery once, spread over executors by key;
  on a cluster, use the RocksDB state store provider.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.measures import MONEY, as_date, month_of, year_of
from salesmart.operators.feed import FEED_COLUMNS
from salesmart.operators.staging import kept_flag, rejection_reason, transaction_columns
from salesmart.sources.raw import FEED_SCHEMA
from salesmart.streaming.state import EpochState


def exact_path_glob(path: str) -> str:
    """A glob matching exactly `path`, so a single file can feed a file stream."""
    return f"{path[:-1]}[{path[-1]}]"


def read_feed_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df: DataFrame, checkpoint: str, once: bool, **sink):
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    if "foreach_batch" in sink:
        return writer.foreachBatch(sink["foreach_batch"]).start()
    return writer.format("parquet").outputMode("append").start(sink["path"])


# --- stream_feed_ingest ----------------------------------------------------


def staged_feed(rows: DataFrame) -> DataFrame:
    """Feed rows with the staged columns plus delivery time and batch."""
    return rows.select(*transaction_columns(), "delivered_at", "batch_id")


def delivery_kept() -> Column:
    """Staging rules with the run date = the row's own delivery day."""
    return kept_flag("stg_transactions", as_date("delivered_at"))


def feed_ingest(
    spark: SparkSession,
    source: str,
    out_dir: str,
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append kept feed rows to out_dir/staged and rejected ones to out_dir/rejected."""
    stream = read_feed_stream(spark, source, max_files_per_trigger)
    kept = _start(
        staged_feed(stream.filter(delivery_kept())),
        f"{out_dir}/_checkpoints/staged",
        once,
        path=f"{out_dir}/staged",
    )
    reason = rejection_reason("stg_transactions", as_date("delivered_at"))
    rejected = _start(
        stream.filter(~delivery_kept()).withColumn("reason", reason),
        f"{out_dir}/_checkpoints/rejected",
        once,
        path=f"{out_dir}/rejected",
    )
    return kept, rejected


def run_feed_ingest(spark: SparkSession, source: str, out_dir: str, **options) -> DataFrame:
    for q in feed_ingest(spark, source, out_dir, **options):
        _run(q)
    return spark.read.parquet(f"{out_dir}/staged")


# --- stream_upsert_latest --------------------------------------------------

FEED_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEED_SCHEMA.fields)
LATEST_SCHEMA = f"{FEED_DDL}, conflicting boolean"


def latest_versions(rows: DataFrame) -> DataFrame:
    """Per id the different rows of its latest delivery; `conflicting` if there are several.

    All steps group by the id, so the rows are shuffled once.
    """
    same_id = Window.partitionBy("transaction_id")
    newest = F.max("delivered_at").over(same_id)
    return (
        rows.select(*FEED_COLUMNS, newest.alias("_newest"))
        .filter(F.col("delivered_at").eqNullSafe(F.col("_newest")))
        .dropDuplicates(FEED_COLUMNS)
        .select(*FEED_COLUMNS, (F.count(F.lit(1)).over(same_id) > 1).alias("conflicting"))
    )


def upsert_latest(
    spark: SparkSession,
    source: str,
    out_dir: str,
    once: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Upsert every delivered transaction into a table of latest versions.

    Only ids that arrive are compared; all others pass through a join against
    those ids, which Spark broadcasts while they are few. Parquet has no rows
    to update in place, so each micro-batch writes the table anew: let large
    tables collect more files per trigger.
    """
    table = EpochState(spark, f"{out_dir}/latest_versions")
    table.ensure()

    def apply(batch: DataFrame, epoch: int) -> None:
        current = table.read(LATEST_SCHEMA, before_epoch=epoch)
        arrived = batch.select("transaction_id").distinct()
        touched = current.join(arrived, "transaction_id", "left_semi").select(*FEED_COLUMNS)
        others = current.join(arrived, "transaction_id", "left_anti")
        table.write(others.unionByName(latest_versions(touched.unionByName(batch))), epoch)

    rows = read_feed_stream(spark, source, max_files_per_trigger)
    named = rows.filter(F.col("transaction_id").isNotNull())
    return _start(named, f"{out_dir}/_checkpoints/latest_versions", once, foreach_batch=apply)


def current_latest(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """(table, quarantine): ids with one latest version, and all versions of the others."""
    rows = EpochState(spark, f"{out_dir}/latest_versions").read(LATEST_SCHEMA)
    table = rows.filter(~F.col("conflicting")).select(*FEED_COLUMNS)
    return table, rows.filter("conflicting").select(*FEED_COLUMNS)


def run_upsert_latest(spark: SparkSession, source: str, out_dir: str, **options) -> DataFrame:
    _run(upsert_latest(spark, source, out_dir, **options))
    return current_latest(spark, out_dir)[0]


# --- running totals ----------------------------------------------------------


def _merge_totals(current: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    both = current.unionByName(delta)
    sums = [F.sum(c).alias(c) for c in both.columns if c not in keys]
    return both.groupBy(*keys).agg(*sums)


def _totals_stream(
    spark: SparkSession,
    rows: DataFrame,
    out_dir: str,
    name: str,
    keys: list[str],
    schema: str,
    aggregate,
    once: bool,
):
    state = EpochState(spark, f"{out_dir}/{name}")
    state.ensure()

    def apply(batch: DataFrame, epoch: int) -> None:
        current = state.read(schema, before_epoch=epoch)
        state.write(_merge_totals(current, aggregate(batch), keys), epoch)

    return _start(rows, f"{out_dir}/_checkpoints/{name}", once, foreach_batch=apply)


# --- stream_daily_revenue_watermark ---------------------------------------

DAILY_SCHEMA = "sale_date date, revenue decimal(38,4), rows bigint, late_rows bigint"


def _daily(batch: DataFrame) -> DataFrame:
    on_time = F.col("on_time")
    return batch.groupBy("sale_date").agg(
        F.coalesce(F.sum(F.when(on_time, F.col("revenue_ngn").cast(MONEY))), F.lit(0))
        .cast("decimal(38,4)")
        .alias("revenue"),
        F.count_if(on_time).cast("bigint").alias("rows"),
        F.count_if(~on_time).cast("bigint").alias("late_rows"),
    )


def daily_revenue_watermark(
    spark: SparkSession,
    source: str,
    out_dir: str,
    as_of: dt.date,
    allowance_days: int = 7,
    once: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Revenue per sale day; rows delivered after the allowance count as late.

    A row is on time when delivered before midnight starting the day after
    the allowance. Each row's status depends only on its own sale and
    delivery times, so totals do not depend on micro-batch boundaries. A day
    is final once the deliveries seen pass its closing time; closed days are
    listed in out_dir/closed_days.
    """
    stream = read_feed_stream(spark, source, max_files_per_trigger)
    sale_date = as_date("transaction_date")
    closes = F.date_add(sale_date, allowance_days + 1).cast("timestamp_ntz")
    rows = stream.filter(kept_flag("stg_transactions", as_of)).select(
        sale_date.alias("sale_date"),
        "revenue_ngn",
        (F.col("delivered_at") < closes).alias("on_time"),
        "delivered_at",
    )
    totals = EpochState(spark, f"{out_dir}/daily_revenue")
    closed = EpochState(spark, f"{out_dir}/closed_days")
    totals.ensure()
    closed.ensure()

    def apply(batch: DataFrame, epoch: int) -> None:
        current = totals.read(DAILY_SCHEMA, before_epoch=epoch)
        merged = _merge_totals(current, _daily(batch), ["sale_date"])
        totals.write(merged, epoch)
        clock = closed.read("sale_date date, clock timestamp_ntz", before_epoch=epoch)
        seen = (
            batch.agg(F.max("delivered_at").alias("m"))
            .unionByName(clock.agg(F.max("clock").alias("m")))
            .agg(F.max("m"))
            .first()[0]
        )
        if seen is None:
            return
        days = merged.select("sale_date").unionByName(clock.select("sale_date")).distinct()
        final = days.filter(
            F.date_add("sale_date", allowance_days + 1).cast("timestamp_ntz") <= F.lit(seen)
        ).select("sale_date", F.lit(seen).cast("timestamp_ntz").alias("clock"))
        closed.write(final, epoch)

    return _start(rows, f"{out_dir}/_checkpoints/daily_revenue", once, foreach_batch=apply)


def read_daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    return EpochState(spark, f"{out_dir}/daily_revenue").read(DAILY_SCHEMA).select(
        "sale_date",
        F.col("revenue").cast("double").alias("revenue_ngn"),
        "rows",
        "late_rows",
    )


def run_daily_revenue_watermark(
    spark: SparkSession, source: str, out_dir: str, as_of: dt.date, **options
) -> DataFrame:
    _run(daily_revenue_watermark(spark, source, out_dir, as_of, **options))
    return read_daily_revenue(spark, out_dir)


# --- stream_distributor_month_revenue -------------------------------------

MONTHLY_SCHEMA = (
    "distributor_id string, year bigint, month bigint, revenue decimal(38,4), "
    "rows bigint, returns bigint"
)


def _monthly(batch: DataFrame) -> DataFrame:
    staged = batch.select(*transaction_columns())
    return staged.groupBy(
        "distributor_id",
        year_of("transaction_date").alias("year"),
        month_of("transaction_date").alias("month"),
    ).agg(
        F.sum(F.col("revenue_ngn").cast(MONEY)).cast("decimal(38,4)").alias("revenue"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_returned").cast("bigint").alias("returns"),
    )


def distributor_month_revenue(
    spark: SparkSession,
    source: str,
    out_dir: str,
    as_of: dt.date,
    once: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Running monthly revenue per distributor, each delivery counted once."""
    rows = (
        read_feed_stream(spark, source, max_files_per_trigger)
        .filter(kept_flag("stg_transactions", as_of))
        .dropDuplicates(FEED_COLUMNS)
    )
    return _totals_stream(
        spark,
        rows,
        out_dir,
        "distributor_month_revenue",
        ["distributor_id", "year", "month"],
        MONTHLY_SCHEMA,
        _monthly,
        once,
    )


def read_distributor_month_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    state = EpochState(spark, f"{out_dir}/distributor_month_revenue")
    return state.read(MONTHLY_SCHEMA).select(
        "distributor_id",
        "year",
        "month",
        F.col("revenue").cast("double").alias("revenue_ngn"),
        "rows",
        "returns",
    )


def run_distributor_month_revenue(
    spark: SparkSession, source: str, out_dir: str, as_of: dt.date, **options
) -> DataFrame:
    _run(distributor_month_revenue(spark, source, out_dir, as_of, **options))
    return read_distributor_month_revenue(spark, out_dir)
