"""How loaded transactions change: between two loads, and from one month-end close to the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesmart.functions.measures import MONEY, as_date, month_of, year_of
from salesmart.operators.staging import kept_flag
from salesmart.sources.raw import TRANSACTION_FIELDS

COLUMNS = [name for name, _ in TRANSACTION_FIELDS]


def load_change_log(before: DataFrame, after: DataFrame) -> DataFrame:
    """Transactions that the load after added, removed or changed, with the columns that differ.

    Each id's set of distinct rows is compared; rows without an id are left
    out. Columns are compared only for the ids that changed.
    """
    loads = [
        load.where("transaction_id IS NOT NULL").select(*COLUMNS, F.lit(k == 0).alias("old"), F.lit(k == 1).alias("new"))
        for k, load in enumerate((before, after))
    ]
    sides = [F.max(c).alias(c) for c in ("old", "new")]
    rows = loads[0].union(loads[1]).groupBy(*COLUMNS).agg(*sides)
    ids = rows.groupBy("transaction_id").agg(*sides, F.max(F.col("old") != F.col("new")).alias("differs"))
    found = ids.where("differs").select(
        "transaction_id",
        F.when(~F.col("old"), "added").when(~F.col("new"), "removed").otherwise("changed").alias("change"),
    )
    values = F.array(
        *[F.struct(F.lit(k).alias("place"), F.col(c).cast("string").alias("value")) for k, c in enumerate(COLUMNS)]
    )
    changed = rows.join(found.where("change = 'changed'"), "transaction_id", "left_semi")
    columns = (
        changed.select("transaction_id", "old", "new", F.inline(values))
        .groupBy("transaction_id", "place", "value")
        .agg(*sides)
        .where("old <> new")
        .groupBy("transaction_id")
        .agg(F.sort_array(F.collect_set("place")).alias("places"))
    )
    names = F.array(*map(F.lit, COLUMNS))
    listed = F.transform("places", lambda k: names[k])
    return found.join(columns, "transaction_id", "left").select("transaction_id", "change", listed.alias("changed_columns"))


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every last day of a month between two dates."""
    days = (first + dt.timedelta(days=k) for k in range((last - first).days + 1))
    return [d for d in days if (d + dt.timedelta(days=1)).day == 1]


def month_close_restatements(base: DataFrame, feed: DataFrame, closes: list[dt.date]) -> DataFrame:
    """Revenue of every sales month as known at each close, beside the close before.

    A delivered version of a transaction holds from its delivery until the
    next one, and an id whose latest versions disagree is left out meanwhile.
    Versions are summed by the closes they span before they are listed for
    each close, so rows are not multiplied by the number of closes.
    """
    base = base.select(*COLUMNS, F.lit(None).cast("timestamp_ntz").alias("delivered_at"))
    rows = base.union(feed.select(*COLUMNS, "delivered_at")).where("transaction_id IS NOT NULL")
    row = F.struct(*COLUMNS)
    versions = rows.groupBy("transaction_id", "delivered_at").agg(F.min(row).alias("row"), F.max(row).alias("other"))
    following = F.lead("delivered_at").over(Window.partitionBy("transaction_id").orderBy(F.asc_nulls_first("delivered_at")))
    versions = versions.select("row", "other", "delivered_at", following.alias("replaced_at"))
    known = versions.where("row <=> other").select("row.*", "delivered_at", "replaced_at")
    kept = known.where(kept_flag("stg_transactions", closes[-1]))

    ends = F.array(*map(F.lit, closes))
    start = F.greatest(as_date("delivered_at"), as_date("transaction_date"))
    spans = kept.select(
        year_of("transaction_date").alias("year"),
        month_of("transaction_date").alias("month"),
        F.size(F.filter(ends, lambda d: d < start)).alias("start"),
        F.when(F.col("replaced_at").isNull(), len(closes))
        .otherwise(F.size(F.filter(ends, lambda d: d < as_date("replaced_at"))))
        .alias("stop"),
        F.col("revenue_ngn").cast(MONEY).alias("revenue"),
    ).where("start < stop")
    sums = spans.groupBy("year", "month", "start", "stop").agg(F.count("*").alias("n"), F.sum("revenue").alias("revenue"))
    each = sums.withColumn("close", F.explode(F.sequence("start", F.col("stop") - 1)))
    found = each.groupBy("close", "year", "month").agg(
        F.sum("n").alias("transactions"), F.sum("revenue").cast("double").alias("revenue_ngn")
    )
    by_month = Window.partitionBy("year", "month").orderBy("close")
    follows = F.lag("close").over(by_month) == F.col("close") - 1
    return found.select(
        ends[F.col("close")].alias("close_date"),
        "year",
        "month",
        "transactions",
        "revenue_ngn",
        F.when(follows, F.lag("revenue_ngn").over(by_month)).alias("previous_revenue_ngn"),
    )
