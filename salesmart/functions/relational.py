"""Relational building blocks shared by the marts, reports and checks.

Each helper is one declarative DataFrame step -- a filter, a join, an
aggregate, a window, a sort -- so Catalyst sees the whole plan and can push
filters, prune columns and choose join strategies. Joins carry no hints:
Spark broadcasts a side only when its measured size is under the broadcast
threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.exact import exact_mean
from salesmart.functions.measures import as_date, money_sum


def _all(preds: Sequence[Column]) -> Column:
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


# --- projections and filters ------------------------------------------------


def project_rename(df: DataFrame, columns: Sequence[str], aliases: Sequence[str] | None = None):
    """Select columns in order, optionally under new names."""
    aliases = aliases or columns
    return df.select(*[F.col(c).alias(a) for c, a in zip(columns, aliases)])


def required(columns: Sequence[str]) -> Column:
    return _all([F.col(c).isNotNull() for c in columns])


def filter_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any listed column."""
    return df.filter(required(columns))


def sign_condition(positive: Sequence[str] = (), non_negative: Sequence[str] = ()) -> Column:
    preds = [F.col(c) > 0 for c in positive] + [F.col(c) >= 0 for c in non_negative]
    return _all(preds)


def filter_sign(df: DataFrame, positive: Sequence[str] = (), non_negative: Sequence[str] = ()):
    """Keep rows whose listed columns are > 0 (positive) or >= 0 (non-negative)."""
    return df.filter(sign_condition(positive, non_negative))


def not_future(column: str, as_of: Column) -> Column:
    return as_date(column) <= as_of


def filter_not_future(df: DataFrame, column: str, as_of) -> DataFrame:
    """Keep dates up to and including the run date (compared as dates)."""
    run_date = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return df.filter(not_future(column, run_date))


def filter_between(df: DataFrame, column: str, low, high) -> DataFrame:
    """Inclusive range; NULL fails."""
    return df.filter(F.col(column).between(low, high))


def period(year: int, quarter: int | None = None) -> Column:
    cond = F.col("year") == year
    return cond if quarter is None else cond & (F.col("quarter") == quarter)


def filter_period(calendar: DataFrame, year: int, quarter: int | None = None) -> DataFrame:
    """Calendar rows of one year, or one quarter of it."""
    return calendar.filter(period(year, quarter))


def filter_calendar_range(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact rows dated from the calendar's first day to its last.

    Joining the fact to the same calendar gives the same rows with or without
    this filter, but the range reaches the scan, which then skips other years.
    The calendar is small; its two dates are read at once.
    """
    first, last = calendar.agg(F.min("date_key"), F.max("date_key")).first()
    return fact.filter(F.col("transaction_date").between(F.lit(first), F.lit(last)))


# --- joins --------------------------------------------------------------------


def join_dimension(fact: DataFrame, dimension: DataFrame, key: str | list[str]) -> DataFrame:
    """Inner join; facts without a dimension row drop out, repeats multiply."""
    return fact.join(dimension, key, "inner")


def join_calendar(fact: DataFrame, calendar: DataFrame, *attributes: str) -> DataFrame:
    """Inner join on transaction_date = date_key, keeping the named attributes."""
    cal = calendar.select(F.col("date_key").alias("transaction_date"), *attributes)
    return fact.join(cal, "transaction_date", "inner")


def join_star_calendar(
    fact: DataFrame,
    dimension: DataFrame,
    key: str,
    calendar: DataFrame,
    *attributes: str,
) -> DataFrame:
    """Fact joined to one dimension and to the calendar; unmatched rows drop out."""
    return join_dimension(join_calendar(fact, calendar, *attributes), dimension, key)


def join_after_aggregate(totals: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Per-key totals (already reduced) joined to their dimension rows."""
    return totals.join(dimension, key, "inner")


def left_join_dimension(totals: DataFrame, dimension: DataFrame, key: str | list[str]):
    """Keep every total; attributes are NULL when the dimension has no row."""
    return totals.join(dimension, key, "left")


def left_join_targets(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Monthly sales with that person and month's target rows, if any."""
    return sales.join(targets, ["salesperson_id", "year", "month"], "left")


# --- aggregates ---------------------------------------------------------------


def grouped_sum(df: DataFrame, keys: Sequence, measures: dict[str, str]) -> DataFrame:
    """Sums per key; money columns (`*_ngn`) exactly, others as integers."""
    aggs = [
        (money_sum(src) if src.endswith("_ngn") else F.sum(src).cast("bigint")).alias(name)
        for name, src in measures.items()
    ]
    return df.groupBy(*keys).agg(*aggs)


def distinct_count(column: str = "transaction_id") -> Column:
    return F.count_distinct(column)


def distinct_transactions(df: DataFrame, keys: Sequence) -> DataFrame:
    """Exact number of distinct transaction ids per key."""
    return df.groupBy(*keys).agg(distinct_count().alias("total_transactions"))


def returned_rows(flag: str = "is_returned") -> Column:
    return F.count_if(F.col(flag)).cast("bigint")


def count_returns(df: DataFrame, keys: Sequence) -> DataFrame:
    """Returned rows per key (rows, not distinct ids)."""
    return df.groupBy(*keys).agg(returned_rows().alias("total_returns"))


def count_rows(df: DataFrame, keys: Sequence) -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_trans"))


def grouped_avg(df: DataFrame, key: str | Sequence, measure: str, name: str) -> DataFrame:
    """Unweighted mean of a percentage per key, reproducible across partitionings."""
    keys = [key] if isinstance(key, str) else list(key)
    return exact_mean(df, keys, measure, name)


# --- windows ------------------------------------------------------------------


def previous_period(value: str, partition: Sequence[str], order: Sequence[str]) -> Column:
    """The value of the previous row present in the partition; NULL for the first."""
    return F.lag(value).over(Window.partitionBy(*partition).orderBy(*order))


def rolling_sum(value: str, partition: Sequence[str], order: Sequence[str], rows: int = 3):
    """Sum over this row and the `rows - 1` before it (rows, not calendar months)."""
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(-(rows - 1), 0)
    return F.sum(value).over(w)


# --- sorts and top-k ------------------------------------------------------------


def sort_descending(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Largest first; NULLs come before all values."""
    return df.orderBy(*[F.desc_nulls_first(k) for k in keys])


def sort_ascending(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.orderBy(*[F.asc(k) for k in keys])


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows by `order`; callers add a tie-break key to make it total."""
    return df.orderBy(*order).limit(k)


def totals_with_distinct(
    df: DataFrame,
    keys: Sequence,
    measures: Sequence[Column],
    distinct_column: str = "transaction_id",
    name: str = "total_transactions",
) -> DataFrame:
    """Grouped measures plus an exact distinct count, as two narrow aggregates.

    Computing both in one aggregate makes Spark shuffle every measure's
    partial buffer keyed by (group, id). Here the measures combine map-side
    into one small row per group, and the distinct count shuffles only the
    grouping keys and the id; the two small results are then joined.
    """
    grouped = df.groupBy(*keys)
    sums = grouped.agg(*measures)
    key_names = sums.columns[: len(keys)]
    ids = (
        df.select(*keys, distinct_column)
        .filter(F.col(distinct_column).isNotNull())
        .distinct()
        .groupBy(*key_names)
        .agg(F.count(F.lit(1)).alias(name))
    )
    joined = sums.join(ids, [sums[k].eqNullSafe(ids[k]) for k in key_names], "left")
    return joined.select(
        *[sums[k] for k in key_names],
        *[sums[c] for c in sums.columns[len(key_names):]],
        F.coalesce(ids[name], F.lit(0)).alias(name),
    )
