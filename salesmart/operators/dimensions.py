"""Keyed star schema and type-2 dimension history.

Surrogate keys are 64-bit hashes of the natural id, so they depend only on
the id: the same id gets the same key in every run and on every executor,
with no global numbering pass (which would need a single ordered partition).
Each dimension is checked for a hash collision before it is published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_SEED = 42
OPEN_END = dt.date(9999, 12, 31)


def surrogate_key(natural_id: str | Column) -> Column:
    c = F.col(natural_id) if isinstance(natural_id, str) else natural_id
    return F.xxhash64(c.cast("string"), F.lit("salesmart-key")).cast("bigint")


def keyed_dimension(dim: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """One row per distinct natural id with its key; repeated ids keep one row.

    The kept row is the least one by attribute order, so reruns pick the same.
    """
    attrs = [c for c in dim.columns if c != id_col]
    picked = (
        dim.filter(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.min(F.struct(*attrs)).alias("a"))
    )
    return picked.select(
        surrogate_key(id_col).alias(key_col), id_col, *[F.col(f"a.{c}").alias(c) for c in attrs]
    )


def key_collisions(keyed: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Keys shared by two different ids (expected empty)."""
    return (
        keyed.groupBy(key_col)
        .agg(F.count_distinct(id_col).alias("ids"))
        .filter(F.col("ids") > 1)
    )


def date_key(d: str | Column) -> Column:
    c = F.col(d) if isinstance(d, str) else d
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("bigint")


def star_schema(staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Dimensions with surrogate keys and the sales fact pointing at them."""
    dims = {
        "dim_product": keyed_dimension(staged["stg_products"], "product_id", "product_key"),
        "dim_distributor": keyed_dimension(
            staged["stg_distributors"], "distributor_id", "distributor_key"
        ),
        "dim_salesperson": keyed_dimension(
            staged["stg_salespersons"], "salesperson_id", "salesperson_key"
        ),
    }
    # Calendar days get a readable yyyymmdd key instead of a hash.
    dims["dim_date"] = keyed_dimension(staged["stg_date"], "date_key", "date_sk").withColumn(
        "date_sk", date_key("date_key")
    )

    fact = staged["stg_transactions"].select(
        "transaction_id",
        "transaction_date",
        "quantity",
        "revenue_ngn",
        "gross_profit_ngn",
        "is_returned",
        "product_id",
        "distributor_id",
        "salesperson_id",
    )
    for dim_name, id_col, key_col in (
        ("dim_product", "product_id", "product_key"),
        ("dim_distributor", "distributor_id", "distributor_key"),
        ("dim_salesperson", "salesperson_id", "salesperson_key"),
    ):
        keys = dims[dim_name].select(id_col, key_col)
        fact = fact.join(keys, id_col, "left")
    dims["fact_sales"] = fact.select(
        "transaction_id",
        "transaction_date",
        "quantity",
        "revenue_ngn",
        "gross_profit_ngn",
        "is_returned",
        "product_key",
        "distributor_key",
        "salesperson_key",
    )
    return dims


SCD_COLUMNS = ["valid_from", "valid_to", "is_current"]


def scd2_merge(
    history: DataFrame | None,
    snapshot: DataFrame,
    id_col: str,
    load_date: dt.date,
) -> DataFrame:
    """Fold one daily snapshot into a type-2 history.

    history has the snapshot's columns plus valid_from, valid_to (exclusive;
    9999-12-31 when open) and is_current. An id whose attributes changed, or
    that vanished, has its open row closed at load_date; a changed or new id
    opens a row from load_date. Unchanged ids keep their open row. Repeated
    ids in a snapshot keep one row (the least by attribute order).
    """
    attrs = [c for c in snapshot.columns if c != id_col]
    snap = (
        snapshot.filter(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.min(F.struct(*attrs)).alias("new"))
    )
    day = F.lit(load_date)
    if history is None:
        return snap.select(
            id_col,
            *[F.col(f"new.{c}").alias(c) for c in attrs],
            day.alias("valid_from"),
            F.lit(OPEN_END).alias("valid_to"),
            F.lit(True).alias("is_current"),
        )
    closed = history.filter(~F.col("is_current"))
    current = history.filter(F.col("is_current")).select(
        id_col, F.struct(*attrs).alias("old"), "valid_from"
    )
    both = current.join(snap, id_col, "full")
    same = F.col("old").eqNullSafe(F.col("new"))
    keep_open = both.filter(F.col("old").isNotNull() & same).select(
        id_col, *[F.col(f"old.{c}").alias(c) for c in attrs], "valid_from",
        F.lit(OPEN_END).alias("valid_to"), F.lit(True).alias("is_current"),
    )
    close_old = both.filter(F.col("old").isNotNull() & ~same).select(
        id_col, *[F.col(f"old.{c}").alias(c) for c in attrs], "valid_from",
        day.alias("valid_to"), F.lit(False).alias("is_current"),
    )
    open_new = both.filter(F.col("new").isNotNull() & (F.col("old").isNull() | ~same)).select(
        id_col, *[F.col(f"new.{c}").alias(c) for c in attrs], day.alias("valid_from"),
        F.lit(OPEN_END).alias("valid_to"), F.lit(True).alias("is_current"),
    )
    return closed.unionByName(keep_open).unionByName(close_old).unionByName(open_new)
