"""What each column of a load holds, to see before declaring checks on it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators.approx import SKETCH_BITS


def _figures(name: str, kind: T.DataType) -> Column:
    """All figures of one column in a struct; those that don't fit its type are NULL."""
    c = F.col(name)
    number, time = isinstance(kind, T.NumericType), isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType))
    text = c if isinstance(kind, T.StringType) else F.lit(None).cast("string")
    amount = F.when(~F.isnan(c.cast("double")), c.cast("double")) if number else F.lit(None).cast("double")
    moment = c.cast("timestamp_ntz") if time else F.lit(None).cast("timestamp_ntz")
    # Sketches skip empty text, hence the mark; adding 0 makes -0.0 and 0.0 one value.
    value = F.concat(F.lit("="), (c + F.lit(0.0) if isinstance(kind, T.DoubleType) else c).cast("string"))
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(c.isNull()).alias("null_count"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(value, SKETCH_BITS)), F.lit(0)).alias("distinct_count"),
        F.min(amount).alias("min_number"),
        F.max(amount).alias("max_number"),
        F.min(moment).alias("min_time"),
        F.max(moment).alias("max_time"),
        F.max(F.length(text)).cast("long").alias("max_length"),
        (F.count_if(text.startswith(" ") | text.endswith(" ")) if isinstance(kind, T.StringType) else F.lit(None))
        .cast("long")
        .alias("padded_count"),
    )


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column, from one scan of each table.

    Distinct values are estimated by sketches, which are exact for small numbers.
    """
    parts = [
        table.agg(F.array(*[_figures(f.name, f.dataType) for f in table.schema]).alias("columns")).select(
            F.lit(name).alias("table_name"), F.inline("columns")
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
