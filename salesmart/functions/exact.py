"""Sums and means of doubles that don't depend on the order of the rows.

Adding doubles rounds at every step, so a plain sum changes in its last digits
with the partitioning. Here values of about the same size are scaled by a power
of two to whole numbers, which add up exactly, and only the few totals per size
are rounded together, once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A size class spans this many powers of two: a double of 53 bits scaled to its
# class then fits a 64-bit whole number.
CLASS_BITS = 8
MANTISSA_BITS = 53


def _times_power_of_two(x: Column, power: Column) -> Column:
    """x * 2^power in two steps, since 2^power alone can exceed a double's range."""
    half = F.floor(power / 2)
    return x * F.pow(F.lit(2.0), half) * F.pow(F.lit(2.0), power - half)


def _add(a: Column, b: Column) -> tuple[Column, Column]:
    """a + b as a double and the error that its rounding made."""
    total = a + b
    b_part = total - a
    return total, (a - (total - b_part)) + (b - b_part)


def _with_value(parts: Column, x: Column) -> Column:
    """Add x to a sum held exactly as doubles without common bits, smallest first."""

    def carry(state: Column, part: Column) -> Column:
        total, error = _add(state["carry"], part)
        kept = F.when(error != 0, F.concat(state["kept"], F.array(error))).otherwise(state["kept"])
        return F.struct(total.alias("carry"), kept.alias("kept"))

    start = F.struct(x.alias("carry"), F.array().cast("array<double>").alias("kept"))
    return F.aggregate(parts, start, carry, lambda s: F.concat(s["kept"], F.array(s["carry"])))


def rounded_sum(values: Column) -> Column:
    """Sum of an array of finite doubles, rounded once; the sum must fit a double."""
    parts = F.aggregate(values, F.array().cast("array<double>"), _with_value)

    def take(state: Column, part: Column) -> Column:
        """Add parts, largest first, up to the first rounding; then note the next part's sign."""
        total, error = _add(state["total"], part)
        rounded = state["error"] != 0
        return F.struct(
            F.when(rounded, state["total"]).otherwise(total).alias("total"),
            F.when(rounded, state["error"]).otherwise(error).alias("error"),
            F.when(rounded & (state["rest"] == 0), F.signum(part)).otherwise(state["rest"]).alias("rest"),
        )

    def settle(state: Column) -> Column:
        """A tie was rounded to even; smaller parts on the error's side decide it the other way."""
        further = state["total"] + state["error"] * 2
        tie = (further - state["total"]) == state["error"] * 2
        return F.when(tie & (state["rest"] * state["error"] > 0), further).otherwise(state["total"])

    zero = F.struct(*(F.lit(0.0).alias(c) for c in ("total", "error", "rest")))
    return F.aggregate(F.reverse(parts), zero, take, settle)


def exact_mean(df: DataFrame, keys: Sequence[str], measure: str, name: str) -> DataFrame:
    """Mean of the non-null values per key: their correctly rounded sum over their count.

    A group without values gets NULL. Infinities and NaN act as in a plain sum.
    Rows are reduced before each shuffle, to at most one total per size and group.
    """
    x = F.col(measure).cast("double")
    finite = F.abs(x) < F.lit(math.inf)
    size = F.when(finite, F.coalesce(F.floor(F.log2(F.abs(x)) / CLASS_BITS), F.lit(0)))
    scaled = _times_power_of_two(F.col("_x"), MANTISSA_BITS - CLASS_BITS * F.col("_size"))
    totals = (
        df.select(*keys, x.alias("_x"), size.alias("_size"))
        .groupBy(*keys, "_size")
        .agg(
            F.sum(scaled.cast("bigint").cast("decimal(38,0)")).alias("_total"),
            F.sum(F.when(F.col("_size").isNull(), F.col("_x"))).alias("_special"),
            F.count("_x").alias("_n"),
        )
    )
    # Each total as two doubles that hold it exactly.
    low = F.col("_total") % F.lit(2**52)
    high = (F.col("_total") - low) / F.lit(2**52)
    power = CLASS_BITS * F.col("_size") - MANTISSA_BITS
    parts = F.array(
        _times_power_of_two(low.cast("double"), power),
        _times_power_of_two(high.cast("double"), power + 52),
    )
    sums = totals.groupBy(*keys).agg(
        F.flatten(F.collect_list(F.when(F.col("_size").isNotNull(), parts))).alias("_parts"),
        F.sum("_special").alias("_special"),
        F.sum("_n").alias("_n"),
    )
    total = F.coalesce(F.col("_special"), rounded_sum(F.col("_parts")))
    return sums.select(*keys, F.when(F.col("_n") > 0, total / F.col("_n")).alias(name))
