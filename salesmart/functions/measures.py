"""Column expressions shared by every model, report and check.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation and is safe under
ANSI mode: every ratio is guarded before it divides.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money columns carry at most two decimals. Summing them as fixed-point
# decimals makes a total independent of row order and partition count;
# four decimals leave room for sub-kobo values without rounding them away.
MONEY = "decimal(18,4)"
# For amounts that are sums already.
TOTAL = "decimal(38,4)"

UNKNOWN = "Unknown"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c: str | Column, kind: str = MONEY) -> Column:
    """Exact, order-independent sum of a money column, returned as double."""
    return F.sum(col(c).cast(kind)).cast("double")


def fill_unknown(c: str | Column) -> Column:
    """NULL text becomes 'Unknown'; other text passes untouched."""
    return F.coalesce(col(c), F.lit(UNKNOWN))


def as_date(c: str | Column) -> Column:
    """Truncate a timestamp, date or ISO text to a date."""
    return col(c).cast("date")


def returned_flag(status: str | Column) -> Column:
    """True exactly when the lower-cased status is 'returned'; NULL gives false."""
    return F.lower(col(status)).eqNullSafe(F.lit("returned"))


def profit_margin(profit: str | Column, revenue: str | Column) -> Column:
    """Per-row margin in percent; NULL unless revenue is positive."""
    return F.when(col(revenue) > 0, col(profit) / col(revenue) * 100)


def unit_revenue(revenue: str | Column, quantity: str | Column) -> Column:
    """Revenue per unit; NULL unless the quantity is positive."""
    return F.when(col(quantity) > 0, col(revenue) / col(quantity))


def achievement_backfill(
    supplied: str | Column, actual: str | Column, target: str | Column
) -> Column:
    """The supplied percentage wins; otherwise actual / target * 100."""
    return F.coalesce(
        col(supplied), F.when(col(target) > 0, col(actual) / col(target) * 100)
    )


def pct_or(num: str | Column, den: str | Column, default: float | None) -> Column:
    """num / den * 100 when den is positive, else the default (may be NULL)."""
    ratio = F.when(col(den) > 0, col(num).cast("double") / col(den) * 100)
    return ratio if default is None else ratio.otherwise(F.lit(float(default)))


def ratio_or(num: str | Column, den: str | Column, default: float) -> Column:
    """num / den when den is positive, else the default."""
    return F.when(col(den) > 0, col(num).cast("double") / col(den)).otherwise(
        F.lit(float(default))
    )


def growth_pct(current: str | Column, previous: str | Column) -> Column:
    """(current - previous) / previous * 100; NULL when previous is NULL or 0."""
    return F.when(
        col(previous) != 0, (col(current) - col(previous)) / col(previous) * 100
    )


def year_of(c: str | Column) -> Column:
    return F.year(col(c)).cast("bigint")


def month_of(c: str | Column) -> Column:
    return F.month(col(c)).cast("bigint")


def month_index(year: str | Column, month: str | Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return col(year) * 12 + col(month) - 1


def calculated_achievement(actual: str | Column, target: str | Column) -> Column:
    """Summed revenue against the month's target, in percent; NULL unless target > 0."""
    return F.when(col(target) > 0, col(actual) / col(target) * 100)


def achievement_vs_target(
    actual: str | Column, target: str | Column, supplied: str | Column
) -> Column:
    """The calculated achievement wins; the sheet's supplied figure fills in."""
    return F.coalesce(
        F.when(col(target) != 0, col(actual) / col(target) * 100), col(supplied)
    )


def return_rate(returns: str | Column, transactions: str | Column) -> Column:
    """Returned rows per 100 transactions; 0 when there are none."""
    return pct_or(returns, transactions, 0.0)


def avg_order_value(revenue: str | Column, transactions: str | Column) -> Column:
    """Revenue per transaction; 0 when there are none."""
    return ratio_or(revenue, transactions, 0.0)


def gross_margin(profit: str | Column, revenue: str | Column) -> Column:
    """Summed profit over summed revenue, in percent; 0 unless revenue > 0."""
    return pct_or(profit, revenue, 0.0)
