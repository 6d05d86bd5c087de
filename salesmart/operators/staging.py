"""Staging: clean the six raw sheets into typed, filtered staging tables.

Each model is an ordered list of keep-rules plus a projection. The same rules
drive two outputs, so they can never disagree:

* the staged table keeps the rows that pass every rule;
* the quarantine lists every other row with the first rule it breaks.

Rules compare with NULL as SQL does, so a NULL in any tested column drops the
row. Nothing is deduplicated, trimmed or re-cased; revenue, cost and profit
are taken as booked. All of it is a narrow ``filter().select()`` over the
scan, so Spark pushes the predicates into the parquet reader and prunes
unused columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.relational import not_future, required, sign_condition
from salesmart.functions.measures import (
    achievement_backfill,
    as_date,
    fill_unknown,
    profit_margin,
    returned_flag,
    unit_revenue,
)

DEFAULT_AS_OF = dt.date(2025, 12, 31)


def to_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


AsOf = str | dt.date | Column


def _as_of_col(as_of: AsOf) -> Column:
    """A run date: a fixed date, or a per-row date column (e.g. delivery day)."""
    return as_of if isinstance(as_of, Column) else F.lit(to_date(as_of))


@dataclass(frozen=True)
class Rule:
    """One keep-condition of a staging model."""

    column: str
    test: str  # not_null | positive | non_negative | not_future | between
    low: int | None = None
    high: int | None = None

    def passes(self, as_of: AsOf) -> Column:
        c = self.column
        if self.test == "not_null":
            return required([c])
        if self.test == "positive":
            return sign_condition(positive=[c])
        if self.test == "non_negative":
            return sign_condition(non_negative=[c])
        if self.test == "not_future":
            return not_future(c, _as_of_col(as_of))
        if self.test == "between":
            return F.col(c).between(self.low, self.high)
        raise ValueError(f"unknown rule test {self.test!r}")

    def reason(self) -> Column:
        """Why a row fails this rule: NULL first, then the specific breach."""
        breach = {
            "not_null": "is null",
            "positive": "not positive",
            "non_negative": "negative",
            "not_future": "in future",
            "between": "out of range",
        }[self.test]
        null_reason = F.lit(f"{self.column} is null")
        return F.when(F.col(self.column).isNull(), null_reason).otherwise(
            F.lit(f"{self.column} {breach}")
        )


def transaction_columns() -> list:
    """The 19 staged transaction columns as expressions over raw columns."""
    return [
        "transaction_id",
        "product_id",
        fill_unknown("distributor_id").alias("distributor_id"),
        "salesperson_id",
        as_date("transaction_date").alias("transaction_date"),
        "quantity",
        "unit_price_ngn",
        "discount_pct",
        "discount_amount_ngn",
        "revenue_ngn",
        "cogs_ngn",
        "gross_profit_ngn",
        "payment_method",
        "delivery_status",
        "transaction_status",
        "notes",
        returned_flag("transaction_status").alias("is_returned"),
        profit_margin("gross_profit_ngn", "revenue_ngn").alias("profit_margin_pct"),
        unit_revenue("revenue_ngn", "quantity").alias("unit_revenue_ngn"),
    ]


def _transactions(df: DataFrame) -> DataFrame:
    return df.select(*transaction_columns())


def _products(df: DataFrame) -> DataFrame:
    return df.select(
        "product_id",
        fill_unknown("product_name").alias("product_name"),
        fill_unknown("category").alias("category"),
        "unit_price_ngn",
        "unit_cost_ngn",
        "pack_size",
        "is_active",
    )


def _distributors(df: DataFrame) -> DataFrame:
    return df.select(
        "distributor_id",
        fill_unknown("distributor_name").alias("distributor_name"),
        fill_unknown("region").alias("region"),
        fill_unknown("city").alias("city"),
        fill_unknown("outlet_type").alias("outlet_type"),
        as_date("onboarding_date").alias("onboarding_date"),
        "is_active",
    )


def _salespersons(df: DataFrame) -> DataFrame:
    return df.select(
        "salesperson_id",
        fill_unknown("salesperson_name").alias("salesperson_name"),
        fill_unknown("region").alias("region"),
        fill_unknown("team").alias("team"),
        as_date("hire_date").alias("hire_date"),
        "monthly_target_ngn",
    )


def _monthly_targets(df: DataFrame) -> DataFrame:
    return df.select(
        "record_id",
        "salesperson_id",
        "year",
        "month",
        "region",
        "target_revenue_ngn",
        "actual_revenue_ngn",
        achievement_backfill(
            "achievement_pct", "actual_revenue_ngn", "target_revenue_ngn"
        ).alias("achievement_pct"),
    )


def _date(df: DataFrame) -> DataFrame:
    return df.select(
        as_date("date").alias("date_key"),
        "year",
        "quarter",
        "month",
        "month_name",
        "week",
        "day_of_week",
        "is_weekend",
        "is_month_end",
    )


@dataclass(frozen=True)
class StagingModel:
    name: str
    source: str
    rules: tuple[Rule, ...]
    project: Callable[[DataFrame], DataFrame]


MODELS: dict[str, StagingModel] = {
    m.name: m
    for m in (
        StagingModel(
            "stg_transactions",
            "raw_transactions",
            (
                Rule("transaction_id", "not_null"),
                Rule("product_id", "not_null"),
                Rule("salesperson_id", "not_null"),
                Rule("quantity", "positive"),
                Rule("revenue_ngn", "non_negative"),
                Rule("transaction_date", "not_future"),
            ),
            _transactions,
        ),
        StagingModel(
            "stg_products",
            "raw_products",
            (
                Rule("product_id", "not_null"),
                Rule("unit_price_ngn", "non_negative"),
                Rule("unit_cost_ngn", "non_negative"),
            ),
            _products,
        ),
        StagingModel(
            "stg_distributors",
            "raw_distributors",
            (
                Rule("distributor_id", "not_null"),
                Rule("onboarding_date", "not_future"),
            ),
            _distributors,
        ),
        StagingModel(
            "stg_salespersons",
            "raw_salespersons",
            (
                Rule("salesperson_id", "not_null"),
                Rule("hire_date", "not_future"),
                Rule("monthly_target_ngn", "non_negative"),
            ),
            _salespersons,
        ),
        StagingModel(
            "stg_monthly_targets",
            "raw_monthly_targets",
            (
                Rule("record_id", "not_null"),
                Rule("salesperson_id", "not_null"),
                Rule("target_revenue_ngn", "positive"),
                Rule("actual_revenue_ngn", "non_negative"),
            ),
            _monthly_targets,
        ),
        StagingModel(
            "stg_date",
            "raw_date_table",
            (
                Rule("date", "not_null"),
                Rule("year", "not_null"),
                Rule("quarter", "between", 1, 4),
                Rule("month", "between", 1, 12),
                Rule("week", "between", 1, 53),
            ),
            _date,
        ),
    )
}


def keep_condition(model: StagingModel, as_of: AsOf) -> Column:
    cond = None
    for rule in model.rules:
        p = rule.passes(as_of)
        cond = p if cond is None else cond & p
    return cond


def stage(name: str, raw: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Build one staging model from its raw sheet."""
    model = MODELS[name]
    return model.project(raw.filter(keep_condition(model, as_of)))


def kept_flag(name: str, as_of: AsOf = DEFAULT_AS_OF) -> Column:
    """True for rows the model keeps, false otherwise (never NULL)."""
    return F.coalesce(keep_condition(MODELS[name], as_of), F.lit(False))


def stage_all(
    raw: dict[str, DataFrame], as_of: AsOf = DEFAULT_AS_OF
) -> dict[str, DataFrame]:
    """All six staging models from the raw tables, with one as_of for all."""
    return {name: stage(name, raw[m.source], as_of) for name, m in MODELS.items()}


def stg_transactions(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return stage("stg_transactions", raw, as_of)


def stg_products(raw: DataFrame) -> DataFrame:
    return stage("stg_products", raw)


def stg_distributors(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return stage("stg_distributors", raw, as_of)


def stg_salespersons(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return stage("stg_salespersons", raw, as_of)


def stg_monthly_targets(raw: DataFrame) -> DataFrame:
    return stage("stg_monthly_targets", raw)


def stg_date(raw: DataFrame) -> DataFrame:
    return stage("stg_date", raw)


JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def row_json(df: DataFrame) -> Column:
    """The whole row as JSON text, NULLs kept as null, times to the microsecond."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)


def rejection_reason(name: str, as_of: AsOf = DEFAULT_AS_OF) -> Column:
    """The first keep-rule of the model that a row breaks; NULL for kept rows."""
    return F.coalesce(
        *[
            F.when(~F.coalesce(r.passes(as_of), F.lit(False)), r.reason())
            for r in MODELS[name].rules
        ]
    )


def rejected_rows(name: str, raw: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Raw rows that staging drops: source_table, first broken rule, row as JSON."""
    model = MODELS[name]
    kept = kept_flag(name, as_of)
    first_failure = rejection_reason(name, as_of)
    return raw.filter(~kept).select(
        F.lit(model.source).alias("source_table"),
        first_failure.alias("reason"),
        row_json(raw).alias("record"),
    )


def quarantine_rejected_rows(
    raw: dict[str, DataFrame], as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Every raw row of the six sheets that staging rejects, in one table."""
    out = None
    for name, model in MODELS.items():
        part = rejected_rows(name, raw[model.source], as_of)
        out = part if out is None else out.unionByName(part)
    return out
