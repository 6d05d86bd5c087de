"""Runnable jobs: each takes a session and the folder holding the raw tables.

A job reads the raw tables it needs, stages them (lazily: staging is a
filter and projection that Spark fuses into the scan), runs its operator and,
where the job publishes a table, writes it through the warehouse so readers
never see a partial table. Every job returns a DataFrame; nothing is collected
to the driver except row counts.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import (
    approx,
    audits,
    cube,
    dimensions,
    feed,
    forecast,
    history,
    marts,
    profile,
    quality,
    reports,
    schema_check,
    staging,
)
from salesmart.operators.staging import DEFAULT_AS_OF
from salesmart.plans import incremental, refresh
from salesmart.plans.warehouse import Warehouse
from salesmart.sources import jdbc
from salesmart.sources.raw import FEED_TABLE, read_feed, read_raw, read_table, table_path, tables_state
from salesmart.streaming import feed_stream


class _LazyTables(dict):
    """Raw tables opened on first use, so a job lists only the files it reads."""

    def __init__(self, spark: SparkSession, source_dir: str):
        super().__init__()
        self.spark, self.source_dir = spark, source_dir

    def __missing__(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.source_dir, name)
        self[name] = df
        return df


class Inputs:
    """Raw tables of one source folder and their staged versions, built lazily."""

    def __init__(
        self, spark: SparkSession, source_dir: str, as_of: str | dt.date = DEFAULT_AS_OF
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self.raw = _LazyTables(spark, source_dir)
        self._staged: dict[str, DataFrame] = {}

    def staged(self, name: str) -> DataFrame:
        if name not in self._staged:
            model = staging.MODELS[name]
            self._staged[name] = staging.stage(name, self.raw[model.source], self.as_of)
        return self._staged[name]

    @property
    def tx(self) -> DataFrame:
        return self.staged("stg_transactions")

    @property
    def products(self) -> DataFrame:
        return self.staged("stg_products")

    @property
    def distributors(self) -> DataFrame:
        return self.staged("stg_distributors")

    @property
    def salespersons(self) -> DataFrame:
        return self.staged("stg_salespersons")

    @property
    def targets(self) -> DataFrame:
        return self.staged("stg_monthly_targets")

    @property
    def calendar(self) -> DataFrame:
        return self.staged("stg_date")

    @cached_property
    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.source_dir)

    def sales_performance(self) -> DataFrame:
        return marts.sales_performance_mart(self.tx, self.salespersons, self.targets)

    def distributor_summary(self) -> DataFrame:
        return marts.distributor_summary_unsorted(self.tx, self.distributors)

    def check_tables(self) -> dict[str, DataFrame]:
        tables = {name: self.staged(name) for name in staging.MODELS}
        tables["distributor_summary_mart"] = self.distributor_summary()
        return tables


# --- staging -------------------------------------------------------------


def _publish_staged(spark, source_dir, name, as_of=DEFAULT_AS_OF) -> DataFrame:
    wh = Warehouse(spark)
    wh.publish(Inputs(spark, source_dir, as_of).staged(name), "staging", name)
    return wh.table("staging", name)


def stg_transactions(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged sales fact, published as staging.stg_transactions."""
    return _publish_staged(spark, source_dir, "stg_transactions", as_of)


def stg_products(spark, source_dir) -> DataFrame:
    """Staged product dimension, published as staging.stg_products."""
    return _publish_staged(spark, source_dir, "stg_products")


def stg_distributors(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged distributor dimension, published as staging.stg_distributors."""
    return _publish_staged(spark, source_dir, "stg_distributors", as_of)


def stg_salespersons(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged salesperson dimension, published as staging.stg_salespersons."""
    return _publish_staged(spark, source_dir, "stg_salespersons", as_of)


def stg_monthly_targets(spark, source_dir) -> DataFrame:
    """Staged monthly targets with back-filled achievement."""
    return _publish_staged(spark, source_dir, "stg_monthly_targets")


def stg_date(spark, source_dir) -> DataFrame:
    """Staged calendar keyed by date_key."""
    return _publish_staged(spark, source_dir, "stg_date")


def quarantine_rejected_rows(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every raw row staging drops, with its first broken rule; published beside staging."""
    wh = Warehouse(spark)
    rows = staging.quarantine_rejected_rows(read_raw(spark, source_dir), as_of)
    wh.publish(rows, "staging", "quarantine_rejected_rows")
    return wh.table("staging", "quarantine_rejected_rows")


# --- marts ---------------------------------------------------------------


def sales_performance_mart(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Salesperson-month KPIs, published as marts.sales_performance_mart."""
    wh = Warehouse(spark)
    wh.publish(Inputs(spark, source_dir, as_of).sales_performance(), "marts", "sales_performance_mart")
    return wh.table("marts", "sales_performance_mart")


def distributor_summary_mart(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distributor-month KPIs, published as marts.distributor_summary_mart, sorted."""
    wh = Warehouse(spark)
    wh.publish(Inputs(spark, source_dir, as_of).distributor_summary(), "marts", "distributor_summary_mart")
    return wh.table("marts", "distributor_summary_mart").orderBy(
        *marts.distributor_summary_order()
    )


# --- reports -------------------------------------------------------------


def top_products(spark, source_dir, year: int = 2025, n: int = 5) -> DataFrame:
    i = Inputs(spark, source_dir)
    return reports.top_products(i.tx, i.products, i.calendar, year, n)


def top_region_growth(spark, source_dir, year: int = 2025, quarter: int = 3, n: int = 1):
    i = Inputs(spark, source_dir)
    return reports.top_region_growth(i.tx, i.distributors, i.calendar, year, quarter, n)


def avg_target_achievement(spark, source_dir) -> DataFrame:
    i = Inputs(spark, source_dir)
    return reports.avg_target_achievement(i.targets, i.salespersons)


def top_return_rate(spark, source_dir, n: int = 1) -> DataFrame:
    i = Inputs(spark, source_dir)
    return reports.top_return_rate(i.tx, i.distributors, n)


def rolling_category_revenue(spark, source_dir) -> DataFrame:
    i = Inputs(spark, source_dir)
    return reports.rolling_category_revenue(i.tx, i.products, i.calendar)


def region_monthly_revenue(spark, source_dir) -> DataFrame:
    i = Inputs(spark, source_dir)
    return reports.region_monthly_revenue(i.tx, i.distributors)


def category_yoy_growth(spark, source_dir, year: int = 2025) -> DataFrame:
    i = Inputs(spark, source_dir)
    return reports.category_yoy_growth(i.tx, i.products, i.calendar, year)


def salesperson_mom_growth(spark, source_dir) -> DataFrame:
    return reports.salesperson_mom_growth(Inputs(spark, source_dir).tx)


def distributor_rolling_revenue(spark, source_dir) -> DataFrame:
    return reports.distributor_rolling_revenue(Inputs(spark, source_dir).tx)


def target_gap_report(spark, source_dir) -> DataFrame:
    return reports.target_gap_report(Inputs(spark, source_dir).sales_performance())


def product_return_rates(spark, source_dir) -> DataFrame:
    return reports.product_return_rates(Inputs(spark, source_dir).tx)


def payment_method_mix(spark, source_dir) -> DataFrame:
    return reports.payment_method_mix(Inputs(spark, source_dir).tx)


def monthly_salesperson_rank(spark, source_dir) -> DataFrame:
    return reports.monthly_salesperson_rank(Inputs(spark, source_dir).tx)


def inactive_entity_sales(spark, source_dir) -> DataFrame:
    i = Inputs(spark, source_dir)
    return reports.inactive_entity_sales(i.tx, i.products, i.distributors)


def top_products_per_category(spark, source_dir, year: int = 2025, k: int = 3):
    i = Inputs(spark, source_dir)
    return reports.top_products_per_category(i.tx, i.products, i.calendar, year, k)


def target_vs_actual_reconciliation(spark, source_dir) -> DataFrame:
    i = Inputs(spark, source_dir)
    return reports.target_vs_actual_reconciliation(i.targets, i.tx)


def discount_depth_by_category(spark, source_dir) -> DataFrame:
    i = Inputs(spark, source_dir)
    return reports.discount_depth_by_category(i.tx, i.products)


def ytd_target_tracking(spark, source_dir) -> DataFrame:
    i = Inputs(spark, source_dir)
    return reports.ytd_target_tracking(i.tx, i.targets)


def dormant_distributors(spark, source_dir, as_of=DEFAULT_AS_OF, dormant_days: int = 90):
    i = Inputs(spark, source_dir, as_of)
    return reports.dormant_distributors(i.tx, i.distributors, as_of, dormant_days)


def sales_cube(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sales by region, category, team and month with every subtotal."""
    i = Inputs(spark, source_dir, as_of)
    return cube.sales_cube(i.tx, i.products, i.distributors, i.salespersons)


def salesperson_quota_pacing(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Revenue so far against the prorated monthly target, per salesperson and day."""
    i = Inputs(spark, source_dir, as_of)
    return cube.salesperson_quota_pacing(i.tx, i.targets, i.calendar, as_of)


# --- quality -------------------------------------------------------------

#: Checks on the tables as loaded, before staging cleans them.
LOAD_CHECKS = (
    quality.Check("raw_transaction_updates", "transaction_id", "unique"),
    quality.Check("raw_transaction_updates", "batch_id", "not_null"),
    quality.Check("raw_distributors", "outlet_type", "not_null"),
    quality.Check("raw_transactions", "payment_method", "accepted_values", ("Cash", "Transfer", "Credit", "POS")),
    quality.Check("raw_monthly_targets", "month", "accepted_values", tuple(range(1, 13))),
    quality.Check("raw_transaction_updates", "product_id", "relationships", parent=("raw_products", "product_id")),
    quality.Check(
        "raw_transaction_updates", "distributor_id", "relationships", parent=("raw_distributors", "distributor_id")
    ),
)


def caller_defined_checks(spark, source_dir, rules=LOAD_CHECKS) -> DataFrame:
    """Run any list of checks on the raw tables as they are."""
    tables = read_raw(spark, source_dir) | {FEED_TABLE: read_feed(spark, source_dir)}
    return quality.run_checks(tables, list(rules))


def raw_column_profile(spark, source_dir) -> DataFrame:
    """Figures on every column of the raw tables."""
    return profile.column_profile(read_raw(spark, source_dir) | {FEED_TABLE: read_feed(spark, source_dir)})


def check_unique(spark, source_dir) -> DataFrame:
    return quality.unique_violations(Inputs(spark, source_dir).check_tables())


def check_not_null(spark, source_dir) -> DataFrame:
    return quality.not_null_violations(Inputs(spark, source_dir).check_tables())


def check_accepted_values(spark, source_dir) -> DataFrame:
    return quality.accepted_values_violations(Inputs(spark, source_dir).check_tables())


def check_relationships(spark, source_dir) -> DataFrame:
    return quality.relationship_violations(Inputs(spark, source_dir).check_tables())


def quality_report(spark, source_dir, models=None) -> DataFrame:
    """Run the declared checks and publish the report; failures never raise here."""
    wh = Warehouse(spark)
    i = Inputs(spark, source_dir)
    tables = {name: i.staged(name) for name in staging.MODELS}
    tables["distributor_summary_mart"] = marts.distributor_revenue(i.tx, i.distributors)
    report = quality.quality_report(tables, models)
    wh.publish(report, "marts", "quality_report")
    return wh.table("marts", "quality_report")


class QualityGateFailed(RuntimeError):
    """Raised after publishing when a refresh run's checks fail."""


def quality_gate(spark, source_dir, models=None, raise_on_failure: bool = False):
    """Publish the check report and the run verdict; optionally fail the run."""
    wh = Warehouse(spark)
    report = quality_report(spark, source_dir, models)
    verdict = quality.quality_gate(report)
    wh.publish(verdict, "marts", "quality_gate")
    published = wh.table("marts", "quality_gate")
    if raise_on_failure and not published.first()["passed"]:
        raise QualityGateFailed("data-quality checks failed; see marts.quality_report")
    return published


# --- audits --------------------------------------------------------------


def duplicate_transaction_report(spark, source_dir) -> DataFrame:
    return audits.duplicate_transaction_report(Inputs(spark, source_dir).tx)


def orphan_reference_report(spark, source_dir) -> DataFrame:
    i = Inputs(spark, source_dir)
    return audits.orphan_reference_report({n: i.staged(n) for n in staging.MODELS})


def profit_consistency_check(spark, source_dir) -> DataFrame:
    return audits.profit_consistency_check(Inputs(spark, source_dir).tx)


def revenue_reconciliation(spark, source_dir) -> DataFrame:
    i = Inputs(spark, source_dir)
    return audits.revenue_reconciliation(i.tx, i.sales_performance(), i.distributor_summary())


def freshness_check(spark, source_dir, as_of=DEFAULT_AS_OF, max_lag_days: int = 7):
    i = Inputs(spark, source_dir, as_of)
    sources = {
        "raw_transactions": (i.raw["raw_transactions"], "transaction_date"),
        "raw_transaction_updates": (i.feed, "delivered_at"),
    }
    return audits.freshness_check(sources, as_of, max_lag_days)


def raw_schema_validation(spark, source_dir, fail_on_missing: bool = True) -> DataFrame:
    """Compare each raw sheet with its declared columns; fail on a missing one."""
    report = schema_check.validate_raw_tables(spark, read_raw(spark, source_dir))
    if fail_on_missing:
        schema_check.require_complete(report)
    return report


# --- feed ----------------------------------------------------------------


def late_arrival_report(spark, source_dir) -> DataFrame:
    return feed.late_arrival_report(read_feed(spark, source_dir))


def feed_batch_validation(spark, source_dir, max_reject_pct: float = 5.0) -> DataFrame:
    """Per-batch validation, published with the rejected rows held in quarantine."""
    wh = Warehouse(spark)
    rows = read_feed(spark, source_dir)
    wh.publish(feed.rejected_deliveries(rows), "staging", "feed_rejected_rows")
    wh.publish(feed.feed_batch_validation(rows, max_reject_pct), "staging", "feed_batch_validation")
    return wh.table("staging", "feed_batch_validation")


def feed_batch_dedup(spark, source_dir) -> DataFrame:
    """Redelivery counts per batch; the deduplicated feed is published once."""
    wh = Warehouse(spark)
    rows = read_feed(spark, source_dir)
    wh.publish(feed.distinct_deliveries(rows), "staging", "feed_deduplicated")
    return feed.feed_batch_dedup(rows)


def load_change_log(spark, source_dir) -> DataFrame:
    """What merging the feed into the transactions adds, removes or changes."""
    base = read_table(spark, source_dir, "raw_transactions")
    return history.load_change_log(base, feed.merge_latest(base, read_feed(spark, source_dir))[0])


def month_close_restatements(spark, source_dir, first="2024-01-31", last="2025-12-31") -> DataFrame:
    """Each sales month's revenue as it stood at every month-end close."""
    closes = history.month_ends(staging.to_date(first), staging.to_date(last))
    base = read_table(spark, source_dir, "raw_transactions")
    return history.month_close_restatements(base, read_feed(spark, source_dir), closes)


def transactions_upsert(spark, source_dir) -> DataFrame:
    """Merge the feed into the transactions; publish merged and quarantined rows."""
    wh = Warehouse(spark)
    base = read_raw(spark, source_dir)["raw_transactions"]
    updates = read_feed(spark, source_dir)
    merged, conflicted = feed.merge_latest(base, updates)
    wh.publish(feed.conflicting_versions(base, updates, conflicted), "staging", "transactions_quarantine")
    wh.publish(merged, "staging", "transactions_merged")
    return wh.table("staging", "transactions_merged")


def incremental_marts_refresh(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Apply new deliveries to the stored mart; anything else that changed rebuilds it."""
    i = Inputs(spark, source_dir, as_of)
    source = f"{as_of} {tables_state(spark, source_dir, 'raw_transactions', 'raw_distributors')}"
    return incremental.incremental_marts_refresh(
        spark, i.raw["raw_transactions"], i.feed, i.distributors, source, as_of
    )


# --- approximate and sampled views ----------------------------------------


def approx_distinct_transactions(spark, source_dir) -> DataFrame:
    i = Inputs(spark, source_dir)
    return approx.approx_distinct_transactions(i.tx, i.distributors)


def approx_order_value_quantiles(spark, source_dir) -> DataFrame:
    i = Inputs(spark, source_dir)
    return approx.approx_order_value_quantiles(i.tx, i.products)


def approx_top_products(spark, source_dir, share: float = 0.01) -> DataFrame:
    return approx.approx_top_products(Inputs(spark, source_dir).tx, share)


def sample_transactions(spark, source_dir, fraction: float = 0.01, seed: int = 42):
    """Sample of the staged transactions; staging judges each row alone, so raw rows can be drawn."""
    i = Inputs(spark, source_dir)
    drawn = approx.sample_stored_rows(i.raw["raw_transactions"], fraction, seed)
    return staging.stage("stg_transactions", drawn, i.as_of)


def salesperson_revenue_forecast(spark, source_dir, horizon: int = 3) -> DataFrame:
    i = Inputs(spark, source_dir)
    return forecast.salesperson_revenue_forecast(i.tx, i.targets, horizon)


# --- star schema and partitioned fact ---------------------------------------


def keyed_star_schema(spark, source_dir) -> DataFrame:
    """Publish keyed dimensions and the sales fact; return the fact."""
    wh = Warehouse(spark)
    i = Inputs(spark, source_dir)
    star = dimensions.star_schema({n: i.staged(n) for n in staging.MODELS})
    for name, key in (
        ("dim_product", ("product_id", "product_key")),
        ("dim_distributor", ("distributor_id", "distributor_key")),
        ("dim_salesperson", ("salesperson_id", "salesperson_key")),
    ):
        if not dimensions.key_collisions(star[name], *key).isEmpty():
            raise RuntimeError(f"surrogate key collision in {name}; not published")
        wh.publish(star[name], "marts", name)
    wh.publish(star["dim_date"], "marts", "dim_date")
    wh.publish(star["fact_sales"], "marts", "fact_sales")
    return wh.table("marts", "fact_sales")


def partitioned_fact_write(spark, source_dir) -> DataFrame:
    """Write staged transactions partitioned by sales year and month.

    Only the partitions present in the input are replaced; the returned rows
    count what was written per partition.
    """
    from pyspark.sql import functions as F

    wh = Warehouse(spark)
    tx = Inputs(spark, source_dir).tx.withColumn(
        "year", F.year("transaction_date").cast("bigint")
    ).withColumn("month", F.month("transaction_date").cast("bigint"))
    written = wh.replace_partitions(tx, "staging", "stg_transactions_by_month", ["year", "month"])
    return written.groupBy("year", "month").agg(F.count(F.lit(1)).alias("row_count"))


# --- refresh jobs ---------------------------------------------------------


def raw_full_refresh(spark, source_dir) -> DataFrame:
    """Replace raw.raw_transactions with the Transactions sheet's rows."""
    return refresh.raw_full_refresh(
        spark, read_raw(spark, source_dir)["raw_transactions"], "Transactions"
    )


def staging_refresh(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return refresh.staging_refresh(spark, read_raw(spark, source_dir), as_of)


def marts_refresh(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, source_dir, as_of)
    return refresh.marts_refresh(spark, {n: i.staged(n) for n in staging.MODELS})


def warehouse_refresh(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily refresh; failing checks are recorded in marts.refresh_runs, not raised."""
    return refresh.warehouse_refresh(spark, source_dir, as_of)


# --- streams over the feed ---------------------------------------------------

FEED_AS_OF = dt.date(2026, 1, 31)
# Bumped whenever a stream's state layout changes, so a new layout starts
# from fresh checkpoints instead of failing on old state.
STREAM_LAYOUT = "v4"


def _stream_dir(spark, name: str, source_dir: str, as_of=FEED_AS_OF) -> str:
    """Sink and checkpoint folder of one stream over the feed as it is now.

    A feed that was replaced at the same path, or another run date, starts the
    stream anew.
    """
    state = f"{as_of} {tables_state(spark, source_dir, FEED_TABLE)}"
    digest = hashlib.sha1(state.encode()).hexdigest()[:12]
    return f"{Warehouse(spark).root}/streams/{name}/{STREAM_LAYOUT}/{digest}"


def _feed_source(source_dir: str) -> str:
    return feed_stream.exact_path_glob(table_path(source_dir, FEED_TABLE))


def stream_feed_ingest(spark, source_dir) -> DataFrame:
    """Stream the feed through staging into an append-only staged feed."""
    src = _feed_source(source_dir)
    return feed_stream.run_feed_ingest(spark, src, _stream_dir(spark, "feed_ingest", source_dir))


def stream_upsert_latest(spark, source_dir) -> DataFrame:
    """Stream the feed into a current-state table of latest versions."""
    src = _feed_source(source_dir)
    return feed_stream.run_upsert_latest(spark, src, _stream_dir(spark, "upsert_latest", source_dir))


def stream_daily_revenue_watermark(spark, source_dir, as_of=FEED_AS_OF) -> DataFrame:
    """Stream daily revenue by sale date with a seven-day lateness allowance."""
    src = _feed_source(source_dir)
    out = _stream_dir(spark, "daily_revenue", source_dir, as_of)
    return feed_stream.run_daily_revenue_watermark(spark, src, out, as_of)


def stream_distributor_month_revenue(spark, source_dir, as_of=FEED_AS_OF) -> DataFrame:
    """Stream running monthly revenue per distributor, redeliveries once."""
    src = _feed_source(source_dir)
    out = _stream_dir(spark, "distributor_month_revenue", source_dir, as_of)
    return feed_stream.run_distributor_month_revenue(spark, src, out, as_of)


# --- database round trip -----------------------------------------------------


def jdbc_roundtrip(spark, source_dir, url: str = jdbc.EMBEDDED_URL, properties=None):
    """raw_transactions through a database table and back, read in parallel."""
    props = properties or {"driver": jdbc.EMBEDDED_DRIVER}
    raw = read_raw(spark, source_dir)["raw_transactions"]
    return jdbc.roundtrip(
        spark, raw, url, "raw_transactions", "transaction_date", 8, props
    )


# --- further reports -----------------------------------------------------------


def distributor_onboarding_cohorts(spark, source_dir) -> DataFrame:
    i = Inputs(spark, source_dir)
    return reports.distributor_onboarding_cohorts(i.tx, i.distributors)


def salesperson_territory_mix(spark, source_dir) -> DataFrame:
    i = Inputs(spark, source_dir)
    return reports.salesperson_territory_mix(i.tx, i.salespersons, i.distributors)


def product_price_realisation(spark, source_dir) -> DataFrame:
    i = Inputs(spark, source_dir)
    return reports.product_price_realisation(i.tx, i.products)


def distributor_churn_report(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.distributor_churn_report(Inputs(spark, source_dir, as_of).tx, as_of)


def delivery_status_backlog(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.delivery_status_backlog(Inputs(spark, source_dir, as_of).tx, as_of)


def payment_terms_exposure(spark, source_dir) -> DataFrame:
    return reports.payment_terms_exposure(Inputs(spark, source_dir).tx)
