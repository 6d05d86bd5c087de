"""Daily refresh: sheets to raw, raw to staging, staging to marts, then checks.

Each step publishes one table through the warehouse (complete new version,
then an atomic catalog switch), is retried up to twice, and is recorded in an
append-only run manifest. Tables of one layer are independent, so they are
published concurrently; layers run in order. A run that stops part-way -- a
failed step or a lost Spark driver -- is resumed by starting it again with
the same ``run_id``: steps already in the manifest are not redone, the rest
are, and since every publish replaces a whole table, the end state equals one
uninterrupted run. Later layers read
the tables the earlier layers published, which also cuts the lineage between
layers.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators import marts, quality, staging
from salesmart.operators.staging import DEFAULT_AS_OF
from salesmart.plans.ingest import decoded_once
from salesmart.plans.warehouse import Warehouse, new_version, with_retries
from salesmart.sources.raw import RAW_SCHEMAS, RAW_TABLES, SHEETS, read_table
from salesmart.sources.workbook import scan_sheets, typed_sheet

COUNT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)
MANIFEST_SCHEMA = "run_id string, layer string, table_name string, row_count bigint"
RUNS = ("marts", "refresh_runs")


class RefreshFailed(RuntimeError):
    """Raised after publishing when the data-quality checks of a run fail."""


def raw_full_refresh(
    spark: SparkSession,
    sheet: DataFrame,
    sheet_name: str,
    table_name: str | None = None,
    schema: str = "raw",
) -> DataFrame:
    """Replace one raw table with exactly the sheet's rows; one (table, rows) row."""
    name = (table_name or f"raw_{sheet_name}").lower()
    rows = Warehouse(spark).publish(sheet, schema, name)
    return spark.createDataFrame(
        [(name, rows)], "table_name string, row_count bigint"
    )


def staging_refresh(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    as_of: str | dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the six staging tables with one as_of; (table_name, row_count)."""
    wh = Warehouse(spark)
    counts = [
        (name, with_retries(lambda n=name: wh.publish(staging.stage(n, raw[staging.MODELS[n].source], as_of), "staging", n)))
        for name in staging.MODELS
    ]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def marts_refresh(spark: SparkSession, staged: dict[str, DataFrame]) -> DataFrame:
    """Rebuild both KPI marts from staged tables; (table_name, row_count)."""
    wh = Warehouse(spark)
    spm = marts.sales_performance_mart(
        staged["stg_transactions"], staged["stg_salespersons"], staged["stg_monthly_targets"]
    )
    dsm = marts.distributor_summary_unsorted(
        staged["stg_transactions"], staged["stg_distributors"]
    )
    counts = [
        ("sales_performance_mart", with_retries(lambda: wh.publish(spm, "marts", "sales_performance_mart"))),
        ("distributor_summary_mart", with_retries(lambda: wh.publish(dsm, "marts", "distributor_summary_mart"))),
    ]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


class WarehouseRefresh:
    """One daily refresh run, resumable by run_id; raw_table gives the sheet of each raw table."""

    def __init__(
        self,
        spark: SparkSession,
        raw_table: Callable[[str], DataFrame],
        as_of: str | dt.date = DEFAULT_AS_OF,
        run_id: str | None = None,
        on_step: Callable[[str, str, int], None] | None = None,
        parallelism: int = 4,
    ):
        self.spark = spark
        self.parallelism = parallelism
        self.raw_table = raw_table
        self.as_of = staging.to_date(as_of)
        self.run_id = run_id or new_version()
        self.on_step = on_step
        self.wh = Warehouse(spark)
        self._lock = threading.Lock()

    def _manifest_dir(self) -> str:
        return f"{self.wh.root}/marts/refresh_manifest"

    def _done(self) -> dict[tuple[str, str], int]:
        """Tables this run already published, from its append-only manifest."""
        try:
            manifest = self.spark.read.schema(MANIFEST_SCHEMA).parquet(
                f"{self._manifest_dir()}/*"
            )
        except AnalysisException:
            return {}
        rows = (
            manifest.filter(F.col("run_id") == self.run_id)
            .select("layer", "table_name", "row_count")
            .collect()
        )
        return {(r.layer, r.table_name): r.row_count for r in rows}

    def _record(self, layer: str, name: str, rows: int) -> None:
        """Add one manifest entry in a folder of its own (visible once committed).

        Separate folders let concurrent steps record without sharing an
        output committer's staging area.
        """
        entry = self.spark.createDataFrame([(self.run_id, layer, name, rows)], MANIFEST_SCHEMA)
        folder = f"{self._manifest_dir()}/{self.run_id}-{layer}-{name}-{new_version()}"
        entry.coalesce(1).write.mode("errorifexists").parquet(folder)

    def _step(self, done, layer: str, name: str, build: Callable[[], DataFrame]) -> int:
        if (layer, name) in done:
            return done[(layer, name)]
        rows = with_retries(lambda: self.wh.publish(build(), layer, name))
        self._record(layer, name, rows)
        if self.on_step:
            with self._lock:
                self.on_step(layer, name, rows)
        return rows

    def _layer(self, done, layer: str, builders: dict[str, Callable[[], DataFrame]]):
        """Publish one layer's tables concurrently; Spark runs their jobs side by side."""
        self.wh.ensure_namespace(layer)
        with ThreadPoolExecutor(max_workers=min(len(builders), self.parallelism)) as pool:
            futures = {
                name: pool.submit(self._step, done, layer, name, build)
                for name, build in builders.items()
            }
            return [(layer, name, futures[name].result()) for name in builders]

    def run(self, fail_on_checks: bool = False) -> DataFrame:
        # An empty entry marks the run's start and keeps the manifest readable.
        self.spark.createDataFrame([], MANIFEST_SCHEMA).coalesce(1).write.parquet(
            f"{self._manifest_dir()}/{self.run_id}-start-{new_version()}"
        )
        done = self._done()
        counts = self._layer(
            done,
            "raw",
            {n: (lambda n=n: self.raw_table(n)) for n in RAW_TABLES},
        )

        raw = {name: self.wh.table("raw", name) for name in RAW_TABLES}
        counts += self._layer(
            done,
            "staging",
            {
                name: (lambda n=name, m=model: staging.stage(n, raw[m.source], self.as_of))
                for name, model in staging.MODELS.items()
            },
        )

        staged = {name: self.wh.table("staging", name) for name in staging.MODELS}
        counts += self._layer(
            done,
            "marts",
            {
                "sales_performance_mart": lambda: marts.sales_performance_mart(
                    staged["stg_transactions"],
                    staged["stg_salespersons"],
                    staged["stg_monthly_targets"],
                ),
                "distributor_summary_mart": lambda: marts.distributor_summary_unsorted(
                    staged["stg_transactions"], staged["stg_distributors"]
                ),
            },
        )

        tables = dict(staged)
        tables["distributor_summary_mart"] = self.wh.table("marts", "distributor_summary_mart")
        self._step(done, "marts", "quality_report", lambda: quality.quality_report(tables))
        report = self.wh.table("marts", "quality_report")
        failed = report.filter(F.col("failures") > 0).count()
        self._log_run("failed" if failed else "passed", failed)

        result = self.spark.createDataFrame(counts, COUNT_SCHEMA)
        if failed and fail_on_checks:
            raise RefreshFailed(
                f"{failed} data-quality checks failed in run {self.run_id}; "
                "tables are published, see marts.quality_report"
            )
        return result

    def _log_run(self, status: str, failed: int) -> None:
        entry = self.spark.createDataFrame(
            [(self.run_id, self.as_of, status, failed, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
            "run_id string, as_of date, status string, checks_failed bigint, finished_at timestamp_ntz",
        )
        if self.wh.exists(*RUNS):
            entry = self.wh.table(*RUNS).filter(F.col("run_id") != self.run_id).unionByName(entry)
        self.wh.publish(entry, *RUNS)


def warehouse_refresh(
    spark: SparkSession,
    source_dir: str,
    as_of: str | dt.date = DEFAULT_AS_OF,
    run_id: str | None = None,
    fail_on_checks: bool = False,
    on_step: Callable[[str, str, int], None] | None = None,
) -> DataFrame:
    """Full daily refresh; returns (layer, table_name, row_count) per table."""
    return WarehouseRefresh(
        spark, lambda name: read_table(spark, source_dir, name), as_of, run_id, on_step
    ).run(fail_on_checks)


def workbooks_to_marts(
    spark: SparkSession,
    folder: str,
    as_of: str | dt.date = DEFAULT_AS_OF,
    run_id: str | None = None,
    fail_on_checks: bool = False,
    on_step: Callable[[str, str, int], None] | None = None,
) -> DataFrame:
    """Full daily refresh from a folder of workbooks.

    All sheets are decoded in one pass, which a run that starts again under its
    run_id does not repeat. Returns (layer, table_name, row_count,
    failed_checks) per table; failed_checks counts the rules that rows of the
    table break.
    """
    run_id = run_id or new_version()
    schemas = {sheet: RAW_SCHEMAS[table] for sheet, table in SHEETS.items()}
    decoded = decoded_once(spark, scan_sheets(spark, folder, schemas), run_id)
    sheets = {table: typed_sheet(decoded, sheet, schemas[sheet]) for sheet, table in SHEETS.items()}
    counts = WarehouseRefresh(spark, sheets.__getitem__, as_of, run_id, on_step).run(fail_on_checks)
    report = Warehouse(spark).table("marts", "quality_report")
    failed = report.groupBy(F.col("model").alias("table_name")).agg(F.count_if(~F.col("passed")).alias("failed_checks"))
    return counts.join(failed, "table_name", "left").select(
        "layer", "table_name", "row_count", F.coalesce("failed_checks", F.lit(0).cast("long")).alias("failed_checks")
    )
