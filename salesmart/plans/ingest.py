"""Workbook ingest: every sheet of a folder of workbooks into raw tables.

All workbooks are decoded in parallel, each once for all its sheets; the
decoded rows are written to the warehouse with a folder for each sheet, so that
each sheet is then published from its own rows alone.
Headers are named by the header rule, and each sheet's union of rows replaces
``raw.raw_<sheet in lower case>`` through the warehouse, so readers never see
a half-loaded sheet. Only row counts come back to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.plans.warehouse import Warehouse, new_version, with_retries
from salesmart.sources.raw import RAW_SCHEMAS, SHEETS
from salesmart.sources.workbook import (
    column_types,
    scan_sheets,
    scan_whole_sheets,
    typed_sheet,
    whole_sheet,
)


def workbook_ingest(
    spark: SparkSession, folder: str, sheets: list[str] | None = None, schema: str = "raw"
) -> DataFrame:
    """Load the listed sheets (default: the six known ones); (sheet, row_count)."""
    wh = Warehouse(spark)
    wh.ensure_namespace(schema)
    wanted = {sheet: RAW_SCHEMAS[SHEETS[sheet]] for sheet in sheets or list(SHEETS)}
    decoded = decoded_once(spark, scan_sheets(spark, folder, wanted), new_version())
    counts = []
    for sheet in wanted:
        table = f"raw_{sheet.lower()}"
        rows = with_retries(lambda s=sheet, t=table: wh.publish(typed_sheet(decoded, s, wanted[s]), schema, t))
        counts.append((sheet, rows))
    return spark.createDataFrame(counts, "sheet string, row_count bigint")


def decoded_once(spark: SparkSession, rows: DataFrame, run_id: str) -> DataFrame:
    """Decoded sheets, written to the warehouse once for each run_id, a folder for each sheet.

    A run that starts again under its run_id reads what it decoded before.
    """
    folder = f"{Warehouse(spark).root}/decoded/{run_id}"
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    if not done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
        rows.write.mode("overwrite").partitionBy("sheet").parquet(folder)
    schema = T.StructType([*(f for f in rows.schema if f.name != "sheet"), rows.schema["sheet"]])
    return spark.read.schema(schema).parquet(folder)


def whole_sheet_ingest(
    spark: SparkSession, folder: str, sheets: list[str], schema: str = "raw", run_id: str | None = None
) -> DataFrame:
    """Load sheets with all their columns, declared or not, from every workbook of a folder.

    Each sheet replaces ``raw_<sheet in lower case>``. Columns that are declared
    for a sheet keep their types; any other column's type follows from all its
    values. A workbook that lacks an undeclared column has NULL there. Returns
    (table_name, column_name, column_type, row_count, null_count).
    """
    wh = Warehouse(spark)
    declared = {sheet: RAW_SCHEMAS.get(SHEETS.get(sheet, ""), T.StructType([])) for sheet in sheets}
    decoded = decoded_once(spark, scan_whole_sheets(spark, folder, declared), run_id or new_version())
    counts = []
    for sheet, types in column_types(decoded).items():
        table = f"raw_{sheet.lower()}"
        rows = with_retries(lambda s=sheet, n=table, t=types: wh.publish(whole_sheet(decoded, s, t), schema, n))
        loaded = wh.table(schema, table)
        nulls = loaded.agg(*(F.count_if(loaded[f"`{name}`"].isNull()) for name in types)).first()
        counts += [(table, name, kind, rows, n) for (name, kind), n in zip(types.items(), nulls, strict=True)]
    return spark.createDataFrame(
        counts, "table_name string, column_name string, column_type string, row_count bigint, null_count bigint"
    )
