"""Raw sheet validation against the declared column lists, and header naming.

A load is checked before staging: a declared column that is missing fails
the run, an extra column is reported and ignored, a column of another type
is reported. Date columns may arrive as date, timestamp or ISO text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.headers import normalize_header, normalize_header_col
from salesmart.sources.raw import DATE_COLUMNS, RAW_SCHEMAS

DATE_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType, T.StringType)


class MissingColumns(ValueError):
    """A raw sheet lacks declared columns; staging cannot run."""


def _accepted(table: str, column: str, declared: T.DataType, actual: T.DataType) -> bool:
    if DATE_COLUMNS.get(table) == column:
        return isinstance(actual, DATE_TYPES)
    return actual == declared


def validate_schema(table: str, df: DataFrame) -> list[tuple[str, str, str]]:
    declared = {f.name: f.dataType for f in RAW_SCHEMAS[table].fields}
    present = {normalize_header(f.name): f.dataType for f in df.schema.fields}
    rows = []
    for name, dtype in declared.items():
        if name not in present:
            status = "missing"
        elif _accepted(table, name, dtype, present[name]):
            status = "ok"
        else:
            status = "type"
        rows.append((table, name, status))
    rows.extend((table, name, "extra") for name in present if name not in declared)
    return rows


def validate_raw_tables(spark: SparkSession, raw: dict[str, DataFrame]) -> DataFrame:
    """One row per declared or present column: table_name, column_name, status."""
    rows = [r for table, df in raw.items() for r in validate_schema(table, df)]
    return spark.createDataFrame(rows, "table_name string, column_name string, status string")


def require_complete(report: DataFrame) -> None:
    missing = report.filter(F.col("status") == "missing").collect()
    if missing:
        cols = ", ".join(f"{r.table_name}.{r.column_name}" for r in missing)
        raise MissingColumns(f"raw sheets lack declared columns: {cols}")


def normalize_headers(headers: DataFrame) -> DataFrame:
    """Name each header by the header rule and flag names colliding in a table.

    Input: table_name, position, source_header. Output adds column_name and
    collides (another header of the same table gives the same name).
    """
    named = headers.withColumn("column_name", normalize_header_col("source_header"))
    same = Window.partitionBy("table_name", "column_name")
    return named.select(
        "table_name",
        "position",
        "source_header",
        "column_name",
        (F.count(F.lit(1)).over(same) > 1).alias("collides"),
    )
