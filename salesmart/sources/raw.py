"""The six raw sheets of the sales workbook and the late-delivery feed.

Raw tables are bags of rows exactly as a daily load receives them: every
column is nullable, nothing is keyed, ids are text and timestamps carry no
zone. The declared schemas below are what staging expects; they are used to
validate a load and to type workbook sheets, never to silently coerce a
parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRANSACTION_FIELDS = (
    ("transaction_id", S),
    ("product_id", S),
    ("distributor_id", S),
    ("salesperson_id", S),
    ("transaction_date", TS),
    ("quantity", L),
    ("unit_price_ngn", D),
    ("discount_pct", D),
    ("discount_amount_ngn", D),
    ("revenue_ngn", D),
    ("cogs_ngn", D),
    ("gross_profit_ngn", D),
    ("payment_method", S),
    ("delivery_status", S),
    ("transaction_status", S),
    ("notes", S),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_transactions": _schema(*TRANSACTION_FIELDS),
    "raw_products": _schema(
        ("product_id", S),
        ("product_name", S),
        ("category", S),
        ("unit_price_ngn", D),
        ("unit_cost_ngn", D),
        ("pack_size", L),
        ("is_active", B),
    ),
    "raw_distributors": _schema(
        ("distributor_id", S),
        ("distributor_name", S),
        ("region", S),
        ("city", S),
        ("outlet_type", S),
        ("onboarding_date", DT),
        ("is_active", B),
    ),
    "raw_salespersons": _schema(
        ("salesperson_id", S),
        ("salesperson_name", S),
        ("region", S),
        ("team", S),
        ("hire_date", DT),
        ("monthly_target_ngn", D),
    ),
    "raw_monthly_targets": _schema(
        ("record_id", S),
        ("salesperson_id", S),
        ("year", L),
        ("month", L),
        ("region", S),
        ("target_revenue_ngn", D),
        ("actual_revenue_ngn", D),
        ("achievement_pct", D),
    ),
    "raw_date_table": _schema(
        ("date", TS),
        ("year", L),
        ("quarter", L),
        ("month", L),
        ("month_name", S),
        ("week", L),
        ("day_of_week", S),
        ("is_weekend", B),
        ("is_month_end", B),
    ),
}

FEED_SCHEMA = _schema(*TRANSACTION_FIELDS, ("delivered_at", TS), ("batch_id", S))

# Workbook sheet name -> raw table, in the order a daily load processes them.
SHEETS: dict[str, str] = {
    "Transactions": "raw_transactions",
    "Products": "raw_products",
    "Distributors": "raw_distributors",
    "Salespersons": "raw_salespersons",
    "Monthly_Targets": "raw_monthly_targets",
    "Date_Table": "raw_date_table",
}

RAW_TABLES = tuple(SHEETS.values())
FEED_TABLE = "raw_transaction_updates"

# Columns that hold dates; a load may deliver them as date, timestamp or text.
DATE_COLUMNS = {
    "raw_transactions": "transaction_date",
    "raw_distributors": "onboarding_date",
    "raw_salespersons": "hire_date",
    "raw_date_table": "date",
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def tables_state(spark: SparkSession, source_dir: str, *names: str) -> str:
    """Text that changes when one of the tables is replaced, be it at the same path."""
    found = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
        store = path.getFileSystem(spark._jsc.hadoopConfiguration())
        size = store.getContentSummary(path).getLength()
        found.append(f"{path}:{store.getFileStatus(path).getModificationTime()}:{size}")
    return " ".join(found)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one stored table by name from a folder of parquet tables."""
    return spark.read.parquet(table_path(source_dir, name))


def read_raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All six raw sheets, keyed by raw table name (lazy; nothing is scanned)."""
    return {name: read_table(spark, source_dir, name) for name in RAW_TABLES}


def read_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, FEED_TABLE)
