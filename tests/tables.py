"""Comparing query results with DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

RAW = [
    "raw_transactions",
    "raw_transaction_updates",
    "raw_products",
    "raw_distributors",
    "raw_salespersons",
    "raw_monthly_targets",
    "raw_date_table",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered=False):
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if ordered:
        assert a == e
    else:
        missing = Counter(e) - Counter(a)
        extra = Counter(a) - Counter(e)
        assert not missing and not extra, (
            f"{len(actual)} vs {len(expected)} rows; "
            f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
        )
