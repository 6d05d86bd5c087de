"""Loading whole workbooks: sheets nobody declared, and the refresh up to the marts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T
from test_sources import _workbook

from salesmart.plans import ingest, refresh
from salesmart.plans.warehouse import Warehouse
from salesmart.sources import raw


def cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, dt.datetime):
        return f'<c r="{ref}" s="2"><v>{(value - dt.datetime(1899, 12, 30)) / dt.timedelta(days=1)!r}</v></c>'
    if isinstance(value, str):
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'
    return f'<c r="{ref}"><v>{value!r}</v></c>'


def sheet(*rows: tuple) -> str:
    lines = (f'<row r="{n}">' + "".join(cell(f"{chr(65 + k)}{n}", v) for k, v in enumerate(r)) + "</row>" for n, r in enumerate(rows, 1))
    return "".join(lines)


@pytest.fixture
def books(tmp_path):
    day = dt.datetime(2025, 3, 1, 6)
    first = sheet(
        ("Whole", "Price (NGN)", "Seen At", "Open", "Mixed", "Blank", None, "Late Text"),
        (1, 2, day, True, 5, None, None, 7),
        (None, None, None, None, None, None, None, None),
        (-3, 2.5, None, False, "N/A", "", "stray", None),
    )
    second = sheet(("Late Text", "Whole", "Mixed", "Extra.Column"), ("x", 9007199254740993, "five", 0.1))
    for name, xml in (("a", first), ("b", second)):
        _workbook(tmp_path / f"{name}.xlsx", xml, ["unused", "text"], name="Surprise")
    return str(tmp_path)


def test_columns_are_typed_from_all_workbooks(spark, books):
    found = ingest.whole_sheet_ingest(spark, books, ["Surprise"], schema="undeclared").collect()
    assert [(r.column_name, r.column_type, r.null_count) for r in found] == [
        ("late_text", "string", 1),
        ("whole", "bigint", 0),
        ("price_ngn", "double", 1),
        ("mixed", "string", 1),
        ("seen_at", "timestamp_ntz", 2),
        ("extra.column", "double", 2),
        ("open", "boolean", 1),
        ("blank", "string", 3),
        ("column_7", "string", 2),
    ]
    assert {(r.table_name, r.row_count) for r in found} == {("raw_surprise", 3)}
    rows = {r.whole: r for r in spark.table("undeclared.raw_surprise").collect()}
    assert rows[1].seen_at == dt.datetime(2025, 3, 1, 6)
    assert (rows[1].mixed, rows[1].late_text, rows[1].open) == ("5", "7", True)
    assert rows[-3].column_7 == "stray"
    assert {r["extra.column"] for r in rows.values()} == {None, 0.1}


def test_declared_columns_keep_their_types(spark, books, monkeypatch):
    monkeypatch.setitem(raw.RAW_SCHEMAS, "raw_surprise", T.StructType().add("whole", "double").add("mixed", "string"))
    monkeypatch.setitem(raw.SHEETS, "Surprise", "raw_surprise")
    found = ingest.whole_sheet_ingest(spark, books, ["Surprise"], schema="undeclared").collect()
    assert {r.column_name: r.column_type for r in found}["whole"] == "double"
    monkeypatch.setitem(raw.RAW_SCHEMAS, "raw_surprise", T.StructType().add("price_ngn", "double"))
    with pytest.raises(Exception, match="lacks columns"):
        ingest.whole_sheet_ingest(spark, books, ["Surprise"], schema="undeclared")


def test_sheets_are_decoded_once_for_each_run(spark, books):
    rows = spark.createDataFrame([("a", "S")], "cells string, sheet string")
    other = spark.createDataFrame([("b", "S")], "cells string, sheet string")
    run = f"run-{dt.datetime.now().timestamp()}"
    assert ingest.decoded_once(spark, rows, run).first().cells == "a"
    assert ingest.decoded_once(spark, other, run).first().cells == "a"
    assert ingest.decoded_once(spark, other, f"{run}-next").first().cells == "b"


def test_each_sheet_is_loaded_from_its_own_rows(spark, books, monkeypatch):
    monkeypatch.setitem(raw.RAW_SCHEMAS, "raw_surprise", T.StructType().add("whole", "double").add("mixed", "string"))
    monkeypatch.setitem(raw.SHEETS, "Surprise", "raw_surprise")
    plans, publish = [], Warehouse.publish

    def noted(wh, df, *at):
        plans.append(df._jdf.queryExecution().toString())
        return publish(wh, df, *at)

    monkeypatch.setattr(Warehouse, "publish", noted)
    found = ingest.workbook_ingest(spark, books, ["Surprise"], schema="undeclared").collect()
    assert [tuple(r) for r in found] == [("Surprise", 3)]
    assert "PartitionFilters: [isnotnull(sheet" in plans[0]


def test_a_workbook_without_the_sales_sheets_is_refused(spark, books):
    with pytest.raises(Exception, match="not found"):
        refresh.workbooks_to_marts(spark, books)
