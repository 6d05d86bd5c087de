"""Workbook decoding, JDBC round trips and safe publishing."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest
from tables import data_dir
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.plans import jobs
from salesmart.plans.warehouse import Warehouse
from salesmart.sources.workbook import WorkbookError, _Workbook, scan_sheet, sheet_records

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
R_NS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _workbook(path, sheet_xml: str, shared: list[str], date1904=False, name="Data"):
    """A minimal workbook written by hand, as another tool might produce it."""
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        z.writestr(
            "xl/workbook.xml",
            f'<workbook {NS} {R_NS}>{pr}<sheets><sheet name="{name}" sheetId="1" r:id="rId7"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId7" Type="worksheet" Target="/xl/worksheets/data.xml"/></Relationships>',
        )
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet {NS}><numFmts><numFmt numFmtId="170" formatCode="dd/mm/yyyy\\ hh:mm"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="4"/></cellXfs></styleSheet>',
        )
        items = "".join(f"<si><t>{s}</t></si>" for s in shared[:-1])
        # The last shared string is rich text split into two runs.
        items += f"<si><r><t>{shared[-1][:3]}</t></r><r><t>{shared[-1][3:]}</t></r></si>"
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{items}</sst>")
        z.writestr("xl/worksheets/data.xml", f"<worksheet {NS}><sheetData>{sheet_xml}</sheetData></worksheet>")


SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("sold_at", T.TimestampNTZType()),
        T.StructField("qty", T.LongType()),
        T.StructField("price_ngn", T.DoubleType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("note", T.StringType()),
    ]
)


def _sheet(rows: str) -> str:
    header = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t> Sold At </t></is></c>'
        '<c r="C1" t="str"><v>QTY</v></c><c r="D1" t="s"><v>1</v></c>'
        '<c r="E1" t="inlineStr"><is><t>Active</t></is></c><c r="F1" t="inlineStr"><is><t>Note</t></is></c></row>'
    )
    return header + rows


def test_decoder_handles_odd_cells(spark, tmp_path):
    folder = tmp_path / "books"
    folder.mkdir()
    rows = (
        # Sparse row: no cell in column C; a date-time serial with a custom format.
        '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2" s="2"><v>45658.5</v></c>'
        '<c r="D2" s="3"><v>1250.75</v></c><c r="E2" t="b"><v>1</v></c>'
        '<c r="F2" t="inlineStr"><is><t xml:space="preserve"> line one\nline two _x0007_ ünï </t></is></c></row>'
        # An error cell and the text N/A become NULL; a number in a text column.
        '<row r="3"><c r="A3"><v>17</v></c><c r="B3" s="1"><v>45292</v></c><c r="C3" t="e"><v>#N/A</v></c>'
        '<c r="D3" t="inlineStr"><is><t>N/A</t></is></c><c r="E3" t="b"><v>0</v></c><c r="F3" t="s"><v>3</v></c></row>'
        # A fully blank row is skipped.
        '<row r="4"><c r="A4" t="inlineStr"><is><t></t></is></c></row>'
        '<row r="6"><c r="A6" t="str"><v>X-9</v></c><c r="C6"><v>3</v></c></row>'
    )
    _workbook(folder / "a.xlsx", _sheet(rows), ["Item ID", "Price (NGN)", "P-1", "rich text"])
    got = {r.item_id: r for r in scan_sheet(spark, str(folder), "Data", SCHEMA).collect()}
    assert set(got) == {"P-1", "17", "X-9"}
    p1 = got["P-1"]
    assert p1.sold_at == dt.datetime(2025, 1, 1, 12, 0)
    assert p1.qty is None and p1.price_ngn == 1250.75 and p1.active is True
    assert p1.note == " line one\nline two \x07 ünï "
    r17 = got["17"]
    assert r17.sold_at == dt.datetime(2024, 1, 1) and r17.qty is None and r17.price_ngn is None
    assert r17.active is False and r17.note == "rich text"
    assert got["X-9"].qty == 3 and got["X-9"].sold_at is None


def test_plain_rows_read_as_an_xml_parser_reads_them():
    cells = (
        '<row r="2" spans="1:6"><c r="A2" t="s"><v>2</v></c><c r="B2" s="2"><v>45658.5</v></c><c r="C2" s="3"/></row>',
        '<row r="3"/><row r="4"><c r="A4" t="str"><f>B2&amp;"x"</f><v>a &lt; b</v></c><c r="D4"><f>1+1</f><v>2</v></c></row>',
        '<row r="5"><c t="inlineStr" r="A5"><is><t>out of order</t></is></c><c r="F5" t=\'b\'><v>1</v></c></row>',
        '<row r="6"><c r="A6" t="inlineStr"><is><r><t>two </t></r><r><t>runs</t></r></is></c><c><v>7</v></c></row>',
        '<row r="7"><c r="B7" t="inlineStr"><is><t>a\r\nb\rc _x0007_</t></is></c><c r="AA7" t="e"><v>#N/A</v></c></row>',
        '<row r="8"><c r="A8" t="inlineStr"><is><t><![CDATA[no </row> end]]></t></is></c></row>',
        '<row r="9"><c r="A9"><v>1e3</v></c></row>',
    )
    for sheet in ("".join(cells), "".join(cells[:5]), _sheet("".join(cells[:1] * 20_000))):
        file = io.BytesIO()
        _workbook(file, sheet, ["Item ID", "Price (NGN)", "P-1", "rich text"])
        book = _Workbook(file.getvalue())
        with book.zip.open(book.sheets["Data"]) as xml:
            parsed = list(book._parsed_rows(xml))

        def filled(rows):
            cells = ({i: v for i, v in enumerate(row) if v is not None} for row in rows)
            return [row for row in cells if row]

        assert filled(book.rows("Data")) == filled(parsed) != []


def test_plain_rows_do_not_need_the_xml_parser(monkeypatch):
    row = '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2" s="1"><v>45292</v></c><c r="C2"><v>3</v></c></row>'
    file = io.BytesIO()
    _workbook(file, _sheet(row * 5_000), ["Item ID", "Price (NGN)", "P-1", "x"])
    parsed, parse = [], _Workbook._parsed_rows
    monkeypatch.setattr(_Workbook, "_parsed_rows", lambda *a: (parsed.append(r) or r for r in parse(*a)))
    assert len(list(_Workbook(file.getvalue()).rows("Data"))) == 5_001
    assert parsed == []


PLAIN_ROWS = (
    '<row r="9"><c r="A9" t="s"><v>2</v></c><c r="B9" s="2"><v>45658.123456789</v></c><c r="C9"><v>-3.7</v></c>'
    '<c r="D9"><v>1e-7</v></c><c r="E9" t="b"><v>1</v></c><c r="F9" t="inlineStr"><is><t>a &lt;&amp;lt; ü\r\nb</t></is></c></row>',
    '<row r="10" spans="1:6"><c r="A10"><v>17</v></c><c r="B10" s="1"/><c r="C10" t="e"><v>#N/A</v></c>'
    '<c r="F10" t="inlineStr"><is><t xml:space="preserve"> _x0007_&amp;_x005F_x0041_ </t></is></c></row>',
    '<row r="11"><c r="A11" t="inlineStr"><is><t>N/A</t></is></c><c r="F11" t="str"><v></v></c></row>',
    '<row r="12"></row><row r="13"><c r="B13" t="str"><v>2025-01-01</v></c><c r="D13" t="str"><v>2.5</v></c></row>',
)


@pytest.mark.parametrize("date1904", [False, True])
def test_columns_cut_out_whole_equal_those_read_by_rows(monkeypatch, date1904):
    file = io.BytesIO()
    _workbook(file, _sheet("".join(PLAIN_ROWS) * 50), ["Item ID", "Price (NGN)", "P-1", "x"], date1904)
    by_row, read = [], _Workbook._plain_rows
    monkeypatch.setattr(_Workbook, "_plain_rows", lambda *a: (by_row.append(r) or r for r in read(*a)))

    def rows():
        return [r for b in sheet_records(_Workbook(file.getvalue()), "Data", SCHEMA) for r in b.to_pylist()]

    cut = rows()
    assert len(by_row) == 1  # the header
    monkeypatch.setattr(_Workbook, "plain_columns", lambda *a: None)
    assert cut == rows() and len(cut) == 150
    assert cut[0]["note"] == "a <&lt; ü\nb" and cut[1]["note"] == " \x07&_x0041_ " and cut[0]["qty"] == -3


@pytest.mark.parametrize(
    "cell",
    [
        '<c r="A2" t="str"><f>B2</f><v>seen</v></c>',
        '<c t="str" r="A2"><v>seen</v></c>',
        '<c r="A2" t="inlineStr"><is><r><t>se</t></r><r><t>en</t></r></is></c>',
        '<c r="A2" t="inlineStr"><is><t>s&#101;en</t></is></c>',
        '<c r="A2" t="str"><v>seen</v></c><c r="C2"><v> 7 </v></c>',
        '<c r="A2" t="str"><v>seen</v></c><c r="D2" t="str" cm="a>b"><v>1</v></c>',
    ],
)
def test_other_cells_are_read_by_rows(cell):
    file = io.BytesIO()
    # The last row has a cell in no named column, so it isn't blank.
    _workbook(file, _sheet(f'<row r="2">{cell}</row><row r="3"><c r="H3"><v>1</v></c></row>'), ["Item ID", "Price (NGN)", "P-1", "x"])
    found = [r for b in sheet_records(_Workbook(file.getvalue()), "Data", SCHEMA) for r in b.to_pylist()]
    assert [r["item_id"] for r in found] == ["seen", None]


def test_decoder_1904_dates_and_errors(spark, tmp_path):
    folder = tmp_path / "books1904"
    folder.mkdir()
    rows = '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2" s="1"><v>0</v></c></row>'
    _workbook(folder / "b.xlsx", _sheet(rows), ["Item ID", "Price (NGN)", "P-2", "x"], date1904=True)
    row = scan_sheet(spark, str(folder), "Data", SCHEMA).first()
    assert row.sold_at == dt.datetime(1904, 1, 1)
    with pytest.raises(Exception, match="not found"):
        scan_sheet(spark, str(folder), "Missing", SCHEMA).collect()
    empty = tmp_path / "empty"
    empty.mkdir()
    with pytest.raises(WorkbookError):
        scan_sheet(spark, str(empty), "Data", SCHEMA)


def test_colliding_headers_are_rejected(spark, tmp_path):
    folder = tmp_path / "collide"
    folder.mkdir()
    sheet = (
        '<row r="1"><c r="A1" t="inlineStr"><is><t>Item ID</t></is></c>'
        '<c r="B1" t="inlineStr"><is><t>item id</t></is></c></row>'
    )
    _workbook(folder / "c.xlsx", sheet, ["a", "b", "c", "dddd"])
    with pytest.raises(Exception, match="colliding"):
        scan_sheet(spark, str(folder), "Data", SCHEMA).collect()


def test_jdbc_round_trip_is_exact(spark):
    folder = data_dir("odd")
    back = jobs.jdbc_roundtrip(spark, folder)
    raw = spark.read.parquet(os.path.join(folder, "raw_transactions.parquet"))
    assert back.schema == raw.schema
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_failed_build_keeps_previous_version(spark):
    wh = Warehouse(spark)
    wh.publish(spark.range(3), "staging", "publish_probe")
    boom = F.raise_error(F.lit("build failed"))
    broken = spark.range(5).withColumn("id", F.when(F.col("id") > 2, boom).otherwise(F.col("id")))
    with pytest.raises(Exception, match="build failed"):
        wh.publish(broken, "staging", "publish_probe")
    assert sorted(r.id for r in wh.table("staging", "publish_probe").collect()) == [0, 1, 2]
    assert wh.publish(spark.range(4), "staging", "publish_probe") == 4
    assert wh.table("staging", "publish_probe").count() == 4


def test_partitioned_republish_forgets_vanished_partitions(spark):
    wh = Warehouse(spark)
    first = spark.range(6).withColumn("month", F.col("id") % 3)
    wh.publish(first, "marts", "partition_probe", partition_by=["month"])
    second = spark.range(10, 13).withColumn("month", F.col("id") % 2)
    wh.publish(second, "marts", "partition_probe", partition_by=["month"])
    assert sorted(r.id for r in wh.table("marts", "partition_probe").collect()) == [10, 11, 12]


def test_replace_partitions_keeps_the_others(spark):
    wh = Warehouse(spark)
    base = spark.range(6).withColumn("month", F.col("id") % 2)
    wh.publish(base, "marts", "replace_probe", partition_by=["month"])
    patch = spark.range(100, 102).withColumn("month", F.lit(1).cast("long"))
    wh.replace_partitions(patch, "marts", "replace_probe", ["month"])
    got = sorted((r.month, r.id) for r in wh.table("marts", "replace_probe").collect())
    assert got == [(0, 0), (0, 2), (0, 4), (1, 100), (1, 101)]


def test_running_readers_survive_a_replaced_partition(spark):
    wh = Warehouse(spark)
    rows = spark.range(6).select("id", (F.col("id") % 3).alias("month"))
    wh.publish(rows, "marts", "reader_probe", partition_by=["month"])
    reader = wh.table("marts", "reader_probe").rdd
    assert reader.getNumPartitions() > 0  # its files are chosen before the change
    new = spark.createDataFrame([(70, 1), (71, None)], "id long, month long")
    wh.replace_partitions(new, "marts", "reader_probe", ["month"], emptied=[(0,), (1,)])
    assert sorted(r.id for r in reader.collect()) == [0, 1, 2, 3, 4, 5]
    assert sorted(r.id for r in wh.table("marts", "reader_probe").collect()) == [2, 5, 70, 71]


def test_a_partitioned_table_takes_new_columns(spark):
    wh = Warehouse(spark)
    rows = spark.range(4).select("id", (F.col("id") % 2).alias("month"))
    wh.publish(rows, "marts", "wider_probe", partition_by=["month"])
    wider = spark.sql("SELECT 9L AS id, 'x' AS note, 1L AS month")
    wh.replace_partitions(wider, "marts", "wider_probe", ["month"])
    got = {(r.id, r.note) for r in wh.table("marts", "wider_probe").collect()}
    assert got == {(0, None), (2, None), (9, "x")}


def test_task_code_needs_no_install_on_executors(tmp_path):
    """Executors get the decoder's code with each task, not from an installed package."""
    import subprocess
    import sys
    import textwrap

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    folder = tmp_path / "books"
    folder.mkdir()
    rows = '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2" s="1"><v>45292</v></c></row>'
    _workbook(folder / "a.xlsx", _sheet(rows), ["Item ID", "Price (NGN)", "P-1", "x"])
    script = textwrap.dedent(
        f"""
        import sys
        sys.path.insert(0, {repo!r})
        from pyspark.sql import SparkSession
        from pyspark.sql import types as T
        from salesmart.sources.workbook import scan_sheet
        spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
        schema = T.StructType([T.StructField("item_id", T.StringType())])
        print("ROWS", [r.item_id for r in scan_sheet(spark, {str(folder)!r}, "Data", schema).collect()])
        """
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True,
        timeout=300,
    )
    assert "ROWS ['P-1']" in done.stdout, done.stderr[-2000:]
