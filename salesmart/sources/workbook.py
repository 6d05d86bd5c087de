"""Reading sheets of .xlsx workbooks on Spark executors.

A folder of workbooks is listed by Spark's ``binaryFile`` source; each
workbook is decoded where it lands by ``mapInArrow``, so many workbooks load
in parallel and no workbook passes through the driver. An .xlsx file is a zip
archive and cannot be split, so the unit of parallelism is the file; Spark
packs small files into one task and gives a large one a task of its own.

The decoder reads the parts of the archive it needs in bounded pieces and
yields bounded Arrow batches. Where a piece has plain cells only, its columns are
cut out and typed whole; else rows of plain cells are cut up by a pattern, and an
XML parser, which is the slowest, reads all others:

* shared strings, inline strings and cached formula text;
* booleans, numbers and error cells (errors become NULL);
* date cells (numbers with a date format), in the 1900 or 1904 date system,
  to the microsecond;
* sparse rows: a missing cell is a blank.

Blank cells and the text 'N/A' become NULL. Header texts are turned into
column names by the header rule; names that collide within a sheet are an
error. Rows whose cells are all blank are skipped.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import math
import re
import zipfile
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain, zip_longest
from xml.etree import ElementTree as ET
from xml.sax.saxutils import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from salesmart.functions.headers import colliding, normalize_header
from salesmart.functions.shipping import ship_by_value
from salesmart.sources.plain_cells import cut_cells

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Text values read as NULL, besides the empty string.
NULL_TEXTS = {"N/A"}
# Built-in number formats that display dates or times.
BUILTIN_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}
EPOCH_1900 = dt.datetime(1899, 12, 30)
EPOCH_1904 = dt.datetime(1904, 1, 1)
DAY_MICROS = 86_400_000_000
BATCH_ROWS = 10_000
READ_BYTES = 1 << 21
QUOTES = {"&quot;": '"', "&apos;": "'"}

_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CELL_REF = re.compile(r"([A-Z]+)")
# The start of a sheet in UTF-8 whose elements have no prefix, up to its first row.
_PLAIN_SHEET = re.compile(
    rb"(?:\xef\xbb\xbf)?(?:<\?xml(?![^>]*encoding=.(?!(?i:utf-8)))[^>]*\?>)?\s*"
    rb'<worksheet(?=[^>]*\sxmlns="' + NS[1:-1].encode() + rb'")[^>]*>(?:(?!<!|<sheetData).)*<sheetData>',
    re.DOTALL,
)
# A cell with one text, or none: its column, other attributes and text.
_PLAIN_CELL = re.compile(
    r'<c r="([A-Z]+)[0-9]+"([^>/]*)'
    r"(?:/>|>(?:<f[^>]*/>|<f[^>]*>[^<]*</f>)?(?:<v>|<is><t(?: [^>/]*)?>)([^<]*)(?:</v>|</t></is>)</c>)"
)
_ATTRIBUTE = re.compile(r"""\s([a-z]+)\s*=\s*["']([^"']*)""")


class WorkbookError(ValueError):
    """A workbook or sheet is missing or malformed."""


def _unescape(text: str) -> str:
    """Undo the _xHHHH_ escapes spreadsheets use for characters XML forbids."""
    return _ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def _text_of(elem: ET.Element) -> str:
    """Concatenated text of <t> nodes (plain or rich-text runs)."""
    return "".join(t.text or "" for t in elem.iter(f"{NS}t"))


def _is_date_format(code: str) -> bool:
    cleaned = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return any(ch in cleaned for ch in "ymdhs")


class _Known(dict):
    """Remembers what `find` gave for each key."""

    def __init__(self, find: Callable):
        self.find = find

    def __missing__(self, key):
        self[key] = value = self.find(key)
        return value


class _Workbook:
    def __init__(self, data: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(data))
        names = set(self.zip.namelist())
        book = ET.fromstring(self.zip.read("xl/workbook.xml"))
        props = book.find(f"{NS}workbookPr")
        self.epoch = (
            EPOCH_1904
            if props is not None and props.get("date1904") in ("1", "true")
            else EPOCH_1900
        )
        rels = ET.fromstring(self.zip.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL_NS}Relationship")}
        self.sheets: dict[str, str] = {}
        for s in book.iter(f"{NS}sheet"):
            target = targets[s.get(f"{REL_NS}id")].lstrip("/")
            self.sheets[s.get("name")] = target if target.startswith("xl/") else f"xl/{target}"
        self.strings = self._shared_strings() if "xl/sharedStrings.xml" in names else []
        self.date_styles = self._date_styles() if "xl/styles.xml" in names else set()

    def _shared_strings(self) -> list[str]:
        out = []
        with self.zip.open("xl/sharedStrings.xml") as f:
            for _, elem in ET.iterparse(f):
                if elem.tag == f"{NS}si":
                    out.append(_unescape(_text_of(elem)))
                    elem.clear()
        return out

    def _date_styles(self) -> set[int]:
        styles = ET.fromstring(self.zip.read("xl/styles.xml"))
        custom = {
            int(f.get("numFmtId")): f.get("formatCode", "")
            for f in styles.iter(f"{NS}numFmt")
        }
        xfs = styles.find(f"{NS}cellXfs")
        dates = set()
        for i, xf in enumerate([] if xfs is None else xfs.findall(f"{NS}xf")):
            fmt = int(xf.get("numFmtId", "0"))
            if fmt in BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_format(custom[fmt])):
                dates.add(i)
        return dates

    def _reader(self, kind: str, style: str) -> Callable[[str], object]:
        """What turns the text of cells of one kind and style into their value."""
        if kind in ("inlineStr", "str"):
            return _unescape
        if kind == "s":
            return lambda raw: self.strings[int(raw)]
        if kind == "b":
            return lambda raw: raw.strip() in ("1", "true")
        if kind == "e":
            return lambda raw: None
        if kind == "d":
            return dt.datetime.fromisoformat
        if int(style) in self.date_styles:
            return lambda raw: self.serial_to_datetime(float(raw))
        return float

    def _plain_reader(self, attributes: str) -> Callable[[str], object]:
        """As `_reader`, for text without escapes."""
        given = dict(_ATTRIBUTE.findall(attributes))
        read = self._reader(given.get("t", "n"), given.get("s", "0"))
        return str if read is _unescape else read

    def _value(self, c: ET.Element):
        kind = c.get("t", "n")
        node = c.find(f"{NS}is" if kind == "inlineStr" else f"{NS}v")
        if node is None:
            return None
        raw = _text_of(node) if kind == "inlineStr" else node.text
        return self._reader(kind, c.get("s", "0"))(raw) if raw else None

    def serial_to_datetime(self, serial: float) -> dt.datetime:
        days = math.floor(serial)
        micros = round((serial - days) * DAY_MICROS)
        return self.epoch + dt.timedelta(days=days, microseconds=micros)

    def rows(self, sheet: str) -> Iterator[list]:
        return chain.from_iterable(rows for _, rows in self.parts(sheet))

    def parts(self, sheet: str) -> Iterator[tuple[bytes, Iterator[list]]]:
        """A sheet in bounded parts, each as the text of its rows and as the rows.

        The text lacks the last row's end tag; it is empty where the rows need the
        parser. A header row with a text is a part of its own.
        """
        if sheet not in self.sheets:
            raise WorkbookError(f"sheet {sheet!r} not found")
        with self.zip.open(self.sheets[sheet]) as f:
            rest = f.read(READ_BYTES)
            plain = _PLAIN_SHEET.match(rest)
            if not plain:
                f.seek(0)
                yield b"", self._parsed_rows(f)
                return
            head, rest, more, in_header = plain.group(), rest[plain.end() :], True, True
            while more:
                # A comment or CDATA section may hold what looks like a row's end.
                end = -1 if b"<!" in rest else rest.find(b"</row>") if in_header else rest.rfind(b"</row>")
                if end >= 0:
                    yield rest[:end], self._plain_rows(head, rest[:end])
                    rest = rest[end + len(b"</row>") :]
                    if in_header:
                        in_header = False
                        continue
                more = f.read(READ_BYTES)
                rest += more
            yield b"", self._parsed_rows(io.BytesIO(head + rest))

    @cached_property
    def _string_array(self) -> pa.Array:
        return pa.array(self.strings, pa.string())

    def _plain_values(self, texts: pa.Array, attributes: str, dtype: T.DataType) -> pa.Array | list:
        """Values of one column type from the texts of cells with equal attributes."""
        given = dict(_ATTRIBUTE.findall(attributes))
        kind, style = given.get("t", "n"), given.get("s", "0")
        texts = _replaced(texts, "&", lambda text: unescape(text, QUOTES))
        if isinstance(dtype, T.StringType) and kind in ("inlineStr", "str", "s"):
            if kind == "s":
                values = self._string_array.take(texts.cast(pa.int64()))
            else:
                values = _replaced(texts, "_x", _unescape)
            return pc.if_else(pc.is_in(values, pa.array(["", *NULL_TEXTS])), None, values)
        if kind == "n":
            numbers = texts.cast(pa.float64())
            if int(style) not in self.date_styles:
                numbers = pc.if_else(pc.is_nan(numbers), None, numbers)
                if isinstance(dtype, T.DoubleType):
                    return numbers
                if isinstance(dtype, T.IntegralType):
                    return pc.trunc(numbers).cast(pa.int64())
            elif isinstance(dtype, T.TimestampNTZType):
                serial = numbers.to_numpy()
                # Days further off may not be dates at all.
                if (np.abs(serial) < 500_000).all():
                    days = np.floor(serial)
                    micros = days.astype(np.int64) * DAY_MICROS + np.rint((serial - days) * DAY_MICROS).astype(np.int64)
                    start = (self.epoch - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
                    return pa.array(micros + start).cast(pa.timestamp("us"))
        return _convert_all(tuple(map(self._reader(kind, style), texts.to_pylist())), dtype)

    def plain_columns(
        self, text: bytes, positions: list[int], schema: T.StructType, kinds: pa.Schema
    ) -> list[pa.Array] | None:
        """The columns at the given positions from the text of rows, blank rows left out.

        None if the text has more than plain cells or values that need a closer look.
        """
        cells = cut_cells(text)
        if cells is None:
            return None
        columns, by_column = [], np.argsort(cells.column.astype(np.uint16), kind="stable")
        for position, field, kind in zip(positions, schema, kinds.types):
            here = by_column[slice(*np.searchsorted(cells.column, (position, position + 1), sorter=by_column))]
            values, order = [pa.nulls(0, kind)], [here[:0]]
            for k in np.flatnonzero(np.bincount(cells.kind[here])):
                alike = here[cells.kind[here] == k]
                try:
                    found = self._plain_values(cells.texts(alike), cells.kinds[k], field.dataType)
                except pa.ArrowInvalid:
                    return None
                values.append(found.cast(kind) if isinstance(found, pa.Array) else pa.array(found, kind))
                order.append(cells.row[alike])
            rows = np.concatenate(order)
            source = np.full(cells.rows, -1)
            source[rows] = np.arange(len(rows))
            columns.append(pa.concat_arrays(values).take(pa.array(source, mask=source < 0)))
        filled = np.any([c.is_valid().to_numpy(zero_copy_only=False) for c in columns], axis=0)
        if filled.all():
            return columns
        # A row without these columns may have others.
        return [c.filter(pa.array(filled)) for c in columns] if np.isin(cells.column, positions).all() else None

    def _plain_rows(self, head: bytes, rows: bytes) -> Iterator[list]:
        """Rows from their text, which lacks the last row's end tag."""
        columns, readers = _Known(_column_index), _Known(self._plain_reader)
        for row in rows.decode().replace("\r\n", "\n").replace("\r", "\n").split("</row>"):
            cells = _PLAIN_CELL.findall(row)
            if len(cells) != row.count("<c") or row.count("<row") != 1 or "&#" in row or "_x" in row:
                whole = head + f"{row}</row></sheetData></worksheet>".encode()
                yield from self._parsed_rows(io.BytesIO(whole))
                continue
            if "&" in row:
                cells = [(c, a, unescape(text, QUOTES)) for c, a, text in cells]
            values = {columns[c]: readers[a](text) for c, a, text in cells if text}
            yield list(map(values.get, range(max(values, default=-1) + 1)))

    def _parsed_rows(self, xml: io.BufferedIOBase) -> Iterator[list]:
        for _, elem in ET.iterparse(xml):
            if elem.tag != f"{NS}row":
                continue
            cells: dict[int, object] = {}
            for i, c in enumerate(elem.findall(f"{NS}c")):
                ref = c.get("r")
                cells[_column_index(ref) if ref else i] = self._value(c)
            elem.clear()
            width = max(cells) + 1 if cells else 0
            yield [cells.get(i) for i in range(width)]


def _replaced(texts: pa.Array, mark: str, change: Callable[[str], str]) -> pa.Array:
    """The texts, those that contain `mark` changed."""
    marked = pc.match_substring(texts, mark)
    if not pc.any(marked).as_py():
        return texts
    return pc.replace_with_mask(texts, marked, pa.array(map(change, texts.filter(marked).to_pylist()), texts.type))


def _blank(v) -> bool:
    return v is None or (isinstance(v, str) and (v == "" or v in NULL_TEXTS)) or (
        isinstance(v, float) and math.isnan(v)
    )


def _convert(v, dtype: T.DataType):
    """One cell value to the declared column type; blanks become None."""
    if _blank(v):
        return None
    if isinstance(dtype, T.StringType):
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, float):
            return str(int(v)) if v.is_integer() else repr(v)
        if isinstance(v, dt.datetime):
            return v.isoformat(sep=" ")
        return v
    if isinstance(dtype, T.IntegralType):
        return int(v) if not isinstance(v, str) else int(float(v))
    if isinstance(dtype, T.DoubleType):
        return float(v)
    if isinstance(dtype, T.BooleanType):
        if isinstance(v, str):
            return v.strip().lower() in ("true", "1", "yes")
        return bool(v)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        if isinstance(v, str):
            return dt.datetime.fromisoformat(v)
        return v
    if isinstance(dtype, T.DateType):
        if isinstance(v, str):
            return dt.date.fromisoformat(v[:10])
        return v.date() if isinstance(v, dt.datetime) else v
    return v


def _convert_all(values: tuple, dtype: T.DataType) -> list:
    """`_convert` for a column; values that stay as they are take no call."""
    if isinstance(dtype, T.StringType):
        return [v if type(v) is str and v and v not in NULL_TEXTS else _convert(v, dtype) for v in values]
    if isinstance(dtype, T.DoubleType):
        return [v if type(v) is float and v == v else _convert(v, dtype) for v in values]
    if isinstance(dtype, T.TimestampNTZType):
        return [v if type(v) is dt.datetime else _convert(v, dtype) for v in values]
    return [_convert(v, dtype) for v in values]


def _open_sheet(
    book: _Workbook, sheet: str, path: str
) -> tuple[Iterator[tuple[bytes, Iterator[list]]], list[str]]:
    """The parts of a sheet below its header and its column names, '' where the header is blank."""
    parts = book.parts(sheet)
    _, rows = next(parts)
    try:
        header = next(rows)
    except StopIteration:
        raise WorkbookError(f"sheet {sheet!r} of {path} has no header row") from None
    names = [normalize_header(str(h)) if not _blank(h) else "" for h in header]
    dup = colliding([n for n in names if n])
    if dup:
        raise WorkbookError(f"sheet {sheet!r} of {path}: colliding columns {sorted(dup)}")
    return chain([(b"", rows)], parts), names


def _batches(rows: Iterator[list], size: int = BATCH_ROWS) -> Iterator[list[list]]:
    batch: list[list] = []
    for row in rows:
        batch.append(row)
        if len(batch) >= size:
            yield batch
            batch = []
    if batch:
        yield batch


def _zoneless(schema: T.StructType) -> T.StructType:
    """The schema as workbooks hold it: their times have no zone."""
    kinds = {T.TimestampType(): T.TimestampNTZType()}
    return T.StructType([T.StructField(f.name, kinds.get(f.dataType, f.dataType)) for f in schema])


def sheet_records(
    book: _Workbook, sheet: str, schema: T.StructType, path: str = ""
) -> Iterator[pa.RecordBatch]:
    """One sheet of one workbook in bounded batches, with columns typed by `schema`."""
    parts, names = _open_sheet(book, sheet, path)
    position = {n: i for i, n in enumerate(names) if n}
    missing = [f.name for f in schema.fields if f.name not in position]
    if missing:
        raise WorkbookError(f"sheet {sheet!r} of {path} lacks columns {missing}")
    held = _zoneless(schema)
    kinds = to_arrow_schema(held)
    wanted = [position[f.name] for f in held]
    for text, rows in parts:
        plain = book.plain_columns(text, wanted, held, kinds) if text else None
        if plain:
            yield pa.RecordBatch.from_arrays(plain, schema=kinds)
            continue
        for batch in _batches(row for row in rows if not all(map(_blank, row))):
            columns = list(zip_longest(*batch))
            columns += [(None,) * len(batch)] * (len(names) - len(columns))
            values = (_convert_all(columns[position[f.name]], f.dataType) for f in schema)
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds.types)], schema=kinds)


def list_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The .xlsx files of a folder as (path, content); an empty folder is an error."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .load(folder)
        .select("path", "content")
    )
    if files.select("path").isEmpty():
        raise WorkbookError(f"no .xlsx workbooks in {folder}")
    return files


def _workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Workbook]]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield path.as_py(), _Workbook(content.as_py())


def scan_sheet(
    spark: SparkSession, folder: str, sheet: str, schema: T.StructType
) -> DataFrame:
    """One named sheet from every workbook of a folder, typed by `schema`."""
    files = list_workbooks(spark, folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, book in _workbooks(batches):
            yield from sheet_records(book, sheet, schema, path)

    rows = files.mapInArrow(decode, _zoneless(schema))
    return rows.select(*(rows[f"`{f.name}`"].cast(f.dataType).alias(f.name) for f in schema))


def _json_value(v):
    """A typed cell value as JSON: times as ISO text, everything else as is."""
    if isinstance(v, dt.datetime):
        return v.isoformat(timespec="microseconds")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def scan_sheets(
    spark: SparkSession, folder: str, schemas: dict[str, T.StructType]
) -> DataFrame:
    """Every listed sheet of every workbook, decoded in one pass per workbook.

    Rows come out as their sheet's name and a struct for each sheet, of which
    only that of their own sheet is filled; `typed_sheet` takes it out.
    """
    files = list_workbooks(spark, folder)
    held = T.StructType([T.StructField("sheet", T.StringType())])
    for sheet, schema in schemas.items():
        held.add(f"row_{sheet}", _zoneless(schema))
    kinds = to_arrow_schema(held)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, book in _workbooks(batches):
            for sheet, schema in schemas.items():
                for rows in sheet_records(book, sheet, schema, path):
                    n = rows.num_rows
                    found = {"sheet": pa.repeat(sheet, n), f"row_{sheet}": rows.to_struct_array()}
                    columns = [found[k.name] if k.name in found else pa.nulls(n, k.type) for k in kinds]
                    yield pa.RecordBatch.from_arrays(columns, schema=kinds)

    return files.mapInArrow(decode, held)


def typed_sheet(decoded: DataFrame, sheet: str, schema: T.StructType) -> DataFrame:
    """One sheet's rows from `scan_sheets` output, typed by `schema`."""
    row = F.col(f"`row_{sheet}`")
    return decoded.filter(F.col("sheet") == sheet).select(
        *(row.getField(f.name).cast(f.dataType).alias(f.name) for f in schema)
    )


def _value_type(v) -> str:
    """The narrowest column type that holds a cell's value."""
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, float):
        return "bigint" if v.is_integer() and abs(v) < 2**63 else "double"
    return "timestamp_ntz" if isinstance(v, dt.datetime) else "string"


def _whole_sheet(
    book: _Workbook, sheet: str, declared: T.StructType, path: str
) -> Iterator[dict[str, list]]:
    """All columns of one sheet of one workbook, as `scan_whole_sheets` returns them."""
    parts, names = _open_sheet(book, sheet, path)
    types = {f.name: f.dataType for f in declared.fields}
    missing = [n for n in types if n not in names]
    if missing:
        raise WorkbookError(f"sheet {sheet!r} of {path} lacks columns {missing}")
    seen = {(i, n, types[n].simpleString() if n in types else None) for i, n in enumerate(names) if n}

    def texts() -> Iterator[str]:
        for row in chain.from_iterable(rows for _, rows in parts):
            cells = {}
            for i, v in enumerate(row):
                if _blank(v):
                    continue
                name = (names[i] if i < len(names) else "") or f"column_{i + 1}"
                if name in types:
                    v = _json_value(_convert(v, types[name]))
                else:
                    seen.add((i, name, _value_type(v)))
                cells[name] = _convert(v, T.StringType())
            if cells:
                yield json.dumps(cells)

    for batch in _batches(texts()):
        yield {"cells": batch}
    for position, name, value_type in sorted(seen, key=str):
        yield {"position": [position], "column_name": [name], "value_type": [value_type]}


def scan_whole_sheets(
    spark: SparkSession, folder: str, declared: dict[str, T.StructType]
) -> DataFrame:
    """Every column of the sheets that `declared` names, from every workbook of a folder.

    There are two kinds of rows. Those with cells hold a data row as JSON text,
    column name to value text, blanks left out. The others tell what a workbook
    has in a column: its position and one type of value, none for a blank one.
    A declared column has its declared type. Values under a blank header belong
    to column_<n>, counted from one.
    """
    files = list_workbooks(spark, folder)
    kinds = pa.schema(
        [("sheet", pa.string()), ("cells", pa.string()), ("position", pa.int32())]
        + [("column_name", pa.string()), ("value_type", pa.string())]
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, book in _workbooks(batches):
            for sheet, schema in declared.items():
                for part in _whole_sheet(book, sheet, schema, path):
                    n = len(next(iter(part.values())))
                    part["sheet"] = [sheet] * n
                    yield pa.RecordBatch.from_pydict({k: part.get(k, [None] * n) for k in kinds.names}, kinds)

    return files.mapInArrow(
        decode, "sheet string, cells string, position int, column_name string, value_type string"
    )


def column_types(decoded: DataFrame) -> dict[str, dict[str, str]]:
    """For each sheet of `scan_whole_sheets` output its columns, in order, and their types.

    A column has the type of all its values; whole and other numbers together
    are double, other mixtures and columns without values string.
    """
    found = (
        decoded.filter("cells IS NULL")
        .groupBy("sheet", "column_name")
        .agg(F.min("position").alias("position"), F.collect_set("value_type").alias("types"))
    )
    types: dict[str, dict[str, str]] = {}
    for r in sorted(found.collect(), key=lambda r: (r.sheet, r.position, r.column_name)):
        only = "double" if set(r.types) == {"bigint", "double"} else r.types[0] if len(r.types) == 1 else "string"
        types.setdefault(r.sheet, {})[r.column_name] = only
    return types


def whole_sheet(decoded: DataFrame, sheet: str, types: dict[str, str]) -> DataFrame:
    """One sheet's rows from `scan_whole_sheets` output, with columns of the given types."""
    texts = T.StructType([T.StructField(n, T.StringType()) for n in types])
    rows = decoded.filter((F.col("sheet") == sheet) & F.col("cells").isNotNull())
    row = rows.select(F.from_json("cells", texts).alias("row"))
    return row.select(*(F.col("row").getField(n).cast(t).alias(n) for n, t in types.items()))


# The decoder runs inside tasks; send its code (and the header rule) with them.
ship_by_value(__name__, "salesmart.functions.headers", "salesmart.sources.plain_cells")
