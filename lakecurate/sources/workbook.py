"""Reading uploaded ``.xlsx`` workbooks on executors.

Each workbook is one task: Spark lists the files (``binaryFile``), and a
``mapInArrow`` function opens each archive with the standard library,
resolves sheet names and shared strings, and streams every row of every
requested sheet out in bounded batches as (workbook, sheet, row_num, cells),
cells as text in column order with skipped cells NULL. Row 0 is the sheet's
first row (its header). Number cells become their shortest decimal text, so
dates stored as day serials stay serials for the consolidation step to convert.
A workbook that cannot be read gives one row with its name alone: a first pass
finds any damage, a second one gives the rows, and neither keeps them in memory.
"""

from __future__ import annotations

import io
import os
import sys
import tempfile
import zipfile
import zlib
from array import array
from collections.abc import Iterator, Sequence
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Executors may not have this package installed: ship this module's functions.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHEET_ROWS_SCHEMA = "workbook string, sheet string, row_num int, cells array<string>"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

BATCH_ROWS = 4096

#: What a cut-off, damaged, encrypted or foreign file raises while it is read.
UNREADABLE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, KeyError, ValueError, EOFError, RuntimeError)


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'C12'."""
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _text_of(node) -> str:
    """The text of a string item: plain, or all its formatted runs (reading aids for it left out)."""
    return "".join(t.text or "" for t in [*node.findall(f"{_MAIN}t"), *node.findall(f"{_MAIN}r/{_MAIN}t")])


def _number_text(text: str) -> str:
    """Shortest decimal text of a stored number: 17000003 for 1.7000003E7 and 17000003.0."""
    if text.isdigit():
        return text
    short = format(Decimal(repr(float(text))), "f")
    return short.removesuffix(".0")


def _elements(source, tag: str) -> Iterator[ElementTree.Element]:
    """The elements called ``tag``, each dropped from memory after use."""
    above = []
    for event, node in ElementTree.iterparse(source, ("start", "end")):
        if event == "start":
            above.append(node)
            continue
        above.pop()
        if node.tag == tag:
            yield node
            above[-1].clear()


class SharedStrings:
    """The text table of a workbook, kept in a nameless temporary file: it may be as long as the sheets."""

    def __init__(self, zf: zipfile.ZipFile):
        self._file, self._ends = tempfile.TemporaryFile(), array("q", [0])
        if "xl/sharedStrings.xml" in zf.namelist():
            with zf.open("xl/sharedStrings.xml") as source:
                for item in _elements(source, f"{_MAIN}si"):
                    self._ends.append(self._ends[-1] + self._file.write(_text_of(item).encode()))
            self._file.flush()

    def get(self, i: int) -> str | None:
        if not 0 <= i < len(self._ends) - 1:
            return None
        return os.pread(self._file.fileno(), self._ends[i + 1] - self._ends[i], self._ends[i]).decode()


def _sheet_targets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, archive path of its XML) in workbook order."""
    wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    out = []
    for s in wb.iter(f"{_MAIN}sheet"):
        t = target.get(s.get(f"{_REL}id"), "")
        t = t.lstrip("/")
        path = t if t.startswith("xl/") else f"xl/{t}"
        out.append((s.get("name"), path))
    return out


def _cell_text(c, shared: SharedStrings) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        node = c.find(f"{_MAIN}is")
        return _text_of(node) if node is not None else None
    v = c.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared.get(int(v.text))
    if kind == "b":
        return "TRUE" if v.text.strip() == "1" else "FALSE"
    return _number_text(v.text) if kind in (None, "n") else v.text


def _rows(zf: zipfile.ZipFile, path: str, shared: SharedStrings) -> Iterator[tuple[int, list]]:
    """(row_num, cells) of one sheet."""
    number = -1
    with zf.open(path) as source:
        for row in _elements(source, f"{_MAIN}row"):
            cells: dict[int, str | None] = {}
            for pos, c in enumerate(row.iter(f"{_MAIN}c")):
                ref = c.get("r")
                cells[_column_index(ref) if ref else pos] = _cell_text(c, shared)
            width = max(cells) + 1 if cells else 0
            number = int(row.get("r")) - 1 if row.get("r") else number + 1
            yield number, [cells.get(i) for i in range(width)]


def iter_sheet_rows(name: str, data: bytes, sheets: Sequence[str] | None = None) -> Iterator[tuple]:
    """(workbook, sheet, row_num, cells) for every row of the chosen sheets.

    A damaged workbook raises one of ``UNREADABLE`` before it gives any row.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        shared = SharedStrings(zf)
        chosen = [(sheet, path) for sheet, path in _sheet_targets(zf) if sheets is None or sheet in sheets]
        for _, path in chosen:
            for _ in _rows(zf, path, shared):
                pass
        for sheet, path in chosen:
            for row in _rows(zf, path, shared):
                yield name, sheet, *row


def _decoder(sheets: Sequence[str] | None):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buf: list[tuple] = []

        def flush():
            cols = list(zip(*buf))
            return pa.RecordBatch.from_arrays(
                [pa.array(cols[0], pa.string()), pa.array(cols[1], pa.string()),
                 pa.array(cols[2], pa.int32()), pa.array(cols[3], pa.list_(pa.string()))],
                names=["workbook", "sheet", "row_num", "cells"],
            )

        for batch in batches:
            paths = batch.column(0).to_pylist()
            contents = batch.column(1).to_pylist()
            for path, content in zip(paths, contents):
                try:
                    for rec in iter_sheet_rows(path, content, sheets):
                        buf.append(rec)
                        if len(buf) >= BATCH_ROWS:
                            yield flush()
                            buf = []
                except UNREADABLE:
                    buf.append((path, None, None, None))
        if buf:
            yield flush()

    return decode


def decode_workbooks(files: DataFrame, sheets: Sequence[str] | None = None) -> DataFrame:
    """Rows of every workbook in ``files``, which holds ``path`` and ``content``."""
    # Spread workbooks over tasks; one workbook is never split.
    return files.select("path", "content").repartition("path").mapInArrow(_decoder(sheets), SHEET_ROWS_SCHEMA)


def read_workbooks(spark: SparkSession, path: str, sheets: Sequence[str] | None = None) -> DataFrame:
    """Rows of every ``.xlsx`` workbook under ``path``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", True)
    return decode_workbooks(files.load(path), sheets)
