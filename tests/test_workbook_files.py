"""Reading .xlsx folders: cell decoding on hand-made workbooks, and an exact round trip of the sheet-row tables."""

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pytest

from revdesk.schemas import SHEET_ROWS
from revdesk.sources.tables import read_table
from xlsx_writer import write_xlsx


def _cells(row):
    return [None if c is None else (c["num"], c["ts"], c["text"]) for c in row["cells"]]


def _table_rows(df):
    """Rows of a sheet-row table as comparable tuples, trailing blank cells trimmed, blank rows left out."""
    out = []
    for r in df.collect():
        cells = [None if c is None or (c.num is None and c.ts is None and c.text is None) else (c.num, c.ts, c.text) for c in r.cells]
        while cells and cells[-1] is None:
            cells.pop()
        if not cells:
            continue
        headers = list(r.headers)
        while headers and headers[-1] is None:
            headers.pop()
        out.append((r.file_name, r.sheet_name, r.sheet_index, r.row_index, tuple(headers), tuple(cells)))
    return sorted(out, key=repr)


def _write_books(expected_rows, folder):
    """Lay sheet rows out as workbooks again: header in row 1, each row at its own row number."""
    books = defaultdict(dict)
    for file_name, sheet_name, sheet_index, row_index, headers, cells in expected_rows:
        sheet = books[file_name].setdefault(sheet_index, (sheet_name, {1: dict(enumerate(headers, 1))}))
        values = {}
        for i, c in enumerate(cells, 1):
            if c is not None:
                values[i] = c[0] if c[0] is not None else c[1] if c[1] is not None else c[2]
        sheet[1][row_index] = values
    os.makedirs(folder, exist_ok=True)
    for file_name, sheets in books.items():
        laid_out = [sheets.get(i, (f"blank{i}", {})) for i in range(max(sheets) + 1)]
        write_xlsx(os.path.join(folder, file_name), laid_out)


def test_stream_ingests_each_file_once(spark, scratch):
    from revdesk.streaming.workbooks import ingest_workbook_files

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    table, checkpoint = os.path.join(scratch, "deal_sheets.parquet"), os.path.join(scratch, "ckpt")

    def land(name, amount):
        write_xlsx(os.path.join(landing, name), [("明细", {1: {1: "ID", 2: "金额"}, 2: {1: name, 2: amount}})])

    land("a.xlsx", 1.0)
    land("b.xlsx", 2.0)
    ingest_workbook_files(spark, landing, table, checkpoint)
    ingest_workbook_files(spark, landing, table, checkpoint)
    land("c.xlsx", 3.0)
    ingest_workbook_files(spark, landing, table, checkpoint)
    rows = spark.read.schema(SHEET_ROWS).parquet(table).collect()
    assert sorted((r.file_name, r.cells[1].num) for r in rows) == [("a.xlsx", 1.0), ("b.xlsx", 2.0), ("c.xlsx", 3.0)]
