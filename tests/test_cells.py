"""Cell-level rules on hand-built sheet rows, odd cells included."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from revdesk.functions.cells import has_label
from revdesk.functions import cells as C
from revdesk.schemas import CELL, SHEET_ROWS


def _cells(spark, values):
    rows = [(v,) for v in values]
    return spark.createDataFrame(rows, f"c {CELL.simpleString()}")


def num(x):
    return (x, None, None)


def ts(x):
    return (None, x, None)


def text(x):
    return (None, None, x)


def test_date_repair(spark):
    values = [num(43535.0), num(43535.9), num(61.0), num(1.0), ts(dt.datetime(2019, 3, 1, 9)), text("2019-03-05"),
              text("TBD"), num(float("nan")), None, (None, None, None), num(1e12)]
    df = _cells(spark, values).select(
        C.cell_date(F.col("c")).alias("d"), C.cell_date_text(F.col("c")).alias("t"), C.cell_kind(F.col("c")).alias("k")
    )
    got = [tuple(r) for r in df.collect()]
    assert got == [
        (dt.date(2019, 3, 11), None, "serial"),
        (dt.date(2019, 3, 11), None, "serial"),
        (dt.date(1900, 3, 1), None, "serial"),
        (dt.date(1899, 12, 31), None, "serial"),
        (dt.date(2019, 3, 1), None, "timestamp"),
        (None, "2019-03-05", "text"),
        (None, "TBD", "text"),
        (None, None, "serial"),
        (None, None, "blank"),
        (None, None, "blank"),
        (None, None, "serial"),
    ]


def test_amount_rule(spark):
    values = [num(300.0), num(12.345), text(" 1,234.50 "), text("1，2"), text("待定"), text("-7"), text(".5"),
              text("1e5"), None, num(float("nan")), ts(dt.datetime(2019, 1, 1)), text("１２")]
    got = [r[0] for r in _cells(spark, values).select(C.cell_amount(F.col("c"))).collect()]
    D = decimal.Decimal
    assert got == [D("300.00"), D("12.35"), D("1234.50"), None, None, D("-7.00"), D("0.50"), None, None, None, None, None]


def test_alias_key(spark):
    # Made-up aliases with ASCII and full-width spaces around them.
    df = spark.createDataFrame([(" AbC　",), ("　 ",), (None,), ("x y",)], "s string")
    assert [r[0] for r in df.select(C.alias_key("s")).collect()] == ["abc", None, None, "x y"]


def test_lookup_by_header(spark):
    rows = [
        ("f", "s", 0, 2, ["账号", "金额", "金额"], [text("a"), num(900.0), num(300.0)]),
        ("f", "s", 0, 3, ["账号", "金额", "金额"], [text("a"), num(900.0), None]),
        ("f", "s", 0, 4, ["账号", "金额", "金额"], [text("a"), num(900.0)]),
        ("f", "s", 0, 5, ["账号", "金额"], []),
    ]
    df = spark.createDataFrame(rows, SHEET_ROWS)
    second = C.second_label_position("金额")
    amount = C.cell_amount(C.cell_at_position(F.when(second > 0, second).otherwise(C.label_position("金额"))))
    got = [r[0] for r in df.orderBy("row_index").select(amount).collect()]
    assert got == [decimal.Decimal("300.00"), None, None, None]


def test_renamed_headers(spark):
    df = spark.createDataFrame([(["金额", "金额", "ID", "金额", None],)], "headers array<string>")
    assert df.select(C.renamed_headers("headers")).first()[0] == ["金额", "金额.1", "ID", "金额.2", None]


def test_missing_label_beside_a_blank_header_cell(spark):
    rows = spark.createDataFrame([(["ID", None],), (["账号", None],)], "headers array<string>")
    assert [r[0] for r in rows.select(has_label("账号")).collect()] == [False, True]
