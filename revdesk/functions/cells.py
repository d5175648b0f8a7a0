"""Column expressions over spreadsheet rows.

A sheet row carries ``headers`` (the header row as written) and ``cells``
(an array of ``struct<num, ts, text>``, one per column, where exactly one field
is set and a NULL element is a blank cell).  Everything here is a pure
``Column -> Column`` function, so it stays inside whole-stage codegen or the
interpreted higher-order-function path of the JVM; nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreadsheet serial day 0.  Serial n is this date plus floor(n) days, which
# reproduces the 1900 leap-year quirk of spreadsheet programs for n >= 61.
SERIAL_EPOCH = "1899-12-30"

# Largest serial we turn into a date: 9999-12-31.
_MAX_SERIAL = 2958465
_MIN_SERIAL = -693593  # 0001-01-01

_WS = r"(?U)^\s+|\s+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(text: str | Column) -> Column:
    """Remove surrounding white space, Unicode spaces such as U+3000 included."""
    return F.regexp_replace(_c(text), _WS, "")


def alias_key(text: str | Column) -> Column:
    """Alias key: surrounding white space removed, lower-cased; empty gives NULL."""
    k = F.lower(strip_ws(text))
    return F.when(k != "", k)


def label_position(label: str, headers: str | Column = "headers") -> Column:
    """1-based position of the first header equal to ``label``; 0 when absent."""
    return F.array_position(_c(headers), F.lit(label)).cast("int")


def second_label_position(label: str, headers: str | Column = "headers") -> Column:
    """1-based position of the second header equal to ``label``; 0 when absent."""
    h = _c(headers)
    first = label_position(label, h)
    rest = F.when(
        first > 0, F.array_position(F.slice(h, first + 1, F.size(h) - first), F.lit(label))
    ).otherwise(F.lit(0)).cast("int")
    return F.when(rest > 0, first + rest).otherwise(F.lit(0))


def first_position_where(pred, headers: str | Column = "headers") -> Column:
    """1-based position of the first header satisfying ``pred``; 0 when none."""
    return F.coalesce(
        F.array_position(F.transform(_c(headers), pred), F.lit(True)).cast("int"), F.lit(0)
    )


def cell_at_position(pos: Column, cells: str | Column = "cells") -> Column:
    """Cell at a 1-based position; NULL when the position is 0 or past the end."""
    return F.when(pos > 0, F.try_element_at(_c(cells), pos))


def cell(label: str, headers: str | Column = "headers", cells: str | Column = "cells") -> Column:
    """Cell under the first header equal to ``label`` (NULL when missing or blank)."""
    return cell_at_position(label_position(label, headers), cells)


def has_label(label: str, headers: str | Column = "headers") -> Column:
    return F.coalesce(label_position(label, headers) > 0, F.lit(False))


def cell_text(c: Column) -> Column:
    """Text of a text cell; NULL for numbers, timestamps and blanks."""
    return c.getField("text")


def cell_kind(c: Column) -> Column:
    """'serial', 'timestamp', 'text' or 'blank'."""
    return (
        F.when(c.isNull(), F.lit("blank"))
        .when(c.getField("num").isNotNull(), F.lit("serial"))
        .when(c.getField("ts").isNotNull(), F.lit("timestamp"))
        .when(c.getField("text").isNotNull(), F.lit("text"))
        .otherwise(F.lit("blank"))
    )


def serial_to_date(num: Column) -> Column:
    """Spreadsheet serial to date: day 0 is 1899-12-30, fractions (times) dropped."""
    days = F.floor(F.nanvl(num, F.lit(None).cast("double")))
    ok = days.between(_MIN_SERIAL, _MAX_SERIAL)
    return F.when(ok, F.date_add(F.lit(SERIAL_EPOCH).cast("date"), days.cast("int")))


def cell_date(c: Column) -> Column:
    """Date repair: serial -> date, timestamp -> its date, text and blank -> NULL.

    Text is never parsed, even when it looks like an ISO date; use
    :func:`cell_date_text` to keep it visible.
    """
    return F.coalesce(serial_to_date(c.getField("num")), F.to_date(c.getField("ts")))


def cell_date_text(c: Column) -> Column:
    """The text of a date cell that holds text, else NULL."""
    return F.when(
        c.getField("num").isNull() & c.getField("ts").isNull(), c.getField("text")
    )


def text_to_amount(text: Column) -> Column:
    """Decimal text, once white space and thousands commas are removed, else NULL."""
    s = F.regexp_replace(text, r"(?U)[\s,]", "")
    return F.when(s.rlike(_DECIMAL_TEXT), s.try_cast("decimal(38,10)"))


def cell_amount(c: Column) -> Column:
    """Amount rule: number rounded to cents, decimal text parsed, else NULL."""
    num = c.getField("num")
    from_num = F.when(~F.isnan(num), num.try_cast("decimal(38,10)"))
    raw = F.coalesce(from_num, text_to_amount(c.getField("text")))
    return F.round(raw, 2).try_cast("decimal(18,2)")


def cell_long(c: Column) -> Column:
    """Number cell truncated toward zero; NULL for other cells, NaN and overflow."""
    return c.getField("num").try_cast("bigint")


def renamed_headers(headers: str | Column = "headers") -> Column:
    """Header row with repeats renamed: the k-th repeat of a label becomes 'label.k'."""
    h = _c(headers)

    def rename(label, i):
        seen = F.size(F.filter(F.slice(h, 1, i), lambda x: x == label))
        return F.when(seen > 0, F.concat(label, F.lit("."), seen.cast("string"))).otherwise(label)

    return F.transform(h, rename)
