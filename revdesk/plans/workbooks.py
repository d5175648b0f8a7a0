"""Conforming spreadsheet rows into typed ledgers, and auditing the workbooks.

Every function takes sheet-row DataFrames (see :data:`revdesk.schemas.SHEET_ROWS`)
and resolves columns per row from ``headers``, so sheets with different layouts
are conformed in one plan, without building a DataFrame per file on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revdesk import labels as L
from revdesk.functions import cells as C
from revdesk.functions.money import MONEY, money_sum

LEDGER_COLUMNS = ["file_name", "row_index", "nick_name", "alias", "biz_date", "date_text", "amount"]


def _missing_deal_headers():
    """Required deal headers that the row's header row lacks, in a fixed order."""
    return F.filter(
        F.array(
            F.when(~C.has_label(L.ACCOUNT_NAME), F.lit(L.ACCOUNT_NAME)),
            F.when(~C.has_label(L.ALIAS), F.lit(L.ALIAS)),
            F.when(~C.has_label(L.AMOUNT), F.lit(L.AMOUNT)),
            F.when(~(C.has_label(L.PUBLISH_DATE) | C.has_label(L.DATE)), F.lit("date")),
        ),
        lambda x: x.isNotNull(),
    )


def _resolve(rows: DataFrame, keep: list[str], positions: dict[str, object], extra: dict | None = None) -> DataFrame:
    """Look every needed header up once, then fetch each cell once.

    Positions and cells land in their own projections, so each is computed
    once per row and shared by the conversions that follow, instead of being
    re-derived inside every output expression.
    """
    with_pos = rows.select(
        *keep,
        "cells",
        *[(p if not isinstance(p, str) else C.label_position(p)).alias(f"_p_{n}") for n, p in positions.items()],
        *[(e).alias(n) for n, e in (extra or {}).items()],
    )
    return with_pos.select(
        *keep,
        *(extra or {}).keys(),
        *[C.cell_at_position(F.col(f"_p_{n}")).alias(f"_c_{n}") for n in positions],
    )


def commercial_ledger_rows(deal_sheets: DataFrame) -> DataFrame:
    """The deal ledger with every column kept for downstream audits.

    The first sheet of each deal workbook is conformed whatever its layout: the
    amount is the second amount column when there are two (gross, then net),
    the date is the publication date if present, rows without an account name
    (subtotals, empty rows) are dropped.  A sheet lacking a required header
    fails the job with the file and sheet named.
    """
    rows = deal_sheets.filter(F.col("sheet_index") == 0)
    second = C.second_label_position(L.AMOUNT)
    date_pos = F.when(C.has_label(L.PUBLISH_DATE), C.label_position(L.PUBLISH_DATE)).otherwise(
        C.label_position(L.DATE)
    )
    r = _resolve(
        rows,
        ["file_name", "sheet_name", "row_index"],
        {
            "name": L.ACCOUNT_NAME,
            "alias": L.ALIAS,
            "date": date_pos,
            "amount": F.when(second > 0, second).otherwise(C.label_position(L.AMOUNT)),
            "advertiser": L.ADVERTISER,
        },
        {"_missing": _missing_deal_headers()},
    )
    fail = F.raise_error(
        F.concat(
            F.lit("deal sheet lacks required headers "),
            F.array_join("_missing", ","),
            F.lit(": file "),
            F.col("file_name"),
            F.lit(", sheet "),
            F.col("sheet_name"),
        )
    )
    keep = F.when(F.size("_missing") > 0, fail).otherwise(F.col("_c_name").isNotNull())
    d = F.col("_c_date")
    return r.filter(keep).select(
        "file_name",
        "sheet_name",
        "row_index",
        C.cell_text(F.col("_c_name")).alias("nick_name"),
        C.alias_key(C.cell_text(F.col("_c_alias"))).alias("alias"),
        C.cell_date(d).alias("biz_date"),
        C.cell_date_text(d).alias("date_text"),
        C.cell_amount(F.col("_c_amount")).alias("amount"),
        C.cell_text(F.col("_c_advertiser")).alias("advertiser"),
    )


def commercial_ledger(deal_sheets: DataFrame) -> DataFrame:
    """Typed deal ledger: one row per deal row of every deal workbook."""
    return commercial_ledger_rows(deal_sheets).select(*LEDGER_COLUMNS)


def _novel_rows(report_sheets: DataFrame) -> DataFrame:
    """Rows of the novel top-up sheets with the position of their amount column."""
    sheet_ok = F.col("sheet_name").contains(L.NOVEL_SHEET_MARKERS[0])
    for marker in L.NOVEL_SHEET_MARKERS[1:]:
        sheet_ok = sheet_ok | F.col("sheet_name").contains(marker)
    amount_pos = C.first_position_where(lambda h: h.contains(L.TOPUP_MARKER))
    rows = report_sheets.filter(F.col("file_name").contains(L.NOVEL_FILE_MARKER) & sheet_ok)
    return rows.withColumn("_amount_pos", amount_pos).filter(F.col("_amount_pos") > 0)


def novel_ledger(report_sheets: DataFrame) -> DataFrame:
    """Novel top-up rows of the payback workbooks, tagged with file and sheet.

    Sheets of workbooks whose name carries the payback marker and whose sheet
    name carries a top-up marker; the amount column is the first header that
    contains the top-up marker, and sheets with none are skipped.  The tag
    (file name followed by sheet name) later decides the acquisition batch.
    """
    r = _resolve(
        _novel_rows(report_sheets),
        ["file_name", "sheet_name", "row_index"],
        {"nick": L.NICK_NAME, "alias": L.ALIAS, "date": L.DATE, "amount": F.col("_amount_pos")},
    )
    d = F.col("_c_date")
    return r.select(
        "file_name",
        "sheet_name",
        "row_index",
        F.concat("file_name", "sheet_name").alias("source_tag"),
        C.cell_text(F.col("_c_nick")).alias("nick_name"),
        C.alias_key(C.cell_text(F.col("_c_alias"))).alias("alias"),
        C.cell_date(d).alias("biz_date"),
        C.cell_date_text(d).alias("date_text"),
        C.cell_amount(F.col("_c_amount")).alias("amount"),
    )


def novel_running_totals(report_sheets: DataFrame) -> DataFrame:
    """Novel sheets whose amount column is a running total, with what that adds to their revenue.

    The daily amounts are those of the first top-up column that is no running
    total; where there are none, the overstatement is unknown.
    """
    rows = _novel_rows(report_sheets).filter(F.element_at("headers", F.col("_amount_pos")).contains(L.RUNNING_TOTAL_MARKER))
    daily_pos = C.first_position_where(lambda h: h.contains(L.TOPUP_MARKER) & ~h.contains(L.RUNNING_TOTAL_MARKER))
    r = _resolve(rows, ["file_name", "sheet_name"], {"reported": F.col("_amount_pos"), "daily": daily_pos})
    sums = r.groupBy("file_name", "sheet_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        money_sum(C.cell_amount(F.col("_c_reported"))).alias("reported"),
        F.sum(C.cell_amount(F.col("_c_daily"))).cast(MONEY).alias("daily"),
    )
    return sums.withColumn("overstated", (F.col("reported") - F.col("daily")).cast(MONEY))


def dispatch_ledger(report_sheets: DataFrame, sort: bool = True) -> DataFrame:
    """Detail sheets of all dispatch workbooks as one dated ledger.

    With ``sort`` the rows come back in date order, NULL dates last (a range
    shuffle); downstream aggregates pass ``sort=False``.
    """
    rows = report_sheets.filter(
        F.col("file_name").contains(L.DISPATCH_FILE_MARKER) & (F.col("sheet_name") == L.DISPATCH_SHEET)
    )
    r = _resolve(
        rows,
        ["file_name", "row_index"],
        {
            "date": L.DATE,
            "channel": L.DISPATCH_CHANNEL,
            "account": L.DISPATCH_ACCOUNT,
            "orders": L.DISPATCH_ORDERS,
            "amount": L.DISPATCH_AMOUNT,
        },
    )
    d = F.col("_c_date")
    out = r.select(
        "file_name",
        "row_index",
        C.cell_date(d).alias("biz_date"),
        C.cell_date_text(d).alias("date_text"),
        C.cell_text(F.col("_c_channel")).alias("dispatch_channel"),
        C.cell_text(F.col("_c_account")).alias("nick_name"),
        C.cell_long(F.col("_c_orders")).alias("order_count"),
        C.cell_amount(F.col("_c_amount")).alias("amount"),
    )
    return out.orderBy(F.col("biz_date").asc_nulls_last()) if sort else out


AD_INCOME_COLUMNS = [
    "account_id",
    "nick_name",
    "biz_date",
    "new_user",
    "cancel_user",
    "cumulate_user",
    "slot1_views",
    "slot1_clicks",
    "slot1_income",
    "slot4_views",
    "slot4_clicks",
    "slot4_income",
    "total_income",
]

_AD_HISTORY_TEXT = ("account_id", "nick_name")
_AD_HISTORY_MONEY = ("slot1_income", "slot4_income", "total_income")


def ad_history_rows(report_sheets: DataFrame) -> DataFrame:
    """Older ad income kept in the daily report folder, plus the date's text.

    Only the first sheet of one workbook counts: the smallest file name (by
    code point) among names carrying the ad-history marker.  The total column is
    read as written, never recomputed.
    """
    hist = report_sheets.filter(F.col("file_name").contains(L.AD_HISTORY_FILE_MARKER))
    first_file = hist.agg(F.min("file_name").alias("_first_file"))
    rows = hist.filter(F.col("sheet_index") == 0).join(
        F.broadcast(first_file), F.col("file_name") == F.col("_first_file")
    )
    return _ad_figures(rows)


def continued_ad_history(ad_history_sheets: DataFrame) -> DataFrame:
    """Ad income kept on by hand: the first sheet of every workbook, in the layout of the roster ad income."""
    return _ad_figures(ad_history_sheets.filter(F.col("sheet_index") == 0)).select(*AD_INCOME_COLUMNS)


def _ad_figures(rows: DataFrame) -> DataFrame:
    """Typed account-days of ad-history sheet rows."""
    r = _resolve(rows, [], dict(L.AD_HISTORY_HEADERS))
    cols = []
    for name in L.AD_HISTORY_HEADERS:
        c = F.col(f"_c_{name}")
        if name in _AD_HISTORY_TEXT:
            cols.append(C.cell_text(c).alias(name))
        elif name == "biz_date":
            cols.append(C.cell_date(c).alias(name))
        elif name in _AD_HISTORY_MONEY:
            cols.append(C.cell_amount(c).alias(name))
        else:
            cols.append(C.cell_long(c).alias(name))
    cols.append(C.cell_date_text(F.col("_c_biz_date")).alias("date_text"))
    return r.select(*cols)


def ad_history(report_sheets: DataFrame) -> DataFrame:
    """Ad-income history rows in the layout of the roster ad income."""
    return ad_history_rows(report_sheets).select(*AD_INCOME_COLUMNS)


def workbook_cells(sheets: DataFrame) -> DataFrame:
    """One row per non-blank cell, with the (de-duplicated) header it falls under.

    ``sheets`` carries a ``folder`` column.  Repeated headers in one header row
    are renamed the way spreadsheet readers do: the k-th repeat of a label
    becomes ``label.k``.  Cells past the end of the header row get a NULL header.
    """
    named = sheets.select(
        "folder",
        "file_name",
        "sheet_name",
        "row_index",
        C.renamed_headers("headers").alias("_h"),
        F.posexplode("cells").alias("_pos", "_cell"),
    ).filter(F.col("_cell").isNotNull())
    return named.select(
        "folder",
        "file_name",
        "sheet_name",
        "row_index",
        (F.col("_pos") + 1).cast("int").alias("column_no"),
        F.try_element_at("_h", (F.col("_pos") + 1).cast("int")).alias("header"),
        F.col("_cell.num").alias("num"),
        F.col("_cell.ts").alias("ts"),
        F.col("_cell.text").alias("text"),
    )


def normalize_dates(sheets: DataFrame) -> DataFrame:
    """Repaired date of every dated sheet row, with the kind of its date cell."""
    rows = sheets.filter(C.has_label(L.PUBLISH_DATE) | C.has_label(L.DATE))
    date_pos = F.when(C.has_label(L.PUBLISH_DATE), C.label_position(L.PUBLISH_DATE)).otherwise(
        C.label_position(L.DATE)
    )
    r = _resolve(rows, ["folder", "file_name", "sheet_name", "row_index"], {"date": date_pos})
    d = F.col("_c_date")
    return r.select(
        "folder",
        "file_name",
        "sheet_name",
        "row_index",
        C.cell_kind(d).alias("kind"),
        C.cell_date(d).alias("biz_date"),
        C.cell_date_text(d).alias("date_text"),
    )


def sheet_catalog(sheets: DataFrame) -> DataFrame:
    """Every sheet of every workbook with the role the reporting jobs give it."""
    per_sheet = sheets.groupBy("folder", "file_name", "sheet_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("sheet_index").alias("sheet_index"),
        F.max(F.exists("headers", lambda h: h.contains(L.TOPUP_MARKER))).alias("_topup_header"),
    )
    hist_file = (
        sheets.filter((F.col("folder") == "report") & F.col("file_name").contains(L.AD_HISTORY_FILE_MARKER))
        .agg(F.min("file_name").alias("_hist_file"))
    )
    # One-row aggregate, so the broadcast is bounded.
    s = per_sheet.join(F.broadcast(hist_file), F.col("file_name") == F.col("_hist_file"), "left")
    novel_sheet = F.lit(False)
    for marker in L.NOVEL_SHEET_MARKERS:
        novel_sheet = novel_sheet | F.col("sheet_name").contains(marker)
    folder, fname, sname = F.col("folder"), F.col("file_name"), F.col("sheet_name")
    role = (
        F.when((folder == "deals") & (F.col("sheet_index") == 0), "deals")
        .when((folder == "roster") & sname.contains("."), "roster")
        .when((folder == "supplement") & (F.col("sheet_index") == 0), "supplement")
        .when(
            (folder == "report") & fname.contains(L.NOVEL_FILE_MARKER) & novel_sheet & F.col("_topup_header"),
            "novel",
        )
        .when((folder == "report") & fname.contains(L.DISPATCH_FILE_MARKER) & (sname == L.DISPATCH_SHEET), "dispatch")
        .when(
            (folder == "report") & (fname == F.col("_hist_file")) & (F.col("sheet_index") == 0),
            "ad_history",
        )
        .otherwise("ignored")
    )
    return s.select("folder", "file_name", "sheet_name", role.alias("role"), "row_count")


def deal_sheet_layouts(deal_sheets: DataFrame) -> DataFrame:
    """Layout check of each deal workbook's first sheet."""
    first = deal_sheets.filter(F.col("sheet_index") == 0)
    per_file = first.groupBy("file_name").agg(
        F.min("sheet_name").alias("sheet_name"),
        F.min("headers").alias("headers"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(C.cell(L.ACCOUNT_NAME).isNull()).alias("blank_name_rows"),
    )
    n = F.size("headers").cast("int")
    amounts = F.size(F.filter("headers", lambda h: h == L.AMOUNT))
    layout = F.when(amounts >= 2, "two_amounts").when(n > 6, "wide").otherwise("narrow")
    date_header = (
        F.when(C.has_label(L.PUBLISH_DATE), F.lit(L.PUBLISH_DATE))
        .when(C.has_label(L.DATE), F.lit(L.DATE))
    )
    return per_file.select(
        "file_name",
        "sheet_name",
        n.alias("column_count"),
        layout.alias("layout"),
        date_header.alias("date_header"),
        _missing_deal_headers().alias("missing"),
        "row_count",
        "blank_name_rows",
    )


def duplicate_deals(ledger: DataFrame) -> DataFrame:
    """Deals entered more than once (same name, alias, date, date text and amount)."""
    keys = ["nick_name", "alias", "biz_date", "date_text", "amount"]
    return (
        ledger.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_set("file_name")).alias("files"))
        .filter(F.col("copies") >= 2)
    )
