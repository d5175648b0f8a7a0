"""Declared schemas of the desk's input tables.

Every table is read with one of these schemas instead of an inferred one, so a
drifting source fails at the scan rather than deep inside a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

CELL = T.StructType(
    [
        T.StructField("num", T.DoubleType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("text", T.StringType()),
    ]
)

# One spreadsheet row: the sheet's header row and the row's cells by position.
SHEET_ROWS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("sheet_index", T.IntegerType()),
        T.StructField("row_index", T.IntegerType()),
        T.StructField("headers", T.ArrayType(T.StringType())),
        T.StructField("cells", T.ArrayType(CELL)),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("nick_name", T.StringType()),
        T.StructField("alias", T.StringType()),
        T.StructField("service_type_info", T.IntegerType()),
        T.StructField("flowmaster_enable", T.IntegerType()),
    ]
)

FOLLOWER_DAILY = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("ref_date", T.DateType()),
        T.StructField("cumulate_user", T.LongType()),
        T.StructField("new_user", T.LongType()),
        T.StructField("cancel_user", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

AD_STATS = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("ref_date", T.DateType()),
        T.StructField("pos_type", T.IntegerType()),
        T.StructField("view_count", T.LongType()),
        T.StructField("click_count", T.LongType()),
        T.StructField("income", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

NOTIFICATIONS = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("update_time", T.TimestampNTZType()),
    ]
)

REPORT_COSTS = T.StructType(
    [
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("cost", T.DecimalType(18, 2)),
    ]
)

COHORT_COSTS = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("booked_on", T.DateType()),
        T.StructField("label", T.StringType()),
        T.StructField("cost", T.DecimalType(18, 2)),
    ]
)

COST_BOOKINGS = T.StructType(
    [
        T.StructField("booking_id", T.LongType()),
        T.StructField("booked_on", T.DateType()),
        T.StructField("line", T.StringType()),
        T.StructField("cost", T.DecimalType(18, 2)),
    ]
)

ACCOUNT_MIGRATIONS = T.StructType(
    [
        T.StructField("migration_id", T.LongType()),
        T.StructField("migrated_on", T.DateType()),
        T.StructField("old_account_id", T.StringType()),
        T.StructField("new_account_id", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

DEAL_PAYMENTS = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("paid_on", T.DateType()),
        T.StructField("payer", T.StringType()),
        T.StructField("handle", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
    ]
)

WORKBOOK_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "follower_daily": FOLLOWER_DAILY,
    "ad_stats": AD_STATS,
    "notifications": NOTIFICATIONS,
    "deal_sheets": SHEET_ROWS,
    "roster_sheets": SHEET_ROWS,
    "report_sheets": SHEET_ROWS,
    "supplement_sheets": SHEET_ROWS,
    "ad_history_sheets": SHEET_ROWS,
    "report_costs": REPORT_COSTS,
    "cohort_costs": COHORT_COSTS,
    "cost_bookings": COST_BOOKINGS,
    "account_migrations": ACCOUNT_MIGRATIONS,
    "deal_payments": DEAL_PAYMENTS,
    "workbook_files": WORKBOOK_FILES,
}

# The four workbook folders and the label each carries in cell-level outputs.
SHEET_FOLDERS: dict[str, str] = {
    "deals": "deal_sheets",
    "roster": "roster_sheets",
    "report": "report_sheets",
    "supplement": "supplement_sheets",
}
