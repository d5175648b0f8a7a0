"""Reading the desk's tables with declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revdesk import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table under ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


class DeskTables:
    """Lazily read tables of one data folder; each property is a DataFrame."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def accounts(self) -> DataFrame:
        return self.read("accounts")

    @cached_property
    def follower_daily(self) -> DataFrame:
        return self.read("follower_daily")

    @cached_property
    def ad_stats(self) -> DataFrame:
        return self.read("ad_stats")

    @cached_property
    def notifications(self) -> DataFrame:
        return self.read("notifications")

    @cached_property
    def deal_sheets(self) -> DataFrame:
        return self.read("deal_sheets")

    @cached_property
    def roster_sheets(self) -> DataFrame:
        return self.read("roster_sheets")

    @cached_property
    def report_sheets(self) -> DataFrame:
        return self.read("report_sheets")

    @cached_property
    def supplement_sheets(self) -> DataFrame:
        return self.read("supplement_sheets")

    @cached_property
    def ad_history_sheets(self) -> DataFrame:
        return self.read("ad_history_sheets")

    @cached_property
    def cohort_costs(self) -> DataFrame:
        return self.read("cohort_costs")

    @cached_property
    def report_costs(self) -> DataFrame:
        return self.read("report_costs")

    @cached_property
    def cost_bookings(self) -> DataFrame:
        return self.read("cost_bookings")

    @cached_property
    def account_migrations(self) -> DataFrame:
        return self.read("account_migrations")

    @cached_property
    def deal_payments(self) -> DataFrame:
        return self.read("deal_payments")

    @cached_property
    def workbook_files(self) -> DataFrame:
        return self.read("workbook_files")

    def all_sheets(self) -> DataFrame:
        """Rows of the four workbook folders, with a ``folder`` label."""
        parts = [
            self.read(table).withColumn("folder", F.lit(folder))
            for folder, table in schemas.SHEET_FOLDERS.items()
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
