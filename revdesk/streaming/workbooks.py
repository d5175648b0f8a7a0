"""Ingest workbooks as they land in the four shared folders, each file once.

``ingest_workbook_files`` watches a folder of ``.xlsx`` files: the file
source's checkpoint records which files were read and the Parquet file sink
commits each micro-batch once, so every workbook's rows reach the sheet-row
table exactly once, also after a restart.

``ingest_folder`` works on sheet rows that already arrive as Parquet files.
Sheet rows arrive per workbook.  Every micro-batch drops files whose name is
already recorded for its folder by an earlier batch, keeps the first of the
files that landed under one name, turns the rest into the cell table, and
records their names.  A batch writes its cells and its file names under its own
batch id with overwrite, so a batch replayed after a stop replaces its own
output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revdesk import schemas
from revdesk.plans.workbooks import workbook_cells
from revdesk.session import read_parquet_or_none
from revdesk.sources.workbooks import read_workbooks_stream
from revdesk.streaming.curated import run_available, table_stream

CELL_COLUMNS = ["folder", "file_name", "sheet_name", "row_index", "column_no", "header", "num", "ts", "text"]


def _ingest_batch(spark: SparkSession, batch: DataFrame, epoch: int, folder: str, cells_path: str, files_path: str) -> None:
    seen = read_parquet_or_none(spark, f"{files_path}/folder={folder}")
    new = batch
    if seen is not None:
        earlier = seen.filter(F.col("batch") < epoch).select("file_name")
        new = batch.join(earlier, "file_name", "left_anti")
    # Of workbooks that landed under one name, the first counts, whole; their rows are never mixed.
    first = new.groupBy("file_name").agg(F.min("landed").alias("landed"))
    new = new.join(first, ["file_name", "landed"], "left_semi").drop("landed").withColumn("folder", F.lit(folder))
    cells = workbook_cells(new).drop("folder")
    cells.write.mode("overwrite").parquet(f"{cells_path}/folder={folder}/batch={epoch}")
    new.select("file_name").distinct().write.mode("overwrite").parquet(f"{files_path}/folder={folder}/batch={epoch}")


def ingest_folder(
    spark: SparkSession,
    source: str,
    folder: str,
    table: str,
    cells_path: str,
    files_path: str,
    checkpoint: str,
    max_files: int | None = None,
    glob: str | None = None,
):
    """Run the ingest stream of one folder until everything available is processed.

    Files matched by ``glob`` land one by one, each with whole workbooks.  The
    part files of a table land together, since a workbook may be spread over them.
    """
    landed = F.struct("_metadata.file_modification_time", "_metadata.file_path") if glob else F.lit(0)
    stream = table_stream(spark, source, table, max_files if glob else None, glob).select("*", landed.alias("landed"))
    return run_available(
        stream,
        lambda df, epoch: _ingest_batch(spark, df, epoch, folder, cells_path, files_path),
        f"{checkpoint}/{folder}",
    )


def workbook_ingest(spark: SparkSession, source: str, cells_path: str, files_path: str, checkpoint: str) -> DataFrame:
    """Ingest all four folders and return the cell table."""
    for folder, table in schemas.SHEET_FOLDERS.items():
        ingest_folder(spark, source, folder, table, cells_path, files_path, checkpoint)
    return read_cells(spark, cells_path)


def read_cells(spark: SparkSession, cells_path: str) -> DataFrame:
    return spark.read.parquet(cells_path).select(*CELL_COLUMNS)


def ingest_workbook_files(
    spark: SparkSession,
    folder: str,
    table_path: str,
    checkpoint: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Append the sheet rows of every workbook landing in ``folder`` to the table at ``table_path``.

    Without ``processing_time`` the query processes what is available and
    stops; with it (for example ``"5 minutes"``) it keeps running and the
    caller owns the returned query.
    """
    rows = read_workbooks_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", table_path)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
