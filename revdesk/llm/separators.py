"""Count the tokens of each document in flat token files that have no index.

Files are read in blocks; numpy finds the end-of-document ids of a block at
once.  Running sums over the blocks of a file then tell each block how many
documents ended before it and where the last one did, which joins documents
that lie across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from revdesk.llm.files import list_files, read_range
from revdesk.session import shared_dir

BLOCK_TOKENS = 4 << 20
#: Blocks that one task reads, one after the other.
TASK_BLOCKS = 8


def document_lengths(spark: SparkSession, folder: str, end_id: int, id_bytes: int = 2, suffix: str = ".bin", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(file, document, start, n_tokens, closed): every document's place and length, end id not counted.

    ``document`` counts from 0 in each file and ``start`` is a token position.
    Two end ids in a row hold an empty document between them.  Tokens after the
    last end id are one more document, with ``closed`` false.  An empty file has
    no documents, nor has an empty folder; a file that is no whole number of ids
    is an error.  Null texts are written as empty documents.
    """
    shared_dir(spark)
    files = list_files(folder, suffix)
    if odd := [uri for uri, size in files if size % id_bytes]:
        raise ValueError(f"not a whole number of {id_bytes}-byte ids: {odd[:3]}")
    sizes = spark.createDataFrame([(uri, size // id_bytes) for uri, size in files], "file string, n long").where("n > 0")
    blocks = sizes.select("file", "n", F.explode(F.expr(f"sequence(0, n - 1, {block_tokens})")).alias("at"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids = np.frombuffer(read_range(block["file"], block["at"] * id_bytes, block_tokens * id_bytes), f"<u{id_bytes}")
                yield pa.RecordBatch.from_pylist([block | {"ends": np.flatnonzero(ids == end_id) + block["at"]}], schema)

    schema = pa.schema({"file": pa.string(), "n": pa.int64(), "at": pa.int64(), "ends": pa.list_(pa.int64())})
    # The rows are tiny but stand for whole blocks, so Spark's own sizes would put them all into one task.
    n_blocks = sum(-(-(size // id_bytes) // block_tokens) for _, size in files)
    found = blocks.repartition(max(1, -(-n_blocks // TASK_BLOCKS)), "file", "at").mapInArrow(scan, "file string, n long, at long, ends array<long>").checkpoint()

    # Only a count and a place of each block go through the running sums, which take a whole file into one task.
    earlier = W.partitionBy("file").orderBy("at").rowsBetween(W.unboundedPreceding, -1)
    summary = found.select("file", "at", F.size("ends").alias("count"), F.array_max("ends").alias("end"))
    summary = summary.select(
        "file", "at", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"), F.coalesce(F.max("end").over(earlier), F.lit(-1)).alias("last")
    )
    found = found.join(summary, ["file", "at"])
    is_last = F.col("at") + block_tokens >= F.col("n")
    open_end = is_last & (F.coalesce(F.array_max("ends"), F.col("last")) < F.col("n") - 1)
    found = found.withColumn("all", F.when(open_end, F.concat("ends", F.array("n"))).otherwise(F.col("ends")))
    found = found.select("file", "n", "before", F.concat(F.array("last"), "all").alias("previous"), F.posexplode("all").alias("i", "end"))
    start = F.element_at("previous", F.col("i") + 1) + 1
    return found.select("file", (F.col("before") + F.col("i")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"), (F.col("end") < F.col("n")).alias("closed"))
