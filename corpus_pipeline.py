"""Prepare a corpus for training: from the documents table to token shards in training order.

Each stage takes what the one before kept, stored as Parquet, and returns the
documents that go on; the last one writes the shards and returns their index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revdesk.llm.leaks import drop_leaks
from revdesk.llm.mixing import take_mix
from revdesk.llm.near_copies import drop_copies
from revdesk.llm.quality_rules import keep_good
from revdesk.llm.tokens import read_ranks
from revdesk.llm.training_order import write_training_order
from revdesk.session import run_dir


def reject_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are at least 80 % alike."""
    return drop_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target shares."""
    return take_mix(docs)


def write_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents' tokens as fixed-size sequences in training order; one row per sequence."""
    return write_training_order(docs, run_dir(spark, "training-order"), read_ranks())


STAGES = [
    ("quality_rules", reject_poor),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_to_weights),
    ("training_order", write_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; what each stage kept stays in a new shared folder."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
