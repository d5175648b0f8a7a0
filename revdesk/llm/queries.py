"""The operators of this package over a folder of tables, each as a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revdesk.llm.context_tree import score_texts
from revdesk.llm.leaks import find_leaks
from revdesk.llm.mixing import mix_sources
from revdesk.llm.near_copies import near_copies
from revdesk.llm.personal_data import find_personal_data
from revdesk.llm.quality_rules import quality_rules
from revdesk.llm.simhash import simhash_groups
from revdesk.llm.site_quality import site_quality
from revdesk.llm.source_divergence import source_divergence
from revdesk.llm.tokens import read_ranks
from revdesk.llm.training_order import write_training_order
from revdesk.llm.warc_packages import read_packages, write_packages
from revdesk.session import run_dir


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of three-word shingles are at least 85 % alike."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=85)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under models of four fifths of the documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 1)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with sources weighing 5, 2, 1, repeating, takes of every document."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))


def order_for_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token sequences in training order; one row per sequence."""
    return write_training_order(spark.read.parquet(f"{data_dir}/documents.parquet"), run_dir(spark, "training-order"), read_ranks())


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page into web-archive packages and read the records back."""
    folder = run_dir(spark, "packages")
    write_packages(spark.read.parquet(f"{data_dir}/pages.parquet"), folder).checkpoint()
    number = lambda c: F.col(c).cast("long").alias(c)
    return read_packages(spark, folder).select(number("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"))


def judge_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text, its source and its language within the source."""
    return site_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("found")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each apart."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose fingerprints of three-word shingles differ in at most three bits."""
    return simhash_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3)
