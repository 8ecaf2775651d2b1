"""Readers and small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text and descriptive columns."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def read_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``conversations`` table: one row per turn."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/conversations.parquet")


def read_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``benchmark`` table: item_id and text."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``pages`` table: page_id, url and html."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")


def row_key() -> Column:
    """Tells rows that share a doc_id apart by their text."""
    return F.xxhash64(F.col("text"))


def in_id_order(docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` range-partitioned and sorted by doc_id, so that partition
    after partition holds the table in ascending order (null ids first).

    Rows that share an id are told apart by a hash of their text, so one id
    with very many rows still spreads over partitions.
    """
    keyed = docs.select(*columns, row_key().alias("_tie"))
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return keyed.repartitionByRange(parts, "doc_id", "_tie").sortWithinPartitions("doc_id", "_tie").drop("_tie")
