"""One function per corpus query: (spark, tables_dir) -> DataFrame.

Each runs an operator over a whole table and reduces its output to figures and
digests that two runs can be compared by.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import bpe_model, lines, main_text, packing, passages, personal, quality, ranked_search, similar, token_files
from meterflow.llm.tables import read_benchmark, read_documents, read_pages
from meterflow.session import scratch_path

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_multi_50k.tiktoken"


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures and verdict of the quality rules for every document."""
    return quality.quality_report(read_documents(spark, tables_dir))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines found and dropped per document, and a digest of what is left."""
    left = lines.drop_shared_lines(read_documents(spark, tables_dir))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files and reports what they hold:
    position, length and checksum of every document's ids."""
    path = scratch_path(spark, "token_files")
    token_files.write_token_files(read_documents(spark, tables_dir), path, tokenizer_path(TOKENIZER))
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    coded = bpe_model.round_trip(read_documents(spark, tables_dir), tokenizer_path(RANKS))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    pieces = packing.pack_documents(read_documents(spark, tables_dir), tokenizer_path(TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts and digest of what fixed patterns
    find, and all spans with those learned from context."""
    found = personal.spans_by_document(read_documents(spark, tables_dir))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    fixed = F.filter("spans", lambda s: ~s["learned"])
    count = lambda kind: F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal.KINDS), F.sha2(text(fixed), 256).alias("base_sha256"), text("spans").alias("spans"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their 4-word shingles."""
    groups = similar.group_similar(read_documents(spark, tables_dir), words=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated 100-byte passages take from every document, and a digest
    of what is left."""
    left = passages.remove_repeated_passages(read_documents(spark, tables_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_search.rank_documents(read_documents(spark, tables_dir), read_benchmark(spark, tables_dir), top=10)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return main_text.extract_main_text(read_pages(spark, tables_dir)).withColumn("n_chars", F.length("text").cast("long"))
