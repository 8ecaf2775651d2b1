"""Line deduplication with built-in functions only.

Lines are exploded and reduced to a hash of their normalised form; hashes seen
in enough distinct documents are kept as a small table with the largest doc_id
that holds them. Joined back to the exploded lines it gives the positions to
drop, and each document is put together again from the other positions.

Only hashes and positions are shuffled for the counting; texts move once, to
meet their positions. Counting is pre-aggregated before each shuffle, so a line
that a third of all documents hold costs a row per task.

Defined results: a null text counts as one empty line; rows that repeat a
doc_id count as one document; a null doc_id is a document of its own that is
smaller than all others; other columns pass through unread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import row_key
from meterflow.session import scratch_path

SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_CHARS = 20
MIN_DOCUMENTS = 3


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    bare = F.btrim(line, F.lit(SPACES))
    ascii_only = F.length(bare) == F.octet_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _positions_to_drop(docs: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    lines = (
        docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), row_key().alias("row"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
        .where(F.length("line") >= min_chars)
        .select("id", "row", "pos", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        .select("id", "row", "pos", F.xxhash64("key").alias("hash"))
    )
    shared = (
        lines.groupBy("hash").agg(F.count_distinct("id").alias("n"), F.max("id").alias("holder"))
        .where(F.col("n") >= min_documents).select("hash", "holder")
    )
    # Written first: a join of two plain inputs can split a line that very many documents hold.
    path = scratch_path(docs.sparkSession, "shared_lines")
    shared.write.parquet(path)
    shared = docs.sparkSession.read.parquet(path)
    return (
        lines.join(shared, "hash").where("id != holder")
        .groupBy("id", "row").agg(F.collect_set("pos").alias("drop"))
    )


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with the text that is left, plus ``n_lines`` (before) and
    ``n_dropped``; all other columns stay, a clashing one is replaced.

    A line of at least ``min_chars`` characters that at least
    ``min_documents`` documents hold stays only in the largest doc_id.
    """
    others = [F.col(f"d.`{c}`") for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    drops = _positions_to_drop(docs, min_chars, min_documents).alias("p")
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"),
                        F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), row_key().alias("row"))
    lines = F.split(F.coalesce("d.text", F.lit("")), "\n")
    joined = keyed.join(drops, ["id", "row"], "left").withColumn("lines", lines)
    kept = F.array_except(F.sequence(F.lit(1), F.size("lines")), F.transform("drop", lambda p: p + 1))
    text = F.when(F.col("drop").isNull(), F.coalesce("d.text", F.lit(""))).otherwise(
        F.array_join(F.transform(kept, lambda p: F.element_at("lines", p)), "\n"))
    return joined.select(
        *others, text.alias("text"), F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("drop"), F.lit(0)).cast("long").alias("n_dropped"),
    )
