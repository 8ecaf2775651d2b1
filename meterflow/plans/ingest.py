"""Batch ingest: raw broker records in, a readings table and a quarantine
table out, with counts per reject reason.

Records are read with the fixed schema, collapsed to one per position and
decoded once; good rows and rejects are both selected from the same decoded
rows, so every record lands in exactly one of the two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.timecols import floor_time
from meterflow.operators import decode
from meterflow.session import cut_lineage


def run_ingest(messages: DataFrame, readings_path: str, quarantine_path: str) -> DataFrame:
    """Write readings partitioned by topic and day and rejects partitioned by
    topic, both to new folders; return the number of records per outcome
    (``ok`` or the reject reason)."""
    decoded = cut_lineage(decode.decode_all(decode.distinct_records(messages)))
    (decode.good_rows(decoded).withColumn("day", F.date_format(floor_time(F.col("ts")), "yyyy-MM-dd"))
     .hint("rebalance", "topic", "day").write.partitionBy("topic", "day").parquet(readings_path))
    decode.bad_rows(decoded).write.partitionBy("topic").parquet(quarantine_path)
    return decoded.groupBy(F.coalesce("reason", F.lit("ok")).alias("outcome")).agg(F.count("*").alias("n"))
