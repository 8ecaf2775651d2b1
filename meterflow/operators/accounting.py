"""What became of every delivered record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators import decode
from meterflow.operators.series_names import raw_series

FATES = ["delivered", "repeated", "rejected", "unarchived", "overwritten", "stored"]


def delivery_accounting(messages: DataFrame) -> DataFrame:
    """Per topic and partition, how many delivered rows are repeats of a record,
    don't decode, belong to no archived series, were overwritten by a later
    arrival at the same time, or are stored.

    Copies are counted as they collapse. A stored reading is the last arrival of
    its site, series and time; all other archived ones are overwritten."""
    columns = ["key", "value", "topic", "partition", "offset"]
    records = messages.groupBy(*columns).agg(F.count("*").alias("copies"))
    decoded = decode.decode_all(records, keep=["copies"]).withColumn("series", raw_series())
    count = lambda condition: F.count(F.when(F.expr(condition), 1))
    fates = decoded.groupBy(F.col("raw_topic").alias("topic"), "partition").agg(
        F.sum("copies").alias("delivered"), F.sum(F.col("copies") - 1).alias("repeated"), count("reason is not null").alias("rejected"),
        count("reason is null and series is null").alias("unarchived"), count("reason is null and series is not null").alias("archived"))
    archived = decode.good_rows(decoded, ["site", "topic", "name", "ts", "seq", "partition", "raw_topic"])
    archived = archived.withColumn("series", raw_series()).where("series is not null")
    last = archived.groupBy("site", "series", "ts").agg(F.max(F.struct("seq", "partition", "raw_topic")).alias("last"))
    stored = last.groupBy(F.col("last.raw_topic").alias("topic"), F.col("last.partition").alias("partition")).agg(F.count("*").alias("stored"))
    kept = F.coalesce("stored", F.lit(0))
    return fates.join(stored, ["topic", "partition"], "left").withColumns({"overwritten": F.col("archived") - kept, "stored": kept}).select(
        "topic", "partition", *FATES)
