"""The newest reading of every sensor, kept current by a stream.

Spark's own streaming aggregation holds one row per sensor in its state. A
batch writes the sensors it changed under its batch id, replacing what an
earlier attempt of the same batch wrote. Each written row is the newest of all
records so far, so the board is the newest row per sensor, whatever the order,
repetition or split of the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterflow.operators import decode
from meterflow.sources.tables import READINGS_SCHEMA

SENSOR = ["site", "topic", "name"]
_FIELDS = {f.name: f for f in READINGS_SCHEMA.fields}
BOARD_SCHEMA = T.StructType([_FIELDS[c] for c in SENSOR] + [
    T.StructField("newest", T.StructType([_FIELDS[c] for c in ("ts", "seq", "partition", "value")]))])


def newest_values(readings: DataFrame) -> DataFrame:
    """Each sensor's newest reading: the largest ts, then seq, then partition."""
    return readings.groupBy(*SENSOR).agg(F.max(F.struct("ts", "seq", "partition", "value")).alias("newest"))


def start_board(messages: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                processing_time: str = "1 minute") -> StreamingQuery:
    """Keep the board at ``path`` current from a stream of broker records."""
    def update(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = newest_values(decode.decoded_readings(messages)).writeStream.outputMode("update")
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return writer.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def current_values(spark: SparkSession, path: str) -> DataFrame:
    """The board at ``path``: one row per sensor."""
    changes = spark.read.schema(BOARD_SCHEMA).parquet(path)
    board = changes.groupBy(*SENSOR).agg(F.max("newest").alias("newest"))
    return board.select(*SENSOR, *[f"newest.{c}" for c in ("ts", "value", "partition", "seq")])
