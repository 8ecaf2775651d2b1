"""Streaming sources of broker records, with the fixed record schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators.decode import TOPICS, topic_names
from meterflow.sources.tables import MESSAGES_SCHEMA


def kafka_stream(spark: SparkSession, servers: str, topics=TOPICS,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The seven sensor topics from the earliest offset, as broker records.

    Needs the Kafka connector on the classpath. The per-trigger limit bounds
    the rows of one key in one micro-batch."""
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("subscribe", ",".join(topic_names(topics)))
         .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return r.load().select("key", "value", "topic", "partition", "offset")


def file_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker records replayed from Parquet files in ``folder``; files are
    taken oldest first, so they must be written in offset order."""
    r = spark.readStream.schema(MESSAGES_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)


def table_stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Broker records of the table ``<base>/<name>.parquet``, which may be one
    file or a folder of part files, in any order."""
    # A pattern matches both; a plain path has to be a folder.
    return spark.readStream.schema(MESSAGES_SCHEMA).parquet(f"{base.rstrip('/')}/{name}.parque[t]")
