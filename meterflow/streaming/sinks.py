"""Publishing broker records: to the topics, or to files for replay."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_to_topics(records: DataFrame, servers: str) -> None:
    """Write records (key, value, topic) to their topics. Needs the Kafka
    connector on the classpath; the broker assigns partitions and offsets."""
    (records.select("key", "value", "topic").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).save())


def publish_to_files(records: DataFrame, path: str) -> None:
    """Append records to Parquet files, partitioned by topic, for replay."""
    records.write.mode("append").partitionBy("topic").parquet(path)
