"""Readings back to broker records, for publishing or replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions import wire


def encode_messages(readings: DataFrame) -> DataFrame:
    """One record per reading on its kind's topic: key is the site, value the
    tuple text; partition and offset are the reading's own."""
    return readings.select(
        F.encode(F.col("site"), "UTF-8").alias("key"),
        F.encode(wire.message_text(F.col("name"), F.col("ts"), F.col("value")), "UTF-8").alias("value"),
        F.concat(F.lit(wire.TOPIC_PREFIX), F.col("topic")).alias("topic"),
        F.col("partition"),
        F.col("seq").alias("offset"))
