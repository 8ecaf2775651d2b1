"""Explicit schemas and readers for the input tables.

Schemas are fixed, never inferred: a misnamed or retyped column fails the
read instead of silently changing a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

CAPTURE_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("path", T.StringType()),
    ]
)

STORED_POINTS_SCHEMA = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("version", T.LongType()),
    ]
)

OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("seq", T.LongType()),
    ]
)

POINTS_SCHEMA = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
)

SCHEMAS = {
    "sensor_messages": MESSAGES_SCHEMA,
    "capture_lines": CAPTURE_SCHEMA,
    "series_catalog": CATALOG_SCHEMA,
    "stored_points": STORED_POINTS_SCHEMA,
    "consumer_offsets": OFFSETS_SCHEMA,
    "events": EVENTS_SCHEMA,
    "fault_messages": MESSAGES_SCHEMA,
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


def messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_messages")


def fault_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fault_messages")


def catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "series_catalog")


def stored_points(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stored_points")


def consumer_offsets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "consumer_offsets")


def capture_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "capture_lines")


def events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "events")
