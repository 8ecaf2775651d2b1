"""The streaming queries: run the continuous job over a table of broker
records replayed as a file stream, then read its tables.

Each run gets fresh folders below ``spark.checkpoint.dir`` for its
checkpoint and tables. With ``availableNow`` the stream consumes everything
present and stops, which is how a scheduled deployment runs it; a long-lived
deployment starts the same engine on the Kafka source instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.lateness import LATENESS_COLUMNS
from meterflow.session import scratch_path, use_utc
from meterflow.sources import tables
from meterflow.streaming.board import current_values, start_board
from meterflow.streaming.engine import ALL_OUTPUTS, SeriesStream
from meterflow.streaming.sources import table_stream

DAILY_DEVICES = ["MiAC1", "MiAC2", "HVAC1", "HVAC2", "TH1", "TH2", "Mov1"]


def run_stream(spark: SparkSession, messages: DataFrame, catalog: DataFrame, purpose: str,
               outputs=ALL_OUTPUTS, block_size: int | None = None) -> SeriesStream:
    """Run the continuous job over ``messages`` until it has consumed all
    available input."""
    use_utc(spark)
    root = scratch_path(spark, purpose)
    kw = {"block_size": block_size} if block_size else {}
    engine = SeriesStream(f"{root}/tables", catalog, outputs=frozenset(outputs), **kw)
    engine.start(messages, f"{root}/checkpoint").awaitTermination()
    return engine


def _engine(spark: SparkSession, base: str, purpose: str, outputs=ALL_OUTPUTS) -> SeriesStream:
    use_utc(spark)
    stream = table_stream(spark, base, "sensor_messages")
    return run_stream(spark, stream, tables.catalog(spark, base), purpose, outputs)


def processed_days(points: DataFrame, names: list[str]) -> DataFrame:
    return points.where((F.col("layer") == "processed") & F.col("name").isin(names)).select(
        "site", "name", F.col("ts").alias("day"), "value")


def stream_ingest(spark, base):
    """The continuous readings table: every decodable record exactly once."""
    return _engine(spark, base, "stream_ingest", {"readings", "rejects", "tagged"}).readings(spark)


def stream_lateness_tagging(spark, base):
    """Lateness tagged on the stream from per-site, per-topic state."""
    return _engine(spark, base, "stream_lateness_tagging", {"tagged"}).tagged(spark).select(*LATENESS_COLUMNS)


def stream_meter_diff(spark, base):
    """Meter differences on the stream, the previous value kept in state."""
    return _engine(spark, base, "stream_meter_diff", {"tagged", "diffs"}).diffs(spark)


def stream_daily_window(spark, base):
    """Closed days of the device, thermometer and motion series, each emitted once."""
    e = _engine(spark, base, "stream_daily_window", {"tagged", "store"})
    return processed_days(e.store(spark), DAILY_DEVICES)


def stream_daily_water(spark, base):
    """Closed days of daily water use, revised by tolerably late readings."""
    e = _engine(spark, base, "stream_daily_water", {"tagged", "store", "late", "revisions"})
    return processed_days(e.store(spark), ["W1"])


def stream_chained_window(spark, base):
    """Closed days of the two leak series."""
    e = _engine(spark, base, "stream_chained_window", {"tagged", "store"})
    return processed_days(e.store(spark), ["Eleak", "Wleak"])


def stream_raw_archive(spark, base):
    """The raw layer of the store written continuously."""
    e = _engine(spark, base, "stream_raw_archive", {"tagged", "store"})
    return e.store(spark).where(F.col("layer") == "raw")


def streaming_series_job(spark, base):
    """The whole job as a stream: the store after all available input."""
    return _engine(spark, base, "streaming_series_job").store(spark)


def stream_lateness_lag(spark, base):
    """How far each site's watermark trails its newest reading, after the last
    batch of the record that every batch adds to."""
    return _engine(spark, base, "stream_lateness_lag", {"tagged", "lags"}).latest_lags(spark)


def stream_publish(spark, base):
    """Readings published continuously as broker records of their topics."""
    return _engine(spark, base, "stream_publish", {"tagged", "published"}).published(spark)


def stream_current_values(spark, base):
    """The newest reading of every sensor after all available input."""
    use_utc(spark)
    root = scratch_path(spark, "stream_current_values")
    start_board(table_stream(spark, base, "sensor_messages"), f"{root}/board", f"{root}/checkpoint").awaitTermination()
    return current_values(spark, f"{root}/board")
