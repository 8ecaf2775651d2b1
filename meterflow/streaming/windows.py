"""Daily windows with Structured Streaming's own event-time watermark.

For input whose readings arrive in time order, the built-in operators are
enough: ``withWatermark`` with no slack and a one-day tumbling ``window`` in
append mode emit each day once, when a later reading has closed it. Spark
keeps one watermark per query (the slowest input's, across partitions), so
with disordered or multi-site input a fast site can expire a slow one's
readings; :class:`meterflow.streaming.engine.SeriesStream` keeps the
watermark per site and topic for that case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.exact import exact_sum, merged_state, negated_state, state_sum, sum_state
from meterflow.operators.rollups import ENERGY_DEVICES, device_filter


def watermarked_daily_sums(readings: DataFrame, devices=ENERGY_DEVICES, delay: str = "0 seconds") -> DataFrame:
    """Daily sums per (site, device), each day emitted once it has closed."""
    r = readings.where(device_filter(devices)).withWatermark("ts", delay)
    g = r.groupBy("site", "name", F.window("ts", "1 day")).agg(exact_sum("value").alias("value"))
    return g.select("site", "name", F.col("window.start").alias("day"), "value")


def watermarked_leaks(readings: DataFrame, plus: str = "totalenergy", minus: tuple[str, ...] = ("electrical", "hvac"),
                      name: str = "Eleak", delay: str = "0 seconds") -> DataFrame:
    """Daily meter readings minus device use per site, as two windows in a chain:
    the first sums each topic's day, the second the signed results of the first.
    Each day is emitted once, when readings of any topic have closed it."""
    r = readings.where(F.col("topic").isin(plus, *minus)).withWatermark("ts", delay)
    topics = r.groupBy("site", "topic", F.window("ts", "1 day")).agg(sum_state("value").alias("total"))
    signed = F.when(F.col("topic") == plus, F.col("total")).otherwise(negated_state("total"))
    timed = topics.select("site", signed.alias("total"), F.window_time("window").alias("ts"))
    days = timed.groupBy("site", F.window("ts", "1 day")).agg(merged_state("total").alias("total"))
    return days.select("site", F.lit(name).alias("name"), F.col("window.start").alias("day"), state_sum("total").alias("value"))
