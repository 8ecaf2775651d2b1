"""Readings far outside their device's usual range."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.timecols import floor_time

DEVICE = ["site", "topic", "name"]
MEASURED_TOPICS = ("electrical", "hvac", "thermo", "water")
#: Ranges of values per doubling of size, for finding a quantile in two steps.
RANGES_PER_DOUBLING = 64


def value_range(value: Column) -> Column:
    """The number of the range that holds a value. Ranges rise with values."""
    size = F.floor(F.log2(F.abs(value)) * RANGES_PER_DOUBLING) + (1 << 20)
    return F.when(value > 0, size).when(value < 0, -size).otherwise(F.lit(0)).cast("long")


def quartiles(values: DataFrame) -> DataFrame:
    """Exact ``q1`` and ``q3`` of each device: the smallest of its values with at
    least a quarter, or three quarters, of all at or below it.

    Equal values are counted before the shuffle. Counts per range tell which
    range holds a quartile and how many values lie below, and only the values of
    that range are put in order, so no task sorts a whole device."""
    counts = values.groupBy(*DEVICE, value_range(F.col("value")).alias("_range"), "value").agg(F.count("*").alias("n"))
    ranges = counts.groupBy(*DEVICE, "_range").agg(F.sum("n").alias("n"))
    device = Window.partitionBy(*DEVICE)
    up_to = F.sum("n").over(device.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0))
    placed = ranges.select(*DEVICE, "_range", "n", up_to.alias("_to"), F.sum("n").over(device).alias("_all"))
    placed = placed.select("*", F.explode(F.array(F.lit(1), F.lit(3))).alias("_quarter"))
    wanted = placed.where("4 * _to >= _quarter * _all and 4 * (_to - n) < _quarter * _all").select(
        *DEVICE, "_range", "_quarter", "_all", (F.col("_to") - F.col("n")).alias("_below"))
    in_range = Window.partitionBy(*DEVICE, "_range", "_quarter").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    found = counts.join(wanted, [*DEVICE, "_range"]).withColumn("_to", F.col("_below") + F.sum("n").over(in_range))
    at = lambda quarter: F.min(F.when(F.col("_quarter") == quarter, F.col("value")))
    return found.where("4 * _to >= _quarter * _all").groupBy(*DEVICE).agg(at(1).alias("q1"), at(3).alias("q3"))


def with_limits(readings: DataFrame, factor: float = 3) -> DataFrame:
    """Energy, temperature and water readings with their device's limits ``low``
    and ``high``: ``factor`` times the quartiles' distance outside them. Limits are
    decimals, so a reading exactly on one is within them whatever its binary form."""
    measured = readings.where(F.col("topic").isin(*MEASURED_TOPICS))
    f, one = F.lit(Decimal(str(factor))), F.lit(1)
    exact = lambda c: F.col(c).try_cast("decimal(24,10)")
    beyond = lambda near, far: F.coalesce(
        (exact(near) * (f + one) - exact(far) * f).cast("double"), F.col(near) + (F.col(near) - F.col(far)) * float(factor))
    limits = quartiles(measured).select(*DEVICE, beyond("q1", "q3").alias("low"), beyond("q3", "q1").alias("high"))
    return measured.join(limits, DEVICE)


def value_outliers(readings: DataFrame, factor: float = 3) -> DataFrame:
    """Readings outside their device's limits."""
    return with_limits(readings, factor).where("value < low or value > high").select(
        *DEVICE, floor_time(F.col("ts")).alias("day"), "ts", "partition", "seq", "value", "low", "high")
