"""Gap-free hourly use per device from imperfect readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.exact import exact_mean, exact_sum
from meterflow.functions.timecols import HOUR, floor_time, seconds_of
from meterflow.operators.outliers import with_limits
from meterflow.operators.series_names import raw_series

USE_SERIES = ("MiAC1", "MiAC2", "HVAC1", "HVAC2", "W1")
SERIES = ["site", "name"]


def hourly_readings(readings: DataFrame) -> DataFrame:
    """Per series and hour with a reading: the number ``n`` of sound readings and
    their sum. Outliers and repeats don't count, but their hour gets its row."""
    sound = F.col("value").between(F.col("low"), F.col("high"))
    named = with_limits(readings).withColumns({"sound": sound, "name": raw_series()}).where(F.col("name").isin(*USE_SERIES))
    distinct = named.groupBy(*SERIES, "ts", "value").agg(F.max("sound").alias("sound"))
    value = F.when(F.col("sound"), F.col("value"))
    return distinct.groupBy(*SERIES, floor_time(F.col("ts"), HOUR).alias("hour")).agg(F.count(value).alias("n"), exact_sum(value).alias("value"))


def repaired_hours(hours: DataFrame, longest_gap: str | int = "48 hours") -> DataFrame:
    """The series of :func:`hourly_readings` without gaps of up to ``longest_gap``.

    An hour is measured if it has as many readings as the series' hours have most
    often. Any other is estimated as the mean of the measured hours at the same
    time of day, or of all where there are none. ``hours`` is read several times,
    so pass a stored table. A series has one row per hour whatever its readings,
    so putting them in order is light work for a task."""
    often = hours.where("n > 0").groupBy(*SERIES, "n").agg(F.count("*").alias("_hours"))
    usual = often.groupBy(*SERIES).agg(F.max_by("n", F.struct("_hours", "n")).alias("usual"))
    after = F.lead("hour").over(Window.partitionBy(*SERIES).orderBy("hour"))
    gap = F.unix_seconds("_after") - F.unix_seconds("hour")
    filled = F.when(gap <= seconds_of(longest_gap), F.sequence(F.lit(0), (gap / HOUR).cast("int") - 1)).otherwise(F.array(F.lit(0)))
    line = hours.withColumn("_after", after).select(*SERIES, "hour", "n", "value", F.explode(filled).alias("_step"))
    given = lambda c: F.when(F.col("_step") == 0, F.col(c))
    line = line.select(*SERIES, F.timestamp_seconds(F.unix_seconds("hour") + F.col("_step") * HOUR).alias("hour"), given("n").alias("n"), given("value").alias("value"))
    time_of_day = F.pmod(F.floor(F.unix_seconds("hour") / HOUR), F.lit(24)).alias("_time")
    measured = hours.join(usual, SERIES).where("n >= usual")
    by_time = measured.groupBy(*SERIES, time_of_day).agg(exact_mean("value").alias("_at_time"))
    overall = measured.groupBy(*SERIES).agg(exact_mean("value").alias("_overall"))
    full = line.select("*", time_of_day).join(usual, SERIES, "left").join(by_time, [*SERIES, "_time"], "left").join(overall, SERIES, "left")
    known = F.coalesce(F.col("n") >= F.col("usual"), F.lit(False))
    return full.select(*SERIES, "hour", F.when(known, F.col("value")).otherwise(F.coalesce("_at_time", "_overall")).alias("value"), (~known).alias("estimated"))
