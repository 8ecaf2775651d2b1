"""Forecasts and anomaly flags over the daily series.

Both work per (site, series) over a bounded history of days: the windows
are partitioned by site and series and ordered by day, so a partition holds
one row per day of one site's series, however many readings fed them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.timecols import DAY, shift
from meterflow.operators.lateness import closed_flag

HISTORY_DAYS = 7


def daily_use(report: DataFrame, horizons: DataFrame) -> DataFrame:
    """Energy and water use per site as (site, series, day, value), for the days
    that every topic feeding the series has passed."""
    use = report.select("site", "day", F.stack(F.lit(2), F.lit("energy"), "energy", F.lit("water"), "water").alias(
        "series", "value")).where(F.col("value").isNotNull())
    series = F.when(F.col("topic") == "water", F.lit("water")).otherwise(F.lit("energy"))
    reached = horizons.where(F.col("topic").isin("electrical", "hvac", "water")).groupBy("site", series.alias("series")).agg(
        F.min("horizon").alias("horizon"))
    return use.join(reached, ["site", "series"]).where(closed_flag(F.col("day"), F.col("horizon"))).drop("horizon")


def consumption_forecast(use: DataFrame, history: int = HISTORY_DAYS) -> DataFrame:
    """Next-day use per site and series.

    The forecast for a day is the mean of the same series over the
    ``history`` calendar days before it, scaled by the ratio of last week's
    value on the same weekday to the mean before that day, if both exist (a
    seasonal naive correction). Days without a value count for nothing. Each row is a one-step-ahead forecast, so its error
    against the actual value is a held-out accuracy; the row after a
    series' last day is the forecast for the next day, with no actual yet.
    """
    w = Window.partitionBy("site", "series").orderBy(F.floor(F.unix_seconds("day") / DAY))
    past = w.rangeBetween(-history, -1)
    nxt = use.groupBy("site", "series").agg(F.max("day").alias("day")).select(
        "site", "series", shift(F.col("day"), DAY).alias("day"), F.lit(None).cast("double").alias("value"))
    series = use.select("site", "series", "day", "value").unionByName(nxt)
    f = series.select(
        "*",
        F.avg("value").over(past).alias("mean"),
        F.count("value").over(past).alias("basis_days"),
        F.max("value").over(w.rangeBetween(-7, -7)).alias("_week_ago"),
        F.avg("value").over(w.rangeBetween(-history - 7, -8)).alias("_mean_week_ago"))
    seasonal = F.when((F.col("_mean_week_ago") > 0) & F.col("_week_ago").isNotNull(),
                      F.col("_week_ago") / F.col("_mean_week_ago"))
    forecast = F.col("mean") * F.coalesce(seasonal, F.lit(1.0))
    return f.where(F.col("basis_days") > 0).select(
        "site", "series", "day", forecast.alias("forecast"), F.col("value").alias("actual"), "basis_days",
        (F.col("value") - forecast).alias("error"))


def meter_anomalies(balances: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Site-days whose metered use departs from device use more than usual.

    ``balances`` holds (site, name, day, value): metered minus device use.
    Per (site, meter) the usual level is the median of the balances and the
    usual spread the median absolute deviation; a day is flagged when its
    robust z-score exceeds ``threshold`` (3.5 is the customary cut-off).
    """
    g = balances.groupBy("site", "name").agg(F.median("value").alias("center"))
    dev = balances.join(g, ["site", "name"]).withColumn("_dev", F.abs(F.col("value") - F.col("center")))
    spread = dev.groupBy("site", "name").agg(F.median("_dev").alias("mad"))
    j = dev.join(spread, ["site", "name"])
    score = F.when(F.col("mad") > 0, F.lit(0.6745) * (F.col("value") - F.col("center")) / F.col("mad"))
    return j.select("site", "name", "day", "value", "center", "mad", score.alias("score"),
                    F.coalesce(F.abs(score) > threshold,
                               F.col("value") != F.col("center")).alias("is_anomaly"))
