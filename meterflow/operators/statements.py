"""Monthly consumption statements from cumulative meters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.exact import exact_difference, exact_sum
from meterflow.functions.timecols import DAY

METER = ["site", "name"]


def _month(ts: Column) -> Column:
    return F.date_trunc("month", ts)


def with_next_point(points: DataFrame) -> DataFrame:
    """A meter's points, each with the next one in time (null after the last).

    Points are put in order month by month. Only the first point of each month
    is carried over to the month before it, so no task holds a whole meter."""
    p = points.select(*METER, "ts", "value", _month(F.col("ts")).alias("_month"), F.struct("ts", "value").alias("_point"))
    firsts = p.groupBy(*METER, "_month").agg(F.min("_point").alias("_first"))
    following = firsts.select(*METER, "_month", F.lead("_first").over(Window.partitionBy(*METER).orderBy("_month")).alias("_following"))
    in_month = Window.partitionBy(*METER, "_month").orderBy("ts")
    return p.withColumn("_next", F.lead("_point").over(in_month)).join(following, [*METER, "_month"]).select(
        *METER, "ts", "value", F.coalesce("_next", "_following").alias("next"))


def monthly_statement(points: DataFrame) -> DataFrame:
    """Consumption per meter and calendar month (UTC), with the days that the
    meter's points cover and the number of restarts.

    ``points`` holds one value per site, name and ts. What a meter counted between
    two points spreads evenly over the time between them, so skipped readings and
    month ends need no reading of their own. A value below the one before it means
    that the meter restarted from 0."""
    spans = with_next_point(points).where("next is not null")
    restarted = F.col("next.value") < F.col("value")
    used = F.when(restarted, F.col("next.value")).otherwise(exact_difference("next.value", "value"))
    spans = spans.select(*METER, "ts", F.col("next.ts").alias("end"), used.alias("used"), restarted.alias("restarted"))
    months = F.sequence(_month(F.col("ts")), _month(F.col("end")), F.expr("INTERVAL 1 MONTH"))
    parts = spans.select("*", F.explode(months).alias("month"))
    until = F.least("end", F.col("month") + F.expr("INTERVAL 1 MONTH"))
    inside = F.unix_micros(until) - F.unix_micros(F.greatest("ts", "month"))
    parts = parts.withColumns({"inside": inside, "length": F.unix_micros("end") - F.unix_micros("ts")}).where("inside > 0")
    share = F.when(F.col("inside") == F.col("length"), F.col("used")).otherwise(F.col("used") * F.col("inside") / F.col("length"))
    return parts.groupBy(*METER, "month").agg(
        exact_sum(share).alias("consumption"), (F.sum("inside") / F.lit(DAY * 1_000_000)).alias("measured_days"),
        F.count_if(F.col("restarted") & (_month(F.col("ts")) == F.col("month"))).alias("restarts"))
