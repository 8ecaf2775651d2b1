"""Cumulative meters: pass-through, differences, daily use and balances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.exact import exact_difference, exact_sum
from meterflow.functions.timecols import DAY, floor_time, shift
from meterflow.operators.lateness import ON_TIME, Scanned, Tagged, closed_flag
from meterflow.operators.rollups import daily_water

# Meter topics, the series they feed, their category and difference series.
METERS = {
    "totalenergy": ("Etot", "electrical", "Ediff"),
    "totalwater": ("Wtot", "water", "Wdiff"),
}
METER_TOPICS = list(METERS)


def _map(topic_col, index: int):
    expr = None
    for topic, names in METERS.items():
        expr = (F.when(topic_col == topic, F.lit(names[index])) if expr is None
                else expr.when(topic_col == topic, F.lit(names[index])))
    return expr


def meter_passthrough(readings: DataFrame) -> DataFrame:
    """Meter readings copied to the processed Etot and Wtot series, whatever
    their own name and lateness; a later arrival overwrites the same ts."""
    m = readings.where(F.col("topic").isin(METER_TOPICS))
    return m.groupBy("site", "topic", "ts").agg(
        F.max_by("value", F.struct("seq", "partition")).alias("value")
    ).select(
        "site", F.lit("processed").alias("layer"), _map(F.col("topic"), 1).alias("category"),
        _map(F.col("topic"), 0).alias("name"), "ts", "value")


def meter_diff(scanned: Scanned | Tagged) -> DataFrame:
    """Each meter reading minus the previous arrival on its (site, topic); the
    first keeps its own value. A reset gives a negative value; gaps are not
    spread over days."""
    m = scanned.rows.where(F.col("topic").isin(METER_TOPICS))
    diff = exact_difference("value", "prev_value")
    return m.select("site", _map(F.col("topic"), 2).alias("name"), "ts", "partition", "seq",
                    diff.alias("value"))


def without_first_readings(tagged: Tagged) -> Tagged:
    """``tagged`` without each meter's first arrival, whose difference would be
    all that the meter counted before."""
    return Tagged(tagged.rows.where(~F.col("topic").isin(METER_TOPICS) | F.col("prev_value").isNotNull()), tagged.horizons)


def meter_daily_use(diffs: DataFrame) -> DataFrame:
    """Consumption credited to the day it measures: differences stamped in
    day D + 1 summed into D."""
    return diffs.groupBy("site", "name", shift(floor_time(F.col("ts")), -DAY).alias("day")).agg(
        exact_sum("value").alias("value"))


def energy_balance(tagged: Tagged) -> DataFrame:
    """Metered energy of day D (differences stamped at D + 1) minus the day's
    electrical and HVAC use; 100 per day means the devices explain all but a
    constant base load."""
    use = meter_daily_use(meter_diff(tagged)).where(F.col("name") == "Ediff")
    devices = tagged.rows.where(F.col("topic").isin("electrical", "hvac") & (F.col("lateness") == ON_TIME))
    dev = devices.groupBy("site", floor_time(F.col("ts")).alias("day")).agg(
        exact_sum("value").alias("_dev"))
    return _balance(use.join(dev, ["site", "day"], "left"), tagged, "totalenergy", "Ebalance")


def water_balance(tagged: Tagged) -> DataFrame:
    """Metered water of day D minus the day's revised water use."""
    use = meter_daily_use(meter_diff(tagged)).where(F.col("name") == "Wdiff")
    water = daily_water(tagged).select("site", "day", F.col("value").alias("_dev"))
    return _balance(use.join(water, ["site", "day"], "left"), tagged, "totalwater", "Wbalance")


def _balance(joined: DataFrame, tagged: Tagged, topic: str, name: str) -> DataFrame:
    h = tagged.horizons.where(F.col("topic") == topic).select("site", "horizon")
    return joined.join(h, "site", "left").select(
        "site", F.lit(name).alias("name"), "day", exact_difference("value", "_dev").alias("value"),
        closed_flag(F.col("day"), F.col("horizon"), 2 * DAY).alias("is_closed"))


def meter_resets(diffs: DataFrame) -> DataFrame:
    """Meter readings lower than the previous arrival."""
    return diffs.where(F.col("value") < 0)


def meter_gap_days(readings: DataFrame) -> DataFrame:
    """Days strictly between a meter's first and last reading with no reading.

    The calendar is generated per meter from its own first and last day, so
    it grows with the time span, not with the data."""
    days = readings.where(F.col("topic").isin(METER_TOPICS)).select(
        "site", "topic", floor_time(F.col("ts")).alias("day")).distinct()
    span = days.groupBy("site", "topic").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.where(F.col("last") > shift(F.col("first"), DAY)).select(
        "site", "topic",
        F.explode(F.sequence(shift(F.col("first"), DAY), shift(F.col("last"), -DAY),
                             F.expr("INTERVAL 1 DAY"))).alias("day"))
    return calendar.join(days, ["site", "topic", "day"], "left_anti")
