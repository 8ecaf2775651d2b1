"""Daily (or any tumbling-window) rollups over tagged readings.

Each rollup keeps the readings its series counts, groups by site, series and
day with partial (map-side) aggregation, and flags days as closed once the
feeding topic's newest reading has passed the day's end. Days are stamped at
their start in UTC.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.exact import exact_sum, merged_state, negated_state, state_sum, sum_state
from meterflow.functions.timecols import floor_time
from meterflow.operators.lateness import LATE_OK, ON_TIME, Tagged, closed_flag, horizon_over
from meterflow.session import scratch_path, spread

# Configured devices of each topic, by exact, case-sensitive name.
ENERGY_DEVICES = {"electrical": ("MiAC1", "MiAC2"), "hvac": ("HVAC1", "HVAC2")}
THERMOMETERS = {"thermo": ("TH1", "TH2")}
DAILY_COLUMNS = ["site", "name", "day", "value", "is_closed"]


def device_filter(devices: dict[str, tuple[str, ...]]) -> Column:
    """Readings named exactly one of ``devices[topic]`` on that topic."""
    cond = F.lit(False)
    for topic, names in devices.items():
        cond = cond | ((F.col("topic") == topic) & F.col("name").isin(list(names)))
    return cond


def counted(lateness: tuple[str, ...] = (ON_TIME,)) -> Column:
    return F.col("lateness").isin(list(lateness))


@dataclass
class DailyTotals:
    """Mergeable sums of readings per site, topic, name, day and lateness class
    (column ``total``), and the ``horizons`` that close days. All daily series
    follow from them, so a stream keeps these instead of its readings."""

    rows: DataFrame
    horizons: DataFrame


TOTALS_KEY = ["site", "topic", "name", "day", "lateness"]


def daily_totals(tagged: Tagged | DailyTotals) -> DailyTotals:
    """The totals of tagged readings; totals themselves pass through."""
    if isinstance(tagged, DailyTotals):
        return tagged
    rows = tagged.rows.groupBy("site", "topic", "name", floor_time(F.col("ts")).alias("day"), "lateness").agg(
        sum_state("value").alias("total"))
    return DailyTotals(rows, tagged.horizons)


def stored_totals(tagged: Tagged) -> DailyTotals:
    """The totals written once, for jobs that derive several series from them."""
    totals = daily_totals(tagged)
    path = scratch_path(totals.rows.sparkSession, "daily_totals")
    totals.rows.write.parquet(path)
    return DailyTotals(totals.rows.sparkSession.read.schema(totals.rows.schema).parquet(path), totals.horizons)


def merged_totals(totals: DataFrame) -> DataFrame:
    """One row per key from the totals of several batches."""
    return totals.groupBy(*TOTALS_KEY).agg(merged_state("total").alias("total"))


def _close_by_topic(agg: DataFrame, horizons: DataFrame) -> DataFrame:
    h = horizons.select("site", "topic", "horizon")
    return agg.join(h, ["site", "topic"], "left").select(
        "site", "name", "day", "value", closed_flag(F.col("day"), F.col("horizon")).alias("is_closed"))


def _close_over(agg: DataFrame, horizons: DataFrame, topics: list[str]) -> DataFrame:
    return agg.join(horizon_over(horizons, topics), "site", "left").select(
        "site", "name", "day", "value", closed_flag(F.col("day"), F.col("horizon")).alias("is_closed"))


def device_rollup(tagged: Tagged | DailyTotals, devices: dict[str, tuple[str, ...]], agg: str = "sum") -> DataFrame:
    """Per (site, device, day): sum or mean of on-time readings."""
    t = daily_totals(tagged)
    value = state_sum("total") if agg == "sum" else state_sum("total") / F.col("total.n")
    a = t.rows.where(device_filter(devices) & counted()).select("site", "topic", "name", "day", value.alias("value"))
    return _close_by_topic(a, t.horizons)


def daily_sum(tagged: Tagged | DailyTotals) -> DataFrame:
    """Daily energy use of MiAC1, MiAC2 (electrical) and HVAC1, HVAC2 (hvac)."""
    return device_rollup(tagged, ENERGY_DEVICES, "sum")


def daily_mean(tagged: Tagged | DailyTotals) -> DataFrame:
    """Daily unweighted mean temperature of TH1 and TH2 (thermo)."""
    return device_rollup(tagged, THERMOMETERS, "mean")


def topic_rollup(tagged: Tagged | DailyTotals, topic: str, name: str,
                 lateness: tuple[str, ...] = (ON_TIME,)) -> DataFrame:
    """Per (site, day): sum over a whole topic whatever the readings' names."""
    t = daily_totals(tagged)
    a = t.rows.where((F.col("topic") == topic) & counted(lateness)).groupBy("site", "topic", "day").agg(
        merged_state("total").alias("total"))
    return _close_by_topic(a.select("site", "topic", "day", F.lit(name).alias("name"), state_sum("total").alias("value")), t.horizons)


def daily_motion(tagged: Tagged | DailyTotals) -> DataFrame:
    """Daily count of motion events: the sum of the motion topic (each is 1)."""
    return topic_rollup(tagged, "motion", "Mov1")


def daily_water(tagged: Tagged | DailyTotals) -> DataFrame:
    """Daily water use, revised by tolerably late readings; too-late ones are
    left to the late-data output."""
    return topic_rollup(tagged, "water", "W1", (ON_TIME, LATE_OK))


def signed_daily(tagged: Tagged | DailyTotals, plus: str, minus: list[str], name: str) -> DataFrame:
    """Per (site, day): on-time readings of ``plus`` minus those of ``minus``,
    any name. A bag union of signed totals, summed per day."""
    t, topics = daily_totals(tagged), [plus, *minus]
    signed = F.when(F.col("topic") == plus, F.col("total")).otherwise(negated_state("total"))
    a = t.rows.where(F.col("topic").isin(topics) & counted()).groupBy("site", "day").agg(merged_state(signed).alias("total"))
    return _close_over(a.select("site", "day", F.lit(name).alias("name"), state_sum("total").alias("value")), t.horizons, topics)


def energy_leak(tagged: Tagged | DailyTotals) -> DataFrame:
    """Cumulative energy meter readings stamped in the day minus the day's
    electrical and HVAC use. The meter is cumulative, so the figure grows
    without bound; it is kept as the series has always been computed."""
    return signed_daily(tagged, "totalenergy", ["electrical", "hvac"], "Eleak")


def water_leak(tagged: Tagged | DailyTotals) -> DataFrame:
    """Cumulative water meter readings stamped in the day minus the day's
    on-time water use; tolerably late water is not subtracted."""
    return signed_daily(tagged, "totalwater", ["water"], "Wleak")


def hourly_device_sum(tagged_hourly: Tagged) -> DataFrame:
    """Per (site, device, hour): on-time energy use, for readings tagged with
    a one-hour window and no allowance.

    An hour has few readings of a device, so there are nearly as many sums as
    readings, and more of them make more tasks."""
    rows = tagged_hourly.rows.where(device_filter(ENERGY_DEVICES) & counted()).select(
        "site", "name", floor_time(F.col("ts"), "1 hour").alias("hour"), "value")
    if tagged_hourly.records is not None:
        rows = spread(rows, tagged_hourly.records, "site", "name", "hour")
    return rows.groupBy("site", "name", "hour").agg(exact_sum("value").alias("value"))


def device_daily_energy(tagged: Tagged) -> DataFrame:
    """Per (site, topic, name, day): on-time use of every name on the energy
    topics, configured or not (case kept)."""
    rows = tagged.rows.where(F.col("topic").isin(list(ENERGY_DEVICES)) & counted())
    return rows.groupBy("site", "topic", "name", floor_time(F.col("ts")).alias("day")).agg(
        exact_sum("value").alias("value"))


def temperature_range(tagged: Tagged) -> DataFrame:
    """Daily lowest and highest on-time temperature per thermometer."""
    rows = tagged.rows.where(device_filter(THERMOMETERS) & counted())
    return rows.groupBy("site", "name", floor_time(F.col("ts")).alias("day")).agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.count("*").alias("n"))


def lateness_summary(tagged: Tagged) -> DataFrame:
    """Readings and their sum per site, topic, day and lateness class."""
    return tagged.rows.groupBy("site", "topic", floor_time(F.col("ts")).alias("day"), "lateness").agg(
        F.count("*").alias("n"), exact_sum("value").alias("total"))
