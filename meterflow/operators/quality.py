"""Data-quality views of the input: copies, disorder, gaps, inventory,
unknown devices and record volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import wire
from meterflow.functions.timecols import DAY, floor_time, seconds_of, shift, whole_minutes
from meterflow.operators.catalog import routing
from meterflow.operators.decode import MESSAGE_KEY, decode_all, distinct_records
from meterflow.operators.lateness import Tagged
from meterflow.operators.store import ANY_NAME_TOPICS

PERIODIC_TOPICS = ["electrical", "hvac", "thermo", "water"]


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Readings (site, topic, name, ts, value) sent under two or more offsets."""
    return readings.groupBy("site", "topic", "name", "ts", "value").agg(
        F.count("*").alias("copies")).where(F.col("copies") >= 2)


def redelivered_records(messages: DataFrame) -> DataFrame:
    """Broker records delivered more than once at the same position."""
    return messages.groupBy(*MESSAGE_KEY).agg(F.count("*").alias("copies")).where(F.col("copies") >= 2)


def arrival_disorder(tagged: Tagged) -> DataFrame:
    """How far readings arrive behind the newest earlier reading, per (site, topic)."""
    r = tagged.rows
    behind = F.col("hw").isNotNull() & (F.col("ts") < F.col("hw"))
    return r.groupBy("site", "topic").agg(
        F.count("*").alias("n"),
        F.count(F.when(behind, 1)).alias("n_behind"),
        F.max(F.when(behind, whole_minutes(F.col("hw"), F.col("ts")))).alias("max_behind_minutes"))


def sensor_gaps(readings: DataFrame, gap: str | int = "2 hours") -> DataFrame:
    """Silent periods of periodic devices longer than ``gap``.

    Readings are first reduced to distinct times per device, so a window
    partition holds at most one row per minute of the device's history,
    however many copies or co-located devices report under the name."""
    times = readings.where(F.col("topic").isin(PERIODIC_TOPICS)).select(
        "site", "topic", "name", "ts").distinct()
    w = Window.partitionBy("site", "topic", "name").orderBy("ts")
    pairs = times.select("site", "topic", "name", F.col("ts").alias("gap_start"),
                         F.lead("ts").over(w).alias("gap_end"))
    limit = seconds_of(gap) * 1_000_000
    return pairs.where(F.col("gap_end").isNotNull() &
                       ((F.unix_micros("gap_end") - F.unix_micros("gap_start")) > limit)).select(
        "site", "topic", "name", "gap_start", "gap_end",
        whole_minutes(F.col("gap_end"), F.col("gap_start")).alias("minutes"))


def sensor_inventory(readings: DataFrame) -> DataFrame:
    """Every device seen per site: first and last reading, count, and whether
    it fell silent more than a day before the newest reading of the input."""
    newest = readings.select(F.max("ts")).scalar()
    return readings.groupBy("site", "topic", "name").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("n")
    ).withColumn("silent", F.col("last_ts") < shift(newest, -DAY))


def unknown_devices(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Readings on the device topics under names no raw series archives.

    Readings are counted before the catalog is looked up, once per device."""
    archived = routing(catalog).where("layer = 'raw'").select("topic", "name")
    counts = readings.where(~F.col("topic").isin(*ANY_NAME_TOPICS)).groupBy("site", "topic", "name").agg(F.count("*").alias("n"))
    return counts.join(archived, ["topic", "name"], "left_anti").select("site", "topic", "name", "n")


def site_message_volume(messages: DataFrame) -> DataFrame:
    """Daily record volume per message key and topic, decodable or not;
    undecodable records fall on a null day."""
    d = decode_all(distinct_records(messages))
    return d.groupBy("site", F.col("raw_topic").alias("topic"),
                     floor_time(F.col("ts")).alias("day")).agg(F.count("*").alias("n"))


def heavy_sites(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Sites sending at least ``share`` of all records, with their counts.

    Counting per site is a partial aggregation whose output is one row per
    site per task, so the count is exact at no extra cost over a sketch."""
    records = messages.select("key", *MESSAGE_KEY).distinct().select(wire.site_of(F.col("key")).alias("site"))
    total = records.select(F.count("*")).scalar()
    counts = records.groupBy("site").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= total * F.lit(share))


def active_sites(readings: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct sites reporting per topic and day (HyperLogLog++)."""
    return readings.groupBy("topic", floor_time(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("site", rsd).alias("sites"))
