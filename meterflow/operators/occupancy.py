"""Energy used while nobody is seen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.exact import exact_sum
from meterflow.functions.timecols import floor_time, seconds_of, shift

ENERGY_TOPICS = ("electrical", "hvac")


def movement_slots(movements: DataFrame, reach: str | int) -> DataFrame:
    """Per site and slot of length ``reach`` that movements can touch: the latest
    movement in the slot before, one in the slot itself, and the earliest in the
    slot after. Nothing else decides whether a time is within reach of one."""
    seconds = seconds_of(reach)
    slots = movements.groupBy("site", floor_time(F.col("ts"), seconds).alias("slot")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"))
    near = F.array(*[F.struct(shift(F.col("slot"), step * seconds).alias("slot"), F.lit(step).alias("step")) for step in (-1, 0, 1)])
    seen = slots.select("site", "first", "last", F.explode(near).alias("n")).select("site", "first", "last", "n.*")
    at = lambda step, c: F.when(F.col("step") == step, F.col(c))
    return seen.groupBy("site", "slot").agg(
        F.max(at(1, "last")).alias("before"), F.max(at(0, "last")).alias("within"), F.min(at(-1, "first")).alias("after"))


def unoccupied_energy(readings: DataFrame, reach: str | int = "60 minutes") -> DataFrame:
    """Energy per site and day, and the part of it read when the site had no
    movement at most ``reach`` before or after.

    Sites without any movement are left out, as nothing is known about them. The
    join is on site and slot, so a site's readings spread over many tasks."""
    movements = readings.where(F.col("topic") == "motion")
    energy = readings.where(F.col("topic").isin(*ENERGY_TOPICS)).select("site", "ts", "value", floor_time(F.col("ts"), reach).alias("slot"))
    seconds = seconds_of(reach)
    seen = (F.col("within").isNotNull() | F.coalesce(F.col("before") >= shift(F.col("ts"), -seconds), F.lit(False))
            | F.coalesce(F.col("after") <= shift(F.col("ts"), seconds), F.lit(False)))
    days = energy.join(movement_slots(movements, reach), ["site", "slot"], "left").groupBy("site", floor_time(F.col("ts")).alias("day")).agg(
        exact_sum("value").alias("energy"), F.coalesce(exact_sum(F.when(~seen, F.col("value"))), F.lit(0.0)).alias("unoccupied"))
    return days.join(movements.select("site").distinct(), "site", "left_semi")
