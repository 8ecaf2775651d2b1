"""Bringing too-late water back into the stored daily sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.exact import merged_state, state_sum
from meterflow.operators import store
from meterflow.operators.lateness import TOO_LATE
from meterflow.operators.rollups import DailyTotals


def water_corrections(totals: DailyTotals) -> DataFrame:
    """Per site and day with too-late water: the number of such ``readings``, the
    daily sum ``before`` (null if there was none), their sum ``late``, and the sum
    ``after`` of all the day's water."""
    late = F.col("lateness") == TOO_LATE
    days = totals.rows.where(F.col("topic") == "water").groupBy("site", "day").agg(
        merged_state(F.when(late, F.col("total"))).alias("late"), merged_state(F.when(~late, F.col("total"))).alias("before"),
        merged_state("total").alias("after"))
    return days.where("late.n > 0").select(
        "site", "day", F.col("late.n").alias("readings"), *[state_sum(c).alias(c) for c in ("before", "late", "after")])


def water_points(days: DataFrame, value: str = "value") -> DataFrame:
    """Daily water sums as points of the processed series W1."""
    return days.select("site", F.lit("processed").alias("layer"), F.lit("water").alias("category"),
                       F.lit("W1").alias("name"), F.col("day").alias("ts"), F.col(value).alias("value"))


def correct_store(totals: DailyTotals, store_path: str, path: str) -> DataFrame:
    """Replace the daily water sums in the store at ``store_path`` by corrected
    ones, and return the corrections, which are kept at ``path``.

    A corrected sum is computed from the readings, never from the stored value, so
    running again leaves the store's contents as they are."""
    spark = totals.rows.sparkSession
    corrections = water_corrections(totals)
    corrections.write.parquet(path)
    corrections = spark.read.schema(corrections.schema).parquet(path)
    store.write_versioned(water_points(corrections, "after"), store_path, store.next_version(store.read_log(spark, store_path)))
    return corrections
