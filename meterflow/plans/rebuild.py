"""Recomputing the processed series from the archived raw points, for when the
broker no longer holds the messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.exact import exact_difference, sum_state
from meterflow.functions.timecols import floor_time
from meterflow.operators import store
from meterflow.operators.catalog import with_category
from meterflow.operators.lateness import ON_TIME
from meterflow.operators.meters import METERS
from meterflow.operators.rollups import TOTALS_KEY, DailyTotals
from meterflow.operators.series_names import topic_of_series
from meterflow.plans.series_job import daily_points


def rebuilt_points(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """The processed series that the current raw points of a store give. The
    archive has no arrival order, so nothing counts as late, and a meter's
    difference is that to its previous point in time."""
    raw = stored.where(F.col("layer") == "raw").withColumns({
        "topic": topic_of_series(), "day": floor_time(F.col("ts")), "lateness": F.lit(ON_TIME)}).where("topic is not null")
    spark = stored.sparkSession
    totals = raw.groupBy(*TOTALS_KEY).agg(sum_state("value").alias("total"))
    daily = daily_points(DailyTotals(totals, spark.createDataFrame([], "site string, topic string, horizon timestamp")))
    meters = raw.where(F.col("topic").isin(*METERS))
    previous = F.lag("value").over(Window.partitionBy("site", "topic").orderBy("ts"))
    differs = meters.withColumn("_previous", previous)
    names = F.create_map(*[F.lit(x) for topic, (_, _, diff) in METERS.items() for x in (topic, diff)])
    columns = ["site", F.lit("processed").alias("layer")]
    points = (daily.unionByName(meters.select(*columns, "name", "ts", "value"))
              .unionByName(differs.select(*columns, names[F.col("topic")].alias("name"), "ts", exact_difference("value", "_previous").alias("value"))))
    return with_category(points, catalog)


def rebuild_from_archive(log: DataFrame, catalog: DataFrame, path: str) -> DataFrame:
    """Write the rebuilt points to ``path`` above every version in ``log``, where
    they replace stored ones with the same key, and return them as written. A
    rerun writes the same values."""
    store.write_versioned(rebuilt_points(store.compact(log), catalog), path, store.next_version(log))
    return store.read_log(log.sparkSession, path).drop("version")
