"""Site and fleet reports built on the daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.exact import exact_mean, exact_sum
from meterflow.functions.timecols import floor_time
from meterflow.operators.lateness import LATE_OK, ON_TIME, Tagged
from meterflow.operators.rollups import ENERGY_DEVICES, THERMOMETERS, device_filter


def site_daily_report(tagged: Tagged) -> DataFrame:
    """One wide row per (site, day): energy use, water use, mean temperature
    and motion events; a missing source gives null, not 0.

    All four measures come from one grouping of the tagged readings with
    conditional aggregates, instead of joining four daily tables."""
    on_time = F.col("lateness") == ON_TIME
    energy = device_filter(ENERGY_DEVICES) & on_time
    water = (F.col("topic") == "water") & F.col("lateness").isin(ON_TIME, LATE_OK)
    temp = device_filter(THERMOMETERS) & on_time
    motion = (F.col("topic") == "motion") & on_time
    rows = tagged.rows.where(energy | water | temp | motion).select(
        "site", floor_time(F.col("ts")).alias("day"), "value",
        energy.alias("_e"), water.alias("_w"), temp.alias("_t"), motion.alias("_m"))
    return rows.groupBy("site", "day").agg(
        exact_sum(F.when(F.col("_e"), F.col("value"))).alias("energy"),
        exact_sum(F.when(F.col("_w"), F.col("value"))).alias("water"),
        exact_mean(F.when(F.col("_t"), F.col("value"))).alias("temperature"),
        exact_sum(F.when(F.col("_m"), F.col("value"))).alias("motion"))


def fleet_daily_totals(report: DataFrame) -> DataFrame:
    """Daily energy and water over all sites, and the number of reporting sites."""
    return report.groupBy("day").agg(
        exact_sum("energy").alias("energy"),
        exact_sum("water").alias("water"),
        F.count("*").alias("sites"))


def top_energy_sites(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sites with the highest energy use each day (ties by site).

    The rank filter lets Spark keep only each task's top ``k`` per day before
    the shuffle (a partial window group limit), so no day's sites are
    gathered in full."""
    w = Window.partitionBy("day").orderBy(F.desc("energy"), F.asc("site"))
    return report.where(F.col("energy").isNotNull()).select(
        "day", F.row_number().over(w).alias("rank"), "site", "energy").where(F.col("rank") <= k)


def series_coverage(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Points per site in each configured series, 0 where a site has none.

    Points are counted first. The product of sites and series is then no
    larger than the result, which has a row for each of its pairs."""
    counts = points.groupBy("site", "layer", "name").agg(F.count("*").alias("points"))
    grid = counts.select("site").distinct().crossJoin(catalog.select("layer", "name").distinct())
    return grid.join(counts, ["site", "layer", "name"], "left").select(
        "site", "layer", "name", F.coalesce("points", F.lit(0)).cast("long").alias("points"))


def temperature_quantiles(tagged: Tagged, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily median and 95th percentile per thermometer
    (Greenwald-Khanna summaries merged across tasks); the count is exact."""
    rows = tagged.rows.where(device_filter(THERMOMETERS) & (F.col("lateness") == ON_TIME))
    g = rows.groupBy("site", "name", floor_time(F.col("ts")).alias("day")).agg(
        F.percentile_approx("value", [0.5, 0.95], accuracy).alias("_q"), F.count("*").alias("n"))
    return g.select("site", "name", "day", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), "n")
