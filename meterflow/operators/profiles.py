"""Grouping sites by the shape of their average day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.exact import merged_state, state_sum, sum_state
from meterflow.functions.timecols import HOUR
from meterflow.operators.occupancy import ENERGY_TOPICS

HOURS = 24
#: Profiles nearer to each other than this are the same, and a site may be this
#: much nearer to another group's centre than to its own.
SAME = 1e-8


def load_profiles(readings: DataFrame) -> DataFrame:
    """Per site with energy use above 0: ``profile``, the share of its energy that
    falls into each UTC hour of the day."""
    energy = readings.where(F.col("topic").isin(*ENERGY_TOPICS))
    time_of_day = F.pmod(F.floor(F.unix_seconds("ts") / HOUR), F.lit(HOURS)).cast("int")
    hours = energy.groupBy("site", time_of_day.alias("hour")).agg(sum_state("value").alias("used"))
    sites = hours.groupBy("site").agg(
        state_sum(merged_state("used")).alias("total"), F.map_from_entries(F.collect_list(F.struct("hour", state_sum("used")))).alias("hours"))
    share = lambda h: F.coalesce(F.try_element_at("hours", h), F.lit(0.0)) / F.col("total")
    return sites.where("total > 0").select("site", F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)), share).alias("profile"))


def _distance(centre: list[float]) -> Column:
    squares = F.zip_with("profile", F.lit(centre), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _nearest(centres: list[list[float]]) -> Column:
    """The distance to the nearest centre, and its number from 1."""
    return F.array_min(F.array(*[F.struct(_distance(c).alias("distance"), F.lit(i).alias("group")) for i, c in enumerate(centres, 1)]))


def _means(profiles: DataFrame, centres: list[list[float]]) -> list[list[float]]:
    """The mean profile of the sites nearest to each centre that has any."""
    hours = [F.avg(F.col("profile")[h]) for h in range(HOURS)]
    rows = profiles.groupBy(_nearest(centres)["group"].alias("group")).agg(F.array(*hours).alias("mean")).orderBy("group").collect()
    return [r["mean"] for r in rows]


def profile_groups(profiles: DataFrame, groups: int = 4) -> DataFrame:
    """Each site's group and its distance to the group's centre.

    This is k-means: centres move to the mean of their sites until no site is nearer
    to another centre. While there are fewer centres than groups, also after one lost
    all its sites, a new one starts at the site farthest from any. With fewer different
    profiles than groups, each is its own group. Only the centres come to the driver.
    ``profiles`` is read in every step, so pass a stored table."""
    if profiles.isEmpty():
        return profiles.select("site", F.lit(0).alias("profile_group"), F.lit(0.0).alias("distance"))
    centres = [[0.0] * HOURS]
    while True:
        means = _means(profiles, centres)
        if len(means) < groups:
            farthest = profiles.select(_nearest(means)["distance"].alias("distance"), "profile").orderBy(F.desc("distance"), "profile").first()
            if farthest["distance"] > SAME:
                centres = [*means, farthest["profile"]]
                continue
            groups, centres = len(means), means
            continue
        own = _nearest(centres)["group"]
        placed = profiles.select("site", own.alias("profile_group"), F.element_at(F.array(*map(_distance, means)), own).alias("distance"),
                                 _nearest(means)["distance"].alias("_least"))
        if placed.agg(F.max(F.col("distance") - F.col("_least"))).first()[0] <= SAME:
            return placed.drop("_least")
        centres = means
