"""How a site's heating and cooling energy follows its indoor temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.exact import exact_sum, merged_state, state_sum
from meterflow.operators.lateness import Tagged, closed_flag, horizon_over
from meterflow.operators.rollups import ENERGY_DEVICES, THERMOMETERS, DailyTotals, counted, daily_totals, device_filter

#: Differences this small, as a share of the values, come from rounding.
ROUNDING = 1e-9


def hvac_days(tagged: Tagged | DailyTotals) -> DataFrame:
    """Closed days of a site with both: HVAC energy and mean temperature."""
    t = daily_totals(tagged)
    hvac = device_filter({"hvac": ENERGY_DEVICES["hvac"]})
    total = lambda condition: merged_state(F.when(condition, F.col("total")))
    days = t.rows.where((hvac | device_filter(THERMOMETERS)) & counted()).groupBy("site", "day").agg(
        total(hvac).alias("e"), total(~hvac).alias("t"))
    both = days.where("e.n > 0 and t.n > 0").join(horizon_over(t.horizons, ["hvac", "thermo"]), "site")
    return both.where(closed_flag(F.col("day"), F.col("horizon"))).select(
        "site", "day", state_sum("e").alias("energy"), (state_sum("t") / F.col("t.n")).alias("temperature"))


def temperature_response(days: DataFrame) -> DataFrame:
    """The least-squares line energy = intercept + slope * temperature over a
    site's days, and the share ``r2`` of the energy's variance it explains. A
    line through one temperature, or the share of no variance, is null."""
    differ = lambda c: F.max(c) - F.min(c) > ROUNDING * F.greatest(F.abs(F.max(c)), F.abs(F.min(c)))
    # Deviations from the site's means keep their digits however large the values are.
    means = days.groupBy("site").agg(F.count("*").alias("days"), (exact_sum("temperature") / F.count("*")).alias("mt"), (exact_sum("energy") / F.count("*")).alias("me"),
                                     differ("temperature").alias("warms"), differ("energy").alias("uses"))
    x, y = F.col("temperature") - F.col("mt"), F.col("energy") - F.col("me")
    sums = days.join(means, "site").groupBy("site", "days", "mt", "me", "warms", "uses").agg(
        F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy"), F.sum(y * y).alias("yy"))
    slope = F.try_divide("xy", "xx")
    line = F.col("warms")
    return sums.select("site", "days", F.when(line, slope).alias("slope"), F.when(line, F.col("me") - slope * F.col("mt")).alias("intercept"),
                       F.when(line & F.col("uses"), F.least(F.lit(1.0), F.try_divide(F.col("xy") * F.col("xy"), F.col("xx") * F.col("yy")))).alias("r2"))
