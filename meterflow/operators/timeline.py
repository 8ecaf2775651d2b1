"""All sensors of a site side by side on one time line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.exact import state_sum, sum_state
from meterflow.functions.timecols import DAY, floor_time
from meterflow.operators.meters import METER_TOPICS
from meterflow.operators.series_names import raw_series

SUMMED = ("MiAC1", "MiAC2", "HVAC1", "HVAC2", "W1", "Mov1")
AVERAGED = ("TH1", "TH2")
METER_SERIES = ("Etot", "Wtot")
COLUMNS = ["site", "slot", "MiAC1", "MiAC2", "HVAC1", "HVAC2", "TH1", "TH2", "W1", "Mov1", "Etot", "Wtot"]


def carry_forward(rows: DataFrame, keys: list[str], time: str, columns: list[str], block: str | int = 28 * DAY) -> DataFrame:
    """``rows`` (one per key and ``time``) with nulls in ``columns`` filled by the
    key's latest earlier value, however old.

    The time line is cut into blocks. Each block's last values are carried over
    the few blocks of a key first; then every block fills its own rows from what
    came before it. No task holds a key's whole history.
    """
    cut = rows.withColumn("_block", F.coalesce(floor_time(F.col(time), block), F.lit(0).cast("timestamp")))
    latest = lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), F.col(time)))
    ends = cut.groupBy(*keys, "_block").agg(*[latest(c).alias(c) for c in columns])
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select(*keys, "_block", *[F.last(c, ignorenulls=True).over(earlier).alias(f"_{c}") for c in columns])
    so_far = Window.partitionBy(*keys, "_block").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    filled = {c: F.coalesce(F.last(c, ignorenulls=True).over(so_far), F.col(f"_{c}")) for c in columns}
    return cut.join(before, [*keys, "_block"]).select(*[filled[c].alias(c) if c in filled else F.col(c) for c in rows.columns])


def half_hour_table(readings: DataFrame, slot: str = "30 minutes") -> DataFrame:
    """One wide row per site and half hour with a reading of an archived sensor.

    Energy, water and motion are summed, null where the slot has none;
    temperatures are averaged; meters show their newest reading. Temperatures and
    meters keep their last value until the next one.

    Each series is reduced to one figure per slot first, and only these are laid
    side by side."""
    named = readings.withColumn("series", raw_series()).where("series is not null")
    keys = ["site", floor_time(F.col("ts"), slot).alias("slot"), "series"]
    sums = named.where(~F.col("topic").isin(METER_TOPICS)).groupBy(*keys).agg(sum_state("value").alias("total"))
    mean = F.when(F.col("series").isin(*AVERAGED), state_sum("total") / F.col("total.n"))
    newest = named.where(F.col("topic").isin(METER_TOPICS)).groupBy(*keys).agg(
        F.max_by("value", F.struct("ts", "seq", "partition")).alias("figure"))
    each = sums.select("site", "slot", "series", F.coalesce(mean, state_sum("total")).alias("figure")).unionByName(newest)
    wide = each.groupBy("site", "slot").agg(
        *[F.max(F.when(F.col("series") == n, F.col("figure"))).alias(n) for n in (*SUMMED, *AVERAGED, *METER_SERIES)])
    return carry_forward(wide, ["site"], "slot", [*AVERAGED, *METER_SERIES]).select(*COLUMNS)
