"""The series job: seven topics in, 25 processed and raw series per site out.

Readings are decoded once, tagged once, and every series is derived from the
tagged readings; the plan shares the one shuffle that orders arrivals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators import catalog as cat
from meterflow.operators import meters, rollups, store
from meterflow.operators.decode import rejects
from meterflow.operators.lateness import BLOCK_SIZE, Tagged, materialize, tag_messages
from meterflow.session import run_together, spread

DAILY_SERIES = ("daily_sum", "daily_mean", "daily_motion", "daily_water", "energy_leak", "water_leak")


@dataclass
class SeriesOutputs:
    """Everything the job produces besides the store: the tagged readings and
    the late-water side output."""

    tagged: Tagged
    points: DataFrame
    late_water: DataFrame


def daily_points(tagged: Tagged | rollups.DailyTotals, closed_only: bool = False) -> DataFrame:
    """Processed day-stamped series: device sums and means, motion, water,
    and the two leak series, as (site, layer, name, ts, value)."""
    parts = [
        rollups.daily_sum(tagged), rollups.daily_mean(tagged), rollups.daily_motion(tagged),
        rollups.daily_water(tagged), rollups.energy_leak(tagged), rollups.water_leak(tagged),
    ]
    out = None
    for p in parts:
        if closed_only:
            p = p.where(F.col("is_closed"))
        p = p.select("site", F.lit("processed").alias("layer"), "name", F.col("day").alias("ts"), "value")
        out = p if out is None else out.unionByName(p)
    return out


def meter_points(tagged: Tagged, readings: DataFrame) -> DataFrame:
    """Etot and Wtot as read, and Ediff and Wdiff one per (site, ts), the
    newest arrival winning."""
    passthrough = meters.meter_passthrough(readings).select("site", "layer", "name", "ts", "value")
    diffs = store.last_write(meters.meter_diff(tagged), ["site", "name", "ts"], F.struct("seq", "partition"))
    return passthrough.unionByName(diffs.select("site", F.lit("processed").alias("layer"), "name", "ts", "value"))


def series_points(messages: DataFrame, catalog: DataFrame, closed_only: bool = False,
                  block_size: int = BLOCK_SIZE) -> SeriesOutputs:
    """All 25 series for every site, resolved to one point per key."""
    return points_of(materialize(tag_messages(messages, block_size=block_size)), catalog, closed_only)


def points_of(tagged: Tagged, catalog: DataFrame, closed_only: bool = False) -> SeriesOutputs:
    """All series of readings that are tagged and stored."""
    totals = rollups.stored_totals(tagged)
    # Nearly every reading is a point of its own, so nothing is gained by merging
    # points before they are brought together.
    readings = spread(tagged.rows, tagged.rows.count(), "site", "ts")
    late = store.waterlate_points(tagged)
    # Diverted water is stored as it is diverted, whether or not its day has closed.
    processed = daily_points(totals, closed_only).unionByName(
        late.select("site", F.lit("processed").alias("layer"), "name", F.col("day").alias("ts"), "value")
    ).unionByName(meter_points(tagged, readings))
    raw = store.raw_archive(readings, catalog).select("site", "layer", "name", "ts", "value")
    points = cat.with_category(processed.unionByName(raw), catalog)
    return SeriesOutputs(tagged, points, store.late_side_output(tagged))


def building_series_job(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """The batch job's store contents after last-write-wins, open days included."""
    return series_points(messages, catalog).points


def run_building_series_job(messages: DataFrame, catalog: DataFrame, store_path: str,
                            run_dir: str, version: int) -> None:
    """Run the batch job and write its outputs: the points to the series store
    (versioned, partitioned by layer and day); the late-water side output and
    the quarantined records to ``late_water`` and ``rejects`` in ``run_dir``, a
    new folder for each run. Running again with the same version leaves the
    store's contents unchanged."""
    out = series_points(messages, catalog)
    run_together(lambda: store.write_versioned(out.points, store_path, version),
                 lambda: out.late_water.write.parquet(f"{run_dir}/late_water"),
                 lambda: rejects(messages).write.partitionBy("topic").parquet(f"{run_dir}/rejects"))
