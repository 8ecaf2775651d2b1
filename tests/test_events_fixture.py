"""Stand-in readings derived from the events table, run through the whole
job: counts and spot values computed independently for that table."""

import pytest
from pyspark.sql import functions as F

from sample_tables import tables
from meterflow.operators import meters, rollups, store
from meterflow.operators.encode import encode_messages
from meterflow.operators.events import events_to_readings
from meterflow.operators.lateness import tag_messages
from meterflow.sources.tables import catalog, events

# Expected per scale: readings, raw points, water classes (on_time, late_ok,
# too_late), daily_sum, daily_mean, daily_motion, daily_water, Waterlate
# points, Ediff, Wdiff, energy_leak, water_leak rows.
EXPECTED = {
    "sf0.001": (1173, 1173, (176, 18, 8), 231, 118, 78, 80, 8, 89, 84, 93, 95),
    "sf0.01": (10194, 10138, (1758, 147, 76), 360, 180, 90, 96, 53, 90, 104, 93, 104),
}


@pytest.mark.parametrize("scale", sorted(EXPECTED))
def test_counts(spark, scale):
    r = events_to_readings(events(spark, tables(scale)))
    msgs = encode_messages(r)
    t = tag_messages(msgs)
    raw = store.raw_archive(r, catalog(spark, tables("sf0.01")))
    water = {x["lateness"]: x["count"] for x in t.rows.where(F.col("topic") == "water").groupBy("lateness").count().collect()}
    diffs = meters.meter_diff(t)
    got = (
        r.count(), raw.count(), (water.get("on_time", 0), water.get("late_ok", 0), water.get("too_late", 0)),
        rollups.daily_sum(t).count(), rollups.daily_mean(t).count(), rollups.daily_motion(t).count(),
        rollups.daily_water(t).count(), store.waterlate_points(t).count(),
        diffs.where(F.col("name") == "Ediff").count(), diffs.where(F.col("name") == "Wdiff").count(),
        rollups.energy_leak(t).count(), rollups.water_leak(t).count(),
    )
    assert got == EXPECTED[scale]


def test_spot_values(spark):
    t = tag_messages(encode_messages(events_to_readings(events(spark, tables("sf0.01")))))
    s0 = F.col("site") == "s0"

    def value(df, name, day):
        rows = df.where(s0 & (F.col("name") == name) & (F.col("day") == F.lit(day).cast("timestamp"))).collect()
        return round(rows[0]["value"], 2)

    assert value(rollups.daily_sum(t), "HVAC1", "2024-01-01") == 692.33
    assert value(rollups.energy_leak(t), "Eleak", "2024-01-01") == -2298.92
    assert value(rollups.energy_leak(t), "Eleak", "2024-01-02") == 172.95
    ediff = meters.meter_diff(t).where(s0 & (F.col("name") == "Ediff") &
                                       (F.col("ts") == F.lit("2024-01-02").cast("timestamp"))).collect()
    assert round(ediff[0]["value"], 2) == 2398.92


def test_water_balance_less_too_late_water_is_ten(spark):
    """The derived water meter credits each day's water plus 10; the balance
    subtracts the revised daily use, which leaves out too-late water."""
    t = tag_messages(encode_messages(events_to_readings(events(spark, tables("sf0.01")))))
    late = store.late_side_output(t).groupBy("site", F.date_trunc("day", "ts").alias("day")).agg(
        F.sum(F.col("value").cast("decimal(38,10)")).alias("late"))
    b = meters.water_balance(t).join(late, ["site", "day"], "left")
    values = [round(float(x["value"]) - float(x["late"] or 0), 6) for x in b.collect()]
    assert values and all(v == 10 for v in values)
