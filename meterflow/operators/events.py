"""Stand-in sensor readings derived from a generic events table.

Clicks, views, signups, purchases and errors become electrical, HVAC,
thermometer, water and motion readings; purchases are backdated in a fixed
pattern so every lateness class occurs, and two cumulative meters are built
from the daily totals. Used to cross-check the job on independent data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.timecols import DAY, floor_time, shift

HOUR = 3600


def events_to_readings(events: DataFrame) -> DataFrame:
    e = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull() & F.col("event_type").isNotNull())
    e = e.where((F.col("event_type") == "error") | F.col("value").isNotNull())
    k = (F.lit(1) + F.col("user_id") % 2).cast("string")
    ts = floor_time(F.col("ts").cast("timestamp"), 60)
    et = F.col("event_type")
    backdate = (F.when(F.col("event_id") % 50 == 0, F.lit(240 * HOUR).cast("long"))
                .when(F.col("event_id") % 20 == 1, 48 * HOUR)
                .when(F.col("event_id") % 20 == 2, 84 * HOUR).otherwise(0))
    topic = (F.when(et == "click", "electrical").when(et == "view", "hvac").when(et == "signup", "thermo")
             .when(et == "purchase", "water").when(et == "error", "motion"))
    name = (F.when(et == "click", F.concat(F.lit("MiAC"), k)).when(et == "view", F.concat(F.lit("HVAC"), k))
            .when(et == "signup", F.concat(F.lit("TH"), k)).when(et == "purchase", F.lit("W1"))
            .when(et == "error", F.lit("Mov1")))
    ts_out = F.when(et == "purchase", F.timestamp_micros(F.unix_micros(ts) - backdate * F.lit(1_000_000))).otherwise(ts)
    value = F.when(et == "error", F.lit(1.0)).otherwise(F.col("value"))
    devices = e.where(topic.isNotNull()).select(
        F.concat(F.lit("s"), (F.col("user_id") % 3).cast("string")).alias("site"),
        topic.alias("topic"), name.alias("name"), ts_out.alias("ts"), value.alias("value"),
        F.lit(0).alias("partition"), F.col("event_id").alias("seq"))
    return devices.unionByName(_meters(devices, ["electrical", "hvac"], "totalenergy", "Etot", 100)).unionByName(
        _meters(devices, ["water"], "totalwater", "Wtot", 10))


def _meters(devices: DataFrame, topics: list[str], topic: str, name: str, base: int) -> DataFrame:
    daily = devices.where(F.col("topic").isin(topics)).groupBy("site", floor_time(F.col("ts")).alias("day")).agg(
        (F.sum(F.col("value").cast("decimal(18,4)")) + F.lit(base)).alias("inc"))
    w = Window.partitionBy("site").orderBy("day")
    return daily.select(
        "site", F.lit(topic).alias("topic"), F.lit(name).alias("name"), shift(F.col("day"), DAY).alias("ts"),
        F.sum("inc").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("double").alias("value"),
        F.lit(0).alias("partition"), F.row_number().over(w).cast("long").alias("seq"))
