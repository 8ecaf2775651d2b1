"""The continuous job equals the batch job, for any split and across
restarts, including a stop in the middle of a batch's writes."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from sample_tables import tables
from meterflow.operators import lateness, rollups
from meterflow.operators.lateness import LATENESS_COLUMNS
from meterflow.plans import queries
from meterflow.sources.tables import catalog, messages
from meterflow.streaming.engine import SeriesStream
from meterflow.streaming.sources import file_stream
from streamcheck import rows, split_by_offset

BASE = tables("sf0.001")
POINT_COLUMNS = ["site", "layer", "category", "name", "ts", "value"]


def closed_store(spark, base):
    """The batch store without day-stamped points of days still open."""
    t = lateness.tag_messages(messages(spark, base))
    open_days = None
    for fn in (rollups.daily_sum, rollups.daily_mean, rollups.daily_motion, rollups.daily_water,
               rollups.energy_leak, rollups.water_leak):
        d = fn(t).where(~F.col("is_closed")).select("site", "name", F.col("day").alias("ts"))
        open_days = d if open_days is None else open_days.unionByName(d)
    return queries.building_series_job(spark, base).join(
        open_days.withColumn("layer", F.lit("processed")), ["site", "layer", "name", "ts"], "left_anti")


def run(spark, engine, src, checkpoint):
    engine.start(file_stream(spark, src, max_files_per_trigger=1), checkpoint).awaitTermination()


def check_equal(spark, engine, base=BASE):
    assert rows(engine.readings(spark)) == rows(queries.decode_messages(spark, base))
    assert rows(engine.rejects(spark)) == rows(queries.decode_rejects(spark, base))
    assert rows(engine.tagged(spark).select(*LATENESS_COLUMNS)) == rows(queries.lateness_tagging(spark, base))
    assert rows(engine.diffs(spark)) == rows(queries.meter_diff(spark, base))
    assert rows(engine.late(spark)) == rows(queries.late_side_output(spark, base))
    assert rows(engine.revisions(spark)) == rows(queries.late_revisions(spark, base))
    assert rows(engine.published(spark)) == rows(queries.encode_messages(spark, base))
    assert rows(engine.store(spark), POINT_COLUMNS) == rows(closed_store(spark, base), POINT_COLUMNS)


@pytest.mark.parametrize("data,parts", [("sf0.001", 3), ("odd", 5)])
def test_split_stream_equals_batch(spark, scratch, data, parts):
    base = tables(data)
    split_by_offset(f"{base}/sensor_messages.parquet", f"{scratch}/src", parts)
    engine = SeriesStream(f"{scratch}/tables", catalog(spark, base))
    run(spark, engine, f"{scratch}/src", f"{scratch}/checkpoint")
    check_equal(spark, engine, base)


class StopMidWrite(SeriesStream):
    """Fails once, after writing part of batch 1's tables."""

    failed = False

    def _write(self, df, name, batch_id, *partitions):
        super()._write(df, name, batch_id, *partitions)
        if batch_id == 1 and name == "revisions" and not StopMidWrite.failed:
            StopMidWrite.failed = True
            raise RuntimeError("stopped in the middle of a batch")


def test_restart_after_stop(spark, scratch):
    parts = split_by_offset(f"{BASE}/sensor_messages.parquet", f"{scratch}/all", 3)
    src = f"{scratch}/src"
    os.makedirs(src)
    # Stop after the first file, restart, stop mid-write in the second, restart.
    shutil.copy2(parts[0], src)
    engine = StopMidWrite(f"{scratch}/tables", catalog(spark, BASE))
    run(spark, engine, src, f"{scratch}/checkpoint")
    for p in parts[1:]:
        shutil.copy2(p, src)
    with pytest.raises(Exception):
        run(spark, engine, src, f"{scratch}/checkpoint")
    assert StopMidWrite.failed
    run(spark, engine, src, f"{scratch}/checkpoint")
    check_equal(spark, engine)
