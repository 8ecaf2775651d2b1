"""The series store: last write wins, replays change nothing."""

from datetime import datetime

from pyspark.sql import functions as F

from sample_tables import tables
from meterflow.operators import store
from meterflow.plans import queries
from meterflow.sources.tables import POINTS_SCHEMA, STORED_POINTS_SCHEMA

T0 = datetime(2025, 2, 1)


def test_compaction_newest_version_then_larger_value(spark):
    log = spark.createDataFrame([
        ("s", "processed", "water", "W1", T0, 1.0, 1), ("s", "processed", "water", "W1", T0, 5.0, 3),
        ("s", "processed", "water", "W1", T0, 4.0, 3), ("s", "processed", "water", "W1", T0, 9.0, 2),
        ("s", "raw", "water", "W1", T0, 2.0, 1), ("s", "raw", "water", "W1", T0, 2.0, 1),
    ], STORED_POINTS_SCHEMA)
    got = {(r["layer"], r["value"]) for r in store.compact(log).collect()}
    assert got == {("processed", 5.0), ("raw", 2.0)}


def test_upsert_replaces_and_is_idempotent(spark, scratch):
    cur = spark.createDataFrame([("s", "processed", "water", "W1", T0, 9.0, 41),
                                 ("s", "processed", "water", "Wtot", T0, 7.0, 3)], STORED_POINTS_SCHEMA)
    new = spark.createDataFrame([("s", "processed", "water", "W1", T0, 2.0)], POINTS_SCHEMA)
    once = store.upsert(cur, new, f"{scratch}/store")
    written = store.read_log(spark, f"{scratch}/store")
    assert [r["version"] for r in written.collect()] == [42]
    twice = store.upsert(cur.unionByName(written), new, f"{scratch}/again")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r["name"]: r["value"] for r in once.collect()} == {"W1": 2.0, "Wtot": 7.0}


def test_versioned_writes_are_replay_safe(spark, scratch):
    points = queries.building_series_job(spark, tables("sf0.001"))
    path = f"{scratch}/store"
    cols = ["site", "layer", "category", "name", "ts", "value"]
    store.write_versioned(points, path, 1)
    first = sorted(map(tuple, store.read_store(spark, path).select(cols).collect()))
    store.write_versioned(points, path, 1)
    store.write_versioned(points, path, 2)
    again = sorted(map(tuple, store.read_store(spark, path).select(cols).collect()))
    assert first == again
    assert len(again) == points.count()


def test_series_job_has_only_catalogued_series(spark):
    base = tables("odd")
    points = queries.building_series_job(spark, base)
    cat = spark.read.parquet(f"{base}/series_catalog.parquet").select("layer", "name")
    assert points.join(cat, ["layer", "name"], "left_anti").count() == 0
    assert points.groupBy("site", "layer", "name", "ts").count().where(F.col("count") > 1).count() == 0


def test_compaction_job_keeps_current_points(spark, scratch):
    points = queries.building_series_job(spark, tables("sf0.001"))
    path, out = f"{scratch}/store", f"{scratch}/compacted"
    store.write_versioned(points, path, 1)
    store.write_versioned(points.withColumn("value", F.col("value") + 1), path, 2)
    store.compact_store(spark, path, out)
    cols = ["site", "layer", "category", "name", "ts", "value"]
    assert sorted(map(tuple, store.read_store(spark, out).select(cols).collect())) == \
        sorted(map(tuple, store.read_store(spark, path).select(cols).collect()))
    assert spark.read.parquet(out).count() == points.count()
