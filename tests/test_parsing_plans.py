"""Large tables are parsed once per record, and no task keeps a table of records."""

import re
from datetime import datetime

from builders import records
from pyspark.sql import functions as F

from meterflow import session
from meterflow.operators import accounting, decode, lateness, rollups, store, timeline
from meterflow.plans import series_job
from meterflow.sources.tables import CATALOG_SCHEMA, POINTS_SCHEMA, STORED_POINTS_SCHEMA

ROWS = [("s", "water", 0, i, "W1", "2025-01-01 00:00", i) for i in range(3)]


def plan(df, capsys, part: str) -> list[str]:
    df.explain()
    return [line for line in capsys.readouterr().out.splitlines() if part in line]


def test_filters_on_parsed_columns_stay_above_the_parsing(spark, capsys):
    table = records(spark, ROWS)
    for df in (timeline.half_hour_table(decode.readings(table)), accounting.delivery_accounting(table),
               decode.readings(table).where(F.col("name") == "W1")):
        assert not [line for line in plan(df, capsys, "Filter") if re.search("regexp|RLIKE", line)]


def test_tagging_removes_copies_without_a_table_of_records(spark, capsys):
    tagged = lateness.tag_messages(records(spark, [*ROWS, ROWS[1]])).rows
    assert not [line for line in plan(tagged, capsys, "Aggregate(") if "keys=[key" in line]
    assert sorted((r["seq"], r["prev_value"]) for r in tagged.collect()) == [(0, None), (1, 0.0), (2, 1.0)]


def test_more_records_make_more_tagging_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_RECORDS", 4)
    rows = [(f"s{i % 20}", "water", 0, i, "W1", "2025-01-01 00:00", i) for i in range(80)]
    tagged = lateness.tag_messages(records(spark, rows), ["water"]).rows
    assert tagged.rdd.getNumPartitions() == 21
    assert tagged.count() == 80


def test_only_rejects_are_compared_for_copies(spark, capsys):
    table = records(spark, [*ROWS, ROWS[1]]).withColumn("value", F.lit(b"not a reading"))
    assert not [line for line in plan(decode.rejects(table), capsys, "Aggregate(") if "keys=[key#" in line]
    assert sorted(r["offset"] for r in decode.rejects(table).collect()) == [0, 1, 2]


def test_more_readings_make_more_tasks_of_the_series_job(spark, capsys, monkeypatch):
    monkeypatch.setattr(session, "TASK_RECORDS", 4)
    rows = [(f"s{i % 20}", "water", 0, i, "W1", "2025-01-01 00:00", i) for i in range(80)]
    catalog = spark.createDataFrame([("raw", "water", "W1", "water", "l", "root.raw.water.W1.value")], CATALOG_SCHEMA)
    points = series_job.series_points(records(spark, rows), catalog).points
    assert [line for line in plan(points, capsys, "Exchange") if re.search(r"hashpartitioning\(site#\d+, ts#\d+, 21\)", line)]


def test_more_stored_points_make_more_compaction_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_RECORDS", 4)
    day = datetime(2025, 1, 1)
    log = spark.createDataFrame([(f"s{i}", "raw", "water", "W1", day, float(i), v) for i in range(20) for v in (1, 2)], STORED_POINTS_SCHEMA)
    assert store.compact(log).rdd.getNumPartitions() == 11
    assert store.compact(log).count() == 20


def test_more_records_make_more_tasks_of_hourly_sums(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_RECORDS", 4)
    rows = [(f"s{i % 20}", "hvac", 0, i, "HVAC1", "2025-01-01 00:00", i) for i in range(80)]
    hours = rollups.hourly_device_sum(lateness.tag_messages(records(spark, rows), ["hvac"], window="1 hour", allowance=0))
    assert hours.rdd.getNumPartitions() == 21
    assert {r["site"]: r["value"] for r in hours.collect()} == {f"s{i}": 4.0 * i + 120 for i in range(20)}


def test_more_new_points_make_more_tasks_of_their_comparison(spark, capsys, monkeypatch):
    monkeypatch.setattr(session, "TASK_RECORDS", 4)
    day = datetime(2025, 1, 1)
    old, new = (spark.createDataFrame([(f"s{i}", "raw", "water", "W1", day, float(i % n)) for i in range(80)], POINTS_SCHEMA) for n in (80, 79))
    changed = store.revision_audit(old.groupBy(*store.POINT_KEY).agg(F.max("value").alias("value")), new, 80)
    assert len([line for line in plan(changed, capsys, "Exchange") if re.search(r"hashpartitioning\(site.*, 21\)", line)]) == 2
    assert [(r["site"], r["old_value"], r["new_value"]) for r in changed.collect()] == [("s79", 79.0, 0.0)]
