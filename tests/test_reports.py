"""Coverage, inventory and quality reports on a few made-up rows."""

from datetime import datetime

from builders import records
from meterflow.operators import decode, offsets, quality, reports
from meterflow.sources.tables import CATALOG_SCHEMA, OFFSETS_SCHEMA, POINTS_SCHEMA

T0 = datetime(2024, 3, 1)


def catalog(spark, *series):
    return spark.createDataFrame(
        [(layer, "any", name, topic, "", f"root.{layer}.any.{name}.value") for layer, name, topic in series], CATALOG_SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_unknown_devices_follow_the_catalog(spark):
    sent = records(spark, [
        ("a", "thermo", 0, 0, "TH1", "2024-03-01 00:00", 20), ("a", "thermo", 0, 1, "TH2", "2024-03-01 00:00", 20),
        ("a", "thermo", 0, 2, "TH2", "2024-03-01 01:00", 20), ("a", "hvac", 0, 3, "TH1", "2024-03-01 00:00", 20),
        ("a", "water", 0, 4, "tap", "2024-03-01 00:00", 1)])
    known = catalog(spark, ("raw", "TH1", "thermo"), ("processed", "TH2", "thermo"))
    assert rows(quality.unknown_devices(decode.readings(sent), known)) == [("a", "hvac", "TH1", 1), ("a", "thermo", "TH2", 2)]


def test_coverage_has_a_row_for_every_site_and_series(spark):
    points = spark.createDataFrame([("a", "raw", "any", "W1", T0, 1.0), ("b", "raw", "any", "TH1", T0, 1.0),
                                    ("a", "raw", "any", "W1", datetime(2024, 3, 2), 1.0)], POINTS_SCHEMA)
    series = catalog(spark, ("raw", "W1", "water"), ("raw", "TH1", "thermo"), ("raw", "TH1", "thermo"))
    assert rows(reports.series_coverage(points, series)) == [
        ("a", "raw", "TH1", 0), ("a", "raw", "W1", 2), ("b", "raw", "TH1", 1), ("b", "raw", "W1", 0)]


def test_commits_that_move_back_or_past_the_end(spark):
    sent = records(spark, [("a", "water", 0, 7, "W1", "2024-03-01 00:00", 1)])
    at = lambda hour: datetime(2024, 3, 1, hour)
    commits = spark.createDataFrame([
        ("g", "sensors.water", 0, 5, at(1)), ("g", "sensors.water", 0, 3, at(2)), ("g", "sensors.water", 0, 8, at(3)),
        ("h", "sensors.water", 0, 9, at(1))], OFFSETS_SCHEMA)
    found = offsets.commit_anomalies(commits, sent).select("group_id", "committed_offset", "kind")
    assert rows(found) == [("g", 3, "backwards"), ("h", 9, "past_end")]


def test_copies_of_records_and_of_readings(spark):
    sent = records(spark, [
        ("a", "water", 0, 0, "W1", "2024-03-01 00:00", 1), ("a", "water", 0, 0, "W1", "2024-03-01 00:00", 1),
        ("a", "water", 0, 1, "W1", "2024-03-01 00:00", 1), ("a", "water", 0, 2, "W1", "2024-03-01 00:00", 2)])
    assert rows(quality.redelivered_records(sent)) == [("sensors.water", 0, 0, 2)]
    assert rows(quality.duplicate_readings(decode.readings(sent))) == [("a", "water", "W1", T0, 1.0, 2)]
