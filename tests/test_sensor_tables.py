"""Time lines, outliers, accounts and responses on small tables. All rows are
made up for the tests."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from builders import records
from meterflow.operators import accounting, decode, lateness, outliers, response, rollups, timeline

START = datetime(2025, 1, 1)


def readings(spark, rows):
    """rows: (site, topic, name, minutes after the start, value)"""
    return spark.createDataFrame(
        [(s, t, n, START + timedelta(minutes=m), None if v is None else float(v), 0, i) for i, (s, t, n, m, v) in enumerate(rows)],
        "site string, topic string, name string, ts timestamp, value double, partition int, seq long")


def test_half_hours_keep_the_last_temperature_and_meter_value(spark):
    day = 24 * 60
    got = {(r["site"], r["slot"]): r for r in timeline.half_hour_table(readings(spark, [
        ("a", "thermo", "TH1", 0, 20), ("a", "thermo", "TH1", 29, 21), ("a", "thermo", "th1", 1, 99), ("a", "totalenergy", "x", 10, 5), ("a", "totalenergy", "y", 5, 7),
        ("a", "electrical", "MiAC1", 30, 1), ("a", "electrical", "MiAC1", 30, 1), ("a", "electrical", "MiAC9", 90, 1), ("a", "motion", "any", 400 * day, 1),
        ("b", "water", "W1", 400 * day + 31, 2)])).collect()}
    assert len(got) == 4
    first, second, late = (got["a", START + timedelta(minutes=m)] for m in (0, 30, 400 * day))
    assert (first["TH1"], first["Etot"], first["MiAC1"], first["TH2"]) == (20.5, 5, None, None)
    assert (second["MiAC1"], second["TH1"], second["Etot"]) == (2, 20.5, 5)
    assert (late["Mov1"], late["TH1"], late["Etot"], late["MiAC1"]) == (1, 20.5, 5, None)  # after a gap of many blocks
    assert got["b", START + timedelta(minutes=400 * day + 30)]["TH1"] is None


def test_outliers_match_sorting_each_device(spark):
    rng = np.random.default_rng(5)
    rows = [("a", "thermo", f"T{d}", i, round(float(v), 4)) for d, scale in enumerate((0.001, 1, 5000)) for i, v in enumerate(rng.standard_t(2, 150) * scale)]
    rows += [("a", "water", "W1", i, 0.1) for i in range(9)] + [("a", "water", "W1", 20, 0.1000001), ("b", "hvac", "h", 0, -3), ("b", "motion", "m", 0, 1e9)]
    rows += [("c", "hvac", "edge", i, v) for i, v in enumerate((0.1, 0.1, 0.2, 0.2, 0.5, 0.5000001, -0.2, -0.2000001))]
    want = set()
    for device in {r[:3] for r in rows if r[1] != "motion"}:
        v = sorted(r[4] for r in rows if r[:3] == device)
        q1, q3 = v[-(-len(v) // 4) - 1], v[-(-3 * len(v) // 4) - 1]
        want |= {r for r in rows if r[:3] == device and (round(r[4] - 4 * q1 + 3 * q3, 9) < 0 or round(r[4] - 4 * q3 + 3 * q1, 9) > 0)}
    got = outliers.value_outliers(readings(spark, rows)).collect()
    assert {(r["site"], r["topic"], r["name"], (r["ts"] - START).seconds // 60, r["value"]) for r in got} == want
    assert len(got) == len(want) > 10


def test_every_delivered_record_has_one_fate(spark):
    table = records(spark, [
        ("a", "water", 0, 0, "W1", "2025-01-01 00:00", 1), ("a", "water", 0, 0, "W1", "2025-01-01 00:00", 1), ("a", "water", 1, 5, "W9", "2025-01-01 00:00", 2),
        ("a", "thermo", 0, 0, "TH3", "2025-01-01 00:00", 1), ("a", "thermo", 0, 1, b"junk"), ("a", "thermo", 0, 2, None), ("a", "thermo", 0, 3, "TH1", "2025-01-01 00:00", 1)])
    got = {(r[0], r[1]): tuple(r)[2:] for r in accounting.delivery_accounting(table).collect()}
    # delivered, repeated, rejected, unarchived, overwritten, stored
    assert got == {("sensors.water", 0): (2, 1, 0, 0, 1, 0), ("sensors.water", 1): (1, 0, 0, 0, 0, 1), ("sensors.thermo", 0): (4, 0, 2, 1, 0, 1)}


def test_response_is_the_least_squares_line(spark):
    rng = np.random.default_rng(1)
    temperature = rng.normal(21, 1, 12).round(2)
    energy = (1e6 - 40 * temperature + rng.normal(0, 5, 12)).round(2)
    days = [("a", d, float(e), float(t)) for d, (e, t) in enumerate(zip(energy, temperature))]
    days += [("b", 0, 1.0, 0.3), ("b", 1, 2.0, 0.1 + 0.2), ("c", 0, 5.0, 1.0), ("c", 1, 5.0, 2.0), ("d", 0, 1.0, 1.0)]
    got = {r["site"]: tuple(r)[1:] for r in response.temperature_response(spark.createDataFrame(days, "site string, day int, energy double, temperature double")).collect()}
    slope, intercept = np.polyfit(temperature, energy, 1)
    assert got["a"] == (12, pytest.approx(slope), pytest.approx(intercept), pytest.approx(np.corrcoef(temperature, energy)[0, 1] ** 2))
    assert (got["b"], got["c"], got["d"]) == ((2, None, None, None), (2, 0.0, 5.0, None), (1, None, None, None))


def test_response_uses_closed_days_with_both_kinds(spark):
    rows = [("a", t, n, 1440 * d + 5, 10 * d + i) for d in range(3) for i, (t, n) in enumerate([("hvac", "HVAC1"), ("hvac", "HVAC2"), ("thermo", "TH1"), ("thermo", "TH2"), ("hvac", "HVAC3")])]
    days = response.hvac_days(lateness.tag_lateness(readings(spark, [*rows, ("b", "hvac", "HVAC1", 0, 1)]))).collect()
    assert sorted(tuple(r)[1:] for r in days) == [(START, 1.0, 2.5), (START + timedelta(days=1), 21.0, 12.5)]


BIG = "9" * 40


def test_numbers_of_any_length_are_summed_and_printed(spark):
    """Twelve readings of 30 digits, one of 40, a tiny one and an ordinary day."""
    rows = [("a", "electrical", 0, i, "MiAC1", "2025-01-01 00:00", "1" + "0" * 29) for i in range(12)]
    rows += [("a", "electrical", 0, 20, "MiAC2", "2025-01-01 00:00", BIG), ("a", "hvac", 0, 0, "HVAC1", "2025-01-01 00:00", "0.000000000012"),
             ("b", "electrical", 0, 30, "MiAC1", "2025-01-01 00:00", 0.1), ("b", "electrical", 0, 31, "MiAC1", "2025-01-01 01:00", 0.2), ("b", "totalenergy", 0, 0, "Etot", "2025-01-01 00:00", 1)]
    table = records(spark, rows)
    tagged = lateness.tag_messages(table)
    got = {(r["site"], r["name"]): r["value"] for r in rollups.daily_sum(tagged).collect()}
    assert got == {("a", "MiAC1"): pytest.approx(1.2e30), ("a", "MiAC2"): float(BIG), ("a", "HVAC1"): 1.2e-11, ("b", "MiAC1"): 0.3}
    assert {r["site"]: r["value"] for r in rollups.energy_leak(tagged).collect()} == {"a": pytest.approx(-float(BIG)), "b": 0.7}
    from meterflow.operators.encode import encode_messages
    again = decode.readings(encode_messages(decode.readings(table)))
    assert {r["value"] for r in again.collect()} == {1e29, float(BIG), 0.0, 0.1, 0.2, 1.0}
