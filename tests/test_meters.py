"""Meter differences, leaks and balances on hand-computed cases."""

from builders import records
from meterflow.operators import meters, rollups
from meterflow.operators.lateness import tag_messages


def test_differences_follow_arrival_order(spark):
    rows = [("s", "totalenergy", 0, i, "Etot", ts, v)
            for i, (ts, v) in enumerate([("2024-01-03 00:00", 110), ("2024-01-01 00:00", 225),
                                         ("2024-01-05 00:00", 225), ("2024-01-02 00:00", 20)])]
    d = meters.meter_diff(tag_messages(records(spark, rows))).orderBy("seq").collect()
    assert [r["value"] for r in d] == [110, 115, 0, -205]
    assert [r["name"] for r in d] == ["Ediff"] * 4
    assert len(meters.meter_resets(meters.meter_diff(tag_messages(records(spark, rows)))).collect()) == 1


def leak_case(spark):
    # Made-up readings: device use of 900 on 01-01 and 950 on 01-02; the
    # meter reads 1000 at 01-02 00:00 and 2100 at 01-03 00:00.
    rows = [("s", "electrical", 0, 1, "MiAC1", "2024-01-01 10:00", 400),
            ("s", "hvac", 0, 1, "HVAC1", "2024-01-01 11:00", 500),
            ("s", "totalenergy", 0, 1, "Etot", "2024-01-02 00:00", 1000),
            ("s", "electrical", 0, 2, "MiAC1", "2024-01-02 10:00", 950),
            ("s", "totalenergy", 0, 2, "Etot", "2024-01-03 00:00", 2100)]
    return tag_messages(records(spark, rows))


def test_energy_leak(spark):
    got = {r["day"].strftime("%m-%d"): r["value"] for r in rollups.energy_leak(leak_case(spark)).collect()}
    assert got == {"01-01": -900, "01-02": 50, "01-03": 2100}


def test_energy_balance(spark):
    got = {r["day"].strftime("%m-%d"): r["value"] for r in meters.energy_balance(leak_case(spark)).collect()}
    assert got == {"01-01": 100, "01-02": 150}


def test_energy_balance_is_100_on_derived_events(spark):
    """Readings derived from the events table credit each day's device use
    plus 100 to a meter stamped at the next midnight, so every balance is
    exactly 100."""
    from sample_tables import tables
    from meterflow.operators.encode import encode_messages
    from meterflow.operators.events import events_to_readings
    from meterflow.sources.tables import events
    msgs = encode_messages(events_to_readings(events(spark, tables("sf0.01"))))
    values = [r["value"] for r in meters.energy_balance(tag_messages(msgs)).collect()]
    assert values and all(v == 100 for v in values)
