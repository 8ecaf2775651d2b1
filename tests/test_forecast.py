"""Forecasts and meter checks on hand-computed days. All readings are made up
for the tests."""

from builders import records
from meterflow.operators import forecast, meters, reports
from meterflow.operators.lateness import tag_messages


def water(spark, values):
    """Forecasts from one water reading a day; ``values`` by day of January."""
    rows = [("s", "water", 0, day, "W1", f"2024-01-{day:02d} 10:00", v) for day, v in values.items()]
    tagged = tag_messages(records(spark, rows))
    use = forecast.daily_use(reports.site_daily_report(tagged), tagged.horizons)
    return {r["day"].day: r for r in forecast.consumption_forecast(use).collect()}


def test_a_missing_day_does_not_move_the_weekday(spark):
    got = water(spark, {1: 10, 2: 10, 3: 40, 4: 10, 5: 10, 7: 10, 8: 10, 9: 10, 10: 40, 11: 10})
    # Mean of days 3 to 9 is 15; a week before, day 3 had 4 times the mean of days 1 and 2.
    assert (got[10]["forecast"], got[10]["actual"], got[10]["basis_days"]) == (60, 40, 6)


def test_an_open_day_is_forecast_and_not_learned_from(spark):
    got = water(spark, {1: 10, 2: 20, 3: 900})
    assert sorted(got) == [2, 3]
    assert (got[3]["forecast"], got[3]["actual"]) == (15, None)


def test_a_meter_may_start_high(spark):
    rows = [("s", "electrical", 0, day, "MiAC1", f"2024-01-{day:02d} 10:00", 100) for day in range(1, 6)]
    rows += [("s", "totalenergy", 0, day, "Etot", f"2024-01-{day:02d} 00:00", 70000 + 110 * day) for day in range(2, 7)]
    tagged = meters.without_first_readings(tag_messages(records(spark, rows)))
    balances = meters.energy_balance(tagged).drop("is_closed")
    assert {r["day"].day: r["value"] for r in balances.collect()} == {2: 10, 3: 10, 4: 10, 5: 10}
    assert not [r for r in forecast.meter_anomalies(balances).collect() if r["is_anomaly"]]
