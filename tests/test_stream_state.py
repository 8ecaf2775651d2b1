"""The continuous job's state: what batches keep, add and need."""

import pytest
from pyspark.errors import AnalysisException

from builders import records
from meterflow.operators import catalog as cat
from meterflow.plans.series_job import building_series_job
from meterflow.sources import tables as readers
from meterflow.streaming.engine import SeriesStream
from sample_tables import tables
from streamcheck import rows


def batches(spark):
    """Three days of made-up records in small batches: late water, a silent day
    and a number too long for decimals among them."""
    day = lambda d, h=0: f"2025-01-{d:02d} {h:02d}:00"
    return [records(spark, part) for part in (
        [("a", "water", 0, 0, "W1", day(1), 1), ("a", "electrical", 0, 0, "MiAC1", day(1), 0.1), ("a", "totalenergy", 0, 0, "Etot", day(1), 50)],
        [("a", "water", 0, 1, "W1", day(2), 2), ("a", "electrical", 0, 1, "MiAC1", day(1, 5), 0.2), ("b", "water", 0, 2, "W1", day(1), "7" * 40)],
        [("a", "water", 0, 1, "W1", day(2), 2), ("a", "water", 0, 3, "W1", day(1, 9), 4), ("a", "water", 0, 4, b"junk")],
        [("a", "hvac", 0, 0, "HVAC1", day(3), 3), ("a", "electrical", 0, 2, "MiAC1", day(3), 0.5), ("a", "totalenergy", 0, 1, "Etot", day(3), 60)],
        [("a", "water", 0, 5, "W1", day(9), 8), ("a", "water", 0, 6, "W1", day(2), 16), ("b", "water", 0, 7, "W1", day(2), 1)])]


def test_many_small_batches_equal_one_job(spark, scratch):
    series = readers.catalog(spark, tables("sf0.001"))
    engine, seen = SeriesStream(f"{scratch}/tables", series, closed_only=False), None
    for number, batch in enumerate(batches(spark)):
        engine.process(batch, number)
        seen = batch if seen is None else seen.unionByName(batch)
    assert rows(engine.store(spark)) == rows(building_series_job(seen, series))
    # A revision is the whole day's sum so far: 1 from an earlier batch and 4.
    assert [r["value"] for r in engine.revisions(spark).collect()] == [5.0]
    lags = {(r["batch_id"], r["site"]): r["lag_minutes"] for r in engine.lags(spark).collect()}
    assert (lags[0, "a"], lags[1, "a"], lags[4, "a"], lags[4, "b"]) == (0, 1440, 6 * 1440, 0)
    engine.process(batches(spark)[4], 4)  # a retried batch is recorded once
    assert engine.lags(spark).count() == len(lags)
    assert {r["site"] for r in engine.latest_lags(spark).collect()} == {"a", "b"}


def test_batch_without_its_predecessors_state_fails(spark, scratch):
    engine = SeriesStream(f"{scratch}/tables", cat.routing(readers.catalog(spark, tables("sf0.001"))))
    with pytest.raises(AnalysisException):
        engine.process(batches(spark)[0], 5)
