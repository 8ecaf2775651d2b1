"""Jobs that store something return what they stored, every time the same."""

import os

import pytest

from sample_tables import tables
from meterflow.operators import decode
from meterflow.plans import queries
from meterflow.session import checkpoint_root
from meterflow.sources.tables import messages


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("job, partitions", [
    ("ingest_validate_job", "readings/topic="), ("encode_messages", "topic=sensors."), ("raw_archive", "layer=raw/day="),
    ("building_series_job", "store/layer="), ("series_upsert", "layer="), ("capture_replay_job", "daily/")])
def test_running_again_stores_the_same(spark, job, partitions):
    first, again = (getattr(queries, job)(spark, tables("odd")) for _ in range(2))
    assert rows(first) == rows(again)
    if job != "series_upsert":  # which adds stored points to those it writes
        assert first.inputFiles() and all(partitions in f for f in first.inputFiles())
    assert set(first.inputFiles()).isdisjoint(again.inputFiles()) or job == "series_upsert"


def test_ingest_keeps_rejects_and_their_counts(spark):
    queries.ingest_validate_job(spark, tables("odd"))
    root = f"{checkpoint_root(spark)}/meterflow/ingest"
    run = max((os.path.join(root, name) for name in os.listdir(root)), key=os.path.getmtime)
    rejects = decode.rejects(messages(spark, tables("odd")))
    assert rows(spark.read.parquet(f"{run}/quarantine").select(*decode.REJECT_COLUMNS)) == rows(rejects)
    counts = dict(map(tuple, spark.read.parquet(f"{run}/outcomes").where("outcome != 'ok'").collect()))
    assert counts == dict(map(tuple, rejects.groupBy("reason").count().collect()))
