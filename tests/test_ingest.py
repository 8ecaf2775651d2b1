"""Batch ingest writes every record to exactly one of its two tables."""

from sample_tables import tables
from meterflow.plans.ingest import run_ingest
from meterflow.sources.tables import messages


def test_ingest_splits_records(spark, scratch):
    m = messages(spark, tables("odd"))
    counts = {r["outcome"]: r["n"] for r in run_ingest(m, f"{scratch}/readings", f"{scratch}/quarantine").collect()}
    good = spark.read.parquet(f"{scratch}/readings").count()
    bad = spark.read.parquet(f"{scratch}/quarantine").count()
    assert counts.pop("ok") == good
    assert sum(counts.values()) == bad
    assert good + bad == m.select("topic", "partition", "offset").distinct().count()
