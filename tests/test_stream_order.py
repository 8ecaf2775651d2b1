"""Streams whose files arrive in reverse offset order, with records sent again,
and tables that are a folder of part files."""

import glob
import os

import pyarrow.parquet as pq

from builders import records
from meterflow.functions.exact import exact_sum
from meterflow.operators import store
from meterflow.plans import queries
from meterflow.sources.tables import catalog
from meterflow.streaming import jobs
from meterflow.streaming.engine import SeriesStream
from meterflow.streaming.sources import file_stream
from sample_tables import tables
from streamcheck import rows, split_by_offset

BASE = tables("sf0.001")


def test_reverse_order_with_repeats_loses_nothing(spark, scratch):
    parts = split_by_offset(f"{BASE}/sensor_messages.parquet", f"{scratch}/src", 3)
    for age, path in enumerate(reversed(parts)):
        os.utime(path, (1_700_000_000 + age, 1_700_000_000 + age))
    again = f"{scratch}/src/part-again.parquet"
    pq.write_table(pq.read_table(parts[0]), again)
    os.utime(again, (1_700_000_100, 1_700_000_100))
    engine = SeriesStream(f"{scratch}/tables", catalog(spark, BASE), outputs=frozenset({"rejects", "tagged", "store", "published"}))
    engine.start(file_stream(spark, f"{scratch}/src", max_files_per_trigger=1), f"{scratch}/checkpoint").awaitTermination()
    assert rows(engine.readings(spark)) == rows(queries.decode_messages(spark, BASE))
    assert rows(engine.published(spark)) == rows(queries.encode_messages(spark, BASE))
    raw = engine.store(spark).where("layer = 'raw'")
    assert rows(raw, ["site", "name", "ts", "value"]) == rows(queries.raw_archive(spark, BASE), ["site", "name", "ts", "value"])


def test_folder_table_equals_single_file(spark, scratch):
    os.makedirs(f"{scratch}/base")
    split_by_offset(f"{BASE}/sensor_messages.parquet", f"{scratch}/base/sensor_messages.parquet", 3)
    pq.write_table(pq.read_table(f"{BASE}/series_catalog.parquet"), f"{scratch}/base/series_catalog.parquet")
    assert len(glob.glob(f"{scratch}/base/sensor_messages.parquet/*")) == 3
    want = rows(queries.decode_messages(spark, BASE))
    assert rows(jobs.stream_ingest(spark, f"{scratch}/base")) == want == rows(jobs.stream_ingest(spark, BASE))


def test_very_large_reading_does_not_stop_a_sum(spark):
    got = spark.createDataFrame([(1e31,), (2.5,)], "value double").agg(exact_sum("value").alias("s")).first()["s"]
    assert abs(got - 1e31) < 1e17


def test_other_thermometer_is_not_archived_under_the_only_series(spark):
    from meterflow.operators import decode

    series = catalog(spark, BASE).where("not (layer = 'raw' and name = 'TH2')")
    readings = decode.decoded_readings(records(spark, [
        ("s", "thermo", 0, 0, "TH1", "2025-02-03 00:00", 20), ("s", "thermo", 0, 1, "TH2", "2025-02-03 00:30", 21)]))
    assert [(r["name"], r["value"]) for r in store.raw_archive(readings, series).select("name", "value").collect()] == [("TH1", 20.0)]
