"""Built-in watermarks equal the daily sums for readings in time order."""

import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from builders import records
from meterflow.operators import rollups
from meterflow.operators.decode import decode_all, good_rows
from meterflow.operators.lateness import tag_messages
from meterflow.sources.tables import MESSAGES_SCHEMA
from meterflow.streaming.windows import watermarked_daily_sums, watermarked_leaks


def replay(spark, scratch, msgs, parts, query):
    """The rows that ``query`` emits when ``msgs`` arrive in ``parts`` files."""
    src = f"{scratch}/src"
    os.makedirs(src)
    pdf = msgs.toPandas()
    step = -(-len(pdf) // parts)
    for k in range(parts):
        part = pdf.iloc[k * step:(k + 1) * step]
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False), f"{src}/part-{k}.parquet")
        os.utime(f"{src}/part-{k}.parquet", (1_700_000_000 + k, 1_700_000_000 + k))
    stream = spark.readStream.schema(MESSAGES_SCHEMA).option("maxFilesPerTrigger", "1").parquet(src)
    out = f"{scratch}/out"
    q = (query(good_rows(decode_all(stream))).writeStream.outputMode("append").format("parquet").option("path", out)
         .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    return sorted((r["day"], r["value"]) for r in spark.read.parquet(out).collect())


def test_ordered_stream_matches_batch(spark, scratch):
    # Made-up readings of one site, every 6 hours for 5 days, in time order.
    start = datetime(2024, 1, 1)
    rows = [("s", "electrical", 0, i, "MiAC1", (start + timedelta(hours=6 * i)).strftime("%Y-%m-%d %H:%M"), 1.5 + i)
            for i in range(20)]
    msgs = records(spark, rows)
    got = replay(spark, scratch, msgs, 4, watermarked_daily_sums)
    batch = rollups.daily_sum(tag_messages(msgs)).where(F.col("is_closed"))
    want = sorted((r["day"], r["value"]) for r in batch.collect())
    assert got == want and len(want) == 4


def test_chained_windows_match_batch_leaks(spark, scratch):
    # Made-up readings of three topics in time order.
    start = datetime(2024, 1, 1)
    at = lambda i: (start + timedelta(hours=8 * i)).strftime("%Y-%m-%d %H:%M")
    rows = [(("s", kind, 0, i, name, at(i), round(value * (i + 1), 1))) for i in range(16)
            for kind, name, value in (("totalenergy", "Etot", 100), ("electrical", "MiAC1", 0.1), ("hvac", "HVAC9", 0.2))]
    msgs = records(spark, rows)
    got = replay(spark, scratch, msgs, 4, watermarked_leaks)
    batch = rollups.energy_leak(tag_messages(msgs)).where(F.col("is_closed"))
    want = sorted((r["day"], r["value"]) for r in batch.collect())
    # The second window waits until the watermark has passed the first one's result.
    assert got == want[:len(got)] and len(want) - 1 <= len(got) and len(want) == 5
