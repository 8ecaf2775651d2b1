"""Resume points and pending counts do not depend on the offset blocks used
to count them."""

from sample_tables import tables
from meterflow.operators.offsets import resume_points
from meterflow.sources.tables import consumer_offsets, messages


def test_pending_counts_are_block_independent(spark):
    base = tables("odd")
    m, c = messages(spark, base), consumer_offsets(spark, base)
    want = sorted(map(tuple, resume_points(c, m).collect()))
    for block in (1, 5, 128):
        assert sorted(map(tuple, resume_points(c, m, block=block).collect())) == want


def test_pending_is_a_brute_force_count(spark):
    base = tables("sf0.001")
    m, c = messages(spark, base), consumer_offsets(spark, base)
    recs = m.select("topic", "partition", "offset").distinct().toPandas()
    for r in resume_points(c, m, block=3).collect():
        part = recs[(recs.topic == r["topic"]) & (recs.partition == r["partition"])]
        expected = len(part) if r["committed_offset"] is None else int((part.offset >= r["committed_offset"]).sum())
        assert r["pending"] == expected
        assert r["end_offset"] == part.offset.max() + 1
