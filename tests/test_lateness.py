"""Lateness classes by arrival order, measured from the window's end."""

import random
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from builders import records
from meterflow.operators import rollups, store
from meterflow.operators.decode import readings
from meterflow.operators.lateness import arrival_scan, tag_lateness, tag_messages

# One site's water topic in January 2024 (made-up readings).
BOUNDARY = [
    (1, "2024-01-01 10:00", 1, "on_time"),
    (2, "2024-01-01 09:00", 2, "on_time"),
    (3, "2024-01-02 00:00", 4, "on_time"),
    (4, "2024-01-01 23:59", 8, "late_ok"),
    (5, "2024-01-04 23:59", 16, "on_time"),
    (6, "2024-01-01 00:00", 32, "late_ok"),
    (7, "2024-01-05 00:00", 64, "on_time"),
    (8, "2024-01-01 23:59", 128, "too_late"),
    (9, "2024-01-01 05:00", 256, "too_late"),
]


def boundary_messages(spark):
    return records(spark, [("s", "water", 0, seq, "W1", ts, v) for seq, ts, v, _ in BOUNDARY])


def test_boundary_classes(spark):
    t = tag_messages(boundary_messages(spark))
    got = {r["seq"]: r["lateness"] for r in t.rows.collect()}
    assert got == {seq: cls for seq, _, _, cls in BOUNDARY}


def test_boundary_sums_and_waterlate(spark):
    t = tag_messages(boundary_messages(spark))
    water = {r["day"].strftime("%m-%d"): r["value"] for r in rollups.daily_water(t).collect()}
    assert water["01-01"] == 43
    late = store.waterlate_points(t).collect()
    assert [(r["day"].strftime("%m-%d"), r["value"]) for r in late] == [("01-01", 256)]
    revisions = [(r["seq"], r["value"]) for r in store.late_revisions(t).orderBy("seq").collect()]
    assert revisions == [(4, 11), (6, 43)]


def test_no_allowance_keeps_first_sum(spark):
    t = tag_messages(boundary_messages(spark), allowance=0)
    water = {r["day"].strftime("%m-%d"): r["value"] for r in rollups.daily_water(t).collect()}
    assert water["01-01"] == 3
    assert {r["lateness"] for r in t.rows.collect()} == {"on_time", "too_late"}


def test_sites_and_topics_do_not_affect_each_other(spark):
    rows = [("a", "water", 0, 1, "W1", "2024-01-10 00:00", 1), ("a", "water", 0, 2, "W1", "2024-01-01 00:00", 1),
            ("b", "water", 1, 3, "W1", "2024-01-01 00:00", 1), ("a", "motion", 0, 4, "Mov1", "2024-01-01 00:00", 1)]
    got = {(r["site"], r["topic"], r["seq"]): r["lateness"] for r in tag_messages(records(spark, rows)).rows.collect()}
    assert got == {("a", "water", 1): "on_time", ("a", "water", 2): "too_late",
                   ("b", "water", 3): "on_time", ("a", "motion", 4): "on_time"}


def brute_force(df: pd.DataFrame) -> dict:
    out = {}
    for _, g in df.sort_values(["seq", "partition"]).groupby(["site", "topic"]):
        hw, prev = None, None
        for r in g.itertuples():
            out[(r.topic, r.partition, r.seq)] = (hw, prev)
            hw = r.ts if hw is None else max(hw, r.ts)
            prev = r.value
    return out


def test_block_scan_equals_brute_force(spark):
    rnd = random.Random(7)
    start = datetime(2024, 1, 1)
    rows = []
    offsets = iter(rnd.sample(range(5000), 470))
    for site, n in [("hot", 400), ("cold", 40), ("default", 30)]:
        for i in range(n):
            topic = rnd.choice(["water", "totalenergy"])
            part = rnd.randrange(3) if site == "default" else 0
            ts = start + timedelta(minutes=rnd.randrange(0, 60 * 24 * 10))
            rows.append((site, topic, part, next(offsets), "W1", ts.strftime("%Y-%m-%d %H:%M"),
                         rnd.randrange(0, 100)))
    # one reading re-sent under a new offset, and one record delivered twice
    rows.append(rows[0][:3] + (rows[0][3] + 7000,) + rows[0][4:])
    rows.append(rows[1])
    msgs = records(spark, rows)
    r = readings(msgs)
    want = brute_force(r.toPandas())
    for block in (1, 16, 1 << 20):
        got = {(x["topic"], x["partition"], x["seq"]): (x["hw"], x["prev_value"])
               for x in arrival_scan(r, block_size=block).rows.collect()}
        assert got == want, block
        tagged = {(x["topic"], x["partition"], x["seq"]) for x in tag_messages(msgs, block_size=block).rows.collect()}
        assert tagged == set(want)


def test_classes_partition_the_readings(spark):
    from sample_tables import tables
    from meterflow.sources.tables import messages
    t = tag_messages(messages(spark, tables("odd")))
    total = readings(messages(spark, tables("odd"))).count()
    by_class = t.rows.groupBy("lateness").count().collect()
    assert sum(r["count"] for r in by_class) == total
    assert {r["lateness"] for r in by_class} <= {"on_time", "late_ok", "too_late"}


def test_carry_continues_a_scan(spark):
    rows = [("s", "water", 0, i, "W1", f"2024-01-{d:02d} 00:00", i) for i, d in enumerate([1, 9, 2, 3, 8, 1])]
    r = readings(records(spark, rows))
    whole = {x["seq"]: (x["hw"], x["lateness"]) for x in tag_lateness(r).rows.collect()}
    first = tag_lateness(r.where(F.col("seq") < 3))
    carry = first.horizons.select("site", "topic", F.col("horizon").alias("hw"), "last_value")
    second = tag_lateness(r.where(F.col("seq") >= 3), carry=carry)
    parts = {x["seq"]: (x["hw"], x["lateness"]) for x in first.rows.union(second.rows).collect()}
    assert parts == whole


def test_revisions_do_not_depend_on_block_size(spark):
    from sample_tables import tables
    from meterflow.sources.tables import messages
    t = tag_messages(messages(spark, tables("odd")), ["water"])
    whole = sorted(map(tuple, store.late_revisions(t).collect()))
    for block in (1, 7, 64):
        assert sorted(map(tuple, store.late_revisions(t, block_size=block).collect())) == whole
