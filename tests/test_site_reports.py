"""Statements, occupancy, repaired hours, profile groups, late water, moved
topics and the status board. All rows are made up for the tests."""

from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from sample_tables import tables
from streamcheck import rows, split_by_offset
from meterflow.operators import decode, late_water, lateness, occupancy, profiles, repair, repartition, rollups, statements, store
from meterflow.plans import queries
from meterflow.sources.tables import consumer_offsets, messages
from meterflow.streaming.board import current_values, start_board
from meterflow.streaming.sources import file_stream

START = datetime(2025, 1, 1)


def readings(spark, table):
    """table: (site, topic, name, minutes after the start, value)"""
    return spark.createDataFrame(
        [(s, t, n, START + timedelta(minutes=m), float(v), 0, i) for i, (s, t, n, m, v) in enumerate(table)],
        "site string, topic string, name string, ts timestamp, value double, partition int, seq long")


def test_statement_bridges_months_and_restarts(spark):
    points = [("a", "Etot", datetime(2025, 1, 22), 100.0), ("a", "Etot", datetime(2025, 1, 30), 140.0), ("a", "Etot", datetime(2025, 3, 3), 172.0),
              ("a", "Etot", datetime(2025, 3, 4), 5.0), ("a", "Etot", datetime(2025, 4, 1), 6.0), ("a", "Wtot", datetime(2025, 1, 1), 9.0)]
    got = {r["month"].month: tuple(r)[3:] for r in statements.monthly_statement(
        spark.createDataFrame(points, "site string, name string, ts timestamp, value double")).collect()}
    assert got == {1: (42.0, 10.0, 0), 2: (28.0, 28.0, 0), 3: (2.0 + 5.0 + 1.0, 31.0, 1)}


def test_unoccupied_energy_matches_comparing_every_movement(spark):
    rng = np.random.default_rng(3)
    moves = [(s, "motion", "m", int(m), 0) for s in "ab" for m in rng.integers(0, 4000, 25)]
    energy = [(s, t, "x", int(m), 1) for s in "abc" for t in ("electrical", "hvac") for m in rng.integers(0, 4000, 150)]
    edges = [("d", "motion", "m", 600, 1), *[("d", "hvac", "x", m, 2) for m in (539, 540, 660, 661)]]
    want = defaultdict(lambda: [0.0, 0.0])
    for s, t, _, m, v in energy + edges:
        times = [x[3] for x in moves + edges if x[0] == s and x[1] == "motion"]
        if times and t != "motion":
            want[s, m // 1440][0] += v
            want[s, m // 1440][1] += v * all(abs(m - x) > 60 for x in times)
    got = occupancy.unoccupied_energy(readings(spark, moves + energy + edges + moves[:5])).collect()
    assert {(r["site"], (r["day"] - START).days): [r["energy"], r["unoccupied"]] for r in got} == dict(want)
    assert want["d", 0] == [8.0, 4.0]


def test_repaired_hours_estimate_what_is_missing(spark):
    table = [("a", "electrical", "MiAC1", 60 * h + q, h % 24) for h in range(48) if h not in (5, 30) for q in (0, 15, 30, 45)]
    table += [("a", "electrical", "MiAC1", 0, 0), ("a", "electrical", "MiAC1", 30 * 60, 1e6)]  # a repeat and an outlier
    table += [("a", "electrical", "MiAC1", 60 * (47 + 49), 3), ("a", "thermo", "TH1", 0, 20), ("b", "water", "any", 0, 2), ("b", "water", "any", 60 * 48, 4)]
    readings(spark, table).write.parquet(path := f"{spark.conf.get('spark.checkpoint.dir')}/repaired-in")
    hours = repair.hourly_readings(spark.read.parquet(path))
    got = {(r["site"], int((r["hour"] - START).total_seconds()) // 3600): (r["value"], r["estimated"]) for r in repair.repaired_hours(hours).collect()}
    a = {h: v for (s, h), v in got.items() if s == "a"}
    assert sorted(a) == [*range(48), 96]  # a silence of 49 hours stays empty
    assert a[0] == (0.0, False) and a[4] == (16.0, False) and a[5] == (20.0, True) and a[30] == (24.0, True) and a[96] == (0.0, True)
    b = {h: v for (s, h), v in got.items() if s == "b"}
    assert len(b) == 49 and b[0] == (2.0, False) and b[1] == (3.0, True) and b[24] == (3.0, True)


def _groups(spark, shapes):
    path = f"{spark.conf.get('spark.checkpoint.dir')}/profiles-{len(shapes)}"
    spark.createDataFrame([(s, [float(x) for x in p]) for s, p in shapes.items()], "site string, profile array<double>").write.parquet(path)
    return {r["site"]: (r["profile_group"], r["distance"]) for r in profiles.profile_groups(spark.read.parquet(path)).collect()}


def test_no_site_is_nearer_to_another_group(spark):
    rng = np.random.default_rng(8)
    shapes = {f"s{i}": rng.dirichlet(np.ones(24)) for i in range(60)}
    got = _groups(spark, shapes)
    members = defaultdict(list)
    for site, (group, _) in got.items():
        members[group].append(shapes[site])
    centres = {g: np.mean(m, axis=0) for g, m in members.items()}
    assert sorted(centres) == [1, 2, 3, 4]
    for site, (group, distance) in got.items():
        to = {g: np.linalg.norm(shapes[site] - c) for g, c in centres.items()}
        assert distance == pytest.approx(to[group]) and to[group] <= min(to.values()) + 1e-6


def test_few_different_profiles_are_groups_of_their_own(spark):
    flat, peak = np.ones(24) / 24, np.eye(24)[8]
    got = _groups(spark, {"a": flat, "b": flat, "c": peak, "d": peak, "e": flat})
    assert {g for g, _ in got.values()} == {1, 2} and len({got[s][0] for s in "abe"}) == 1 and max(d for _, d in got.values()) < 1e-9


def test_profiles_are_shares_of_the_day(spark):
    table = [("a", "hvac", "x", 0, 1), ("a", "electrical", "y", 1440 * 3 + 61, 3), ("b", "hvac", "x", 0, 0), ("c", "thermo", "x", 0, 5)]
    got = profiles.load_profiles(readings(spark, table)).collect()
    assert [(r["site"], r["profile"]) for r in got] == [("a", [0.25, 0.75] + [0.0] * 22)]


def test_late_water_is_corrected_once(spark, scratch):
    day = 1440
    table = [("a", "water", "W1", 0, 1), ("a", "water", "W1", 9 * day, 1), ("a", "water", "x", 5, 2), ("a", "water", "W1", 5, 2), ("a", "water", "W1", 3 * day, 7)]
    totals = rollups.daily_totals(lateness.tag_lateness(readings(spark, table)))
    store.write_versioned(late_water.water_points(rollups.daily_water(totals)), f"{scratch}/store", 1)
    seen = []
    for run in range(2):
        got = {(r["day"] - START).days: tuple(r)[2:] for r in late_water.correct_store(totals, f"{scratch}/store", f"{scratch}/{run}").collect()}
        assert got == {0: (2, 1.0, 4.0, 5.0), 3: (1, None, 7.0, 7.0)}
        seen.append({(r["ts"] - START).days: r["value"] for r in store.read_store(spark, f"{scratch}/store").collect()})
    assert seen == [{0: 5.0, 3: 7.0, 9: 1.0}] * 2


@pytest.mark.parametrize("block", [1 << 20, 50])
def test_moved_topics_keep_each_sites_order(spark, scratch, block):
    old = queries.topic_scan(spark, tables("odd"))
    repartition.repartition_topics(old, 5, block).write.parquet(f"{scratch}/moved")
    moved = spark.read.parquet(f"{scratch}/moved")
    new, sizes, sites = defaultdict(list), defaultdict(int), defaultdict(list)
    for r in moved.collect():
        new[r["topic"], r["partition"]].append(r["offset"])
        sizes[r["topic"], r["key"] or b"default"] += 1
        sites[r["topic"], r["key"] or b"default"].append((r["old_offset"], r["old_partition"], r["partition"], r["offset"]))
    assert sum(sizes.values()) == old.count()
    for (topic, part), offsets in new.items():
        of_topic = [n for (t, _), n in sizes.items() if t == topic]
        assert sorted(offsets) == list(range(len(offsets))) and 0 <= part < 5 and len(offsets) <= sum(of_topic) / 5 + max(of_topic)
    for rows_ in sites.values():
        rows_.sort()
        assert len({r[2] for r in rows_}) == 1 and [r[3] for r in rows_] == sorted(r[3] for r in rows_)
    tagged = lambda m: rows(lateness.tag_messages(m).rows.drop("partition", "seq"))
    assert tagged(moved.select("key", "value", "topic", "partition", "offset")) == tagged(messages(spark, tables("odd")))

    commits = consumer_offsets(spark, tables("odd"))
    latest = {}
    for c in sorted(commits.collect(), key=lambda c: (c["committed_at"], c["committed_offset"])):
        latest[c["group_id"], c["topic"], c["partition"]] = c["committed_offset"]
    groups = {g for g, _, _ in latest}
    want = {(g, t, p): len(new.get((t, p), [])) for g in groups for t in {t for t, _ in new} for p in range(5)}
    for (topic, _), rows_ in sites.items():
        for offset, partition, part, moved_to in rows_:
            for g in groups:
                if offset >= latest.get((g, topic, partition), -1):
                    want[g, topic, part] = min(want[g, topic, part], moved_to)
    assert {tuple(r)[:3]: r[3] for r in repartition.moved_resume_points(moved, commits, 5, block).collect()} == want


def test_board_is_the_same_for_any_split_and_restart(spark, scratch):
    source = f"{tables('odd')}/sensor_messages.parquet"
    paths = split_by_offset(source, f"{scratch}/in", 3)
    stream = lambda: start_board(file_stream(spark, f"{scratch}/in", max_files_per_trigger=1), f"{scratch}/board", f"{scratch}/checkpoint")
    want = {}

    def expect(table):
        for r in sorted(decode.readings(table).collect(), key=lambda r: (r["ts"], r["seq"], r["partition"])):
            want[r["site"], r["topic"], r["name"]] = (r["ts"], r["value"], r["partition"], r["seq"])

    stream().awaitTermination()
    expect(spark.read.parquet(*paths))
    board = lambda: {tuple(r)[:3]: tuple(r)[3:] for r in current_values(spark, f"{scratch}/board").collect()}
    assert board() == want
    # The oldest records again, as a later file: nothing changes.
    spark.read.parquet(paths[0]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    stream().awaitTermination()
    assert board() == want
