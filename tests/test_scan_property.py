"""Property: the block prefix scan equals a sequential scan for any input
and block size."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterflow.operators.lateness import arrival_scan
from meterflow.sources.tables import READINGS_SCHEMA

T0 = datetime(2024, 1, 1)

readings = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(["water", "motion"]), st.integers(0, 2),
              st.integers(0, 60 * 24 * 6), st.integers(-5, 5)),
    min_size=1, max_size=40)


def sequential(rows):
    out, state = {}, {}
    for site, topic, part, seq, ts, value in sorted(rows, key=lambda r: (r[0], r[1], r[3], r[2])):
        hw, prev = state.get((site, topic), (None, None))
        out[(site, topic, part, seq)] = (hw, prev)
        state[(site, topic)] = (ts if hw is None else max(hw, ts), value)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=readings, block=st.sampled_from([1, 2, 3, 1 << 20]))
def test_block_scan_is_sequential(spark, rows, block):
    data, seen = [], set()
    for i, (site, topic, part, minute, value) in enumerate(rows):
        key = (topic, part, i)
        if key in seen:
            continue
        seen.add(key)
        data.append((site, topic, "X", T0 + timedelta(minutes=minute), float(value), part, i))
    df = spark.createDataFrame(data, READINGS_SCHEMA)
    got = {(r["site"], r["topic"], r["partition"], r["seq"]): (r["hw"], r["prev_value"])
           for r in arrival_scan(df, block_size=block).rows.collect()}
    want = sequential([(d[0], d[1], d[5], d[6], d[3], d[4]) for d in data])
    assert got == want
