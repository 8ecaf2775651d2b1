"""The message grammar: what decodes, why the rest is rejected, and that
decoding inverts encoding."""

import pytest
from pyspark.sql import functions as F

from builders import records
from sample_tables import tables
from meterflow.operators import decode
from meterflow.operators.encode import encode_messages
from meterflow.sources.tables import messages

# Made-up readings of a heat pump, by what decoding should say (None: accepted).
BY_REASON = {
    None: ["('PUMP7', '2031-11-05 06:15', 42)", "('PUMP7', '2031-11-05 06:15', -0.125)", "<< ('PUMP7', '2031-11-05 06:15', 7.0) >>\n"],
    "no_match": ["", "PUMP7 42", "('PUMP7', '2031-11-05 06:15', 4e2)", "('PUMP 7', '2031-11-05 06:15', 42)", "('PUMP7','2031-11-05 06:15',42)"],
    "bad_number": ["('PUMP7', '2031-11-05 06:15', 4..2)", "('PUMP7', '2031-11-05 06:15', --)"],
    "bad_time": ["('PUMP7', '2031-11-31 06:15', 42)", "('PUMP7', '2031-11-05 06:61', 42)", "('PUMP7', '2031-11-5 6:15', 42)"],
}
CASES = [(text.encode(), reason) for reason, texts in BY_REASON.items() for text in texts]
CASES += [(b"\xc3\x28 ('PUMP7', '2031-11-05 06:15', 42)", "bad_utf8"), (None, "null_value")]


def case_frame(spark):
    return records(spark, [("s", "water", 0, i, raw) for i, (raw, _) in enumerate(CASES)])


def test_reasons(spark):
    m = case_frame(spark)
    good = {r["seq"] for r in decode.readings(m).collect()}
    bad = {r["offset"]: r["reason"] for r in decode.rejects(m).collect()}
    for i, (raw, reason) in enumerate(CASES):
        if reason is None:
            assert i in good and i not in bad, raw
        else:
            assert bad.get(i) == reason and i not in good, raw


def test_first_match_decides(spark):
    m = records(spark, [("s", "water", 0, 0, b"('W1', '2023-02-30 10:00', 1) ('W1', '2023-01-01 10:00', 2)")])
    assert [r["reason"] for r in decode.rejects(m).collect()] == ["bad_time"]


def test_names_keep_case_and_site_defaults(spark):
    m = records(spark, [(None, "electrical", 0, 0, "miac1", "2023-01-01 10:00", 5)])
    r = decode.readings(m).collect()[0]
    assert (r["site"], r["topic"], r["name"], r["value"]) == ("default", "electrical", "miac1", 5.0)


def test_strict_mode_fails_on_first_reject(spark):
    with pytest.raises(Exception, match="undecodable"):
        decode.readings(case_frame(spark), strict=True).collect()


def test_every_record_lands_once(spark):
    m = messages(spark, tables("odd"))
    good = decode.readings(m).select("topic", "partition", F.col("seq").alias("offset"))
    good = good.select(F.concat(F.lit("sensors."), "topic").alias("topic"), "partition", "offset")
    bad = decode.rejects(m).select("topic", "partition", "offset")
    both = good.unionByName(bad)
    assert both.count() == both.distinct().count() == m.select("topic", "partition", "offset").distinct().count()


def test_encoding_round_trip(spark):
    r = decode.readings(messages(spark, tables("odd")))
    back = decode.readings(encode_messages(r))
    cols = decode.READING_COLUMNS
    assert back.select(*cols).exceptAll(r.select(*cols)).count() == 0
    assert r.select(*cols).exceptAll(back.select(*cols)).count() == 0


def test_number_text(spark):
    df = spark.createDataFrame([(57.0,), (0.0001,), (-3.25,), (12345678.0,), (-0.0,)], "v double")
    from meterflow.functions.wire import number_text
    assert [r[0] for r in df.select(number_text(F.col("v"))).collect()] == ["57", "0.0001", "-3.25", "12345678", "0"]
