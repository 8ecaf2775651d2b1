"""Captured water streams: text files, one message per line, line order is
arrival order. Each file is replayed as its own stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions import wire
from meterflow.functions.exact import exact_sum
from meterflow.functions.timecols import floor_time
from meterflow.operators.lateness import LATE_OK, ON_TIME, TOO_LATE, tag_lateness

CAPTURE_SITE_PATTERN = r"captures/([^/]+)/"


def _parsed(lines: DataFrame) -> DataFrame:
    p = wire.with_parsed(lines, "line")
    blank = F.col("line").isNull() | F.col("line").rlike(r"^\s*$")
    return p.select("*", F.regexp_extract("file", CAPTURE_SITE_PATTERN, 1).alias("site"),
                    F.when(blank, F.lit("blank")).otherwise(F.col("problem")).alias("reason"))


def capture_decode(lines: DataFrame) -> DataFrame:
    """Lines that decode, as water readings in line order (seq = line_no)."""
    return wire.rows_where(_parsed(lines), F.col("reason").isNull(), [
        "file", "site", F.lit("water").alias("topic"), "name", "ts", "value", F.col("line_no").alias("seq")])


def capture_rejects(lines: DataFrame) -> DataFrame:
    """Lines that do not decode, with the reason (blank, no_match, bad_time, bad_number)."""
    return wire.rows_where(_parsed(lines), F.col("reason").isNotNull(), ["file", "line_no", "line", "reason"])


def capture_reject_counts(lines: DataFrame) -> DataFrame:
    """Rejected lines per file."""
    return capture_rejects(lines).groupBy("file").agg(F.count("*").alias("rejected"))


def capture_tagged(lines: DataFrame, window="1 day", allowance="3 days"):
    """Decoded lines tagged for lateness, each file one stream in line order."""
    d = capture_decode(lines)
    as_stream = d.select(F.col("file").alias("site"), "topic", "name", "ts", "value",
                         F.lit(0).alias("partition"), "seq", F.col("site").alias("capture_site"))
    t = tag_lateness(as_stream, window, allowance, dedupe=False)
    return t.rows.withColumnRenamed("site", "file").withColumnRenamed("capture_site", "site")


def capture_lateness_counts(lines: DataFrame) -> DataFrame:
    """Decoded lines per file and lateness class."""
    return capture_tagged(lines).groupBy("file", "lateness").agg(F.count("*").alias("n"))


def capture_replay(lines: DataFrame) -> DataFrame:
    """Per file and day: the W1 sum of on-time and tolerably late readings,
    and the Waterlate value of the day's last too-late line."""
    t = capture_tagged(lines).withColumn("day", floor_time(F.col("ts")))
    w1 = t.where(F.col("lateness").isin(ON_TIME, LATE_OK)).groupBy("file", "site", "day").agg(
        exact_sum("value").alias("value")).withColumn("name", F.lit("W1"))
    late = t.where(F.col("lateness") == TOO_LATE).groupBy("file", "site", "day").agg(
        F.max_by("value", "seq").alias("value")).withColumn("name", F.lit("Waterlate"))
    cols = ["file", "site", "name", "day", "value"]
    return w1.select(*cols).unionByName(late.select(*cols))
