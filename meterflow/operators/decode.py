"""Decoding broker records into typed readings, with a reject table.

A record repeated with the same (topic, partition, offset) is one delivery
seen twice and counts once; a reading re-sent under a new offset is a new
record and counts again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions import wire

TOPICS = ("electrical", "hvac", "thermo", "water", "motion", "totalenergy", "totalwater")
MESSAGE_KEY = ["topic", "partition", "offset"]
READING_KEY = ["topic", "partition", "seq"]
READING_COLUMNS = ["site", "topic", "name", "ts", "value", "partition", "seq"]
PARSED_COLUMNS = ("name", "ts", "value")
REJECT_COLUMNS = ["topic", "partition", "offset", "key_text", "raw", "reason"]


class DecodeError(ValueError):
    """Raised by strict decoding on the first record that does not decode."""


def topic_names(kinds: Iterable[str] = TOPICS) -> list[str]:
    return [wire.TOPIC_PREFIX + k for k in kinds]


def only_topics(messages: DataFrame, kinds: Iterable[str] | None) -> DataFrame:
    """Keep the records of some topics. The predicate is on the raw column,
    so it reaches the Parquet scan as a pushed filter."""
    if kinds is None:
        return messages
    return messages.where(F.col("topic").isin(topic_names(kinds)))


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset). Copies of a record are equal
    in every column, so they collapse with a hash aggregation on the whole
    row (binary columns cannot sit in a hash aggregation's buffer, which is
    what a first-value deduplication would need)."""
    return messages.distinct()


def topic_scan(messages: DataFrame) -> DataFrame:
    """Every distinct record of the seven sensor topics, key and value as sent."""
    return distinct_records(only_topics(messages, TOPICS).select(
        "key", "value", "topic", "partition", "offset"))


def decode_all(messages: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Every record with its decoded fields and reject reason (null if good).

    No deduplication: callers decide where the copies collapse. Columns
    ``site`` and ``kind`` already on the records (see :func:`keyed_records`)
    are reused, which keeps a partitioning on them.
    """
    cols = messages.columns
    site = F.col("site") if "site" in cols else wire.site_of(F.col("key"))
    kind = F.col("kind") if "kind" in cols else wire.topic_kind(F.col("topic"))
    base = messages.select(
        site.alias("site"), kind.alias("topic"), F.col("partition"), F.col("offset").alias("seq"),
        F.col("key").cast("string").alias("key_text"), F.col("topic").alias("raw_topic"),
        F.col("value").alias("raw_value"), *keep, F.col("value").cast("string").alias("_text"))
    base = base.select("*", F.is_valid_utf8("_text").alias("_utf8"))
    parsed = wire.with_parsed(base, "_text")
    reason = wire.message_reason(F.col("raw_value"), F.col("_utf8"), F.col("problem"))
    good = F.col("reason").isNull()
    out = parsed.select("*", reason.alias("reason"))
    return out.select(
        "site", "topic", F.when(good, F.col("name")).alias("name"), F.when(good, F.col("ts")).alias("ts"),
        F.when(good, F.col("value")).alias("value"), "partition", "seq", "reason", "key_text",
        "raw_topic", "raw_value", *keep)


def good_rows(decoded: DataFrame, columns=READING_COLUMNS) -> DataFrame:
    """Decoded records that decode, projected to ``columns``."""
    return wire.rows_where(decoded, F.col("reason").isNull(), list(columns), PARSED_COLUMNS)


def bad_rows(decoded: DataFrame) -> DataFrame:
    """Records that do not decode, in the reject table's shape."""
    return wire.rows_where(decoded, F.col("reason").isNotNull(), [
        F.col("raw_topic").alias("topic"), "partition", F.col("seq").alias("offset"), "key_text",
        F.make_valid_utf8(F.col("raw_value").cast("string")).alias("raw"), "reason"])


def keyed_records(messages: DataFrame, kinds: Iterable[str] | None = None) -> DataFrame:
    """Raw records with their ``site`` and topic ``kind``, both known before
    decoding, so records can be partitioned by site and topic first and
    decoded after the shuffle."""
    return only_topics(messages, kinds).select(
        "*", wire.site_of(F.col("key")).alias("site"), wire.topic_kind(F.col("topic")).alias("kind"))


def decoded_readings(messages: DataFrame, kinds: Iterable[str] | None = None,
                     strict: bool = False) -> DataFrame:
    """Decoded readings, copies not yet collapsed (see :func:`readings`)."""
    d = decode_all(only_topics(messages, kinds))
    if strict:
        d = d.withColumn(
            "reason",
            F.when(
                F.col("reason").isNotNull(),
                F.raise_error(F.concat(
                    F.lit("undecodable record "), F.col("raw_topic"), F.lit("/"),
                    F.col("partition").cast("string"), F.lit("@"), F.col("seq").cast("string"),
                    F.lit(": "), F.col("reason"))),
            ),
        )
    return good_rows(d)


def readings(messages: DataFrame, kinds: Iterable[str] | None = None,
             strict: bool = False) -> DataFrame:
    """One row per distinct decodable record: site, topic, name, ts, value,
    partition, seq (the offset).

    Copies are collapsed first, on the raw records, so decoding runs after
    the shuffle, spread over its partitions. In strict mode the job fails on
    the first record that does not decode; otherwise such records are left
    to :func:`rejects`.
    """
    return decoded_readings(distinct_records(only_topics(messages, kinds)), None, strict)


def rejects(messages: DataFrame, kinds: Iterable[str] | None = None) -> DataFrame:
    """One row per distinct record that does not decode, with the reason.

    Copies collapse after decoding: few records fail, so only those are shuffled
    and compared.
    """
    return bad_rows(decode_all(only_topics(messages, kinds))).distinct()


def rejects_by_reason(messages: DataFrame) -> DataFrame:
    """Rejected records per topic and reason, and their share of the topic."""
    per_topic = messages.select(*MESSAGE_KEY).distinct().groupBy("topic").agg(F.count("*").alias("records"))
    counts = rejects(messages).groupBy("topic", "reason").agg(F.count("*").alias("n"))
    return counts.join(per_topic, "topic").select(
        "topic", "reason", "n", (F.col("n") / F.col("records")).alias("share")
    )
