"""Arrival-order state per (site, topic): high watermark, previous value and
lateness class.

Within a (site, topic), readings arrive in (seq, partition) order. A
reading's high watermark ``hw`` is the largest ``ts`` among earlier arrivals;
its lateness is measured from the end of its window:

* ``on_time``  - no earlier reading, or ``hw < window end``;
* ``late_ok``  - ``window end <= hw < window end + allowance``;
* ``too_late`` - ``hw >= window end + allowance``.

Both ``hw`` and the previous value are prefix scans over arrival order. A
window over the whole (site, topic) would put one site's topic into one task,
so the scan runs in two levels: arrivals are cut into blocks of ``block_size``
offsets, a small table of per-block maxima and last values is prefix-scanned,
and each block then scans its own rows starting from its prefix. One shuffle
on (site, topic, block) serves the copy removal, the block summary, the join
back and the in-block window, and a hot site spreads over many blocks.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.timecols import floor_time, seconds_of, shift
from meterflow.session import spread

BLOCK_SIZE = 1 << 20
ON_TIME, LATE_OK, TOO_LATE = "on_time", "late_ok", "too_late"
LATENESS_COLUMNS = ["site", "topic", "name", "ts", "value", "partition", "seq", "hw", "lateness"]


@dataclass
class Scanned:
    """Readings with ``hw`` and ``prev_value``, plus each (site, topic)'s
    newest ``ts`` (``horizon``) and its last arrival (``last_seq``,
    ``last_partition``, ``last_value``), for closing days and carrying state."""

    rows: DataFrame
    horizons: DataFrame


def block_of(seq: Column, block_size: int = BLOCK_SIZE) -> Column:
    """The block of a position. Never null, so that joins on it add no filter."""
    return F.coalesce(F.floor(seq / F.lit(block_size)).cast("long"), F.lit(0))


def arrival_scan(readings: DataFrame, block_size: int = BLOCK_SIZE,
                 carry: DataFrame | None = None, dedupe: bool = True) -> Scanned:
    """Prefix scan of arrivals per (site, topic).

    ``carry`` (site, topic, hw, last_value) holds the state left by earlier
    input, as a stream keeps it between micro-batches; rows of ``readings``
    all arrive after it. With ``dedupe``, copies of a record (same topic,
    partition and seq) collapse within the scan's own shuffle.

    Readings that come with their blocks are sorted for the scan as they are:
    copies are neighbours there and change no maximum, so they go after it and
    no task needs a table of all its records.
    """
    blocked = "_blk" in readings.columns
    if blocked:
        r = readings
    else:
        r = readings.withColumns({"_blk": block_of(F.col("seq"), block_size), "topic": F.coalesce("topic", F.lit(""))})
        r = r.repartition("site", "topic", "_blk")
        if dedupe:
            r = r.distinct()

    order = F.struct("seq", "partition")
    # Counting keeps the removal of copies and the whole position in the summary's
    # plan. Without it Spark would drop them there, and the two branches couldn't
    # share one shuffle.
    blocks = r.groupBy("site", "topic", "_blk").agg(
        F.when(F.count("seq") + F.count("partition") >= 0, F.max("ts")).alias("_bmax"),
        F.max_by("value", order).alias("_blast"),
        F.max(order).alias("_bpos"),
    )
    wb = Window.partitionBy("site", "topic").orderBy("_blk")
    prefix = blocks.select(
        "site", "topic", "_blk",
        F.max("_bmax").over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias("_pmax"),
        F.lag("_blast").over(wb).alias("_plast"),
    )
    horizons = blocks.groupBy("site", "topic").agg(
        F.max("_bmax").alias("horizon"),
        F.max_by("_blast", "_bpos").alias("last_value"),
        F.max("_bpos").alias("_pos"),
    ).select("site", "topic", "horizon", F.col("_pos.seq").alias("last_seq"),
             F.col("_pos.partition").alias("last_partition"), "last_value")
    if carry is not None:
        c = carry.select("site", "topic", F.col("hw").alias("_chw"), F.col("last_value").alias("_clast"))
        prefix = prefix.join(c, ["site", "topic"], "left").select(
            "site", "topic", "_blk",
            F.greatest("_pmax", "_chw").alias("_pmax"),
            F.coalesce("_plast", "_clast").alias("_plast"),
        )
    drop_copies = dedupe and blocked
    record = ["seq", "partition", "name", "ts", "value"]
    w = Window.partitionBy("site", "topic", "_blk").orderBy(*(record if drop_copies else record[:2]))
    rows = r.join(prefix, ["site", "topic", "_blk"]).select(
        *[c for c in r.columns if c != "_blk"],
        F.greatest(F.col("_pmax"), F.max("ts").over(w.rowsBetween(Window.unboundedPreceding, -1))).alias("hw"),
        F.coalesce(F.lag("value").over(w), F.col("_plast")).alias("prev_value"),
        *([F.lag(F.struct(*record)).over(w).eqNullSafe(F.struct(*record)).alias("_copy")] if drop_copies else []),
    )
    return Scanned(rows.where(~F.col("_copy")).drop("_copy") if drop_copies else rows, horizons)


def tag_messages(messages: DataFrame, kinds=None, window: str | int = "1 day",
                 allowance: str | int = "3 days", block_size: int = BLOCK_SIZE) -> "Tagged":
    """Decode and tag broker records.

    Raw records are shuffled by block of arrivals; decoding runs after that,
    spread over all partitions however few splits the input has, and copies
    go in the scan. The records are counted first, so that more of them make more
    tasks, not larger ones.
    """
    from meterflow.operators import decode

    k = decode.keyed_records(messages, kinds).withColumns({"_blk": block_of(F.col("offset"), block_size), "kind": F.coalesce("kind", F.lit(""))})
    records = decode.only_topics(messages, kinds).count()
    k = spread(k, records, "site", "kind", "_blk")
    d = decode.good_rows(decode.decode_all(k, keep=["_blk"]), [*decode.READING_COLUMNS, "_blk"])
    return replace(tag_lateness(d, window, allowance, block_size), records=records)


def lateness_class(ts: Column, hw: Column, window: str | int = "1 day",
                   allowance: str | int = "3 days") -> Column:
    """The lateness class of a reading given its high watermark."""
    end = shift(floor_time(ts, window), window)
    c = F.when(hw.isNull() | (hw < end), F.lit(ON_TIME))
    if seconds_of(allowance) > 0:
        c = c.when(hw < shift(end, allowance), F.lit(LATE_OK))
    return c.otherwise(F.lit(TOO_LATE))


@dataclass
class Tagged:
    """Readings with ``hw``, ``lateness`` and ``prev_value``; ``horizons`` as in
    :class:`Scanned`. ``records`` counts the broker records that the readings were
    decoded from, if known: later steps size their tasks by it."""

    rows: DataFrame
    horizons: DataFrame
    records: int | None = None


def tag_lateness(readings: DataFrame, window: str | int = "1 day", allowance: str | int = "3 days",
                 block_size: int = BLOCK_SIZE, carry: DataFrame | None = None,
                 dedupe: bool = True) -> Tagged:
    """Tag each reading on time, tolerably late or too late.

    Sites and topics never affect each other; names and values play no part.
    """
    s = arrival_scan(readings, block_size, carry, dedupe)
    rows = s.rows.withColumn("lateness", lateness_class(F.col("ts"), F.col("hw"), window, allowance))
    return Tagged(rows, s.horizons)


def materialize(tagged: Tagged) -> Tagged:
    """Write the tagged readings once, by topic, to the checkpoint folder, for
    jobs that derive several outputs from them. Each output then reads its own
    topics and columns. The horizons are recomputed from the written rows, which
    is a cheap partial aggregation."""
    from meterflow.session import scratch_path

    spark = tagged.rows.sparkSession
    path, schema = scratch_path(spark, "tagged"), tagged.rows.schema
    tagged.rows.write.partitionBy("topic").parquet(path)
    rows = spark.read.schema(schema).parquet(path).select(*schema.names)
    order = F.struct("seq", "partition")
    horizons = rows.groupBy("site", "topic").agg(
        F.max("ts").alias("horizon"), F.max_by("value", order).alias("last_value"),
        F.max(order).alias("_pos")).select(
        "site", "topic", "horizon", F.col("_pos.seq").alias("last_seq"),
        F.col("_pos.partition").alias("last_partition"), "last_value")
    return Tagged(rows, horizons, tagged.records)


def closed_flag(day: Column, horizon: Column, window: str | int = "1 day") -> Column:
    """True when the newest reading has reached the end of the window."""
    return F.coalesce(horizon >= shift(day, window), F.lit(False))


def horizon_over(horizons: DataFrame, topics: list[str]) -> DataFrame:
    """Per site, the time every one of ``topics`` has reached (null unless all
    of them have readings)."""
    h = horizons.where(F.col("topic").isin(topics)).groupBy("site").agg(
        F.min("horizon").alias("horizon"), F.count_distinct("topic").alias("_n"))
    return h.select("site", F.when(F.col("_n") == len(topics), F.col("horizon")).alias("horizon"))
