"""The continuous series job: one source, one ``foreachBatch`` sink.

Each micro-batch runs the batch operators on the new records, starting from
keyed state left by the batches before it:

* the position (topic, partition, offset) of every record processed, filed
  by ranges of offsets, so a record delivered again is dropped and one that
  arrives out of order is not;
* per (site, topic): the newest ``ts`` seen (the high watermark the next
  reading is judged by), the last arrival's value (the meter difference's
  predecessor) and its position;
* per (site, topic, name, day, lateness class): the mergeable sum and count of
  the readings, which every batch adds to with its own. Daily series are
  computed from these, so no batch reads old readings.

The keys' state is a small table written in full by every batch under the
batch id, next to the query's checkpoint. A batch that doesn't find its
predecessor's state fails instead of starting anew. Tagging continues from it exactly as the
batch scan continues from an earlier block, so a result never depends on
how the stream was split, and one site's or topic's progress never expires
another's rows. All work stays in the JVM; no Python runs per row.

Every write of batch ``n`` goes to partitions named by ``n`` and replaces
them if the batch is retried, so a restart after a stop at any point,
including mid-write, ends with the same tables as an uninterrupted run.
Day-stamped series are recomputed for the days a batch touched or closed,
from the totals of those days, and stored with version ``n``; a
store read keeps each key's newest version.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.exact import STATE_TYPE
from meterflow.functions.timecols import DAY, floor_time, shift, whole_minutes
from meterflow.operators import decode, store
from meterflow.operators.catalog import with_category
from meterflow.operators.encode import encode_messages
from meterflow.operators.lateness import BLOCK_SIZE, Tagged, block_of, tag_lateness
from meterflow.operators.meters import meter_diff, meter_passthrough
from meterflow.operators.rollups import DailyTotals, daily_totals, merged_totals
from meterflow.plans.series_job import daily_points
from meterflow.session import run_together
from meterflow.sources.tables import POINTS_SCHEMA, READINGS_SCHEMA

#: Offsets filed together; a batch reads only the files of its own ranges.
OFFSET_RANGE = 1_000_000
ALL_OUTPUTS = frozenset({"readings", "rejects", "tagged", "diffs", "store", "late", "revisions", "published", "lags"})

POSITIONS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("offsets", T.LongType())])
KEYS_SCHEMA = T.StructType([
    T.StructField("site", T.StringType()), T.StructField("topic", T.StringType()),
    T.StructField("horizon", T.TimestampType()), T.StructField("last_value", T.DoubleType()),
    T.StructField("last", T.StructType([T.StructField("seq", T.LongType()), T.StructField("partition", T.IntegerType())]))])
TOTALS_SCHEMA = T.StructType([
    T.StructField("site", T.StringType()), T.StructField("topic", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("lateness", T.StringType()), T.StructField("total", STATE_TYPE)])
TAGGED_SCHEMA = T.StructType(READINGS_SCHEMA.fields + [
    T.StructField("hw", T.TimestampType()), T.StructField("lateness", T.StringType()),
    T.StructField("prev_value", T.DoubleType())])


def _with(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    return T.StructType(list(schema.fields) + list(fields))


BATCH = T.StructField("batch_id", T.LongType())
ARRIVAL = T.StructField("arrival", T.StructType([T.StructField("seq", T.LongType()), T.StructField("partition", T.IntegerType())]))
DAYF = T.StructField("day", T.DateType())


def watermark_lags(keys: DataFrame) -> DataFrame:
    """Per site: the newest time that all its topics have reached, the newest on
    any of them, and the minutes between."""
    sites = keys.groupBy("site").agg(F.min("horizon").alias("watermark"), F.max("horizon").alias("newest"))
    return sites.withColumn("lag_minutes", whole_minutes(F.col("newest"), F.col("watermark")))


@dataclass
class SeriesStream:
    """Tables of the continuous job below ``out_dir``."""

    out_dir: str
    catalog: DataFrame
    block_size: int = BLOCK_SIZE
    outputs: frozenset = field(default_factory=lambda: ALL_OUTPUTS)
    closed_only: bool = True
    """Store day-stamped series only once their day has closed (a stream's
    contract); False stores open days too, as a batch refresh does."""

    def path(self, name: str) -> str:
        return f"{self.out_dir.rstrip('/')}/{name}"

    # Writing ---------------------------------------------------------------

    def _write(self, df: DataFrame, name: str, batch_id: int, *partitions: str) -> None:
        """Replace batch ``batch_id``'s partitions of table ``name``.

        Rows are rebalanced by the partition columns first, so each batch
        writes a few files per partition; adaptive execution splits a
        partition that holds most of the batch instead of giving it to one
        task."""
        if partitions:
            df = df.hint("rebalance", *partitions)
        (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions, "batch_id").parquet(self.path(name)))

    def _read(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(self.path(name))

    def keys_before(self, spark, batch_id: int) -> DataFrame:
        """The keys' state that the previous batch left. Every batch writes it in
        full, with a row of nulls so that it is there even without readings."""
        if batch_id == 0:
            return spark.createDataFrame([], KEYS_SCHEMA)
        left = spark.read.schema(KEYS_SCHEMA).parquet(f"{self.path('state_keys')}/batch_id={batch_id - 1}")
        return left.where("site is not null")

    def _earlier(self, spark, name: str, schema: T.StructType, batch_id: int) -> DataFrame:
        """What earlier batches added to a table of state."""
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        return self._read(spark, name, _with(schema, BATCH)).where(F.col("batch_id") < batch_id).drop("batch_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of broker records.

        Intermediate tables of the batch are persisted while it runs (they
        are bounded by the trigger size) and released at the end; losing
        them only means recomputing from the batch's input files.
        """
        spark = batch.sparkSession
        keys = self.keys_before(spark, batch_id)

        # One shuffle by (site, topic, offset block) serves the removal of
        # copies, the decoding and the arrival scan of the tagging.
        keyed = decode.keyed_records(batch).withColumn("_blk", block_of(F.col("offset"), self.block_size))
        fresh = keyed.repartition("site", "kind", "_blk").distinct()
        if batch_id > 0:
            ranges = [r[0] for r in batch.select(F.floor(F.col("offset") / OFFSET_RANGE)).distinct().collect()]
            positions = self._earlier(spark, "state_positions", POSITIONS_SCHEMA, batch_id)
            positions = positions.where(F.col("offsets").isin(ranges)).drop("offsets")
            fresh = fresh.join(positions, ["topic", "partition", "offset"], "left_anti")
        held: list[DataFrame] = []

        def hold(df: DataFrame) -> DataFrame:
            held.append(df.persist())
            return df

        try:
            self._process(spark, fresh, hold, keys, batch_id)
        finally:
            for df in held:
                df.unpersist()

    def _process(self, spark, fresh, hold, keys, batch_id: int) -> None:
        writes: list[Callable[[], None]] = []
        later = lambda *args: writes.append(lambda: self._write(*args))
        decoded = hold(decode.decode_all(fresh, keep=["_blk"]))
        readings = decode.good_rows(decoded, [*decode.READING_COLUMNS, "_blk"])
        if "rejects" in self.outputs:
            later(decode.bad_rows(decoded), "rejects", batch_id)

        carry = keys.select("site", "topic", F.col("horizon").alias("hw"), "last_value")
        tagged = tag_lateness(readings, block_size=self.block_size, carry=carry, dedupe=False)
        rows = tagged.rows.select(*[f.name for f in TAGGED_SCHEMA.fields])
        self._write(rows, "tagged", batch_id)
        # Continue from what was written: the batch's rows now survive the
        # loss of the executors that computed them.
        mine = hold(self._read(spark, "tagged", _with(TAGGED_SCHEMA, BATCH)).where(F.col("batch_id") == batch_id).drop("batch_id"))
        order = F.struct("seq", "partition")
        batch_keys = mine.groupBy("site", "topic").agg(
            F.max("ts").alias("_h"), F.max_by("value", order).alias("_v"), F.max(order).alias("_last"))
        new_keys = hold(keys.join(batch_keys, ["site", "topic"], "full").select(
            "site", "topic", F.greatest("horizon", "_h").alias("horizon"),
            F.coalesce("_v", "last_value").alias("last_value"), F.greatest("last", "_last").alias("last")))
        batch_tagged = Tagged(mine, new_keys)
        seen = decoded.select(F.col("raw_topic").alias("topic"), "partition", F.col("seq").alias("offset"),
                              F.floor(F.col("seq") / OFFSET_RANGE).alias("offsets"))

        if "diffs" in self.outputs:
            later(meter_diff(batch_tagged), "diffs", batch_id)
        if "late" in self.outputs:
            later(store.late_side_output(batch_tagged), "late", batch_id)
        if "published" in self.outputs:
            position = ["topic", "partition", "offset"]
            later(encode_messages(mine).repartitionByRange(*position).sortWithinPartitions(*position), "published", batch_id)
        if "store" in self.outputs or "revisions" in self.outputs:
            self._store(spark, hold, later, batch_tagged, keys, new_keys, batch_id)

        if "lags" in self.outputs:
            later(watermark_lags(new_keys), "lags", batch_id)
        later(seen, "state_positions", batch_id, "offsets")
        run_together(*writes)
        # Written last: the next batch starts only from a complete one.
        self._write(new_keys.unionByName(spark.range(1).select(), allowMissingColumns=True), "state_keys", batch_id)

    def _affected_days(self, touched: DataFrame, earlier: DataFrame, keys: DataFrame, new_keys: DataFrame) -> DataFrame:
        """(site, day) pairs whose daily results this batch may change: days
        it has readings for, days that closed because a topic advanced, and
        every day of a site that gained a topic (a day spanning several
        topics closes only once all of them have passed it)."""
        adv = new_keys.join(keys.select("site", "topic", F.col("horizon").alias("_old")), ["site", "topic"]).where(
            F.col("horizon") > F.col("_old"))
        closed = adv.select("site", F.explode(F.sequence(
            shift(floor_time(F.col("_old")), -DAY), floor_time(F.col("horizon")),
            F.expr("INTERVAL 1 DAY"))).alias("day"))
        grown = new_keys.join(keys, ["site", "topic"], "left_anti").select("site").distinct()
        old_days = earlier.join(grown, "site", "left_semi").select("site", F.col("day").cast("timestamp").alias("day"))
        return touched.select("site", "day").unionByName(closed).unionByName(old_days).distinct()

    def _store(self, spark, hold, later, batch_tagged: Tagged, keys, new_keys, batch_id: int) -> None:
        added = hold(daily_totals(batch_tagged).rows)
        later(added.withColumn("day", F.col("day").cast("date")), "state_days", batch_id, "day")
        earlier = self._earlier(spark, "state_days", _with(TOTALS_SCHEMA, DAYF), batch_id)
        affected = hold(self._affected_days(added, earlier, keys, new_keys))
        # Only the files of affected days are read.
        days = affected.select(F.col("day").cast("date").alias("day")).distinct()
        before = earlier.join(days, "day", "left_semi").withColumn("day", F.col("day").cast("timestamp")).join(affected, ["site", "day"], "left_semi")

        if "revisions" in self.outputs:
            later(store.late_revisions(batch_tagged, before=before), "revisions", batch_id)
        if "store" in self.outputs:
            totals = DailyTotals(hold(merged_totals(before.unionByName(added))), new_keys.select("site", "topic", "horizon"))
            daily = daily_points(totals, closed_only=self.closed_only)
            late = store.waterlate_points(batch_tagged).select(
                "site", F.lit("processed").alias("layer"), "name", F.col("day").alias("ts"), "value")
            diffs = store.last_write(meter_diff(batch_tagged), ["site", "name", "ts"], F.struct("seq", "partition"))
            processed = daily.unionByName(late).unionByName(
                meter_passthrough(batch_tagged.rows).select("site", "layer", "name", "ts", "value")).unionByName(
                diffs.select("site", F.lit("processed").alias("layer"), "name", "ts", "value"))
            raw = store.raw_archive(batch_tagged.rows, self.catalog, "arrival").select("site", "layer", "name", "ts", "value", "arrival")
            points = with_category(processed.unionByName(raw, allowMissingColumns=True), self.catalog, "arrival")
            later(points.withColumn("day", floor_time(F.col("ts")).cast("date")),
                  "store", batch_id, "layer", "day")

    def seed_store(self, points: DataFrame) -> None:
        """Start the store from existing points, below every batch's version."""
        self._write(points.select(*store.POINT_COLUMNS).withColumn("day", floor_time(F.col("ts")).cast("date")),
                    "store", -1, "layer", "day")

    def seeded_points(self, spark: SparkSession) -> DataFrame:
        """The points that the store started from."""
        return self._store_log(spark).where("batch_id = -1").select(*store.POINT_COLUMNS)

    # Running ---------------------------------------------------------------

    def start(self, messages: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        w = messages.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
        return w.start()

    # Reading ---------------------------------------------------------------

    def readings(self, spark: SparkSession) -> DataFrame:
        return self.tagged(spark).select(*decode.READING_COLUMNS)

    def batch_readings(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return self._read(spark, "tagged", _with(TAGGED_SCHEMA, BATCH)).where(F.col("batch_id") == batch_id).select(*decode.READING_COLUMNS)

    def tagged(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "tagged", _with(TAGGED_SCHEMA, BATCH)).drop("batch_id", "prev_value")

    def rejects(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([
            T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()), T.StructField("key_text", T.StringType()),
            T.StructField("raw", T.StringType()), T.StructField("reason", T.StringType()), BATCH])
        return self._read(spark, "rejects", schema).drop("batch_id")

    def diffs(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([
            T.StructField("site", T.StringType()), T.StructField("name", T.StringType()),
            T.StructField("ts", T.TimestampType()), T.StructField("partition", T.IntegerType()),
            T.StructField("seq", T.LongType()), T.StructField("value", T.DoubleType()), BATCH])
        return self._read(spark, "diffs", schema).drop("batch_id")

    def late(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "late", _with(READINGS_SCHEMA, BATCH)).drop("batch_id")

    def revisions(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([
            T.StructField("site", T.StringType()), T.StructField("name", T.StringType()),
            T.StructField("day", T.TimestampType()), T.StructField("partition", T.IntegerType()),
            T.StructField("seq", T.LongType()), T.StructField("value", T.DoubleType()), BATCH])
        return self._read(spark, "revisions", schema).drop("batch_id")

    def lags(self, spark: SparkSession) -> DataFrame:
        """Every site's lag at the end of every batch."""
        return self._read(spark, "lags", T.StructType([
            T.StructField("site", T.StringType()), T.StructField("watermark", T.TimestampType()),
            T.StructField("newest", T.TimestampType()), T.StructField("lag_minutes", T.LongType()), BATCH]))

    def latest_lags(self, spark: SparkSession) -> DataFrame:
        lags = self.lags(spark)
        return lags.where(F.col("batch_id") == lags.select(F.max("batch_id")).scalar()).drop("batch_id")

    def published(self, spark: SparkSession) -> DataFrame:
        from meterflow.sources.tables import MESSAGES_SCHEMA
        return self._read(spark, "published", _with(MESSAGES_SCHEMA, BATCH)).drop("batch_id")

    def _store_log(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([f for f in POINTS_SCHEMA.fields if f.name != "layer"] + [
            T.StructField("layer", T.StringType()), ARRIVAL, DAYF, BATCH])
        return self._read(spark, "store", schema)

    def store(self, spark: SparkSession) -> DataFrame:
        """The store after last-write-wins: raw points by arrival, all others by
        the newest batch."""
        g = self._store_log(spark).groupBy(*store.POINT_KEY).agg(F.max_by(F.struct("category", "value"), F.struct("arrival", "batch_id")).alias("_p"))
        return g.select("site", "layer", F.col("_p.category").alias("category"), "name", "ts",
                        F.col("_p.value").alias("value"))
